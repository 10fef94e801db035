"""CSV sink and scan for the attribution export.

The export has a header, a comma delimiter and double-quote quoting with embedded
quotes doubled; surrounding spaces are kept; a null is an empty field and an empty
string is ``""``; text with line breaks is quoted and stays one record. Spark's
defaults differ (backslash escapes, trimmed spaces, empty strings read as null), so
every option is set explicitly. The scan uses a null marker that no field carries,
which is how an unquoted empty field reads as null while ``""`` reads as ''.

A file whose records may hold line breaks is read by one task. So a file ends after
:data:`FILE_RECORDS` records, however many rows one task has to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_RECORDS = 1_000_000

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000\u0001null\u0001\u0000",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def csv_writer(df: DataFrame, single_file: bool = False, file_records: int = FILE_RECORDS):
    """A configured writer of files of at most ``file_records`` records; ``single_file``
    gathers the rows into one part file, whatever their number."""
    out = df.repartition(1) if single_file else df
    return out.write.format("csv").options(**WRITE_OPTIONS).option("maxRecordsPerFile", 0 if single_file else file_records)


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV parts into a new folder ``path`` (which must not exist)."""
    csv_writer(df, single_file).mode("errorifexists").save(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`sink_csv` back as typed records."""
    return spark.read.format("csv").options(**READ_OPTIONS).schema(schema).load(path)
