"""Readers for the warehouse tables and the typed extracts built from them.

Each reader applies an explicit schema, so a file whose columns drifted fails at
read time instead of yielding silently different types. Scans are lazy: column
pruning and filters of later steps reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.casts import cast_float, cast_int, utc_date


def _table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_quote_options(spark: SparkSession, location: str) -> DataFrame:
    """The raw option table stored at ``location``/quote_options.parquet."""
    return spark.read.schema(schemas.QUOTE_OPTIONS).parquet(_table_path(location, "quote_options"))


def read_web_appointments(spark: SparkSession, location: str) -> DataFrame:
    """The raw appointment table stored at ``location``/web_appointments.parquet."""
    return spark.read.schema(schemas.WEB_APPOINTMENTS).parquet(_table_path(location, "web_appointments"))


def read_run_transcripts(spark: SparkSession, location: str) -> DataFrame:
    """Transcript lines stored at ``location``/run_transcripts.parquet."""
    return spark.read.schema(schemas.RUN_TRANSCRIPTS).parquet(_table_path(location, "run_transcripts"))


def load_options(raw: DataFrame) -> DataFrame:
    """Typed option extract: eight columns, dates as UTC days, amounts as 32-bit floats.

    One row per input row: no filter, no deduplication, no trimming of text keys.
    """
    return raw.select(
        F.col("store_file"),
        utc_date("first_order_at").alias("first_order_date"),
        utc_date("first_quote_at").alias("first_quote_date"),
        cast_float("credit_accepted").alias("credit_accepted"),
        cast_float("order_revenue").alias("order_revenue"),
        F.col("e_mail"),
        F.col("telephone1"),
        F.col("option_ref"),
    )


def load_appointments(raw: DataFrame) -> DataFrame:
    """Typed appointment extract: 32-bit id, UTC day of the slot, raw keys.

    An id outside the 32-bit range fails the job (ANSI cast).
    """
    return raw.select(
        cast_int("appt_id").alias("appt_id"),
        utc_date("appt_at").alias("appt_date"),
        F.col("phone"),
        F.col("email"),
    )


def _since_instant(since: str | dt.date) -> dt.datetime:
    day = dt.date.fromisoformat(since) if isinstance(since, str) else since
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def quoted_since(raw: DataFrame, since: str | dt.date) -> DataFrame:
    """The raw option rows whose UTC quote date is on or after a day. The UTC date of a
    timestamp is that exactly when the timestamp is at or after the day's UTC midnight, a
    comparison that Parquet can evaluate on row-group statistics."""
    return raw.where(F.col("first_quote_at") >= F.lit(_since_instant(since)))


def options_at(spark: SparkSession, location: str, since: str | dt.date | None = None) -> DataFrame:
    """Typed options read from a table folder.

    With ``since``, rows quoted before that day are skipped at the scan. Callers still
    apply their own date filter.
    """
    raw = read_quote_options(spark, location)
    if since is not None:
        raw = quoted_since(raw, since)
    return load_options(raw)


def appointments_at(spark: SparkSession, location: str, dated_since: str | dt.date | None = None) -> DataFrame:
    """Typed appointments read from a table folder, optionally skipping at the scan
    the rows dated before ``dated_since`` (see :func:`options_at`)."""
    raw = read_web_appointments(spark, location)
    if dated_since is not None:
        raw = raw.where(F.col("appt_at") >= F.lit(_since_instant(dated_since)))
    return load_appointments(raw)


# Queries over a table folder, each taking (spark, location).


def load_options_at(spark: SparkSession, location: str) -> DataFrame:
    return options_at(spark, location)


def load_appointments_at(spark: SparkSession, location: str) -> DataFrame:
    return appointments_at(spark, location)


# Plain-SQL statements of the typed extracts, for DuckDB over the raw tables.

LOAD_OPTIONS_SQL = """SELECT store_file,
       CAST(timezone('UTC', first_order_at) AS DATE) AS first_order_date,
       CAST(timezone('UTC', first_quote_at) AS DATE) AS first_quote_date,
       CAST(credit_accepted AS FLOAT) AS credit_accepted,
       CAST(order_revenue AS FLOAT) AS order_revenue,
       e_mail, telephone1, option_ref
FROM quote_options"""

LOAD_APPOINTMENTS_SQL = """SELECT CAST(appt_id AS INTEGER) AS appt_id,
       CAST(timezone('UTC', appt_at) AS DATE) AS appt_date, phone, email
FROM web_appointments"""
