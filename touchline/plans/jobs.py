"""Batch jobs: staged snapshots, the audited CSV export and its restart behaviour.

The export job is a full refresh. It first stages both typed extracts under a
run-specific folder, so the attribution reads one consistent copy and a source failure
happens before the old export is touched. Rows before the cutoff are in no report, so they
are read but not copied. It then writes the report as CSV into a new
folder beside the export, reads that back, checks the record count against the rows of
the staged report, and only then puts the new folder in the export's place. Any CSV
reader given the location so finds the rows of one run only. The earlier export is moved
aside, to a sibling folder that begins with an underscore; staged copies are removed
when the run ends, also after a failure. A stopped run leaves the export as it was. If its
process was killed while the folders changed places, the location is empty until the next
run, which first puts the earlier export back.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans.attribution import (
    DEFAULT_MONTHS,
    DEFAULT_SINCE,
    filter_appointments_since,
    filter_options_since,
    first_touch_attribution,
    report_at,
)
from touchline.session import scratch_path
from touchline.sources import files, snapshots
from touchline.sources.csv import csv_writer, scan_csv
from touchline.sources.tables import load_appointments, load_options, read_quote_options, read_web_appointments


def staged_snapshot_refresh(spark: SparkSession, source_location: str, snapshot_root: str) -> DataFrame:
    """Write the typed options and appointments as snapshots ``options`` and
    ``appointments`` under ``snapshot_root``; return (name, n_rows) per snapshot."""
    counts = []
    for name, frame in (
        ("options", load_options(read_quote_options(spark, source_location))),
        ("appointments", load_appointments(read_web_appointments(spark, source_location))),
    ):
        _, n_rows = snapshots.write_snapshot(frame, snapshot_root, name)
        counts.append((name, n_rows))
    return spark.createDataFrame(counts, "name string, n_rows long")


def read_export(spark: SparkSession, out_path: str) -> DataFrame:
    """The records of the current export at ``out_path``."""
    return scan_csv(spark, out_path, schemas.REPORT)


def staging_path(spark: SparkSession, out_path: str) -> str:
    """A fresh folder beside the export for the CSV of one run."""
    return _beside(spark, out_path, "new")


def _parts_of(spark: SparkSession, out_path: str) -> tuple[str, str]:
    parent, _, name = files.resolved(spark, out_path.rstrip("/")).rpartition("/")
    return parent, name


def _beside(spark: SparkSession, out_path: str, purpose: str) -> str:
    parent, name = _parts_of(spark, out_path)
    return f"{parent}/_{name}-{purpose}-{time.time_ns():020d}-{uuid.uuid4().hex}"


def _publish(spark: SparkSession, fresh: str, out_path: str) -> str | None:
    """Put the folder ``fresh`` in the place of the export, and return where the earlier one
    was moved to."""
    earlier = _beside(spark, out_path, "replaced") if files.exists(spark, out_path) else None
    if earlier:
        files.rename(spark, out_path, earlier)
    try:
        files.rename(spark, fresh, out_path)
    except BaseException:
        if earlier:
            files.rename(spark, earlier, out_path)
        raise
    return earlier


def restore_export(spark: SparkSession, out_path: str) -> bool:
    """Put the latest replaced export back if there is none at ``out_path``, as after a kill
    while the folders changed places. Returns whether it did."""
    if files.exists(spark, out_path):
        return False
    parent, name = _parts_of(spark, out_path)
    replaced = [n for n in files.list_names(spark, parent) if n.startswith(f"_{name}-replaced-")]
    if replaced:
        files.rename(spark, f"{parent}/{replaced[-1]}", out_path)
    return bool(replaced)


def export_size_kib(spark: SparkSession, folder: str) -> float:
    """Total bytes of the CSV part files in ``folder`` / 1024, rounded half to even."""
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    row = sizes.agg(F.bround(F.coalesce(F.sum("length"), F.lit(0)) / 1024.0, 1).alias("kib")).first()
    return float(row["kib"])


def export_row_count(spark: SparkSession, folder: str) -> int:
    """Records in the export folder, header excluded; quoted line breaks do not split."""
    return scan_csv(spark, folder, schemas.REPORT).count()


class ExportFigures(NamedTuple):
    """What a run exported, and where it moved the export that it replaced."""

    n_rows: int
    n_matched: int
    size_kib: float
    seconds: float
    replaced: str | None


def run_export(
    options: DataFrame,
    appointments: DataFrame,
    out_path: str,
    since: str = DEFAULT_SINCE,
    months: int = DEFAULT_MONTHS,
    single_file: bool = False,
) -> ExportFigures:
    """Full refresh from raw option and appointment rows, wherever they are read from
    (table folders, a remote query): stage, attribute, export CSV, verify, publish. Raises
    when a source or the write fails, or when the export read back does not hold the rows
    written."""
    spark, started = options.sparkSession, time.monotonic()
    restore_export(spark, out_path)
    run_root, fresh = scratch_path(spark, "export-run"), staging_path(spark, out_path)
    try:
        opts, _ = snapshots.write_snapshot(filter_options_since(load_options(options), since), run_root, "options")
        appts, _ = snapshots.write_snapshot(filter_appointments_since(load_appointments(appointments), since), run_root, "appointments")
        # Compressed, appointments look small enough to be sent to every task; read, they are not.
        appts = appts.hint("merge")
        # The report is staged too: its row count then comes from Parquet footers, and
        # the CSV is written from a fixed copy rather than by recomputing the join.
        report, n_written = snapshots.write_snapshot(first_touch_attribution(opts, appts, since, months), run_root, "report")
        csv_writer(report, single_file).mode("errorifexists").save(fresh)
        seconds = round(time.monotonic() - started, 1)
        n_read, n_matched = scan_csv(spark, fresh, schemas.REPORT).agg(F.count("*"), F.count("appt_date")).first()
        if n_read != n_written:
            raise RuntimeError(f"export at {fresh} holds {n_read} records, {n_written} were written")
        size_kib = export_size_kib(spark, fresh)
        replaced = _publish(spark, fresh, out_path)
    finally:
        # Both folders were made by this run; after publishing, ``fresh`` is gone.
        files.delete(spark, run_root)
        files.delete(spark, fresh)
    return ExportFigures(n_read, n_matched, size_kib, float(seconds), replaced)


def export_attribution(options: DataFrame, appointments: DataFrame, out_path: str, **settings) -> DataFrame:
    """:func:`run_export`, reported as one row of (n_rows, size_kib, seconds)."""
    done = run_export(options, appointments, out_path, **settings)
    return options.sparkSession.createDataFrame([(done.n_rows, done.size_kib, done.seconds)], "n_rows long, size_kib double, seconds double")


def attribution_export_job(spark: SparkSession, source_location: str, out_path: str, **options) -> DataFrame:
    """:func:`export_attribution` over the tables in a folder."""
    return export_attribution(read_quote_options(spark, source_location), read_web_appointments(spark, source_location), out_path, **options)


def report_csv_round_trip(report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` as CSV into the new folder ``folder`` and read it back typed."""
    csv_writer(report).mode("errorifexists").save(folder)
    return scan_csv(report.sparkSession, folder, report.schema)


# Queries over a table folder, each taking (spark, location). Outputs go to fresh
# folders under the session's shared checkpoint folder.


def attribution_export_job_at(spark: SparkSession, location: str) -> DataFrame:
    return attribution_export_job(spark, location, scratch_path(spark, "export"))


def staged_snapshot_refresh_at(spark: SparkSession, location: str) -> DataFrame:
    return staged_snapshot_refresh(spark, location, scratch_path(spark, "snapshots"))


def report_csv_round_trip_at(spark: SparkSession, location: str) -> DataFrame:
    return report_csv_round_trip(report_at(spark, location), scratch_path(spark, "round-trip"))


# Plain-SQL statement of the snapshot row counts, for DuckDB over the raw tables.
STAGED_SNAPSHOT_REFRESH_SQL = """SELECT 'options' AS name, count(*) AS n_rows FROM quote_options
UNION ALL SELECT 'appointments', count(*) FROM web_appointments"""
