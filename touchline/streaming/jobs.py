"""Streaming maintenance of the report, daily counts and run rows.

Each stream reads rows as they arrive and hands every micro-batch to a
:class:`~touchline.sources.group_table.GroupReplaceTable`, keyed by the stream's
checkpoint and the batch id. Spark's checkpoint records which input has been
consumed; the table records which batches it has applied. A restart replays at most
the last uncommitted batch, which the table either has not applied (it is applied
now) or has (it is skipped), so rows are neither lost nor repeated. No row is dropped
for lateness: a late appointment simply touches the groups it can change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from touchline import schemas
from touchline.functions.casts import utc_date
from touchline.plans.refresh import apply_attribution_changes, attribution_table
from touchline.plans.runlog import run_log_metrics
from touchline.operators.ranking import null_safe_join
from touchline.sources.group_table import GroupReplaceTable
from touchline.sources.tables import load_appointments, load_options

SOURCE = "_source"


def _stream_key(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:16]


def read_table_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """A parquet folder read as a stream of its files (new files are new rows)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# First-touch report -----------------------------------------------------------------


def start_first_touch_stream(
    spark: SparkSession,
    options_stream: DataFrame,
    appointments_stream: DataFrame,
    table_location: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the attribution report at ``table_location`` from two raw streams."""
    tagged = options_stream.withColumn(SOURCE, F.lit("options")).unionByName(
        appointments_stream.withColumn(SOURCE, F.lit("appointments")), allowMissingColumns=True
    )
    table = attribution_table(spark, table_location)
    key = _stream_key(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_key = f"stream-{key}-{batch_id}"
        if table.applied(batch_key):
            return
        opts = load_options(batch.where(F.col(SOURCE) == "options").select(*schemas.QUOTE_OPTIONS.fieldNames()))
        appts = load_appointments(
            batch.where(F.col(SOURCE) == "appointments").select(*schemas.WEB_APPOINTMENTS.fieldNames())
        )
        apply_attribution_changes(table, batch_key, opts, appts)

    return _start(tagged, handle, checkpoint, available_now, None)


def first_touch_stream_result(spark: SparkSession, table_location: str) -> DataFrame:
    return attribution_table(spark, table_location).result()


# Daily appointment counts -------------------------------------------------------------

DAY_ID_COUNTS = StructType(
    [
        schemas.APPOINTMENTS["appt_date"],
        schemas.WEB_APPOINTMENTS["appt_id"],
        StructField("n_rows", LongType(), True),
    ]
)


def daily_counts_table(spark: SparkSession, location: str) -> GroupReplaceTable:
    return GroupReplaceTable(spark, location, ["appt_date", "appt_id"], DAY_ID_COUNTS, {})


def start_daily_appointments_stream(
    spark: SparkSession,
    appointments_stream: DataFrame,
    table_location: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Per (day, appointment id) row counts in Spark's checkpointed state store; each
    batch's updated totals replace the stored ones, however late the rows are."""
    counts = (
        appointments_stream.select(utc_date("appt_at").alias("appt_date"), "appt_id")
        .groupBy("appt_date", "appt_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    table = daily_counts_table(spark, table_location)
    key = _stream_key(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_key = f"stream-{key}-{batch_id}"
        if table.applied(batch_key):
            # A stop after the table's commit. The totals are stored, but Spark's own state
            # only advances when the batch runs.
            batch.write.format("noop").mode("overwrite").save()
            return
        updates = batch.persist()
        try:
            table.apply(batch_key, {}, lambda _all, _new: updates.select("appt_date", "appt_id"),
                        lambda _all, _touched: updates)
        finally:
            updates.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_appointments_result(spark: SparkSession, table_location: str) -> DataFrame:
    """One row per appointment day: rows (versions and repeats included) and distinct ids."""
    per_id = daily_counts_table(spark, table_location).result()
    return per_id.groupBy("appt_date").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("appt_id").alias("n_ids"),
    )


# Run monitor --------------------------------------------------------------------------

RUNS = StructType(
    [
        StructField("log_file", StringType(), True),
        StructField("run_start", TimestampType(), True),
        StructField("job", StringType(), True),
        StructField("outcome", StringType(), True),
        StructField("exit_code", IntegerType(), True),
        StructField("n_rows", LongType(), True),
        StructField("size_kib", DoubleType(), True),
        StructField("seconds", DoubleType(), True),
        StructField("cleanup_failed", BooleanType(), True),
    ]
)


def run_monitor_table(spark: SparkSession, location: str) -> GroupReplaceTable:
    return GroupReplaceTable(spark, location, ["log_file"], RUNS, {"lines": schemas.RUN_TRANSCRIPTS})


def _touched_files(_all, new_rows) -> DataFrame:
    return new_rows["lines"].select("log_file")


def _recompute_runs(all_inputs, touched: DataFrame) -> DataFrame:
    lines = null_safe_join(all_inputs["lines"], touched, ["log_file"], "left_semi")
    # Lines are append-only and may arrive twice; a (file, line number) is one line.
    return run_log_metrics(lines.dropDuplicates(["log_file", "line_no"]))


def start_run_monitor_stream(
    spark: SparkSession,
    lines_stream: DataFrame,
    table_location: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one row per run, revising a run's row as more lines of its file arrive."""
    table = run_monitor_table(spark, table_location)
    key = _stream_key(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(f"stream-{key}-{batch_id}", {"lines": batch}, _touched_files, _recompute_runs)

    return _start(lines_stream, handle, checkpoint, available_now, None)


def run_monitor_result(spark: SparkSession, table_location: str) -> DataFrame:
    return run_monitor_table(spark, table_location).result()
