"""Incremental maintenance: latest appointment versions and the attribution report
kept up to date by replacing only the groups that new rows can change.

An option group's report rows depend only on the group's own option rows and on
appointments that share a contact key with them. So a change set touches the groups
of its new option rows, plus the groups whose option rows share a key with a new
appointment row; exactly those groups are recomputed from the full inputs, and all
other groups keep their rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.matching import KIND, VALUE, distinct_key_dates, explode_keys, lookback_condition
from touchline.operators.ranking import null_safe_join
from touchline.plans.attribution import (
    DEFAULT_MONTHS,
    DEFAULT_SINCE,
    filter_appointments_since,
    filter_options_since,
    first_touch_attribution,
)
from touchline.session import scratch_path
from touchline.sources import files, snapshots
from touchline.sources.group_table import GroupReplaceTable
from touchline.sources.tables import load_appointments, load_options, read_quote_options, read_web_appointments

DEFAULT_WATERMARK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def latest_versions(rows: DataFrame, key: str = "appt_id", order_col: str = "updated_at") -> DataFrame:
    """One row per ``key``: a row with the greatest ``order_col`` (any one on a tie).

    ``max_by`` over the whole row is an aggregate with a map-side partial step, so
    an id with many versions is reduced before it is shuffled.
    """
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest_versions(spark: SparkSession, table_location: str, changes: DataFrame,
                          key: str = "appt_id", order_col: str = "updated_at") -> DataFrame:
    """Merge ``changes`` into the staged table at ``table_location`` (newer wins) and
    publish the merged table as its new version; return it."""
    current = snapshots.current_version(spark, table_location)
    merged = changes if current is None else spark.read.schema(changes.schema).parquet(current[0]).unionByName(changes)
    version, _ = snapshots.write_version(latest_versions(merged, key, order_col), table_location)
    return spark.read.schema(changes.schema).parquet(version)


def appointments_latest_version_at(spark: SparkSession, location: str) -> DataFrame:
    """Latest version per appointment id, merged in two change sets split at the
    refresh watermark: the rows known before it, then the rows written since."""
    raw = read_web_appointments(spark, location)
    table = scratch_path(spark, "appointments-latest")
    wm = F.lit(DEFAULT_WATERMARK)
    merge_latest_versions(spark, table, raw.where(F.col("updated_at") < wm))
    return merge_latest_versions(spark, table, raw.where(F.col("updated_at") >= wm))


# Attribution report maintained by group replacement.

REPORT_GROUP = ["store_id", "option_ref"]


def attribution_table(spark: SparkSession, location: str) -> GroupReplaceTable:
    """The group-replace table holding the report and its typed inputs."""
    return GroupReplaceTable(
        spark,
        location,
        REPORT_GROUP,
        schemas.REPORT,
        {"options": schemas.OPTIONS, "appointments": schemas.APPOINTMENTS},
    )


def _touched_groups(since: str, months: int):
    """Groups of new option rows, and groups with a row that a new appointment can match.
    Rows before the cutoff are in no report, so they touch nothing."""

    def run(all_inputs, new_rows) -> DataFrame:
        options = filter_options_since(all_inputs["options"], since)
        new_opts = filter_options_since(new_rows["options"], since).select(F.col("store_file").alias("store_id"), "option_ref")
        new_days = distinct_key_dates(filter_appointments_since(new_rows["appointments"], since), ["email", "phone"], "appt_date")
        opt_keys = explode_keys(
            options.where(F.col("first_order_date").isNotNull()).select("store_file", "option_ref", "first_order_date", "e_mail", "telephone1"),
            ["e_mail", "telephone1"],
            kind="_o_kind",
            value="_o_value",
        ).drop("e_mail", "telephone1")
        matches = (
            (F.col("_o_kind") == F.col(KIND))
            & (F.col("_o_value") == F.col(VALUE))
            & lookback_condition(F.col("appt_date"), F.col("first_order_date"), months)
        )
        sharing = opt_keys.join(new_days, matches, "left_semi").select(F.col("store_file").alias("store_id"), "option_ref")
        return new_opts.unionByName(sharing)

    return run


def _recompute(since: str, months: int):
    def run(all_inputs, touched: DataFrame) -> DataFrame:
        groups = touched.withColumnRenamed("store_id", "store_file")
        options = null_safe_join(all_inputs["options"], groups, ["store_file", "option_ref"], "left_semi")
        return first_touch_attribution(options, all_inputs["appointments"], since, months)

    return run


def apply_attribution_changes(
    table: GroupReplaceTable,
    batch_id: str,
    new_options: DataFrame,
    new_appointments: DataFrame,
    since: str = DEFAULT_SINCE,
    months: int = DEFAULT_MONTHS,
) -> bool:
    """Apply typed option and appointment rows as change set ``batch_id``; groups they
    can affect are recomputed and replaced. Returns False if already applied."""
    return table.apply(
        batch_id,
        {"options": new_options, "appointments": new_appointments},
        _touched_groups(since, months),
        _recompute(since, months),
    )


def _rows_beyond(rows: DataFrame, known: DataFrame | None, folder: str) -> DataFrame:
    """``rows`` without those of ``known``, repeats counted. Hashes are compared first, so
    that only rows whose hash is not held equally often on both sides move whole. What
    differs is written to ``folder``."""
    if known is None:
        return rows
    spark = rows.sparkSession
    mark = F.xxhash64(*rows.columns).alias("_mark")

    def marks(side: DataFrame, sign: int) -> DataFrame:
        # A second hash is added up, as different rows may share the first.
        return side.select(mark, F.lit(sign).alias("_n"), (F.hash(F.lit(1), *rows.columns).cast("long") * sign).alias("_sum"))

    sums = marks(rows, 1).unionByName(marks(known, -1)).groupBy("_mark").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    sums.where("_n != 0 OR _sum != 0").select("_mark").write.parquet(folder)
    differing = spark.read.parquet(folder)
    if differing.isEmpty():
        return rows.limit(0)
    new, old = (side.withColumn("_mark", mark).join(differing, "_mark", "left_semi").drop("_mark") for side in (rows, known))
    return new.exceptAll(old)


def incremental_attribution_refresh(
    spark: SparkSession,
    source_location: str,
    table_location: str,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Bring the report table up to date with the source rows written before ``until``
    (None: all) and return the report.

    What is new is the difference between the source and the rows that the table already
    holds, so late rows are found whatever their stamp, and a run without new rows
    changes nothing.
    """
    options, appointments = read_quote_options(spark, source_location), read_web_appointments(spark, source_location)
    if until is not None:
        options, appointments = (rows.where(F.col("updated_at") < F.lit(until)) for rows in (options, appointments))
    table = attribution_table(spark, table_location)
    state, staged = table.state(), scratch_path(spark, "refresh-changes")
    for name, rows in (("options", load_options(options)), ("appointments", load_appointments(appointments))):
        _rows_beyond(rows, table.input(name, state) if state["inputs"].get(name) else None, f"{staged}/differing-{name}").write.parquet(f"{staged}/{name}")
    changes = [spark.read.parquet(f"{staged}/{name}") for name in ("options", "appointments")]
    if not all(rows.isEmpty() for rows in changes):
        apply_attribution_changes(table, uuid.uuid4().hex, *changes)
    files.delete(spark, staged)
    return table.result()


def incremental_attribution_refresh_at(spark: SparkSession, location: str) -> DataFrame:
    """The report built from the rows before the default watermark, then refreshed twice
    from the whole tables; the last run finds nothing new."""
    table = scratch_path(spark, "attribution-table")
    incremental_attribution_refresh(spark, location, table, DEFAULT_WATERMARK)
    incremental_attribution_refresh(spark, location, table)
    return incremental_attribution_refresh(spark, location, table)
