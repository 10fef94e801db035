"""Account for the attribution report: what a refresh changed in it, and how it relates to
the option rows it was made from.

* ``report_changes`` compares two reports as bags of rows, group by group.
* ``report_reconciliation`` explains, per store, why the report holds fewer or more rows
  than its source: options whose group was first touched through another row drop out, and
  tied appointments repeat an option.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.first_touch import first_touch_join
from touchline.plans.attribution import (
    DEFAULT_MONTHS,
    DEFAULT_SINCE,
    GROUP_COLS,
    RAW_KEYS,
    REPORT_SELECT_SQL,
    filter_appointments_since,
    filter_options_since,
    first_touch_attribution,
    first_touch_ctes_sql,
    read_inputs,
)
from touchline.schemas import REPORT_COLUMNS
from touchline.sources.tables import load_appointments, load_options, read_quote_options, read_web_appointments

COMPARED_SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
REPORT_GROUP = ["store_id", "option_ref"]


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``store_id, option_ref, change, old_rows, new_rows, old_touch_date, new_touch_date``
    of every group whose rows differ between two reports: ``added``, ``removed`` or
    ``changed``. Repeated rows count, the order of rows does not, and nulls are equal.

    Rows of the old report count -1 and those of the new one +1. What does not add up to 0
    differs. No join is needed, and equal rows are added up before they move."""

    def side(report: DataFrame, is_new: int) -> DataFrame:
        return report.select(*REPORT_COLUMNS, F.lit(1 - is_new).alias("_old"), F.lit(is_new).alias("_new"))

    rows = side(old, 0).unionByName(side(new, 1)).groupBy(*REPORT_COLUMNS).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    groups = rows.groupBy(*REPORT_GROUP).agg(
        F.max(F.abs(F.col("_new") - F.col("_old"))).alias("_differ"),
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.max(F.when(F.col("_old") > 0, F.col("appt_date"))).alias("old_touch_date"),
        F.max(F.when(F.col("_new") > 0, F.col("appt_date"))).alias("new_touch_date"),
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return groups.where("_differ > 0").select(*REPORT_GROUP, change.alias("change"), "old_rows", "new_rows", "old_touch_date", "new_touch_date")


def report_reconciliation(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per store: option rows since the cutoff, those without a report row, report rows
    beyond the first of an option row, and all report rows; then their revenue likewise.
    Report = source - dropped + extra.

    Option rows with the same group, keys and order date fare alike, so they are counted
    first and followed as one; tied appointments with the same keys are counted as well."""
    same = [*GROUP_COLS, "e_mail", "telephone1", "first_order_date"]
    source = (
        filter_options_since(options, since)
        .groupBy(*same)
        .agg(F.count("*").alias("_rows"), F.coalesce(F.sum(F.col("order_revenue").cast("double")), F.lit(0.0)).alias("_revenue"))
    )
    held = filter_appointments_since(appointments, since).groupBy("email", "phone", "appt_date").agg(F.count("*").alias("_held"))
    touched = first_touch_join(source, held, RAW_KEYS, GROUP_COLS, event_col="appt_date", anchor_col="first_order_date", months=months)
    # How many report rows each option row has: none, one, or one per tied appointment.
    each = source.withColumn("_times", F.lit(0)).unionByName(touched.select(*source.columns, F.coalesce("_held", F.lit(1)).alias("_times")))
    followed = each.groupBy(*same).agg(F.max("_rows").alias("_rows"), F.max("_revenue").alias("_revenue"), F.sum("_times").alias("_times"))
    times = {"source": F.lit(1), "dropped": (F.col("_times") == 0).cast("int"), "extra": F.greatest(F.col("_times") - 1, F.lit(0)), "report": F.col("_times")}
    names = {"source": "n_options", "dropped": "n_dropped", "extra": "n_extra", "report": "n_report_rows"}
    return followed.groupBy(F.col("store_file").alias("store_id")).agg(
        *(F.sum(F.col("_rows") * times[part]).alias(name) for part, name in names.items()),
        *(F.sum(F.col("_revenue") * times[part]).alias(f"{part}_revenue") for part in names),
    )


# Queries over a table folder, each taking (spark, location).


def attribution_report_changes_at(spark: SparkSession, location: str, until: dt.datetime = COMPARED_SINCE) -> DataFrame:
    """What the rows written since ``until`` changed in the report."""
    options, appointments = read_quote_options(spark, location), read_web_appointments(spark, location)
    before = [rows.where(F.col("updated_at") < F.lit(until)) for rows in (options, appointments)]
    old = first_touch_attribution(load_options(before[0]), load_appointments(before[1]))
    return report_changes(old, first_touch_attribution(*read_inputs(spark, location)))


def report_reconciliation_at(spark: SparkSession, location: str) -> DataFrame:
    return report_reconciliation(*read_inputs(spark, location))


# Plain-SQL statements of what the reports compute, for DuckDB over the raw tables.

_EARLIER = """quote_options AS (SELECT * FROM main.quote_options WHERE updated_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
web_appointments AS (SELECT * FROM main.web_appointments WHERE updated_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),"""

ATTRIBUTION_REPORT_CHANGES_SQL = f"""WITH
old_report AS (WITH {_EARLIER} {first_touch_ctes_sql()} {REPORT_SELECT_SQL}),
new_report AS (WITH {first_touch_ctes_sql()} {REPORT_SELECT_SQL}),
differing AS (
    SELECT DISTINCT store_id, option_ref
    FROM ((TABLE old_report EXCEPT ALL TABLE new_report) UNION ALL (TABLE new_report EXCEPT ALL TABLE old_report))),
o AS (SELECT store_id, option_ref, count(*) AS n, max(appt_date) AS d FROM old_report GROUP BY ALL),
n AS (SELECT store_id, option_ref, count(*) AS n, max(appt_date) AS d FROM new_report GROUP BY ALL)
SELECT g.store_id, g.option_ref, CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows, o.d AS old_touch_date, n.d AS new_touch_date
FROM differing g
LEFT JOIN o ON o.store_id IS NOT DISTINCT FROM g.store_id AND o.option_ref IS NOT DISTINCT FROM g.option_ref
LEFT JOIN n ON n.store_id IS NOT DISTINCT FROM g.store_id AND n.option_ref IS NOT DISTINCT FROM g.option_ref"""

REPORT_RECONCILIATION_SQL = f"""WITH {first_touch_ctes_sql()},
times AS (SELECT rid, count(*) AS k FROM ft GROUP BY rid),
source AS (
    SELECT o.store_file, coalesce(CAST(o.order_revenue AS DOUBLE), 0.0) AS r, coalesce(t.k, 0) AS k
    FROM opt o LEFT JOIN times t USING (rid) WHERE o.quote_date >= DATE '2025-01-01')
SELECT store_file AS store_id, count(*) AS n_options, count(*) FILTER (WHERE k = 0) AS n_dropped,
       CAST(sum(greatest(k - 1, 0)) AS BIGINT) AS n_extra, CAST(sum(k) AS BIGINT) AS n_report_rows,
       sum(r) AS source_revenue, coalesce(sum(r) FILTER (WHERE k = 0), 0.0) AS dropped_revenue,
       sum(r * greatest(k - 1, 0)) AS extra_revenue, sum(r * k) AS report_revenue
FROM source GROUP BY store_file"""
