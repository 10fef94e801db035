"""Reports over first-touch attribution: coverage, revenue, key use, ties, reuse.

Every report is an aggregation over the attribution rows or over the option rows
that appear in it. Counting option rows (rather than report rows) matters because
tied appointments repeat an option row in the report; summing revenue over report
rows would count such options several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.first_touch import FIRST_DATE, earliest_match_dates
from touchline.plans.attribution import (
    CLEAN_EMAIL,
    CLEAN_KEYS,
    CLEAN_PHONE,
    DEFAULT_MONTHS,
    DEFAULT_SINCE,
    GROUP_COLS,
    RAW_KEYS,
    filter_appointments_since,
    filter_options_since,
    first_touch_attribution,
    first_touch_option_rows,
    first_touch_rows,
    group_first_dates,
    project_report,
    read_inputs,
    with_clean_keys,
    REPORT_SELECT_SQL,
    first_touch_ctes_sql,
)
from touchline.operators.ranking import null_safe_join


def attribution_by_store(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months=DEFAULT_MONTHS) -> DataFrame:
    """Per store: option groups, groups with a first touch, and matched revenue with
    each matched option row counted once however many tied appointments it has."""
    rows = first_touch_option_rows(options, appointments, since, months)
    matched = F.col("first_touch_date").isNotNull()
    per_group = rows.groupBy(*GROUP_COLS).agg(
        F.max(matched.cast("int")).alias("_matched"),
        F.sum(F.when(matched, F.col("order_revenue").cast("double"))).alias("_revenue"),
    )
    return per_group.groupBy(F.col("store_file").alias("store_id")).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("_matched").cast("long").alias("n_matched_groups"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("matched_revenue"),
    )


def attribution_by_order_month(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months=DEFAULT_MONTHS) -> DataFrame:
    """Per order month: option rows of the report (each once) and those with a touch."""
    rows = first_touch_option_rows(options, appointments, since, months)
    return rows.groupBy(F.trunc("first_order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_option_rows"),
        F.count("first_touch_date").alias("n_matched"),
    )


def match_key_breakdown(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months=DEFAULT_MONTHS) -> DataFrame:
    """Report rows with an appointment by the key that linked them: email, phone, both."""
    rows = first_touch_rows(options, appointments, since, months).where(F.col("appt_date").isNotNull())
    email_eq = F.coalesce(F.col("e_mail") == F.col("email"), F.lit(False))
    phone_eq = F.coalesce(F.col("telephone1") == F.col("phone"), F.lit(False))
    kind = F.when(email_eq & phone_eq, "both").when(email_eq, "email").when(phone_eq, "phone")
    return rows.groupBy(kind.alias("match_kind")).agg(F.count(F.lit(1)).alias("n_rows"))


def attribution_key_coverage_trend(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months=DEFAULT_MONTHS) -> DataFrame:
    """Per order month: report rows with an appointment by the key that linked them,
    and each kind's share of the month, to watch what the phone match adds over time."""
    rows = first_touch_rows(options, appointments, since, months).where(F.col("appt_date").isNotNull())
    email_eq = F.coalesce(F.col("e_mail") == F.col("email"), F.lit(False))
    phone_eq = F.coalesce(F.col("telephone1") == F.col("phone"), F.lit(False))
    kind = F.when(email_eq & phone_eq, "both").when(email_eq, "email").otherwise("phone")
    counts = rows.groupBy(F.trunc("first_order_date", "month").alias("order_month"), kind.alias("match_kind")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    month_total = F.sum("n_rows").over(Window.partitionBy("order_month"))
    return counts.select("order_month", "match_kind", "n_rows", (F.col("n_rows") / month_total).alias("share"))


def appointment_reuse(report: DataFrame) -> DataFrame:
    """Appointments (id, date) credited to at least two option groups."""
    per_group = (
        report.where(F.col("appt_date").isNotNull())
        .groupBy("appt_id", "appt_date", "store_id", "option_ref")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_group.groupBy("appt_id", "appt_date")
        .agg(F.count(F.lit(1)).alias("n_groups"), F.sum("_n").cast("long").alias("n_rows"))
        .where(F.col("n_groups") >= 2)
    )


def tied_first_touches(report: DataFrame) -> DataFrame:
    """Groups whose earliest matching day holds at least two distinct appointments."""
    per_appt = (
        report.where(F.col("appt_date").isNotNull())
        .groupBy("store_id", "option_ref", "appt_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("appt_date").alias("_d"))
    )
    return (
        per_appt.groupBy("store_id", "option_ref")
        .agg(
            F.min("_d").alias("first_touch_date"),
            F.count("appt_id").alias("n_appointments"),
            F.sum("_n").cast("long").alias("n_rows"),
        )
        .where(F.col("n_appointments") >= 2)
    )


def lookback_sensitivity(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, max_months: int = 12) -> DataFrame:
    """Report rows and matched groups for every lookback from 1 to ``max_months``.

    Option rows with the same group, keys and order date fare alike, so they are counted and
    followed as one; so are appointments with the same keys and day. A group without a match
    in the longest lookback has none in a shorter one: its rows are followed once, with a
    length of 0, and count for every length. Other groups are followed for the longest
    lookback, whose result holds for all lengths that reach from the group's last order to
    its first touch, and once for every shorter length.
    """
    same = [*GROUP_COLS, "e_mail", "telephone1", "first_order_date"]
    counted = filter_options_since(options, since).groupBy(*same).agg(F.count(F.lit(1)).alias("_rows"), F.max("first_quote_date").alias("first_quote_date"))
    held = filter_appointments_since(appointments, since).groupBy("email", "phone", "appt_date").agg(F.count(F.lit(1)).alias("_held"))
    longest = earliest_match_dates(counted, held, RAW_KEYS, GROUP_COLS, "appt_date", "first_order_date", max_months)
    lengths = F.sequence(F.lit(1), F.lit(max_months))
    last_orders = counted.groupBy(*GROUP_COLS).agg(F.max("first_order_date").alias("_last"))
    reaching = F.array_min(F.filter(lengths, lambda m: F.add_months("_last", -m) <= F.col(FIRST_DATE)))
    groups = null_safe_join(last_orders, longest, GROUP_COLS).select(*GROUP_COLS, F.coalesce(reaching, F.lit(max_months)).alias("_steady"))
    asked = F.when(F.col("_steady").isNull(), F.array(F.lit(0))).otherwise(
        F.filter(lengths, lambda m: (m < F.col("_steady")) | (m == max_months))
    )
    followed = null_safe_join(counted, groups, GROUP_COLS, "left").withColumn("lookback_months", F.explode(asked))
    rows = first_touch_rows(followed, held, since, months="lookback_months", group_cols=["lookback_months", *GROUP_COLS])
    per_group = rows.groupBy("lookback_months", *GROUP_COLS).agg(
        F.sum(F.col("_rows") * F.coalesce("_held", F.lit(1))).alias("_n"),
        F.max(F.col("appt_date").isNotNull().cast("int")).alias("_matched"),
        F.max("_steady").alias("_steady"),
    )
    counts = per_group.groupBy("lookback_months", "_steady").agg(F.sum("_n").alias("_n"), F.sum("_matched").alias("_matched"))
    holds_for = (
        F.when(F.col("lookback_months") == 0, lengths)
        .when(F.col("lookback_months") == max_months, F.sequence("_steady", F.lit(max_months)))
        .otherwise(F.array("lookback_months"))
    )
    counts = counts.select(F.explode(holds_for).alias("lookback_months"), "_n", "_matched").groupBy("lookback_months").agg(F.sum("_n").alias("_n"), F.sum("_matched").alias("_matched"))
    every_length = options.sparkSession.range(1, max_months + 1).select(F.col("id").cast("int").alias("lookback_months"))
    return every_length.join(counts, "lookback_months", "left").select(
        "lookback_months",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_report_rows"),
        F.coalesce("_matched", F.lit(0)).cast("long").alias("n_matched_groups"),
    )


def days_to_order_by_store(report: DataFrame) -> DataFrame:
    """Per store: count, min, median (value at position ceil(n/2)) and max of the days
    from first touch to order over report rows with an appointment.

    The days are bounded by the lookback (0 to 184), so the exact median is taken from
    per-(store, days) counts with a running total, never sorting a store's rows.
    """
    days = F.datediff("order_date", "appt_date")
    counts = (
        report.where(F.col("appt_date").isNotNull())
        .groupBy("store_id", days.alias("days"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w_all = Window.partitionBy("store_id")
    w_run = Window.partitionBy("store_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        "store_id", "days", "_n",
        F.sum("_n").over(w_all).alias("_total"),
        F.sum("_n").over(w_run).alias("_cum"),
    )
    return ranked.groupBy("store_id").agg(
        F.max("_total").cast("long").alias("n_rows"),
        F.min("days").cast("int").alias("min_days"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") / 2), F.col("days"))).cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def normalization_gain(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months=DEFAULT_MONTHS) -> DataFrame:
    """Per store: groups matched under raw keys, under cleaned keys, gained and lost."""
    raw = group_first_dates(options, appointments, since, months)
    opts, appts = with_clean_keys(options, appointments)
    clean = group_first_dates(opts, appts, since, months, key_pairs=CLEAN_KEYS).withColumnRenamed(
        "first_touch_date", "_clean_date"
    )
    both = null_safe_join(raw, clean, GROUP_COLS, "inner")
    r = F.col("first_touch_date").isNotNull()
    c = F.col("_clean_date").isNotNull()
    return both.groupBy(F.col("store_file").alias("store_id")).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count(F.when(r, 1)).alias("n_matched_raw"),
        F.count(F.when(c, 1)).alias("n_matched_clean"),
        F.count(F.when(c & ~r, 1)).alias("n_gained"),
        F.count(F.when(r & ~c, 1)).alias("n_lost"),
    )


def appointment_outcomes(appointments: DataFrame, report: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Every appointment (id, date) since the cutoff with the number of option groups
    it is the first touch of."""
    appts = filter_appointments_since(appointments, since).select("appt_id", "appt_date").distinct()
    credited = (
        report.where(F.col("appt_date").isNotNull())
        .select("appt_id", "appt_date", "store_id", "option_ref")
        .distinct()
        .groupBy("appt_id", "appt_date")
        .agg(F.count(F.lit(1)).alias("n_groups"))
    )
    out = null_safe_join(appts, credited, ["appt_id", "appt_date"], "left")
    n = F.coalesce(F.col("n_groups"), F.lit(0)).cast("long")
    return out.select("appt_id", "appt_date", n.alias("n_groups"), (n > 0).alias("credited"))


__all__ = [
    "attribution_by_store",
    "attribution_by_order_month",
    "match_key_breakdown",
    "appointment_reuse",
    "tied_first_touches",
    "lookback_sensitivity",
    "days_to_order_by_store",
    "normalization_gain",
    "appointment_outcomes",
    "first_touch_attribution",
    "project_report",
]


# Queries over a table folder, each taking (spark, location).


def _inputs(spark, location):
    return read_inputs(spark, location)


def attribution_by_store_at(spark, location: str) -> DataFrame:
    return attribution_by_store(*_inputs(spark, location))


def attribution_by_order_month_at(spark, location: str) -> DataFrame:
    return attribution_by_order_month(*_inputs(spark, location))


def match_key_breakdown_at(spark, location: str) -> DataFrame:
    return match_key_breakdown(*_inputs(spark, location))


def attribution_key_coverage_trend_at(spark, location: str) -> DataFrame:
    return attribution_key_coverage_trend(*_inputs(spark, location))


def appointment_reuse_at(spark, location: str) -> DataFrame:
    return appointment_reuse(first_touch_attribution(*_inputs(spark, location)))


def tied_first_touches_at(spark, location: str) -> DataFrame:
    return tied_first_touches(first_touch_attribution(*_inputs(spark, location)))


def lookback_sensitivity_at(spark, location: str) -> DataFrame:
    return lookback_sensitivity(*_inputs(spark, location))


def days_to_order_by_store_at(spark, location: str) -> DataFrame:
    return days_to_order_by_store(first_touch_attribution(*_inputs(spark, location)))


def normalization_gain_at(spark, location: str) -> DataFrame:
    return normalization_gain(*_inputs(spark, location))


def appointment_outcomes_at(spark, location: str) -> DataFrame:
    options, appointments = _inputs(spark, location)
    return appointment_outcomes(appointments, first_touch_attribution(options, appointments))


# Plain-SQL statements of what the reports compute, for DuckDB over the raw tables
# registered as views; built on the attribution statements and compared with the
# Spark plans by the test suite.

ATTRIBUTION_BY_STORE_SQL = f"""WITH {first_touch_ctes_sql()},
g AS (SELECT store_file, option_ref, max(CASE WHEN appt_date IS NOT NULL THEN 1 ELSE 0 END) AS m
      FROM ft GROUP BY store_file, option_ref),
r AS (SELECT store_file, sum(CAST(order_revenue AS DOUBLE)) AS rev
      FROM (SELECT DISTINCT rid, store_file, order_revenue FROM ft WHERE appt_date IS NOT NULL)
      GROUP BY store_file),
s AS (SELECT store_file, count(*) AS n_groups, sum(m) AS n_matched_groups FROM g GROUP BY store_file)
SELECT s.store_file AS store_id, s.n_groups, CAST(s.n_matched_groups AS BIGINT) AS n_matched_groups,
       coalesce(r.rev, 0.0) AS matched_revenue
FROM s LEFT JOIN r ON s.store_file IS NOT DISTINCT FROM r.store_file"""

ATTRIBUTION_BY_ORDER_MONTH_SQL = f"""WITH {first_touch_ctes_sql()},
rows AS (SELECT DISTINCT rid, order_date, appt_date IS NOT NULL AS matched FROM ft)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS n_option_rows, count(*) FILTER (WHERE matched) AS n_matched
FROM rows GROUP BY 1"""

MATCH_KEY_BREAKDOWN_SQL = f"""WITH {first_touch_ctes_sql()}
SELECT CASE WHEN coalesce(e_mail = appt_email, false) AND coalesce(telephone1 = appt_phone, false) THEN 'both'
            WHEN coalesce(e_mail = appt_email, false) THEN 'email' ELSE 'phone' END AS match_kind,
       count(*) AS n_rows
FROM ft WHERE appt_date IS NOT NULL GROUP BY 1"""

ATTRIBUTION_KEY_COVERAGE_TREND_SQL = f"""WITH {first_touch_ctes_sql()},
k AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             CASE WHEN coalesce(e_mail = appt_email, false) AND coalesce(telephone1 = appt_phone, false) THEN 'both'
                  WHEN coalesce(e_mail = appt_email, false) THEN 'email' ELSE 'phone' END AS match_kind
      FROM ft WHERE appt_date IS NOT NULL),
c AS (SELECT order_month, match_kind, count(*) AS n_rows FROM k GROUP BY ALL)
SELECT order_month, match_kind, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY order_month) AS share FROM c"""

_REPORT_CTE = f"WITH {first_touch_ctes_sql()},\nreport AS ({REPORT_SELECT_SQL})"

APPOINTMENT_REUSE_SQL = f"""{_REPORT_CTE}
SELECT appt_id, appt_date, count(DISTINCT (store_id, option_ref)) AS n_groups, count(*) AS n_rows
FROM report WHERE appt_date IS NOT NULL
GROUP BY appt_id, appt_date
HAVING count(DISTINCT (store_id, option_ref)) >= 2"""

TIED_FIRST_TOUCHES_SQL = f"""{_REPORT_CTE}
SELECT store_id, option_ref, min(appt_date) AS first_touch_date,
       count(DISTINCT appt_id) AS n_appointments, count(*) AS n_rows
FROM report WHERE appt_date IS NOT NULL
GROUP BY store_id, option_ref
HAVING count(DISTINCT appt_id) >= 2"""

LOOKBACK_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""(WITH {first_touch_ctes_sql(m)}
SELECT CAST({m} AS INTEGER) AS lookback_months, count(*) AS n_report_rows,
       count(DISTINCT CASE WHEN appt_date IS NOT NULL THEN (store_file, option_ref) END) AS n_matched_groups
FROM ft)"""
    for m in range(1, 13)
)

DAYS_TO_ORDER_BY_STORE_SQL = f"""{_REPORT_CTE},
d AS (SELECT store_id, CAST(order_date - appt_date AS INTEGER) AS days,
             row_number() OVER (PARTITION BY store_id ORDER BY order_date - appt_date) AS pos,
             count(*) OVER (PARTITION BY store_id) AS n
      FROM report WHERE appt_date IS NOT NULL)
SELECT store_id, max(n) AS n_rows, min(days) AS min_days,
       min(days) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_days, max(days) AS max_days
FROM d GROUP BY store_id"""

NORMALIZATION_GAIN_SQL = f"""WITH raw AS (
    WITH {first_touch_ctes_sql()}
    SELECT store_file, option_ref, bool_or(appt_date IS NOT NULL) AS m FROM ft GROUP BY ALL
), clean AS (
    WITH {first_touch_ctes_sql(6, CLEAN_EMAIL, CLEAN_PHONE)}
    SELECT store_file, option_ref, bool_or(appt_date IS NOT NULL) AS m FROM ft GROUP BY ALL
)
SELECT raw.store_file AS store_id, count(*) AS n_groups,
       count(*) FILTER (WHERE raw.m) AS n_matched_raw,
       count(*) FILTER (WHERE clean.m) AS n_matched_clean,
       count(*) FILTER (WHERE clean.m AND NOT raw.m) AS n_gained,
       count(*) FILTER (WHERE raw.m AND NOT clean.m) AS n_lost
FROM raw JOIN clean ON raw.store_file IS NOT DISTINCT FROM clean.store_file
                   AND raw.option_ref IS NOT DISTINCT FROM clean.option_ref
GROUP BY raw.store_file"""

APPOINTMENT_OUTCOMES_SQL = f"""{_REPORT_CTE},
a AS (SELECT DISTINCT appt_id, appt_date FROM appt WHERE appt_date >= DATE '2025-01-01'),
c AS (SELECT appt_id, appt_date, count(DISTINCT (store_id, option_ref)) AS n
      FROM report WHERE appt_date IS NOT NULL GROUP BY ALL)
SELECT a.appt_id, a.appt_date, coalesce(c.n, 0) AS n_groups, coalesce(c.n, 0) > 0 AS credited
FROM a LEFT JOIN c ON a.appt_id IS NOT DISTINCT FROM c.appt_id AND a.appt_date = c.appt_date"""
