"""Reports over all web appointments of a customer, not only the first.

* ``shared_revenue_credit`` splits the revenue of each order among all appointments that
  led to it, so that the credits add up to real revenue.
* ``web_touch_conversion`` asks whether quotes that follow a web appointment become orders
  more often than others.
* ``appointment_funnel`` asks how many appointments are followed by a quote, and by an order.

None of them builds the pairs of options and appointments, which a shared placeholder phone
would make quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import utc_date
from touchline.functions.dates import subtract_months
from touchline.operators.counting import KEY, SIGN, matches_per_day, signed_keys
from touchline.operators.latest import earliest_day_after, latest_day_before
from touchline.operators.matching import KIND, VALUE, explode_keys
from touchline.plans.attribution import DEFAULT_MONTHS, DEFAULT_SINCE, filter_appointments_since, filter_options_since, first_touch_ctes_sql, read_inputs
from touchline.sources.tables import options_at, read_web_appointments

APPOINTMENT = ["_appt", "appt_date"]


def _appointments_by_key(appointments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct appointments (id and day) under each of their keys, and under each of the
    given ``pairs`` of an e-mail and a phone that they hold both, though perhaps in
    different rows.

    Which appointments hold both is looked up from the rarer key of a pair, so a pair with
    a placeholder costs no more than its other key.
    """
    # A null id is a value of its own, outside the range of ids.
    slim = appointments.select(F.coalesce(F.col("appt_id").cast("long"), F.lit(1 << 40)).alias("_appt"), "appt_date", "email", "phone")
    single = signed_keys(slim, "email", "phone").where("_kind < 2").select(*APPOINTMENT, *KEY).distinct()
    held = single.groupBy("_kind", "_key").agg(F.count("*").alias("_held"))

    def counts(kind: int, name: str) -> DataFrame:
        return held.where(F.col("_kind") == kind).select(F.col("_key").alias(name), F.col("_held").alias(f"_with_{name}"))

    known = pairs.join(counts(0, "email"), "email").join(counts(1, "phone"), "phone")
    by_email = F.col("_with_email") <= F.col("_with_phone")
    ways = known.select(
        "email",
        "phone",
        F.when(by_email, 0).otherwise(1).alias("_kind"),
        F.when(by_email, F.col("email")).otherwise(F.col("phone")).alias("_key"),
        F.when(by_email, 1).otherwise(0).alias("_other_kind"),
        F.when(by_email, F.col("phone")).otherwise(F.col("email")).alias("_other_key"),
    )
    through = ways.join(single.select(*APPOINTMENT, "_kind", "_key"), ["_kind", "_key"]).drop("_kind", "_key")
    others = single.select(*APPOINTMENT, F.col("_kind").alias("_other_kind"), F.col("_key").alias("_other_key"))
    both = through.join(others, [*APPOINTMENT, "_other_kind", "_other_key"], "left_semi")
    return single.unionByName(both.select(*APPOINTMENT, F.lit(2).alias("_kind"), F.col("email").alias("_key"), F.col("phone").alias("_other")))


def shared_revenue_credit(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months: int = DEFAULT_MONTHS) -> DataFrame:
    """``appt_id, appt_date, n_options, credited_revenue`` of every appointment that matches
    an option: how many option rows it matches, and the sum of its equal shares in their
    revenue. Repeated option rows each give their revenue; repeated appointment rows are
    one appointment; null revenue adds nothing."""
    ordered = filter_options_since(options, since).where(F.col("first_order_date").isNotNull())
    asked = ordered.groupBy("e_mail", "telephone1", "first_order_date").agg(
        F.count("*").alias("_rows"), F.coalesce(F.sum(F.col("order_revenue").cast("double")), F.lit(0.0)).alias("_revenue")
    )
    pairs = asked.select(F.col("e_mail").alias("email"), F.col("telephone1").alias("phone")).dropna().distinct()
    held = _appointments_by_key(filter_appointments_since(appointments, since), pairs)
    days = held.groupBy(*KEY, "appt_date").agg(F.count("*").alias("_held"))

    def met(rows: DataFrame) -> DataFrame:
        return matches_per_day(signed_keys(rows, "e_mail", "telephone1"), days, "appt_date", "first_order_date", months)

    matches = F.sum(F.col(SIGN) * F.col("_held")).alias("_matches")
    shared = met(asked).groupBy("e_mail", "telephone1", "first_order_date", "_rows", "_revenue").agg(matches)
    per_day = (
        met(shared)
        .groupBy(*KEY, "appt_date", SIGN)
        .agg(F.sum("_rows").alias("_rows"), F.sum(F.col("_revenue") / F.col("_matches")).alias("_credit"))
    )
    credited = held.join(per_day, [*KEY, "appt_date"]).groupBy(*APPOINTMENT)
    found = credited.agg(F.sum(F.col(SIGN) * F.col("_rows")).alias("n_options"), F.sum(F.col(SIGN) * F.col("_credit")).alias("credited_revenue"))
    appt_id = F.when(F.col("_appt") < 1 << 40, F.col("_appt")).cast("int").alias("appt_id")
    return found.select(appt_id, "appt_date", "n_options", "credited_revenue")


def web_touch_conversion(options: DataFrame, appointments: DataFrame, since=DEFAULT_SINCE, months: int = DEFAULT_MONTHS) -> DataFrame:
    """``quote_month, web_touch, n_options, n_orders, order_share, revenue``: how many quotes
    became orders, by whether an appointment with the same e-mail or phone lies in the
    ``months`` before the quote. Each option row counts once."""
    ordered = F.col("first_order_date").isNotNull()
    quotes = (
        filter_options_since(options, since)
        .groupBy("e_mail", "telephone1", "first_quote_date")
        .agg(
            F.count("*").alias("n_options"),
            F.count("first_order_date").alias("n_orders"),
            F.coalesce(F.sum(F.when(ordered, F.col("order_revenue").cast("double"))), F.lit(0.0)).alias("revenue"),
        )
    )
    key = [KIND, VALUE]
    asked = explode_keys(quotes, ["e_mail", "telephone1"])
    held = explode_keys(filter_appointments_since(appointments, since), ["email", "phone"])
    latest = latest_day_before(asked, held, key, "first_quote_date", "appt_date")
    touched = latest.where(F.col("appt_date") >= subtract_months("first_quote_date", months)).drop("appt_date")

    def through(kind: int, column: str) -> DataFrame:
        return touched.where(F.col(KIND) == kind).select(F.col(VALUE).alias(column), "first_quote_date", F.lit(True).alias(f"_by_{column}"))

    for kind, column in enumerate(("e_mail", "telephone1")):
        quotes = quotes.join(through(kind, column), [column, "first_quote_date"], "left")
    web_touch = F.col("_by_e_mail").isNotNull() | F.col("_by_telephone1").isNotNull()
    months_of = quotes.groupBy(F.trunc("first_quote_date", "month").alias("quote_month"), web_touch.alias("web_touch"))
    sums = months_of.agg(*(F.sum(c).alias(c) for c in ("n_options", "n_orders", "revenue")))
    return sums.select("quote_month", "web_touch", "n_options", "n_orders", (F.col("n_orders") / F.col("n_options")).alias("order_share"), "revenue")


def appointment_funnel(options: DataFrame, web_appointments: DataFrame, since=DEFAULT_SINCE, months: int = DEFAULT_MONTHS) -> DataFrame:
    """``appt_month, n_appointments, n_quoted, n_ordered``: how many web appointments are
    followed by a quote, and by an order, of somebody with the same e-mail or phone within
    ``months``. An appointment is an id with the contacts and the earliest day of the rows
    that were written last; ids are taken from the raw table, which tells when that was."""
    rows = web_appointments.where(F.col("appt_id").isNotNull())
    written = rows.groupBy("appt_id").agg(F.max("updated_at").alias("updated_at"))
    latest = rows.join(written, ["appt_id", "updated_at"], "left_semi")
    dated = latest.groupBy("appt_id").agg(F.min(utc_date("appt_at")).alias("appt_date"))
    dated = filter_appointments_since(dated, since)

    key = [KIND, VALUE]
    contacts = explode_keys(latest.select("appt_id", "email", "phone"), ["email", "phone"]).select("appt_id", *key).distinct()
    contacts = contacts.join(dated, "appt_id")
    quotes = explode_keys(filter_options_since(options, since), ["e_mail", "telephone1"])

    def followed(day: str, name: str) -> DataFrame:
        # The nearest later day decides: if it is too late, so are all others.
        nearest = earliest_day_after(contacts, quotes.where(F.col(day).isNotNull()), key, "appt_date", day)
        return nearest.where(F.col("appt_date") >= subtract_months(day, months)).select(*key, "appt_date", F.lit(1).alias(name))

    found = contacts
    for day, name in (("first_quote_date", "_quoted"), ("first_order_date", "_ordered")):
        found = found.join(followed(day, name), [*key, "appt_date"], "left")
    found = found.groupBy("appt_id").agg(F.max("_quoted").alias("_quoted"), F.max("_ordered").alias("_ordered"))
    return (
        dated.join(found, "appt_id", "left")
        .groupBy(F.trunc("appt_date", "month").alias("appt_month"))
        .agg(F.count("*").alias("n_appointments"), F.count("_quoted").alias("n_quoted"), F.count("_ordered").alias("n_ordered"))
    )


# Queries over a table folder, each taking (spark, location).


def shared_revenue_credit_at(spark: SparkSession, location: str) -> DataFrame:
    return shared_revenue_credit(*read_inputs(spark, location))


def web_touch_conversion_at(spark: SparkSession, location: str) -> DataFrame:
    return web_touch_conversion(*read_inputs(spark, location))


def appointment_funnel_at(spark: SparkSession, location: str) -> DataFrame:
    return appointment_funnel(options_at(spark, location, DEFAULT_SINCE), read_web_appointments(spark, location))


# Plain-SQL statements of what the reports compute, for DuckDB over the raw tables. They
# build every pair.

SHARED_REVENUE_CREDIT_SQL = f"""WITH {first_touch_ctes_sql()},
pairs AS (SELECT DISTINCT rid, order_revenue, appt_id, appt_date FROM joined WHERE appt_date IS NOT NULL),
shares AS (SELECT *, CAST(order_revenue AS DOUBLE) / count(*) OVER (PARTITION BY rid) AS share FROM pairs)
SELECT appt_id, appt_date, count(*) AS n_options, coalesce(sum(share), 0.0) AS credited_revenue
FROM shares GROUP BY appt_id, appt_date"""

WEB_TOUCH_CONVERSION_SQL = f"""WITH {first_touch_ctes_sql()},
quotes AS (
    SELECT o.*, EXISTS (
        SELECT 1 FROM appt a
        WHERE a.appt_date >= DATE '2025-01-01' AND (a.email = o.e_mail OR a.phone = o.telephone1)
          AND a.appt_date BETWEEN CAST(o.quote_date - INTERVAL 6 MONTH AS DATE) AND o.quote_date) AS web_touch
    FROM opt o WHERE o.quote_date >= DATE '2025-01-01')
SELECT CAST(date_trunc('month', quote_date) AS DATE) AS quote_month, web_touch, count(*) AS n_options,
       count(order_date) AS n_orders, count(order_date) / count(*) AS order_share,
       coalesce(sum(CAST(order_revenue AS DOUBLE)) FILTER (WHERE order_date IS NOT NULL), 0.0) AS revenue
FROM quotes GROUP BY ALL"""

APPOINTMENT_FUNNEL_SQL = """WITH latest AS (
    SELECT appt_id, email, phone, min(CAST(timezone('UTC', appt_at) AS DATE)) OVER (PARTITION BY appt_id) AS appt_date
    FROM (SELECT *, rank() OVER (PARTITION BY appt_id ORDER BY updated_at DESC) AS age FROM web_appointments WHERE appt_id IS NOT NULL)
    WHERE age = 1),
opt AS (
    SELECT DISTINCT e_mail, telephone1, CAST(timezone('UTC', first_quote_at) AS DATE) AS quoted, CAST(timezone('UTC', first_order_at) AS DATE) AS ordered
    FROM quote_options WHERE CAST(timezone('UTC', first_quote_at) AS DATE) >= DATE '2025-01-01'),
met AS (
    SELECT appt_id, appt_date BETWEEN CAST(quoted - INTERVAL 6 MONTH AS DATE) AND quoted AS q,
           appt_date BETWEEN CAST(ordered - INTERVAL 6 MONTH AS DATE) AND ordered AS o
    FROM latest JOIN opt ON email = e_mail OR phone = telephone1),
found AS (
    SELECT appt_id, appt_date, coalesce(bool_or(q), false) AS q, coalesce(bool_or(o), false) AS o
    FROM (SELECT DISTINCT appt_id, appt_date FROM latest WHERE appt_date >= DATE '2025-01-01') LEFT JOIN met USING (appt_id)
    GROUP BY ALL)
SELECT CAST(date_trunc('month', appt_date) AS DATE) AS appt_month, count(*) AS n_appointments,
       count(*) FILTER (WHERE q) AS n_quoted, count(*) FILTER (WHERE o) AS n_ordered
FROM found GROUP BY ALL"""
