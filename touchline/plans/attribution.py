"""First-touch attribution of sales options to web appointments.

For each option quoted on or after the cutoff, find the earliest web appointment (on
or after the cutoff) that shares its e-mail or its phone, dated within the lookback
window [order date - N calendar months, order date]. Groups are (store, option
reference), nulls forming one group; every appointment on the group's earliest day
is kept (ties), and a group with no match keeps each of its option rows once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.keys import clean_email_key, clean_phone_key, coalesce_email
from touchline.operators.counting import ranks_by_day, with_ranks
from touchline.operators.first_touch import earliest_match_dates, first_touch_join, first_touch_left_rows
from touchline.operators.matching import left_join_any_key_lookback
from touchline.operators.ranking import null_safe_join
from touchline.schemas import REPORT_COLUMNS
from touchline.sources.tables import appointments_at, options_at

DEFAULT_SINCE = "2025-01-01"
DEFAULT_MONTHS = 6
GROUP_COLS = ["store_file", "option_ref"]
RAW_KEYS = [("e_mail", "email"), ("telephone1", "phone")]


def _date(value: str | dt.date):
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def filter_options_since(options: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Options quoted on or after ``since``; a null quote date drops the row."""
    return options.where(F.col("first_quote_date") >= _date(since))


def filter_appointments_since(appointments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Appointments dated on or after ``since``; a null date drops the row."""
    return appointments.where(F.col("appt_date") >= _date(since))


def project_report(joined: DataFrame) -> DataFrame:
    """The nine report columns, in export order."""
    return joined.select(
        F.col("option_ref"),
        F.col("first_quote_date").alias("quote_date"),
        F.col("first_order_date").alias("order_date"),
        F.col("order_revenue"),
        F.col("credit_accepted"),
        coalesce_email("e_mail", "email").alias("email"),
        F.col("store_file").alias("store_id"),
        F.col("appt_id"),
        F.col("appt_date"),
    )


def first_touch_rows(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int | str = DEFAULT_MONTHS,
    key_pairs=RAW_KEYS,
    group_cols=GROUP_COLS,
) -> DataFrame:
    """Rank-1 rows (option columns plus appointment columns) before projection."""
    return first_touch_join(
        filter_options_since(options, since),
        filter_appointments_since(appointments, since),
        key_pairs,
        group_cols,
        event_col="appt_date",
        anchor_col="first_order_date",
        months=months,
    )


def first_touch_option_rows(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int | str = DEFAULT_MONTHS,
    key_pairs=RAW_KEYS,
    group_cols=GROUP_COLS,
) -> DataFrame:
    """Option rows that appear in the report, once each, with ``first_touch_date``
    (null for rows of groups without a match)."""
    return first_touch_left_rows(
        filter_options_since(options, since),
        filter_appointments_since(appointments, since),
        key_pairs,
        group_cols,
        event_col="appt_date",
        anchor_col="first_order_date",
        months=months,
    )


def group_first_dates(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int | str = DEFAULT_MONTHS,
    key_pairs=RAW_KEYS,
    group_cols=GROUP_COLS,
) -> DataFrame:
    """Every option group since the cutoff with its earliest matched date (or null)."""
    opts = filter_options_since(options, since)
    firsts = earliest_match_dates(
        opts,
        filter_appointments_since(appointments, since),
        key_pairs,
        group_cols,
        event_col="appt_date",
        anchor_col="first_order_date",
        months=months,
    )
    return null_safe_join(opts.select(*group_cols).distinct(), firsts, group_cols, "left").withColumnRenamed(
        "_first_date", "first_touch_date"
    )


def first_touch_attribution(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """The attribution report over typed options and appointments, raw keys."""
    return project_report(first_touch_rows(options, appointments, since, months))


def with_clean_keys(options: DataFrame, appointments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add cleaned match keys: trimmed lower-case e-mails, national-digit phones."""
    opts = options.withColumn("_o_email_key", clean_email_key("e_mail")).withColumn(
        "_o_phone_key", clean_phone_key("telephone1")
    )
    appts = appointments.withColumn("_a_email_key", clean_email_key("email")).withColumn(
        "_a_phone_key", clean_phone_key("phone")
    )
    return opts, appts


CLEAN_KEYS = [("_o_email_key", "_a_email_key"), ("_o_phone_key", "_a_phone_key")]


def normalized_key_attribution(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Attribution matched on cleaned keys; the report still shows raw e-mails."""
    opts, appts = with_clean_keys(options, appointments)
    return project_report(first_touch_rows(opts, appts, since, months, key_pairs=CLEAN_KEYS))


def attribution_left_join(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Every matching (option, appointment) pair within the lookback, plus each
    unmatched option once, before any ranking."""
    appts = filter_appointments_since(appointments, since).select(
        "appt_id",
        "appt_date",
        F.col("phone").alias("appt_phone"),
        F.col("email").alias("appt_email"),
    )
    opts = filter_options_since(options, since).select(
        "store_file",
        "option_ref",
        F.col("first_quote_date").alias("quote_date"),
        F.col("first_order_date").alias("order_date"),
        "e_mail",
        "telephone1",
    )
    joined = left_join_any_key_lookback(
        opts,
        appts,
        [("e_mail", "appt_email"), ("telephone1", "appt_phone")],
        event_col="appt_date",
        anchor_col="order_date",
        months=months,
    )
    return joined.select(
        "store_file", "option_ref", "quote_date", "order_date", "e_mail", "telephone1",
        "appt_id", "appt_date", "appt_phone", "appt_email",
    )


def ranked_touches(
    options: DataFrame,
    appointments: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """The left join with each row's rank by appointment date within its group. The ranks
    come from counts of matches per group and day, so the pairs are built once."""
    ranks = ranks_by_day(
        filter_options_since(options, since),
        filter_appointments_since(appointments, since),
        RAW_KEYS,
        GROUP_COLS,
        event_col="appt_date",
        anchor_col="first_order_date",
        months=months,
    )
    return with_ranks(attribution_left_join(options, appointments, since, months), ranks, GROUP_COLS, "appt_date")


def read_inputs(spark: SparkSession, location: str, since: str | dt.date | None = DEFAULT_SINCE) -> tuple[DataFrame, DataFrame]:
    """Typed options and appointments from a table folder; with ``since``, rows before
    the cutoff are skipped at the Parquet scan (the plans filter them anyway)."""
    return options_at(spark, location, since), appointments_at(spark, location, since)


def report_at(spark: SparkSession, location: str) -> DataFrame:
    """The default report (cutoff 2025-01-01, six months, raw keys) from a folder."""
    return first_touch_attribution(*read_inputs(spark, location))


__all__ = [
    "REPORT_COLUMNS",
    "filter_options_since",
    "filter_appointments_since",
    "project_report",
    "first_touch_rows",
    "first_touch_attribution",
    "normalized_key_attribution",
    "attribution_left_join",
    "ranked_touches",
    "read_inputs",
    "report_at",
]


# Queries over a table folder, each taking (spark, location).


def first_touch_attribution_at(spark: SparkSession, location: str) -> DataFrame:
    """The attribution report over the tables at ``location``."""
    return report_at(spark, location)


def normalized_key_attribution_at(spark: SparkSession, location: str) -> DataFrame:
    """Attribution on cleaned keys over the tables at ``location``."""
    return normalized_key_attribution(*read_inputs(spark, location))


def attribution_left_join_at(spark: SparkSession, location: str) -> DataFrame:
    """The either-key lookback left join over the tables at ``location``."""
    return attribution_left_join(*read_inputs(spark, location))


def rank_touches_at(spark: SparkSession, location: str) -> DataFrame:
    """The ranked left join over the tables at ``location``."""
    return ranked_touches(*read_inputs(spark, location))


# Plain-SQL statements of what the attribution queries compute, for DuckDB over the
# raw tables registered as views named ``quote_options`` and ``web_appointments``.
# They are written the direct way (an ``OR`` join, ``RANK()`` per group, row numbers
# for option identity), independently of the Spark plans above, which avoid the
# ``OR`` join and the group-wide sort; the test suite compares the two.

def first_touch_ctes_sql(months: int = 6, email_key: tuple[str, str] = ("e_mail", "email"),
                      phone_key: tuple[str, str] = ("telephone1", "phone")) -> str:
    """CTEs opt, appt, joined (with touch_rank) and ft (rank-1 rows).

    ``email_key``/``phone_key`` are SQL expressions over the option row ``o`` and the
    appointment row ``a`` columns, given as (option expr, appointment expr).
    """
    (oe, ae), (op, ap) = email_key, phone_key
    return f"""
opt AS (
    SELECT row_number() OVER () AS rid, store_file,
           CAST(timezone('UTC', first_order_at) AS DATE) AS order_date,
           CAST(timezone('UTC', first_quote_at) AS DATE) AS quote_date,
           CAST(credit_accepted AS FLOAT) AS credit_accepted,
           CAST(order_revenue AS FLOAT) AS order_revenue,
           e_mail, telephone1, option_ref
    FROM quote_options
),
appt AS (
    SELECT CAST(appt_id AS INTEGER) AS appt_id,
           CAST(timezone('UTC', appt_at) AS DATE) AS appt_date, phone, email
    FROM web_appointments
),
joined AS (
    SELECT o.*, a.appt_id, a.appt_date, a.email AS appt_email, a.phone AS appt_phone,
           RANK() OVER (PARTITION BY o.store_file, o.option_ref
                        ORDER BY a.appt_date ASC NULLS LAST) AS touch_rank
    FROM (SELECT * FROM opt WHERE quote_date >= DATE '2025-01-01') o
    LEFT JOIN (SELECT * FROM appt WHERE appt_date >= DATE '2025-01-01') a
      ON ({oe.format(t='o')} = {ae.format(t='a')} OR {op.format(t='o')} = {ap.format(t='a')})
     AND a.appt_date <= o.order_date
     AND a.appt_date >= CAST(o.order_date - INTERVAL {months} MONTH AS DATE)
),
ft AS (SELECT * FROM joined WHERE touch_rank = 1)"""


CLEAN_EMAIL = (
    "nullif(lower(trim({t}.e_mail)), '')",
    "nullif(lower(trim({t}.email)), '')",
)
_PHONE_DIGITS = (
    "nullif(CASE WHEN starts_with({t}.{c}, '+33') "
    "THEN '0' || substr(regexp_replace({t}.{c}, '[^0-9]', '', 'g'), 3) "
    "ELSE regexp_replace({t}.{c}, '[^0-9]', '', 'g') END, '')"
)
CLEAN_PHONE = (
    _PHONE_DIGITS.replace("{c}", "telephone1"),
    _PHONE_DIGITS.replace("{c}", "phone"),
)

REPORT_SELECT_SQL = """SELECT option_ref, quote_date, order_date, order_revenue, credit_accepted,
       COALESCE(e_mail, appt_email) AS email, store_file AS store_id, appt_id, appt_date
FROM ft"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"WITH {first_touch_ctes_sql()}\n{REPORT_SELECT_SQL}"

NORMALIZED_KEY_ATTRIBUTION_SQL = f"WITH {first_touch_ctes_sql(6, CLEAN_EMAIL, CLEAN_PHONE)}\n{REPORT_SELECT_SQL}"

ATTRIBUTION_LEFT_JOIN_SQL = f"""WITH {first_touch_ctes_sql()}
SELECT store_file, option_ref, quote_date, order_date, e_mail, telephone1,
       appt_id, appt_date, appt_phone, appt_email
FROM joined"""

RANK_TOUCHES_SQL = f"""WITH {first_touch_ctes_sql()}
SELECT store_file, option_ref, quote_date, order_date, e_mail, telephone1,
       appt_id, appt_date, appt_phone, appt_email, CAST(touch_rank AS INTEGER) AS touch_rank
FROM joined"""
