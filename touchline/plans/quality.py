"""Data-quality profiles of the option and appointment tables.

Each profile is one scan with conditional counts, aggregated map-side; the counts of
several checks or columns are computed together and unpivoted afterwards, so a
profile never rescans a table per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import utc_date
from touchline.sources.tables import quoted_since, read_quote_options, read_web_appointments

PLACEHOLDER_PHONE = "0000000000"
_WS_EDGE = r"(?U)^\s|\s$"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def contact_key_quality(quote_options: DataFrame, web_appointments: DataFrame) -> DataFrame:
    """Per contact column: nulls, empty strings, padding, placeholders, non-canonical values.

    E-mails are canonical when trimmed and lower-case; phones when exactly ten ASCII
    digits.
    """

    def profile(df: DataFrame, table: str, column: str, kind: str) -> list:
        c = F.col(column)
        present = c.isNotNull() & (c != "")
        if kind == "email":
            not_canonical = present & (c != F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))
            placeholder = F.lit(False)
        else:
            not_canonical = present & ~c.rlike(r"\A[0-9]{10}\z")
            placeholder = c == PLACEHOLDER_PHONE
        return [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                _count_if(c.isNull()).alias("n_null"),
                _count_if(c == "").alias("n_empty"),
                _count_if(present & c.rlike(_WS_EDGE)).alias("n_padded"),
                _count_if(placeholder).alias("n_placeholder"),
                _count_if(not_canonical).alias("n_not_canonical"),
            )
        ]

    opts = quote_options.agg(
        *profile(quote_options, "quote_options", "e_mail", "email"),
        *profile(quote_options, "quote_options", "telephone1", "phone"),
    )
    appts = web_appointments.agg(
        *profile(web_appointments, "web_appointments", "email", "email"),
        *profile(web_appointments, "web_appointments", "phone", "phone"),
    )

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*df.columns)).alias("p")).select("p.*")

    return rows(opts).unionByName(rows(appts))


def option_date_quality(quote_options: DataFrame) -> DataFrame:
    """Option rows failing each date or amount check (a row may fail several)."""
    q = utc_date("first_quote_at")
    o = utc_date("first_order_at")
    rev = F.col("order_revenue")
    credit = F.col("credit_accepted")
    checks = {
        "quote_null": F.col("first_quote_at").isNull(),
        "quote_before_2000": q < F.lit(dt.date(2000, 1, 1)),
        "order_after_2090": o > F.lit(dt.date(2090, 12, 31)),
        "order_before_quote": o < q,
        "revenue_negative": rev < 0,
        "revenue_without_order": rev.isNotNull() & F.col("first_order_at").isNull(),
        "credit_over_revenue": credit > rev,
    }
    counts = quote_options.agg(*[_count_if(cond).alias(name) for name, cond in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "n_rows")


def option_group_duplicates(quote_options: DataFrame) -> DataFrame:
    """(store, reference) groups held by two or more rows, with how many of those rows
    are distinct and how many distinct contact pairs they carry (nulls equal)."""
    all_cols = quote_options.columns
    return (
        quote_options.groupBy("store_file", "option_ref")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*all_cols)).alias("n_distinct_rows"),
            F.count_distinct(F.struct("e_mail", "telephone1")).alias("n_distinct_contacts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def unreachable_options(quote_options: DataFrame, since: str = "2025-01-01") -> DataFrame:
    """Per store: options since the cutoff with no contact key or no order date."""
    opts = quoted_since(quote_options, since)
    no_contact = F.col("e_mail").isNull() & F.col("telephone1").isNull()
    no_order = F.col("first_order_at").isNull()
    return opts.groupBy("store_file").agg(
        F.count(F.lit(1)).alias("n_options"),
        _count_if(no_contact).alias("n_no_contact"),
        _count_if(no_order).alias("n_no_order"),
        _count_if(no_contact | no_order).alias("n_unreachable"),
    )


def _lag_bucket(lag: F.Column) -> F.Column:
    return (
        F.when(lag.isNull(), "no_event_date")
        .when(lag < 0, "before")
        .when(lag <= 1, "0-1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 90, "31-90")
        .otherwise("91+")
    )


def late_row_profile(quote_options: DataFrame, web_appointments: DataFrame) -> DataFrame:
    """Rows per (table, lag bucket) of warehouse write date minus business date."""
    opt_event = F.greatest(utc_date("first_quote_at"), utc_date("first_order_at"))
    opts = quote_options.select(
        F.lit("quote_options").alias("table_name"),
        _lag_bucket(F.datediff(utc_date("updated_at"), opt_event)).alias("bucket"),
    )
    appts = web_appointments.select(
        F.lit("web_appointments").alias("table_name"),
        _lag_bucket(F.datediff(utc_date("updated_at"), utc_date("appt_at"))).alias("bucket"),
    )
    return opts.unionByName(appts).groupBy("table_name", "bucket").agg(F.count(F.lit(1)).alias("n_rows"))


def _contact_values(df: DataFrame, email_col: str, phone_col: str, extra: list[str]) -> DataFrame:
    entries = F.array(
        F.struct(F.lit("email").alias("kind"), F.col(email_col).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col(phone_col).alias("value")),
    )
    return (
        df.select(*extra, F.explode(entries).alias("_c"))
        .select(*extra, "_c.kind", "_c.value")
        .where(F.col("value").isNotNull())
    )


def hot_contact_keys(web_appointments: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` contact values carried by most appointment rows (a top-k report)."""
    counts = (
        _contact_values(web_appointments, "email", "phone", [])
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("n_appointments"))
    )
    return counts.orderBy(F.desc("n_appointments"), "kind", "value").limit(top)


def shared_option_contacts(quote_options: DataFrame, min_groups: int = 20) -> DataFrame:
    """Contact values used by at least ``min_groups`` distinct option groups."""
    per_group = (
        _contact_values(quote_options, "e_mail", "telephone1", ["store_file", "option_ref"])
        .select("kind", "value", "store_file", "option_ref")
        .distinct()
    )
    return (
        per_group.groupBy("kind", "value")
        .agg(
            F.count(F.lit(1)).alias("n_groups"),
            F.count_distinct(F.struct("store_file")).alias("n_stores"),
        )
        .where(F.col("n_groups") >= min_groups)
    )


# Queries over a table folder, each taking (spark, location).


def contact_key_quality_at(spark: SparkSession, location: str) -> DataFrame:
    return contact_key_quality(read_quote_options(spark, location), read_web_appointments(spark, location))


def option_date_quality_at(spark: SparkSession, location: str) -> DataFrame:
    return option_date_quality(read_quote_options(spark, location))


def option_group_duplicates_at(spark: SparkSession, location: str) -> DataFrame:
    return option_group_duplicates(read_quote_options(spark, location))


def unreachable_options_at(spark: SparkSession, location: str) -> DataFrame:
    return unreachable_options(read_quote_options(spark, location))


def late_row_profile_at(spark: SparkSession, location: str) -> DataFrame:
    return late_row_profile(read_quote_options(spark, location), read_web_appointments(spark, location))


def hot_contact_keys_at(spark: SparkSession, location: str) -> DataFrame:
    return hot_contact_keys(read_web_appointments(spark, location))


def shared_option_contacts_at(spark: SparkSession, location: str) -> DataFrame:
    return shared_option_contacts(read_quote_options(spark, location))


# Plain-SQL statements of the same profiles, for DuckDB over the raw tables.

CONTACT_KEY_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty,
       count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s|\\s$')) AS n_padded,
       count(*) FILTER (WHERE {'false' if k == 'email' else c + " = '0000000000'"}) AS n_placeholder,
       count(*) FILTER (WHERE {c} <> '' AND {
           f"{c} <> lower(trim({c}))" if k == 'email' else f"NOT regexp_full_match({c}, '[0-9]{{10}}')"
       }) AS n_not_canonical
FROM {t}"""
    for t, c, k in [
        ("quote_options", "e_mail", "email"),
        ("quote_options", "telephone1", "phone"),
        ("web_appointments", "email", "email"),
        ("web_appointments", "phone", "phone"),
    ]
)

OPTION_DATE_QUALITY_SQL = """WITH o AS (
    SELECT CAST(timezone('UTC', first_quote_at) AS DATE) AS q, CAST(timezone('UTC', first_order_at) AS DATE) AS d,
           first_quote_at, first_order_at, order_revenue, credit_accepted FROM quote_options)
SELECT 'quote_null', count(*) FILTER (WHERE first_quote_at IS NULL) FROM o UNION ALL
SELECT 'quote_before_2000', count(*) FILTER (WHERE q < DATE '2000-01-01') FROM o UNION ALL
SELECT 'order_after_2090', count(*) FILTER (WHERE d > DATE '2090-12-31') FROM o UNION ALL
SELECT 'order_before_quote', count(*) FILTER (WHERE d < q) FROM o UNION ALL
SELECT 'revenue_negative', count(*) FILTER (WHERE order_revenue < 0) FROM o UNION ALL
SELECT 'revenue_without_order', count(*) FILTER (WHERE order_revenue IS NOT NULL AND first_order_at IS NULL) FROM o UNION ALL
SELECT 'credit_over_revenue', count(*) FILTER (WHERE credit_accepted > order_revenue) FROM o"""

OPTION_GROUP_DUPLICATES_SQL = """WITH g AS (
    SELECT store_file, option_ref, count(*) AS n_rows FROM quote_options GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT store_file, option_ref, count(*) AS n FROM (SELECT DISTINCT * FROM quote_options) GROUP BY ALL),
c AS (SELECT store_file, option_ref, count(*) AS n
      FROM (SELECT DISTINCT store_file, option_ref, e_mail, telephone1 FROM quote_options) GROUP BY ALL)
SELECT g.store_file, g.option_ref, g.n_rows, r.n AS n_distinct_rows, c.n AS n_distinct_contacts
FROM g JOIN r ON g.store_file IS NOT DISTINCT FROM r.store_file AND g.option_ref IS NOT DISTINCT FROM r.option_ref
       JOIN c ON g.store_file IS NOT DISTINCT FROM c.store_file AND g.option_ref IS NOT DISTINCT FROM c.option_ref"""

UNREACHABLE_OPTIONS_SQL = """SELECT store_file, count(*) AS n_options,
       count(*) FILTER (WHERE e_mail IS NULL AND telephone1 IS NULL) AS n_no_contact,
       count(*) FILTER (WHERE first_order_at IS NULL) AS n_no_order,
       count(*) FILTER (WHERE (e_mail IS NULL AND telephone1 IS NULL) OR first_order_at IS NULL) AS n_unreachable
FROM quote_options WHERE CAST(timezone('UTC', first_quote_at) AS DATE) >= DATE '2025-01-01'
GROUP BY store_file"""

LATE_ROW_PROFILE_SQL = """WITH l AS (
    SELECT 'quote_options' AS table_name,
           CAST(timezone('UTC', updated_at) AS DATE) - greatest(CAST(timezone('UTC', first_quote_at) AS DATE),
                                                             CAST(timezone('UTC', first_order_at) AS DATE)) AS lag
    FROM quote_options
    UNION ALL
    SELECT 'web_appointments', CAST(timezone('UTC', updated_at) AS DATE) - CAST(timezone('UTC', appt_at) AS DATE)
    FROM web_appointments)
SELECT table_name, CASE WHEN lag IS NULL THEN 'no_event_date' WHEN lag < 0 THEN 'before' WHEN lag <= 1 THEN '0-1'
       WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*) AS n_rows
FROM l GROUP BY ALL"""

HOT_CONTACT_KEYS_SQL = """WITH v AS (
    SELECT 'email' AS kind, email AS value FROM web_appointments WHERE email IS NOT NULL
    UNION ALL SELECT 'phone', phone FROM web_appointments WHERE phone IS NOT NULL)
SELECT kind, value, count(*) AS n_appointments FROM v GROUP BY ALL
ORDER BY n_appointments DESC, kind, value LIMIT 20"""

SHARED_OPTION_CONTACTS_SQL = """WITH v AS (
    SELECT DISTINCT 'email' AS kind, e_mail AS value, store_file, option_ref FROM quote_options WHERE e_mail IS NOT NULL
    UNION SELECT DISTINCT 'phone', telephone1, store_file, option_ref FROM quote_options WHERE telephone1 IS NOT NULL)
SELECT kind, value, count(*) AS n_groups,
       count(DISTINCT store_file) + max(CASE WHEN store_file IS NULL THEN 1 ELSE 0 END) AS n_stores
FROM v GROUP BY ALL HAVING count(*) >= 20"""
