"""Removal of contacts that privacy rules no longer allow to keep.

A row is recent when something happened on or after the limit: a quote, an order or an
appointment. Recent rows keep their contacts. Of any other row, the e-mail stays only if a
recent row of either table has the same e-mail, and the phone only if one has the same
phone, both compared cleaned. The attribution report looks at recent rows alone, so it
does not change; neither does a second purge change anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import utc_date
from touchline.functions.keys import clean_email_key, clean_phone_key, spread_nulls
from touchline.session import scratch_path
from touchline.sources.tables import read_quote_options, read_web_appointments

KEEP_SINCE = "2023-07-01"
# Dates outside these days stand for unknown ones.
FIRST_REAL_DAY, LAST_REAL_DAY = "2000-01-01", "2090-12-31"


def _recent(limit: str, *stamps: str) -> Column:
    """Whether the latest real date of a row, or else the day it was written, is recent."""
    seen = None
    for stamp in stamps:
        day = utc_date(stamp)
        real = day >= F.lit(FIRST_REAL_DAY).cast("date")
        if stamp == "first_order_at":
            real &= day <= F.lit(LAST_REAL_DAY).cast("date")
        found = F.when(real, day)
        seen = found if seen is None else F.greatest(seen, found)
    return F.coalesce(seen, utc_date("updated_at")) >= F.lit(limit).cast("date")


def purge_contacts(quote_options: DataFrame, web_appointments: DataFrame, limit: str = KEEP_SINCE) -> tuple[DataFrame, DataFrame]:
    """Both tables with all their rows and columns, outdated e-mails and phones null."""
    tables = [
        (quote_options, "e_mail", "telephone1", _recent(limit, "first_quote_at", "first_order_at")),
        (web_appointments, "email", "phone", _recent(limit, "appt_at")),
    ]

    def held(place: int, clean) -> DataFrame:
        """The distinct contacts of recent rows, by their place in ``tables``."""
        one, two = (table[0].where(table[3]).select(clean(table[place]).alias("_key")) for table in tables)
        return one.unionByName(two).where(F.col("_key").isNotNull()).distinct()

    emails, phones = held(1, clean_email_key), held(2, clean_phone_key)
    purged = []
    for rows, email, phone, recent in tables:
        found = rows.withColumn("_recent", recent)
        for column, clean, keys in ((email, clean_email_key, emails), (phone, clean_phone_key, phones)):
            asked = F.when(~F.col("_recent"), clean(column))
            found = found.withColumn("_key", spread_nulls(asked, "updated_at")).join(keys.withColumn("_held", F.col("_key")), "_key", "left")
            found = found.withColumn(column, F.when(F.col("_recent") | F.col("_held").isNotNull(), F.col(column))).drop("_key", "_held")
        purged.append(found.select(*rows.columns))
    return purged[0], purged[1]


def purged_contacts(options: DataFrame, appointments: DataFrame) -> DataFrame:
    """The contacts of both tables in one form, one row for each of theirs."""
    from_options = options.select(
        F.lit("quote_options").alias("table_name"), "store_file", "option_ref", F.lit(None).cast("long").alias("appt_id"),
        F.col("e_mail").alias("email"), F.col("telephone1").alias("phone"), "updated_at",
    )
    none = F.lit(None).cast("string")
    from_appointments = appointments.select(
        F.lit("web_appointments").alias("table_name"), none.alias("store_file"), none.alias("option_ref"), "appt_id", "email", "phone", "updated_at"
    )
    return from_options.unionByName(from_appointments)


def contact_retention_purge(spark: SparkSession, location: str, target: str, limit: str = KEEP_SINCE) -> DataFrame:
    """Write the purged tables to the folder ``target`` and return their contacts. Nothing
    else is written, so no other copy of this job holds what was removed."""
    options, appointments = purge_contacts(read_quote_options(spark, location), read_web_appointments(spark, location), limit)
    options.write.parquet(f"{target}/quote_options.parquet")
    appointments.write.parquet(f"{target}/web_appointments.parquet")
    return purged_contacts(read_quote_options(spark, target), read_web_appointments(spark, target))


def contact_retention_purge_at(spark: SparkSession, location: str) -> DataFrame:
    return contact_retention_purge(spark, location, scratch_path(spark, "purged-contacts"))


# A plain-SQL statement of the purged contacts, for DuckDB over the raw tables.

_EMAIL_SQL = "nullif(lower(trim({c})), '')"
_PHONE_SQL = (
    "nullif(CASE WHEN starts_with({c}, '+33') THEN '0' || substr(regexp_replace({c}, '[^0-9]', '', 'g'), 3) "
    "ELSE regexp_replace({c}, '[^0-9]', '', 'g') END, '')"
)

CONTACT_RETENTION_PURGE_SQL = f"""WITH dated AS (
    SELECT 'quote_options' AS table_name, store_file, option_ref, NULL::BIGINT AS appt_id, e_mail AS email, telephone1 AS phone, updated_at,
           CAST(timezone('UTC', first_quote_at) AS DATE) AS d1, CAST(timezone('UTC', first_order_at) AS DATE) AS d2
    FROM quote_options
    UNION ALL
    SELECT 'web_appointments', NULL, NULL, appt_id, email, phone, updated_at, CAST(timezone('UTC', appt_at) AS DATE), NULL
    FROM web_appointments),
rows AS (
    SELECT *, {_EMAIL_SQL.format(c='email')} AS e, {_PHONE_SQL.format(c='phone')} AS p,
           CASE WHEN coalesce(d1 >= DATE '2000-01-01', false) OR coalesce(d2 BETWEEN DATE '2000-01-01' AND DATE '2090-12-31', false)
                THEN coalesce(d1 >= DATE '2023-07-01', false) OR coalesce(d2 BETWEEN DATE '2023-07-01' AND DATE '2090-12-31', false)
                ELSE CAST(timezone('UTC', updated_at) AS DATE) >= DATE '2023-07-01' END AS recent
    FROM dated)
SELECT table_name, store_file, option_ref, appt_id,
       CASE WHEN recent OR e IN (SELECT e FROM rows WHERE recent AND e IS NOT NULL) THEN email END AS email,
       CASE WHEN recent OR p IN (SELECT p FROM rows WHERE recent AND p IS NOT NULL) THEN phone END AS phone, updated_at
FROM rows"""
