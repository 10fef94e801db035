"""Approximate profiles that stay cheap over the full history.

* Distinct e-mails per store: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register set per store merged map-side.
* Quote-to-order day quantiles: ``percentile_approx`` (a mergeable quantile summary)
  with rank error at most n / accuracy.
* Heavy contact values: counted exactly, as counts merge map-side like a sketch does and
  the result is as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import utc_date
from touchline.sources.tables import quoted_since, read_quote_options, read_web_appointments

HEAVY_SHARE = 0.001


def approx_distinct_contacts_by_store(quote_options: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store: exact row count and approximate distinct raw e-mails."""
    return quote_options.groupBy("store_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("e_mail", rsd=rsd).cast("long").alias("approx_emails"),
    )


def approx_days_to_order_quantiles(
    quote_options: DataFrame, since: str = "2025-01-01", quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of order date minus quote date (days) since the cutoff."""
    q, o = utc_date("first_quote_at"), utc_date("first_order_at")
    days = quoted_since(quote_options, since).where(o.isNotNull()).select(F.datediff(o, q).alias("d"))
    est = days.agg(F.percentile_approx("d", list(quantiles), accuracy).alias("est"))
    return est.select(
        F.posexplode("est").alias("i", "days_estimate")
    ).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("q"),
        F.col("days_estimate").cast("double").alias("days_estimate"),
    )


def approx_heavy_contact_keys(web_appointments: DataFrame) -> DataFrame:
    """Contact values held by at least 0.1% of appointment rows, with their row counts.

    Values are counted before the shuffle, so a placeholder held by millions of rows is one
    row per task by then. All rows are counted along with the values, under a null kind, so
    the table is read once."""
    entries = F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")),
        F.struct(F.lit(None).cast("string").alias("kind"), F.lit("").alias("value")),
    )
    values = web_appointments.select(F.explode(entries).alias("_c")).select("_c.kind", "_c.value").where(F.col("value").isNotNull())
    # A filter on an aggregate stays above it, so both readers share one shuffle.
    counts = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("est_rows"), F.max(F.col("kind").isNull()).alias("_all"))
    n_rows = counts.where("_all").agg(F.max("est_rows")).scalar()
    return counts.where(~F.col("_all") & (F.col("est_rows") >= n_rows * HEAVY_SHARE)).select("kind", "value", "est_rows")


def approx_distinct_contacts_by_store_at(spark: SparkSession, location: str) -> DataFrame:
    return approx_distinct_contacts_by_store(read_quote_options(spark, location))


def approx_days_to_order_quantiles_at(spark: SparkSession, location: str) -> DataFrame:
    return approx_days_to_order_quantiles(read_quote_options(spark, location))


def approx_heavy_contact_keys_at(spark: SparkSession, location: str) -> DataFrame:
    return approx_heavy_contact_keys(read_web_appointments(spark, location))
