"""Models learned from options, appointments and the attribution report.

* Order conversion: a logistic regression (Spark ML) scoring options quoted since
  the cutoff by their chance of becoming an order. Features are known at quote time:
  store, quote month and weekday, which contact keys exist, and how many web
  appointments share a key in the six months up to the quote (placeholder keys show
  up as huge counts, which the model can learn to discount), and the quote's age at
  the end of the data (recent quotes have had less time to convert). Option groups
  are split by a hash of (store, reference): four fifths train the model; all
  options are scored, and those of the held-out fifth are marked.
* Touch-to-order lag: the expected days from first web touch to order per store and
  season (quarter of the order), a per-(store, season) mean shrunk towards the
  season's mean across stores, so a store with few attributed orders borrows
  strength from the rest. It is fitted on the same four fifths of option groups.

Both are plain aggregations, joins and Spark ML stages; no data passes through the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.matching import explode_keys
from touchline.plans.attribution import DEFAULT_SINCE, filter_appointments_since, filter_options_since, read_inputs
from touchline.plans.attribution import first_touch_attribution
from touchline.session import scratch_path

TOUCH_MONTHS = 6
HOLDOUT_FOLDS = 5


def holdout(store: str, ref: str) -> F.Column:
    """True for the held-out fifth of option groups (a stable hash split)."""
    return F.pmod(F.xxhash64(F.col(store), F.col(ref)), F.lit(HOLDOUT_FOLDS)) == 0


def _touches_before_quote(options: DataFrame, appointments: DataFrame, months: int = TOUCH_MONTHS) -> DataFrame:
    """Per (key kind, key value, quote date): appointments sharing the key within the
    ``months`` before the quote date (both ends inclusive)."""
    per_day = (
        explode_keys(appointments.where(F.col("appt_date").isNotNull()).select("appt_date", "email", "phone"), ["email", "phone"])
        .groupBy("_key_kind", "_key_value", "appt_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    wanted = (
        explode_keys(options.select("first_quote_date", "e_mail", "telephone1"), ["e_mail", "telephone1"])
        .select(F.col("_key_kind").alias("k"), F.col("_key_value").alias("v"), "first_quote_date")
        .distinct()
    )
    cond = (
        (F.col("k") == F.col("_key_kind"))
        & (F.col("v") == F.col("_key_value"))
        & (F.col("appt_date") <= F.col("first_quote_date"))
        & (F.col("appt_date") >= F.add_months(F.col("first_quote_date"), -months))
    )
    return wanted.join(per_day, cond, "left").groupBy("k", "v", "first_quote_date").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("touches")
    )


def conversion_features(options: DataFrame, appointments: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Options since the cutoff with quote-time features and the ``ordered`` label."""
    opts = filter_options_since(options, since)
    as_of = opts.agg(F.max("first_quote_date")).first()[0]
    touches = _touches_before_quote(opts, filter_appointments_since(appointments, "1900-01-01"))
    by_email = touches.where(F.col("k") == 0).select(
        F.col("v").alias("_ev"), F.col("first_quote_date").alias("_eq"), F.col("touches").alias("email_touches")
    )
    by_phone = touches.where(F.col("k") == 1).select(
        F.col("v").alias("_pv"), F.col("first_quote_date").alias("_pq"), F.col("touches").alias("phone_touches")
    )
    joined = (
        opts.join(by_email, (F.col("e_mail") == F.col("_ev")) & (F.col("first_quote_date") == F.col("_eq")), "left")
        .join(by_phone, (F.col("telephone1") == F.col("_pv")) & (F.col("first_quote_date") == F.col("_pq")), "left")
    )
    return joined.select(
        "store_file",
        "option_ref",
        "first_quote_date",
        F.coalesce(F.col("store_file"), F.lit("<none>")).alias("store_key"),
        F.month("first_quote_date").cast("double").alias("quote_month"),
        F.dayofweek("first_quote_date").cast("double").alias("quote_weekday"),
        F.col("e_mail").isNotNull().cast("double").alias("has_email"),
        F.col("telephone1").isNotNull().cast("double").alias("has_phone"),
        F.log1p(F.coalesce(F.col("email_touches"), F.lit(0)).cast("double")).alias("log_email_touches"),
        F.log1p(F.coalesce(F.col("phone_touches"), F.lit(0)).cast("double")).alias("log_phone_touches"),
        F.datediff(F.lit(as_of), "first_quote_date").cast("double").alias("quote_age_days"),
        F.col("first_order_date").isNotNull().cast("double").alias("ordered"),
    )


def order_conversion_model(options: DataFrame, appointments: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Every option since the cutoff with its learned order probability. The model is
    fitted on four fifths of the groups; ``held_out`` marks the options of the others."""
    spark, folder = options.sparkSession, scratch_path(options.sparkSession, "conversion-features")
    # Written once: every stage of the pipeline reads the features, and so does the scoring.
    conversion_features(options, appointments, since).write.parquet(folder)
    feats = spark.read.parquet(folder)
    train = feats.where(~holdout("store_file", "option_ref"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="store_key", outputCol="store_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["store_idx", "quote_month", "quote_weekday"],
                          outputCols=["store_vec", "month_vec", "weekday_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["store_vec", "month_vec", "weekday_vec", "has_email", "has_phone",
                           "log_email_touches", "log_phone_touches", "quote_age_days"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="ordered", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select(
        "store_file",
        "option_ref",
        F.col("first_quote_date").alias("quote_date"),
        vector_to_array("probability")[1].alias("p_order"),
        (F.col("ordered") == 1).alias("ordered"),
        holdout("store_file", "option_ref").alias("held_out"),
    )


def touch_to_order_lag_model(report: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Expected days from first touch to order per (store, season), learned from the
    attributed orders of ``report``; season is the quarter of the order. Cells with few
    orders lean towards the mean of their season."""
    touched = report.where(F.col("appt_date").isNotNull()).select(
        "store_id",
        F.quarter("order_date").alias("season"),
        F.datediff("order_date", "appt_date").cast("double").alias("days"),
    )
    per_cell = touched.groupBy("store_id", "season").agg(
        F.count(F.lit(1)).alias("n_train"), F.sum("days").alias("_sum")
    )
    per_season = touched.groupBy("season").agg((F.sum("days") / F.count(F.lit(1))).alias("_season_mean"))
    return per_cell.join(per_season, "season").select(
        "store_id",
        F.col("season").cast("int").alias("season"),
        "n_train",
        (F.col("_sum") / F.col("n_train")).alias("mean_days"),
        ((F.col("_sum") + F.lit(prior_weight) * F.col("_season_mean")) / (F.col("n_train") + F.lit(prior_weight))).alias(
            "expected_days"
        ),
    )


def order_conversion_model_at(spark: SparkSession, location: str) -> DataFrame:
    return order_conversion_model(*read_inputs(spark, location, since=None))


def touch_to_order_lag_model_at(spark: SparkSession, location: str) -> DataFrame:
    return touch_to_order_lag_model(first_touch_attribution(*read_inputs(spark, location)))
