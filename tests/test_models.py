"""Learned models beat constant predictions on held-out option groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.plans import models
from touchline.plans.attribution import DEFAULT_SINCE, filter_options_since, read_inputs, report_at


def test_conversion_model_ranks_and_is_calibrated(spark, sf001):
    every = models.order_conversion_model_at(spark, sf001)
    assert every.count() == filter_options_since(read_inputs(spark, sf001, since=None)[0], DEFAULT_SINCE).count()
    scored = every.where("held_out").withColumn("label", F.col("ordered").cast("double"))
    held = scored.select("p_order", "label").toPandas()
    ranks = held["p_order"].rank()
    n_pos = int(held["label"].sum())
    n_neg = len(held) - n_pos
    auc = (ranks[held["label"] == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc > 0.55
    row = scored.agg(F.avg("label").alias("rate"), F.avg("p_order").alias("mean_p")).first()
    assert abs(row.rate - row.mean_p) < 0.03


def test_lag_model_not_worse_than_global_mean(spark, sf001):
    touched = report_at(spark, sf001).where("appt_date IS NOT NULL")
    cells = touched.select("store_id", F.quarter("order_date")).distinct().count()
    assert models.touch_to_order_lag_model_at(spark, sf001).count() == cells
    lag = models.touch_to_order_lag_model(touched.where(~models.holdout("store_id", "option_ref")))
    held = touched.where(models.holdout("store_id", "option_ref"))
    test = held.select("store_id", F.quarter("order_date").alias("season"), F.datediff("order_date", "appt_date").alias("days"))
    overall = lag.agg(F.sum(F.col("mean_days") * F.col("n_train")) / F.sum("n_train")).first()[0]
    joined = test.join(lag, ["store_id", "season"], "left")
    row = joined.agg(
        F.avg(F.abs(F.col("days") - F.coalesce("expected_days", F.lit(overall)))).alias("model"),
        F.avg(F.abs(F.col("days") - F.lit(overall))).alias("constant"),
    ).first()
    assert row.model <= row.constant
