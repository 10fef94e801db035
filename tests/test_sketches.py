"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plan_rows import fixed_plans
from touchline.functions.casts import utc_date
from touchline.plans import sketches
from touchline.sources.tables import read_quote_options, read_web_appointments


def test_distinct_emails_within_error(spark, sf001):
    got = {r.store_file: r for r in sketches.approx_distinct_contacts_by_store_at(spark, sf001).collect()}
    exact = read_quote_options(spark, sf001).groupBy("store_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("e_mail").alias("d")
    )
    for r in exact.collect():
        g = got[r.store_file]
        assert g.n_rows == r.n
        assert abs(g.approx_emails - r.d) <= (3 if r.d < 50 else 0.06 * r.d)


def test_quantiles_within_rank_error(spark, sf001):
    opts = read_quote_options(spark, sf001)
    q, o = utc_date("first_quote_at"), utc_date("first_order_at")
    days = sorted(
        r[0] for r in opts.where((q >= F.lit("2025-01-01").cast("date")) & o.isNotNull()).select(F.datediff(o, q)).collect()
    )
    n = len(days)
    for r in sketches.approx_days_to_order_quantiles_at(spark, sf001).collect():
        lo = days[max(0, math.ceil((r.q - 0.01) * n) - 1)]
        hi = days[min(n - 1, math.ceil((r.q + 0.01) * n) - 1)]
        assert lo <= r.days_estimate <= hi


def _exact_counts(spark, location):
    appts = read_web_appointments(spark, location)
    entries = F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")),
    )
    vals = appts.select(F.explode(entries).alias("c")).select("c.*").where(F.col("value").isNotNull())
    return appts.count(), {(r.kind, r.value): r.n for r in vals.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n")).collect()}


def _check_heavy(got, n, exact):
    for (kind, value), f in exact.items():
        if f >= 0.001 * n:
            assert (kind, value) in got
        if f < 0.0005 * n:
            assert (kind, value) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.0005 * n


def test_heavy_keys_bounds(spark, sf001):
    n, exact = _exact_counts(spark, sf001)
    got = {(r.kind, r.value): r.est_rows for r in sketches.approx_heavy_contact_keys_at(spark, sf001).collect()}
    assert ("phone", "0000000000") in got
    _check_heavy(got, n, exact)


def test_heavy_keys_read_the_table_once(spark, sf001):
    with fixed_plans(spark):
        found = sketches.approx_heavy_contact_keys_at(spark, sf001)
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    assert "MapInPandas" not in plan


def test_heavy_keys_of_partitions_and_of_no_rows(spark, sf001):
    appts = read_web_appointments(spark, sf001).repartition(16)
    n, exact = _exact_counts(spark, sf001)
    got = {(r.kind, r.value): r.est_rows for r in sketches.approx_heavy_contact_keys(appts).collect()}
    _check_heavy(got, n, exact)
    assert sketches.approx_heavy_contact_keys(appts.limit(0)).count() == 0
