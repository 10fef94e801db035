"""Physical plan checks: no nested-loop or Cartesian join, no Python in the hot path."""

from __future__ import annotations

from plan_rows import fixed_plans, operators
from touchline.plans import attribution as A
from touchline.plans import quality, reports, sketches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_nested_loop_or_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(A.first_touch_attribution_at(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_scan_prunes_columns_and_pushes_cutoff(spark, sf001):
    plan = _plan(A.first_touch_attribution_at(spark, sf001))
    assert "updated_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert sum("GreaterThanOrEqual(first_quote_at,2025-01-01" in line for line in pushed) > 0
    assert sum("GreaterThanOrEqual(appt_at,2025-01-01" in line for line in pushed) > 0


def test_cutoffs_of_profiles_reach_the_scan(spark, sf001):
    for query in (quality.unreachable_options_at, sketches.approx_days_to_order_quantiles_at):
        assert "GreaterThanOrEqual(first_quote_at,2025-" in _plan(query(spark, sf001))


def test_store_report_plans_the_first_dates_once(spark, sf001):
    with fixed_plans(spark):
        found = operators(reports.attribution_by_store_at(spark, sf001))
    # Matching days, the group's first one, and one lookup per key.
    assert found["Join"] == 4
