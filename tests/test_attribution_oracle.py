"""Attribution queries equal the plain-SQL statement of each, run in DuckDB.

The SQL uses the literal OR join and RANK(); the Spark plans use the long key form,
distinct key dates and count-based ranks, so agreement checks the rewrite.
"""

from __future__ import annotations

import pytest

from compare import assert_same_bag, duckdb_views
from touchline.plans import attribution as A
from touchline.plans import audit as U
from touchline.plans import reports as R
from touchline.plans import retention as P
from touchline.plans import touches as W
from touchline.schemas import REPORT_COLUMNS
from touchline.sources import tables as T

CASES = [
    (A.first_touch_attribution_at, A.FIRST_TOUCH_ATTRIBUTION_SQL),
    (A.normalized_key_attribution_at, A.NORMALIZED_KEY_ATTRIBUTION_SQL),
    (A.attribution_left_join_at, A.ATTRIBUTION_LEFT_JOIN_SQL),
    (A.rank_touches_at, A.RANK_TOUCHES_SQL),
    (R.attribution_by_store_at, R.ATTRIBUTION_BY_STORE_SQL),
    (R.attribution_by_order_month_at, R.ATTRIBUTION_BY_ORDER_MONTH_SQL),
    (R.match_key_breakdown_at, R.MATCH_KEY_BREAKDOWN_SQL),
    (R.attribution_key_coverage_trend_at, R.ATTRIBUTION_KEY_COVERAGE_TREND_SQL),
    (R.appointment_reuse_at, R.APPOINTMENT_REUSE_SQL),
    (R.tied_first_touches_at, R.TIED_FIRST_TOUCHES_SQL),
    (R.lookback_sensitivity_at, R.LOOKBACK_SENSITIVITY_SQL),
    (R.days_to_order_by_store_at, R.DAYS_TO_ORDER_BY_STORE_SQL),
    (R.normalization_gain_at, R.NORMALIZATION_GAIN_SQL),
    (R.appointment_outcomes_at, R.APPOINTMENT_OUTCOMES_SQL),
    (W.shared_revenue_credit_at, W.SHARED_REVENUE_CREDIT_SQL),
    (W.web_touch_conversion_at, W.WEB_TOUCH_CONVERSION_SQL),
    (W.appointment_funnel_at, W.APPOINTMENT_FUNNEL_SQL),
    (P.contact_retention_purge_at, P.CONTACT_RETENTION_PURGE_SQL),
    (U.attribution_report_changes_at, U.ATTRIBUTION_REPORT_CHANGES_SQL),
    (U.report_reconciliation_at, U.REPORT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, sf001, query, sql):
    con = duckdb_views(sf001)
    assert assert_same_bag(query(spark, sf001), con, sql) > 0


def test_report_schema(spark, sf0001):
    df = A.first_touch_attribution_at(spark, sf0001)
    assert df.columns == REPORT_COLUMNS
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "date", "date", "float", "float", "string", "string", "int", "date",
    ]


@pytest.mark.parametrize(
    "query,sql",
    [(T.load_options_at, T.LOAD_OPTIONS_SQL), (T.load_appointments_at, T.LOAD_APPOINTMENTS_SQL)],
    ids=["load_options", "load_appointments"],
)
def test_loaders_match_expected_sql(spark, sf001, query, sql):
    con = duckdb_views(sf001)
    assert assert_same_bag(query(spark, sf001), con, sql) > 0


def test_appointment_id_out_of_range_fails(spark):
    from touchline import schemas

    raw = spark.createDataFrame([(2**31, None, None, None, None)], schemas.WEB_APPOINTMENTS)
    with pytest.raises(Exception):
        T.load_appointments(raw).collect()
