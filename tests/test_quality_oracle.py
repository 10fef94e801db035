"""Data-quality profiles equal their plain-SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_bag, duckdb_views
from touchline.plans import quality as Q

CASES = [
    (Q.contact_key_quality_at, Q.CONTACT_KEY_QUALITY_SQL),
    (Q.option_date_quality_at, Q.OPTION_DATE_QUALITY_SQL),
    (Q.option_group_duplicates_at, Q.OPTION_GROUP_DUPLICATES_SQL),
    (Q.unreachable_options_at, Q.UNREACHABLE_OPTIONS_SQL),
    (Q.late_row_profile_at, Q.LATE_ROW_PROFILE_SQL),
    (Q.hot_contact_keys_at, Q.HOT_CONTACT_KEYS_SQL),
    (Q.shared_option_contacts_at, Q.SHARED_OPTION_CONTACTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, sf001, query, sql):
    con = duckdb_views(sf001)
    assert assert_same_bag(query(spark, sf001), con, sql) > 0
