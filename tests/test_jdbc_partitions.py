"""Partition predicates of the JDBC extract cover every row exactly once.

The predicates are evaluated by Spark SQL over the appointment table (no database is
needed): each row, including null and out-of-range ids and repeated rows, must fall
in exactly one partition.
"""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from touchline.sources.jdbc import connection_properties, partition_predicates
from touchline.sources.tables import read_web_appointments


@pytest.mark.parametrize("lower,upper,parts", [(0, 1000, 4), (5000, 6000, 7), (-10, 10, 3), (0, 2**31, 16), (3, 3, 5), (3, 4, 5), (3, 5, 2)])
def test_predicates_cover_each_row_once(spark, sf001, lower, upper, parts):
    appts = read_web_appointments(spark, sf001)
    extra = spark.createDataFrame([(None, None, None, None, None)] * 2, appts.schema)
    rows = appts.unionByName(extra)
    preds = partition_predicates("appt_id", lower, upper, parts)
    hits = reduce(lambda a, b: a + b, [F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END") for p in preds])
    counts = rows.select(hits.alias("hits")).groupBy("hits").count().collect()
    assert {r.hits for r in counts} == {1}
    assert sum(r["count"] for r in counts) == rows.count()


def test_credentials_come_from_environment(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("TOUCHLINE_JDBC_USER", "reader")
    monkeypatch.setenv("TOUCHLINE_JDBC_PASSWORD", "not-a-real-secret")
    props = connection_properties()
    assert props == {"user": "reader", "password": "not-a-real-secret"}
