"""Odd inputs that earlier slipped through: made-up values, a row or two each."""

from __future__ import annotations

import pytest

from touchline import schemas
from touchline.functions.casts import cast_int
from touchline.plans.reports import lookback_sensitivity


def test_every_lookback_has_a_row_without_options(spark):
    none = [spark.createDataFrame([], s) for s in (schemas.OPTIONS, schemas.APPOINTMENTS)]
    rows = sorted(tuple(r) for r in lookback_sensitivity(*none).collect())
    assert rows == [(months, 0, 0) for months in range(1, 13)]


def test_large_ids_fail_in_any_session(spark):
    ids = spark.createDataFrame([(2**31 - 1,), (-(2**31),), (None,)], "id long")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r[0] for r in ids.select(cast_int("id")).collect()] == [2**31 - 1, -(2**31), None]
        with pytest.raises(Exception, match="not a 32-bit integer"):
            spark.createDataFrame([(2147483653,)], "id long").select(cast_int("id")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
