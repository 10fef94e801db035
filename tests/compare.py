"""Bag comparison of Spark results with DuckDB results of the plain-SQL statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duckdb_views(location: str, tables=("quote_options", "web_appointments", "run_transcripts")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, con, sql: str, columns: list[str] | None = None):
    """Rows of ``spark_df`` equal the rows of ``sql`` as bags (floats to 9 digits)."""
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(con.execute(sql).fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows e.g. {list(missing)[:3]}"
    )
    return sum(got.values())
