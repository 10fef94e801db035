"""Partitioned extracts from a remote database over JDBC.

Credentials and URLs come from the caller (or the caller's environment); nothing is
stored in code. A partitioned read is expressed as explicit WHERE predicates, one per
partition, whose union covers every row exactly once: the first range also takes
values below the lower bound and nulls, the last takes values at or above the upper
bound. The source query is wrapped as a derived table so that Spark still prunes its
columns and pushes filters into it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def partition_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``num_partitions`` ranges, covering
    nulls and values outside [lower, upper) in the first and last ranges."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if num_partitions == 1 or upper <= lower:
        return ["1 = 1"]
    step = max(1, (upper - lower) // num_partitions)
    bounds = [lower + i * step for i in range(1, num_partitions)]
    bounds = sorted(set(b for b in bounds if lower < b < upper))
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def connection_properties(prefix: str = "TOUCHLINE_JDBC", extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """JDBC properties from ``<prefix>_USER``, ``<prefix>_PASSWORD`` and
    ``<prefix>_DRIVER`` environment variables, plus ``extra``."""
    props = {}
    for key in ("user", "password", "driver"):
        value = os.environ.get(f"{prefix}_{key.upper()}")
        if value:
            props[key] = value
    props.update(extra or {})
    return props


def source_remote_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of ``query`` on the database at ``url``, read in parallel when a
    partitioning column and bounds are given. The result is the same bag of rows
    whatever the partitioning."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    table = f"({query}) src"
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        raise ValueError("a partitioned read needs lower_bound and upper_bound")
    preds = partition_predicates(partition_column, int(lower_bound), int(upper_bound), num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)
