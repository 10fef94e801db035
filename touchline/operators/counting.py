"""Count either-key matches day by day, without building the pairs.

A left row with the keys ``(a, b)`` matches the right rows that hold ``a``, and those that
hold ``b``, but a right row with both only once. So its matches on a day are those by the
first key, plus those by the second, minus those by the pair of both. Each of the three is
looked up in counts per key and day. A placeholder key shared by millions of rows has one
count per day, and each left row meets one row per key and day of its lookback at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.matching import lookback_condition
from touchline.operators.ranking import null_safe_join

KEY = ["_kind", "_key", "_other"]
SIGN = "_sign"


def signed_keys(rows: DataFrame, first: str, second: str) -> DataFrame:
    """Each row once per non-null key and once for the pair of both. Adds the columns of
    ``KEY`` and ``SIGN``, which is -1 for the pair."""

    def entry(kind: int, key: str, other: F.Column, sign: int) -> F.Column:
        return F.struct(F.lit(kind).alias("_kind"), F.col(key).alias("_key"), other.alias("_other"), F.lit(sign).alias(SIGN))

    entries = F.array(entry(0, first, F.lit(""), 1), entry(1, second, F.lit(""), 1), entry(2, first, F.col(second), -1))
    long = rows.select("*", F.inline(entries))
    return long.where(F.col("_key").isNotNull() & F.col("_other").isNotNull())


def matches_per_day(left: DataFrame, right_days: DataFrame, event_col: str, anchor_col: str, months: int) -> DataFrame:
    """Join signed rows of the left side with ``right_days``, one row per ``KEY`` and
    ``event_col``, on the key and within each row's lookback."""
    held = right_days.select(*(F.col(c).alias(f"_r{c}") for c in KEY), *(c for c in right_days.columns if c not in KEY))
    same = [F.col(c) == F.col(f"_r{c}") for c in KEY]
    joined = left.join(held, [*same, lookback_condition(F.col(event_col), F.col(anchor_col), months)])
    return joined.drop(*(f"_r{c}" for c in KEY))


def ranks_by_day(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    group_cols: Sequence[str],
    event_col: str,
    anchor_col: str,
    months: int,
    rank_col: str = "touch_rank",
) -> DataFrame:
    """The rank of each day among the matches of a group: ``group_cols``, ``event_col`` and
    ``rank_col``. Equal days share a rank and the next rank skips; a row with a null day
    tells the rank behind all of them. Groups without a match are left out."""
    (left_a, right_a), (left_b, right_b) = key_pairs
    asked = left.where(F.col(anchor_col).isNotNull()).groupBy(*group_cols, left_a, left_b, anchor_col).agg(F.count("*").alias("_rows"))
    days = signed_keys(right.select(event_col, right_a, right_b), right_a, right_b).groupBy(*KEY, event_col).agg(F.count("*").alias("_held"))
    met = matches_per_day(signed_keys(asked, left_a, left_b), days, event_col, anchor_col, months)
    counts = met.groupBy(*group_cols, event_col).agg(F.sum(F.col(SIGN) * F.col("_rows") * F.col("_held")).alias("_n"))
    in_order = Window.partitionBy(*group_cols).orderBy(event_col)
    so_far = F.sum("_n").over(in_order)  # at most one row per day of a group
    is_last = F.lead(event_col).over(in_order).isNull()
    day = F.struct(F.col(event_col), (F.col("_so_far") - F.col("_n") + 1).cast("int").alias(rank_col))
    behind = F.struct(F.lit(None).cast("date").alias(event_col), (F.col("_so_far") + 1).cast("int").alias(rank_col))
    ordered = counts.withColumn("_so_far", so_far).withColumn("_last", is_last)
    return ordered.select(*group_cols, F.inline(F.when(F.col("_last"), F.array(day, behind)).otherwise(F.array(day))))


def with_ranks(rows: DataFrame, ranks: DataFrame, group_cols: Sequence[str], event_col: str, rank_col: str = "touch_rank") -> DataFrame:
    """Add to each row the rank of its day; 1 where its group has no match at all."""
    found = null_safe_join(rows, ranks, [*group_cols, event_col], "left")
    return found.withColumn(rank_col, F.coalesce(rank_col, F.lit(1)))
