"""Ranking within groups, ties sharing a rank and null dates last.

``rank() OVER (PARTITION BY group ORDER BY date)`` would sort each group inside one
task; a single hot group (for example every option of a large store with a null
reference) would then land in one task whole. The rank only depends on how many rows
of the group have an earlier date, so it is computed from per-(group, date) counts:
those are aggregated map-side, ranked with a window over at most one row per distinct
date of a group, and joined back. Group keys may be null and are matched null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with nulls equal to nulls; the right copies of ``cols`` are dropped."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{c}" for c in cols])


def rank_touches(df: DataFrame, group_cols: Sequence[str], order_col: str, rank_col: str = "touch_rank") -> DataFrame:
    """Add ``rank_col``: 1 + rows of the group with a strictly earlier ``order_col``.

    Rows with equal dates share a rank and the next rank skips; all rows with a null
    date share the rank after every dated row of the group.
    """
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, order_col).agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy(*group_cols)
        .orderBy(F.col(order_col).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.select(
        *group_cols,
        order_col,
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return null_safe_join(df, ranks, [*group_cols, order_col])


def first_touch_with_ties(df: DataFrame, group_cols: Sequence[str], order_col: str) -> DataFrame:
    """Every rank-1 row of each group: all rows on the group's earliest date, or every
    row of the group when none is dated."""
    ranked = rank_touches(df, group_cols, order_col, rank_col="_rank")
    return ranked.where(F.col("_rank") == 1).drop("_rank")
