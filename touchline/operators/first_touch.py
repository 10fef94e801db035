"""First touch with ties: each left row joined to the right rows of its group's
earliest matched date, in two passes that stay bounded on placeholder keys.

Pass 1 finds the earliest matched date of each group. The right side is reduced to one
list of dates per key first, so a key shared by millions of rows still meets each left row
once; the per-group minimum is a map-side-combined aggregation.

Pass 2 joins each left row of a matched group to the right rows on (key, that date),
rechecking the row's own window, so only rank-1 pairs are ever produced. Left rows of
groups without any match are kept once, padded with nulls; they never move by key. Rows of
a matched group that have no pair on the earliest date drop out, as they would rank behind it.

The result equals ranking the full either-key left join by date (nulls last, ties
sharing a rank) and keeping rank 1, without materialising the pairs that lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.matching import (
    KIND,
    VALUE,
    KeyPairs,
    check_disjoint,
    days_by_key,
    distinct_key_dates,
    earlier_keys_differ,
    explode_keys,
    key_at,
    lookback_condition,
)
from touchline.operators.ranking import null_safe_join

FIRST_DATE = "_first_date"
DAYS = "_days"


def earliest_match_dates(
    left: DataFrame,
    right: DataFrame,
    key_pairs: KeyPairs,
    group_cols: Sequence[str],
    event_col: str,
    anchor_col: str,
    months: int | str = 6,
) -> DataFrame:
    """One row per group with a match: ``group_cols`` and its earliest matched date."""
    lkeys = [lk for lk, _ in key_pairs]
    rkeys = [rk for _, rk in key_pairs]
    month_cols = [months] if isinstance(months, str) and months not in group_cols else []
    opt_keys = explode_keys(
        left.select(*group_cols, anchor_col, *month_cols, *lkeys).where(F.col(anchor_col).isNotNull()),
        lkeys,
    ).select(*group_cols, anchor_col, *month_cols, F.col(KIND).alias("_l_kind"), F.col(VALUE).alias("_l_value"))
    key_days = days_by_key(right, rkeys, event_col, DAYS)
    within = F.filter(DAYS, lambda day: lookback_condition(day, F.col(anchor_col), months))
    return (
        opt_keys.join(key_days, (F.col("_l_kind") == F.col(KIND)) & (F.col("_l_value") == F.col(VALUE)), "inner")
        .select(*group_cols, F.array_min(within).alias(FIRST_DATE))
        .where(F.col(FIRST_DATE).isNotNull())
        .groupBy(*group_cols)
        .agg(F.min(FIRST_DATE).alias(FIRST_DATE))
    )


def first_touch_join(
    left: DataFrame,
    right: DataFrame,
    key_pairs: KeyPairs,
    group_cols: Sequence[str],
    event_col: str,
    anchor_col: str,
    months: int | str = 6,
) -> DataFrame:
    """Rank-1 rows of the either-key lookback left join, ties kept.

    ``left`` and ``right`` must have disjoint column names. ``months`` is a constant or
    the name of a left column holding each row's lookback length. Returns the columns
    of ``left`` followed by those of ``right``.
    """
    check_disjoint(left, right)
    group_cols = list(group_cols)
    firsts = earliest_match_dates(left, right, key_pairs, group_cols, event_col, anchor_col, months)
    unmatched = null_safe_join(left, firsts, group_cols, "left").where(F.col(FIRST_DATE).isNull())

    # A row of a matched group is repeated for each of its keys and keeps only the entries
    # that pair on the earliest date. Keys are read from their columns when rows are
    # compared; they do not move twice.
    lkeys = [lk for lk, _ in key_pairs]
    rkeys = [rk for _, rk in key_pairs]
    kinds = F.array(*(F.lit(i) for i in range(len(key_pairs))))
    left_value, right_value = key_at(F.col(KIND), lkeys), key_at(F.col("_r_kind"), rkeys)
    left_long = null_safe_join(left, firsts, group_cols).withColumn(KIND, F.explode(kinds)).where(left_value.isNotNull())
    right_long = right.where(F.col(event_col).isNotNull()).withColumn("_r_kind", F.explode(kinds)).where(right_value.isNotNull())
    cond = (
        (F.col(KIND) == F.col("_r_kind"))
        & (left_value == right_value)
        & (F.col(event_col) == F.col(FIRST_DATE))
        & lookback_condition(F.col(event_col), F.col(anchor_col), months)
        & earlier_keys_differ(F.col(KIND), key_pairs)
    )
    pairs = left_long.join(right_long, cond, "inner").select(*left.columns, *right.columns)
    return pairs.unionByName(unmatched.select(*left.columns), allowMissingColumns=True)


def first_touch_left_rows(
    left: DataFrame,
    right: DataFrame,
    key_pairs: KeyPairs,
    group_cols: Sequence[str],
    event_col: str,
    anchor_col: str,
    months: int | str = 6,
    first_col: str = "first_touch_date",
) -> DataFrame:
    """The left rows that appear in the first-touch result, each exactly once.

    A row of a matched group is kept when it has a pair on the group's earliest date
    (however many tied right rows it has), with that date in ``first_col``; rows of
    groups without a match are kept with ``first_col`` null. Repeated left rows stay
    repeated. Each key is looked up once among the distinct key dates of the right side,
    so ties and placeholder keys never multiply rows.
    """
    check_disjoint(left, right)
    group_cols = list(group_cols)
    firsts = earliest_match_dates(left, right, key_pairs, group_cols, event_col, anchor_col, months)
    with_first = null_safe_join(left, firsts, group_cols, "left")
    key_dates = distinct_key_dates(right, [rk for _, rk in key_pairs], event_col)
    found = with_first
    for i, (lk, _) in enumerate(key_pairs):
        held = key_dates.where(F.col(KIND) == i).select(F.col(VALUE).alias(f"_value_{i}"), F.col(event_col).alias(f"_day_{i}"))
        found = found.join(held, (F.col(lk) == F.col(f"_value_{i}")) & (F.col(FIRST_DATE) == F.col(f"_day_{i}")), "left")
    paired = F.coalesce(*(F.col(f"_day_{i}") for i in range(len(key_pairs)))).isNotNull()
    within = lookback_condition(F.col(FIRST_DATE), F.col(anchor_col), months)
    kept = found.where(F.col(FIRST_DATE).isNull() | (paired & within))
    return kept.select(*left.columns, F.col(FIRST_DATE).alias(first_col))
