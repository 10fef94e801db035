"""Either-key matching: pairs whose first keys are equal, or whose second keys are, ...

A literal ``a.k1 = b.k1 OR a.k2 = b.k2`` condition has no top-level equality, so Spark
can only plan it as a nested-loop join that compares every row with every row. The
operators here express the same bag of pairs as one equi-join over a *long* key form:
each row is exploded into one ``(kind, value)`` entry per non-null key, the join runs
on ``(kind, value)``, and a pair found through key ``i`` is kept only when no earlier
key ``j < i`` is also equal. That makes the branches disjoint, so a pair matching on
several keys appears once, while repeated input rows stay repeated.

Keys are compared as given (callers pass cleaned key columns when they want cleaning).
Null keys never match; empty strings do.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import subtract_months

KIND = "_key_kind"
VALUE = "_key_value"

KeyPairs = Sequence[tuple[str, str]]


def months_expr(months: int | str) -> Column | int:
    """A lookback length given either as a constant or as a column name."""
    return F.col(months) if isinstance(months, str) else months


def lookback_condition(event: Column, anchor: Column, months: int | str) -> Column:
    """anchor - months <= event <= anchor (calendar months, month-end clamped)."""
    lower = F.add_months(anchor, -months_expr(months)) if isinstance(months, str) else subtract_months(anchor, months)
    return (event >= lower) & (event <= anchor)


def check_disjoint(left: DataFrame, right: DataFrame) -> None:
    both = set(left.columns) & set(right.columns)
    if both:
        raise ValueError(f"left and right share column names {sorted(both)}; rename them first")


def explode_keys(df: DataFrame, key_cols: Sequence[str], kind: str = KIND, value: str = VALUE) -> DataFrame:
    """One row per (input row, non-null key): adds ``kind`` (key index) and ``value``."""
    entries = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("string").alias("v")) for i, c in enumerate(key_cols)])
    tmp = "_key_entry"
    return (
        df.withColumn(tmp, F.explode(entries))
        .withColumn(kind, F.col(f"{tmp}.k"))
        .withColumn(value, F.col(f"{tmp}.v"))
        .drop(tmp)
        .where(F.col(value).isNotNull())
    )


def earlier_keys_differ(kind: Column, key_pairs: KeyPairs) -> Column:
    """True unless some key before ``kind`` is also equal (null-equal counts as unequal)."""
    expr = None
    for i in range(1, len(key_pairs)):
        differ = reduce(
            lambda a, b: a & b,
            [~F.coalesce(F.col(lk) == F.col(rk), F.lit(False)) for lk, rk in key_pairs[:i]],
        )
        expr = (F.when(kind == i, differ) if expr is None else expr.when(kind == i, differ))
    return F.lit(True) if expr is None else expr.otherwise(F.lit(True))


def distinct_key_dates(right: DataFrame, right_keys: Sequence[str], event_col: str) -> DataFrame:
    """Distinct (key kind, key value, event date) of the right side.

    This bounds the fan-out of a placeholder key: however many rows share a value,
    it contributes at most one entry per day. ``distinct`` aggregates map-side
    before its shuffle, so a hot value is reduced before it moves.
    """
    slim = right.select(event_col, *right_keys).where(F.col(event_col).isNotNull())
    return explode_keys(slim, right_keys).select(KIND, VALUE, event_col).distinct()


def days_by_key(right: DataFrame, right_keys: Sequence[str], event_col: str, days: str) -> DataFrame:
    """One row per (key kind, key value) of the right side, its distinct event dates listed in
    ``days``. However many rows share a value, its list is no longer than the calendar."""
    slim = right.select(event_col, *right_keys).where(F.col(event_col).isNotNull())
    return explode_keys(slim, right_keys).groupBy(KIND, VALUE).agg(F.collect_set(event_col).alias(days))


def key_at(kind: Column, key_cols: Sequence[str]) -> Column:
    """The value of the key with the number ``kind``."""
    return F.coalesce(*(F.when(kind == i, F.col(c).cast("string")) for i, c in enumerate(key_cols)))


def match_any_key(
    left: DataFrame,
    right: DataFrame,
    key_pairs: KeyPairs,
    extra: Column | None = None,
) -> DataFrame:
    """Inner pairs of ``left`` and ``right`` that agree on any key pair.

    ``key_pairs`` lists (left column, right column). ``extra`` is an optional residual
    condition over the (disjoint) column names of both sides. Returns all columns of
    both sides; a pair equal on several keys appears once.
    """
    check_disjoint(left, right)
    lkeys = [lk for lk, _ in key_pairs]
    rkeys = [rk for _, rk in key_pairs]
    l_long = explode_keys(left, lkeys)
    r_long = explode_keys(right, rkeys, kind="_r_kind", value="_r_value")
    cond = (F.col(KIND) == F.col("_r_kind")) & (F.col(VALUE) == F.col("_r_value"))
    cond = cond & earlier_keys_differ(F.col(KIND), key_pairs)
    if extra is not None:
        cond = cond & extra
    return l_long.join(r_long, cond, "inner").drop(KIND, VALUE, "_r_kind", "_r_value")


def left_join_any_key_lookback(
    left: DataFrame,
    right: DataFrame,
    key_pairs: KeyPairs,
    event_col: str,
    anchor_col: str,
    months: int | str = 6,
) -> DataFrame:
    """Left outer either-key join within a lookback window.

    Every matching (left row, right row) pair with ``anchor - months <= event <=
    anchor``, plus each left row with no match once, its right columns null.

    Unmatched rows come from one anti join per key against the distinct key dates
    of the right side, which keeps a placeholder key from multiplying work.
    """
    check_disjoint(left, right)
    pairs = match_any_key(
        left, right, key_pairs, lookback_condition(F.col(event_col), F.col(anchor_col), months)
    )
    key_dates = distinct_key_dates(right, [rk for _, rk in key_pairs], event_col)
    unmatched = left
    for i, (lk, _) in enumerate(key_pairs):
        kd = key_dates.where(F.col(KIND) == i).drop(KIND)
        cond = (F.col(lk) == F.col(VALUE)) & lookback_condition(F.col(event_col), F.col(anchor_col), months)
        unmatched = unmatched.join(kd, cond, "left_anti")
    return pairs.unionByName(unmatched, allowMissingColumns=True)
