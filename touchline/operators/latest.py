"""As-of lookups: the nearest day of one table before or after each day of another, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_day_before(asked: DataFrame, held: DataFrame, key_cols: Sequence[str], asked_day: str, held_day: str) -> DataFrame:
    """``key_cols``, ``asked_day`` and ``held_day``: for each distinct key and day of
    ``asked``, the latest day of that key in ``held`` that is not after it, if any."""
    return _nearest_day(asked, held, key_cols, asked_day, held_day, F.asc("_day"))


def earliest_day_after(asked: DataFrame, held: DataFrame, key_cols: Sequence[str], asked_day: str, held_day: str) -> DataFrame:
    """The same with the earliest day in ``held`` that is not before the day of ``asked``."""
    return _nearest_day(asked, held, key_cols, asked_day, held_day, F.desc("_day"))


def _nearest_day(asked: DataFrame, held: DataFrame, key_cols: Sequence[str], asked_day: str, held_day: str, direction: Column) -> DataFrame:
    """The last day of ``held`` met in this ``direction`` up to each day of ``asked``.

    Both sides are reduced to distinct days per key first. So however many rows share a
    key, one task orders no more of them than there are days.
    """
    none = F.lit(None).cast("date")
    days = asked.select(*key_cols, F.col(asked_day).alias("_day")).distinct().withColumn("_held", none).withColumn("_asks", F.lit(1))
    days = days.unionByName(held.select(*key_cols, F.col(held_day).alias("_day")).distinct().withColumn("_held", F.col("_day")).withColumn("_asks", F.lit(0)))
    order = Window.partitionBy(*key_cols).orderBy(direction, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    nearest = days.withColumn("_nearest", F.last("_held", ignorenulls=True).over(order))
    return nearest.where((F.col("_asks") == 1) & F.col("_nearest").isNotNull()).select(*key_cols, F.col("_day").alias(asked_day), F.col("_nearest").alias(held_day))
