"""Calendar-month lookback windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subtract_months(col: Column | str, months: int = 6) -> Column:
    """The date ``months`` calendar months earlier, clamped to the month end.

    ``add_months`` keeps the day of month where it exists and otherwise takes the
    last day of the month (2025-08-31 minus 6 months is 2025-02-28).
    """
    return F.add_months(_col(col), -months)


def within_lookback(event_date: Column | str, anchor_date: Column | str, months: int = 6) -> Column:
    """True when anchor - months <= event <= anchor, both ends inclusive.

    Null when either date is null, so a null anchor matches nothing.
    """
    event, anchor = _col(event_date), _col(anchor_date)
    return (event >= subtract_months(anchor, months)) & (event <= anchor)
