"""Strict casts. They rely on ANSI mode, so a malformed value fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, time of day dropped.

    Computed from the epoch microseconds, so the result does not depend on the
    session time zone. Strings are cast to timestamp first (strictly).
    """
    ts = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(ts.cast("timestamp"))
    day_start = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((day_start / F.lit(_MICROS_PER_DAY)).cast("int"))


def cast_float(col: Column | str) -> Column:
    """Nearest 32-bit float of a value; a malformed string fails under ANSI mode."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("float")


def cast_int(col: Column | str) -> Column:
    """32-bit integer; out-of-range or malformed values fail in any session."""
    c = F.col(col) if isinstance(col, str) else col
    fits = F.coalesce(c.cast("double").between(-(2.0**31), 2.0**31 - 1), F.lit(False))
    problem = F.raise_error(F.concat(F.lit("not a 32-bit integer: "), c.cast("string"))).cast("int")
    return F.when(c.isNull() | fits, c.cast("int")).otherwise(problem)
