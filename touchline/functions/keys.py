"""Contact-key expressions: the report's e-mail and cleaned match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coalesce_email(primary: Column | str, fallback: Column | str) -> Column:
    """The option's e-mail, or the appointment's when it is null (empty stays empty)."""
    return F.coalesce(_col(primary), _col(fallback))


def clean_email_key(col: Column | str) -> Column:
    """E-mail match key: surrounding white space removed, Unicode lower case.

    Null when the cleaned value is empty, so it never matches.
    """
    cleaned = F.lower(F.regexp_replace(_col(col), r"(?U)^\s+|\s+$", ""))
    return F.when(F.length(cleaned) > 0, cleaned)


def spread_nulls(key: Column, *columns: str) -> Column:
    """A text key for a left join, with values that match nothing in place of nulls. They
    vary with ``columns``, so that rows without a key do not all meet in one task."""
    return F.coalesce(key, F.concat(F.lit("\0"), F.xxhash64(*columns).cast("string")))


def clean_phone_key(col: Column | str) -> Column:
    """Phone match key: ASCII digits only, with an international '+33' read as '0'.

    Null when no digit remains, so it never matches.
    """
    c = _col(col)
    digits = F.regexp_replace(c, r"[^0-9]", "")
    national = F.when(c.startswith("+33"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(F.length(national) > 0, national)
