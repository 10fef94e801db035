"""Column expressions shared by the operators and plans."""

from touchline.functions.casts import cast_float, cast_int, utc_date
from touchline.functions.dates import subtract_months, within_lookback
from touchline.functions.keys import clean_email_key, clean_phone_key, coalesce_email

__all__ = [
    "cast_float",
    "cast_int",
    "utc_date",
    "subtract_months",
    "within_lookback",
    "clean_email_key",
    "clean_phone_key",
    "coalesce_email",
]
