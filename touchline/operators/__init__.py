"""Reusable DataFrame operators, generic in their column names."""

from touchline.operators.first_touch import earliest_match_dates, first_touch_join
from touchline.operators.matching import left_join_any_key_lookback, match_any_key
from touchline.operators.ranking import first_touch_with_ties, null_safe_join, rank_touches

__all__ = [
    "earliest_match_dates",
    "first_touch_join",
    "left_join_any_key_lookback",
    "match_any_key",
    "first_touch_with_ties",
    "null_safe_join",
    "rank_touches",
]
