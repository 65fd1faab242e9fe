"""Column expressions: dates, rounding, checked casts, genre lists and text."""

from reelhouse.functions.dates import rating_date, rating_year
from reelhouse.functions.numeric import (
    parse_double,
    parse_long,
    round_half_up,
    to_int_checked,
)

__all__ = [
    "parse_double",
    "parse_long",
    "rating_date",
    "rating_year",
    "round_half_up",
    "to_int_checked",
]
