"""Rounding, checked narrowing casts and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    The value goes through a decimal with 14 fractional digits so that an
    average such as 1.025 (stored as 1.02499...) rounds like the exact
    fraction it stands for. Returns a double; null stays null.
    """
    v = _col(value)
    return F.round(v.cast("decimal(24,14)"), places).cast("double")


def to_int_checked(value: Column | str, what: str) -> Column:
    """Narrow a 64-bit integer to 32 bits, failing the job on overflow.

    The check does not depend on the session's ANSI setting: an id that
    does not fit raises instead of wrapping. Nulls pass through.
    """
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(v.between(INT_MIN, INT_MAX), v.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} does not fit in 32 bits: "), v.cast("string"))))
        .cast("int")
    )


def count_to_int(value: Column | str, what: str) -> Column:
    """A 64-bit count narrowed to int, failing instead of wrapping."""
    return to_int_checked(value, what)


def parse_long(text: Column | str) -> Column:
    """Text to a 64-bit integer; '5' and '5.0' give 5, unparsable text null."""
    t = F.trim(_col(text))
    return F.when(
        t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")
    ).otherwise(t.try_cast("decimal(38,10)").try_cast("bigint"))


_NUMBER = r"(?i)^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$|^[+-]?inf(inity)?$|^nan$"


def parse_double(text: Column | str) -> Column:
    """Text to a double; unparsable text gives null.

    A cast alone would also take the type suffixes and hexadecimal digits of
    program code ('4d', '0x1p2').
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))
