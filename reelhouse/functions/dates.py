"""Calendar days from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def rating_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds value.

    Pure integer arithmetic, so the session time zone plays no part and
    negative epochs land on the previous day (-1 is 1969-12-31).
    """
    ts = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    days = (ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def rating_year(day: Column | str) -> Column:
    """Calendar year of a date, as an int."""
    d = F.col(day) if isinstance(day, str) else day
    return F.year(d).cast("int")
