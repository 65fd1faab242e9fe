"""Ratings per movie over periods of 1, 2, 4, ... days, so that any start date needs few of them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The longest periods have 2**14 days, about 45 years.
TOP_LEVEL = 14


def period_counts(changes: DataFrame) -> DataFrame:
    """(level, period, movie_id, rating, facts) of changes (rating_date, movie_id, rating, n).

    A period of level k covers 2**k days; its number is the day's number since
    1970, divided by that and rounded down. Below the top level only odd periods
    are made: from an even one on, the longer period that it begins is read instead.
    """
    per_day = changes.groupBy(F.unix_date("rating_date").alias("day"), "movie_id", "rating").agg(F.sum("n").alias("n"))
    periods = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("day", k).alias("period")) for k in range(TOP_LEVEL + 1)])
    leveled = per_day.select(F.explode(periods).alias("p"), "movie_id", "rating", "n")
    leveled = leveled.where((F.col("p.level") == TOP_LEVEL) | (F.col("p.period").bitwiseAND(1) == 1))
    grouped = leveled.groupBy("p.level", "p.period", "movie_id", "rating").agg(F.sum("n").alias("facts"))
    return grouped.where("facts <> 0")


def periods_since(since: dt.date) -> tuple[list[tuple[int, int]], int]:
    """The periods that cover all days from a date on: (level, period) pairs, one a
    level at most, and the first of all further periods of the top level."""
    day, found = (since - dt.date(1970, 1, 1)).days, []
    for level in range(TOP_LEVEL):
        if day >> level & 1:
            found.append((level, day >> level))
            day += 1 << level
    return found, day >> TOP_LEVEL


def in_periods_since(since: dt.date) -> Column:
    """Whether a row of ``period_counts`` is among the periods from a date on."""
    pairs, top = periods_since(since)
    conditions = [(F.col("level") == level) & (F.col("period") == period) for level, period in pairs]
    return reduce(Column.__or__, conditions, (F.col("level") == TOP_LEVEL) & (F.col("period") >= top))
