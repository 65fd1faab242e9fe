"""Which rows share a file, when a table is looked up by either of two columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_points(rows: DataFrame, column: str, parts: int) -> list[int]:
    """Values that cut the rows into about equal parts; fewer if one value fills several."""
    shares = [i / parts for i in range(1, parts)]
    points = rows.agg(F.percentile_approx(column, shares, 10_000).alias("points")).first()["points"]
    return sorted(set(points or []))


def part_number(value: Column, points: Sequence[int], first: int = 0) -> Column:
    """How many of the ascending points lie below the value, found by halving."""
    if not points:
        return F.lit(first)
    middle = len(points) // 2
    return F.when(value <= points[middle], part_number(value, points[:middle], first)).otherwise(
        part_number(value, points[middle + 1 :], first + middle + 1)
    )


def interleave(first: Column, second: Column, bits: int) -> Column:
    """Place on a curve that stays near in both numbers: their bits by turns (Z-order)."""
    place = F.lit(0)
    for bit in range(bits):
        for number, at in ((first, 2 * bit + 1), (second, 2 * bit)):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), at))
    return place
