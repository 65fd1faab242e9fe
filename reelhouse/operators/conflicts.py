"""Resolve repeated keys by delivery order: first row wins or last row wins.

Few rows share a key, so combining rows before the shuffle would only fill
memory with keys that never meet. Rows are sent as they are, narrowed to the
columns needed, and sorted by key and order; the row without one before it
stays. Sorting spills where memory is short, and whole rows are kept or
dropped, so values are never mixed with another row's.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.schemas import ORDER_COLUMNS

# A delivery's lines take up one such span of positions, whatever its line_no.
_SPAN = Decimal(2**64)


def delivery_position(batch_no: str = "batch_no", line_no: str = "line_no") -> Column:
    """(batch_no, line_no) as one number in the same order.

    A single fixed-width ordering value lets the smallest position per key run
    as a hash aggregate (a struct ordering forces sort-based aggregation).
    """
    return (F.col(batch_no).cast("decimal(10,0)") * F.lit(_SPAN) + F.col(line_no).cast("decimal(19,0)")).cast("decimal(38,0)")


def all_not_null(columns: Sequence[str]) -> Column:
    """True when every named column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one named column is null."""
    return ~all_not_null(columns)


def _pick_per_key(df: DataFrame, key: Sequence[str], payload: Sequence[str], order: Sequence[Column]) -> DataFrame:
    follows = F.lag(F.lit(True)).over(Window.partitionBy(*key).orderBy(*order))
    rows = df.select(*dict.fromkeys([*key, *payload]))
    return rows.withColumn("_follows", follows).where(F.col("_follows").isNull()).drop("_follows")


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """One row per key: the row that comes first in ``order``.

    Returns the key, the order columns and the payload columns. Rows that
    tie on every order column must be identical copies (as repeated lines
    are); any of them may be returned.
    """
    return _pick_per_key(df, key, [*order, *payload], [F.col(c).asc() for c in order])


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """One row per key: the row that comes last in ``order``."""
    return _pick_per_key(df, key, [*order, *payload], [F.col(c).desc() for c in order])
