"""Set-based load joins: keep only new keys, find stored rows, and replace rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.conflicts import last_per_key
from reelhouse.schemas import ORDER_COLUMNS

# Incoming keys up to this count are broadcast (about 100 MB at most for
# three 64-bit key columns) instead of shuffling the stored keys.
BROADCAST_KEYS_LIMIT = 2_000_000

# Most places that ``possible_matches`` marks keys in; the marks then take
# about 130 MB on each machine.
MARKS_LIMIT = 2**27


def possible_matches(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], expected: int) -> DataFrame:
    """All rows whose key is among the ``wanted`` ones, and a few others.

    An exact join is still needed, but then need not shuffle ``rows`` that
    match nothing. Each wanted key marks one of 16 places per ``expected`` key,
    so about one in 16 other rows stays, or more if there are too many keys for
    ``MARKS_LIMIT``. Keys have the same types on both sides; null counts as a value.
    """
    places = min(16 * max(expected, 4), MARKS_LIMIT)
    place = F.pmod(F.xxhash64(*keys), F.lit(places).cast("bigint"))
    word, bit = F.shiftright("_place", 6), F.expr("CAST(_place % 64 AS INT)")
    marks = wanted.select(place.alias("_place")).select(word.alias("_word"), F.expr("shiftleft(1L, CAST(_place % 64 AS INT))").alias("_mark"))
    marks = marks.groupBy("_word").agg(F.bit_or("_mark").alias("_marks"))
    placed = rows.withColumn("_place", place).withColumn("_word", word)
    return placed.join(F.broadcast(marks), "_word").where(F.bit_get("_marks", bit) == 1).select(*rows.columns)


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    if not null_safe:
        return list(keys)
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def anti_join_new_keys(
    incoming: DataFrame,
    stored_keys: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    broadcast_limit: int = BROADCAST_KEYS_LIMIT,
) -> DataFrame:
    """Rows of ``incoming`` whose key is not among ``stored_keys``.

    ``incoming`` should be persisted by the caller: its keys are counted
    first. Up to ``broadcast_limit`` keys are broadcast and the stored keys
    are semi-joined to them map-side, so the stored side is scanned but not
    shuffled; only the matching keys meet ``incoming`` in the anti-join.
    With more keys, the stored ones that may match are shuffled. With
    ``null_safe`` a null key part matches a null.
    """
    stored = stored_keys.select(*keys)
    expected = incoming.select(*keys).count()
    if expected <= broadcast_limit:
        # Repeated keys would only enlarge the broadcast; callers pass
        # deduplicated batches, so no extra aggregation is spent here.
        batch_keys = incoming.select(*keys)
        seen = stored.join(F.broadcast(batch_keys), _key_condition(stored, batch_keys, keys, null_safe), "left_semi")
        return incoming.join(seen, _key_condition(incoming, seen, keys, null_safe), "left_anti")
    stored = possible_matches(stored, incoming, keys, expected)
    return incoming.join(stored, _key_condition(incoming, stored, keys, null_safe), "left_anti")


def merge_by_key(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 1 merge: per key, the row of either side that was delivered last.

    Both sides carry the delivery order columns, so a repeat of an old
    delivery never brings old values back. Rows are taken whole; values of
    different rows are never mixed.
    """
    payload = [c for c in stored.columns if c not in (*keys, *ORDER_COLUMNS)]
    return last_per_key(stored.unionByName(incoming), keys, payload).select(*stored.columns)
