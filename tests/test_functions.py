"""Column expressions: days, rounding, checked casts, genre lists, tokens."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import (
    rating_date,
    round_half_up,
    to_int_checked,
)
from reelhouse.functions.numeric import parse_double
from reelhouse.operators.conflicts import delivery_position


def test_rating_date_is_utc_whatever_the_session_zone(spark):
    # The test session runs in America/Los_Angeles.
    df = spark.createDataFrame([(-1,), (0,), (86399,), (86400,), (-86401,)], "ts bigint")
    days = [r[0] for r in df.select(rating_date("ts")).collect()]
    assert days == [
        dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 30),
    ]


@pytest.mark.parametrize(
    "value,places,expected",
    [(4.125, 2, 4.13), (1.025, 2, 1.03), (2.675, 2, 2.68), (2.875, 2, 2.88), (3.3333333, 3, 3.333),
     (3.0005, 3, 3.001), (-1.005, 2, -1.01), (None, 2, None)],
)
def test_round_half_up(spark, value, places, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_half_up("x", places)).first()[0] == expected


def test_mean_of_halves_rounds_like_the_fraction(spark):
    # 41 / 40 = 1.025 exactly, stored as 1.02499...; it must round up.
    df = spark.createDataFrame([(1.0,)] * 39 + [(2.0,)], "r double")
    assert df.agg(round_half_up(F.avg("r"), 2)).first()[0] == 1.03


def test_checked_int_fails_on_overflow(spark):
    ok = spark.createDataFrame([(5,), (None,)], "v bigint").select(to_int_checked("v", "id")).collect()
    assert [r[0] for r in ok] == [5, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(3_000_000_000,)], "v bigint").select(to_int_checked("v", "id")).collect()


def test_delivery_position_orders_like_the_pair(spark):
    pairs = [(1, 5), (1, 70), (2, 1), (24, 2**40), (0, 0), (70_000, 2**62), (1, -1)]
    df = spark.createDataFrame(pairs, "batch_no int, line_no bigint")
    rows = df.select("*", delivery_position().alias("p")).collect()
    assert [(r["batch_no"], r["line_no"]) for r in sorted(rows, key=lambda r: r["p"])] == sorted(pairs)


def test_anti_join_new_keys_both_paths_and_null_safe(spark):
    from reelhouse.operators.joins import anti_join_new_keys, merge_by_key

    incoming = spark.createDataFrame([(1, 1), (1, 2), (None, 3), (4, None)], "a long, b long")
    stored = spark.createDataFrame([(1, 1), (None, 3)], "a long, b long")
    for limit in (0, 100):
        plain = sorted(rows_of_pairs(anti_join_new_keys(incoming, stored, ["a", "b"], broadcast_limit=limit)), key=repr)
        assert plain == sorted([(1, 2), (None, 3), (4, None)], key=repr)
        safe = sorted(rows_of_pairs(anti_join_new_keys(incoming, stored, ["a", "b"], null_safe=True, broadcast_limit=limit)), key=repr)
        assert safe == sorted([(1, 2), (4, None)], key=repr)
    columns = "k int, v string, batch_no int, line_no bigint"
    merged = merge_by_key(
        spark.createDataFrame([(1, "old", 1, 9), (2, "keep", 1, 1), (3, "later", 3, 1)], columns),
        spark.createDataFrame([(1, None, 2, 1), (3, "earlier", 2, 2)], columns),
        ["k"],
    )
    expected = [(1, None, 2, 1), (2, "keep", 1, 1), (3, "later", 3, 1)]
    assert sorted(rows_of_pairs(merged), key=repr) == sorted(expected, key=repr)


def rows_of_pairs(df):
    return [tuple(r) for r in df.collect()]


def test_numbers_are_told_from_program_text(spark):
    texts = ["4", " 4.5 ", "-.5", "4.", "1e3", "4d", "4f", "0x1p2", "four", "", "."]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_double("t")).collect()
    assert [r[0] for r in got] == [4.0, 4.5, -0.5, 4.0, 1000.0, None, None, None, None, None, None]


def test_possible_matches_keeps_every_match_and_few_others(spark):
    from reelhouse.operators.joins import possible_matches

    # made up for the test: every hundredth key is wanted, and one with a null
    rows = spark.range(100_000).selectExpr("id AS a", "IF(id = 7, NULL, id % 10) AS b", "id AS carried")
    wanted = rows.where("a % 100 = 0 OR a = 7").select("a", "b")
    kept = possible_matches(rows, wanted, ["a", "b"], wanted.count())
    assert kept.columns == rows.columns
    assert kept.where("a % 100 = 0 OR a = 7").count() == 1001
    assert 1001 < kept.count() < 12_000
    assert possible_matches(rows, wanted.limit(0), ["a", "b"], 0).count() == 0
