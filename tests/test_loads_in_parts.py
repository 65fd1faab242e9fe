"""Loads that arrive in parts, lack columns, or carry very large numbers.

Every row here is invented for the tests.
"""

from __future__ import annotations

import glob

import pytest

from reelhouse.plans.warehouse import Warehouse, current_movie_stats, load_rows

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint, batch_no int, line_no bigint"
MOVIES = "movieId bigint, title string, genres string, batch_no int, line_no bigint"


def frames(spark, ratings, movies=((1, "Alpha (1995)", "Drama", 1, 1),)):
    return spark.createDataFrame(list(ratings), RATINGS), spark.createDataFrame(list(movies), MOVIES)


def test_a_delivery_in_two_parts_keeps_all_quarantined_rows(spark, scratch):
    wh = Warehouse.at(spark, scratch)
    first = frames(spark, [(None, 1, 4.0, 10, 7, 1), (1, 1, 4.0, 10, 7, 2)])
    second = frames(spark, [(2, None, 3.0, 11, 7, 3), (2, 1, 3.0, 11, 7, 4)])
    for part in (first, second, second):  # the last one is a rerun
        load_rows(wh, *part, quarantine=True)
    assert sorted(r["line_no"] for r in wh.read("quarantine_ratings").collect()) == [1, 3]
    assert wh.read("fact_rating").count() == 2


def test_each_load_is_one_log_file(spark, scratch):
    wh = Warehouse.at(spark, scratch)
    wh.init(extra=("quarantine_ratings", "quarantine_movies"))
    before = len(glob.glob(f"{scratch}/_log/**/*.json", recursive=True))
    load_rows(wh, *frames(spark, [(1, 1, 4.0, 10, 7, 2), (None, 1, 4.0, 10, 7, 1)]), quarantine=True)
    assert len(glob.glob(f"{scratch}/_log/**/*.json", recursive=True)) == before + 1
    again = Warehouse.at(spark, scratch)
    assert [again.read(t).count() for t in ("fact_rating", "dim_user", "dim_movie", "quarantine_ratings")] == [1, 1, 1, 1]


def test_a_missing_or_miscased_column_stops_the_load_before_any_write(spark, scratch):
    ratings, movies = frames(spark, [(1, 1, 4.0, 10, 1, 1)])
    wh = Warehouse.at(spark, f"{scratch}/wh")
    with pytest.raises(ValueError, match="genres"):
        load_rows(wh, ratings, movies.drop("genres"))
    with pytest.raises(ValueError, match="userId"):
        load_rows(wh, ratings.withColumnRenamed("userId", "userid"), movies)
    assert not glob.glob(f"{scratch}/wh/**", recursive=True)


def test_any_delivery_and_line_number_loads(spark, scratch):
    wh = Warehouse.at(spark, scratch)
    load_rows(wh, *frames(spark, [(1, 1, 2.0, 10, 70_000, 2**60), (1, 1, 5.0, 10, 70_000, 2**50)]))
    assert [r["rating"] for r in wh.read("fact_rating").collect()] == [5.0]


def test_repeating_an_old_delivery_keeps_newer_titles_and_first_ratings(spark, scratch):
    wh = Warehouse.at(spark, scratch)
    old = frames(spark, [(1, 1, 2.0, 10, 1, 1)], [(1, "Old (1995)", "Drama", 1, 1)])
    new = frames(spark, [(1, 1, 5.0, 10, 2, 1)], [(1, "New (1995)", None, 2, 1)])
    for part in (new, old, new, old):
        load_rows(wh, *part)
    again = Warehouse.at(spark, scratch)
    assert [tuple(r) for r in again.read("dim_movie").collect()] == [(1, "New (1995)", None)]
    assert [r["rating"] for r in again.read("fact_rating").collect()] == [2.0]
    assert [tuple(r) for r in current_movie_stats(again).collect()] == [(1, 1, 1, 2.0)]
