"""Withdrawn deliveries and completed periods leave what a plain load would.

The table of deliveries is invented where it is not read from the test data.
"""

from __future__ import annotations

import datetime as dt

from reelhouse.plans import corrections, warehouse
from reelhouse.plans.warehouse import Warehouse
from tests.oracle import rows_of, same_rows, sql_rows

TABLES = ("fact_rating", "dim_movie", "dim_user", "quarantine_ratings", "quarantine_movies", "daily_metrics")


def _loaded(spark, root, ratings, movies) -> Warehouse:
    wh = Warehouse.at(spark, root)
    warehouse.load_with_quarantine_into(wh, ratings, movies)
    warehouse.materialize_daily(wh)
    return wh


def test_a_withdrawn_delivery_leaves_no_trace(spark, sf001, scratch):
    ratings, movies = spark.read.parquet(f"{sf001}/ratings.parquet"), spark.read.parquet(f"{sf001}/movies.parquet")
    wh = _loaded(spark, f"{scratch}/all", ratings, movies)
    corrections.withdraw(wh, ratings, movies, 7)
    expected = _loaded(spark, f"{scratch}/others", ratings.where("batch_no <> 7"), movies.where("batch_no <> 7"))
    for _ in range(2):
        for table in TABLES:
            assert same_rows(rows_of(wh.read(table)), rows_of(expected.read(table))), table
        totals = [rows_of(warehouse.current_movie_stats(w)) for w in (wh, expected)]
        assert same_rows(*totals)
        corrections.withdraw(wh, ratings, movies, 7)  # again: nothing is left to take out
    warehouse.load_with_quarantine_into(wh, ratings, movies)  # and it can come back
    assert same_rows(rows_of(wh.read("fact_rating")), rows_of(warehouse.load_with_quarantine(spark, sf001)))


def test_backfill_changes_only_the_period(spark, sf001, scratch):
    facts = rows_of(corrections.backfill_period(spark, sf001))
    assert same_rows(facts, sql_rows(sf001, corrections.BACKFILL_PERIOD_SQL))
    ratings, movies = spark.read.parquet(f"{sf001}/ratings.parquet"), spark.read.parquet(f"{sf001}/movies.parquet")
    wh = _loaded(spark, f"{scratch}/wh", ratings.where("batch_no <= 12"), movies.where("batch_no <= 12"))
    corrections.backfill(wh, ratings, dt.date(1970, 1, 1), dt.date(2100, 1, 1))
    full = _loaded(spark, f"{scratch}/full", ratings, movies)
    for table in ("fact_rating", "dim_user", "daily_metrics"):
        assert same_rows(rows_of(wh.read(table)), rows_of(full.read(table))), table
