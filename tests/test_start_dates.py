"""Rankings from any start date on, from stored periods."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.operators.aggregates import movie_stats
from reelhouse.operators.periods import TOP_LEVEL, period_counts, periods_since
from reelhouse.plans import start_dates, warehouse
from reelhouse.plans.corrections import withdraw
from reelhouse.plans.warehouse import Warehouse
from tests.oracle import rows_of, same_rows, sql_rows


def test_periods_cover_every_later_day_once():
    for start in (dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2013, 7, 9), dt.date(2024, 12, 31)):
        pairs, top = periods_since(start)
        first = (start - dt.date(1970, 1, 1)).days
        covered = [day for level, period in pairs for day in range(period << level, (period + 1) << level)]
        assert covered == list(range(first, top << TOP_LEVEL)) and len(pairs) <= TOP_LEVEL


def test_only_periods_that_a_start_date_can_need_are_made(spark):
    day = spark.sql("SELECT DATE'1970-01-07' AS rating_date, 1 AS movie_id, 4.0F AS rating, 1 AS n")
    made = {(r["level"], r["period"]) for r in period_counts(day).collect()}
    assert made == {(1, 3), (2, 1), (TOP_LEVEL, 0)}


def test_stored_periods_follow_loads_and_corrections(spark, sf001, scratch):
    ratings, movies = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("ratings", "movies"))
    wh = Warehouse.at(spark, f"{scratch}/wh")
    warehouse.load_with_quarantine_into(wh, ratings.where("batch_no BETWEEN 5 AND 23"), movies)
    warehouse.track_periods(wh)

    def check():
        facts = wh.read("fact_rating").cache()
        for since in (dt.date(1970, 1, 1), dt.date(2016, 2, 29)):
            expected = movie_stats(facts.where(f"rating_date >= DATE'{since}'"))
            assert same_rows(rows_of(warehouse.movie_stats_since(wh, since)), rows_of(expected))
        facts.unpersist()

    check()
    warehouse.append_facts(wh, ratings.where("batch_no IN (4, 24) AND userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL"))
    check()
    withdraw(wh, ratings.where("batch_no >= 4"), movies, 12)
    check()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_titles_by_start_year(spark, data_root, which):
    source = f"{data_root}/{which}"
    got = rows_of(start_dates.top_titles_by_start_year(spark, source))
    assert got and same_rows(got, sql_rows(source, start_dates.TOP_TITLES_BY_START_YEAR_SQL))
