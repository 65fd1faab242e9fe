"""Daily figures kept in parts that add up, and active users over several days."""

from __future__ import annotations

import pytest

from reelhouse.operators.aggregates import daily_metrics
from reelhouse.plans import daily, deliveries, warehouse
from reelhouse.plans.corrections import withdraw
from reelhouse.plans.warehouse import Warehouse
from tests.fixtures import write_tables
from tests.oracle import rows_of, same_rows, sql_rows

DAY = 86400


def test_daily_rows_follow_each_load_without_old_facts(spark, scratch, monkeypatch):
    # Made-up deliveries: returning users, ids far apart and below zero, a null rating, a late line
    # that stands earlier in delivery order, and a user whom only the last delivery brings to a day.
    batches = [
        [(1, 1, 4.0, 5), (40_000, 1, 3.0, 6), (-7, 2, None, DAY)],
        [(1, 2, 2.0, 7), (2_000_000_000, 1, 5.0, 8), (1, 1, 4.0, 5)],
        [(1, 1, 1.0, DAY), (9, 9, 0.5, 3 * DAY), (40_000, 2, 1.5, 9)],
    ]
    src = write_tables(spark, f"{scratch}/src", batches, [[(1, "A (1990)", "Drama")]])
    ratings, movies = (spark.read.parquet(f"{src}/{t}.parquet") for t in ("ratings", "movies"))
    wh = Warehouse.at(spark, f"{scratch}/wh")
    warehouse.load_with_quarantine_into(wh, ratings.where("batch_no = 2"), movies)
    warehouse.materialize_daily(wh)
    warehouse.track_days(wh)
    for batch in (1, 3):
        commit = warehouse.append_facts(wh, ratings.where(f"batch_no = {batch}"))
        expected = rows_of(daily_metrics(wh.read("fact_rating")))
        with monkeypatch.context() as closed:
            closed.setattr(Warehouse, "stored_facts", None)  # no old fact may be read
            warehouse.refresh_days(wh, wh.store.read_commit(commit, warehouse.SCHEMAS["fact_rating"]))
        assert same_rows(rows_of(wh.read("daily_metrics")), expected)
    withdraw(wh, ratings, movies, 3)
    expected = rows_of(daily_metrics(wh.read("fact_rating")))
    assert same_rows(rows_of(wh.read("daily_metrics")), expected)
    warehouse.refresh_days(wh, ratings.selectExpr("date_from_unix_date(int(timestamp / 86400)) AS rating_date"))
    assert same_rows(rows_of(wh.read("daily_metrics")), expected)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_rolling_active_users(spark, data_root, which):
    source = f"{data_root}/{which}"
    rows = rows_of(daily.rolling_active_users(spark, source))
    assert same_rows(rows, sql_rows(source, daily.ROLLING_ACTIVE_USERS_SQL))
    assert {(r[0], r[1]) for r in rows} == {(r[0], r[2]) for r in rows_of(daily.daily_metrics(spark, source))}


def test_refreshed_delivery_equals_a_rebuild(spark, sf001):
    assert rows_of(deliveries.refresh_daily_metrics_for_delivery(spark, sf001)) == rows_of(daily.daily_metrics(spark, sf001))
