"""Streaming loads end equal to the batch load, and survive a stop."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelhouse.plans import checks, daily, rankings, warehouse
from reelhouse.plans.warehouse import Warehouse
from reelhouse.streaming import jobs
from tests.fixtures import MOVIES_B1, MOVIES_B2, RATINGS_B1, RATINGS_B2, write_tables
from tests.oracle import rows_of, same_rows


def land(df, landing, batches):
    for b in batches:
        df.where(F.col("batch_no") == b).coalesce(1).write.mode("append").parquet(landing)


def _batches(df):
    return sorted(r[0] for r in df.select("batch_no").distinct().collect())


def test_streams_end_equal_to_batch_results(spark, sf001, scratch):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    wh = f"{scratch}/wh"
    # Two arrivals, so the second run continues from the checkpoint.
    rb, mb = _batches(ratings), _batches(movies)
    land(ratings, f"{scratch}/r", rb[:10])
    land(movies, f"{scratch}/m", mb[:10])
    jobs.stream_ratings(spark, f"{scratch}/r", wh, daily=True, files_per_trigger=3)
    jobs.stream_movies(spark, f"{scratch}/m", wh, files_per_trigger=3)
    land(ratings, f"{scratch}/r", rb[10:])
    land(movies, f"{scratch}/m", mb[10:])
    jobs.stream_ratings(spark, f"{scratch}/r", wh, daily=True, files_per_trigger=3)
    jobs.stream_movies(spark, f"{scratch}/m", wh, files_per_trigger=3)

    assert same_rows(rows_of(jobs.facts(spark, wh)), rows_of(warehouse.load_with_quarantine(spark, sf001)))
    assert same_rows(rows_of(jobs.movies(spark, wh)), rows_of(warehouse.upsert_dim_movie(spark, sf001)))
    assert rows_of(jobs.daily(spark, wh)) == rows_of(daily.daily_metrics(spark, sf001))
    assert rows_of(jobs.top_movies_now(spark, wh)) == rows_of(rankings.top_movies(spark, sf001))
    assert rows_of(jobs.top_genres_now(spark, wh)) == rows_of(rankings.top_genres(spark, sf001))
    quarantined = Warehouse.at(spark, wh).read("quarantine_ratings")
    assert quarantined.count() == ratings.where("userId IS NULL OR movieId IS NULL OR timestamp IS NULL").count()


def test_lines_in_reverse_order_give_the_batch_result(spark, scratch):
    # Made-up deliveries: keys and movies repeat within and across them.
    src = write_tables(spark, f"{scratch}/src", [RATINGS_B1, RATINGS_B2], [MOVIES_B1, MOVIES_B2])
    wh = f"{scratch}/wh"
    for table, run in (("ratings", partial(jobs.stream_ratings, daily=True)), ("movies", jobs.stream_movies)):
        rows = spark.read.parquet(f"{src}/{table}.parquet")
        for low, high in ((9, 99), (4, 8), (0, 3)):  # the last lines land first
            rows.where(F.col("line_no").between(low, high)).write.mode("append").parquet(f"{scratch}/{table}")
            run(spark, f"{scratch}/{table}", wh)
    assert same_rows(rows_of(jobs.facts(spark, wh)), rows_of(warehouse.load_with_quarantine(spark, src)))
    assert same_rows(rows_of(jobs.movies(spark, wh)), rows_of(warehouse.upsert_dim_movie(spark, src)))
    assert rows_of(jobs.daily(spark, wh)) == rows_of(daily.daily_metrics(spark, src))
    assert rows_of(jobs.top_movies_now(spark, wh, min_votes=1)) == rows_of(rankings.top_movies(spark, src, min_votes=1))
    assert rows_of(jobs.top_genres_now(spark, wh, min_votes=1)) == rows_of(rankings.top_genres_filtered(spark, src, min_votes=1))


def test_validation_stream_counts(spark, odd_dir, scratch):
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    movies = spark.read.parquet(f"{odd_dir}/movies.parquet")
    land(ratings, f"{scratch}/r", _batches(ratings))
    land(movies, f"{scratch}/m", _batches(movies))
    got = rows_of(jobs.stream_validation(spark, f"{scratch}/r", f"{scratch}/m", f"{scratch}/wh", files_per_trigger=5))
    expected = rows_of(checks.validate_raw_zone(spark, odd_dir))
    assert same_rows(got, expected)


class StopInside:
    def __init__(self, wh):
        self.wh = wh

    def __call__(self, batch, batch_id):
        batch.write.parquet(f"{self.wh}/fact_rating/seg-never-committed")
        raise RuntimeError("stopped")


def test_restart_after_stop_inside_micro_batch(spark, sf001, scratch):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    wh, landing = f"{scratch}/wh", f"{scratch}/r"
    rb = _batches(ratings)
    land(ratings, landing, rb[:12])
    jobs.stream_ratings(spark, landing, wh)
    land(ratings, landing, rb[12:])
    with pytest.raises(StreamingQueryException, match="stopped"):
        jobs.stream_ratings(spark, landing, wh, handler=StopInside(wh))
    jobs.stream_ratings(spark, landing, wh)
    assert same_rows(rows_of(jobs.facts(spark, wh)), rows_of(warehouse.load_with_quarantine(spark, sf001)))
    quarantined = rows_of(Warehouse.at(spark, wh).read("quarantine_ratings"))
    expected = rows_of(ratings.where("userId IS NULL OR movieId IS NULL OR timestamp IS NULL"))
    assert same_rows(quarantined, expected)
