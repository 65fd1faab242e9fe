"""Streaming jobs: start a stream over a landing folder into the warehouse,
and read the tables and rankings they keep current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.rankings import genres_ranking, movies_ranking
from reelhouse.plans.warehouse import Warehouse, current_movie_stats, track_days
from reelhouse.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelhouse.streaming.ingest import (
    MoviesBatchHandler,
    RatingsBatchHandler,
    ValidationBatchHandler,
    delivery_stream,
    prepare,
    run_stream,
    validation_counts,
)


def stream_ratings(
    spark: SparkSession,
    landing_dir: str,
    warehouse_root: str,
    daily: bool = False,
    files_per_trigger: int = 4,
    handler=None,
):
    """Load the ratings files landed so far into the warehouse.

    The checkpoint lives beside the warehouse, so calling again later
    continues with the files that landed since.
    """
    wh = Warehouse.at(spark, warehouse_root)
    prepare(wh)
    if daily:
        track_days(wh)
    stream = delivery_stream(spark, landing_dir, RATINGS_SCHEMA, files_per_trigger)
    handler = handler or RatingsBatchHandler(warehouse_root, daily=daily)
    return run_stream(stream, handler, f"{warehouse_root}/_checkpoints/ratings", "ratings_ingest")


def stream_movies(spark: SparkSession, landing_dir: str, warehouse_root: str, files_per_trigger: int = 4):
    """Upsert the movies files landed so far into dim_movie."""
    wh = Warehouse.at(spark, warehouse_root)
    prepare(wh)
    stream = delivery_stream(spark, landing_dir, MOVIES_SCHEMA, files_per_trigger)
    return run_stream(stream, MoviesBatchHandler(warehouse_root), f"{warehouse_root}/_checkpoints/movies", "movies_upsert")


def stream_validation(
    spark: SparkSession, ratings_landing: str, movies_landing: str, warehouse_root: str, files_per_trigger: int = 4
) -> DataFrame:
    """Keep running check counts over both landing folders; returns the five rows."""
    wh = Warehouse.at(spark, warehouse_root)
    prepare(wh)
    for source, landing, schema in (("ratings", ratings_landing, RATINGS_SCHEMA), ("movies", movies_landing, MOVIES_SCHEMA)):
        stream = delivery_stream(spark, landing, schema, files_per_trigger)
        run_stream(
            stream,
            ValidationBatchHandler(warehouse_root, source),
            f"{warehouse_root}/_checkpoints/validate_{source}",
            f"validate_{source}",
        )
    return validation_counts(Warehouse.at(spark, warehouse_root))


def facts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return Warehouse.at(spark, warehouse_root).read("fact_rating")


def movies(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return Warehouse.at(spark, warehouse_root).read("dim_movie")


def daily(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return Warehouse.at(spark, warehouse_root).read("daily_metrics").orderBy("rating_date")


def top_movies_now(spark: SparkSession, warehouse_root: str, limit: int = 10, min_votes: int = 10) -> DataFrame:
    """The top-movies ranking over what has streamed in so far.

    Per-movie totals are joined to the current catalog at read time, so
    ratings that arrived before their movie count once it arrives, and a
    retitled movie shows its latest title.
    """
    wh = Warehouse.at(spark, warehouse_root)
    return movies_ranking(current_movie_stats(wh), wh.read("dim_movie"), limit, min_votes)


def top_genres_now(spark: SparkSession, warehouse_root: str, limit: int = 10, min_votes: int = 10) -> DataFrame:
    """The top-genres ranking over what has streamed in so far; a movie whose
    genres change moves its facts to the new genres."""
    wh = Warehouse.at(spark, warehouse_root)
    return genres_ranking(current_movie_stats(wh), wh.read("dim_movie"), limit, min_votes)
