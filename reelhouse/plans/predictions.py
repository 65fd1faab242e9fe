"""Predicted stars: the overall mean plus what movie and user usually add to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import to_int_checked
from reelhouse.operators.conflicts import first_per_key
from reelhouse.operators.conform import build_facts, complete_ratings, to_fact_columns
from reelhouse.schemas import RATING_KEY
from reelhouse.sources.tables import read_movies, read_ratings

# Ratings that an offset must outweigh: a movie or user with as many ratings
# keeps half of its average offset, one with few hardly any.
MOVIE_DAMPING = 10.0
USER_DAMPING = 10.0


def offsets(facts: DataFrame, key: str, residual: str, damping: float) -> DataFrame:
    """Per ``key``, the mean of ``residual`` drawn towards zero, as ``<key>_offset``."""
    return facts.groupBy(key).agg((F.sum(residual) / (F.count(residual) + F.lit(damping))).alias(f"{key}_offset"))


def predict(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``predicted_rating``, between 0 and 5, to ``wanted`` rows.

    ``known`` holds user_id, movie_id and rating to learn from. Users and
    movies without known ratings count as average; with nothing known at
    all the prediction is the middle of the scale. Hot movies and users
    shrink to one row before any join.
    """
    mean = known.agg(F.avg(F.col("rating").cast("double")).alias("m")).first()["m"]
    mean = 2.5 if mean is None else mean
    rated = known.select("user_id", "movie_id", (F.col("rating").cast("double") - F.lit(mean)).alias("_above"))
    movies = offsets(rated, "movie_id", "_above", MOVIE_DAMPING)
    left = rated.join(movies, "movie_id").withColumn("_left", F.col("_above") - F.col("movie_id_offset"))
    users = offsets(left, "user_id", "_left", USER_DAMPING)
    total = F.lit(mean) + F.coalesce("movie_id_offset", F.lit(0.0)) + F.coalesce("user_id_offset", F.lit(0.0))
    return (
        wanted.join(movies, "movie_id", "left")
        .join(users, "user_id", "left")
        .select(*[wanted[c] for c in wanted.columns], F.greatest(F.lit(0.0), F.least(F.lit(5.0), total)).alias("predicted_rating"))
    )


def predict_ratings(spark: SparkSession, source_dir: str, batch: int = 24) -> DataFrame:
    """Predict the ratings that delivery ``batch`` adds from the earlier ones.

    Returns each new fact with its true and its predicted rating, to measure
    how far predictions can be trusted. Facts without a rating from 0 to 5
    take no part.
    """
    rows = complete_ratings(read_ratings(spark, source_dir)).where(F.col("batch_no") <= batch)
    facts = to_fact_columns(first_per_key(rows, RATING_KEY, payload=("rating",)), keep=("batch_no",))
    facts = facts.where(F.col("rating").between(0, 5))
    new = facts.where(F.col("batch_no") == batch).select("user_id", "movie_id", "rating_ts", "rating")
    return predict(facts.where(F.col("batch_no") < batch), new)


def best_first(known: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog movies with their ``position`` by predicted rating, from 1.

    Movies are ranked within narrow bands of the score, and the few bands
    are then counted up, so no task sorts the whole catalog.
    """
    anyone = catalog.select("movie_id", F.lit(None).cast("int").alias("user_id"))
    scored = predict(known, anyone).withColumn("band", F.floor(F.col("predicted_rating") * 200))
    sizes = scored.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("band"))) - F.col("n")
    within = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("predicted_rating"), "movie_id"))
    return scored.join(sizes.select("band", higher.alias("higher")), "band").select(
        "movie_id", (F.col("higher") + within).alias("position")
    )


def recommend(facts: DataFrame, catalog: DataFrame, limit: int = 10) -> DataFrame:
    """For every user with a rating, the ``limit`` best movies new to them.

    A user's own offset moves all movies alike, so everybody shares one
    order. Of the movies that a user has seen, only those with fewer than
    ``limit`` new ones before them in that order change the result: these few
    are left out of the first positions.
    """
    known = facts.where(F.col("rating").between(0, 5))
    order = best_first(known, catalog)
    seen = facts.select("user_id", "movie_id").distinct().join(order, "movie_id").select("user_id", "position")
    new_before = F.col("position") - F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    skipped = seen.withColumn("new_before", new_before).where(F.col("new_before") < limit)
    skipped = skipped.groupBy("user_id").agg(F.collect_list("position").alias("skipped"))
    users = known.select("user_id").distinct().join(skipped, "user_id", "left")
    free = F.expr(f"array_except(sequence(1L, {limit}L + size(skipped)), skipped)")
    free = F.when(F.col("skipped").isNull(), F.expr(f"sequence(1L, {limit}L)")).otherwise(F.slice(free, 1, limit))
    places = users.select("user_id", F.posexplode(free).alias("before", "position"))
    # Nearly all users want the same few positions, so a shuffle by position would be uneven.
    wanted = order.join(places.select("position").distinct(), "position", "left_semi")
    best = places.join(F.broadcast(wanted), "position").select("user_id", (F.col("before") + 1).alias("rank"), "movie_id")
    return predict(known, best)


def recommend_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten catalog movies for every user, best first, none of which they have rated."""
    movie_ids = read_movies(spark, source_dir).where(F.col("movieId").isNotNull()).select("movieId").distinct()
    catalog = movie_ids.select(to_int_checked("movieId", "movieId").alias("movie_id"))
    return recommend(build_facts(read_ratings(spark, source_dir)), catalog)
