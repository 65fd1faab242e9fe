"""Rating aggregates: per movie, per title, per genre and per day.

Every summary first reduces facts to (count, rated count, rating sum) per
movie or per (day, user), which Spark combines map-side, and only then joins
the small per-movie result to the catalog. Averages are recomputed from the
sums, never averaged again, so pooling movies or genres stays exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import round_half_up, split_genres
from reelhouse.functions.numeric import count_to_int


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total), F.col(n).cast("double"))


def movie_stats(facts: DataFrame) -> DataFrame:
    """Per movie: facts, facts with a rating, and the sum of ratings."""
    return facts.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )


def ratings_since(ratings: DataFrame, since: dt.date | None) -> DataFrame:
    """Delivery rows whose UTC day is on or after ``since``, as a bound on the
    raw timestamp so the Parquet scan can skip row groups.

    The timestamp is part of the rating key, so every row of a key is kept
    or dropped together and "first row per key" is unchanged.
    """
    if since is None:
        return ratings
    start = (since - dt.date(1970, 1, 1)).days * 86400
    return ratings.where(F.col("timestamp") >= F.lit(start))


def since_filter(facts: DataFrame, since: dt.date | None) -> DataFrame:
    """Facts on or after ``since`` (no bound when None)."""
    if since is None:
        return facts
    return facts.where(F.col("rating_date") >= F.lit(since))


def movie_summary(stats: DataFrame, catalog: DataFrame, unrated: bool = False) -> DataFrame:
    """One row per catalog movie with facts, or per catalog movie if
    ``unrated``: votes and rounded average."""
    joined = stats.join(catalog, "movie_id", "right" if unrated else "inner")
    return joined.select(
        "movie_id",
        "title",
        "genres",
        (F.coalesce("votes", F.lit(0)) if unrated else F.col("votes")).alias("ratings"),
        round_half_up(_mean("rating_sum", "rated"), 2).alias("avg_rating"),
    )


def title_summary(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per title (null titles form one group), pooling shared titles."""
    joined = stats.join(catalog.select("movie_id", "title"), "movie_id", "inner")
    pooled = joined.groupBy("title").agg(
        F.sum("votes").alias("ratings"),
        F.sum("rated").alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return pooled.select(
        "title", "ratings", round_half_up(_mean("rating_sum", "rated"), 2).alias("avg_rating")
    )


def genre_summary(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per genre element carried by at least one joined fact.

    Each element of a movie's list takes all of the movie's facts, so a
    repeated element counts them twice. ``total_ratings`` counts facts with
    a rating.
    """
    joined = stats.join(catalog.select("movie_id", "genres"), "movie_id", "inner")
    exploded = joined.select(
        F.explode(split_genres("genres")).alias("genre"), "rated", "rating_sum"
    )
    pooled = exploded.groupBy("genre").agg(
        F.sum("rated").alias("total_ratings"), F.sum("rating_sum").alias("rating_sum")
    )
    return pooled.select(
        "genre",
        "total_ratings",
        round_half_up(_mean("rating_sum", "total_ratings"), 2).alias("avg_rating"),
    )


def top_k(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` (planned as a top-k, no full sort)."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    return df.orderBy(*order).limit(limit)


def daily_metrics(facts: DataFrame) -> DataFrame:
    """Per UTC day: facts, exact distinct users, rounded average rating.

    Two aggregation levels: (day, user) and then day. The first level is the
    exact distinct count, combined map-side; the second is tiny.
    """
    per_user = facts.groupBy("rating_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )
    per_day = per_user.groupBy("rating_date").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("users"),
        F.sum("rated").alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return day_totals_to_metrics(per_day)


def day_totals_to_metrics(per_day: DataFrame) -> DataFrame:
    """The daily table from each day's n, users, rated and rating_sum."""
    return per_day.select(
        "rating_date",
        count_to_int("n", "daily rating count").alias("ratings_cnt"),
        count_to_int("users", "daily user count").alias("users_active"),
        round_half_up(_mean("rating_sum", "rated"), 3).alias("avg_rating"),
    )


def approx_daily_metrics(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day: exact fact count and a HyperLogLog++ estimate of users.

    The sketch merges register maxima, so the estimate does not depend on
    row order or partitioning; ``relative_sd`` 0.01 keeps it well within a
    few percent of the exact count.
    """
    per_day = facts.groupBy("rating_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("user_id", relative_sd).alias("users"),
    )
    return per_day.select(
        "rating_date",
        count_to_int("n", "daily rating count").alias("ratings_cnt"),
        F.greatest(F.col("users").cast("double"), F.lit(1.0)).alias("users_active_est"),
    )
