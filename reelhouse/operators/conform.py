"""Typed warehouse rows from delivery rows: facts, the movie catalog, users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import rating_date, to_int_checked
from reelhouse.operators.conflicts import all_not_null, first_per_key, last_per_key
from reelhouse.schemas import RATING_KEY


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings rows whose user, movie and timestamp are all present."""
    return ratings.where(all_not_null(RATING_KEY))


def conform_ratings(ratings: DataFrame) -> DataFrame:
    """Warehouse names and types, row for row, for rows with complete keys.

    Ids narrow to 32 bits (overflow fails the job), the rating narrows to
    single precision and the UTC day is derived from the epoch seconds.
    Repeats are kept.
    """
    return to_fact_columns(complete_ratings(ratings))


def to_fact_columns(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project rows holding userId, movieId, rating, timestamp to fact
    columns, carrying the ``keep`` columns along unchanged."""
    return rows.select(
        to_int_checked("userId", "userId").alias("user_id"),
        to_int_checked("movieId", "movieId").alias("movie_id"),
        F.col("rating").cast("float").alias("rating"),
        F.col("timestamp").cast("bigint").alias("rating_ts"),
        rating_date("timestamp").alias("rating_date"),
        *keep,
    )


def build_facts(ratings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact table a load keeps: first complete-key row per rating key.

    "First" is delivery order (batch_no, line_no); later rows with the same
    (userId, movieId, timestamp) are ignored even with another rating.
    ``keep`` may name the order columns, to know which line each fact is.
    """
    firsts = first_per_key(complete_ratings(ratings), RATING_KEY, payload=("rating",))
    return to_fact_columns(firsts, keep)


def build_catalog(
    movies: DataFrame, columns: tuple[str, ...] = ("title", "genres"), keep: tuple[str, ...] = ()
) -> DataFrame:
    """The movie dimension: per movie id, title and genres of its last row.

    ``columns`` narrows the payload when a report needs only the title or
    only the genres, so the scan reads only that column (fields inside the
    aggregated struct cannot be pruned afterwards). ``keep`` may name the
    order columns, to know which line each movie's values are from.
    """
    lasts = last_per_key(movies.where(F.col("movieId").isNotNull()), ("movieId",), payload=columns)
    return lasts.select(
        to_int_checked("movieId", "movieId").alias("movie_id"), *[F.col(c) for c in (*columns, *keep)]
    )


def build_users(ratings: DataFrame) -> DataFrame:
    """Distinct user ids of complete-key ratings rows."""
    return (
        complete_ratings(ratings)
        .select("userId")
        .distinct()
        .select(to_int_checked("userId", "userId").alias("user_id"))
    )
