"""Daily activity kept in parts that add up, so that new facts never need the old ones.

A day's users are bitmaps, one per range of 32,768 user ids, which merge with
"or" and stay exact however often a user returns. Its ratings are counts per
rating value, which merge by sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import rating_date
from reelhouse.operators.aggregates import day_totals_to_metrics


def users_by_day(facts: DataFrame) -> DataFrame:
    """(rating_date, bucket, users): the users of each day and range of ids, one bit each."""
    user = F.col("user_id").cast("bigint")
    return facts.groupBy("rating_date", F.bitmap_bucket_number(user).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(user)).alias("users")
    )


def ratings_by_day(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """(rating_date, rating, facts): how the number of facts changes."""
    changes = added.select("rating_date", "rating", F.lit(1).alias("n"))
    if removed is not None:
        changes = changes.unionAll(removed.select(rating_date("rating_ts"), "rating", F.lit(-1)))
    return changes.groupBy("rating_date", "rating").agg(F.sum("n").alias("facts")).where("facts <> 0")


def merge_users(parts: DataFrame) -> DataFrame:
    """One bitmap per day and range of ids."""
    return parts.groupBy("rating_date", "bucket").agg(F.bitmap_or_agg("users").alias("users"))


def merge_ratings(parts: DataFrame) -> DataFrame:
    """One count per day and rating value."""
    return parts.groupBy("rating_date", "rating").agg(F.sum("facts").alias("facts")).where("facts > 0")


def daily_from_parts(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """The daily table: facts, exact distinct users and the rounded average rating of each day."""
    per_day = merge_users(users).groupBy("rating_date").agg(F.sum(F.bitmap_count("users")).alias("users"))
    totals = merge_ratings(ratings).groupBy("rating_date").agg(
        F.sum("facts").alias("n"),
        F.sum(F.when(F.col("rating").isNotNull(), F.col("facts")).otherwise(0)).alias("rated"),
        F.sum(F.col("facts") * F.col("rating").cast("double")).alias("rating_sum"),
    )
    return day_totals_to_metrics(totals.join(per_day, "rating_date"))
