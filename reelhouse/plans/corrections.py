"""Corrections of a loaded warehouse: take a faulty delivery back out, and let
late ratings into a closed period. Both touch only the rows concerned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.aggregates import ratings_since
from reelhouse.operators.conflicts import all_not_null
from reelhouse.operators.conform import build_catalog, build_facts, build_users
from reelhouse.plans.sql_views import FACTS_VIEW_SQL, _views
from reelhouse.plans.warehouse import (
    Warehouse,
    facts_after,
    load_with_quarantine_into,
    materialize_daily,
    new_warehouse,
    stage_day_parts,
    stage_days,
    stage_exchange,
    stage_facts,
    stage_users,
    tracks_days,
)
from reelhouse.schemas import FACT_KEY, ORDER_COLUMNS, RATING_KEY, STORED_MOVIE_SCHEMA
from reelhouse.sources.tables import read_movies, read_ratings


def withdraw(wh: Warehouse, ratings: DataFrame, movies: DataFrame, batch: int) -> None:
    """Take delivery ``batch`` out of every table, in one commit.

    ``ratings`` and ``movies`` hold the rows of all deliveries. Facts and
    movies that came from the delivery fall back to their first or last row
    of another one, and disappear where there is none. Only keys of the
    withdrawn rows are looked up again.
    """
    others = ratings.where((F.col("batch_no") != batch) & all_not_null(RATING_KEY))
    stored = wh.stored_facts()
    gone = stored.where(F.col("batch_no") == batch)
    lost_keys = gone.select(*[F.col(c).cast("bigint").alias(k) for c, k in zip(FACT_KEY, RATING_KEY)])
    heirs = build_facts(others.join(lost_keys, list(RATING_KEY), "left_semi"), keep=ORDER_COLUMNS)
    staged = stage_exchange(wh, gone, heirs)

    catalog = wh.store.read("dim_movie", STORED_MOVIE_SCHEMA)
    lost_movies = catalog.where(F.col("batch_no") == batch).select(F.col("movie_id").cast("bigint").alias("movieId"))
    earlier = movies.where(F.col("batch_no") != batch).join(lost_movies, "movieId", "left_semi")
    kept = catalog.where(F.col("batch_no") != batch).unionByName(build_catalog(earlier, keep=ORDER_COLUMNS))
    staged.append(wh.store.stage("dim_movie", kept, "overwrite"))

    leavers = build_users(ratings.where(F.col("batch_no") == batch)).join(build_users(others), "user_id", "left_anti")
    staged.append(wh.store.stage("dim_user", wh.read("dim_user").join(leavers, "user_id", "left_anti"), "overwrite"))
    for table in ("quarantine_ratings", "quarantine_movies"):
        staged.append(wh.store.stage(table, wh.read(table).where(F.col("batch_no") != batch), "overwrite"))
    after = stored.where(F.col("batch_no") != batch).drop("version").unionByName(heirs)
    if wh.store.exists("daily_metrics"):
        staged.append(stage_days(wh, gone, after))
    if tracks_days(wh):  # users who leave a day cannot be taken out of its bitmaps
        staged += stage_day_parts(wh, after, None, "overwrite")
    wh.store.commit(staged)


def withdraw_delivery(spark: SparkSession, source_dir: str, batch: int = 7) -> DataFrame:
    """Load all deliveries, then withdraw one; returns fact_rating afterwards."""
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    wh = new_warehouse(spark)
    load_with_quarantine_into(wh, ratings, movies)
    materialize_daily(wh)
    withdraw(wh, ratings, movies, batch)
    return wh.read("fact_rating")


def backfill(wh: Warehouse, ratings: DataFrame, first_day: dt.date, last_day: dt.date) -> None:
    """Bring the facts, users and daily rows of a period (both days included)
    in line with ``ratings``, the rows of all deliveries, in one commit; other days stay."""
    end = (last_day - dt.date(1970, 1, 1)).days * 86400 + 86400
    rows = ratings_since(ratings, first_day).where((F.col("timestamp") < end) & all_not_null(RATING_KEY))
    staged = stage_facts(wh, rows)
    period = F.col("rating_date").between(F.lit(first_day), F.lit(last_day))
    after = facts_after(wh, staged).where(period)
    wh.store.commit([*staged, stage_users(wh, rows), stage_days(wh, after, after)])


def backfill_period(
    spark: SparkSession,
    source_dir: str,
    batch: int = 12,
    first_day: dt.date = dt.date(2013, 1, 1),
    last_day: dt.date = dt.date(2018, 12, 31),
) -> DataFrame:
    """Load deliveries 1 to ``batch``, then complete a period from all
    deliveries; returns fact_rating afterwards."""
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    wh = new_warehouse(spark)
    load_with_quarantine_into(wh, ratings.where(F.col("batch_no") <= batch), movies.where(F.col("batch_no") <= batch))
    materialize_daily(wh)
    backfill(wh, ratings, first_day, last_day)
    return wh.read("fact_rating")


# Facts without delivery 7.
WITHDRAW_DELIVERY_SQL = _views(
    FACTS_VIEW_SQL.replace("FROM ratings", "FROM (SELECT * FROM ratings WHERE batch_no <> 7) r")
) + "SELECT * FROM facts"

# Facts of keys that came up to delivery 12 or lie in the years 2013 to 2018.
BACKFILL_PERIOD_SQL = _views(FACTS_VIEW_SQL) + """
SELECT * FROM facts
WHERE rating_date BETWEEN DATE '2013-01-01' AND DATE '2018-12-31'
   OR (user_id, movie_id, rating_ts) IN (SELECT (userId, movieId, "timestamp") FROM ratings WHERE batch_no <= 12)"""
