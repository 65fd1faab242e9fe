"""Rankings from several start dates on, answered from a few stored periods each."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans.params import check_limit, check_min_votes
from reelhouse.plans.rankings import titles_ranking
from reelhouse.plans.sql_views import CATALOG_VIEW_SQL, FACTS_VIEW_SQL, _views, round_sql
from reelhouse.plans.warehouse import (
    Warehouse,
    load_with_quarantine_into,
    movie_stats_since,
    new_warehouse,
    track_periods,
)
from reelhouse.sources.tables import read_movies, read_ratings


def top_titles_by_start_year(
    spark: SparkSession,
    source_dir: str,
    years: int = 5,
    limit: int = 15,
    min_votes: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Best-rated titles counted from the start of each of the last ``years`` years on.

    Columns: since, rank, title, ratings, avg_rating (2 places). The last year is
    that of the latest fact. Each start date reads a few periods per movie
    instead of all later facts. Without a warehouse, every delivery is loaded first.
    """
    check_limit(years, 100)
    check_limit(limit)
    check_min_votes(min_votes)
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    if not wh.store.exists("fact_rating"):
        load_with_quarantine_into(wh, read_ratings(spark, source_dir), read_movies(spark, source_dir))
    track_periods(wh)
    latest = wh.read("fact_rating").agg(F.max("rating_date")).first()[0]
    last = latest.year if latest else 1970
    catalog, rankings = wh.read("dim_movie"), []
    for year in range(last - years + 1, last + 1):
        since = dt.date(year, 1, 1)
        top = titles_ranking(movie_stats_since(wh, since), catalog, limit, min_votes)
        order = [F.col("avg_rating").desc_nulls_last(), F.col("ratings").desc(), F.col("title").asc_nulls_first()]
        rank = F.row_number().over(Window.orderBy(*order))  # of ``limit`` rows
        rankings.append(top.select(F.lit(since).alias("since"), rank.alias("rank"), "title", "ratings", "avg_rating"))
    return reduce(DataFrame.unionAll, rankings)


# The 15 best titles from the start of each of the last five years on.
TOP_TITLES_BY_START_YEAR_SQL = _views(FACTS_VIEW_SQL, CATALOG_VIEW_SQL) + f"""
, starts AS (
  SELECT make_date(CAST((SELECT year(max(rating_date)) FROM facts) - i AS INT), 1, 1) AS since FROM range(5) r(i)
), pooled AS (
  SELECT since, title, count(*) AS ratings, {round_sql("avg(rating)", 2)} AS avg_rating
  FROM starts JOIN facts ON rating_date >= since JOIN catalog USING (movie_id)
  GROUP BY since, title HAVING count(*) >= 10
)
SELECT since, CAST(row_number() OVER (
         PARTITION BY since ORDER BY avg_rating DESC NULLS LAST, ratings DESC, title NULLS FIRST) AS INT) AS rank,
       title, ratings, avg_rating
FROM pooled QUALIFY rank <= 15"""
