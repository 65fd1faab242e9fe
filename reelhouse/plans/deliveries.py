"""Per-delivery views of the load: what each delivery added, drift of a stale
daily table, incremental refresh of the daily table, replay in order, the
quarantine of bad ratings rows, and reads of the stored daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.aggregates import daily_metrics as daily_from_facts
from reelhouse.operators.conflicts import all_not_null, any_null, first_per_key
from reelhouse.operators.conform import to_fact_columns
from reelhouse.operators.quality import triage_ratings
from reelhouse.plans.params import parse_since
from reelhouse.plans.sql_views import DAILY_SQL, round_sql
from reelhouse.plans.warehouse import (
    SCHEMAS,
    Warehouse,
    append_facts,
    load_rows,
    load_with_quarantine_into,
    materialize_daily,
    new_warehouse,
    refresh_days,
    track_days,
)
from reelhouse.schemas import RATING_KEY
from reelhouse.sources.table_store import Staged, TableStore
from reelhouse.sources.tables import fresh_folder, read_movies, read_ratings


def delivery_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: lines, set-aside rows, new facts, ignored repeats, new
    users, movie rows and new movies, as loading deliveries in order gives.

    Computed in one pass per table instead of replaying loads: a key, user
    or movie is new in the delivery where it first appears, so "first
    delivery per key" aggregates (map-side combined) give every count.
    """
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    complete = ratings.where(all_not_null(RATING_KEY))

    lines = ratings.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(any_null(RATING_KEY)).alias("quarantined")
    )
    key_first = complete.groupBy(*RATING_KEY).agg(F.min("batch_no").alias("batch_no"))
    facts = key_first.groupBy("batch_no").agg(F.count(F.lit(1)).alias("new_facts"))
    user_first = complete.groupBy("userId").agg(F.min("batch_no").alias("batch_no"))
    users = user_first.groupBy("batch_no").agg(F.count(F.lit(1)).alias("new_users"))
    with_id = movies.where(F.col("movieId").isNotNull())
    movie_rows = with_id.groupBy("batch_no").agg(F.count(F.lit(1)).alias("movie_rows"))
    movie_first = with_id.groupBy("movieId").agg(F.min("batch_no").alias("batch_no"))
    new_movies = movie_first.groupBy("batch_no").agg(F.count(F.lit(1)).alias("new_movies"))
    batches = ratings.select("batch_no").union(movies.select("batch_no")).distinct()

    out = batches
    for part in (lines, facts, users, movie_rows, new_movies):
        out = out.join(part, "batch_no", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        F.col("batch_no").cast("int").alias("batch_no"),
        z("lines").alias("lines"),
        z("quarantined").alias("quarantined"),
        z("new_facts").alias("new_facts"),
        (z("lines") - z("quarantined") - z("new_facts")).alias("ignored"),
        z("new_users").alias("new_users"),
        z("movie_rows").alias("movie_rows"),
        z("new_movies").alias("new_movies"),
    ).orderBy("batch_no")


def _facts_with_batch(ratings: DataFrame) -> DataFrame:
    """Facts plus the delivery of their first row."""
    firsts = first_per_key(ratings.where(all_not_null(RATING_KEY)), RATING_KEY, payload=("rating",))
    return to_fact_columns(firsts.withColumnRenamed("batch_no", "first_batch"), keep=("first_batch",))


def daily_metrics_drift(spark: SparkSession, source_dir: str, batch: int = 24) -> DataFrame:
    """Days where the daily table built before delivery ``batch`` differs from
    one rebuilt after it (a side without the day has nulls).

    Facts up to ``batch`` are deduplicated once; the stored side keeps the
    facts whose first row came before ``batch``, which are exactly the facts
    a load of those deliveries holds.
    """
    facts = _facts_with_batch(read_ratings(spark, source_dir).where(F.col("batch_no") <= batch))
    stored = daily_from_facts(facts.where(F.col("first_batch") < batch)).alias("s")
    fresh = daily_from_facts(facts).alias("f")
    joined = stored.join(fresh, "rating_date", "full_outer")
    differs = (
        ~F.col("s.ratings_cnt").eqNullSafe(F.col("f.ratings_cnt"))
        | ~F.col("s.users_active").eqNullSafe(F.col("f.users_active"))
        | ~F.col("s.avg_rating").eqNullSafe(F.col("f.avg_rating"))
    )
    return joined.where(differs).select(
        "rating_date",
        F.col("s.ratings_cnt").alias("stored_cnt"),
        F.col("f.ratings_cnt").alias("fresh_cnt"),
        F.col("s.users_active").alias("stored_users"),
        F.col("f.users_active").alias("fresh_users"),
        F.col("s.avg_rating").alias("stored_avg"),
        F.col("f.avg_rating").alias("fresh_avg"),
    )


def refresh_daily_metrics_for_delivery(spark: SparkSession, source_dir: str, batch: int = 24) -> DataFrame:
    """Bring the stored daily table up to date after delivery ``batch``.

    Builds the warehouse and daily table of the earlier deliveries, appends
    the delivery's new facts, and rewrites only the days they touch, from the
    parts that each load keeps of the daily table and not from old facts.
    Returns the whole daily table afterwards, in date order.
    """
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    wh = new_warehouse(spark)
    load_with_quarantine_into(wh, ratings.where(F.col("batch_no") < batch), movies.where(F.col("batch_no") < batch))
    materialize_daily(wh, refresh=True)
    track_days(wh)
    delivery = ratings.where((F.col("batch_no") == batch) & all_not_null(RATING_KEY))
    commit = append_facts(wh, delivery)
    if commit is not None and commit.rows > 0:
        added = spark.read.schema(SCHEMAS["fact_rating"]).parquet(commit.segment)
        refresh_days(wh, added)
    return wh.read("daily_metrics").orderBy("rating_date")


def replay_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load deliveries one by one, in order, and report table sizes after each.

    Each delivery is a separate load onto the state the earlier ones left
    (rows lacking a key set aside). Sizes come from the row counts each
    write observes, so no table is counted again.
    """
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    bounds = ratings.select("batch_no").union(movies.select("batch_no")).agg(
        F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi")
    ).first()
    if bounds["hi"] is None:
        return spark.createDataFrame([], "batch_no int, facts_after bigint, users_after bigint, movies_after bigint")
    # Every delivery number from 1 up to the largest; a number with no rows
    # repeats the previous sizes.
    batches = range(min(1, int(bounds["lo"])), int(bounds["hi"]) + 1)
    wh = new_warehouse(spark, "replay")
    facts = users = movies_n = 0
    out = []
    for b in batches:
        commits = load_rows(
            wh,
            ratings.where(F.col("batch_no") == b),
            movies.where(F.col("batch_no") == b),
            quarantine=True,
            tag=f"delivery{b:06d}",
        )
        facts += _rows(commits.get("fact_rating"))
        users += _rows(commits.get("dim_user"))
        movies_n = _rows(commits.get("dim_movie")) or movies_n
        out.append((int(b), facts, users, movies_n))
    return spark.createDataFrame(
        out, "batch_no int, facts_after bigint, users_after bigint, movies_after bigint"
    )


def _rows(commit) -> int:
    return commit.rows if commit is not None else 0


def quarantine_bad_ratings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set aside every ratings row a clean load must not take, with a reason.

    All rows are classified in one pass and written once, split by outcome;
    the quarantined rows and the clean batch then become visible together as
    two tables. Returns the quarantined rows as written.
    """
    ratings = read_ratings(spark, source_dir)
    triaged = triage_ratings(ratings).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    store = TableStore(spark, output_dir or fresh_folder(spark, "quarantine"))
    folder = store.new_segment_path("triage")
    seen = Observation("triage_rows")
    counted = triaged.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
    )
    counted.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    total, quarantined = int(seen.get["rows"]), int(seen.get["quarantined"])
    store.commit(
        [
            Staged("quarantined_ratings", "overwrite", f"{folder}/outcome=quarantined", None, quarantined),
            Staged("clean_ratings", "overwrite", f"{folder}/outcome=clean", None, total - quarantined),
        ]
    )
    schema = T.StructType([*ratings.schema.fields, T.StructField("reason", T.StringType())])
    return store.read("quarantined_ratings", schema)


def daily_metrics_since(
    spark: SparkSession, source_dir: str, since: dt.date | str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """The stored daily table from ``since`` on (ISO date; None or '' for
    all), in date order.

    Without a warehouse, one is loaded from every delivery with quarantine
    and its daily table is materialized first.
    """
    bound = parse_since(since)
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    if not wh.store.exists("daily_metrics"):
        if not wh.store.exists("fact_rating"):
            load_with_quarantine_into(wh, read_ratings(spark, source_dir), read_movies(spark, source_dir))
        materialize_daily(wh, refresh=True)
    daily = wh.read("daily_metrics")
    if bound is not None:
        daily = daily.where(F.col("rating_date") >= F.lit(bound))
    return daily.orderBy("rating_date")


def latest_daily_rows(
    spark: SparkSession, source_dir: str, since: dt.date | str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """The last 20 stored daily rows from ``since`` on, in ascending order.

    These are the latest 20 days that have a row, not 20 calendar days.
    """
    daily = daily_metrics_since(spark, source_dir, since, warehouse_dir)
    return daily.orderBy(F.col("rating_date").desc()).limit(20).orderBy("rating_date")


_COMPLETE = 'userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL'

# What loading each delivery in order does.
DELIVERY_LOAD_SUMMARY_SQL = f"""
WITH b AS (SELECT batch_no FROM ratings UNION SELECT batch_no FROM movies),
l AS (SELECT batch_no, count(*) AS lines, count_if(NOT ({_COMPLETE})) AS q FROM ratings GROUP BY batch_no),
kf AS (SELECT min(batch_no) AS batch_no FROM ratings WHERE {_COMPLETE} GROUP BY userId, movieId, "timestamp"),
f AS (SELECT batch_no, count(*) AS nf FROM kf GROUP BY batch_no),
uf AS (SELECT min(batch_no) AS batch_no FROM ratings WHERE {_COMPLETE} GROUP BY userId),
u AS (SELECT batch_no, count(*) AS nu FROM uf GROUP BY batch_no),
mr AS (SELECT batch_no, count(*) AS rows FROM movies WHERE movieId IS NOT NULL GROUP BY batch_no),
mf AS (SELECT min(batch_no) AS batch_no FROM movies WHERE movieId IS NOT NULL GROUP BY movieId),
m AS (SELECT batch_no, count(*) AS nm FROM mf GROUP BY batch_no)
SELECT CAST(b.batch_no AS INT) AS batch_no, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(q, 0) AS BIGINT) AS quarantined, CAST(coalesce(nf, 0) AS BIGINT) AS new_facts,
       CAST(coalesce(lines, 0) - coalesce(q, 0) - coalesce(nf, 0) AS BIGINT) AS ignored,
       CAST(coalesce(nu, 0) AS BIGINT) AS new_users, CAST(coalesce(rows, 0) AS BIGINT) AS movie_rows,
       CAST(coalesce(nm, 0) AS BIGINT) AS new_movies
FROM b LEFT JOIN l USING (batch_no) LEFT JOIN f USING (batch_no) LEFT JOIN u USING (batch_no)
LEFT JOIN mr USING (batch_no) LEFT JOIN m USING (batch_no)
ORDER BY batch_no"""

# Table sizes after loading deliveries 1, 2, ... in order.
REPLAY_DELIVERIES_SQL = f"""
WITH kf AS (SELECT min(batch_no) AS b FROM ratings WHERE {_COMPLETE} GROUP BY userId, movieId, "timestamp"),
uf AS (SELECT min(batch_no) AS b FROM ratings WHERE {_COMPLETE} GROUP BY userId),
mf AS (SELECT min(batch_no) AS b FROM movies WHERE movieId IS NOT NULL GROUP BY movieId),
n AS (SELECT CAST(range AS INT) AS batch_no FROM range(1, (SELECT max(batch_no) FROM
      (SELECT batch_no FROM ratings UNION ALL SELECT batch_no FROM movies)) + 1))
SELECT n.batch_no,
       (SELECT count(*) FROM kf WHERE b <= n.batch_no) AS facts_after,
       (SELECT count(*) FROM uf WHERE b <= n.batch_no) AS users_after,
       (SELECT count(*) FROM mf WHERE b <= n.batch_no) AS movies_after
FROM n ORDER BY n.batch_no"""

# Days where the daily table before delivery 24 differs from after it.
DAILY_METRICS_DRIFT_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, "timestamp" ORDER BY batch_no, line_no) AS rn
  FROM ratings WHERE {_COMPLETE} AND batch_no <= 24
), facts AS (
  SELECT CAST(userId AS INT) AS user_id, CAST(rating AS REAL) AS rating, batch_no,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INT) AS rating_date
  FROM ranked WHERE rn = 1
), s AS (
  SELECT rating_date, CAST(count(*) AS INT) AS c, CAST(count(DISTINCT user_id) AS INT) AS u,
         {round_sql('avg(rating)', 3)} AS a FROM facts WHERE batch_no < 24 GROUP BY rating_date
), f AS (
  SELECT rating_date, CAST(count(*) AS INT) AS c, CAST(count(DISTINCT user_id) AS INT) AS u,
         {round_sql('avg(rating)', 3)} AS a FROM facts GROUP BY rating_date
)
SELECT coalesce(s.rating_date, f.rating_date) AS rating_date, s.c AS stored_cnt, f.c AS fresh_cnt,
       s.u AS stored_users, f.u AS fresh_users, s.a AS stored_avg, f.a AS fresh_avg
FROM s FULL OUTER JOIN f ON s.rating_date = f.rating_date
WHERE s.c IS DISTINCT FROM f.c OR s.u IS DISTINCT FROM f.u OR s.a IS DISTINCT FROM f.a"""

# The daily table after refreshing it for delivery 24 (that is, over all facts).
REFRESH_DAILY_METRICS_FOR_DELIVERY_SQL = DAILY_SQL

# Stored daily table, all of it, in date order; and its last 20 rows.
DAILY_METRICS_SINCE_SQL = DAILY_SQL
LATEST_DAILY_ROWS_SQL = f"SELECT * FROM (SELECT * FROM ({DAILY_SQL}) d ORDER BY rating_date DESC LIMIT 20) t ORDER BY rating_date"

# Ratings rows set aside, with the first reason each fails.
QUARANTINE_BAD_RATINGS_SQL = f"""
SELECT userId, movieId, rating, "timestamp", batch_no, line_no, reason FROM (
  SELECT *, CASE
      WHEN NOT ({_COMPLETE}) THEN 'missing_key'
      WHEN rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 5 THEN 'bad_rating'
      WHEN row_number() OVER (PARTITION BY userId, movieId, "timestamp" ORDER BY batch_no, line_no) > 1
        THEN 'duplicate_key'
    END AS reason
  FROM ratings
) WHERE reason IS NOT NULL"""
