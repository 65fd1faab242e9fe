"""Operational views of the facts: user activity, rating values per delivery,
and late ratings that reopen old days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import round_half_up
from reelhouse.functions.dates import rating_date
from reelhouse.operators.conflicts import all_not_null, first_per_key
from reelhouse.functions import split_genres
from reelhouse.operators.conform import build_catalog, to_fact_columns
from reelhouse.plans.sql_views import round_sql
from reelhouse.schemas import RATING_KEY
from reelhouse.schemas import MISSING_TOKENS
from reelhouse.sources.tables import read_movies, read_ratings


def facts_with_delivery(ratings: DataFrame) -> DataFrame:
    """Facts (first row per rating key) plus the delivery that brought them."""
    firsts = first_per_key(ratings.where(all_not_null(RATING_KEY)), RATING_KEY, payload=("rating",))
    return to_fact_columns(firsts.withColumnRenamed("batch_no", "first_batch"), keep=("first_batch",))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: facts, distinct movies, first and last day, mean rating.

    Distinct movies are counted in two aggregation levels, (user, movie)
    and then user, so the heaviest users are combined map-side like all
    others.
    """
    facts = facts_with_delivery(read_ratings(spark, source_dir))
    per_movie = facts.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    )
    per_user = per_movie.groupBy("user_id").agg(
        F.sum("n").alias("ratings"),
        F.count(F.lit(1)).alias("movies"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("rated").alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return per_user.select(
        "user_id",
        "ratings",
        "movies",
        "first_date",
        "last_date",
        round_half_up(F.try_divide(F.col("rating_sum"), F.col("rated").cast("double")), 2).alias("avg_rating"),
    )


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of users' first ratings, how many still rate in each later month.

    One row per (first_month, active_month) with an active user. A user's
    ratings reduce to the months they fall in, map-side first, so the
    heaviest users cost no more than others.
    """
    ratings = read_ratings(spark, source_dir).where(all_not_null(RATING_KEY))
    month = F.trunc(rating_date("timestamp"), "month")
    users = ratings.select("userId", month.alias("month")).groupBy("userId").agg(F.collect_set("month").alias("months"))
    active = users.select(F.array_min("months").alias("first_month"), F.explode("months").alias("active_month"))
    counts = active.groupBy("first_month", "active_month").agg(F.count(F.lit(1)).alias("active_users"))
    newcomers = F.when(F.col("active_month") == F.col("first_month"), F.col("active_users"))
    cohort = F.max(newcomers).over(Window.partitionBy("first_month")).alias("cohort_users")
    return counts.select("first_month", "active_month", cohort, "active_users")


# Users by first month, and those of them active in each month.
USER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT userId, date_trunc('month', DATE '1970-01-01' + CAST(floor("timestamp" / 86400.0) AS INTEGER))::DATE AS month
  FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT userId, min(month) AS first_month FROM m GROUP BY userId),
c AS (SELECT first_month, count(*) AS cohort_users FROM f GROUP BY first_month)
SELECT first_month, month AS active_month, cohort_users, count(*) AS active_users
FROM m JOIN f USING (userId) JOIN c USING (first_month) GROUP BY ALL
"""


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts per rating value, per delivery and over all deliveries.

    ``batch_no`` is the delivery that brought the facts, or null on the
    all-deliveries rows; ``share`` is the fraction of that scope's facts.
    Null ratings form their own value. Each per-delivery row also counts toward
    the totals over all deliveries, so the ratings are read and deduplicated
    once; the shares are a window over both.
    """
    facts = facts_with_delivery(read_ratings(spark, source_dir))
    by_delivery = facts.groupBy("first_batch", "rating").agg(F.count(F.lit(1)).alias("facts"))
    scopes = F.explode(F.array("first_batch", F.lit(None))).alias("batch_no")
    rows = by_delivery.select(scopes, "rating", "facts").groupBy("batch_no", "rating").agg(F.sum("facts").alias("facts"))
    scope = Window.partitionBy("batch_no")
    return rows.select(
        "batch_no",
        "rating",
        "facts",
        (F.col("facts") / F.sum("facts").over(scope)).alias("share"),
    )


def late_ratings_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: new facts, and those that land on a day earlier than the
    latest day any earlier delivery already brought (late facts), with the
    number of distinct days they reopen and the earliest of them.

    Late facts are what make a stored daily table stale. The per-delivery
    latest day is a table with one row per delivery; its running maximum is
    a window over that small table, joined back by delivery.
    """
    facts = facts_with_delivery(read_ratings(spark, source_dir))
    # one row per delivery and day; every column below follows from these
    days = facts.groupBy("first_batch", "rating_date").agg(F.count(F.lit(1)).alias("n"))
    per_delivery = days.groupBy("first_batch").agg(F.max("rating_date").alias("last_day"))
    earlier = Window.orderBy("first_batch").rowsBetween(Window.unboundedPreceding, -1)
    covered = per_delivery.select("first_batch", F.max("last_day").over(earlier).alias("covered_until"))
    is_late = F.col("covered_until").isNotNull() & (F.col("rating_date") < F.col("covered_until"))
    return (
        days.join(covered, "first_batch")
        .groupBy(F.col("first_batch").alias("batch_no"))
        .agg(
            F.sum("n").alias("new_facts"),
            F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("late_facts"),
            F.count_if(is_late).alias("reopened_days"),
            F.min(F.when(is_late, F.col("rating_date"))).alias("earliest_late_day"),
        )
        .orderBy("batch_no")
    )


def movie_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie and calendar month: facts and the mean rating (2 places).

    One aggregation keyed by (movie, month) after the first-row-per-key
    step; a movie holding a large share of facts is combined map-side.
    """
    facts = facts_with_delivery(read_ratings(spark, source_dir))
    monthly = facts.groupBy("movie_id", F.trunc("rating_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )
    return monthly.select(
        "movie_id",
        "month",
        "ratings",
        round_half_up(F.try_divide(F.col("rating_sum"), F.col("rated").cast("double")), 2).alias("avg_rating"),
    )


def genre_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre element and calendar month: rated facts and mean rating.

    Facts reduce to (rated, sum) per (movie, month) first; only that result
    joins the catalog and is exploded into genres, as the genre ranking does.
    """
    facts = facts_with_delivery(read_ratings(spark, source_dir))
    per_movie = facts.groupBy("movie_id", F.trunc("rating_date", "month").alias("month")).agg(
        F.count("rating").alias("rated"), F.sum(F.col("rating").cast("double")).alias("rating_sum")
    )
    catalog = build_catalog(read_movies(spark, source_dir), ("genres",))
    exploded = per_movie.join(catalog, "movie_id", "inner").select(
        F.explode(split_genres("genres")).alias("genre"), "month", "rated", "rating_sum"
    )
    pooled = exploded.groupBy("genre", "month").agg(
        F.sum("rated").alias("total_ratings"), F.sum("rating_sum").alias("rating_sum")
    )
    return pooled.select(
        "genre",
        "month",
        "total_ratings",
        round_half_up(F.try_divide(F.col("rating_sum"), F.col("total_ratings").cast("double")), 2).alias("avg_rating"),
    )


# Titles longer than this are counted as suspiciously long.
LONG_TITLE = 1000


def _untidy_genre(element):
    """An element with outer spaces, or written entirely in lower case."""
    lower_case = (element != "") & (F.lower(element) == element) & (F.upper(element) != element)
    return (element != F.trim(element)) | lower_case


def catalog_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: movies rows whose title or genres look malformed.

    Counts rows with a null, empty, token-like ('NA', 'null', ...) or very
    long title, and genre lists that are null or empty, hold an empty
    element, or have outer spaces or lower-case elements.
    """
    movies = read_movies(spark, source_dir)
    title, genres = F.col("title"), F.col("genres")
    elements = F.split(genres, r"\|", -1)
    return movies.groupBy(F.col("batch_no").cast("int").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("movie_rows"),
        F.count_if(title.isNull()).alias("null_titles"),
        F.count_if(title == "").alias("empty_titles"),
        F.count_if(title.isin(list(MISSING_TOKENS))).alias("token_titles"),
        F.count_if(F.length(title) > LONG_TITLE).alias("long_titles"),
        F.count_if(genres.isNull() | (genres == "")).alias("missing_genres"),
        F.count_if(F.exists(elements, lambda e: e == "") & (genres != "")).alias("empty_genre_elements"),
        F.count_if(F.exists(elements, _untidy_genre)).alias("untidy_genre_elements"),
    ).orderBy("batch_no")


_FIRST_ROWS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, "timestamp" ORDER BY batch_no, line_no) AS rn
  FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
), facts AS (
  SELECT CAST(userId AS INT) AS user_id, CAST(movieId AS INT) AS movie_id, CAST(rating AS REAL) AS rating,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INT) AS rating_date, batch_no AS first_batch
  FROM ranked WHERE rn = 1
)"""

# Per user activity.
USER_ACTIVITY_SUMMARY_SQL = _FIRST_ROWS + f"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       min(rating_date) AS first_date, max(rating_date) AS last_date,
       {round_sql('avg(rating)', 2)} AS avg_rating
FROM facts GROUP BY user_id"""

# Facts per rating value, per delivery and overall, with shares.
RATING_DISTRIBUTION_SQL = _FIRST_ROWS + """
SELECT first_batch AS batch_no, rating, count(*) AS facts,
       count(*) / sum(count(*)) OVER (PARTITION BY first_batch) AS share
FROM facts GROUP BY first_batch, rating
UNION ALL
SELECT CAST(NULL AS INT), rating, count(*), count(*) / sum(count(*)) OVER ()
FROM facts GROUP BY rating"""

# Late facts per delivery.
LATE_RATINGS_BY_DELIVERY_SQL = _FIRST_ROWS + """,
last_day AS (SELECT first_batch, max(rating_date) AS d FROM facts GROUP BY first_batch),
covered AS (
  SELECT first_batch, max(d) OVER (ORDER BY first_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM last_day
), tagged AS (
  SELECT f.*, (c.until IS NOT NULL AND f.rating_date < c.until) AS late
  FROM facts f JOIN covered c USING (first_batch)
)
SELECT first_batch AS batch_no, count(*) AS new_facts, count_if(late) AS late_facts,
       CAST(count(DISTINCT CASE WHEN late THEN rating_date END) AS BIGINT) AS reopened_days,
       min(CASE WHEN late THEN rating_date END) AS earliest_late_day
FROM tagged GROUP BY first_batch ORDER BY batch_no"""


# Facts and mean rating per movie and month.
MOVIE_RATING_TREND_SQL = _FIRST_ROWS + f"""
SELECT movie_id, CAST(date_trunc('month', rating_date) AS DATE) AS month, count(*) AS ratings,
       {round_sql('avg(rating)', 2)} AS avg_rating
FROM facts GROUP BY movie_id, date_trunc('month', rating_date)"""


# Rated facts and mean rating per genre element and month.
GENRE_RATING_TREND_SQL = _FIRST_ROWS + """,
catalog AS (
  SELECT CAST(movieId AS INT) AS movie_id, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY batch_no DESC, line_no DESC) AS rn
    FROM movies WHERE movieId IS NOT NULL) WHERE rn = 1
), elements AS (
  SELECT f.rating, CAST(date_trunc('month', f.rating_date) AS DATE) AS month,
         unnest(string_split(c.genres, '|')) AS genre
  FROM facts f JOIN catalog c ON f.movie_id = c.movie_id
  WHERE c.genres IS NOT NULL AND c.genres <> ''
)
SELECT genre, month, count(rating) AS total_ratings,
       CAST(round(CAST(avg(rating) AS DECIMAL(24,14)), 2) AS DOUBLE) AS avg_rating
FROM elements GROUP BY genre, month"""
