"""Catalog views: genre bridge, shared titles, unknown movies, joined facts,
and how one delivery changes the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import split_genres
from reelhouse.operators.conform import build_catalog, build_facts, conform_ratings
from reelhouse.plans.sql_views import CATALOG_VIEW_SQL, FACTS_VIEW_SQL
from reelhouse.sources.tables import read_movies, read_ratings


def explode_movie_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per catalog movie and element of its genre list, with position."""
    catalog = build_catalog(read_movies(spark, source_dir))
    return catalog.select(
        "movie_id", F.posexplode(split_genres("genres")).alias("pos", "genre")
    ).select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def shared_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null titles held by two or more catalog movies, with their ids.

    The id list of a title is bounded by the number of movies sharing that
    exact title; it is sorted in the aggregate, never on the driver.
    """
    catalog = build_catalog(read_movies(spark, source_dir)).where(F.col("title").isNotNull())
    grouped = catalog.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids")
    )
    return grouped.where(F.col("n") >= 2).select(
        "title", F.col("n").cast("int").alias("movies"), "movie_ids"
    )


def unknown_movie_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of movie ids no movies row (any delivery) names, per movie.

    The per-movie aggregate runs before the anti-join, so the join sees one
    row per rated movie rather than one per fact.
    """
    facts = build_facts(read_ratings(spark, source_dir))
    known = (
        read_movies(spark, source_dir)
        .where(F.col("movieId").isNotNull())
        .select(F.col("movieId").alias("_mid"))
        .distinct()
    )
    per_movie = facts.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    )
    return per_movie.join(
        known, per_movie["movie_id"].cast("bigint") == known["_mid"], "left_anti"
    ).select("movie_id", "ratings", "first_date", "last_date")


def join_ratings_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts joined many-to-one to the catalog; unknown movies drop out.

    The catalog side is movie-sized; the join strategy (broadcast or
    shuffle) is left to adaptive execution, which measures it at run time.
    A movie holding a large share of facts is handled by skew-join splitting
    when the join shuffles.
    """
    facts = build_facts(read_ratings(spark, source_dir))
    catalog = build_catalog(read_movies(spark, source_dir))
    return facts.join(catalog, "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "rating_ts", "rating_date", "title", "genres"
    )


def conform_ratings_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete-key ratings rows renamed and typed for the warehouse, row for row."""
    return conform_ratings(read_ratings(spark, source_dir))


def movie_changes(spark: SparkSession, source_dir: str, batch: int = 24) -> DataFrame:
    """Movies whose stored title or genres change when delivery ``batch`` lands.

    Before: the catalog of deliveries before ``batch``; after: up to it.
    Only movies delivered in ``batch`` can change, so the "after" side is
    the last row per movie of that delivery alone, joined to "before".
    """
    movies = read_movies(spark, source_dir)
    before = build_catalog(movies.where(F.col("batch_no") < batch))
    incoming = build_catalog(movies.where(F.col("batch_no") == batch))
    b, a = before.alias("b"), incoming.alias("a")
    changed = ~F.col("b.title").eqNullSafe(F.col("a.title")) | ~F.col("b.genres").eqNullSafe(F.col("a.genres"))
    return b.join(a, "movie_id", "inner").where(changed).select(
        "movie_id",
        F.col("b.title").alias("old_title"),
        F.col("a.title").alias("new_title"),
        F.col("b.genres").alias("old_genres"),
        F.col("a.genres").alias("new_genres"),
    )


_VIEWS = f"WITH {FACTS_VIEW_SQL},{CATALOG_VIEW_SQL}"

# Genre bridge rows.
EXPLODE_MOVIE_GENRES_SQL = """WITH """ + CATALOG_VIEW_SQL.strip() + """
SELECT movie_id, CAST(generate_subscripts(g, 1) AS INT) AS position, unnest(g) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS g FROM catalog
      WHERE genres IS NOT NULL AND genres <> '')"""

# Titles shared by several catalog movies.
SHARED_TITLES_SQL = """WITH """ + CATALOG_VIEW_SQL.strip() + """
SELECT title, CAST(count(*) AS INT) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM catalog WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2"""

# Facts of movies that no movies row names.
UNKNOWN_MOVIE_RATINGS_SQL = f"""WITH {FACTS_VIEW_SQL}
SELECT movie_id, count(*) AS ratings, min(rating_date) AS first_date, max(rating_date) AS last_date
FROM facts WHERE movie_id NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)
GROUP BY movie_id"""

# Facts joined to the catalog.
JOIN_RATINGS_MOVIES_SQL = f"""{_VIEWS}
SELECT f.user_id, f.movie_id, f.rating, f.rating_ts, f.rating_date, c.title, c.genres
FROM facts f JOIN catalog c ON f.movie_id = c.movie_id"""

# Complete-key rows, typed.
CONFORM_RATINGS_SQL = """
SELECT CAST(userId AS INT) AS user_id, CAST(movieId AS INT) AS movie_id,
       CAST(rating AS REAL) AS rating, "timestamp" AS rating_ts,
       DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INT) AS rating_date
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL"""

# Catalog rows that delivery 24 changes.
MOVIE_CHANGES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY batch_no DESC, line_no DESC) AS rn
  FROM movies WHERE movieId IS NOT NULL AND batch_no < 24
), before AS (SELECT movieId, title, genres FROM ranked WHERE rn = 1),
ranked_after AS (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY batch_no DESC, line_no DESC) AS rn
  FROM movies WHERE movieId IS NOT NULL AND batch_no <= 24
), after AS (SELECT movieId, title, genres FROM ranked_after WHERE rn = 1)
SELECT CAST(b.movieId AS INT) AS movie_id, b.title AS old_title, a.title AS new_title,
       b.genres AS old_genres, a.genres AS new_genres
FROM before b JOIN after a ON a.movieId = b.movieId
WHERE b.title IS DISTINCT FROM a.title OR b.genres IS DISTINCT FROM a.genres"""
