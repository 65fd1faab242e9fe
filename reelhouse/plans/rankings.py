"""Best-rated movies, titles and genres, and their unthresholded summaries.

Plan shape for every ranking: scan (pruned to the used columns) → first row
per rating key (one shuffle and sort) → per-movie count and sum (hash aggregate,
map-side combined, so a movie holding a large share of facts costs no more
than any other) → join with the movie catalog, both sides movie-sized →
regroup by title or exploded genre → top-k without a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.aggregates import (
    genre_summary,
    movie_stats,
    movie_summary,
    ratings_since,
    since_filter,
    title_summary,
    top_k,
)
from reelhouse.operators.conform import build_catalog, build_facts
from reelhouse.plans.params import check_limit, check_min_votes, parse_since
from reelhouse.plans.sql_views import CATALOG_VIEW_SQL, FACTS_VIEW_SQL, round_sql
from reelhouse.sources.tables import read_movies, read_ratings


def movies_ranking(stats: DataFrame, catalog: DataFrame, limit: int, min_votes: int) -> DataFrame:
    """Top movies by rounded average, then votes, then id."""
    summary = movie_summary(stats, catalog).where(F.col("ratings") >= min_votes)
    order = [F.col("avg_rating").desc_nulls_last(), F.col("ratings").desc(), F.col("movie_id").asc()]
    return top_k(summary, order, limit)


def titles_ranking(stats: DataFrame, catalog: DataFrame, limit: int, min_votes: int) -> DataFrame:
    """Top titles (shared titles pooled) by rounded average, votes, title."""
    summary = title_summary(stats, catalog).where(F.col("ratings") >= min_votes)
    order = [F.col("avg_rating").desc_nulls_last(), F.col("ratings").desc(), F.col("title").asc_nulls_first()]
    return top_k(summary, order, limit)


def genres_ranking(stats: DataFrame, catalog: DataFrame, limit: int, min_votes: int) -> DataFrame:
    """Top genres by rounded average, rated facts, genre."""
    summary = genre_summary(stats, catalog).where(F.col("total_ratings") >= min_votes)
    order = [F.col("avg_rating").desc_nulls_last(), F.col("total_ratings").desc(), F.col("genre").asc()]
    return top_k(summary, order, limit)


def _stats_and_catalog(
    spark: SparkSession, source_dir: str, since: dt.date | None, columns: tuple[str, ...] = ("title", "genres")
):
    ratings = ratings_since(read_ratings(spark, source_dir), since)
    facts = since_filter(build_facts(ratings), since)
    return movie_stats(facts), build_catalog(read_movies(spark, source_dir), columns)


def top_movies(
    spark: SparkSession,
    source_dir: str,
    limit: int = 10,
    min_votes: int = 10,
    since: dt.date | str | None = None,
) -> DataFrame:
    """Best-rated movies by id with at least ``min_votes`` facts.

    Columns: movie_id, title, genres, ratings, avg_rating (2 places).
    """
    check_limit(limit, 100)
    check_min_votes(min_votes)
    stats, catalog = _stats_and_catalog(spark, source_dir, parse_since(since))
    return movies_ranking(stats, catalog, limit, min_votes)


def top_titles(
    spark: SparkSession,
    source_dir: str,
    limit: int = 15,
    min_votes: int = 10,
    since: dt.date | str | None = None,
) -> DataFrame:
    """Best-rated titles; movies sharing a title pool their votes.

    ``since`` keeps facts on or after that day before grouping.
    Columns: title, ratings, avg_rating (2 places).
    """
    check_limit(limit)
    check_min_votes(min_votes)
    stats, catalog = _stats_and_catalog(spark, source_dir, parse_since(since), ("title",))
    return titles_ranking(stats, catalog, limit, min_votes)


def top_genres(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """Best-rated genres with at least 10 rated facts.

    Each fact counts fully toward every element of its movie's genre list.
    Columns: genre, total_ratings, avg_rating (2 places).
    """
    check_limit(limit, 50)
    stats, catalog = _stats_and_catalog(spark, source_dir, None, ("genres",))
    return genres_ranking(stats, catalog, limit, 10)


def top_genres_filtered(
    spark: SparkSession,
    source_dir: str,
    limit: int = 10,
    min_votes: int = 10,
    since: dt.date | str | None = None,
) -> DataFrame:
    """Best-rated genres with a chosen threshold and optional start day."""
    check_limit(limit)
    check_min_votes(min_votes)
    stats, catalog = _stats_and_catalog(spark, source_dir, parse_since(since), ("genres",))
    return genres_ranking(stats, catalog, limit, min_votes)


def movie_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes and rounded average of every catalog movie with a fact."""
    stats, catalog = _stats_and_catalog(spark, source_dir, None)
    return movie_summary(stats, catalog)


def genre_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated facts and rounded average of every genre element with a fact."""
    stats, catalog = _stats_and_catalog(spark, source_dir, None, ("genres",))
    return genre_summary(stats, catalog)


_VIEWS = f"WITH {FACTS_VIEW_SQL},{CATALOG_VIEW_SQL}"

# Movie summary: votes and rounded mean per catalog movie with facts.
MOVIE_RATING_SUMMARY_SQL = f"""{_VIEWS}
SELECT c.movie_id, c.title, c.genres, count(*) AS ratings,
       {round_sql('avg(f.rating)', 2)} AS avg_rating
FROM facts f JOIN catalog c ON f.movie_id = c.movie_id
GROUP BY c.movie_id, c.title, c.genres"""

# Top 10 movies with at least 10 votes.
TOP_MOVIES_SQL = f"""SELECT * FROM ({MOVIE_RATING_SUMMARY_SQL}) s
WHERE ratings >= 10
ORDER BY avg_rating DESC NULLS LAST, ratings DESC, movie_id ASC LIMIT 10"""

# Top 15 titles with at least 10 votes.
TOP_TITLES_SQL = f"""{_VIEWS}
SELECT c.title, count(*) AS ratings, {round_sql('avg(f.rating)', 2)} AS avg_rating
FROM facts f JOIN catalog c ON f.movie_id = c.movie_id
GROUP BY c.title HAVING count(*) >= 10
ORDER BY avg_rating DESC NULLS LAST, ratings DESC, title ASC NULLS FIRST LIMIT 15"""

# Genre summary: rated facts and rounded mean per genre element.
GENRE_RATING_SUMMARY_SQL = f"""{_VIEWS},
elements AS (
  SELECT f.rating, unnest(string_split(c.genres, '|')) AS genre
  FROM facts f JOIN catalog c ON f.movie_id = c.movie_id
  WHERE c.genres IS NOT NULL AND c.genres <> ''
)
SELECT genre, count(rating) AS total_ratings, {round_sql('avg(rating)', 2)} AS avg_rating
FROM elements GROUP BY genre"""

# Top 10 genres with at least 10 rated facts.
TOP_GENRES_SQL = f"""SELECT * FROM ({GENRE_RATING_SUMMARY_SQL}) s
WHERE total_ratings >= 10
ORDER BY avg_rating DESC NULLS LAST, total_ratings DESC, genre ASC LIMIT 10"""

TOP_GENRES_FILTERED_SQL = TOP_GENRES_SQL
