"""Quality-check reports over the delivered ratings and movies tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.conform import complete_ratings
from reelhouse.operators.quality import (
    enforce_quality,
    movies_row_checks,
    quality_report,
    rating_duplicates_check,
    required_columns_report,
    ratings_row_checks,
)
from reelhouse.schemas import RATING_KEY
from reelhouse.sources.tables import INPUT_TABLES, read_movies, read_ratings, read_table, table_exists

log = logging.getLogger(__name__)


def check_rating_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows whose rating is missing or outside [0, 5]."""
    return ratings_row_checks(read_ratings(spark, source_dir), ("rating_range",))


def check_rating_keys_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows missing a user id, movie id or timestamp."""
    return ratings_row_checks(read_ratings(spark, source_dir), ("rating_keys_not_null",))


def check_rating_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows beyond the first per (userId, movieId, timestamp)."""
    return rating_duplicates_check(read_ratings(spark, source_dir))


def check_movie_id_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies rows without a movie id."""
    return movies_row_checks(read_movies(spark, source_dir), ("movie_id_not_null",))


def check_movie_title_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies rows without a title (empty or 'NA' text is a title here)."""
    return movies_row_checks(read_movies(spark, source_dir), ("movie_title_not_null",))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required column names each input lacks; rows and values play no part."""
    return required_columns_report(
        spark, read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "movies")
    )


# Inputs per job: ingestion needs ratings and movies, the legacy conversion
# needs the item and data lines; the genre list is optional.
REQUIRED_INPUTS = {
    "ratings": True,
    "movies": True,
    "item_lines": True,
    "data_lines": True,
    "genre_lines": False,
}


def check_inputs_exist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each input exists, and whether its job requires it."""
    rows = [(name, REQUIRED_INPUTS[name], table_exists(spark, source_dir, name)) for name in INPUT_TABLES]
    schema = T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("required", T.BooleanType()),
            T.StructField("present", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def validate_frames(ratings: DataFrame, movies: DataFrame, stop: bool = True) -> list[tuple[str, int, bool]]:
    """Run the five checks and log every count; with ``stop``, then raise on the first failure."""
    rows = [(r["check"], r["violations"], r["passed"]) for r in quality_report(ratings, movies).collect()]
    for check, violations, passed in rows:
        log.info("check %s: %d violations (%s)", check, violations, "passed" if passed else "FAILED")
    if stop:
        enforce_quality(rows)
    return rows


def validate_raw_zone(spark: SparkSession, source_dir: str, stop: bool = False) -> DataFrame:
    """The five quality checks, one row each, whether or not they pass.

    With ``stop`` a failed check raises ``DataQualityError``, after all five
    counts are logged; the error names the first failed check and carries the
    counts. Changes no table.
    """
    rows = validate_frames(read_ratings(spark, source_dir), read_movies(spark, source_dir), stop)
    return spark.createDataFrame(rows, "check string, violations bigint, passed boolean")


def duplicate_rating_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete rating key on two or more rows.

    copies, distinct non-null ratings, the rating a load keeps (first row in
    delivery order), and the first and last delivery carrying the key. The
    details are worked out for repeated keys alone, usually few.
    """
    rows = complete_ratings(read_ratings(spark, source_dir))
    repeated = rows.groupBy(*RATING_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*RATING_KEY)
    per_key = rows.join(repeated, list(RATING_KEY), "left_semi").groupBy(*RATING_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.min(F.struct("batch_no", "line_no", "rating")).alias("_first"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )
    return per_key.select(
        *RATING_KEY,
        "copies",
        "distinct_ratings",
        F.col("_first.rating").alias("kept_rating"),
        "first_batch",
        "last_batch",
    )


def _report_sql(name: str, violations: str, table: str) -> str:
    return (
        f"SELECT '{name}' AS \"check\", CAST({violations} AS BIGINT) AS violations, "
        f"CAST({violations} AS BIGINT) = 0 AS passed FROM {table}"
    )


# One-row check reports.
CHECK_RATING_RANGE_SQL = _report_sql(
    "rating_range", "count_if(rating IS NULL OR rating < 0 OR rating > 5)", "ratings"
)
CHECK_RATING_KEYS_NOT_NULL_SQL = _report_sql(
    "rating_keys_not_null", 'count_if(userId IS NULL OR movieId IS NULL OR "timestamp" IS NULL)', "ratings"
)
CHECK_RATING_DUPLICATES_SQL = _report_sql(
    "rating_duplicates", "coalesce(sum(n - 1), 0)",
    '(SELECT count(*) AS n FROM ratings GROUP BY userId, movieId, "timestamp")',
)
CHECK_MOVIE_ID_NOT_NULL_SQL = _report_sql("movie_id_not_null", "count_if(movieId IS NULL)", "movies")
CHECK_MOVIE_TITLE_NOT_NULL_SQL = _report_sql("movie_title_not_null", "count_if(title IS NULL)", "movies")

# All five checks on the raw tables.
VALIDATE_RAW_ZONE_SQL = " UNION ALL ".join(
    [CHECK_RATING_RANGE_SQL, CHECK_RATING_KEYS_NOT_NULL_SQL, CHECK_RATING_DUPLICATES_SQL,
     CHECK_MOVIE_ID_NOT_NULL_SQL, CHECK_MOVIE_TITLE_NOT_NULL_SQL]
)

# Keys delivered more than once.
DUPLICATE_RATING_KEYS_SQL = """
SELECT userId, movieId, "timestamp", count(*) AS copies,
       count(DISTINCT rating) AS distinct_ratings,
       arg_min_null(rating, (batch_no, line_no)) AS kept_rating,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY userId, movieId, "timestamp" HAVING count(*) >= 2"""
