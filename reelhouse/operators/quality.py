"""Row-level quality checks, their report, and the quarantine of bad rows.

Each check counts violations instead of testing a boolean aggregate, so a
null never hides a failure. Reports are ``(check, violations, passed)``
rows; the load gate raises on the first failed check after all counts are
known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.conflicts import all_not_null, any_null, delivery_position
from reelhouse.schemas import MOVIES_REQUIRED, RATING_KEY, RATINGS_REQUIRED

# Check names in the order the gate tests them.
CHECK_ORDER = (
    "rating_range",
    "rating_keys_not_null",
    "rating_duplicates",
    "movie_id_not_null",
    "movie_title_not_null",
)


class DataQualityError(RuntimeError):
    """Raised by the load gate; ``report`` holds every check's count."""

    def __init__(self, failed: str, report: list[tuple[str, int, bool]]):
        counts = ", ".join(f"{c}={v}" for c, v, _ in report)
        super().__init__(f"quality check failed: {failed} ({counts})")
        self.failed = failed
        self.report = report


def rating_out_of_range(rating: Column | str = "rating") -> Column:
    """True when a rating is missing or outside [0, 5]."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return ~F.coalesce(r.between(0.0, 5.0), F.lit(False))


def _report_rows(pairs: Sequence[tuple[str, Column]]) -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(v, F.lit(0)).cast("bigint").alias("violations")) for name, v in pairs])
    )


def _finish(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("r.check").alias("check"),
        F.col("r.violations").alias("violations"),
        (F.col("r.violations") == 0).alias("passed"),
    )


def ratings_row_checks(ratings: DataFrame, names: Sequence[str] = ("rating_range", "rating_keys_not_null")) -> DataFrame:
    """Range and missing-key counts over all ratings rows, in one scan."""
    exprs = {
        "rating_range": F.count_if(rating_out_of_range("rating")),
        "rating_keys_not_null": F.count_if(any_null(RATING_KEY)),
    }
    agg = ratings.agg(*[exprs[n].alias(n) for n in names])
    return _finish(agg.select(_report_rows([(n, F.col(n)) for n in names]).alias("r")))


def rating_duplicates_check(ratings: DataFrame) -> DataFrame:
    """Rows beyond the first per (userId, movieId, timestamp), null matching null."""
    per_key = ratings.groupBy(*RATING_KEY).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(F.sum(F.col("n") - 1).alias("d"))
    return _finish(agg.select(_report_rows([("rating_duplicates", F.col("d"))]).alias("r")))


def movies_row_checks(movies: DataFrame, names: Sequence[str] = ("movie_id_not_null", "movie_title_not_null")) -> DataFrame:
    """Missing movie id and missing title counts over all movies rows."""
    exprs = {
        "movie_id_not_null": F.count_if(F.col("movieId").isNull()),
        "movie_title_not_null": F.count_if(F.col("title").isNull()),
    }
    agg = movies.agg(*[exprs[n].alias(n) for n in names])
    return _finish(agg.select(_report_rows([(n, F.col(n)) for n in names]).alias("r")))


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All five checks, one row each, in gate order."""
    parts = (
        ratings_row_checks(ratings)
        .unionByName(rating_duplicates_check(ratings))
        .unionByName(movies_row_checks(movies))
    )
    order = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check"))
    return parts.orderBy(order).select("check", "violations", "passed")


def enforce_quality(report_rows: Sequence[tuple[str, int, bool]]) -> None:
    """Raise ``DataQualityError`` naming the first failed check, if any."""
    by_name = {c: (c, int(v), bool(p)) for c, v, p in report_rows}
    ordered = [by_name[c] for c in CHECK_ORDER if c in by_name]
    for check, _, passed in ordered:
        if not passed:
            raise DataQualityError(check, ordered)


def required_columns_report(spark: SparkSession, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per input, the required column names it lacks (exact, case-sensitive)."""
    rows = []
    for source, df, required in (("ratings", ratings, RATINGS_REQUIRED), ("movies", movies, MOVIES_REQUIRED)):
        present = set(df.columns)
        missing = [c for c in required if c not in present]
        rows.append((source, missing, not missing))
    schema = T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("missing", T.ArrayType(T.StringType())),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    """Raise ``ValueError`` if ``df`` lacks any of the required columns."""
    missing = [c for c in required if c not in set(df.columns)]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def triage_ratings(ratings: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: null for a row a clean load takes,
    else the first reason it fails.

    Reasons in the order tested: ``missing_key``, ``bad_rating``,
    ``duplicate_key`` (another row of the same key comes earlier in delivery
    order; of identical copies of the first line, one passes).

    A hash aggregate finds the repeated keys and their first position; only
    those, usually few, are joined back to the rows, so most rows are judged
    where they are read. Rows that lack a key match nothing in the join.
    """
    columns = ratings.columns
    pos = delivery_position()
    repeated = (
        ratings.where(all_not_null(RATING_KEY))
        .groupBy(*RATING_KEY)
        .agg(F.min(pos).alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )
    judged = ratings.join(repeated, list(RATING_KEY), "left").withColumn(
        "reason",
        F.when(any_null(RATING_KEY), "missing_key")
        .when(rating_out_of_range("rating"), "bad_rating")
        .when(pos != F.col("_first"), "duplicate_key"),
    )
    on_first_line = F.col("reason").isNull() & F.col("_first").isNotNull()

    # A repeated key's first line may itself have identical copies: one passes.
    # Copies are counted, then written out again in blocks of bounded size.
    block = 2**20
    copies = judged.where(on_first_line).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = copies.select("*", F.explode(F.expr(f"sequence(0, (_n - 1) div {block})")).alias("_block"))
    numbered = blocks.repartition(*columns, "_block").select(
        *columns, F.explode(F.expr(f"sequence(_block * {block}, least(_n, (_block + 1) * {block}) - 1)")).alias("_copy")
    )
    first_lines = numbered.select(*columns, F.when(F.col("_copy") > 0, "duplicate_key").alias("reason"))
    return judged.where(~on_first_line).select(*columns, "reason").unionByName(first_lines)


def quarantine_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into (quarantined rows with a reason, clean rows)."""
    triaged = triage_ratings(ratings)
    quarantined = triaged.where(F.col("reason").isNotNull())
    clean = triaged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, clean


def legacy_width_report(spark: SparkSession, fields: int, genres: int) -> DataFrame:
    """One row: fields of the first catalog line, fields required, passed."""
    required = 5 + genres
    schema = T.StructType(
        [
            T.StructField("fields", T.IntegerType()),
            T.StructField("required", T.IntegerType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame([(fields, required, fields >= required)], schema)
