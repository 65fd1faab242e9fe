"""The batch pipeline: ingest → validate → load → admin.

Stages run in order and stop at the first failure; tables written by
earlier stages stay. Every stage is a Spark job over whole tables; only
small reports (row counts, check counts) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.aggregates import movie_summary
from reelhouse.plans.checks import validate_frames
from reelhouse.plans.sql_views import daily_sql
from reelhouse.plans.warehouse import (
    LOAD_STAR_SCHEMA_SQL,
    Warehouse,
    current_movie_stats,
    layout_facts,
    load_whole_deliveries,
    load_with_quarantine_into,
    materialize_daily,
    report_rejected,
)
from reelhouse.sources.delimited import read_movies_csv, read_ratings_csv
from reelhouse.sources.table_store import TableStore
from reelhouse.sources.tables import fresh_folder, read_movies, read_ratings, require_inputs

STAGES = ("ingest", "validate", "load", "admin")


def ingest_into(spark: SparkSession, store: TableStore, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Replace the raw snapshots with every input row and column.

    Repeats, nulls and extra columns are kept, as are batch_no and line_no,
    so delivery order stays recoverable. Both snapshots become visible in
    one commit; a stop midway leaves the previous ones readable.
    """
    staged = [store.stage(f"raw_{source}", df, "overwrite") for source, df in (("ratings", ratings), ("movies", movies))]
    counts = [(source, commit.rows) for source, commit in zip(("ratings", "movies"), store.commit(staged))]
    return spark.createDataFrame(counts, "source string, rows bigint")


def read_raw(store: TableStore, source: str) -> DataFrame:
    """The current raw snapshot of ``source`` with its landed columns."""
    paths = store.segments(f"raw_{source}")
    if not paths:
        raise FileNotFoundError(f"raw zone has no {source} snapshot")
    return store.spark.read.parquet(*paths)


def ingest_raw_zone(spark: SparkSession, source_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land all ratings and movies rows in the raw zone; returns rows landed."""
    require_inputs(spark, source_dir, ("ratings", "movies"))
    store = TableStore(spark, raw_dir or fresh_folder(spark, "raw"))
    return ingest_into(spark, store, read_ratings(spark, source_dir), read_movies(spark, source_dir))


def read_csv_delivery(spark: SparkSession, source_dir: str, batch_no: int) -> tuple[DataFrame, DataFrame]:
    """Rows of ``ratings.csv`` and ``movies.csv`` (files or folders) as one delivery."""
    return (
        read_ratings_csv(spark, f"{source_dir}/ratings.csv", batch_no),
        read_movies_csv(spark, f"{source_dir}/movies.csv", batch_no),
    )


def load_csv_files(spark: SparkSession, source_dir: str, root: str, batch_no: int = 1) -> DataFrame:
    """Load ``ratings.csv`` and ``movies.csv`` into the warehouse under ``root``.

    Both files land in the raw zone first. The first line per rating key and
    the last line per movie count; lines lacking a key are set aside. Later
    files should carry a higher ``batch_no``. Returns every stored movie with
    its number of ratings and their average.
    """
    ratings, movies = read_csv_delivery(spark, source_dir, batch_no)
    raw, wh = TableStore(spark, f"{root}/raw"), Warehouse.at(spark, f"{root}/warehouse")
    ingest_into(spark, raw, ratings, movies)
    load_with_quarantine_into(wh, read_raw(raw, "ratings"), read_raw(raw, "movies"))
    return movie_summary(current_movie_stats(wh), wh.read("dim_movie"), unrated=True)


def run_pipeline(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    only: str | None = None,
    skip_validate: bool = False,
    batch: int = 24,
    csv: bool = False,
) -> DataFrame:
    """Run the stages in order, or just ``only`` (which overrides skipping).

    The source holds Parquet tables, of which deliveries 1 to ``batch`` are
    taken, or with ``csv`` the files of delivery ``batch``.

    Returns the output of the last stage run: rows landed (ingest), the
    check report (validate), fact_rating (load) or the daily table (admin,
    and a full run). A failing stage raises and later stages do not run. A
    delivery that lacks keys is left out by the load, which is not a failure.
    """
    if only is not None and only not in STAGES:
        raise ValueError(f"unknown stage {only!r}; expected one of {', '.join(STAGES)}")
    root = warehouse_dir or fresh_folder(spark, "pipeline")
    raw = TableStore(spark, f"{root}/raw")
    wh = Warehouse.at(spark, f"{root}/warehouse")
    wanted = [only] if only else [s for s in STAGES if not (s == "validate" and skip_validate)]
    result: DataFrame | None = None
    for stage in wanted:
        if stage == "ingest":
            if csv:
                ratings, movies = read_csv_delivery(spark, source_dir, batch)
            else:
                require_inputs(spark, source_dir, ("ratings", "movies"))
                ratings = read_ratings(spark, source_dir).where(F.col("batch_no") <= batch)
                movies = read_movies(spark, source_dir).where(F.col("batch_no") <= batch)
            result = ingest_into(spark, raw, ratings, movies)
        elif stage == "validate":
            rows = validate_frames(read_raw(raw, "ratings"), read_raw(raw, "movies"))
            result = spark.createDataFrame(rows, "check string, violations bigint, passed boolean")
        elif stage == "load":
            report_rejected(load_whole_deliveries(wh, read_raw(raw, "ratings"), read_raw(raw, "movies")))
            result = wh.read("fact_rating")
        else:
            materialize_daily(wh, refresh=True)
            layout_facts(wh)
            result = wh.read("daily_metrics").orderBy("rating_date")
    return result


def run_all_stages(spark: SparkSession, source_dir: str, batch: int = 24, skip_validate: bool = True) -> DataFrame:
    """Ingest, validate unless skipped, load, then daily table and layout.

    Validation is skipped by default, since one failed check stops the run.
    Returns the stored daily table after a successful run.
    """
    return run_pipeline(spark, source_dir, batch=batch, skip_validate=skip_validate)


def run_one_stage(
    spark: SparkSession, source_dir: str, stage: str = "ingest", warehouse_dir: str | None = None
) -> DataFrame:
    """Run exactly one named stage against the pipeline folder."""
    return run_pipeline(spark, source_dir, warehouse_dir=warehouse_dir, only=stage)


# Rows landed per input.
INGEST_RAW_ZONE_SQL = """
SELECT 'ratings' AS source, count(*) AS rows FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies"""
RUN_ONE_STAGE_SQL = INGEST_RAW_ZONE_SQL

# Daily metrics of the facts that a strict load of every delivery stores.
RUN_ALL_STAGES_SQL = daily_sql(LOAD_STAR_SCHEMA_SQL)
