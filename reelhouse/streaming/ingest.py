"""Continuous loads with Structured Streaming.

Ratings and movies deliveries arrive as files in landing folders and are
read with ``readStream`` in arrival order. Each micro-batch is applied to
the warehouse with ``foreachBatch`` using the same set-based steps as the
batch load (first row per key, type 1 movie upsert), so no keyed state grows
inside the streaming engine and late rows are never dropped by a watermark.
Delivery order settles repeated keys, in whatever order lines arrive.

Exactly-once: every table write of a micro-batch carries the micro-batch id
as its commit tag. After a stop, Spark replays the micro-batch whose
completion it had not recorded in the checkpoint; tags already committed
are skipped and a half-written segment was never committed, so nothing is
lost or doubled.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.conflicts import all_not_null, any_null
from reelhouse.operators.joins import anti_join_new_keys
from reelhouse.operators.quality import rating_out_of_range
from reelhouse.plans.warehouse import SCHEMAS, Warehouse, refresh_days, stage_facts, stage_movies, stage_users
from reelhouse.schemas import MOVIES_SCHEMA, RATING_KEY, RATINGS_SCHEMA

SEEN_KEYS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in RATING_KEY])

CHECK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("rating_range", T.LongType()),
        T.StructField("rating_keys_not_null", T.LongType()),
        T.StructField("new_keys", T.LongType()),
        T.StructField("movie_rows", T.LongType()),
        T.StructField("movie_id_not_null", T.LongType()),
        T.StructField("movie_title_not_null", T.LongType()),
    ]
)


def delivery_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int = 4) -> DataFrame:
    """A stream of delivery rows from Parquet files landing in a folder.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def _tag(batch_id: int) -> str:
    return f"mb{batch_id:09d}"


@dataclass
class RatingsBatchHandler:
    """Applies one ratings micro-batch to the warehouse.

    Always: quarantine rows lacking a key, store each key's first line, add
    new users. Optionally: refresh the daily rows the new facts touch.
    """

    warehouse_root: str
    daily: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse.at(batch.sparkSession, self.warehouse_root)
        tag = _tag(batch_id)
        commit = wh.store.find_tag("fact_rating", tag)
        if commit is None:
            # All tables of the micro-batch become visible in one commit.
            rows = batch.select(*RATINGS_SCHEMA.fieldNames())
            clean = rows.where(all_not_null(RATING_KEY))
            staged = [
                wh.store.stage("quarantine_ratings", rows.where(any_null(RATING_KEY)), "append", tag),
                *stage_facts(wh, clean, tag),
                stage_users(wh, clean, tag),
            ]
            commit = wh.store.commit(staged)[1]
        if self.daily and commit.rows > 0:
            # Recomputing the touched days is idempotent, so a replay after a
            # stop between the commit and this step repeats it safely.
            refresh_days(wh, wh.store.read_commit(commit, SCHEMAS["fact_rating"]))


@dataclass
class MoviesBatchHandler:
    """Applies one movies micro-batch: quarantine rows without an id, then
    a type 1 upsert of the last row per movie."""

    warehouse_root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse.at(batch.sparkSession, self.warehouse_root)
        tag = _tag(batch_id)
        rows = batch.select(*MOVIES_SCHEMA.fieldNames())
        wh.store.commit(
            [
                wh.store.stage("quarantine_movies", rows.where(F.col("movieId").isNull()), "append", tag),
                stage_movies(wh, rows.where(F.col("movieId").isNotNull()), tag),
            ]
        )


@dataclass
class ValidationBatchHandler:
    """Adds one micro-batch's quality-check counts to running totals.

    Duplicates need every key seen so far: new distinct keys (null matching
    null) are appended to ``seen_keys`` and the micro-batch's duplicates are
    its rows minus its new keys.
    """

    warehouse_root: str
    source: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse.at(batch.sparkSession, self.warehouse_root)
        tag = _tag(batch_id)
        zero = F.lit(0).cast("bigint")
        if self.source == "ratings":
            commit = wh.store.find_tag("seen_keys", tag)
            if commit is None:
                keys = batch.select(*RATING_KEY).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    seen = wh.store.read("seen_keys", SEEN_KEYS_SCHEMA)
                    new_keys = anti_join_new_keys(keys, seen, RATING_KEY, null_safe=True)
                    commit = wh.store.append("seen_keys", new_keys, tag)
                finally:
                    keys.unpersist()
            counts = batch.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(rating_out_of_range("rating")).alias("rating_range"),
                F.count_if(any_null(RATING_KEY)).alias("rating_keys_not_null"),
            ).select(
                "rows", "rating_range", "rating_keys_not_null",
                F.lit(commit.rows).cast("bigint").alias("new_keys"),
                zero.alias("movie_rows"), zero.alias("movie_id_not_null"), zero.alias("movie_title_not_null"),
            )
            wh.store.append("check_counts_ratings", counts, tag)
        else:
            counts = batch.agg(
                F.count(F.lit(1)).alias("movie_rows"),
                F.count_if(F.col("movieId").isNull()).alias("movie_id_not_null"),
                F.count_if(F.col("title").isNull()).alias("movie_title_not_null"),
            ).select(
                zero.alias("rows"), zero.alias("rating_range"), zero.alias("rating_keys_not_null"),
                zero.alias("new_keys"), "movie_rows", "movie_id_not_null", "movie_title_not_null",
            )
            wh.store.append("check_counts_movies", counts, tag)


def prepare(wh: Warehouse) -> None:
    """Create the tables the streams write, if absent."""
    wh.init(extra=("quarantine_ratings", "quarantine_movies", "daily_metrics", "seen_keys"))


def run_stream(stream: DataFrame, handler, checkpoint_dir: str, name: str):
    """Start ``stream`` into ``handler``, process what has landed, and stop.

    ``availableNow`` takes every file present at start, in micro-batches,
    then ends; a later call with the same checkpoint continues from there.
    """
    # Query names must be unique among a session's active streams; several
    # warehouses may stream at once, so the checkpoint folder is hashed in.
    unique = f"{name}_{hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:10]}"
    query = (
        stream.writeStream.queryName(unique)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def validation_counts(wh: Warehouse) -> DataFrame:
    """The five check rows from the running totals."""
    parts = wh.store.read("check_counts_ratings", CHECK_COUNTS_SCHEMA).unionByName(
        wh.store.read("check_counts_movies", CHECK_COUNTS_SCHEMA)
    )
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CHECK_COUNTS_SCHEMA.fieldNames()])
    pairs = [
        ("rating_range", F.col("rating_range")),
        ("rating_keys_not_null", F.col("rating_keys_not_null")),
        ("rating_duplicates", F.col("rows") - F.col("new_keys")),
        ("movie_id_not_null", F.col("movie_id_not_null")),
        ("movie_title_not_null", F.col("movie_title_not_null")),
    ]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), v.alias("violations")) for n, v in pairs]))
    return totals.select(rows.alias("r")).select(
        "r.check", "r.violations", (F.col("r.violations") == 0).alias("passed")
    )
