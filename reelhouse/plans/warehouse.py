"""Star-schema loads: movies last-write-wins, users once, facts first-write-wins.

Every step is a set-based Spark job that can be rerun:

* ``dim_movie``: per movie the last delivered row among the stored and the
  incoming ones (a type 1 upsert), written as a new version;
* ``dim_user``: batch users anti-joined with stored users, appended;
* ``fact_rating``: the batch's first row per key, appended if the key is new
  or its stored fact stands on a later line, which it then replaces;
* quarantine tables: rows lacking a key, appended per delivery once;
* ``delivery_checks``: what a strict load found in each delivery, and so which
  deliveries it left out whole.

The steps of one load stage their segments and then become visible in a
single commit, so readers see all tables of a load change together. Because
each step only adds what is not stored yet (or rewrites a value to the same
result), a load stopped at any point, even one run step by step, reaches
exactly the uninterrupted tables when it is run again.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import rating_date, rating_year
from reelhouse.functions.numeric import INT_MAX, INT_MIN
from reelhouse.operators.aggregates import daily_metrics as daily_from_facts
from reelhouse.operators.aggregates import since_filter
from reelhouse.operators.conflicts import all_not_null, any_null
from reelhouse.operators.conform import build_catalog, build_facts, build_users, complete_ratings, to_fact_columns
from reelhouse.operators.day_parts import daily_from_parts, ratings_by_day, users_by_day
from reelhouse.operators.joins import BROADCAST_KEYS_LIMIT, merge_by_key, possible_matches
from reelhouse.operators.layout import interleave, part_number, split_points
from reelhouse.operators.periods import in_periods_since, period_counts
from reelhouse.operators.quality import require_columns
from reelhouse.plans.params import parse_since
from reelhouse.schemas import (
    DAILY_METRICS_SCHEMA,
    DAY_RATINGS_SCHEMA,
    DAY_USERS_SCHEMA,
    DELIVERY_CHECK_SCHEMA,
    DIM_MOVIE_SCHEMA,
    DIM_USER_SCHEMA,
    FACT_KEY,
    FACT_RATING_SCHEMA,
    MOVIE_PERIODS_SCHEMA,
    MOVIES_REQUIRED,
    MOVIES_SCHEMA,
    ORDER_COLUMNS,
    RATING_COUNTS_SCHEMA,
    RATING_KEY,
    RATINGS_REQUIRED,
    RATINGS_SCHEMA,
    REPLACED_FACT_SCHEMA,
    STORED_DAILY_SCHEMA,
    STORED_FACT_SCHEMA,
    STORED_MOVIE_SCHEMA,
)
from reelhouse.plans.sql_views import CATALOG_VIEW_SQL, DAILY_SQL, FACTS_SQL, FACTS_VIEW_SQL, _views
from reelhouse.sources.table_store import Commit, Staged, TableStore
from reelhouse.sources.tables import fresh_folder, read_movies, read_ratings

SCHEMAS = {
    "dim_movie": DIM_MOVIE_SCHEMA,
    "dim_user": DIM_USER_SCHEMA,
    "fact_rating": FACT_RATING_SCHEMA,
    "quarantine_ratings": RATINGS_SCHEMA,
    "quarantine_movies": MOVIES_SCHEMA,
    "daily_metrics": DAILY_METRICS_SCHEMA,
    "delivery_checks": DELIVERY_CHECK_SCHEMA,
}

log = logging.getLogger(__name__)

# Touched days beyond this count are joined by shuffle instead of broadcast.
BROADCAST_DAYS_LIMIT = 100_000

STAR_TABLES = ("dim_movie", "dim_user", "fact_rating")


# Found in the message of a checked narrowing cast that fails.
_TOO_BIG = "does not fit in 32 bits"


class LoadRejected(ValueError):
    """A load refused with no table changed (missing key, id overflow)."""


@dataclass
class Warehouse:
    """The star schema and its side tables in one ``TableStore``."""

    store: TableStore

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Warehouse:
        return cls(TableStore(spark, root))

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table`` in its public columns."""
        if table == "fact_rating":
            return self.stored_facts().select(*FACT_RATING_SCHEMA.fieldNames())
        if table == "daily_metrics":
            return self._daily()
        return self.store.read(table, SCHEMAS[table])

    def stored_facts(self) -> DataFrame:
        """Current facts with the delivered line and the write they come from."""
        facts = self.store.read("fact_rating", STORED_FACT_SCHEMA)
        if not self.store.segments("replaced_facts"):
            return facts
        replaced = self.store.read("replaced_facts", REPLACED_FACT_SCHEMA)
        return facts.join(replaced, REPLACED_FACT_SCHEMA.fieldNames(), "left_anti")

    def _daily(self) -> DataFrame:
        rows = self.store.read("daily_metrics", STORED_DAILY_SCHEMA)
        values = DAILY_METRICS_SCHEMA.fieldNames()[1:]
        if len(self.store.segments("daily_metrics")) > 1:
            rows = rows.groupBy("rating_date").agg(F.max_by(F.struct(*values), "version").alias("v"))
            rows = rows.select("rating_date", "v.*")
        return rows.where("ratings_cnt > 0").select("rating_date", *values)

    def next_version(self, table: str) -> int:
        return len(self.store.commits(table)) + 1

    def init(self, extra: tuple[str, ...] = ()) -> None:
        """Create the three star tables (and ``extra`` ones) if absent,
        keeping existing data."""
        self.store.ensure_all([*STAR_TABLES, *extra])


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """A warehouse in a fresh folder under the session's shared work folder."""
    return Warehouse.at(spark, fresh_folder(spark, purpose))


# ---------------------------------------------------------------- checks


def require_load_columns(ratings: DataFrame, movies: DataFrame) -> None:
    """Raise ``ValueError`` naming any column that a load needs and does not find."""
    require_columns(ratings, [*RATINGS_REQUIRED, *ORDER_COLUMNS], "ratings")
    require_columns(movies, [*MOVIES_REQUIRED, *ORDER_COLUMNS], "movies")


def check_deliveries(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per delivery with ratings or movies rows, how many of each lack a key."""
    none = F.lit(0).cast("bigint")
    found = ratings.groupBy("batch_no").agg(
        F.count_if(any_null(RATING_KEY)).alias("ratings_missing_key"), none.alias("movies_missing_id")
    ).unionByName(
        movies.groupBy("batch_no").agg(
            none.alias("ratings_missing_key"), F.count_if(F.col("movieId").isNull()).alias("movies_missing_id")
        )
    )
    return found.groupBy("batch_no").agg(
        F.sum("ratings_missing_key").alias("ratings_missing_key"), F.sum("movies_missing_id").alias("movies_missing_id")
    )


# Whether a row of ``delivery_checks`` rejects its delivery.
IS_REJECTED = "ratings_missing_key > 0 OR movies_missing_id > 0"


@contextmanager
def _overflow_refuses() -> Iterator[None]:
    """Report an id that needs more than 32 bits as a refused load.

    The cast fails while segments are being written, so nothing is committed.
    """
    try:
        yield
    except PySparkException as err:
        found = re.search(rf"\w+ {_TOO_BIG}: -?\d+", str(err))
        if not found:
            raise
        raise LoadRejected(f"load refused, nothing written: {found[0]}") from err


# ---------------------------------------------------------------- steps
#
# Each step reads only its own stored table, so the steps of one load can
# stage their segments independently and become visible in one commit.


def stage_movies(wh: Warehouse, movies: DataFrame, tag: str | None = None) -> Staged | None:
    """Type 1 upsert: each movie takes its last delivered row, stored or incoming.

    Stages the whole new dimension version; values are never mixed.
    """
    stored = wh.store.read("dim_movie", STORED_MOVIE_SCHEMA)
    merged = merge_by_key(stored, build_catalog(movies, keep=ORDER_COLUMNS), ("movie_id",))
    return wh.store.stage("dim_movie", merged, "overwrite", tag)


def stage_users(wh: Warehouse, ratings: DataFrame, tag: str | None = None) -> Staged | None:
    """Users of complete-key rows that are not stored yet."""
    new = build_users(ratings).join(wh.read("dim_user"), "user_id", "left_anti")
    return wh.store.stage("dim_user", new, "append", tag)


def new_facts(wh: Warehouse, ratings: DataFrame) -> DataFrame:
    """The batch's first row per key, for keys not stored yet (shuffle form)."""
    stored_keys = wh.read("fact_rating").select(*FACT_KEY)
    return build_facts(ratings).join(stored_keys, list(FACT_KEY), "left_anti")


def stage_facts(
    wh: Warehouse, ratings: DataFrame, tag: str | None = None, broadcast_limit: int = BROADCAST_KEYS_LIMIT
) -> list[Staged]:
    """Stage the batch's facts that are new or stand on an earlier line than
    the stored fact of their key, and what follows from them.

    With nothing stored there is nothing to compare. Otherwise only stored facts
    of the batch's time span are read (files are sorted by time, so the scan
    skips the rest), and of those only facts whose key may be in the batch are
    shuffled: up to ``broadcast_limit`` incoming keys are broadcast, and marks of
    them if there are more. They meet the batch's rows in the one shuffle that
    also finds each key's first line. The first entry is the fact table's.
    """
    if tag is not None and wh.store.has_tag("fact_rating", tag):
        return []
    if not wh.store.segments("fact_rating"):
        return _stage_fact_rows(wh, build_facts(ratings, keep=ORDER_COLUMNS), tag)
    incoming = to_fact_columns(complete_ratings(ratings), keep=ORDER_COLUMNS)
    span = incoming.agg(F.count(F.lit(1)).alias("n"), F.min("rating_ts").alias("lo"), F.max("rating_ts").alias("hi"))
    span = span.first()
    stored = wh.stored_facts().where(F.col("rating_ts").between(F.lit(span["lo"]), F.lit(span["hi"])))
    old = stored.select(*FACT_KEY, "rating", *ORDER_COLUMNS, F.col("version").alias("old_version"))
    if span["n"] <= broadcast_limit:
        old = old.join(F.broadcast(incoming.select(*FACT_KEY)), list(FACT_KEY), "left_semi")
    else:
        old = possible_matches(old, incoming, FACT_KEY, span["n"])
    return _stage_fact_rows(wh, _earlier_than_stored(incoming, old), tag)


def _earlier_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The first incoming fact of each key, unless the stored one is on the same or an earlier line.

    ``old_version`` and ``old_rating`` are those of the stored fact that it replaces, if any.
    """
    rows = incoming.drop("rating_date").withColumn("old_version", F.lit(None).cast("int")).unionByName(stored)
    lines = Window.partitionBy(*FACT_KEY).orderBy(*ORDER_COLUMNS, F.desc_nulls_last("old_version"))
    key = lines.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_stored = F.col("old_version").isNotNull()
    seen = rows.select(
        *FACT_KEY, "rating", *ORDER_COLUMNS, is_stored.alias("_stored"),
        F.lag(F.lit(True)).over(lines).alias("_follows"),
        F.max("old_version").over(key).alias("old_version"),
        F.max(F.when(is_stored, F.col("rating"))).over(key).alias("old_rating"),
    )
    first = seen.where(F.col("_follows").isNull() & ~F.col("_stored")).drop("_follows", "_stored")
    return first.withColumn("rating_date", rating_date("rating_ts"))


def _stage_fact_rows(wh: Warehouse, rows: DataFrame, tag: str | None) -> list[Staged]:
    """Stage facts, the stored facts that they replace, and the changed counts per movie.

    A replacing fact carries the replaced one's version and rating, so the
    small tables are derived from the written facts without a second join.
    """
    version = wh.next_version("fact_rating")
    rows = rows.withColumn("version", F.lit(version)).sortWithinPartitions("rating_ts")
    facts = wh.store.stage("fact_rating", rows, "append", tag)
    if not facts.rows:
        return [facts]
    old = [T.StructField("old_version", T.IntegerType()), T.StructField("old_rating", T.FloatType())]
    written = wh.spark.read.schema(T.StructType([*STORED_FACT_SCHEMA.fields, *old])).parquet(facts.segment)
    replaced = written.where(F.col("old_version").isNotNull()).select(
        *FACT_KEY, F.col("old_version").alias("version"), F.col("old_rating").alias("rating")
    )
    staged = [facts, *_stage_removed(wh, replaced, written, tag)]
    # a replaced fact's user stays active that day, since the new one has the same key
    return staged + stage_day_parts(wh, written, replaced, "append", tag) if tracks_days(wh) else staged


def facts_after(wh: Warehouse, staged: list[Staged]) -> DataFrame:
    """The facts as they will be once what ``stage_facts`` staged is committed."""
    added = wh.spark.read.schema(STORED_FACT_SCHEMA).parquet(staged[0].segment)
    before = wh.stored_facts()
    for part in staged:
        if part.table == "replaced_facts" and part.rows:
            gone = wh.spark.read.schema(REPLACED_FACT_SCHEMA).parquet(part.segment)
            before = before.join(gone, REPLACED_FACT_SCHEMA.fieldNames(), "left_anti")
    return before.unionByName(added)


def stage_exchange(wh: Warehouse, removed: DataFrame, added: DataFrame) -> list[Staged]:
    """Stage the removal of stored facts and the addition of others."""
    rows = added.withColumn("version", F.lit(wh.next_version("fact_rating"))).sortWithinPartitions("rating_ts")
    facts = wh.store.stage("fact_rating", rows, "append")
    written = wh.spark.read.schema(STORED_FACT_SCHEMA).parquet(facts.segment)
    return [facts, *_stage_removed(wh, removed, written)]


def _stage_removed(wh: Warehouse, removed: DataFrame, added: DataFrame, tag: str | None = None) -> list[Staged]:
    """Stage the removal of stored facts, and the counts that change with it and with ``added``."""
    changes = added.select("movie_id", "rating", F.lit(1).alias("n")).unionAll(
        removed.select("movie_id", "rating", F.lit(-1).alias("n"))
    )
    counts = changes.groupBy("movie_id", "rating").agg(F.sum("n").alias("facts"))
    staged = [
        wh.store.stage("replaced_facts", removed.select(*REPLACED_FACT_SCHEMA.fieldNames()), "append", tag),
        wh.store.stage("rating_counts", counts, "append", tag),
    ]
    return [*staged, stage_periods(wh, added, removed, "append", tag)] if wh.store.exists("movie_periods") else staged


def stage_periods(wh: Warehouse, added: DataFrame, removed: DataFrame | None, kind: str, tag: str | None = None) -> Staged | None:
    """Stage how facts change the ratings per movie and period."""
    changes = added.select("rating_date", "movie_id", "rating", F.lit(1).alias("n"))
    if removed is not None:
        changes = changes.unionAll(removed.select(rating_date("rating_ts"), "movie_id", "rating", F.lit(-1)))
    counts = period_counts(changes).repartitionByRange("level", "period", "movie_id")
    return wh.store.stage("movie_periods", counts.sortWithinPartitions("level", "period", "movie_id"), kind, tag)


def track_periods(wh: Warehouse) -> None:
    """Have the ratings per movie and period stored, now and with every later load."""
    if not wh.store.exists("movie_periods"):
        wh.store.commit([stage_periods(wh, wh.read("fact_rating"), None, "overwrite")])


def current_movie_stats(wh: Warehouse) -> DataFrame:
    """Per movie: facts, facts with a rating and the sum of ratings, kept by every load."""
    return _stats_from_counts(wh.store.read("rating_counts", RATING_COUNTS_SCHEMA))


def movie_stats_since(wh: Warehouse, since: dt.date) -> DataFrame:
    """``current_movie_stats`` over the facts from a date on, from at most one period
    of each length (see ``track_periods``)."""
    return _stats_from_counts(wh.store.read("movie_periods", MOVIE_PERIODS_SCHEMA).where(in_periods_since(since)))


def _stats_from_counts(counts: DataFrame) -> DataFrame:
    counts = counts.groupBy("movie_id", "rating").agg(F.sum("facts").alias("n"))
    return counts.where("n > 0").groupBy("movie_id").agg(
        F.sum("n").alias("votes"),
        F.sum(F.when(F.col("rating").isNotNull(), F.col("n")).otherwise(0)).alias("rated"),
        F.sum(F.col("n") * F.col("rating").cast("double")).alias("rating_sum"),
    )


def stage_quarantine(wh: Warehouse, ratings: DataFrame, movies: DataFrame, tag: str | None = None) -> list[Staged | None]:
    """Rows lacking a key, repeats included.

    Lines already in quarantine are skipped, so rerunning a load never doubles
    them, and a delivery may arrive in parts. With a tag (one delivery at a
    time) the tag alone decides.
    """
    staged = []
    for table, rows in (
        ("quarantine_ratings", ratings.where(any_null(RATING_KEY))),
        ("quarantine_movies", movies.where(F.col("movieId").isNull())),
    ):
        if tag is None:
            rows = rows.join(wh.read(table).select(*ORDER_COLUMNS), list(ORDER_COLUMNS), "left_anti")
        staged.append(wh.store.stage(table, rows.select(*SCHEMAS[table].fieldNames()), "append", tag))
    return staged


def upsert_movies(wh: Warehouse, movies: DataFrame, tag: str | None = None) -> int:
    """Upsert and commit dim_movie; returns its row count afterwards."""
    commit = wh.store.commit([stage_movies(wh, movies, tag)])[0]
    return commit.rows if commit else 0


def insert_users(wh: Warehouse, ratings: DataFrame, tag: str | None = None) -> int:
    """Append and commit new users; returns how many were added."""
    commit = wh.store.commit([stage_users(wh, ratings, tag)])[0]
    return commit.rows if commit else 0


def append_facts(wh: Warehouse, ratings: DataFrame, tag: str | None = None):
    """Append and commit new facts; returns the commit (None if the tag was loaded)."""
    commits = wh.store.commit(stage_facts(wh, ratings, tag))
    return commits[0] if commits else None


def quarantine_missing_keys(wh: Warehouse, ratings: DataFrame, movies: DataFrame, tag: str | None = None) -> None:
    """Set aside and commit rows lacking a key."""
    wh.store.commit(stage_quarantine(wh, ratings, movies, tag))


def load_rows(
    wh: Warehouse, ratings: DataFrame, movies: DataFrame, quarantine: bool = False, tag: str | None = None
) -> dict[str, Commit | None]:
    """Load a batch into the star schema in one commit.

    Complete-key rows go to the three star tables; with ``quarantine``,
    rows lacking a key are set aside in the same commit. Every table of the
    load becomes visible at once, or none does: an id of a complete-key row
    that needs more than 32 bits raises ``LoadRejected`` and changes nothing.
    Returns the commits by table.
    """
    require_load_columns(ratings, movies)
    with _overflow_refuses():
        staged = stage_quarantine(wh, ratings, movies, tag) if quarantine else []
        return _commit_rows(wh, ratings, movies, staged, tag)


def _commit_rows(
    wh: Warehouse, ratings: DataFrame, movies: DataFrame, staged: list[Staged | None], tag: str | None = None
) -> dict[str, Commit | None]:
    """Stage complete-key rows and commit them together with what is ``staged``."""
    clean = ratings.where(all_not_null(RATING_KEY))
    staged = [
        *staged,
        stage_movies(wh, movies.where(F.col("movieId").isNotNull()), tag),
        stage_users(wh, clean, tag),
        *stage_facts(wh, clean, tag),
    ]
    commits = wh.store.commit(staged)
    return {s.table: c for s, c in zip(staged, commits) if s is not None}


def load_with_quarantine_into(
    wh: Warehouse, ratings: DataFrame, movies: DataFrame, tag: str | None = None
) -> dict[str, Commit | None]:
    """Quarantine rows lacking keys and load the rest, in one commit."""
    return load_rows(wh, ratings, movies, quarantine=True, tag=tag)


def load_whole_deliveries(wh: Warehouse, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Load each delivery whole or not at all, in one commit.

    A delivery with a ratings row that lacks a key, or a movies row without an
    id, is left out with all of its rows. The check is written first, one row
    per delivery, and then keeps those rows out of every table by a join, so
    deliveries are never listed on the driver. It becomes visible with the
    load; a delivery that is loaded again is judged anew. Returns the rejected
    deliveries of this load.
    """
    require_load_columns(ratings, movies)
    found = check_deliveries(ratings, movies)
    stored = wh.store.read("delivery_checks", DELIVERY_CHECK_SCHEMA)
    found = found.withColumn("version", F.lit(wh.next_version("delivery_checks")))
    earlier = stored.join(found.select("batch_no"), "batch_no", "left_anti")
    checks = wh.store.stage("delivery_checks", earlier.unionByName(found), "overwrite")
    judged = wh.spark.read.schema(DELIVERY_CHECK_SCHEMA).parquet(checks.segment)
    faulty = judged.where(IS_REJECTED)
    with _overflow_refuses():
        _commit_rows(
            wh,
            ratings.join(faulty.select("batch_no"), "batch_no", "left_anti"),
            movies.join(faulty.select("batch_no"), "batch_no", "left_anti"),
            [checks],
        )
    return faulty.where(F.col("version") == wh.next_version("delivery_checks") - 1)


def report_rejected(rejected: DataFrame) -> None:
    """Log each rejected delivery with what its rows lack."""
    for row in rejected.orderBy("batch_no").toLocalIterator():
        log.warning(
            "delivery %d rejected: %d ratings rows lack a key, %d movies rows lack an id",
            row["batch_no"], row["ratings_missing_key"], row["movies_missing_id"],
        )


# ---------------------------------------------------------------- jobs


def _deliveries(spark: SparkSession, source_dir: str, last_batch: int | None = None):
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    if last_batch is not None:
        ratings = ratings.where(F.col("batch_no") <= last_batch)
        movies = movies.where(F.col("batch_no") <= last_batch)
    return ratings, movies


def load_star_schema(
    spark: SparkSession, source_dir: str, batch: int = 24, warehouse_dir: str | None = None
) -> DataFrame:
    """Load deliveries 1..``batch`` into a star schema, each whole or not at all.

    A missing key rejects its delivery, which is logged and stored in
    ``delivery_checks``; a 64-bit id in an accepted one fails the load with
    nothing written. Returns fact_rating as stored.
    """
    ratings, movies = _deliveries(spark, source_dir, batch)
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    report_rejected(load_whole_deliveries(wh, ratings, movies))
    return wh.read("fact_rating")


def load_with_quarantine(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every delivery, setting rows with missing keys aside.

    Returns fact_rating as stored.
    """
    ratings, movies = _deliveries(spark, source_dir)
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    load_with_quarantine_into(wh, ratings, movies)
    return wh.read("fact_rating")


def load_next_delivery(
    spark: SparkSession, source_dir: str, batch: int = 24, warehouse_dir: str | None = None
) -> DataFrame:
    """Load delivery ``batch`` onto the warehouse of deliveries before it.

    When no warehouse is given, one is first built from the earlier
    deliveries with quarantine. The delivery itself is strict: a missing
    key fails it and changes nothing. Returns fact_rating afterwards.
    """
    ratings, movies = read_ratings(spark, source_dir), read_movies(spark, source_dir)
    if warehouse_dir:
        wh = Warehouse.at(spark, warehouse_dir)
    else:
        wh = new_warehouse(spark)
        load_with_quarantine_into(
            wh, ratings.where(F.col("batch_no") < batch), movies.where(F.col("batch_no") < batch)
        )
    load_delivery(wh, ratings.where(F.col("batch_no") == batch), movies.where(F.col("batch_no") == batch))
    return wh.read("fact_rating")


def load_delivery(wh: Warehouse, ratings: DataFrame, movies: DataFrame) -> None:
    """One delivery on top of the stored tables; a missing key refuses it."""
    require_load_columns(ratings, movies)
    missing = check_deliveries(ratings, movies).where(IS_REJECTED).agg(
        F.sum("ratings_missing_key").alias("ratings"), F.sum("movies_missing_id").alias("movies")
    ).first()
    if missing["ratings"] is not None:
        raise LoadRejected(
            f"load refused, nothing written: {missing['ratings']} ratings rows lack a key, {missing['movies']} movies rows an id"
        )
    load_rows(wh, ratings, movies)


def upsert_dim_movie(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert all movie deliveries into dim_movie; returns the dimension."""
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    wh.init()
    upsert_movies(wh, read_movies(spark, source_dir).where(F.col("movieId").isNotNull()))
    return wh.read("dim_movie")


def insert_dim_user(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Add every new user of complete-key ratings; returns dim_user."""
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    wh.init()
    ratings = read_ratings(spark, source_dir)
    insert_users(wh, ratings.where(all_not_null(RATING_KEY)))
    return wh.read("dim_user")


def append_new_facts(spark: SparkSession, source_dir: str, batch: int = 24) -> DataFrame:
    """The facts delivery ``batch`` appends on top of the earlier deliveries.

    Stores the facts of the earlier deliveries, appends the delivery's new
    keys, and returns the appended rows as written.
    """
    ratings = read_ratings(spark, source_dir).where(all_not_null(RATING_KEY))
    wh = new_warehouse(spark)
    wh.init()
    append_facts(wh, ratings.where(F.col("batch_no") < batch))
    commit = append_facts(wh, ratings.where(F.col("batch_no") == batch))
    if commit is None or commit.rows == 0:
        return spark.createDataFrame([], FACT_RATING_SCHEMA)
    return spark.read.schema(FACT_RATING_SCHEMA).parquet(commit.segment)


# ------------------------------------------------------- daily table and layout


def materialize_daily(wh: Warehouse, refresh: bool = True) -> DataFrame:
    """Store daily metrics of the stored facts; keep an existing table when
    ``refresh`` is off."""
    if refresh or not wh.store.exists("daily_metrics"):
        version = F.lit(wh.next_version("daily_metrics"))
        wh.store.overwrite("daily_metrics", daily_from_facts(wh.read("fact_rating")).withColumn("version", version))
    return wh.read("daily_metrics")


def tracks_days(wh: Warehouse) -> bool:
    """Whether loads keep the parts of the daily table."""
    return wh.store.exists("day_users")


def track_days(wh: Warehouse) -> None:
    """Have every later load keep the parts of the daily table.

    The parts of facts stored before are made once, here. From then on the
    daily rows follow each load without the old facts being read again.
    """
    if tracks_days(wh):
        return
    if wh.store.segments("fact_rating"):
        wh.store.commit(stage_day_parts(wh, wh.read("fact_rating"), None, "overwrite"))
    else:
        wh.store.ensure_all(["day_users", "day_ratings"])


def stage_day_parts(
    wh: Warehouse, added: DataFrame, replaced: DataFrame | None, kind: str, tag: str | None = None
) -> list[Staged]:
    """Stage what facts add to the parts of the daily table, less what they replace."""
    return [
        wh.store.stage("day_users", users_by_day(added), kind, tag),
        wh.store.stage("day_ratings", ratings_by_day(added, replaced), kind, tag),
    ]


def refresh_days(wh: Warehouse, days: DataFrame) -> None:
    """Bring the stored daily rows of ``days`` in line with the stored facts."""
    wh.store.commit([stage_days(wh, days, None if tracks_days(wh) else wh.read("fact_rating"))])


def stage_days(wh: Warehouse, days: DataFrame, facts: DataFrame | None) -> Staged | None:
    """Recompute the daily rows of ``days`` (a rating_date column, repeats allowed).

    They come from ``facts``, or without these from the stored parts. Only rows
    of those days are read, and only their daily rows are written; other days'
    rows stay where they are. Distinct users are recounted per day, never summed
    across deliveries.
    """
    days = days.select("rating_date").distinct()
    span = days.agg(F.count(F.lit(1)).alias("n"), F.min("rating_date").alias("lo"), F.max("rating_date").alias("hi")).first()
    if not span["n"]:
        return None
    if span["n"] <= BROADCAST_DAYS_LIMIT:
        days = F.broadcast(days)

    def touched(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("rating_date").between(F.lit(span["lo"]), F.lit(span["hi"]))).join(days, "rating_date", "left_semi")

    if facts is None:
        parts = [wh.store.read(t, schema) for t, schema in (("day_users", DAY_USERS_SCHEMA), ("day_ratings", DAY_RATINGS_SCHEMA))]
        recomputed = daily_from_parts(*map(touched, parts))
    else:
        recomputed = daily_from_facts(touched(facts))
    rows = days.join(recomputed, "rating_date", "left").fillna(0, ["ratings_cnt", "users_active"])
    rows = rows.withColumn("version", F.lit(wh.next_version("daily_metrics")))
    return wh.store.stage("daily_metrics", rows, "append")


def materialize_daily_metrics(
    spark: SparkSession, source_dir: str, refresh: bool = True, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every delivery with quarantine, then store the daily table."""
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    ratings, movies = _deliveries(spark, source_dir)
    if not wh.store.exists("fact_rating"):
        load_with_quarantine_into(wh, ratings, movies)
    return materialize_daily(wh, refresh)


# A year's facts are cut into 2**6 ranges of movies and 2**3 spans of days. Days
# need fewer cuts, since the years are apart already.
_MOVIE_BITS, _SPAN_BITS = 6, 3


def layout_facts(wh: Warehouse, files: int | None = None) -> DataFrame:
    """Rewrite fact_rating as one folder per rating year, laid out for access by
    date and by movie; returns it with its years.

    This also merges the small files of many loads and drops replaced facts.
    Within a year, files follow a curve over days and movies: each holds a span
    of days for a range of movies, so reads of a period and reads of a few movies
    both skip most files by their statistics. Movie ranges hold about as many
    facts each, and a very popular movie is spread over files by day. Inside a
    file, rows are sorted by rating_date, then movie_id. ``files`` sets their
    number; by default it follows from the size of the data.
    """
    facts = wh.stored_facts().withColumn("rating_year", rating_year("rating_date"))
    span = F.floor((F.dayofyear("rating_date") - 1) * 2**_SPAN_BITS / 366).cast("int")
    movies = part_number(F.col("movie_id"), split_points(facts, "movie_id", 2**_MOVIE_BITS))
    order = ("rating_year", "_curve", "rating_date", "movie_id")
    placed = facts.withColumns({"_span": span, "_movies": movies})
    placed = placed.withColumn("_curve", interleave(F.col("_movies"), F.col("_span"), _MOVIE_BITS)).drop("_span", "_movies")
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    laid_out = dealt.drop("_curve").sortWithinPartitions("rating_year", "rating_date", "movie_id")
    staged = wh.store.stage("fact_rating", laid_out, "overwrite", partition_by=["rating_year"])
    wh.store.commit([staged, Staged("replaced_facts", "overwrite", "", None, 0)])
    schema = T.StructType([*FACT_RATING_SCHEMA.fields, T.StructField("rating_year", T.IntegerType())])
    return wh.spark.read.schema(schema).parquet(staged.segment)


def layout_fact_rating(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every delivery with quarantine, then lay the facts out by year."""
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    if not wh.store.exists("fact_rating"):
        load_with_quarantine_into(wh, *_deliveries(spark, source_dir))
    return layout_facts(wh)


# Up to so many movies are looked up by value; more are joined.
_LISTED_MOVIES = 1000


def read_facts_of(wh: Warehouse, movie_ids: Iterable[int | None], since: dt.date | None = None) -> DataFrame:
    """Stored facts of the given movies from a date on. Repeated, null and unknown ids add nothing."""
    wanted = sorted({m for m in movie_ids if m is not None and INT_MIN <= m <= INT_MAX})
    facts = since_filter(wh.read("fact_rating"), since)
    if len(wanted) <= _LISTED_MOVIES:
        return facts.where(F.col("movie_id").isin(wanted))
    listed = wh.spark.createDataFrame([(m,) for m in wanted], "movie_id int")
    return facts.where(F.col("movie_id").between(wanted[0], wanted[-1])).join(listed, "movie_id", "left_semi").select(*facts.columns)


def facts_of_movies(
    spark: SparkSession,
    source_dir: str,
    movie_ids: Iterable[int | None] = (2, 3, 5),
    since: dt.date | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """All stored ratings of some movies, optionally from a date on.

    Without a warehouse, every delivery is loaded with quarantine and laid out first.
    """
    bound = parse_since(since)
    wh = Warehouse.at(spark, warehouse_dir) if warehouse_dir else new_warehouse(spark)
    if not wh.store.exists("fact_rating"):
        load_with_quarantine_into(wh, *_deliveries(spark, source_dir))
        layout_facts(wh)
    return read_facts_of(wh, movie_ids, bound)


# Facts of the deliveries in which no ratings row lacks a key and no movies row an id.
LOAD_STAR_SCHEMA_SQL = _views(
    """faulty AS (
  SELECT batch_no FROM ratings WHERE userId IS NULL OR movieId IS NULL OR "timestamp" IS NULL
  UNION SELECT batch_no FROM movies WHERE movieId IS NULL
)""",
    FACTS_VIEW_SQL.replace("FROM ratings", "FROM (SELECT * FROM ratings WHERE batch_no NOT IN (FROM faulty)) r"),
) + "SELECT * FROM facts"

# Fact table after loading every delivery (also after a delivery-by-delivery
# or resumed load).
LOAD_WITH_QUARANTINE_SQL = FACTS_SQL
LOAD_NEXT_DELIVERY_SQL = FACTS_SQL

# Movie dimension: the last row per movie id.
UPSERT_DIM_MOVIE_SQL = _views(CATALOG_VIEW_SQL) + "SELECT movie_id, title, genres FROM catalog"

# User dimension: users of complete-key rows.
INSERT_DIM_USER_SQL = _views(FACTS_VIEW_SQL) + "SELECT DISTINCT user_id FROM facts"

# Facts that delivery 24 adds on top of the earlier ones.
APPEND_NEW_FACTS_SQL = """
WITH complete AS (
  SELECT * FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
), stored AS (SELECT DISTINCT userId, movieId, "timestamp" FROM complete WHERE batch_no < 24),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, "timestamp" ORDER BY line_no) AS rn
  FROM complete WHERE batch_no = 24
)
SELECT CAST(r.userId AS INT) AS user_id, CAST(r.movieId AS INT) AS movie_id, CAST(r.rating AS REAL) AS rating,
       r."timestamp" AS rating_ts, DATE '1970-01-01' + CAST(floor(r."timestamp" / 86400) AS INT) AS rating_date
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM stored s WHERE s.userId = r.userId AND s.movieId = r.movieId AND s."timestamp" = r."timestamp")"""

# Stored daily table after a full load.
MATERIALIZE_DAILY_METRICS_SQL = DAILY_SQL

# Facts of the three movies that are looked up by default.
FACTS_OF_MOVIES_SQL = FACTS_SQL + " WHERE movie_id IN (2, 3, 5)"

# Fact table laid out by year.
LAYOUT_FACT_RATING_SQL = _views(FACTS_VIEW_SQL) + "SELECT *, CAST(year(rating_date) AS INT) AS rating_year FROM facts"
