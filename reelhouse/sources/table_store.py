"""Warehouse tables on plain Parquet with all-or-nothing writes.

Plain Parquet folders have no transactions: overwriting a folder that a
reader (or the same plan) is reading fails midway, and a stopped job leaves
half-written files behind. Each table here is therefore a list of immutable
segment folders plus a small commit log:

* a write goes to a new segment folder and becomes visible only when one
  commit row is appended to the store's log ``_log/table=<table>`` (a small
  file, moved into place by the output committer); one log read serves
  every table, and several tables can commit in one job;
* an ``overwrite`` commit starts a new base, an ``append`` commit adds a
  segment to it; readers see the segments from the latest overwrite on;
* a writer stopped before its commit leaves a folder nobody reads, so a
  reader always sees a table as before or after a completed write;
* a write may carry a tag (such as a micro-batch id); a tag already
  committed is skipped, which makes replays exactly-once.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    seq: int
    kind: str
    segment: str
    tag: str | None
    rows: int


@dataclass(frozen=True)
class Staged:
    """A written but not yet committed segment."""

    table: str
    kind: str
    segment: str
    tag: str | None
    rows: int


class TableStore:
    """Tables under ``root``, each written atomically as described above."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit logs already read; this store is the tables' only writer.
        self._logs: dict[str, list[Commit]] = {}
        self._loaded: dict[str, list[Commit]] | None = None

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _log_dir(self) -> str:
        return f"{self.root}/_log"

    def commits(self, table: str) -> list[Commit]:
        """Committed writes of ``table`` in order (one small row each)."""
        if self._loaded is None:
            self._loaded = self._read_logs()
            self._logs = {**self._loaded, **self._logs}
        return list(self._logs.get(table, []))

    def _read_logs(self) -> dict[str, list[Commit]]:
        schema = T.StructType([*_LOG_SCHEMA.fields, T.StructField("table", T.StringType())])
        try:
            rows = self.spark.read.schema(schema).json(self._log_dir()).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
                return {}
            raise
        out: dict[str, list[Commit]] = {}
        for r in rows:
            out.setdefault(r["table"], []).append(Commit(r["seq"], r["kind"], r["segment"], r["tag"], r["rows"]))
        return {t: sorted(cs, key=lambda c: c.seq) for t, cs in out.items()}

    def exists(self, table: str) -> bool:
        return bool(self.commits(table))

    def segments(self, table: str) -> list[str]:
        """Segment folders of the current table version."""
        current: list[str] = []
        for c in self.commits(table):
            if c.kind == "overwrite":
                current = []
            if c.rows > 0 and c.segment:
                current.append(c.segment)
        return current

    def has_tag(self, table: str, tag: str) -> bool:
        return self.find_tag(table, tag) is not None

    def find_tag(self, table: str, tag: str) -> Commit | None:
        """The commit that carried ``tag``, if any."""
        for c in self.commits(table):
            if c.tag == tag:
                return c
        return None

    def read_commit(self, commit: Commit, schema: T.StructType) -> DataFrame:
        """Only the rows of one committed segment."""
        if not commit.segment or commit.rows == 0:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
            )
        return self.spark.read.schema(schema).parquet(commit.segment)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The current rows of ``table``; an absent table reads as empty."""
        paths = self.segments(table)
        if not paths:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
            )
        # segments may differ in their folder layout; ``schema`` alone decides the columns
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def ensure(self, table: str, schema: T.StructType) -> None:
        """Create ``table`` empty if it has never been written."""
        self.ensure_all([table])

    def ensure_all(self, tables: list[str]) -> None:
        """Create each absent table empty, all in one commit job.

        An empty table is a commit without a segment; it reads as no rows.
        """
        absent = [t for t in tables if not self.exists(t)]
        if absent:
            self._commit_many([(t, "overwrite", "", None, 0) for t in absent])

    def overwrite(self, table: str, df: DataFrame, tag: str | None = None, partition_by: list[str] | None = None) -> Commit | None:
        return self.write(table, df, "overwrite", tag, partition_by)

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> Commit | None:
        return self.write(table, df, "append", tag)

    def write(
        self,
        table: str,
        df: DataFrame,
        kind: str,
        tag: str | None = None,
        partition_by: list[str] | None = None,
    ) -> Commit | None:
        """Write ``df`` as a new segment and commit it; returns the commit.

        With a tag that is already committed nothing is written and None is
        returned, which makes a replayed write exactly-once.
        """
        staged = self.stage(table, df, kind, tag, partition_by)
        return self.commit([staged])[0] if staged else None

    def new_segment_path(self, table: str) -> str:
        """A fresh folder for a segment of ``table`` (for custom writers)."""
        return f"{self._table_dir(table)}/seg-{uuid.uuid4().hex}"

    def stage(
        self,
        table: str,
        df: DataFrame,
        kind: str,
        tag: str | None = None,
        partition_by: list[str] | None = None,
    ) -> Staged | None:
        """Write ``df`` as a segment without making it visible yet.

        Staged segments of several tables become visible together with one
        ``commit`` call; until then readers see none of them.
        """
        if kind not in ("overwrite", "append"):
            raise ValueError(f"unknown write kind {kind!r}")
        if tag is not None and self.has_tag(table, tag):
            return None
        # Every segment gets a new folder, also on a retry: a stopped run's
        # partial folder is never reused or removed, only left uncommitted.
        name = f"seg-{tag}-{uuid.uuid4().hex}" if tag is not None else f"seg-{uuid.uuid4().hex}"
        segment = f"{self._table_dir(table)}/{name}"
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(segment)
        return Staged(table, kind, segment, tag, int(seen.get["rows"]))

    def commit(self, staged: list[Staged | None]) -> list[Commit | None]:
        """Make staged segments visible, all in one commit job.

        Returns one commit per entry, None where nothing was staged.
        """
        real = [s for s in staged if s is not None]
        made = iter(self._commit_many([(s.table, s.kind, s.segment, s.tag, s.rows) for s in real]) if real else [])
        return [next(made) if s is not None else None for s in staged]

    def _commit(self, table: str, kind: str, segment: str, tag: str | None, rows: int) -> Commit:
        return self._commit_many([(table, kind, segment, tag, rows)])[0]

    def _commit_many(self, entries: list[tuple[str, str, str, str | None, int]]) -> list[Commit]:
        """Append one commit row per entry to the log, in a single job."""
        commits: list[tuple[str, Commit]] = []
        for table, kind, segment, tag, rows in entries:
            log = self.commits(table)
            seq = (log[-1].seq if log else 0) + 1
            commits.append((table, Commit(seq, kind, segment, tag, rows)))
        records = [
            F.struct(
                F.lit(c.seq).cast("bigint").alias("seq"),
                F.lit(c.kind).alias("kind"),
                F.lit(c.segment).alias("segment"),
                F.lit(c.tag).cast("string").alias("tag"),
                F.lit(c.rows).cast("bigint").alias("rows"),
                F.lit(table).alias("table"),
            )
            for table, c in commits
        ]
        rows_df = self.spark.range(1).select(F.inline(F.array(*records)))
        # one file holds all of a commit's rows, so they appear together
        rows_df.coalesce(1).write.mode("append").json(self._log_dir())
        for table, c in commits:
            self._logs[table] = [*self.commits(table), c]
        return [c for _, c in commits]
