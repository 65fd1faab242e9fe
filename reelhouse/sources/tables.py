"""Reading the delivered Parquet tables, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA

INPUT_TABLES = ("ratings", "movies", "item_lines", "data_lines", "genre_lines")


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table."""
    return spark.read.parquet(table_path(source_dir, name))


def read_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings deliveries with the delivery column types enforced."""
    df = read_table(spark, source_dir, "ratings")
    return df.select(
        *[df[f.name].cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields if f.name in df.columns],
        *[c for c in df.columns if c not in RATINGS_SCHEMA.fieldNames()],
    )


def read_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie-catalog deliveries with the delivery column types enforced."""
    df = read_table(spark, source_dir, "movies")
    return df.select(
        *[df[f.name].cast(f.dataType).alias(f.name) for f in MOVIES_SCHEMA.fields if f.name in df.columns],
        *[c for c in df.columns if c not in MOVIES_SCHEMA.fieldNames()],
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark can open ``path`` as a Parquet table (empty counts)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return False
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return True
        raise


def text_exists(spark: SparkSession, path: str) -> bool:
    """Whether a text file or a folder of its parts exists."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return False
        raise


def table_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Whether table ``name`` exists in ``source_dir``."""
    return path_exists(spark, table_path(source_dir, name))


def require_inputs(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> None:
    """Raise ``FileNotFoundError`` naming the first absent required input."""
    for name in names:
        if not table_exists(spark, source_dir, name):
            raise FileNotFoundError(f"required input {name} not found in {source_dir}")


def work_root(spark: SparkSession) -> str:
    """The shared folder for jobs' own tables: the session's checkpoint dir.

    On a cluster this must be set (``spark.checkpoint.dir``) to storage all
    executors share. Only a local-mode session without the setting gets a
    fresh temporary folder, which is then also set as its checkpoint dir.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local context (remote clients) rely on the setting.
        if conf_dir:
            return conf_dir.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
    ctx_dir = context.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if conf_dir:
        context.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared working folder."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
