"""Exact search for the largest inner products.

Vectors are rounded to whole numbers and sorted by length into blocks, longest
first. The longest vectors give each query a score to beat. By the
Cauchy-Schwarz inequality a block whose longest vector is too short to beat it
is never sent to the query. Within a block the products are first summed over
the leading axes of a rotation (the singular vectors of all data, which hold
most of each vector's length); what the other axes can still add is bounded by
the lengths of the remainders, and only candidates that can still win are
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved

#: Vectors in a block, about, and queries that meet a block at once.
BLOCK, QUERIES = 8192, 2048
#: Axes summed before the first bound is taken.
AXES = 16
_CHUNK = 1024


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, v, length): floor(scale * x) of each component, for complete finite vectors."""
    value = lambda x: x.cast("double")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    rounded = vectors.where("vec_id is not null and embedding is not null").where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(value(x) * scale)).alias("v")
    )
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + value(x) * value(x))
    return rounded.withColumn("length", F.sqrt(squares))


def _matrix(lists: pa.Array | pd.Series, axes: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.asarray(x, np.float64) for x in (lists.to_pylist() if isinstance(lists, pa.Array) else lists)]
    out = np.zeros((len(rows), axes))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def rotation(numbers: DataFrame, axes: int) -> np.ndarray:
    """The right singular vectors of all vectors, by falling singular value."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes, axes))
        for batch in batches:
            part = _matrix(batch.column("v"), axes)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(axes**2)), pa.array(total.ravel())], ["cell", "value"])

    cells = numbers.select("v").mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    square = np.zeros(axes**2)
    for row in cells.collect():  # axes squared rows
        square[row["cell"]] = row["value"]
    return np.linalg.eigh(square.reshape(axes, axes))[1][:, ::-1]


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, block: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best of a block, ties to the smaller id: (query row, id, score).

    `floor` is the score that a candidate must reach to count.
    """
    order = np.argsort(-np.einsum("ij,ij->i", block, block), kind="stable")
    block, ids, n = block[order], ids[order], len(ids)
    rank = np.empty(n, np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(n)
    turned, turned_queries = block @ turn, queries @ turn
    rest, rest_queries = (np.sqrt(np.square(x[:, AXES:]).sum(1)) for x in (turned, turned_queries))
    largest = np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * block.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64  # floats hold such sums exactly
    least = np.iinfo(np.int64).min
    best = np.full((len(queries), k), least)
    floor = floor.copy()
    for at in range(0, n, _CHUNK):
        part = slice(at, at + _CHUNK)
        bound = turned_queries[:, :AXES] @ turned[part, :AXES].T + np.outer(rest_queries, rest[part])
        open_pairs = bound * (1 + 1e-9) + 1e-6 * (1 + np.abs(bound)) >= floor[:, None]
        rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        if not len(rows):
            continue
        scores = (queries[rows].astype(exact) @ block[part][columns].astype(exact).T).astype(np.int64)
        # score and id in one number: the higher, the better
        keys = scores * n + (n - 1 - rank[part][columns])
        keys[query_ids[rows][:, None] == ids[part][columns]] = least
        both = np.concatenate([best[rows], keys], 1)
        best[rows] = np.partition(both, both.shape[1] - k, 1)[:, -k:]
        worst = best[rows].min(1)
        floor[rows] = np.where(worst == least, floor[rows], np.maximum(floor[rows], worst // n))
    row, column = np.nonzero(best != least)
    keys = best[row, column]
    by_rank = np.empty(n, ids.dtype)
    by_rank[rank] = ids
    return row, by_rank[n - 1 - keys % n], keys // n


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """Each query's k highest scores: (query_id, rank, vec_id, score).

    Scores are inner products of floor(scale * x). All other vectors are
    candidates; ties go to the smaller vec_id. Vectors that are null or hold a
    null or non-finite component take no part; shorter vectors count as filled
    up with zeros. vec_id must be unique. With no vectors the result is empty.
    """
    spark = vectors.sparkSession
    numbers = whole_numbers(vectors, scale)
    size = numbers.agg(F.count("*"), F.max(F.size("v"))).first()
    blocks, axes = max(1, round(size[0] / BLOCK)), max(1, size[1] or 1)
    numbers = saved(
        numbers.repartitionByRange(blocks, F.col("length").desc(), F.xxhash64("vec_id")).withColumn("block", F.spark_partition_id())
    )
    turn = spark.sparkContext.broadcast(rotation(numbers, axes))
    longest = {r["block"]: r["longest"] for r in numbers.groupBy("block").agg(F.max("length").alias("longest")).collect()}
    reach = [longest.get(b, 0.0) for b in range(max(longest, default=0) + 1)]

    # the first block's longest vectors set the score to beat; their number is fixed
    head = numbers.where("block = 0").orderBy(F.col("length").desc(), "vec_id").limit(_CHUNK).collect()
    lead = spark.sparkContext.broadcast((_matrix(pd.Series([r["v"] for r in head], dtype=object), axes), np.array([r["vec_id"] for r in head], np.int64)))

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids = lead.value
        for batch in batches:
            queries, own = _matrix(batch.column("v"), axes), batch.column("vec_id").to_numpy()
            scores = queries @ block.T
            scores[own[:, None] == ids] = -np.inf
            floor = np.partition(scores, len(ids) - k, 1)[:, -k] if len(ids) >= k else np.full(len(own), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor)], [*batch.schema.names, "floor"])

    queries = numbers.where(is_query).select("vec_id", "v", "length").mapInArrow(floors, "vec_id bigint, v array<bigint>, length double, floor double")
    parts = max(1, -(-numbers.where(is_query).count() // QUERIES))
    part = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(parts)).cast("int")
    wanted = F.filter(
        F.transform(F.array(*map(F.lit, reach)), lambda longest, b: F.when(longest * F.col("length") * 1.000001 + 0.001 >= F.col("floor"), b)),
        lambda b: b.isNotNull(),
    )
    asked = queries.select(part.alias("part"), F.explode(wanted).alias("block"), "vec_id", "v", "floor")
    offered = numbers.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "block", "vec_id", "v")

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(offered):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids = asked["vec_id"].to_numpy()
        row, found, score = best_in_block(
            _matrix(asked["v"], axes), ids, asked["floor"].to_numpy(), _matrix(offered["v"], axes), offered["vec_id"].to_numpy(), turn.value, k
        )
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score})

    keys = ("part", "block")
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("cost"), "vec_id")))
    best = found.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.cost")).alias("score")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest scores of every 20th vector against all others."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
