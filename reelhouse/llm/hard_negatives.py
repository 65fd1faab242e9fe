"""Find vectors of another label that score almost as high as the best of the same label.

Vectors are indexed by their two halves: each half has a small codebook, and a
pair of codewords is a cell. How high a cell can score is bounded by the two
halves' products with their codewords and by how far the cells' vectors lie from
them. A heap visits the cells by falling bound, and a search ends when no cell
that is left can change its result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved

#: Codewords of a half, and vectors that they are fitted to.
CODEWORDS, SAMPLE = 8, 16384
#: Vectors that are searched at once, about, and anchors that meet them at once.
BLOCK, ANCHORS = 16384, 2048


def matrix(lists: pd.Series | list, axes: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(lists), axes))
    for row, values in zip(out, lists):
        row[: len(values)] = values
    return out


def nearest(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """The codeword nearest to each point."""
    return np.argmin(np.square(codebook).sum(1) - 2 * points @ codebook.T, 1)


def fit_codebook(points: np.ndarray, size: int, steps: int = 10) -> np.ndarray:
    """Codewords by k-means, from points spread evenly over the given ones."""
    codebook = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(steps):
        code = nearest(points, codebook)
        codebook = np.stack([points[code == c].mean(0) if (code == c).any() else old for c, old in enumerate(codebook)])
    return codebook


def by_falling_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of two lists' entries, by falling sum."""
    order_a, order_b = np.argsort(-first), np.argsort(-second)
    a, b = first[order_a].tolist(), second[order_b].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(order_a[i]), int(order_b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class MultiIndex:
    """The vectors of a block by cell."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.codebooks, self.half = codebooks, codebooks[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest(h, book) for h, book in zip(halves, codebooks)]
        self.radii = [np.zeros(len(book)) for book in codebooks]
        for radius, h, code, book in zip(self.radii, halves, codes, codebooks):
            np.maximum.at(radius, code, np.sqrt(np.square(h - book[code]).sum(1)))
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.longest = np.abs(vectors).sum(1).max(initial=0)

    def search(self, anchor: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray], windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """Per window (least and highest score) the k best wanted vectors in it, as (score, id).

        Ties go to the smaller id. `wanted` gets ids and labels.
        """
        parts = anchor[: self.half], anchor[self.half :]
        bounds = [book @ part + radius * np.sqrt(part @ part) for book, part, radius in zip(self.codebooks, parts, self.radii)]
        exact = np.float64 if np.abs(anchor).max(initial=0) * self.longest < 2**53 else np.int64  # floats hold such sums exactly
        anchor = anchor.astype(exact)
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        found, visited, due = [], 0, 1

        def settle() -> None:
            scores = np.concatenate([s for s, _ in found]).astype(np.int64)
            ids = np.concatenate([i for _, i in found])
            found.clear()
            for at, (least, highest) in enumerate(windows):
                inside = np.flatnonzero((scores >= least) & (scores <= highest))
                if len(inside) > k:  # keep those that tie with the k-th
                    kth = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= kth]
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                new = zip(scores[inside].tolist(), ids[inside].tolist())
                best[at] = sorted([*best[at], *new], key=lambda x: (-x[0], x[1]))[:k]

        for bound, i, j in by_falling_bound(*bounds):
            reach = bound + 1e-6 * (1 + abs(bound))  # rounding must not hide a cell
            if all(reach < least or (len(b) == k and reach < b[-1][0]) for b, (least, _) in zip(best, windows)):
                break
            cell = i * len(self.codebooks[1]) + j
            rows = slice(self.starts[cell], self.starts[cell + 1])
            if rows.start < rows.stop:
                good = wanted(self.ids[rows], self.labels[rows])
                found.append((self.vectors[rows][good].astype(exact) @ anchor, self.ids[rows][good]))
                visited += 1
            if visited >= due and found:  # results are settled after 1, 2, 4, ... cells
                settle()
                due *= 2
        if found:
            settle()
        return best


def _first(rows: DataFrame, keys: list[str], score: str, item: str, k: int) -> DataFrame:
    """Per key the k highest scores, ties to the smaller item: `best`, in order."""
    order = F.sort_array(F.collect_list(F.struct((-F.col(score)).alias("cost"), F.col(item).alias("id"))))
    return rows.groupBy(*keys).agg(F.slice(order, 1, k).alias("best"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0
) -> DataFrame:
    """Hard negatives of each anchor's best positives.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Scores are inner products of floor(scale * x) with the
    anchor. An anchor's positives are its `positives` highest scores of its own
    label; for each, the `negatives` highest scores of other labels count that
    are at most the positive's and at least `least_percent` of it. Ties go to
    the smaller vec_id, and fewer come back where there are fewer.

    Vectors that lack an id or a label, are null, or hold a null or non-finite
    component take no part; shorter ones count as filled up with zeros. Of rows
    with one vec_id, that with the smallest label and vector counts. The
    codebooks are fitted to at most SAMPLE vectors; all are indexed and searched.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(sound)
    rows = rows.select("vec_id", is_anchor.alias("is_anchor"), F.struct("label", whole.alias("v")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
    numbers = saved(rows.select("vec_id", "row.label", "row.v", "is_anchor"))
    size = numbers.agg(F.count("*"), F.max(F.size("v")), F.count_if("is_anchor")).first()
    blocks, axes, parts = max(1, -(-size[0] // BLOCK)), max(2, size[1] or 0), max(1, -(-size[2] // ANCHORS))

    sample = numbers.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]  # a fixed number of rows
    points = matrix(sample if len(sample) else [[0]], axes)
    codebooks = spark.sparkContext.broadcast((fit_codebook(points[:, : axes // 2], CODEWORDS), fit_codebook(points[:, axes // 2 :], CODEWORDS)))

    keys = ("part", "block")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    own = [F.col(c).alias(c) for c in ("vec_id", "label", "v")]  # told apart from the anchors' columns
    offered = numbers.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block, *own)
    part = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(parts)).cast("int").alias("part")
    anchors = numbers.where("is_anchor").select(part, "vec_id", "label", "v")

    def index(offered: pa.Table) -> MultiIndex:
        v = matrix(offered["v"].to_pylist(), axes)
        return MultiIndex(v, offered["vec_id"].to_numpy(), offered["label"].to_numpy(), codebooks.value)

    def table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
        columns = zip(*found) if found else [[] for _ in names]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    def find_positives(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and offered.num_rows:
            cells, everything = index(offered), [(-(2**62), 2**62)]
            for own, label, v in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["v"].to_pylist(), axes)):
                best = cells.search(v, lambda ids, labels: (labels == label) & (ids != own), everything, positives)[0]
                found += [(own, other, score) for score, other in best]
        return table(found, ("anchor_id", "positive_id", "score"))

    def find_negatives(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and offered.num_rows:
            cells = index(offered)
            for own, label, v, best in zip(*(asked[c].to_pylist() for c in ("vec_id", "label", "v", "best"))):
                scores = [-b["cost"] for b in best]
                windows = [(-(-least_percent * s // 100), s) for s in scores]
                results = cells.search(matrix([v], axes)[0], lambda _, labels: labels != label, windows, negatives)
                found += [(own, b["id"], s, n, score) for b, s, result in zip(best, scores, results) for score, n in result]
        return table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    def search(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        asked = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(find, schema)

    found = search(anchors, find_positives, "anchor_id bigint, positive_id bigint, score bigint")
    best = _first(found, ["anchor_id"], "score", "positive_id", positives).withColumnRenamed("anchor_id", "vec_id")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    mined = search(anchors.join(saved(best), "vec_id"), find_negatives, schema)
    ranked = _first(mined, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("at", "b")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("negative_id"),
        "positive_score", (-F.col("b.cost")).alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every 100th vector, with a seventh of the labels moved on by one to mislead."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
