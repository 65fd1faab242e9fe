"""Linear classifiers over n-gram indicators scaled by log-count ratios.

A text is the set of n-grams it contains. Each n-gram is scaled by how much
more often it occurs under one label than under the other (the naive Bayes
log-count ratio), and a linear model with squared hinge loss is fitted to the
scaled indicators by dual coordinate descent. Texts are featurised, and later
scored, inside Spark tasks; only the distinct n-gram numbers of a bounded
sample of labelled rows reach the place where the model is fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import slices

#: N-grams are numbered modulo 2**FEATURE_BITS.
FEATURE_BITS = 18

#: An n-gram counts if its log-count ratio is so many standard errors from zero.
SURE = 3.5

#: For a slice of rows (bytes and offsets): each row's n-gram numbers, with repeats.
Featurizer = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """A logistic curve: one half between the classes, 0.88 at the margin's edge."""
        return 1 / (1 + np.exp(-np.clip(2 * margins, -30, 30)))


def distinct(features: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each number once. `seen` is scratch space with a cell per possible number."""
    at = np.arange(len(features), dtype=np.int32)
    seen[features] = at
    return features[seen[features] == at]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn_from, per_class: int) -> DataFrame:
    """About `per_class` labelled documents of either class: (doc_id, text, label).

    Rows are chosen by a hash of doc_id, so reruns choose the same ones. A
    class with fewer rows is taken whole. Null labels are left out, and of
    repeated labels of one document the larger counts.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .where(learn_from(F.col("doc_id")) & F.col("label").isin(0, 1))
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col("label") == value, F.lit(min(1.0, per_class / size))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(11)), F.lit(1 << 30)) < share * F.lit(float(1 << 30))
    chosen = known.where(drawn)
    # at most 2 * per_class rows, give or take the draw's spread
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def featurized(sample: DataFrame, features: Featurizer) -> DataFrame:
    """The distinct n-gram numbers of each sampled text, as packed 32-bit integers."""

    def run(batches):
        seen = np.empty(1 << FEATURE_BITS, np.int32)
        for batch in batches:
            packed = []
            for _, _, data, offsets in slices(batch.column("text")):
                packed += [distinct(x, seen).astype(np.int32).tobytes() for x in features(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())],
                ["doc_id", "label", "features"],
            )

    return sample.select("doc_id", "label", "text").mapInArrow(run, "doc_id bigint, label int, features binary")


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> LinearModel:
    """Fit the scaled linear model. Without both labels, every text scores the same."""
    size = 1 << FEATURE_BITS
    positive = labels == 1
    if positive.all() or not positive.any():
        share = (positive.sum() + 1) / (len(labels) + 2)
        return LinearModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))) / 2)
    counts = [
        1 + np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(side)]), minlength=size).astype(float)
        for side in (positive, ~positive)
    ]
    ratio = np.log(counts[0] / (positive.sum() + 2)) - np.log(counts[1] / ((~positive).sum() + 2))
    ratio[np.abs(ratio) < SURE * np.sqrt(1 / counts[0] + 1 / counts[1])] = 0

    rows = [x[ratio[x] != 0] for x in rows]
    values = [ratio[x] for x in rows]
    sign = np.where(positive, 1.0, -1.0)
    weights, bias, soft = np.zeros(size), 0.0, 1 / (2 * cost)
    curvature = np.array([v @ v + 1 + soft for v in values])
    dual, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x, v = rows[i], values[i]
            slope = sign[i] * (weights[x] @ v + bias) - 1 + soft * dual[i]
            new = max(dual[i] - slope / curvature[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[x] += step * v
                bias += step
                dual[i] = new
    return LinearModel((weights * ratio).astype(np.float32), bias)


def train(documents: DataFrame, labels: DataFrame, label: str, learn_from, features: Featurizer, per_class: int) -> LinearModel:
    sample = featurized(labelled_sample(documents, labels, label, learn_from, per_class), features)
    got = sorted(sample.collect(), key=lambda r: r["doc_id"])
    return fit([np.frombuffer(r["features"], np.int32) for r in got], np.array([r["label"] for r in got], int))


def margins(column: pa.Array, model: LinearModel, features: Featurizer, seen: np.ndarray) -> np.ndarray:
    out = [
        model.weights[distinct(x, seen)].sum(dtype=np.float64)
        for _, _, data, offsets in slices(column)
        for x in features(data, offsets)
    ]
    return np.array(out, float) + model.bias


def sent(spark: SparkSession, model: LinearModel) -> Callable[[], LinearModel]:
    """Broadcast a model (2**FEATURE_BITS weights); call the result in a task to get it."""
    parts = spark.sparkContext.broadcast((model.weights, model.bias))
    return lambda: LinearModel(*parts.value)


def scored(documents: DataFrame, model: LinearModel, features: Featurizer) -> DataFrame:
    """(doc_id, score, predicted) of every document; null texts score as empty ones."""
    received = sent(documents.sparkSession, model)

    def run(batches):
        seen, model = np.empty(1 << FEATURE_BITS, np.int32), received()
        for batch in batches:
            score = model.probability(margins(batch.column("text"), model, features, seen))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id, written as text, modulo `parts`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
