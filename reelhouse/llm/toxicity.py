"""Toxicity scores from a character n-gram classifier trained on labelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import linear_model as lm

#: Lengths of the character n-grams.
ORDERS = (4, 5)
#: Labelled documents of either class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
#: One document in so many is held out of training.
FOLDS = 5


def character_ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the n-grams over lower-cased characters; any white space is a space."""
    text = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    text[(text >= 9) & (text <= 13)] = 32
    chars = np.frombuffer(text.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if len(offsets) == 2:
        at = np.array([0, len(chars)])
    else:  # count the bytes that begin a character
        begun = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=begun[1:])
        at = begun[offsets]
    numbers, rolled = [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        rolled = rolled[: max(0, len(chars) - n + 1)] * np.uint32(0x01000193) + chars[n - 1 :]
        if n in ORDERS:
            numbers.append((n, ((rolled + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - lm.FEATURE_BITS)))
    for s, e in zip(at[:-1], at[1:]):
        yield np.concatenate([x[s : max(s, e - n + 1)] for n, x in numbers])


def toxicity_model(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> lm.LinearModel:
    """Fit on about `per_class` documents of either label, none of them held out."""
    return lm.train(documents, labels, "toxic", lambda i: lm.remainder(i, FOLDS) != 0, character_ngrams, per_class)


def toxicity_scores(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """How toxic each document is: (doc_id, held_out, score, predicted).

    The score lies between 0 and 1; `predicted` is 1 from 0.5 on. Null and
    empty texts get the score of a text without any n-gram. Repeated rows are
    each scored; other columns are ignored. Without labels of both kinds all
    texts score alike.
    """
    scores = lm.scored(documents, toxicity_model(documents, labels, per_class), character_ngrams)
    held_out = F.coalesce(lm.remainder(F.col("doc_id"), FOLDS) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, with their columns unchanged.

    Without labels of both kinds there is nothing to judge by, and all stay.
    """
    model = toxicity_model(documents, labels)
    if not model.weights.any():
        return documents
    received = lm.sent(documents.sparkSession, model)

    def run(batches):
        seen, model = np.empty(1 << lm.FEATURE_BITS, np.int32), received()
        for batch in batches:
            margin = lm.margins(batch.column("text"), model, character_ngrams, seen)
            yield batch.filter(pa.array(model.probability(margin) < 0.5))

    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return toxicity_scores(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
