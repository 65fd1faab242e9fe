"""Text quality scores: naive Bayes support vectors over n-grams of word forms.

Words of web text are open-ended, but junk shows in their forms: symbols,
capitals, tables, the same phrase over and over. Each word becomes a code for
its form (length, case, punctuation, whether its phrase occurred before in the
text), and the n-grams of these codes are the features, next to single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import linear_model as lm
from reelhouse.llm.words import mix, run_hashes, word_table

#: N-grams of up to so many word forms.
FORM_ORDER = 4
#: Words in a phrase whose return counts as repetition.
PHRASE = 3
#: Labelled documents of either class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: One document in so many is held out of training.
FOLDS = 3


def word_forms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word a code of its form and its hash, and where each row's words begin."""
    table = word_table(data, offsets)
    upper, lower, digit, symbol = table.kinds()
    length = np.searchsorted([2, 4, 8, 14, 30], table.ends - table.starts, "right")
    case = (upper > 0) * 1 + (upper > 1) * 1 + (lower > 0) * 3
    form = ((length * 6 + case) * 2 + (digit > 0)) * 4 + np.minimum(symbol, 3)

    hashes = table.hashes(lower=True)
    again = np.zeros(len(hashes), bool)
    phrases = run_hashes(hashes, PHRASE)
    if len(phrases):
        own = phrases ^ mix(table.rows()[: len(phrases)].astype(np.uint64) + np.uint64(1))
        first = np.zeros(len(own), bool)
        first[np.unique(own, return_index=True)[1]] = True
        again[: len(own)] = ~first
    return form * 2 + again, hashes, table.first


def form_ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the n-grams of word forms and of the single words of each row."""
    forms, hashes, first = word_forms(data, offsets)
    shift = np.uint64(64 - lm.FEATURE_BITS)
    codes = forms.astype(np.uint64) + np.uint64(1)
    numbers, rolled = [(1, hashes >> shift)], np.zeros(len(codes), np.uint64)
    for n in range(1, FORM_ORDER + 1):
        rolled = rolled[: max(0, len(codes) - n + 1)] * np.uint64(1021) + codes[n - 1 :]
        numbers.append((n, mix(rolled + np.uint64(n << 56)) >> shift))
    for s, e in zip(first[:-1], first[1:]):
        yield np.concatenate([x[s : max(s, e - n + 1)] for n, x in numbers]).astype(np.int64)


def quality_scores(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """How good each document is: (doc_id, held_out, score, predicted).

    The score lies between 0 and 1, higher for better text; `predicted` is 1
    from 0.5 on. Null and empty texts get the score of a text without words.
    Repeated rows are each scored; other columns are ignored. The model is
    fitted on about `per_class` documents of either label, none of them held
    out; without labels of both kinds all texts score alike.
    """
    model = lm.train(documents, labels, "quality", lambda i: lm.remainder(i, FOLDS) != 1, form_ngrams, per_class)
    held_out = F.coalesce(lm.remainder(F.col("doc_id"), FOLDS) == 1, F.lit(False))
    return lm.scored(documents, model, form_ngrams).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_scores(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
