"""Remove passages of many words that occur more than once in the corpus.

Reference blocks are short runs of words at places that the words themselves
determine, so equal passages hold equal blocks, and every window of WINDOW
words holds one. For a block that is found elsewhere:

* if all its occurrences have the same surroundings, all windows around the
  block are repeated;
* if not, every window around the block is looked up by its hash.

Every step is an aggregation or a join on hashes; no task holds all
occurrences of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved
from reelhouse.llm.words import range_hashes, run_hashes, word_tables

#: Words in a window; a window whose words also start elsewhere is removed.
WINDOW = 35
#: Words in a reference block.
BLOCK = 8


def _sliding(best: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """The least or greatest of every `length` consecutive values."""
    span = 1
    while 2 * span <= length:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def reference_blocks(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks chosen in each row: their first word, hash, and surroundings' hash.

    `words` are hashes, those of row i from first[i] to first[i + 1]. Each
    window within a row holds the block that has its smallest hash.
    """
    reach = window - BLOCK + 1  # blocks in a window
    none = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(words) < window:
        return none
    blocks = run_hashes(words, BLOCK)
    least = _sliding(np.minimum, blocks, reach)
    row_end = np.repeat(first[1:], np.diff(first))
    least[np.arange(len(least)) + window > row_end[: len(least)]] = 0
    pad = np.zeros(reach - 1, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([pad, least, pad]), reach)[: len(blocks)]
    at = np.flatnonzero((highest == blocks) & (highest > 0))
    low = np.maximum(at - reach + 1, np.repeat(first[:-1], np.diff(first))[at])
    high = np.minimum(at + window, row_end[at])
    around = range_hashes(words, low, high) ^ ((at - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return at, blocks[at], around


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, to, table in word_tables(batch.column("text")):
                words, blocks, around = reference_blocks(table.hashes(), table.first, window)
                rows = table.rows()[words]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(blocks.view(np.int64)), pa.array(around.view(np.int64)),
                        pa.array(ids[at:to][rows].astype(np.int64)), pa.array((words - table.first[rows]).astype(np.int32)),
                    ],
                    ["block", "around", "doc_id", "word"],
                )

    return run


def _windows(window: int):
    """Hashes of all windows that hold one of the given blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blocks = batch.column("doc_id").to_numpy(), batch.column("blocks")
            for at, to, table in word_tables(batch.column("text")):
                if not (counts := np.diff(table.first)).size or counts.max() < window:
                    continue
                hashes = run_hashes(table.hashes(), window)
                chosen = np.zeros(len(table.starts), bool)
                for row in range(to - at):
                    low, end = table.first[row], table.first[row + 1]
                    words = np.asarray(blocks[at + row].values) + low
                    around = (words[:, None] - np.arange(window - BLOCK + 1)).ravel()
                    chosen[around[(around >= low) & (around + window <= end)]] = True
                found = np.flatnonzero(chosen)
                rows = table.rows()[found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[found].view(np.int64)), pa.array(ids[at:to][rows]),
                        pa.array((found - table.first[rows]).astype(np.int32)),
                    ],
                    ["window", "doc_id", "word"],
                )

    return run


def repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where repeated windows lie: (doc_id, windows, factors).

    `windows` lists the first words of single repeated windows, `factors` the
    blocks whose whole surroundings are repeated.
    """
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    blocks = texts.mapInArrow(_blocks(window), "block bigint, around bigint, doc_id bigint, word int")
    known = (
        blocks.groupBy("block").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
        .where("n > 1").select("block", (F.col("low") == F.col("high")).alias("alike"))
    )
    shared = saved(
        blocks.select("block", "doc_id", "word").join(known, "block").groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("alike"), F.col("word"))).alias("factors"),
            F.collect_list(F.when(~F.col("alike"), F.col("word"))).alias("blocks"),
        )
    )
    unsure = shared.where(F.size("blocks") > 0).select("doc_id", "blocks")
    windows = texts.join(unsure, "doc_id").mapInArrow(_windows(window), "window bigint, doc_id bigint, word int")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.join(repeated, "window").groupBy("doc_id").agg(F.collect_list("word").alias("windows"))
    return shared.select("doc_id", "factors").join(single, "doc_id", "full")


def _covered(words: int, windows: np.ndarray, factors: np.ndarray, window: int) -> np.ndarray:
    """Which of a text's words lie in a repeated window."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, windows, 1)
    np.add.at(edges, windows + window, -1)
    np.add.at(edges, np.maximum(factors - (window - BLOCK), 0), 1)
    np.add.at(edges, np.minimum(factors + window, words), -1)
    return np.cumsum(edges[:-1]) > 0


def dedup_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of `window` words that also starts elsewhere.

    Returns (doc_id, n_words, n_removed, kept): what is left of each text, its
    words joined by single spaces. All occurrences go, the first included, and
    windows are judged on the texts as given. Words are compared unchanged, by
    64-bit hashes. Null texts have no words; rows without a doc_id lose none;
    rows that repeat a doc_id are not supported, since words are found by it.
    Other columns are ignored.
    """
    found = repeated_words(documents, window)
    joined = documents.select("doc_id", "text").join(found, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.int64)
        for batch in batches:
            windows, factors = batch.column("windows"), batch.column("factors")
            counts, removed, kept = [], [], []
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                gone = _covered(
                    len(words),
                    *(np.asarray(x[i].values, np.int64) if x[i].is_valid else empty for x in (windows, factors)),
                    window,
                )
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return joined.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = dedup_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
