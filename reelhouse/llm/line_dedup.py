"""Remove runs of lines that occurred earlier in the corpus.

A gram is a run of lines with just enough words to count: from each line on as
many lines as it takes to reach the least number of words, and back from each
line likewise. Every line of a longer run lies in one of the run's own grams,
so the lines of all repeated runs are those of the repeated grams. Each gram is
looked up by its hash, and all but its first occurrence go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import range_hashes, slices, word_table

#: Words that a repeated run has at least, over all its lines.
RUN_WORDS = 3


def line_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: their hashes, words, and where each row's lines begin."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    per_row = np.diff(np.searchsorted(breaks, offsets)) + 1
    begun = word_table(data, offsets).starts
    words = np.searchsorted(begun, ends) - np.searchsorted(begun, starts)
    full = words > 0
    before = np.concatenate([[0], np.cumsum(full)])[np.concatenate([[0], np.cumsum(per_row)])]
    return range_hashes(data.astype(np.uint64) + np.uint64(1), starts[full], ends[full]), words[full], before


def grams(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The first line of each gram and the line after its last.

    `words` counts those of each line; the lines of row i are first[i] to
    first[i + 1]. No gram reaches into another row.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    lines, per_row = np.arange(len(words)), np.diff(first)
    onward = np.searchsorted(total, total[:-1] + least)
    back = np.searchsorted(total, total[1:] - least, "right") - 1
    ahead, behind = onward <= np.repeat(first[1:], per_row), back >= np.repeat(first[:-1], per_row)
    found = np.stack([np.concatenate([lines[ahead], back[behind]]), np.concatenate([onward[ahead], lines[behind] + 1])])
    return tuple(np.unique(found, axis=1))


def _occurrences(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, to, data, offsets in slices(batch.column("text")):
                hashes, words, first = line_table(data, offsets)
                lines, ends = grams(words, first, least)
                rows = np.repeat(np.arange(to - at), np.diff(first))[lines]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range_hashes(hashes, lines, ends).view(np.int64)), pa.array(ids[at:to][rows].astype(np.int64)),
                        pa.array((lines - first[rows]).astype(np.int32)), pa.array((ends - lines).astype(np.int32)),
                    ],
                    ["gram", "doc_id", "line", "lines"],
                )

    return run


def repeated_runs(documents: DataFrame, least: int = RUN_WORDS) -> DataFrame:
    """Runs of lines that occurred earlier: (doc_id, runs).

    Each run is (low, high): lines counted from 0 among those with words, high
    exclusive. "Earlier" is by doc_id, then by line. Where a run overlaps its
    first occurrence, only the lines after that count.
    """
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    found = texts.mapInArrow(_occurrences(least), "gram bigint, doc_id bigint, line int, lines int")
    firsts = found.groupBy("gram").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = found.join(firsts, "gram").where(F.struct("doc_id", "line") > F.col("first"))
    low = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("line", F.col("first.line") + F.col("lines"))).otherwise(F.col("line"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct(low.alias("low"), (F.col("line") + F.col("lines")).alias("high"))).alias("runs"))


def without_runs(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without the lines of the runs, and how many lines went.

    Lines without words go with the line before them.
    """
    gone = {i for run in runs for i in range(run["low"], run["high"])}
    lines, kept, number = text.split("\n"), [], -1
    for line in lines:
        number += bool(line.strip(" \t\n\v\f\r"))
        if number not in gone:
            kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def dedup_lines(documents: DataFrame, least: int = RUN_WORDS) -> DataFrame:
    """Remove lines that repeat an earlier run; adds `lines_removed`.

    Of equal runs with at least `least` words the first by doc_id and line
    stays. A run can be a single line. Corpora of code or dialogue, where short
    lines return by nature, need a higher number. All rows and other columns stay,
    but for one named `lines_removed`, which is replaced; a text can become empty.
    Null texts stay null, and rows without a doc_id stay as they are. Rows that
    share a doc_id and a text are alike, so none of them counts as later.
    """
    names = [n for n in documents.columns if n.lower() != "lines_removed"]
    nested = documents.select("doc_id", F.struct(*(documents[n] for n in names)).alias("document"))
    joined = nested.join(repeated_runs(documents, least), "doc_id", "left").select("document", "runs")

    def run(batches):
        for batch in batches:
            columns = dict(zip(names, batch.column("document").flatten()))
            texts, removed = columns["text"].to_pylist(), [0] * batch.num_rows
            for i, found in enumerate(batch.column("runs").to_pylist()):
                if found and texts[i] is not None:
                    texts[i], removed[i] = without_runs(texts[i], found)
            columns |= {"text": pa.array(texts, pa.string()), "lines_removed": pa.array(removed, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(run, documents.select(*names).schema.add("lines_removed", "integer"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without repeated lines."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return dedup_lines(documents.select("doc_id", "text"))
