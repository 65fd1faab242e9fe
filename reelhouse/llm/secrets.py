"""Find secrets in texts: fixed patterns, and a tagger for those they miss.

The tagger is a linear-chain conditional random field over words. It tags each
word as the beginning of a secret, inside one, or outside, from the word's
shape, its neighbours and the kind of file, and is decoded by the Viterbi
algorithm. It learns from the words that the patterns find in a bounded sample
of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import WordTable, word_tables

#: A name of a secret, and the value given to it.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
#: Identifiers of cloud access keys.
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Long hexadecimal numbers.
HEX = re.compile(r"[0-9a-f]{24,}")
#: Parts of the names in ASSIGN; a text without any needs no closer look.
HINTS = ("passw", "secret", "token", "api")

#: Documents that the tagger learns from, about.
SAMPLE = 10_000
#: Stretches that it learns from in each of them, at most, and their words.
STRETCHES, STRETCH = 6, 11

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_SHAPES, _NAMES, _FILES = 6 * 2 * 2 * 4 * 4, 4096, 4
#: Where the numbers of each feature begin: shapes of the word and its neighbours, the two words before, the file.
_BASES = np.cumsum([0, _SHAPES, _SHAPES, _SHAPES, _NAMES, _NAMES])
_FEATURES = int(_BASES[-1]) + _FILES * 24


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind, then place."""
    lower, found = text.lower(), []
    if any(hint in lower for hint in HINTS):
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def word_features(table: WordTable) -> np.ndarray:
    """Feature numbers of every word, one column per feature."""
    upper, lower, digit, symbol = table.kinds()
    length = np.searchsorted([3, 6, 10, 16, 24], table.ends - table.starts, "right")
    shape = (((length * 2 + (upper > 0)) * 2 + (lower > 0)) * 4 + np.minimum(digit, 3)) * 4 + np.minimum(symbol, 3)
    names = (table.hashes(lower=True) >> np.uint64(52)).astype(np.int64)
    rows = table.rows()
    out = np.empty((len(shape), 6), np.int32)

    def beside(values: np.ndarray, by: int) -> np.ndarray:
        """The value `by` words on in the same row, else 0."""
        moved = np.zeros(len(values), np.int64)
        if len(values) > abs(by):
            to, of = (slice(-by, None), slice(None, by)) if by < 0 else (slice(None, -by), slice(by, None))
            moved[to] = np.where(rows[to] == rows[of], values[of], 0)
        return moved

    numbers = np.bincount(rows, digit > 0, minlength=len(table.first) - 1) / np.maximum(np.diff(table.first), 1)
    file = np.searchsorted([0.001, 0.02, 0.2], numbers, "right")[rows]
    columns = (shape, beside(shape, -1), beside(shape, 1), beside(names, -1), beside(names, -2), file * 24 + length * 4 + np.minimum(digit, 3))
    for i, (base, column) in enumerate(zip(_BASES, columns)):
        out[:, i] = base + column
    return out


@dataclass(frozen=True)
class Tagger:
    """Scores of tags by feature, and of each tag after another."""

    emission: np.ndarray
    transition: np.ndarray

    def spans(self, features: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, first word, word after the last) of each secret in the best tagging.

        A word whose lead for "outside" exceeds all that its two transitions
        could gain is outside in the best tagging, whatever the others are. So
        only the stretches between such words need the Viterbi algorithm.
        """
        scores = sum(self.emission[column] for column in features.T)
        gain = 2 * (self.transition.max() - self.transition.min())
        open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(1) <= gain)
        if not len(open_words):
            return
        rows = np.searchsorted(first, open_words, "right") - 1
        cuts = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(rows) > 0)) + 1
        for part in np.split(np.arange(len(open_words)), cuts):
            low, row = open_words[part[0]], rows[part[0]]
            tags = self.best(scores[open_words[part]])
            begun = None
            for i, tag in enumerate([*tags, OUTSIDE]):
                if begun is not None and tag != INSIDE:
                    yield row, low + begun, low + i
                    begun = None
                if tag != OUTSIDE and begun is None:
                    begun = i

    def best(self, scores: np.ndarray) -> list[int]:
        """The Viterbi tagging of a stretch between two words outside."""
        total, back = self.transition[OUTSIDE] + scores[0], []
        for score in scores[1:]:
            reached = total[:, None] + self.transition
            back.append(reached.argmax(0))
            total = reached.max(0) + score
        tags = [int((total + self.transition[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis, keepdims=True))).squeeze(axis)


def fit_tagger(features: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 0.3, decay: float = 1e-4) -> Tagger:
    """Maximise the likelihood of tagged stretches: features (n, words, 6), tags (n, words)."""
    emission, transition = np.zeros((_FEATURES, 3)), np.zeros((3, 3))
    if not len(tags):
        emission[:, OUTSIDE] = 1.0  # nothing to learn from: everything is outside
        return Tagger(emission, transition)
    n, length = tags.shape
    true = np.eye(3)[tags]
    pairs = np.einsum("nla,nlb->ab", true[:, :-1], true[:, 1:])
    squares = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    flat = features.reshape(-1, features.shape[-1])
    for _ in range(steps):
        scores = emission[features].sum(2)
        forward, backward = [scores[:, 0]], [np.zeros((n, 3))]
        for t in range(1, length):
            forward.append(_log_sum(forward[-1][:, :, None] + transition, 1) + scores[:, t])
        for t in range(length - 1, 0, -1):
            backward.append(_log_sum(transition + (scores[:, t] + backward[-1])[:, None, :], 2))
        backward = backward[::-1]
        norm = _log_sum(forward[-1], 1)
        expected = np.exp(np.stack([f + b for f, b in zip(forward, backward)], 1) - norm[:, None, None])
        joint = sum(
            np.exp(forward[t - 1][:, :, None] + transition + (scores[:, t] + backward[t])[:, None, :] - norm[:, None, None]).sum(0)
            for t in range(1, length)
        )
        error = (true - expected).reshape(-1, 3)
        slope = np.stack(
            [np.bincount(flat.ravel(), np.repeat(error[:, k], flat.shape[1]), minlength=_FEATURES) for k in range(3)], 1
        )
        for value, gradient, square in ((emission, slope / n - decay * emission, squares[0]), (transition, (pairs - joint) / n, squares[1])):
            square += gradient**2
            value += rate * gradient / np.sqrt(square)
    return Tagger(emission.astype(np.float32), transition)


def _tagged(table: WordTable, row: int, text: str) -> np.ndarray:
    """Tags of a row's words: those in a secret that the patterns find."""
    low, high = table.first[row], table.first[row + 1]
    tags = np.zeros(high - low, np.int8)
    for kind, start, end in pattern_spans(text):
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        at = len(text[:start].encode()) + table.offsets[row]
        to = at + len(text[start:end].encode())
        first, last = np.searchsorted(table.ends[low:high], at, "right"), np.searchsorted(table.starts[low:high], to)
        tags[first:last] = INSIDE
        tags[first : first + 1] = BEGIN
    return tags


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches around secrets, and one anywhere, as packed features and tags."""
    for batch in batches:
        out = []
        for at, to, table in word_tables(batch.column("text")):
            features = word_features(table)
            for row in range(to - at):
                low, words = table.first[row], table.first[row + 1] - table.first[row]
                if words < STRETCH:
                    continue
                tags = _tagged(table, row, batch.column("text")[at + row].as_py())
                middles = np.append(np.flatnonzero(tags == BEGIN)[: STRETCHES - 1], words * 2 // 3)
                for begin in np.clip(middles - STRETCH // 2, 0, words - STRETCH):
                    part = slice(low + begin, low + begin + STRETCH)
                    out.append(np.column_stack([features[part], tags[begin : begin + STRETCH]]).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["stretch"])


def train_tagger(documents: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Fit the tagger on about `sample` documents, chosen by a hash of doc_id."""
    share = min(1.0, sample / max(1, documents.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < share * (1 << 30)
    got = documents.where(drawn & F.col("text").isNotNull()).select("text").mapInArrow(_stretches, "stretch binary").collect()
    rows = sorted(bytes(r["stretch"]) for r in got)
    packed = np.frombuffer(b"".join(rows), np.int32).reshape(len(rows), STRETCH, 7)
    return fit_tagger(packed[:, :, :6], packed[:, :, 6])


def find_secrets(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """All secrets of each document: (doc_id, secrets), secrets being (kind, start, end).

    Places are in code points, `end` exclusive, ordered by start and then kind:
    assign, access, hex, and tagged for words that only the tagger finds. Null
    and empty texts have none; repeated rows are each searched; other columns
    are ignored.
    """
    tagger = train_tagger(documents, sample)
    parts = documents.sparkSession.sparkContext.broadcast((tagger.emission, tagger.transition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(*parts.value)
        for batch in batches:
            found = [pattern_spans(text or "") for text in batch.column("text").to_pylist()]
            for at, _, table in word_tables(batch.column("text")):
                for row, low, high in tagger.spans(word_features(table), table.first):
                    begin = table.offsets[row]
                    start = len(bytes(table.data[begin : table.starts[low]]).decode())
                    word = bytes(table.data[table.starts[low] : table.ends[high - 1]]).decode()
                    inner = word.strip("\"'`,;:.()[]{}<>")
                    start += word.find(inner)
                    spans = found[at + row]
                    if inner and all(start >= e or start + len(inner) <= s for _, s, e in spans):
                        spans.append(("tagged", start, start + len(inner)))
            order = {"assign": 0, "access": 1, "hex": 2, "tagged": 3}
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in sorted(x, key=lambda x: (x[1], order[x[0]]))] for x in found]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of secrets by pattern, and their places."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "tagged")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(by_pattern).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
