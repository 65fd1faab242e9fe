"""Encode texts with a byte-pair vocabulary given as ranks, and decode them.

Of all tokens that a prefix of a word may end with, merging allows just one.
The encoder stores that token for every prefix: it is the one that ends there,
begins where an encoded prefix ends, and does not merge with that prefix's own
last token. Walking back from the end spells the word's tokens. The stored
tokens stay right whatever follows, so a longer word, or one edited further on,
starts from those of the part that it shares.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import slices

#: How texts are split; each match is encoded alone. White space is what Unicode calls so.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Characters of a text that are split at once, and text that makes one batch of results.
PART_CHARS, BATCH_BYTES = 1 << 20, 8 << 20
#: Words whose tokens are remembered, and pairs of tokens that were compared.
REMEMBERED, COMPARED = 1 << 19, 1 << 18
# A text may be parted here without changing any match.
_GAP = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token and a number."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """The two tokens whose merge makes this one; None for a byte, or if merges never make it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class Encoder:
    """Tokens of words. `merges` has the last merge of each token that merges make."""

    def __init__(self, ranks: dict[bytes, int], merges: dict[int, tuple[int, int]], pattern: str = PATTERN):
        self.ranks, self.merges = ranks, merges
        self.texts = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(pattern)
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.compared = lru_cache(COMPARED)(self.stay_apart)
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or rank in merges:
                self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives just these two.

        Their merges are undone, the last first. If the neighbours at the border
        would at any moment have merged before what was undone, they don't.
        """
        limit = len(self.ranks)
        while self.ranks.get(self.texts[left] + self.texts[right], limit) >= limit:
            parts_left, parts_right = self.merges.get(left), self.merges.get(right)
            if parts_left and (not parts_right or left > right):
                limit, left = left, parts_left[1]
            elif parts_right:  # of equal merges the left one comes first
                limit, right = right + 1, parts_right[0]
            else:
                return True
        return False

    def last_tokens(self, data: bytes, known: Sequence[int] = ()) -> list[int]:
        """The last token of every prefix of `data`, shortest first.

        `known` may hold those of its first bytes.
        """
        last, compared = [*known, *[-1] * (len(data) - len(known))], self.compared
        begin = max(0, len(known) - self.longest)
        for end, (token, size) in self.finder.iter(data[begin:].decode("latin-1")):
            end += begin
            if last[end] < 0:
                start = end - size
                if start < 0 or compared(last[start], token):
                    last[end] = token
        return last

    def learn(self, words: list[str]) -> None:
        """Remember the tokens of words. In sorted order, each starts from what it shares with the one before."""
        before, last = b"", []
        for word in sorted(words):
            data = word.encode()
            if data in self.ranks:
                self.remembered[word] = (self.ranks[data],)
                continue
            shared = len(os.path.commonprefix((before, data)))
            before, last = data, self.last_tokens(data, last[:shared])
            tokens, at = [], len(data)
            while at:
                tokens.append(last[at - 1])
                at -= len(self.texts[tokens[-1]])
            self.remembered[word] = tuple(reversed(tokens))

    def encode(self, text: str) -> array:
        """The tokens of a text."""
        tokens, at = array("i"), 0
        while at < len(text):
            gap = _GAP.search(text, at + PART_CHARS)
            to = gap.start() if gap else len(text)
            words = self.split.findall(text, at, to)
            new = set(words).difference(self.remembered)
            if len(self.remembered) + len(new) > REMEMBERED:
                self.remembered.clear()
                new = set(words)
            self.learn(list(new))
            tokens.extend(chain.from_iterable(map(self.remembered.__getitem__, words)))
            at = to
        return tokens


def encode_texts(documents: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Encode every text: (doc_id, tokens, n_tokens, decoded).

    `tokens` are ranks, without special tokens, and `decoded` the bytes that they
    spell, which are the text's. Null and empty texts have no tokens. Repeated
    rows are each encoded; other columns are ignored. The file must rank every
    single byte.
    """
    ranks = read_ranks(rank_file)
    merges = {rank: parts for token, rank in ranks.items() if (parts := last_merge(token, ranks))}
    shared = documents.sparkSession.sparkContext.broadcast((ranks, merges))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value, pattern)
        spelled = encoder.texts.__getitem__
        for batch in (b.slice(at, to - at) for b in batches for at, to, _, _ in slices(b.column("text"), BATCH_BYTES)):
            tokens = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            sizes = np.array([len(t) for t in tokens], np.int32)
            flat = np.concatenate([np.frombuffer(t, np.int32) for t in tokens])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))
            decoded = pa.array([b"".join(map(spelled, t)) for t in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(sizes), decoded], ["doc_id", "tokens", "n_tokens", "decoded"]
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, tokens array<int>, n_tokens int, decoded binary")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document: their number, and hashes of their list and of the bytes they spell."""
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_ranks())
    return encoded.select(
        "doc_id",
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
