"""Align the tokens that two tokenizers give the same texts, and count which go together.

Two tokens are linked wherever their bytes overlap. Each batch of texts is
reduced to records of pair, document and number of links, sorted by the second
tokenizer's token first, parted by the low bits of that token, and compressed
into one run per part. A heap merges the runs' pairs into counts, which Spark
adds up. In a part's counts all pairs of a token are neighbours, so its highest
count is found on the way, and every run then adds to its documents what its
pairs have come to.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved
from reelhouse.llm.words import slices

#: The split pattern of the byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that makes one run in each part; parts; runs of a part that are weighed at once.
RUN_BYTES, PARTS, RUNS = 4 << 20, 16, 64
#: Runs whose pairs are merged at once.
MERGED = 64
# A record's pair (twice 20 bits) and the document's place in its run in one number.
_TOKEN_BITS, _PLACE_BITS = 20, 23

SCHEMA = """row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    part int, run binary, pair bigint, links bigint"""


def byte_level_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Bytes and ids of a byte-level vocabulary whose ids are in the order of its merges."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    # printable bytes stand for themselves, the others for the characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class ByteTable:
    """Byte strings by number, side by side."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.size = np.array([len(e) for e in entries], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def spell(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The chosen strings joined, and where each of them ends."""
        size = self.size[numbers]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[numbers] - ends + size, size)
        return self.data[at].tobytes(), ends


class Aligner:
    """Encodes texts with both tokenizers and finds which tokens overlap."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        entries = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            entries[i] = token
        size = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        self.bytes_a = ByteTable(entries)
        self.bytes_b = ByteTable(
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        )
        # ids as text: within a group a comma follows, after a side's last token its own sign
        self.names = max(len(entries), size)
        self.text = ByteTable([f"{i}{sign}".encode() for sign in ",|;" for i in range(self.names)])

    def align(self, text: str, b: np.ndarray) -> tuple[int, int, str, np.ndarray, np.ndarray] | None:
        """Tokens, groups and links of a text, given its tokens by the second tokenizer.

        None if either tokenizer's tokens don't spell a space and the text.
        """
        expected = (" " + text).encode()
        a = self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        spelled_a, ends_a = self.bytes_a.spell(a)
        spelled_b, ends_b = self.bytes_b.spell(b)
        if spelled_a != expected or spelled_b != expected:
            return None
        # every pair that overlaps does so up to one token's end
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = (ends_a[in_a] == ends) & (ends_b[in_b] == ends)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[in_a[shared]], last_b[in_b[shared]] = 1, 2
        group_a, group_b = np.cumsum(last_a) - last_a, (np.cumsum(last_b) - last_b) // 2
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        groups = self.text.spell(np.concatenate([a + last_a * self.names, b + last_b * self.names])[order])[0]
        return len(a), int(shared.sum()), groups[:-1].decode(), a[in_a], b[in_b]


def pack_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted records as a compressed run."""
    table = pa.table({"pair": keys >> _PLACE_BITS, "place": (keys & ((1 << _PLACE_BITS) - 1)).astype(np.int32), "links": counts.astype(np.int32)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Pairs of sorted runs and their links in all of them."""
    merged = heapq.merge(*[zip(memoryview(pairs), memoryview(links)) for pairs, links in runs])
    counts = np.fromiter(
        ((pair, sum(n for _, n in records)) for pair, records in groupby(merged, itemgetter(0))), np.dtype("i8,i8")
    )
    return pa.RecordBatch.from_pydict({"pair": counts["f0"], "links": counts["f1"]})


def _rows(columns: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with all columns of the schema; those it lacks are null."""
    have = dict(zip(columns.schema.names, columns.columns))
    return pa.RecordBatch.from_arrays(
        [have[f.name].cast(f.type) if f.name in have else pa.nulls(columns.num_rows, f.type) for f in schema], schema=schema
    )


def align_texts(
    documents: DataFrame, tokenizer_file: str, model_file: str, keep: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """Align every text's tokens by two tokenizers: a row per row of `documents`.

    The first is a byte-level one (`tokenizer_file`), which gets a space before
    the text; the second a SentencePiece model, which adds that space itself.
    Columns: doc_id; n_a and n_b, the tokens of each; groups, the tokens between
    places where tokens of both end, as `a1,a2|b1;a3|b2,b3`; n_groups; n_links,
    the pairs of tokens whose bytes overlap; n_best, those whose pair of ids is
    linked more often in all texts than any other of the second id, or as often;
    count_sum, how often the pairs of all the links are linked in all texts.

    Texts that are null, empty, or that either tokenizer cannot spell have no
    tokens. Repeated rows each count; other columns are ignored. `keep` turns
    groups into what is kept of them, since they are longer than the texts.
    """
    with open(model_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((byte_level_ranks(tokenizer_file), file.read()))  # two vocabularies

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, merged = Aligner(*shared.value), []
        schema = pa.schema(
            [(n, {"groups": pa.string(), "run": pa.binary(), "part": pa.int32()}.get(n, pa.int64())) for n in SCHEMA.replace(",", " ").split()[::2]]
        )
        for batch in (b.slice(at, to - at) for b in batches for at, to, _, _ in slices(b.column("text"), RUN_BYTES)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found, keys = [], [np.empty(0, np.int64)]
            for place, (text, b) in enumerate(zip(texts, aligner.second.encode(texts, num_threads=1))):
                aligned = aligner.align(text, np.array(b, np.int64)) if text else None
                if aligned is None:
                    found.append((0, 0, 0, 0, ""))
                    continue
                n_a, n_groups, groups, link_a, link_b = aligned
                found.append((n_a, len(b), n_groups, len(link_a), groups))
                keys.append((((link_b << _TOKEN_BITS) | link_a) << _PLACE_BITS) | place)
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups"), map(pa.array, zip(*found))))
            yield _rows(pa.RecordBatch.from_pydict({"row": batch.column("row"), "doc_id": batch.column("doc_id"), **columns}), schema)

            records, counts = np.unique(np.concatenate(keys), return_counts=True)
            if not len(records):
                continue
            part = (records >> (_PLACE_BITS + _TOKEN_BITS)) % PARTS
            runs = [(p, pack_run(records[part == p], counts[part == p])) for p in np.unique(part).tolist()]
            first = pa.array([batch.column("row")[0].as_py()] * len(runs), pa.int64())
            yield _rows(pa.RecordBatch.from_arrays([first, *map(pa.array, zip(*runs))], ["row", "part", "run"]), schema)

            pairs = records >> _PLACE_BITS
            begins = np.flatnonzero(np.diff(pairs, prepend=-1))
            merged.append((pairs[begins], np.add.reduceat(counts, begins)))
            if len(merged) == MERGED:
                yield _rows(merge_counts(merged), schema)
                merged = []
        if merged:
            yield _rows(merge_counts(merged), schema)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = saved(rows.mapInArrow(run, SCHEMA).withColumn("groups", keep(F.col("groups"))))
    aligned = found.where("n_a is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    weights = weigh_links(found.where("run is not null"), found.where("pair is not null"))
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(weights, "row", "left").select(*aligned.columns[1:], *zero)


def weigh_links(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per row of the documents: n_best and count_sum.

    A part's runs are dealt to groups of about RUNS, each of which gets the
    part's counts; there are at most as many as the vocabularies have pairs.
    """
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("links"))
    groups = max(1, -(-runs.count() // (PARTS * RUNS)))
    part = (F.shiftright("pair", _TOKEN_BITS) % PARTS).cast("int").alias("part")
    dealt = runs.select("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group"), "row", "run")
    counted = counts.select(part, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "pair", "links")

    def weigh(runs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        pairs, links = counts["pair"].to_numpy()[order], counts["links"].to_numpy()[order]
        token = pairs >> _TOKEN_BITS
        begins = np.flatnonzero(np.diff(token, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(links, begins), np.diff([*begins, len(links)])) if len(links) else links
        out = []
        for first, run in zip(runs["row"].to_pylist(), runs["run"]):
            records = pa.ipc.open_stream(run.as_buffer()).read_all()
            at = np.searchsorted(pairs, records["pair"].to_numpy())
            place, n = records["place"].to_numpy(), records["links"].to_numpy().astype(np.int64)
            best, total = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(best, place, n * (links[at] == highest[at]))
            np.add.at(total, place, n * links[at])
            touched = np.flatnonzero(total)
            out.append(pd.DataFrame({"row": first + touched, "n_best": best[touched], "count_sum": total[touched]}))
        empty = pd.DataFrame({"row": [], "n_best": [], "count_sum": []}, dtype=np.int64)
        return pa.Table.from_pandas(pd.concat([empty, *out]), preserve_index=False)

    keys = ("part", "group")
    weighed = dealt.groupBy(*keys).cogroup(counted.groupBy(*keys)).applyInArrow(weigh, "row bigint, n_best bigint, count_sum bigint")
    return weighed.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, with a hash of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_texts(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        f"{folder}/byte_bpe_50k.json",
        f"{folder}/piece_bpe_32k.model",
        keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
