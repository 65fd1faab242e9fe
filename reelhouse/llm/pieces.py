"""Encode texts into the pieces of a SentencePiece model, and decode them.

The distinct words of a batch are joined into one text with a suffix array. A
binary search finds all occurrences of every piece at once; each occurrence is
an edge from where it starts to where it ends. The edges are sorted by where
they end and relaxed in that order, all words side by side.

For a model of merges (byte-pair encoding) the best path is the one that the
merges produce. That is the only path whose neighbouring pieces are each what
the merges make of the two alone, so relaxing an edge means testing it against
the last piece of the path it extends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import SLICE_BYTES, range_hashes, slices

#: Characters of distinct words that share a suffix array.
INDEX_CHARS = 1 << 18
#: Text that is encoded at once; distinct words are looked up once in each.
BATCH_BYTES = 4 << 20
_SPACE = "▁"  # how pieces write a space
_NEVER = np.int32(2**31 - 1)


@dataclass
class Vocabulary:
    """Pieces by id, then one more that stands for any character without a piece.

    `codes` are the pieces' characters, numbered by `alphabet` from 2 on and
    filled up with 0. `rank` orders merges (-1: not made by a merge), `left` and
    `right` are what a piece is merged from, and `pairs` holds left * size +
    right of every possible merge, sorted, with the merged pieces' ranks in
    `merged`. `maybe` tells most other pairs apart at a glance.
    """

    texts: list[bytes]
    byte_ids: np.ndarray
    alphabet: dict[int, int]
    ids: np.ndarray
    codes: np.ndarray
    length: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    maybe: np.ndarray

    @property
    def other(self) -> int:
        return len(self.texts)


def _merge(text: str, rank: dict[str, int]) -> list[str]:
    """Merge neighbours, always the pair whose union ranks first, the leftmost of equals."""
    parts = list(text)
    while len(parts) > 1:
        options = [(rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, i = min(options)
        if best == _NEVER:
            break
        if len(parts) == 2:
            return parts
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _packed(codes: np.ndarray, bits: int) -> np.ndarray:
    """The numbers along the last axis side by side in one, the first on top."""
    out = np.zeros(codes.shape[:-1], np.int64)
    for i in range(codes.shape[-1]):
        out = (out << bits) | codes[..., i]
    return out


def _glance(pairs: np.ndarray) -> np.ndarray:
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair model. Its pieces must not run on from one word to the next."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
    usable = {n: i for i, n in enumerate(names) if not special[i]}
    if any(_SPACE in n.lstrip(_SPACE) for n in usable):
        raise ValueError(f"{model_file} has pieces that cross words")
    by_score = sorted((n for n in usable if len(n) > 1), key=lambda n: (-model.get_score(usable[n]), usable[n]))
    order = {n: i for i, n in enumerate(by_score)}
    rank, left, right = np.full(size + 1, -1, np.int32), np.arange(size + 1), np.arange(size + 1)
    pairs, merged, kept = [], [], [i for n, i in usable.items() if len(n) == 1]
    for name, place in order.items():
        at = usable[name]
        parts = _merge(name, order)
        if len(parts) == 2 and all(p in usable for p in parts):
            rank[at], left[at], right[at] = place, usable[parts[0]], usable[parts[1]]
            kept.append(at)
        for cut in range(1, len(name)):
            a, b = usable.get(name[:cut]), usable.get(name[cut:])
            if a is not None and b is not None:
                pairs.append(a * (size + 1) + b)
                merged.append(place)
    sort = np.argsort(pairs)
    alphabet = {c: i + 2 for i, c in enumerate(sorted({ord(c) for n in usable for c in n}))}
    ids = np.array(sorted(kept), np.int32)
    length = np.ones(size + 1, np.int64)
    length[ids] = [len(names[i]) for i in ids]
    codes = np.zeros((len(ids), int(length.max())), np.int32)
    for row, i in enumerate(ids):
        codes[row, : length[i]] = [alphabet[ord(c)] for c in names[i]]
    texts = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    known = np.array(pairs, np.int64)[sort]
    maybe = np.zeros(1 << 21, bool)
    maybe[_glance(known)] = True
    return Vocabulary(
        texts, byte_ids, alphabet, ids, codes, length, rank,
        left.astype(np.int32), right.astype(np.int32), known, np.array(merged, np.int32)[sort], maybe,
    )


def _merged_rank(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    key = a.astype(np.int64) * (v.other + 1) + b
    out = np.full(len(key), _NEVER, np.int32)
    likely = np.flatnonzero(v.maybe[_glance(key)])
    key = key[likely]
    at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
    out[likely] = np.where(v.pairs[at] == key, v.merged[at], _NEVER)
    return out


def stay_apart(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the text of pieces a and b gives just a and b.

    Their merges are undone one by one, the last first. If at some moment the
    pieces on both sides of the border could have merged earlier than what was
    undone, they would have.
    """
    apart, open_pairs = np.ones(len(a), bool), np.arange(len(a))
    limit = np.full(len(a), _NEVER, np.int32)
    while len(open_pairs):
        joined = _merged_rank(v, a, b) < limit
        apart[open_pairs[joined]] = False
        rank_a, rank_b = v.rank[a], v.rank[b]
        going = ~joined & (np.maximum(rank_a, rank_b) >= 0)
        a, b, rank_a, rank_b, open_pairs = a[going], b[going], rank_a[going], rank_b[going], open_pairs[going]
        undo_a = rank_a > rank_b
        limit = np.where(undo_a, rank_a, rank_b + 1)
        a, b = np.where(undo_a, v.right[a], a), np.where(undo_a, b, v.left[b])
    return apart


def suffix_array(keys: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """Suffixes in the order of their first `depth` characters.

    `keys` order them by the first `covered`; each step doubles that.
    """
    order = np.argsort(keys)
    while covered < depth:
        rank = np.empty(len(keys) + covered, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], np.diff(keys[order]) != 0]))
        rank[len(keys) :] = 0
        keys = (rank[: len(keys)] << 31) | rank[covered:]
        order, covered = np.argsort(keys), 2 * covered
    return order


def find_edges(v: Vocabulary, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece of every occurrence of every piece in `codes`."""
    used = np.zeros(len(v.alphabet) + 2, bool)
    used[codes] = used[0] = True
    number = np.where(used, np.cumsum(used) - 1, -1)
    bits = int(number.max() + 1).bit_length()
    pack = 63 // bits  # characters that one key holds
    depth = v.codes.shape[1]
    width = -(-depth // pack)
    spelled = number[v.codes]
    present = (spelled >= 0).all(1)
    spelled, ids = spelled[present], v.ids[present]
    inside = np.arange(width * pack) < v.length[ids][:, None]
    wanted = np.zeros(inside.shape, np.int64)
    wanted[:, :depth] = spelled
    low_keys = _packed(wanted.reshape(-1, width, pack), bits)
    high_keys = _packed(np.where(inside, wanted, (1 << bits) - 1).reshape(-1, width, pack), bits)
    padded = np.concatenate([number[codes], np.zeros(width * pack + pack, np.int64)])
    packed = _packed(np.lib.stride_tricks.sliding_window_view(padded, pack), bits)
    suffixes = suffix_array(packed[: len(codes)], pack, depth)

    def search(keys: np.ndarray) -> np.ndarray:
        """The first suffix not before each key."""
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(suffixes))
        while (open_keys := low < high).any():
            middle = (low + high) // 2
            place = suffixes[np.minimum(middle, len(suffixes) - 1)]
            less, equal = packed[place] < keys[:, 0], packed[place] == keys[:, 0]
            for i in range(1, width):
                part = packed[place + pack * i]
                less |= equal & (part < keys[:, i])
                equal &= part == keys[:, i]
            low, high = np.where(open_keys & less, middle + 1, low), np.where(open_keys & ~less, middle, high)
        return low

    # a piece's occurrences lie between itself and itself followed by characters after all others
    begin, end = search(low_keys), search(high_keys)
    counts = end - begin
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return suffixes[np.repeat(begin, counts) + inner], np.repeat(ids, counts)


def encode_words(v: Vocabulary, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of words laid end to end, and where each word's pieces begin.

    `codes` are character codes with a 0 after each word; `starts` are where
    words begin, and the end. Code 1 is a character without a piece.
    """
    begin, piece = find_edges(v, codes)
    strange = np.flatnonzero(codes == 1)
    begin, piece = np.concatenate([begin, strange]), np.concatenate([piece, np.full(len(strange), v.other, np.int32)])
    end = begin + v.length[piece]
    word_start = np.repeat(starts[:-1], np.diff(starts))[begin]
    depth = end - word_start
    order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
    begin, piece, end, first = begin[order], piece[order], end[order], (begin == word_start)[order]
    last = np.full(len(codes) + 1, -1, np.int32)  # the last piece of the path to each place
    for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(depth[order])) + 1):
        good = first[part].copy()
        rest = part[~good]
        rest = rest[last[begin[rest]] >= 0]
        rest = rest[stay_apart(v, last[begin[rest]], piece[rest])]
        for chosen in (part[good], rest):
            last[end[chosen]] = piece[chosen]
    place, words, steps = starts[1:] - 1, np.arange(len(starts) - 1), []
    while len(words):
        found = last[place]
        steps.append((words, found))
        place = place - v.length[found]
        going = place > starts[words]
        place, words = place[going], words[going]
    word = np.concatenate([s[0] for s in steps] or [np.empty(0, np.int64)])
    step = np.repeat(np.arange(len(steps)), [len(s[0]) for s in steps])
    order = np.lexsort((-step, word))
    counts = np.bincount(word, minlength=len(starts) - 1)
    return np.concatenate([s[1] for s in steps] or [np.empty(0, np.int32)])[order], np.concatenate([[0], np.cumsum(counts)])


def _gather(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lists of (values, offsets), laid end to end, and their offsets."""
    sizes = np.diff(offsets)[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    inner = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
    return values[np.repeat(offsets[chosen], sizes) + inner], ends


def _units(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts begin that are encoded alone.

    These are words with the spaces before them, and control characters that no piece holds.
    """
    control = np.array([b < 32 and b not in v.alphabet for b in range(256)])[data]
    space = data == 32
    begins = np.zeros(len(data) + 1, bool)
    begins[:-1] = control
    begins[1:] |= control
    begins[1:-1] |= space[1:] & ~space[:-1]
    begins[offsets] = True
    return np.flatnonzero(begins)


def encode_column(v: Vocabulary, column: pa.Array) -> pa.Array:
    """The pieces of each text as a list of ids; null for null."""
    spaced = pa.array([None if t is None else " " + t if t else "" for t in column.to_pylist()], pa.large_string())
    hashes, samples, rows = [], [], []
    for at, to, data, offsets in slices(spaced, SLICE_BYTES):
        begins = _units(v, data, offsets)
        own = range_hashes(data.astype(np.uint64) + np.uint64(1), begins[:-1], begins[1:])
        new, first = np.unique(own, return_index=True)
        text = data.tobytes()
        samples.append(pd.Series([text[begins[i] : begins[i + 1]] for i in first], index=new, dtype=object))
        hashes.append(own)
        rows.append(np.diff(np.searchsorted(begins, offsets)))
    if not hashes:
        return pa.array([None] * len(column), pa.list_(pa.int32()))
    distinct = pd.concat(samples)
    distinct = distinct[~distinct.index.duplicated()].sort_index()
    pieces, offsets = _encode_distinct(v, distinct.tolist())
    known, flat, sizes = distinct.index.to_numpy(), [], []
    for own, units in zip(hashes, rows):
        found, ends = _gather(pieces, offsets, np.searchsorted(known, own))
        flat.append(found)
        sizes.append(np.diff(ends[np.concatenate([[0], np.cumsum(units)])]))
    row_ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), pa.array(np.concatenate(flat)), mask=column.is_null())


def _encode_distinct(v: Vocabulary, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lookup = np.ones(0x110000, np.uint16)
    lookup[list(v.alphabet)] = list(v.alphabet.values())
    pieces, counts, at = [np.empty(0, np.int32)], [np.empty(0, np.int64)], 0
    while at < len(units):
        to, chars = at, 0
        while to < len(units) and (to == at or chars < INDEX_CHARS):
            chars += len(units[to]) + 1
            to += 1
        text = (b"\0".join(units[at:to]) + b"\0").decode()
        points = np.frombuffer(text.replace(" ", _SPACE).encode("utf-32-le"), np.uint32)
        codes = lookup[points]
        ends = np.flatnonzero(points == 0)
        if len(ends) != to - at:  # null characters of the texts' own stand alone in their unit
            own = np.array([u == b"\0" for u in units[at:to]])
            sizes = np.array([len(u.decode()) for u in units[at:to]])
            ends = np.cumsum(sizes + 1) - 1
            codes[ends[own] - 1] = 1
        codes[ends] = 0
        found, offsets = encode_words(v, codes, np.concatenate([[0], ends + 1]))
        strange = np.flatnonzero(found == v.other)
        if len(strange):  # spell characters without a piece as bytes
            length = np.ones(len(found), np.int64)
            place = np.flatnonzero(codes == 1)
            spelled = [chr(points[p]).encode() for p in place]
            length[strange] = [len(s) for s in spelled]
            ends = np.concatenate([[0], np.cumsum(length)])
            longer = np.repeat(found, length)
            longer[longer == v.other] = v.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
            found, offsets = longer, ends[offsets]
        pieces.append(found)
        counts.append(np.diff(offsets))
        at = to
    return np.concatenate(pieces), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def decode(texts: list[bytes], pieces: np.ndarray) -> str:
    """The text of some pieces, without the space put before it."""
    return b"".join([texts[i] for i in pieces.tolist()]).decode("utf-8", "replace")[1:]


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every text: (doc_id, pieces, n_pieces, decoded).

    `pieces` are the ids that the model's own library gives; `decoded` is the
    text they spell. It equals the text, but for the character U+2581, which
    the model cannot tell from a space. Null texts have null pieces, empty ones
    none; repeated rows are each encoded; other columns are ignored.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vars(load_vocabulary(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = Vocabulary(**vocabulary.value)
        for batch in (b.slice(at, to - at) for b in batches for at, to, _, _ in slices(b.column("text"), BATCH_BYTES)):
            pieces = encode_column(v, batch.column("text"))
            flat, ends = np.asarray(pieces.values), np.asarray(pieces.offsets)
            known = batch.column("text").is_valid().to_pylist()
            decoded = [decode(v.texts, flat[s:e]) if k else None for s, e, k in zip(ends[:-1], ends[1:], known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pieces, pa.array(np.diff(ends).astype(np.int32)), pa.array(decoded, pa.string())],
                ["doc_id", "pieces", "n_pieces", "decoded"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, pieces array<int>, n_pieces int, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document, with a hash of the text they spell."""
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
    return encoded.select("doc_id", "n_pieces", "pieces", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
