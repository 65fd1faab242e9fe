"""Byte pairs, linked tokens and hard negatives against plain versions.

All texts and vectors here are invented for the tests, deliberately odd ones among them.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import byte_pairs, hard_negatives, token_links
from tests.llm.test_operators import odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
LEVELS, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
PARTS = ["a", "b", " ", "  ", "\n", "'s", "'", "é", "日本", "\x1c", "\x85", "▁", "<|endoftext|>", "<s>", "\xa0", "9", "٣", "_", "😀", "aaaa", "\t", "\0", "the ", "ing "]


def odd_texts(n: int) -> list[str | None]:
    luck = random.Random(5)
    return [None, "", "x", *["".join(luck.choices(PARTS, k=luck.randrange(1, 40))) for _ in range(n)], "very long " * 20_000 + "x" * 20_000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = odd_texts(300)
    return rows, spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3).cache()


def test_byte_pairs_equal_the_library(texts):
    rows, frame = texts
    plain = tiktoken.Encoding("plain", pat_str=token_links.PATTERN, mergeable_ranks=byte_pairs.read_ranks(BYTES), special_tokens={})
    got = {r["doc_id"]: r for r in byte_pairs.encode_texts(frame, BYTES).collect()}
    for i, text in enumerate(rows):
        assert got[i]["tokens"] == plain.encode_ordinary(text or "") and got[i]["n_tokens"] == len(got[i]["tokens"])
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_stored_prefixes_serve_longer_and_edited_words():
    ranks = byte_pairs.read_ranks(BYTES)
    merges = {rank: parts for token, rank in ranks.items() if (parts := byte_pairs.last_merge(token, ranks))}
    encoder = byte_pairs.Encoder(ranks, merges)
    word = b" internationalisation" * 3
    last = encoder.last_tokens(word)
    assert encoder.last_tokens(word + b"ally", last) == encoder.last_tokens(word + b"ally")
    edited = word[:20] + b"XY" + word[20:]
    assert encoder.last_tokens(edited, last[:20]) == encoder.last_tokens(edited)


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def plain_links(texts: list[str | None]) -> list[tuple]:
    """Compare every token of one side with every one of the other."""
    first, second = Tokenizer.from_file(LEVELS), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    spelled = {i: token for token, i in token_links.byte_level_ranks(LEVELS).items()}
    found, count, highest = [], Counter(), defaultdict(int)
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [spelled[i] for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        in_a, in_b = spans(bytes_a), spans(bytes_b)
        links = [(y, x) for x, (s, e) in zip(a, in_a) for y, (t, f) in zip(b, in_b) if s < f and t < e]
        count.update(links)
        groups, at = [], 0
        for end in sorted({e for _, e in in_a} & {e for _, e in in_b}):
            sides = [",".join(str(i) for i, (s, _) in zip(ids, where) if at <= s < end) for ids, where in ((a, in_a), (b, in_b))]
            groups.append("|".join(sides))
            at = end
        found.append((a, b, groups, links))
    for (token, _), n in count.items():
        highest[token] = max(highest[token], n)
    return [
        (len(a), len(b), len(groups), len(links), ";".join(groups), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links))
        for a, b, groups, links in found
    ]


def test_linked_tokens_equal_a_plain_comparison(spark, monkeypatch):
    rows = odd_texts(300)[:-1]
    rows += rows[3:40]  # repeated texts each count
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(token_links, "RUN_BYTES", 500)  # many runs, dealt to several groups
    monkeypatch.setattr(token_links, "RUNS", 2)
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in token_links.align_texts(frame, LEVELS, PIECES).collect()}
    assert [got[i] for i in range(len(rows))] == plain_links(rows)


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    for operator in (lambda d: byte_pairs.encode_texts(d, BYTES), lambda d: token_links.align_texts(d, LEVELS, PIECES)):
        got = operator(odd).collect()
        assert len(got) == 8 and {r["doc_id"] for r in got} == {None, *range(7)}
        assert operator(odd.limit(0)).collect() == []


def plain_negatives(vectors: dict[int, tuple[int, list[float]]]) -> list[tuple]:
    rounded = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, (label, v) in vectors.items()}
    out = []
    for anchor in (i for i in rounded if i % 10 == 0):
        label, own = rounded[anchor]
        order = sorted((-int(v @ own), i, other == label) for i, (other, v) in rounded.items() if i != anchor)
        for positive, i, _ in [x for x in order if x[2]][:5]:
            hard = [(-n, j) for n, j, same in order if not same and -80 * positive <= -100 * n <= -100 * positive][:5]
            out += [(anchor, i, at + 1, j, -positive, n) for at, (n, j) in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    luck = np.random.default_rng(2)
    vectors = {i: (int(luck.integers(3)), [float(x) for x in luck.normal(0.4, 0.5, 7)]) for i in range(600)}
    vectors |= {i: (i % 2, [0.5] * 7) for i in range(600, 700)}  # all of them tie
    rows = [(i, v, label, 1) for i, (label, v) in vectors.items()]
    rows += rows[:50]  # repeated rows count once
    odd = [(800, None, 1, 1), (810, [1.0, None], 1, 1), (820, [float("nan")] * 7, 1, 1), (830, [float("inf")] * 7, 1, 1), (840, [0.1] * 7, None, 1), (None, [0.1] * 7, 1, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, block int")
    expected = plain_negatives(vectors)
    for block in (10**6, 100):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert expected and sorted(map(tuple, got)) == expected
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).collect() == []
