"""The corpus operators against plain Python, exact round trips and odd rows.

All texts, labels and credentials here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from reelhouse.llm import exact_search, fingerprints, line_dedup, mixture, near_dedup, passage_dedup, pieces, quality, secrets, toxicity
from reelhouse.llm.words import slices

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed: int, n: int, pool: int = 5000) -> list[str]:
    luck = random.Random(seed)
    return [f"w{luck.randrange(pool)}" for _ in range(n)]


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int, toxic int")


def odd_documents(spark):
    """Nulls in every column, empty texts, repeated rows and columns with the operators' own names."""
    long = " ".join(words(1, 3000))
    rows = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t ", "en", "a", 4), (None, "no id at all", None, "b", 12),
            (3, long, "en", "b", len(long)), (4, long, "en", "b", len(long)), (5, "short", "en", None, 5), (6, "é 日本 \0 😀", "xx", "c", 8)]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.select("*", *[F.lit(1).alias(c) for c in ("size", "score", "block", "window", "term", "list", "runs", "first", "label", "target", "pieces")])


def operators(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    none = labels(spark)
    return {
        "toxicity": lambda d: toxicity.toxicity_scores(d, none),
        "quality": lambda d: quality.quality_scores(d, none),
        "mixture": mixture.taken_words,
        "lines": line_dedup.dedup_lines,
        "passages": passage_dedup.dedup_passages,
        "groups": near_dedup.near_duplicates,
        "fingerprints": fingerprints.edited_fingerprints,
        "secrets": secrets.find_secrets,
        "pieces": lambda d: pieces.encode_texts(d, model),
    }


@pytest.mark.parametrize("name", ["toxicity", "quality", "mixture", "lines", "passages", "groups", "fingerprints", "secrets", "pieces"])
def test_odd_rows_and_empty_tables(spark, name):
    operator, odd = operators(spark)[name], odd_documents(spark)
    got = operator(odd).collect()
    assert len(got) == 8 and {r["doc_id"] for r in got} == {None, *range(7)}
    assert operator(odd.limit(0)).collect() == []


def test_toxicity_on_held_out_texts(spark):
    texts = [" ".join(words(i, 60) + (["blockhead"] * 2 if i % 2 else [])) for i in range(400)]
    got = toxicity.toxicity_scores(documents(spark, texts), labels(spark, [(i, 1, i % 2) for i in range(400)])).collect()
    held_out = [r for r in got if r["held_out"]]
    assert held_out and all(r["predicted"] == r["doc_id"] % 2 for r in held_out)


def test_quality_on_held_out_texts(spark):
    texts = [" ".join(w + ("%%%" if i % 2 else "") for w in words(i, 60)) for i in range(400)]
    got = quality.quality_scores(documents(spark, texts), labels(spark, [(i, 1 - i % 2, 0) for i in range(400)])).collect()
    held_out = [r for r in got if r["held_out"]]
    assert held_out and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in held_out)


def test_mixture_meets_its_targets(spark):
    sources = ["a", "b", "c", None]
    texts = [" ".join(words(i, 50 + i % 97)) for i in range(400)]
    docs = documents(spark, texts, [sources[min(3, i % 7)] for i in range(400)])
    rows, parts = mixture.mixture(docs, block=64)
    got = mixture.taken_words(docs, block=64).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (got["taken"] <= 2 * got["size"]).all()
    for _, group in got.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) < 1
    assert abs(got["taken"].sum() - 1.5 * got["size"].sum()) < 5
    # any stretch of the schedule holds each source's share, give or take a few slots
    order = parts.join(rows.select("row_id", "source_no"), "row_id").select("slot", "source_no").distinct().orderBy("slot").toPandas()
    half = order.iloc[: len(order) // 2]["source_no"].value_counts()
    assert (abs(half - order["source_no"].value_counts() / 2) <= 6).all()


def test_mixed_documents_are_the_rows_of_the_mix(spark):
    # one source, so each row is taken once and half of all words a second time
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (7, "x y"), (None, "without an id"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select("*", F.lit("s").alias("source"))
    clashing = ("_doc", "_from", "_to", "_size", "row_id", "low", "high", "size", "turn", "document")
    docs = docs.select("*", *[F.lit(1).alias(c) for c in clashing])
    got = mixture.mix_documents(docs)
    assert got.columns == docs.columns
    texts = [(r["doc_id"], r["text"]) for r in got.collect()]
    assert sum(len(t.split()) for _, t in texts) == 17 * 3 // 2
    assert all(texts.count(row) >= rows.count(row) for row in rows if row[1])
    assert mixture.mix_documents(docs.limit(0)).collect() == []


def test_line_removal_keeps_columns_of_any_name(spark):
    line = " ".join(words(1, 9))
    docs = documents(spark, [line, f"{line}\nnew words here"]).select("*", *[F.lit(7).alias(c) for c in ("_doc", "_runs", "runs", "document", "lines_removed")])
    got = line_dedup.dedup_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["lines_removed"], r["_runs"], r["document"]) for r in got] == [(line, 0, 7, 7), ("new words here", 1, 7, 7)]


def test_lines_that_return_are_removed_once_seen(spark):
    a, b, c, d = (" ".join(words(i, 30)) for i in range(4))
    got = line_dedup.dedup_lines(documents(spark, [f"{a}\n{b}", f"{c}\n{a}\n{b}\n{d}", f"{b}", "short line\nshort line"])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [f"{a}\n{b}", f"{c}\n{d}", "", "short line\nshort line"]


def test_short_lines_and_runs_among_differing_neighbours(spark):
    footer, menu = "All rights reserved.", "Home\nAbout us"
    runs = ["\n".join(" ".join(words(n * 10 + k, 6)) for k in range(4)) for n in range(12)]  # 24 words each
    first = [f"{' '.join(words(900 + i, 9))}\n{run}\n{footer}\nfirst {i}\n{menu}" for i, run in enumerate(runs)]
    later = [f"{' '.join(words(950 + i, 9))}\n{run}\nlater {i}" for i, run in enumerate(runs)]
    got = [r["text"] for r in line_dedup.dedup_lines(documents(spark, first + later)).orderBy("doc_id").collect()]
    assert got[0] == first[0]
    assert got[1:12] == [t.replace(f"\n{footer}", "").replace(f"\n{menu}", "") for t in first[1:]]
    assert got[12:] == [t.replace(f"\n{run}", "") for t, run in zip(later, runs)]


def test_passages_of_lines_go_whole_though_a_line_was_seen_alone(spark):
    parts = [[" ".join(words(n * 10 + k, size)) for k, size in enumerate((18, 20, 18))] for n in range(60)]
    alone = [f"start {n}\n{middle}" for n, (_, middle, _) in enumerate(parts)]
    whole = ["\n".join([f"{side} {n}", *lines, f"end of {side} {n}"]) for side in ("one", "two") for n, lines in enumerate(parts)]
    got = [r["text"] for r in line_dedup.dedup_lines(documents(spark, alone + whole)).orderBy("doc_id").collect()]
    assert got[120:] == [f"two {n}\nend of two {n}" for n in range(60)]


def test_lines_like_brute_force(spark):
    luck, least = random.Random(4), 5
    texts = ["\n".join(" ".join([luck.choice("abc")] * luck.randrange(1, 4)) for _ in range(luck.randrange(12))) for _ in range(40)]
    split, seen, expected = [t.split("\n") for t in texts], {}, []
    for i, lines in enumerate(split):
        gone = set()
        for low in range(len(lines)):
            for high in range(low + 1, len(lines) + 1):
                run = tuple(lines[low:high])
                if len(" ".join(run).split()) >= least:
                    doc, end = seen.setdefault(run, (i, high))
                    gone.update(range(max(low, end) if doc == i else low, high))
        expected.append("\n".join(t for k, t in enumerate(lines) if k not in gone))
    got = line_dedup.dedup_lines(documents(spark, texts), least).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == expected


def test_passages_like_brute_force(spark):
    shared, texts = words(0, 80), []
    for i in range(40):
        own, cut = words(100 + i, 120), i % 50
        texts.append(" ".join(own[:60] + shared[cut : cut + 30 + i] + own[60:]))
    texts += [" ".join(["again"] * 100), texts[3], "", None]
    seen: dict[tuple, int] = {}
    split = [WORD.findall(t or "") for t in texts]
    for ws in split:
        for k in range(len(ws) - 34):
            seen[tuple(ws[k : k + 35])] = seen.get(tuple(ws[k : k + 35]), 0) + 1
    got = {r["doc_id"]: r for r in passage_dedup.dedup_passages(documents(spark, texts)).collect()}
    for i, ws in enumerate(split):
        gone = {j for k in range(len(ws) - 34) if seen[tuple(ws[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(ws), len(gone))
        assert got[i]["kept"] == " ".join(w for j, w in enumerate(ws) if j not in gone)


def test_groups_like_brute_force(spark, monkeypatch):
    # so low that the common values' blocks are used too
    monkeypatch.setattr(near_dedup, "LIST", 12)
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    base, texts = words(0, 150), []
    for i in range(60):
        luck, own = random.Random(i), list(base)
        for _ in range(luck.randrange(9)):
            own[luck.randrange(150)] = f"x{i}"
        texts.append(" ".join(own))
    texts += [texts[0].upper(), "one two", "One  two", "", None] + [" ".join(words(i, 40)) for i in range(10, 20)]
    sets = []
    for t in texts:
        ws = [w.lower() for w in WORD.findall(t or "")]
        sets.append({tuple(ws[k : k + 5]) for k in range(len(ws) - 4)} or ({tuple(ws)} if ws else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_short_texts_of_one_template_are_one_group(spark):
    # five templates of 11 to 15 words, each with more texts than a list holds; only the last word differs
    count = near_dedup.LIST + 12
    texts = [" ".join([*words(n, n - 1), f"own{i}"]) for n in range(11, 16) for i in range(count)]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % count for i in range(len(texts))}


def test_linked_texts_whose_sketches_agree_little(spark):
    # the second is three quarters of the first; only 13 of 32 sketch values agree
    text = [f"w17098.{k}" for k in range(404)]
    got = near_dedup.near_duplicates(documents(spark, [" ".join(text), " ".join(text[:304])])).collect()
    assert {r["component_id"] for r in got} == {0}


def test_texts_that_meet_in_many_lists_are_compared_once():
    # invented sketches: 1 and 2 agree and meet twice, each time beside another text
    alike, other = list(range(32)), list(range(100, 132))
    names = []
    for number, stranger in ((5, 3), (6, 4)):
        rows = pd.DataFrame({"list": number, "doc_id": [1, 2, stranger], "n_shingles": 90, "sketch": [alike, alike, other]})
        found = near_dedup._likely(rows)
        assert found["doc_id"].tolist() == [1, 2]
        names += found["list"].tolist()
    assert len(set(names)) == 1


def test_fingerprints_tell_edited_from_other_texts(spark):
    texts = [" ".join(words(i % 50, 200, 900)) for i in range(100)]
    found = fingerprints.edited_fingerprints(documents(spark, texts))
    rows = found.select("doc_id", "next_id", fingerprints.as_text(F.col("own")).alias("name"), fingerprints.likeness(F.col("own"), F.col("edited")).alias("near")).orderBy("doc_id").collect()
    assert [r["next_id"] for r in rows] == [*range(1, 100), 0]
    assert all(rows[i]["name"] == rows[i + 50]["name"] for i in range(50)) and len({r["name"] for r in rows}) == 50
    assert np.mean([r["near"] for r in rows]) > 0.4


def test_fingerprinted_texts_like_brute_force(spark, scratch):
    texts = ["", None, "é日本 x", "abc", " ".join(words(1, 50_000, 900)), *[" ".join(words(i % 30, 40 + i, 300)) for i in range(60)], "abc"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}
    plain = [t or "" for t in texts]
    for i, (text, following) in enumerate(zip(plain, [*plain[1:], plain[0]])):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        assert (edited != text) or (got[i]["fingerprint"] == got[i]["edited_fingerprint"] and got[i]["near_edited"] == 1)
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[3]["fingerprint"] == got[len(texts) - 1]["fingerprint"]


def test_every_term_in_the_band_counts(spark):
    # each text lacks another one of 600 terms, and others make all of these neither rare nor common
    pool = [f"t{k}" for k in range(600)]
    texts = [" ".join(pool[:k] + pool[k + 1 :]) for k in range(0, 600, 20)] + [f"other{k}" for k in range(600)]
    found = fingerprints.edited_fingerprints(documents(spark, texts)).where("doc_id < 30")
    assert found.select(fingerprints.as_text(F.col("own"))).distinct().count() == 30


def test_search_like_brute_force(spark):
    luck = np.random.default_rng(1)
    vectors = np.round(luck.normal(size=(300, 24)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 24)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in exact_search.largest_products(frame, F.col("vec_id") % 20 == 0, k=5).collect()}
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 75
    assert exact_search.largest_products(frame.limit(0), F.lit(True)).collect() == []


def test_pieces_equal_the_library_and_decode(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, luck = sentencepiece.SentencePieceProcessor(model_file=model), random.Random(3)
    texts = ["", None, " ", "a  b ", "def f(x):\r\n\treturn x ** 2\n", "日本語 😀 é\0\0x", "a" * 300]
    texts += ["".join(luck.choice("etaoin shrdlu.,AB12é\n") for _ in range(luck.randrange(80))) for _ in range(500)]
    got = pieces.encode_column(pieces.load_vocabulary(model), pa.array(texts)).to_pylist()
    assert got == [None if t is None else library.encode(t) for t in texts]
    assert {r["doc_id"]: r["decoded"] for r in pieces.encode_texts(documents(spark, texts), model).collect()} == dict(enumerate(texts))


def test_pieces_of_many_texts_take_little_memory():
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chosen = random.Random(5)
    known = ["".join(chosen.choices("etaoinshrdlu", k=chosen.randint(2, 9))) for _ in range(60_000)]  # made-up words
    texts = pa.array([" ".join(chosen.choices(known, k=2000)) for _ in range(1000)])
    at, to, _, _ = next(slices(texts, pieces.BATCH_BYTES))
    tracemalloc.start()
    try:
        pieces.encode_column(vocabulary, texts.slice(at, to - at))
        assert tracemalloc.get_traced_memory()[1] < 128 << 20
    finally:
        tracemalloc.stop()


def test_secrets_by_pattern_and_by_tagger(spark):
    luck = random.Random(5)
    key = lambda: "".join(luck.choice("ABCDEFGHJKabcdefghjk23456789") for _ in range(32))
    texts = [" ".join(words(i, 20) + ["token", "=", key()] + words(i + 900, 20)) for i in range(300)]
    texts += [" ".join(words(i, 20) + ["token", "is", "=", key()] + words(i + 900, 20)) for i in range(300, 320)]
    texts += ["é Password: 'abc12' secret=abcdef AKIA" + "Z" * 16, " ".join(words(7, 40))]
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert all([s[0] for s in got[i]] == ["assign"] for i in range(300))
    assert sum(bool(got[i]) for i in range(300, 320)) >= 15  # no pattern matches these
    assert got[320][:2] == [("assign", 20, 33), ("access", 34, 54)] and got[321] == []
