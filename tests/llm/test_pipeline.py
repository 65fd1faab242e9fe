"""The corpus pipeline's stages on a small table. All texts are invented for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import documents, labels, odd_documents, words


def test_each_stage_decides_and_keeps_clean_documents(spark, scratch):
    toxic = [" ".join(words(i, 60) + ["blockhead"] * 2) for i in range(100)]
    clean = [" ".join(words(i, 60)) for i in range(1000, 1100)]
    line = " ".join(words(1, 40))
    near = words(2, 100)
    texts = [*toxic, *clean, f"intro\n{line}", f"{line}\n{' '.join(words(3, 40))}", " ".join(near), " ".join([*near[:-1], "end"])]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels(spark, [(i, 1, int(i < 100)) for i in range(200)]).write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, scratch))
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert set(kept["toxicity"]) == set(range(100, 204))
    assert kept["line_dedup"][201]["text"] == " ".join(words(3, 40))
    assert set(kept["line_dedup"]) == set(range(100, 204))
    assert set(kept["near_dedup"]) == set(range(100, 203))
    assert set(kept["source_mixture"]) <= set(kept["near_dedup"])
    assert all(r["n_pieces"] == len(r["pieces"]) > 0 for r in kept["piece_encoding"].values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, scratch, name, stage):
    labels(spark).write.parquet(f"{scratch}/labels.parquet")
    odd = odd_documents(spark)
    odd = odd.unionByName(odd.where("doc_id is null or doc_id = 5"))
    got = stage(spark, odd, scratch)
    assert got.columns == odd.columns or name == corpus_pipeline.STAGES[-1][0]
    # texts 3 and 4 are equal, and texts without words are not in a mix
    gone = {"line_dedup": {4}, "near_dedup": {4}, "source_mixture": {0, 1, 2}}.get(name, set())
    assert {r["doc_id"] for r in got.collect()} == {None, *range(7)} - gone
    assert stage(spark, odd.limit(0), scratch).collect() == []


def test_copies_with_a_few_changed_lines_do_not_stay_as_fragments(spark, scratch):
    lines = [" ".join(words(i, 12)) for i in range(10)]
    other = [" ".join(words(90 + i, 12)) for i in range(6)]
    docs = documents(spark, ["\n".join(lines), "\n".join([*lines[:9], "a changed end"]), "\n".join([*lines[:4], *other])])
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.remove_repeated_lines(spark, docs, scratch).collect()}
    assert got == {i: (t, len(t)) for i, t in ((0, "\n".join(lines)), (2, "\n".join(other)))}
