"""Group documents that share most of their word shingles.

Each document keeps a sketch: the smallest hashes of its shingles under one
hash function. Documents with equal sets are one from then on. An inverted
index over the first values of the sketches brings similar documents into the
same lists. In every list the overlap of sketches rules out most pairs, and
the full sets confirm the rest; what leaves a list is not its pairs but one
link from each document to the first of its group there. Joining the links
gives the groups.

Lists stay short. A value that more than LIST documents share comes from a
passage or a group that is common in the corpus. Documents of which such values
are a small part meet in the lists of their other values. Those that consist of
them are compared block by block, a pair of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved
from reelhouse.llm.words import mix, range_hashes, run_hashes, word_tables
from reelhouse.operators.joins import possible_matches

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE, PERCENT = 5, 75
#: Values in a sketch, and how many of them are indexed. Two documents of
#: similarity 0.75 share none of their first 16 with a chance of 0.25 ** 16.
SKETCH, INDEXED = 32, 16
#: Documents in a list, at most, and in each of two blocks of a common value.
LIST, BLOCK = 128, 1024
#: Common values from which on a sketch also meets others by these, and by how
#: many. Below a third, the other values of linked documents still agree enough.
#: Short texts do so from PERCENT of their values on, if that is less: only then
#: can all they share with a linked text be common.
COMMON, COMMON_INDEXED = 11, 8
#: Share of a sketch that must agree for the full sets to be compared. Of pairs
#: with similarity 0.75, fewer than one in ten million agree less.
AGREE = 0.3


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    Capitals A to Z count as small letters. A text with fewer words than a
    shingle has them all as its only one; null and empty texts have none.
    """
    for at, to, table in word_tables(column):
        words = table.hashes(lower=True)
        shingles = run_hashes(words, SHINGLE)
        for low, high in zip(table.first[:-1], table.first[1:]):
            if high - low >= SHINGLE:
                yield np.unique(shingles[low : high - SHINGLE + 1])
            else:
                yield range_hashes(words, np.array([low]), np.array([high])) if high > low else np.empty(0, np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, a, b, sketches = [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            a.append(mix(found).sum(dtype=np.uint64))
            b.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            sketches.append(found[:SKETCH])
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sketches])])
        flat = np.concatenate([np.empty(0, np.uint64), *sketches]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                pa.array(np.array(b, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
            ],
            ["doc_id", "n_shingles", "a", "b", "sketch"],
        )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for at in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        marks = np.zeros((len(sets), width), np.float32)
        marks[row[part], column[part] - at] = 1
        out += marks @ marks.T
    return out


def _first_reachable(linked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row the lowest number in ``order`` that links lead to, its own included."""
    group = order.astype(np.int32)
    while True:
        least = np.minimum(np.where(linked, group, np.int32(len(group))).min(1), group)
        if (least == group).all():
            return group
        group = least


def _likely(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of a list whose sketch agrees well enough with another's.

    Those that agree, directly or through others, become a list of their own,
    named by its members: documents that meet in many lists are then compared once.
    """
    sketches = [np.asarray(s) for s in rows["sketch"]]
    sizes = np.minimum(rows["n_shingles"].to_numpy(), SKETCH)
    enough = shared_counts(sketches) >= AGREE * np.maximum.outer(sizes, sizes)
    np.fill_diagonal(enough, False)
    group, names = _first_reachable(enough, np.arange(len(rows))), np.zeros(len(rows), np.uint64)
    np.add.at(names, group, mix(rows["doc_id"].to_numpy().view(np.uint64)))
    return pd.DataFrame({"list": names[group].view(np.int64), "doc_id": rows["doc_id"].to_numpy()})[enough.any(1)]


def _confirmed(rows: pd.DataFrame) -> pd.DataFrame:
    """A link from each member of a list to the first of those it is connected with."""
    ids = rows["doc_id"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    both = shared_counts(sets)
    linked = 100 * both >= PERCENT * (np.add.outer(sizes, sizes) - both)
    first = np.sort(ids)[_first_reachable(linked, np.argsort(np.argsort(ids)))]
    return pd.DataFrame({"doc_id": ids, "first": first})[first != ids]


def _lists(distinct: DataFrame) -> DataFrame:
    """Which documents are compared with each other: (list, doc_id)."""
    values = distinct.select("doc_id", F.posexplode("sketch").alias("place", "value"))
    common = saved(values.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > LIST))
    marked = values.join(common, "value", "left")
    # per document its rare values in order, and its common ones
    split = marked.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("n").isNull(), F.struct("place", "value")))).alias("rare"),
        F.sort_array(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("place", "value", "n")))).alias("common"),
    )
    split = saved(split)
    short = (
        split.select("doc_id", F.explode(F.slice("rare", 1, INDEXED)).alias("v")).groupBy("v.value")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members")).where(F.size("members") > 1)
        .select("members").distinct()  # a group of copies shares many values, but is compared once
    )
    short = short.select(F.xxhash64("members").alias("list"), F.explode("members").alias("doc_id"))
    values_needed = F.ceil((F.size("common") + F.size("rare")) * PERCENT / 100)
    long = split.where(F.size("common") >= F.least(F.lit(COMMON), values_needed)).select(
        "doc_id", F.explode(F.slice("common", 1, COMMON_INDEXED)).alias("v")
    )
    blocks = F.ceil(F.col("v.n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: (b != own) | (blocks == 1))  # a pair of blocks covers both
    pairs = long.select("doc_id", "v.value", own.alias("own"), F.explode(others).alias("other"))
    return short.unionByName(
        pairs.select(F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "doc_id")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest document that each linked document can reach: (doc_id, first).

    Alternately all larger and all smaller neighbours of a document are linked
    to its smallest neighbour, until every group is a star.
    """
    links = saved(links.select(F.greatest("doc_id", "first").alias("high"), F.least("doc_id", "first").alias("low")).distinct())
    state = None
    while True:
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        small = links.join(least, "high")
        links = saved(
            small.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
            .union(least.select("high", F.col("least").alias("low"))).distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("doc_id"), F.col("low").alias("first"))
        state = now


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicates: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their sets of shingles have a similarity of
    PERCENT or more. A group is all that links connect; `component_id` is its
    smallest doc_id, and only that document is `kept`. Documents without words
    are linked with nothing. Rows without a doc_id stand alone and are kept;
    rows that repeat a doc_id and its text repeat in the result. Other columns
    are ignored.
    """
    texts = documents.select("doc_id", "text")
    sketches = saved(texts.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, a bigint, b bigint, sketch array<bigint>"))
    same = ["n_shingles", "a", "b"]
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    distinct = saved(full.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.min_by("sketch", "doc_id").alias("sketch")))

    lists = saved(_lists(distinct))
    members = lists.join(distinct.select("doc_id", "n_shingles", "sketch"), "doc_id")
    likely = saved(members.groupBy("list").applyInPandas(_likely, "list bigint, doc_id bigint"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lists"), packed], ["doc_id", "lists", "shingles"])

    wanted = likely.groupBy("doc_id").agg(F.collect_set("list").alias("lists"))
    compared = possible_matches(texts, likely, ["doc_id"], likely.count())  # most texts need no shuffle
    sets = compared.join(wanted, "doc_id").select("doc_id", "lists", "text").mapInArrow(shingles, "doc_id bigint, lists array<bigint>, shingles binary")
    links = sets.select(F.explode("lists").alias("list"), "doc_id", "shingles").groupBy("list").applyInPandas(_confirmed, "doc_id bigint, first bigint")

    groups = connected(links).withColumnRenamed("doc_id", "own")
    owners = distinct.select(*same, F.col("doc_id").alias("own")).join(groups, "own", "left").select(*same, F.coalesce("first", "own").alias("component"))
    found = sketches.select("doc_id", *same).join(owners, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
