"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equally many words. A van der Corput sequence deals the slots of the mix to
the sources: its points fall into the sources' shares of the unit interval
almost evenly at every moment, so any stretch of the mix holds about the
target weights. The r-th slot of a source takes its r-th block, starting over
when all blocks are used.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved
from reelhouse.llm.words import word_table, word_tables

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words.
SHARE = 1.5
#: A source is used so many times at most; the rest of its share goes to others.
REPEATS = 2
#: Words in a block.
BLOCK = 512
#: Rows that are ordered within one task.
RUN = 20_000

_EARLIER = (Window.unboundedPreceding, -1)


def running_total(rows: DataFrame, group: str, order: Column, value: Column, count: int, name: str) -> DataFrame:
    """Add the sum of `value` over the group's earlier rows, by `order`.

    `order` lies evenly in [0, 1). Rows are summed in runs of about RUN, and
    the runs' totals once more, so no task holds a whole group.
    """
    runs = max(1, count // RUN)
    rows = rows.withColumn("_at", order).withColumn("_run", F.floor(F.col("_at") * runs)).withColumn("_value", value)
    totals = rows.groupBy(group, "_run").agg(F.sum("_value").alias("_sum")).select(
        group, "_run",
        F.coalesce(F.sum("_sum").over(Window.partitionBy(group).orderBy("_run").rowsBetween(*_EARLIER)), F.lit(0)).alias("_base"),
    )
    inside = F.sum("_value").over(Window.partitionBy(group, "_run").orderBy("_at", "_row").rowsBetween(*_EARLIER))
    return (
        rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(totals, [group, "_run"])
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_at", "_run", "_value", "_inside", "_base")
    )


def document_sizes(documents: DataFrame, *others: str) -> DataFrame:
    """(doc_id, source, *others, size) of every row, size being its words."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), *others, "text")
    names, schema = texts.columns[:-1], texts.drop("text").schema.add("size", "long")

    def run(batches):
        for batch in batches:
            sizes = [np.diff(t.first) for _, _, t in word_tables(batch.column("text"))]
            size = pa.array(np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), size], [*names, "size"])

    return texts.mapInArrow(run, schema)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix should take of each source: (source, source_size, target, source_no).

    Shares go by weight. A source whose share exceeds REPEATS times its size
    stops there, and the excess is shared among the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # one row per source from here on
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int")).cast("double"))
        .withColumn("most", F.col("source_size") * float(REPEATS))
        .withColumn("wanted", F.sum("source_size").over(everything) * SHARE)
    )
    # a source is full if the mix is not yet complete when its share reaches its limit
    level = F.col("most") / F.col("weight")
    upward = Window.orderBy(level, "source_no")
    full_before = F.sum("most").over(upward.rowsBetween(Window.unboundedPreceding, 0))
    open_after = F.sum("weight").over(everything) - F.sum("weight").over(upward.rowsBetween(Window.unboundedPreceding, 0))
    sources = sources.withColumn("full", full_before + level * open_after <= F.col("wanted"))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / open_weight)
    return sources.select("source", "source_size", target.alias("target"), "source_no")


def mixture(documents: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Schedule the mix: (rows, pieces).

    `rows` has every document row with its size and its source's size and
    target, keyed by `row_id`. `pieces` is the mix: in `slot` order, which
    words (`from_word` up to `to_word`, exclusive) of which row to read;
    `turn` counts the uses of the row's source. Each source gives its target,
    rounded down, so no row is read more than REPEATS times. Null and empty
    texts have no words and no pieces; null sources form a source of their
    own; repeated rows are mixed as separate rows. Reruns give the same mix.
    """
    return _scheduled(saved(document_sizes(documents).withColumn("row_id", F.monotonically_increasing_id())), block)


def _scheduled(sizes: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """The mix of rows with a `row_id` and a size."""
    targets = saved(source_targets(sizes))
    same_source = sizes["source"].eqNullSafe(targets["source"])
    rows = sizes.join(targets, same_source).drop(targets["source"])

    # the shuffled documents of a source, end to end
    count = sizes.count()
    luck = (F.xxhash64("doc_id", F.lit(23)).bitwiseAND(F.lit((1 << 52) - 1))) / F.lit(float(1 << 52))
    laid = running_total(
        rows.where("size > 0").select("row_id", "doc_id", "source_no", "source_size", "size").withColumn("_row", F.col("row_id")),
        "source_no", luck, F.col("size"), count, "start",
    )
    end = F.col("start") + F.col("size")
    blocks = (
        laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
        .withColumn("low", F.greatest("start", F.col("block") * block))
        .withColumn("high", F.least(end, (F.col("block") + 1) * block))
        .select("source_no", "block", "row_id", "start", "low", "high")
    )

    # how many slots each source needs, and its share of the sequence's points
    turns = F.floor(F.col("target") / F.col("source_size"))
    rest = F.floor(F.col("target")) - turns * F.col("source_size")
    per_turn = F.ceil(F.col("source_size") / block)
    needs = targets.where("source_size > 0").withColumn("per_turn", per_turn).withColumn("needed", turns * per_turn + F.ceil(rest / block))
    needs = needs.withColumn("point", F.coalesce(F.sum("needed").over(Window.orderBy("source_no").rowsBetween(*_EARLIER)), F.lit(0)))
    slots = needs.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()[0]
    bits = max(1, math.ceil(math.log2(max(2, slots))))
    chunk = 1 << 14
    last = F.col("point") + F.col("needed") - 1
    points = (
        needs.where("needed > 0")
        .withColumn("part", F.explode(F.sequence(F.floor(F.col("point") / chunk), F.floor(last / chunk))))
        .repartition(F.col("part"))
        .withColumn("p", F.explode(F.sequence(F.greatest("point", F.col("part") * chunk), F.least(last, (F.col("part") + 1) * chunk - 1))))
    )
    # the point p / 2**bits is the sequence's element with p's bits reversed
    slot = F.conv(F.reverse(F.lpad(F.bin("p"), bits, "0")), 2, 10).cast("long")
    dealt = points.select("source_no", "source_size", "target", "per_turn", slot.alias("slot")).withColumn("_row", F.col("slot"))
    ranked = running_total(dealt, "source_no", F.col("slot") / float(1 << bits), F.lit(1), slots, "rank")
    ranked = ranked.withColumn("turn", F.floor(F.col("rank") / F.col("per_turn"))).withColumn("block", F.col("rank") % F.col("per_turn"))

    # the last slot of a source stops at its target
    stop = F.floor(F.col("target")) - F.col("turn") * F.col("source_size")
    pieces = (
        ranked.join(blocks, ["source_no", "block"])
        .withColumn("high", F.least(F.col("high"), stop))
        .where("high > low")
        .select("slot", "turn", "row_id", (F.col("low") - F.col("start")).alias("from_word"), (F.col("high") - F.col("start")).alias("to_word"))
    )
    return rows, pieces


def taken_words(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per row how many of its words the mix takes, repeats counted."""
    rows, pieces = mixture(documents, block)
    taken = pieces.groupBy("row_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return rows.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    return taken_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, in the columns given, whatever their names.

    A document comes once for each turn that reads it, with the words that the
    turn takes; most are whole. Documents without words are not in the mix.
    Rows with the same doc_id, or without one, are mixed as separate rows.
    """
    numbered = saved(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")))
    texts = numbered.select("row_id", *(F.col("document")[n].alias(n) for n in ("doc_id", "source", "text")))
    rows, pieces = _scheduled(saved(document_sizes(texts, "row_id")), BLOCK)
    parts = pieces.groupBy("row_id", "turn").agg(F.min("from_word").alias("low"), F.max("to_word").alias("high")).join(rows.select("row_id", "size"), "row_id")
    joined = numbered.join(parts, "row_id").select("document", "low", "high", "size")
    names = documents.columns

    def run(batches):
        for batch in batches:
            columns = dict(zip(names, batch.column("document").flatten()))
            texts = columns["text"].to_pylist()
            for i, (low, high, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("low", "high", "size")))):
                if high - low < size:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    table = word_table(data, np.array([0, len(data)]))
                    texts[i] = bytes(data[table.starts[low] : table.ends[high - 1]]).decode()
            yield pa.RecordBatch.from_arrays(list((columns | {"text": pa.array(texts, pa.string())}).values()), names)

    return joined.mapInArrow(run, documents.schema)
