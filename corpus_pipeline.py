"""Turn a table of documents into token sequences for training.

Each stage takes the documents that the one before kept and returns those it
keeps, in the same columns; the last returns the documents' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.line_dedup import dedup_lines
from reelhouse.llm.mixture import mix_documents
from reelhouse.llm.near_dedup import near_duplicates
from reelhouse.llm.pieces import default_model, encode_texts
from reelhouse.llm.storage import saved
from reelhouse.llm.toxicity import drop_toxic

#: Share of a text that must be left after repeated lines are cut.
LEAST_LEFT = 0.25


def _counted(documents: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text, if the documents have it."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the labelled ones, finds toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; drop documents of which little is left.

    The latter are copies with a few changes. What is left of them are fragments
    that no longer resemble their originals, so no later stage would find them.
    """
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", F.length("text").alias("length"))
    left = dedup_lines(whole).where((F.col("lines_removed") == 0) | (F.length(F.trim("text")) >= LEAST_LEFT * F.col("length")))
    return _counted(left.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mix; sources below their share repeat."""
    return _counted(mix_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every text, for the model in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, default_model()).select("doc_id", "pieces", "n_pieces")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixture", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
