"""I-Match fingerprints that still agree after part of a text has changed.

A term counts if its inverse document frequency lies in a band: neither too
common to tell texts apart nor too rare to recur. The lexicon is cut at random
into subsets, and a fingerprint has one hash for each subset that the text has
terms of: the hash of those terms, distinct and sorted. A change spoils only
the hashes of the subsets it touches. Subsets come in levels, each with half as
many terms as the one before. A long text has many terms of the first levels,
so it hashes each of these levels as one subset. All fingerprints are thus
short, most of their hashes cover a few terms, and every term in the band is
part of one.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import saved

#: The band, as shares of all documents that have a term. The lower end bounds
#: the lexicon: it holds at most 1 / BAND[0] times the terms of an average text.
BAND = (0.0001, 0.3)
#: Terms from which on a text's first level is hashed as one subset; twice as
#: many for the second level, and so on.
FINE_TERMS = 32
#: Subsets of each level, as bits of a term's number.
CELL_BITS = 4
#: Terms of a lexicon that is sent to every task, at most; documents are
#: shuffled to a larger one.
SENT_TERMS = 4_000_000

# A subset's name takes the last 11 bits of its hash: its level, then its
# number in the level or, for a whole level, the number after the last.
_NAME_BITS = (1 << 11) - 1
_LEVEL = 1 << (CELL_BITS + 1)
_OUTSIDE = _NAME_BITS  # stands for the subset of a text without any term in the band


def terms(text: Column) -> Column:
    """The distinct terms of a text as 63-bit hashes."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 1)))


def _level(term: Column) -> Column:
    """0 for half of all terms, 1 for a quarter, and so on: the hash's leading zeros."""
    return F.greatest(F.lit(62) - F.floor(F.log2(term.cast("double") + 1)), F.lit(0)).cast("int")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, even if inner functions refer to it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _fingerprint(found: Column, whole: Column) -> Column:
    """The first finely cut level, and one number per subset: its terms' hash and its name.

    `found` are the text's terms in the band. If there are none, `whole`, the
    hash of all its terms, stands for them.
    """
    size = F.greatest(F.size(found), F.lit(1))
    fine = F.greatest(F.ceil(F.log2(size / FINE_TERMS)), F.lit(0)).cast("int")
    cell = lambda t, fine: F.when(_level(t) < fine, 1 << CELL_BITS).otherwise(t.bitwiseAND(F.lit((1 << CELL_BITS) - 1)))
    named = lambda fine: F.transform(F.sort_array(found), lambda t: F.struct((_level(t) * _LEVEL + cell(t, fine)).alias("name"), t.alias("term")))
    hashed = lambda value, name: value.bitwiseAND(F.lit(~_NAME_BITS)) + name
    subset = lambda named, name: F.transform(F.filter(named, lambda t: t["name"] == name), lambda t: t["term"])
    per_subset = lambda named: F.transform(F.array_distinct(named["name"]), lambda n: hashed(F.xxhash64(subset(named, n)), n))
    # most terms are in the few whole levels, so the many small subsets are looked for among the others only
    in_whole = lambda t: t["name"].bitwiseAND(F.lit(1 << CELL_BITS)) > 0
    hashes = lambda named: F.concat(_once(F.filter(named, in_whole), per_subset), _once(F.filter(named, lambda t: ~in_whole(t)), per_subset))
    outside = F.array(hashed(whole, F.lit(_OUTSIDE)))
    return _once(fine, lambda fine: F.struct(fine.alias("level"), F.when(F.size(found) == 0, outside).otherwise(_once(named(fine), hashes)).alias("hashes")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either fingerprint covers, 0 to 1.

    Levels that only one of them cuts finely count as one subset that differs.
    """
    low, high = F.least(a["level"], b["level"]), F.greatest(a["level"], b["level"])
    name = lambda h: h.bitwiseAND(F.lit(_NAME_BITS))
    compared = lambda f: F.filter(f["hashes"], lambda h: (name(h) < low * _LEVEL) | (name(h) >= high * _LEVEL))
    every = F.size(F.array_union(F.transform(compared(a), name), F.transform(compared(b), name))) + (low != high).cast("int")
    return F.when(every == 0, 0.0).otherwise(F.size(F.array_intersect(compared(a), compared(b))) / every)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string; equal texts have equal strings."""
    return F.concat_ws(".", fingerprint["level"], F.array_join(F.transform(F.sort_array(fingerprint["hashes"]), F.hex), "."))


def lexicon(documents: DataFrame) -> DataFrame:
    """Terms in the BAND that at least two documents have, counted over all documents: (term)."""
    counts = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    size = documents.count()
    return counts.where(F.col("n").between(max(2, BAND[0] * size), max(2, BAND[1] * size))).select("term")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add the text and doc_id of the next document by doc_id; the first follows the last.

    Documents are ordered within ranges of doc_id. Each range also gets the
    first document of the next one. `range` and `place` in it name a row.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 20 * ranges), F.min("doc_id")).first()
    begins = sorted({*(cuts[0] or []), cuts[1] or 0})
    begins[0] = cuts[1] or 0
    own = F.greatest(F.size(F.filter(F.array(*map(F.lit, begins)), lambda b: b <= F.col("doc_id"))), F.lit(1))
    places = F.when(
        F.col("doc_id").isin(begins),
        F.array(F.struct(own.alias("range"), F.lit(0).alias("extra")), F.struct(F.when(own == 1, len(begins)).otherwise(own - 1).alias("range"), F.lit(1).alias("extra"))),
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(0).alias("extra"))))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places).alias("place"))
    placed = placed.select("doc_id", "text", "place.range", "place.extra")
    order = Window.partitionBy("range").orderBy("extra", "doc_id", F.xxhash64("text"))
    return placed.select(
        "doc_id", "text", "range", "extra", F.row_number().over(order).alias("place"),
        F.lead("text").over(order).alias("next_text"), F.lead("doc_id").over(order).alias("next_id"),
    ).where("extra = 0").drop("extra")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited form of it.

    The last quarter of the edited text is the beginning of the next document
    by doc_id. Returns (doc_id, next_id, n_chars, edited_sha256, own, edited),
    the last two being fingerprints.
    """
    quarter = F.floor(F.length("text") / 4).cast("int")
    changed = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    texts = with_next_text(documents).withColumn("edited", changed)
    whole = lambda found: F.xxhash64(F.sort_array(found))
    found = texts.select(
        "range", "place", terms(F.col("text")).alias("a"), terms(F.col("edited")).alias("b"),
        F.struct("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")).alias("document"),
    ).withColumn("document", F.col("document").withField("a", whole(F.col("a"))).withField("b", whole(F.col("b"))))
    # One row for the document itself, and one for each of its terms. The former
    # has a number that no term has, and that differs from row to row.
    none = F.lit(None).cast(found.schema["document"].dataType)
    part = lambda document, term, side: F.struct(document.alias("document"), term.alias("term"), F.lit(side).alias("side"))
    on_side = lambda found, side: F.transform(found, lambda t: part(none, t, side))
    parts = F.concat(
        F.array(part(F.col("document"), -1 - F.xxhash64("range", "place").bitwiseAND(F.lit((1 << 62) - 1)), 0)),
        on_side(F.array_except("a", "b"), 1), on_side(F.array_except("b", "a"), 2), on_side(F.array_intersect("a", "b"), 3),
    )
    parted = found.select("range", "place", F.explode(parts).alias("part")).select("range", "place", "part.*")
    known = saved(lexicon(documents)).withColumn("known", F.lit(True))
    if known.count() <= SENT_TERMS:
        known = F.broadcast(known)
    # rows of a range are in one place already, so this grouping moves nothing
    gathered = parted.join(known, "term", "left").where("known or side = 0").groupBy("range", "place").agg(
        F.first("document", ignorenulls=True).alias("d"),
        F.collect_list(F.when(F.col("side").bitwiseAND(F.lit(1)) > 0, F.col("term"))).alias("a"),
        F.collect_list(F.when(F.col("side").bitwiseAND(F.lit(2)) > 0, F.col("term"))).alias("b"),
    )
    return gathered.select(
        "d.doc_id", "d.next_id", "d.n_chars", "d.edited_sha256",
        _fingerprint(F.col("a"), F.col("d.a")).alias("own"), _fingerprint(F.col("b"), F.col("d.b")).alias("edited"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like the edited and the next text's they are.

    Null texts count as empty; all empty texts have one fingerprint. Rows that
    share a doc_id are kept; the next document is then any row of the next id.
    """
    found = saved(edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")))
    following = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("following"))
    return found.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), F.coalesce(likeness(F.col("own"), F.col("following")), F.lit(0.0)).alias("near_next"),
    )
