"""Document fingerprints: a Merkle tree over clauses, paragraphs and sections.

Paragraphs are lines; a section is ``SECTION`` paragraphs. Leaves are clauses, and long clauses are cut further after words
(in scripts without spaces: letters) that their own hash picks, so that the same passage is cut alike wherever it stands. A
paragraph's hash covers those of its leaves, a section's those of its paragraphs, the root those of all sections. Equal roots
mean equal texts; where roots differ, the differing branches name the changed paragraphs. The likeness of two fingerprints
is the share of leaves that they have in common (twice the common ones over both counts).

All of it is built-in SQL functions. A null text is an empty one; two empty texts are alike (1.0).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION = 8
RANGE_BYTES = 16 << 20
MOST_RANGES = 100_000
LONG_CLAUSE = 48
CLAUSE_END = r"(?<=[.!?,;:|] )|(?<=[。！？、，；：])"
WORD_END = r"(?<=[\s\p{Lo}])"  # letters without case: mostly of scripts that put no spaces between words
PIECE_END = r"\n|(?<=\G[^\n]{128})"


def cut_clause(clause: Column) -> Column:
    """A long clause in pieces of about four words, none longer than 128 characters."""
    words = F.transform(F.split(clause, WORD_END, -1), lambda w: F.when(F.xxhash64(w) % 4 == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.filter(F.split(F.array_join(words, ""), PIECE_END, -1), lambda piece: piece != "")


def leaf_hashes(text: Column) -> Column:
    """For each paragraph the hashes of its leaves, eight hexadecimal digits each."""
    pieces = lambda clause: F.when(F.char_length(clause) <= LONG_CLAUSE, F.array(clause)).otherwise(cut_clause(clause))
    leaf = lambda piece: F.right(F.hex(F.xxhash64(piece)), F.lit(8))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                       lambda line: F.transform(F.flatten(F.transform(F.split(line, CLAUSE_END, -1), pieces)), leaf))


def digest(leaves: Column) -> Column:
    """The tree above the leaves of each paragraph, and its ``distinct`` leaves."""
    paragraphs = F.transform(leaves, lambda p: F.substring(F.md5(F.array_join(p, ".")), 1, 16))
    starts = F.sequence(F.lit(0), F.floor((F.size(paragraphs) - 1) / SECTION).cast("int"))
    sections = F.transform(starts, lambda i: F.substring(F.md5(F.array_join(F.slice(paragraphs, i * SECTION + 1, SECTION), ",")), 1, 16))
    return F.struct(F.sha2(F.array_join(sections, ","), 256).alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"),
                    leaves.alias("leaves"), F.array_distinct(F.flatten(leaves)).alias("distinct"))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: the tree of the text's root, sections, paragraphs and leaves."""
    leaves = f"_{name}_leaves"
    return docs.withColumn(leaves, leaf_hashes(F.col(text))).withColumn(name, digest(F.col(leaves))).drop(leaves)


def as_string(fingerprint: str) -> Column:
    """The whole tree as text: ``root/section,.../paragraph,.../leaf.leaf,...``, with the leaves of a paragraph between commas."""
    f = F.col(fingerprint)
    return F.concat_ws("/", f["root"], F.array_join(f["sections"], ","), F.array_join(f["paragraphs"], ","),
                       F.array_join(F.transform(f["leaves"], lambda p: F.array_join(p, ".")), ","))


def likeness(a: str, b: str) -> Column:
    """Common leaves of two fingerprints, from 0 to 1; equal roots give exactly 1."""
    x, y = F.col(a), F.col(b)
    common = F.size(F.array_intersect(x["distinct"], y["distinct"]))
    return F.when(x["root"] == y["root"], 1.0).otherwise(2.0 * common / (F.size(x["distinct"]) + F.size(y["distinct"])))


def changed_paragraphs(a: str, b: str) -> Column:
    """Places (from 0) of the paragraphs of ``a`` that differ from those of ``b`` at the same place.

    Only sections whose hashes differ are looked into.
    """
    x, y = F.col(a), F.col(b)
    section = lambda i: F.floor(i / SECTION).cast("int") + 1
    places = F.sequence(F.lit(0), F.size(x["paragraphs"]) - 1)
    return F.filter(places, lambda i: ~F.coalesce(F.try_element_at(x["sections"], section(i)) == F.try_element_at(y["sections"], section(i)), F.lit(False))
                    & ~F.coalesce(F.try_element_at(x["paragraphs"], i + 1) == F.try_element_at(y["paragraphs"], i + 1), F.lit(False)))


def with_next(docs: DataFrame, id_col: str, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: the text of the row that follows by ``id_col``; the first follows the last.

    Ids are cut into ranges at their quantiles, each some megabytes of text. A range is one window group and
    gets a copy of the next range's first row as its guest, so every text moves once. Null ids come last.
    """
    row = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()
    ranges = max(1, min(MOST_RANGES, math.ceil((row["n"] or 0) / RANGE_BYTES)))
    cuts: list[float] = []
    if ranges > 1:
        parts = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
        found = docs.agg(F.percentile_approx(F.col(id_col).cast("double"), parts, 100 * ranges).alias("q")).first()["q"]
        cuts = sorted(set(found or []))
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    cut = Bucketizer(splits=splits, inputCol="_id", outputCol="_range", handleInvalid="keep")
    ranged = cut.transform(docs.withColumn("_id", F.col(id_col).cast("double"))).drop("_id")
    # One row per range: the range before it gets its first row, and the last range that of the first.
    firsts = ranged.groupBy("_range").agg(F.min(id_col).alias("_first"))
    everything = Window.orderBy("_range")
    host = F.coalesce(F.lag("_range").over(everything), F.max("_range").over(Window.partitionBy()))
    hosts = firsts.select("_range", "_first", host.alias("_host"))
    # Broadcast: at most MOST_RANGES rows of three numbers.
    guests = (ranged.join(F.broadcast(hosts), "_range").where(F.col(id_col).eqNullSafe(F.col("_first")))
              .withColumn("_range", F.col("_host")).drop("_first", "_host").withColumn("_guest", F.lit(1)))
    both = ranged.withColumn("_guest", F.lit(0)).unionByName(guests)
    order = Window.partitionBy("_range").orderBy("_guest", F.col(id_col).asc_nulls_last(), F.col(text).asc_nulls_first())
    return both.withColumn(name, F.lead(F.coalesce(text, F.lit(""))).over(order)).where("_guest = 0").drop("_guest", "_range")
