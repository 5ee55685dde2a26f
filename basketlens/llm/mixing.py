"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, but at most ``MOST_COPIES`` times its own size; what
is cut off is shared again among the rest. All documents of a source then have the same number of
expected copies. Their prefix sum, moved by one random offset per source, crosses an integer as often as
the document is taken, so a source's taken words miss the target by no more than about its longest text.

Documents of a source are ordered by size class, then size, which spreads the copies evenly over short
and long texts. The prefix sum is made of counts per size class and hash bucket, so no task holds a whole
source, however large. A null source is a source of its own; a null or empty text has size 0 and may be
taken, adding no words. The same input and seed give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.blocks import saved

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
ROWS_PER_BUCKET = 200_000


def n_words(text: str | Column) -> Column:
    """Runs of characters other than space and ASCII line or tab marks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words per source, from rows (source, source_size), one per source.

    Weights repeat along the sources in code point order, null last. With sources in order of size over
    weight, the level at which the words run out is the largest of the levels found by taking each prefix
    of sources as capped. The table has one row per source, so one task can order it.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = MOST_COPIES * F.col("source_size")
    by_need = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
            .withColumn("level", level)
            .withColumn("target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: str = "size", id_col: str = "doc_id", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """``docs`` with a struct ``mix``: source_size, target and copies, how often the mix takes the document."""
    buckets = max(1, math.ceil(docs.count() / ROWS_PER_BUCKET))
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = docs.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "_class": F.floor(4 * F.log2(F.col(size) + 1)).cast("int"),
        "_bucket": F.pmod(draw, F.lit(buckets)).cast("int"), "_draw": draw})
    keys = ["_source", "_class", "_bucket"]
    groups = saved(keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_words")), "mix-groups")
    totals = groups.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    totals = totals.withColumn("source", F.when(F.col("_source") != "", F.substring("_source", 2, 1 << 30)))
    targets = source_targets(totals.select("source", "source_size"), weights).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    before = Window.partitionBy("_source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")).join(targets, "_source")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(size, "_draw", id_col)) + F.col("_start")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1024)) / 1024
    copies = F.floor(F.col("_rate") * F.col("_place") + offset) - F.floor(F.col("_rate") * (F.col("_place") - 1) + offset)
    return (keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(size, "_draw", id_col)))
            .join(starts, keys).withColumns({"_rate": rate, "_place": F.col("_local") + F.col("_start")})
            .withColumn("mix", F.struct("source_size", "target", F.least(copies, F.lit(MOST_COPIES)).alias("copies")))
            .select(*docs.columns, "mix"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows that the mix takes, each as often as it takes them, without the struct ``mix``."""
    times = F.sequence(F.lit(1), F.col("mix.copies"))
    return (mixed.where("mix.copies > 0").withColumn("mix", F.explode(times)).drop("mix"))
