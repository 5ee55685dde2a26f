"""Running sums and global ranks without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Here Spark sorts the rows into ranges of bounded
size (range partitioning by group and order), each range is summed, the range totals are turned into offsets, and the
running sum is finished inside each range. Nothing in the plan grows with the number of ranges. The ranges come from a
sample that a repeated task could draw differently, so the divided rows are checkpointed once before they are summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import shared_dir

# One task can order this many rows; the number of ranges follows from it.
ROWS_PER_RANGE = 500_000


def range_cuts(df: DataFrame, column: str, n_ranges: int) -> list[float]:
    """Distinct approximate quantile cut points splitting ``column`` into ~n_ranges ranges."""
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(F.col(column).cast("double"),
                                     F.array(*[F.lit(p) for p in probs]), 10_000).alias("q")).first()
    if row["q"] is None:
        return []
    return sorted({float(x) for x in row["q"] if x is not None})


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[tuple[str, bool]],
                 value_cols: Sequence[str], prefix: str = "cum_", inclusive: bool = True,
                 n_ranges: int | None = None) -> DataFrame:
    """Add ``prefix + v`` = running sum of each value column within each group.

    ``order_cols`` is a list of (column, ascending). The order must be total within a group for a unique result; missing
    values come first in ascending and last in descending order. The number of ranges grows with the rows unless
    ``n_ranges`` sets it. ``inclusive=False`` gives the sum of strictly earlier rows.
    """
    n = n_ranges or math.ceil(df.count() / ROWS_PER_RANGE)
    ordering = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order_cols]
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    def summed(rows: DataFrame, *parts: str) -> list:
        w = Window.partitionBy(*group_cols, *parts).orderBy(*ordering).rowsBetween(*frame)
        return [F.coalesce(F.sum(v).over(w), F.lit(0)) for v in value_cols]

    if n <= 1:
        return df.select("*", *[total.alias(f"{prefix}{v}") for v, total in zip(value_cols, summed(df))])
    shared_dir(df.sparkSession)
    divided = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *ordering).withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    # A range holds whole groups or a part of one, so there are about as many totals as groups and ranges together.
    totals = divided.groupBy(*group_cols, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_range").alias("_g_range"), *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    local = divided.select("*", *[total.alias(f"_l_{v}") for v, total in zip(value_cols, summed(divided, "_range"))])
    same = F.col("_range") == F.col("_g_range")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return local.join(offsets, same).select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{prefix}{v}") for v in value_cols])


def global_rank(df: DataFrame, order_cols: Sequence[tuple[str, bool]], name: str = "rank",
                group_cols: Sequence[str] = (), n_ranges: int | None = None) -> DataFrame:
    """Row number (from 1) by a total order, computed range by range (no single-task window)."""
    one = "_one"
    ranked = running_sums(df.withColumn(one, F.lit(1)), group_cols, order_cols, [one],
                          prefix="_cum", n_ranges=n_ranges)
    return ranked.withColumn(name, F.col(f"_cum{one}").cast("bigint")).drop(one, f"_cum{one}")
