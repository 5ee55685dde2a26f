"""Missing-value handling, outlier fences and capping for order lines.

Fitted values (medians, means, fences) are aggregates that come back to the driver as a few
scalars and are applied as literals, so the apply step is a narrow projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.core import flag, seeded_hash
from basketlens.operators.ranking import global_rank
from basketlens.operators.reports import explode_structs
from basketlens.operators.stats import iqr_fences, lit_or_null, quantiles


def missing(c: str):
    """NULL or NaN."""
    x = F.col(c)
    return x.isNull() | F.isnan(x.cast("double"))


def drop_missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Remove rows whose value in ``column`` is NULL or NaN; everything else unchanged."""
    return df.where(~missing(column))


def fill_sentinel(df: DataFrame, column: str = "CouponCode", value: str = "NoCoupon") -> DataFrame:
    """Replace a missing category with a sentinel; present values are never touched."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def fit_mean(df: DataFrame, column: str) -> float | None:
    v = df.agg(F.avg(F.col(column).cast("double"))).first()[0]
    return None if v is None else float(v)


def fit_median(df: DataFrame, column: str, method: str = "exact") -> float | None:
    return quantiles(df, [column], [0.5], method)[column][0]


def fill_value(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """coalesce(column, value) as a double."""
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), lit_or_null(value)))


def impute_mean(df: DataFrame, column: str = "UnitPrice") -> DataFrame:
    return fill_value(df, column, fit_mean(df, column))


def impute_median(df: DataFrame, column: str = "UnitPrice") -> DataFrame:
    return fill_value(df, column, fit_median(df, column, "exact"))


def fit_approx_median(df: DataFrame, column: str, accuracy: int = 10_000) -> float | None:
    """A value present in the column whose rank is within n/accuracy of the middle rank."""
    return quantiles(df, [column], [0.5], "approx", accuracy)[column][0]


def impute_approx_median(df: DataFrame, column: str = "UnitPrice", accuracy: int = 10_000) -> DataFrame:
    return fill_value(df, column, fit_approx_median(df, column, accuracy))


def group_modes(df: DataFrame, group_col: str, columns: Sequence[str],
                names: Sequence[str] | None = None) -> DataFrame:
    """Per group, the most frequent non-NULL value of each column; ties go to the smallest value.

    ``mode`` keeps a small value -> count map per group and merges partial maps, so a hot
    group is combined map-side instead of landing whole in one task.
    """
    names = list(names) if names is not None else list(columns)
    return (df.where(F.col(group_col).isNotNull())
              .groupBy(group_col)
              .agg(*[F.mode(F.col(c), True).alias(n) for c, n in zip(columns, names)]))


def impute_group_mode(df: DataFrame, column: str = "Product", group_col: str = "CustomerID") -> DataFrame:
    """Fill a missing category with its group's mode; stays NULL without one."""
    modes = group_modes(df, group_col, [column], ["_mode"])
    return (df.join(modes, group_col, "left")
              .withColumn(column, F.coalesce(F.col(column), F.col("_mode"))).drop("_mode"))


def mask_at_random(df: DataFrame, column: str = "UnitPrice", fraction: float = 0.15,
                   seed: int = 42, id_col: str = "OrderID") -> DataFrame:
    """Blank exactly floor(fraction * n) known values, those with the smallest seeded hash.

    Adds ``original`` (the value before masking) and ``masked`` (0/1). The choice depends only
    on the ids, never on partitioning or row order.
    """
    known = df.where(F.col(column).isNotNull())
    n = known.count()
    m = int(math.floor(fraction * n))
    h = seeded_hash(f"{seed}:", id_col)
    ranked = global_rank(known.select(id_col).withColumn("_h", h), [("_h", True), (id_col, True)], "_rk")
    chosen = ranked.where(F.col("_rk") <= m).select(id_col, F.lit(1).alias("masked"))
    out = df.join(chosen, id_col, "left").withColumn("masked", F.coalesce("masked", F.lit(0)))
    return out.withColumns({
        "original": F.col(column),
        column: F.when(F.col("masked") == 1, F.lit(None)).otherwise(F.col(column)),
    })


def iqr_bounds_report(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per column: q1, q3, iqr, lower_bound, upper_bound (unrounded)."""
    fences = iqr_fences(df, columns, k)
    rows = [F.struct(F.lit(c).alias("column"),
                     *[lit_or_null(fences[c][key]).alias(name) for key, name in
                       [("q1", "q1"), ("q3", "q3"), ("iqr", "iqr"), ("lower", "lower_bound"),
                        ("upper", "upper_bound")]]) for c in columns]
    return explode_structs(df.sparkSession.range(1), rows)


def _outside(c: str, fence: dict) -> F.Column:
    x = F.col(c).cast("double")
    return (x < lit_or_null(fence["lower"])) | (x > lit_or_null(fence["upper"]))


def outlier_report(df: DataFrame, columns: Sequence[str], k: float = 1.5, places: int = 2,
                   method: str = "exact") -> DataFrame:
    """Quartiles and fences (rounded) plus the count and share of values strictly outside.

    The share is of all rows, missing included; counting uses the unrounded fences.
    """
    from basketlens.functions.core import round_half_even
    fences = iqr_fences(df, columns, k, method)
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(_outside(c, fences[c])).alias(f"_o{i}") for i, c in enumerate(columns)])
    rows = []
    for i, c in enumerate(columns):
        f = fences[c]
        rows.append(F.struct(
            F.lit(c).alias("column"),
            *[round_half_even(lit_or_null(f[key]), places).alias(name) for key, name in
              [("q1", "q1"), ("q3", "q3"), ("iqr", "iqr"), ("lower", "lower_bound"), ("upper", "upper_bound")]],
            F.col(f"_o{i}").cast("bigint").alias("n_outliers"),
            round_half_even(F.coalesce(F.try_divide(F.col(f"_o{i}") * 100.0, F.col("_n")), F.lit(0.0)),
                            places).alias("pct_outliers")))
    return explode_structs(counts, rows)


def approx_outlier_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                          accuracy: int = 10_000) -> DataFrame:
    """Quartiles from ``percentile_approx`` (rank error <= n/accuracy) and exact outlier counts."""
    fences = iqr_fences(df, columns, k, "approx", accuracy)
    counts = df.agg(*[F.count_if(_outside(c, fences[c])).alias(f"_o{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column"),
                     lit_or_null(fences[c]["q1"]).alias("q1"), lit_or_null(fences[c]["q3"]).alias("q3"),
                     lit_or_null(fences[c]["lower"]).alias("lower_bound"),
                     lit_or_null(fences[c]["upper"]).alias("upper_bound"),
                     F.col(f"_o{i}").cast("bigint").alias("n_outliers")) for i, c in enumerate(columns)]
    return explode_structs(counts, rows)


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, median, whiskers (extreme values inside the fences) and outlier counts."""
    qs = quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        lo = None if q1 is None else q1 - k * (q3 - q1)
        hi = None if q3 is None else q3 + k * (q3 - q1)
        x = F.col(c).cast("double")
        aggs += [F.min(F.when(x >= lit_or_null(lo), x)).alias(f"_lw{i}"),
                 F.max(F.when(x <= lit_or_null(hi), x)).alias(f"_uw{i}"),
                 F.count_if((x < lit_or_null(lo)) | (x > lit_or_null(hi))).alias(f"_o{i}")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), lit_or_null(qs[c][0]).alias("q1"),
                     lit_or_null(qs[c][1]).alias("median"), lit_or_null(qs[c][2]).alias("q3"),
                     F.col(f"_lw{i}").alias("lower_whisker"), F.col(f"_uw{i}").alias("upper_whisker"),
                     F.col(f"_o{i}").cast("bigint").alias("n_outliers")) for i, c in enumerate(columns)]
    return explode_structs(stats, rows)


def fit_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, method: str = "exact") -> dict:
    return iqr_fences(df, columns, k, method)


def winsorize(df: DataFrame, fences: dict, add_flags: bool = True) -> DataFrame:
    """Clip each column into its fences as a double, keep every row, flag values that were outside.

    Written with ``when`` so that a missing value stays missing and gets flag 0.
    """
    exprs = {}
    for c, f in fences.items():
        x = F.col(c).cast("double")
        lo, hi = lit_or_null(f["lower"]), lit_or_null(f["upper"])
        if add_flags:
            exprs[f"{c}_was_outlier"] = flag((x < lo) | (x > hi))
        exprs[c] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    # Flags are computed from the pre-clip value: withColumns evaluates against the input row.
    return df.withColumns(exprs)
