"""Standardisation with a reusable fitted scaler.

(x - mean) / population std, the mean and both deviations come from one aggregate; a
constant column maps every known value to 0. The fitted state is a few numbers per column,
applied as literals, so it also applies unchanged to streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.core import round_half_even
from basketlens.operators.stats import lit_or_null


@dataclass
class Scaler:
    columns: list[str]
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    sample_stds: dict[str, float | None] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c in self.columns:
            x = F.col(c).cast("double")
            mean, std = self.means.get(c), self.stds.get(c)
            if std is None or std == 0.0:
                exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[c] = (x - lit_or_null(mean)) / F.lit(float(std))
        return df.withColumns(exprs)

    def log(self, spark: SparkSession, places: int = 4) -> DataFrame:
        """column, pre_scale_mean, pre_scale_std (sample std), rounded."""
        rows = [(c, self.means.get(c), self.sample_stds.get(c)) for c in self.columns]
        df = spark.createDataFrame(rows, "column string, pre_scale_mean double, pre_scale_std double")
        return df.select("column", round_half_even("pre_scale_mean", places).alias("pre_scale_mean"),
                         round_half_even("pre_scale_std", places).alias("pre_scale_std"))

    def to_dict(self) -> dict:
        return {"columns": self.columns, "means": self.means, "stds": self.stds, "sample_stds": self.sample_stds}

    @classmethod
    def from_dict(cls, d: dict) -> "Scaler":
        return cls(list(d["columns"]), dict(d["means"]), dict(d["stds"]), dict(d.get("sample_stds", {})))


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Means, population and sample deviations of the known values, one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"p{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    sc = Scaler(list(columns))
    for i, c in enumerate(columns):
        sc.means[c] = row[f"m{i}"]
        sc.stds[c] = row[f"p{i}"]
        sc.sample_stds[c] = row[f"s{i}"]
    return sc


def standardize(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Scaler]:
    sc = fit_scaler(df, columns)
    return sc.transform(df), sc
