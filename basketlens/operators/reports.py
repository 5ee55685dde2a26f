"""Small helpers for building fixed-schema report DataFrames from one-row aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import new_run_dir


def explode_structs(one_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Turn one aggregate row into len(rows) report rows; each Column is a struct of output fields."""
    return one_row.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def write_report(report: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write a small report to ``folder/name`` as CSV, with its header even when empty, and return its rows.

    The folder defaults to a new one below the session's shared folder. The report is computed once.
    """
    spark = report.sparkSession
    rows = spark.createDataFrame(report.collect(), report.schema).coalesce(1)
    rows.write.option("header", True).csv(f"{folder or new_run_dir(spark, 'reports')}/{name}")
    return rows


def unpivot_values(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str],
                   name: str = "column", value: str = "value") -> DataFrame:
    """Long form (id..., column, value) of the given columns, values cast to string."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(*id_cols, F.explode(F.array(*pairs)).alias("_kv")).select(
        *id_cols, F.col(f"_kv.{name}").alias(name), F.col(f"_kv.{value}").alias(value))
