"""The customer refresh: three stages that hand their tables on as CSV files, so that each can run on its own machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.core import flag, is_return, safe_ratio
from basketlens.operators import customers
from basketlens.operators.stats import lit_or_null, quantiles
from basketlens.plans.prepare import clean
from basketlens.sources.csv_tables import read_csv, write_csv


def with_return_risk(cleaned: DataFrame) -> DataFrame:
    """Cleaned orders with their value per item and unit, the high-value flag and the return label."""
    high = quantiles(cleaned, ["TotalPrice"], [0.95])["TotalPrice"][0]
    return cleaned.withColumns({
        "AvgItemValue": safe_ratio("TotalPrice", "ItemsInCart"), "PricePerUnit": safe_ratio("TotalPrice", "Quantity"),
        "IsHighValue": flag(F.col("TotalPrice") > lit_or_null(high)), "IsFraud": is_return("OrderStatus")})


def run(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean ``lines``, add return-risk features and roll them up to customers; returns the table of customers.

    Writes ``cleaned``, ``return_risk`` and ``customers`` below ``out_dir``. Each stage reads only the files of the one before.
    """
    def handed_on(table: DataFrame, name: str) -> DataFrame:
        write_csv(table, f"{out_dir}/{name}")
        return read_csv(spark, f"{out_dir}/{name}", table.schema)

    cleaned = handed_on(clean(lines)[0], "cleaned")
    risk = handed_on(with_return_risk(cleaned), "return_risk")
    table = customers.recency_columns(customers.customer_rollup(risk), customers.latest_date(risk))
    return handed_on(customers.feature_columns(table), "customers")
