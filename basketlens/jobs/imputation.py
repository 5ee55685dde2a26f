"""Imputation jobs: nearest-neighbour filling, routed imputation, imputer comparison, neighbour lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, imputation, profile
from basketlens.operators.neighbors import knn
from basketlens.operators.reports import write_report
from basketlens.sources.sql import with_current
from basketlens.sources.tables import NUMERIC_COLUMNS, load_current_lines

KNN_FEATURES = ["Quantity", "ItemsInCart", "TotalPrice"]


def impute_knn(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Missing UnitPrice filled with the mean of the k most similar lines (exact search)."""
    cur = load_current_lines(spark, tables_dir, ["OrderID", "UnitPrice", *KNN_FEATURES])
    return imputation.impute_knn(cur, "UnitPrice", KNN_FEATURES, k).select("OrderID", "UnitPrice")


def approx_knn_impute(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Missing UnitPrice filled from neighbours found only in the surrounding grid cells."""
    cur = load_current_lines(spark, tables_dir, ["OrderID", "UnitPrice", *KNN_FEATURES])
    return imputation.impute_knn(cur, "UnitPrice", KNN_FEATURES, k, approximate=True).select("OrderID", "UnitPrice")


def knn_join(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every line with Quantity, UnitPrice and TotalPrice known, its k nearest other lines."""
    feats = ["Quantity", "UnitPrice", "TotalPrice"]
    cur = load_current_lines(spark, tables_dir, ["OrderID", *feats])
    pts = cur.where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull() & F.col("TotalPrice").isNotNull())
    donors = pts.select(F.col("OrderID").alias("neighbour_id"), *feats)
    return knn(pts, donors, feats, k, "OrderID", "neighbour_id", exclude_self=True)


def _auto(spark: SparkSession, tables_dir: str):
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    return imputation.impute_auto(cur, NUMERIC_COLUMNS)


def impute_auto(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Surviving lines with the four numeric columns routed to drop, median or k-NN filling; writes the decision log."""
    filled, log = _auto(spark, tables_dir)
    write_report(log, reports, "imputation_log")
    return filled.select("OrderID", *NUMERIC_COLUMNS)


def imputation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The router's decision log: column, pct_missing, strategy, note."""
    return _auto(spark, tables_dir)[1]


def impute_categories(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Surviving lines with their category columns filled by customer, by a sentinel or dropped; writes the decision log."""
    groups = {"Product": "CustomerID", "PaymentMethod": None, "OrderStatus": None, "ReferralSource": None}
    filled, log = imputation.impute_categories(load_current_lines(spark, tables_dir, ["OrderID", "CustomerID", *groups]), groups)
    write_report(log, reports, "category_imputation_log")
    return filled.select("OrderID", *groups)


def compare_imputers(spark: SparkSession, tables_dir: str, fraction: float = 0.15, k: int = 5,
                     reports: str | None = None) -> DataFrame:
    """Mask 15% of known unit prices, refill by mean, median and k-NN, score against the truth; also as a report."""
    cur = load_current_lines(spark, tables_dir, ["OrderID", "UnitPrice", *KNN_FEATURES])
    base = cur.where(F.col("UnitPrice").isNotNull()).persist()
    masked = cleaning.mask_at_random(base, "UnitPrice", fraction, 42)
    return write_report(imputation.compare_imputers(base, masked, "UnitPrice", KNN_FEATURES, k), reports, "imputer_comparison")


def imputation_histograms(spark: SparkSession, tables_dir: str, fraction: float = 0.15, k: int = 5, bins: int = 30) -> DataFrame:
    """How each refill of masked unit prices changes their distribution: 30 bins per strategy and for the true prices."""
    cur = load_current_lines(spark, tables_dir, ["OrderID", "UnitPrice", *KNN_FEATURES])
    masked = cleaning.mask_at_random(cur.where(F.col("UnitPrice").isNotNull()).persist(), "UnitPrice", fraction, 42)
    filled = imputation.refilled(masked, "UnitPrice", KNN_FEATURES, k).persist()
    columns = {"original": "original", "mean": "f_mean", "median": "f_median", "knn": "f_knn"}
    parts = [profile.histogram(filled, c, bins).select(F.lit(name).alias("strategy"), "bin", "lower", "upper", "n_rows") for name, c in columns.items()]
    return reduce(DataFrame.unionByName, parts)


# --- Reference queries (DuckDB): brute-force neighbour search over all pairs, for testing only. ---


IMPUTE_KNN_SQL = with_current(f"""
, q AS (SELECT OrderID, Quantity::DOUBLE AS Quantity, ItemsInCart::DOUBLE AS ItemsInCart, TotalPrice FROM cur
        WHERE UnitPrice IS NULL),
d AS (SELECT OrderID, Quantity::DOUBLE AS Quantity, ItemsInCart::DOUBLE AS ItemsInCart, TotalPrice, UnitPrice
      FROM cur WHERE UnitPrice IS NOT NULL),
pairs AS (
  SELECT q.OrderID AS qid, d.OrderID AS did, d.UnitPrice AS y,
    (CASE WHEN q.Quantity IS NOT NULL AND d.Quantity IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN q.ItemsInCart IS NOT NULL AND d.ItemsInCart IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN q.TotalPrice IS NOT NULL AND d.TotalPrice IS NOT NULL THEN 1 ELSE 0 END) AS s,
    q.Quantity AS qq, q.ItemsInCart AS qi, q.TotalPrice AS qt, d.Quantity AS dq, d.ItemsInCart AS di,
    d.TotalPrice AS dt
  FROM q, d
),
sc AS (SELECT qid, did, y, round(sqrt(3.0 / s * ((CASE WHEN qq IS NOT NULL AND dq IS NOT NULL THEN pow(qq - dq, 2)
         ELSE 0.0 END + CASE WHEN qi IS NOT NULL AND di IS NOT NULL THEN pow(qi - di, 2) ELSE 0.0 END)
         + CASE WHEN qt IS NOT NULL AND dt IS NOT NULL THEN pow(qt - dt, 2) ELSE 0.0 END)), 9) AS dist
       FROM pairs WHERE s > 0),
top AS (SELECT qid, avg(y) AS fill FROM (SELECT * FROM sc QUALIFY row_number() OVER (PARTITION BY qid
        ORDER BY dist, did) <= 5) GROUP BY qid)
SELECT OrderID, coalesce(UnitPrice, top.fill, (SELECT avg(UnitPrice) FROM cur)) AS UnitPrice
FROM cur LEFT JOIN top ON top.qid = cur.OrderID""")

KNN_JOIN_SQL = with_current("""
, p AS (SELECT OrderID, Quantity::DOUBLE AS Quantity, UnitPrice, TotalPrice FROM cur
        WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND TotalPrice IS NOT NULL)
SELECT OrderID, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM (
  SELECT a.OrderID, b.OrderID AS neighbour_id,
    round(sqrt(3.0 / 3 * ((pow(a.Quantity - b.Quantity, 2) + pow(a.UnitPrice - b.UnitPrice, 2))
          + pow(a.TotalPrice - b.TotalPrice, 2))), 9) AS distance,
    row_number() OVER (PARTITION BY a.OrderID ORDER BY distance, b.OrderID) AS rank
  FROM p a JOIN p b ON a.OrderID <> b.OrderID
  QUALIFY rank <= 5)""")
