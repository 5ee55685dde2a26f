"""Modelling-data jobs: label, split, folds and oversampling inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.core import is_return
from basketlens.operators import sampling
from basketlens.sources.sql import with_current
from basketlens.sources.tables import load_current_lines


def labelled_lines(spark: SparkSession, tables_dir: str, columns=("OrderID", "OrderStatus")) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, list(dict.fromkeys(["OrderID", "OrderStatus", *columns])))
    return cur.withColumn("IsFraud", is_return("OrderStatus"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 train/test split per class by a seeded hash of OrderID."""
    return sampling.stratified_split(labelled_lines(spark, tables_dir)).select("OrderID", "IsFraud", "split")


def stratified_kfold(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five class-balanced folds over the training split."""
    split = sampling.stratified_split(labelled_lines(spark, tables_dir))
    train = split.where(F.col("split") == "train").select("OrderID", "IsFraud")
    return sampling.stratified_folds(train, k=k).select("OrderID", "IsFraud", "fold")


_SPLIT_CTES = """
, l AS (SELECT OrderID, CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS IsFraud FROM cur),
c AS (SELECT IsFraud, count(*) AS nc FROM l GROUP BY 1),
t AS (SELECT ceil(0.2 * sum(nc)) AS t, sum(nc) AS n FROM c),
base AS (SELECT IsFraud, floor(t * nc / n) AS fl, t * nc / n - floor(t * nc / n) AS frac, t FROM c, t),
extra AS (SELECT IsFraud, fl, row_number() OVER (ORDER BY frac DESC, IsFraud DESC) AS r,
          t - sum(fl) OVER () AS leftover FROM base),
quota AS (SELECT IsFraud, fl + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS q FROM extra),
ranked AS (SELECT l.OrderID, l.IsFraud, row_number() OVER (PARTITION BY l.IsFraud
             ORDER BY ('0x' || substr(md5('42:split:' || l.OrderID), 1, 15))::BIGINT, l.OrderID) AS rk FROM l),
split AS (SELECT OrderID, ranked.IsFraud, CASE WHEN rk <= q THEN 'test' ELSE 'train' END AS split
          FROM ranked JOIN quota USING (IsFraud))"""

STRATIFIED_SPLIT_SQL = with_current(_SPLIT_CTES + "\nSELECT OrderID, IsFraud, split FROM split")

STRATIFIED_KFOLD_SQL = with_current(_SPLIT_CTES + """
SELECT OrderID, IsFraud, CAST((row_number() OVER (PARTITION BY IsFraud
  ORDER BY ('0x' || substr(md5('42:fold:' || OrderID), 1, 15))::BIGINT, OrderID) - 1) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'""")
