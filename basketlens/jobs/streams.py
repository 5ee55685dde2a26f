"""Streaming jobs run to completion over the order lines: Spark stages the lines into a
landing folder in load order, the stream processes every arrival, and the maintained table is
returned. Work folders are fresh per run under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import new_run_dir
from basketlens.sources.sql import CURRENT_RAW_CTE
from basketlens.sources.tables import read_table
from basketlens.streaming import orders as st


def _run(spark: SparkSession, tables_dir: str, name: str, **kw) -> str:
    work = new_run_dir(spark, name)
    st.stage_arrivals(spark, read_table(spark, tables_dir, "order_lines"), f"{work}/landing")
    st.run_stream(spark, f"{work}/landing", work, **kw)
    return work


def stream_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order, kept up to date by a restartable stream."""
    return st.current_table(spark, _run(spark, tables_dir, "stream-order-lines"))


def stream_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per order month, late and re-sent rows included, counted once."""
    return st.month_table(spark, _run(spark, tables_dir, "stream-monthly-volume", months=True))


def stream_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-customer order, spend and return totals over the latest version of each order."""
    work = _run(spark, tables_dir, "stream-customer-totals", customers=True)
    return st.customer_table(spark, work).select("CustomerID", "TotalOrders", "TotalSpend", "Returns",
                                                 "FirstOrderDate", "LastOrderDate")


# --- Reference queries (DuckDB): the same figures computed in batch. ---

STREAM_ORDER_LINES_SQL = f"WITH {CURRENT_RAW_CTE} SELECT * FROM cur_raw"

STREAM_MONTHLY_VOLUME_SQL = f"""WITH {CURRENT_RAW_CTE}
SELECT last_day(Date) AS month_end, CAST(count(*) AS BIGINT) AS n_orders FROM cur_raw WHERE Date IS NOT NULL
GROUP BY 1"""

STREAM_CUSTOMER_TOTALS_SQL = f"""WITH {CURRENT_RAW_CTE}
SELECT CustomerID, count(*) AS TotalOrders,
  coalesce(sum(CASE WHEN isnan(TotalPrice) THEN NULL ELSE TotalPrice END), 0.0) AS TotalSpend,
  CAST(count(*) FILTER (WHERE OrderStatus IN ('Returned', 'Cancelled')) AS BIGINT) AS Returns,
  min(Date) AS FirstOrderDate, max(Date) AS LastOrderDate
FROM cur_raw WHERE CustomerID IS NOT NULL GROUP BY 1"""


def score_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score arriving order lines with the chosen fitted return-risk model, one score per order."""
    from basketlens.jobs.models import _model_dir, classify_returns
    from basketlens.plans import classify as plan
    out = _model_dir(spark, tables_dir)
    if not plan.has_models(spark, out):
        classify_returns(spark, tables_dir)
    model, prep = plan.load_model(spark, out)
    work = new_run_dir(spark, "score-orders-stream")
    st.stage_arrivals(spark, read_table(spark, tables_dir, "order_lines"), f"{work}/landing")
    st.run_scoring_stream(spark, f"{work}/landing", work, model, prep, model.kind)
    return spark.read.parquet(f"{work}/scores").select("OrderID", "model", "Score", "Predicted")
