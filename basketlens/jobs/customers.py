"""Customer-level jobs: rollup features, favourites, recency, spend ranking, stored segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.jobs.ingest import INGEST_ORDER_EXPORTS_SQL
from basketlens.operators import customers as cust
from basketlens.operators import personas as pers
from basketlens.operators.reports import write_report
from basketlens.operators.history import order_history
from basketlens.operators.placement import Segments
from basketlens.operators.stats import iqr_fences, quantiles
from basketlens.sources import exports
from basketlens.sources.sql import with_current
from basketlens.sources.tables import latest_version, load_current_lines, read_table

ROLLUP_INPUT = ["OrderID", "CustomerID", "Date", "Product", "Quantity", "UnitPrice", "PaymentMethod",
                "OrderStatus", "ItemsInCart", "CouponCode", "TotalPrice"]


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ROLLUP_INPUT)
    return cust.customer_features(cur)


def customer_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "CustomerID", "Product", "PaymentMethod",
                                                 "ReferralSource"])
    return cust.customer_modes(cur)


def top_n_categories(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return cust.top_n_categories(customer_modes(spark, tables_dir), n)


def customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup features plus the capped-favourite dummies: the segmentation input."""
    # Several small fits (percentile, latest date, favourite levels) read the same lines.
    cur = load_current_lines(spark, tables_dir, ROLLUP_INPUT + ["ReferralSource"]).persist()
    feats = cust.customer_features(cur)
    capped = cust.top_n_categories(cust.customer_modes(cur))
    return cust.preference_dummies(feats, capped)


def preference_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_table(spark, tables_dir)


def clustering_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering matrix: every customer column except the id and the four near-constant ones."""
    table = customer_table(spark, tables_dir)
    return table.select(*cust.clustering_feature_names(table))


def recency_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "CustomerID", "Date"])
    latest = cust.latest_date(cur)
    per = (cur.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
              .agg(F.min("Date").alias("FirstOrderDate"), F.max("Date").alias("LastOrderDate"),
                   F.count(F.lit(1)).cast("bigint").alias("TotalOrders")))
    return cust.recency_columns(per, latest).select(
        "CustomerID", "FirstOrderDate", "LastOrderDate", "RecencyDays", "TenureDays", "TotalOrders",
        "IsRepeatCustomer")


def capped_customer_spend(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "CustomerID", "TotalPrice", "OrderStatus"])
    fences = iqr_fences(cur, ["TotalPrice"], k)
    return cust.capped_customer_spend(cur, fences).select(
        "CustomerID", F.col("TotalOrders").cast("bigint"), "CappedSpend", "CappedAvgOrderValue", "Returns",
        "spend_rank")


def attach_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "CustomerID", "TotalPrice"])
    seg = read_table(spark, tables_dir, "segment_assignments")
    return cust.attach_clusters(cust.customer_totals(cur), seg).select(
        "CustomerID", F.col("TotalOrders").cast("bigint"), "TotalSpend", "Cluster")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = customer_features(spark, tables_dir)
    seg = read_table(spark, tables_dir, "segment_assignments")
    return cust.cluster_profile(feats.join(seg.select("CustomerID", F.col("Cluster").cast("int")), "CustomerID"))


def personas(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Name and suggested action of each stored segment; also written as a report."""
    return write_report(pers.personas(cluster_profile(spark, tables_dir)), reports, "personas")


def segment_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the export channel, each in the stored segment whose average customer is nearest."""
    known_lines = load_current_lines(spark, tables_dir, ROLLUP_INPUT).persist()
    high = quantiles(known_lines, ["TotalPrice"], [0.95])["TotalPrice"][0]
    latest = cust.latest_date(known_lines)
    assigned = read_table(spark, tables_dir, "segment_assignments").select("CustomerID", "Cluster")
    known = cust.features_as_of(known_lines, high, latest).join(assigned, "CustomerID")
    features = [c for c in cust.CUSTOMER_FEATURE_COLUMNS if c not in ("CustomerID", *cust.NEAR_CONSTANT)]
    segments = Segments.fit(known, features)
    known_lines.unpersist()
    exported = exports.typed_lines(exports.distinct_lines(read_table(spark, tables_dir, "order_exports")))
    exported = latest_version(exported.where("OrderID IS NOT NULL").withColumn("version", F.struct("SourceFile", "LineNo")), "OrderID", "version")
    new = exported.where("CustomerID IS NOT NULL").join(assigned, "CustomerID", "left_anti")
    return segments.place(cust.features_as_of(new, high, latest)).select("CustomerID", F.col("Cluster").cast("int"), "distance")


def order_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier orders, returns and spend of each order's customer, as they were known when it was placed."""
    return order_history(read_table(spark, tables_dir, "order_lines"))


# --- Reference queries (DuckDB) for the jobs above whose answer is exactly stated. ---

_LINE_FEATURES = """
, lf AS (
  SELECT cur.*,
    round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS CartFillRatio,
    round_even(TotalPrice / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS AvgItemValue,
    round_even(TotalPrice / nullif(Quantity, 0) * 1000, 0) / 1000 AS PricePerUnit,
    month(Date) AS OrderMonth, isodow(Date) - 1 AS OrderDayOfWeek,
    CASE WHEN CouponCode IS NOT NULL THEN 1 ELSE 0 END AS CouponUsed,
    CASE WHEN isodow(Date) IN (6, 7) THEN 1 ELSE 0 END AS IsWeekendOrder,
    CASE WHEN TotalPrice > (SELECT quantile_cont(TotalPrice, 0.95) FROM cur) THEN 1 ELSE 0 END AS IsHighValue,
    CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS IsFraud
  FROM cur
), feats AS (
  SELECT CustomerID, count(*) AS TotalOrders, coalesce(sum(TotalPrice), 0.0) AS TotalSpend,
    avg(TotalPrice) AS AvgOrderValue, coalesce(stddev_samp(TotalPrice), 0.0) AS StdOrderValue,
    avg(Quantity::DOUBLE) AS AvgQuantity, avg(UnitPrice) AS AvgUnitPrice, avg(ItemsInCart::DOUBLE) AS AvgItemsInCart,
    avg(CartFillRatio) AS AvgCartFillRatio, avg(PricePerUnit) AS AvgPricePerUnit, avg(AvgItemValue) AS AvgItemValue,
    avg(OrderMonth::DOUBLE) AS AvgOrderMonth, avg(OrderDayOfWeek::DOUBLE) AS AvgOrderDayOfWeek,
    avg(CouponUsed::DOUBLE) AS CouponUsageRate, avg(IsWeekendOrder::DOUBLE) AS WeekendOrderRate,
    avg(IsHighValue::DOUBLE) AS HighValueOrderRate, avg(IsFraud::DOUBLE) AS FraudProxyRate,
    count(DISTINCT Product) AS UniqueProducts, count(DISTINCT PaymentMethod) AS UniquePaymentMethods,
    date_sub('day', max(Date), (SELECT max(Date) FROM cur) + INTERVAL 1 DAY) AS RecencyDays,
    date_sub('day', min(Date), max(Date)) AS TenureDays,
    CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS IsRepeatCustomer
  FROM lf WHERE CustomerID IS NOT NULL GROUP BY CustomerID
)"""

CUSTOMER_FEATURES_SQL = with_current(_LINE_FEATURES + "\nSELECT * FROM feats")


def _mode_sql(col: str, name: str) -> str:
    return (f"(SELECT CustomerID, {col} AS {name} FROM (SELECT CustomerID, {col}, count(*) AS n FROM cur "
            f"WHERE CustomerID IS NOT NULL AND {col} IS NOT NULL GROUP BY 1, 2) "
            f"QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, {col}) = 1)")


_MODES = f"""
, ids AS (SELECT DISTINCT CustomerID FROM cur WHERE CustomerID IS NOT NULL),
modes AS (
  SELECT ids.CustomerID, p.TopProduct, m.TopPayment, r.TopReferral FROM ids
  LEFT JOIN {_mode_sql("Product", "TopProduct")} p USING (CustomerID)
  LEFT JOIN {_mode_sql("PaymentMethod", "TopPayment")} m USING (CustomerID)
  LEFT JOIN {_mode_sql("ReferralSource", "TopReferral")} r USING (CustomerID)
)"""

CUSTOMER_MODES_SQL = with_current(_MODES + "\nSELECT * FROM modes")


def _top_sql(name: str) -> str:
    return (f"(SELECT {name} FROM (SELECT {name}, count(*) AS n FROM modes WHERE {name} IS NOT NULL GROUP BY 1) "
            f"ORDER BY n DESC, {name} LIMIT 5)")


TOP_N_CATEGORIES_SQL = with_current(_MODES + f"""
SELECT CustomerID,
  CASE WHEN TopProduct IN {_top_sql("TopProduct")} THEN TopProduct ELSE 'Other' END AS TopProduct,
  CASE WHEN TopPayment IN {_top_sql("TopPayment")} THEN TopPayment ELSE 'Other' END AS TopPayment,
  CASE WHEN TopReferral IN {_top_sql("TopReferral")} THEN TopReferral ELSE 'Other' END AS TopReferral
FROM modes""")

RECENCY_TENURE_SQL = with_current("""
SELECT CustomerID, min(Date) AS FirstOrderDate, max(Date) AS LastOrderDate,
  date_sub('day', max(Date), (SELECT max(Date) FROM cur) + INTERVAL 1 DAY) AS RecencyDays,
  date_sub('day', min(Date), max(Date)) AS TenureDays, count(*) AS TotalOrders,
  CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS IsRepeatCustomer
FROM cur WHERE CustomerID IS NOT NULL GROUP BY CustomerID""")

CAPPED_CUSTOMER_SPEND_SQL = with_current("""
, q AS (SELECT quantile_cont(TotalPrice, 0.25) AS q1, quantile_cont(TotalPrice, 0.75) AS q3 FROM cur),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
c AS (SELECT CustomerID, OrderStatus,
        CASE WHEN TotalPrice < lo THEN lo WHEN TotalPrice > hi THEN hi ELSE TotalPrice END AS capped FROM cur, f),
per AS (SELECT CustomerID, count(*) AS TotalOrders, coalesce(sum(capped), 0.0) AS CappedSpend,
          avg(capped) AS CappedAvgOrderValue,
          CAST(count(*) FILTER (WHERE OrderStatus IN ('Returned', 'Cancelled')) AS BIGINT) AS Returns
        FROM c WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY CappedSpend DESC, CustomerID) AS spend_rank FROM per""")

ATTACH_CLUSTERS_SQL = with_current("""
SELECT c.CustomerID, c.TotalOrders, c.TotalSpend, s.Cluster
FROM (SELECT CustomerID, count(*) AS TotalOrders, coalesce(sum(TotalPrice), 0.0) AS TotalSpend
      FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1) c
LEFT JOIN segment_assignments s USING (CustomerID)""")

CLUSTER_PROFILE_SQL = with_current(_LINE_FEATURES + """
, j AS (SELECT feats.*, s.Cluster FROM feats JOIN segment_assignments s USING (CustomerID)),
per AS (SELECT Cluster, count(*) AS ClusterSize,
  round_even(avg(AvgOrderValue) * 100, 0) / 100 AS AvgOrderValue, round_even(avg(TotalSpend) * 100, 0) / 100 AS TotalSpend,
  round_even(avg(CouponUsageRate) * 100, 0) / 100 AS CouponUsageRate,
  round_even(avg(WeekendOrderRate) * 100, 0) / 100 AS WeekendOrderRate,
  round_even(avg(HighValueOrderRate) * 100, 0) / 100 AS HighValueOrderRate,
  round_even(avg(FraudProxyRate) * 100, 0) / 100 AS FraudProxyRate,
  round_even(avg(AvgQuantity) * 100, 0) / 100 AS AvgQuantity,
  round_even(avg(UniqueProducts) * 100, 0) / 100 AS UniqueProducts FROM j GROUP BY Cluster)
SELECT Cluster, ClusterSize, round_even(ClusterSize * 100.0 / sum(ClusterSize) OVER () * 10, 0) / 10 AS PctOfCustomers,
  AvgOrderValue, TotalSpend, CouponUsageRate, WeekendOrderRate, HighValueOrderRate, FraudProxyRate, AvgQuantity,
  UniqueProducts FROM per""")

_PLACED_BY = [c for c in cust.CUSTOMER_FEATURE_COLUMNS if c not in ("CustomerID", *cust.NEAR_CONSTANT)]
_NEW_FEATURES = (_LINE_FEATURES.replace("lf AS", "new_lf AS").replace("cur.*", "new_lines.*").replace("FROM cur\n", "FROM new_lines\n")
                 .replace("feats AS", "new_feats AS").replace("FROM lf", "FROM new_lf"))
_SCALED = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0 ELSE coalesce(({c} - m_{c}) / s_{c}, 0) END AS {c}" for c in _PLACED_BY)

SEGMENT_NEW_CUSTOMERS_SQL = with_current(_LINE_FEATURES + f"""
, new_lines AS (
  SELECT * FROM ({INGEST_ORDER_EXPORTS_SQL}) WHERE OrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY SourceFile DESC, LineNo DESC) = 1
){_NEW_FEATURES}
, known AS (SELECT feats.*, Cluster FROM feats JOIN segment_assignments USING (CustomerID)),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _PLACED_BY)} FROM known),
centres AS (SELECT Cluster, {", ".join(f"avg({c}) AS c_{c}" for c in _PLACED_BY)}
            FROM (SELECT Cluster, {_SCALED} FROM known, stats) GROUP BY Cluster),
placed AS (SELECT CustomerID, {_SCALED} FROM new_feats, stats
           WHERE CustomerID NOT IN (SELECT CustomerID FROM segment_assignments))
SELECT CustomerID, Cluster, sqrt({" + ".join(f"pow({c} - c_{c}, 2)" for c in _PLACED_BY)}) AS distance FROM placed, centres
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY distance, Cluster) = 1""")

ORDER_HISTORY_FEATURES_SQL = with_current("""
, v AS (SELECT *, lead(LoadedAt) OVER (PARTITION BY OrderID ORDER BY LoadedAt) AS replaced FROM (
  SELECT DISTINCT OrderID, LoadedAt, CustomerID, Date, OrderStatus, CASE WHEN isnan(TotalPrice) THEN NULL ELSE TotalPrice END AS TotalPrice
  FROM order_lines)),
h AS (SELECT o.OrderID, count(v.OrderID) AS n, count(v.OrderID) FILTER (WHERE v.OrderStatus IN ('Returned', 'Cancelled')) AS r,
    coalesce(sum(v.TotalPrice), 0.0) AS s, max(v.Date) FILTER (WHERE v.Date <= o.Date) AS last
  FROM cur o LEFT JOIN v ON v.CustomerID = o.CustomerID AND v.OrderID <> o.OrderID AND v.LoadedAt < o.Date
    AND (v.replaced IS NULL OR v.replaced >= o.Date)
  WHERE o.Date IS NOT NULL AND o.CustomerID IS NOT NULL GROUP BY o.OrderID)
SELECT OrderID, n AS PriorOrders, r AS PriorReturns, r / nullif(n, 0) AS PriorReturnRate, s AS PriorSpend,
  date_sub('day', last, cur.Date) AS DaysSinceLastOrder
FROM cur LEFT JOIN h USING (OrderID)""")
