"""Profiling and data-quality jobs over the current order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.core import is_return, safe_ratio, weekend_flag
from basketlens.operators import contracts, correlation, features, profile
from basketlens.operators.reports import write_report
from basketlens.sources.sql import with_current
from basketlens.sources.tables import ALL_COLUMNS, NUMERIC_COLUMNS, load_current_lines, read_table


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing count and share, distinct values and missingness rank of all sixteen columns."""
    cur = load_current_lines(spark, tables_dir, ALL_COLUMNS, keep_nan=True)
    return profile.dataset_overview(cur)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    return profile.describe_columns(cur, NUMERIC_COLUMNS)


VALUE_COUNT_COLUMNS = ["Product", "PaymentMethod", "OrderStatus", "CouponCode", "ReferralSource"]


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *VALUE_COUNT_COLUMNS])
    return profile.value_counts(cur, VALUE_COUNT_COLUMNS)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "OrderStatus"])
    return profile.class_balance(features.return_label(cur))


def weekend_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "OrderStatus"])
    lab = cur.select(weekend_flag("Date").alias("IsWeekendOrder"), is_return("OrderStatus").alias("IsFraud"))
    return profile.weekend_return_rate(lab)


GROUP_COLUMNS = ["Product", "PaymentMethod", "ReferralSource"]


def return_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "OrderStatus", *GROUP_COLUMNS])
    return profile.rate_by_group(features.return_label(cur), GROUP_COLUMNS)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "CustomerID", "Quantity", "ItemsInCart",
                                                 "CouponCode", "TotalPrice"])
    return profile.kpi_summary(features.order_features(cur))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date"])
    return profile.monthly_volume(cur)


def price_histogram(spark: SparkSession, tables_dir: str, column: str = "UnitPrice", bins: int = 30) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", column])
    return profile.histogram(cur, column, bins)


CORRELATION_FEATURES = ["Quantity", "UnitPrice", "ItemsInCart", "TotalPrice", "CartFillRatio", "CustomerOrderCount"]


def correlation_input(spark: SparkSession, tables_dir: str, with_label: bool = False) -> DataFrame:
    cols = ["OrderID", "CustomerID", *NUMERIC_COLUMNS] + (["OrderStatus"] if with_label else [])
    cur = load_current_lines(spark, tables_dir, cols)
    out = features.customer_order_counts(cur.withColumn("CartFillRatio", safe_ratio("Quantity", "ItemsInCart")))
    return features.return_label(out) if with_label else out


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(correlation_input(spark, tables_dir), CORRELATION_FEATURES)


def collinear_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.80) -> DataFrame:
    return correlation.collinear_pairs(correlation_input(spark, tables_dir), CORRELATION_FEATURES, threshold)


def drop_collinear(spark: SparkSession, tables_dir: str, threshold: float = 0.80) -> DataFrame:
    """Which features the greedy collinearity resolution drops (target: the return label)."""
    df = correlation_input(spark, tables_dir, with_label=True)
    plan = correlation.collinear_drop_plan(df, CORRELATION_FEATURES, "IsFraud", threshold)
    return spark.createDataFrame(plan, "feature string, dropped int")


def approx_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01,
                              exact_below: int = 1000) -> DataFrame:
    """Per month: exact line count and an estimate of distinct customers.

    HyperLogLog++ at rsd 0.01 has a 1% standard error, so the 5% bound is five standard
    errors. Register collisions make it inexact for tiny months, so months whose estimate is
    under ``exact_below`` are recounted exactly; that pass only groups (month, customer)
    pairs of those small months.
    """
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "CustomerID"])
    keyed = (cur.where(F.col("Date").isNotNull() & F.col("CustomerID").isNotNull())
                .select(F.last_day("Date").alias("month_end"), "CustomerID"))
    est = keyed.groupBy("month_end").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("_est")).persist()
    small = [r["month_end"] for r in est.where(F.col("_est") < exact_below).select("month_end").collect()]
    if small:
        exact = (keyed.where(F.col("month_end").isin(*small)).groupBy("month_end")
                      .agg(F.count_distinct("CustomerID").cast("bigint").alias("_exact")))
        est = est.join(exact, "month_end", "left")
    else:
        est = est.withColumn("_exact", F.lit(None).cast("bigint"))
    return est.select("month_end", "n_lines", F.coalesce("_exact", "_est").alias("customers_approx"))


def validate_order_lines(spark: SparkSession, tables_dir: str, rule_set: str = "raw",
                         reports: str | None = None) -> DataFrame:
    """Failures of the current lines against one rule set of the contract table; also written as a report."""
    cur = load_current_lines(spark, tables_dir, ALL_COLUMNS)
    rules = contracts.load_rules(read_table(spark, tables_dir, "column_rules"), rule_set)
    return write_report(contracts.validate(cur, rules), reports, "contract_failures")


def unexpected_values(spark: SparkSession, tables_dir: str, rule_set: str = "raw") -> DataFrame:
    rules = contracts.load_rules(read_table(spark, tables_dir, "column_rules"), rule_set)
    needed = [r.name for r in rules if r.allowed_values is not None and r.name in ALL_COLUMNS]
    cur = load_current_lines(spark, tables_dir, ["OrderID", *needed])
    return contracts.unexpected_values(cur, rules)




# --- Reference queries (DuckDB) for the jobs above whose answer is exactly stated. ---

_OVERVIEW_TYPES = [("OrderID", "string"), ("Date", "timestamp"), ("CustomerID", "string"), ("Product", "string"),
                   ("Quantity", "bigint"), ("UnitPrice", "double"), ("ShippingAddress", "string"),
                   ("PaymentMethod", "string"), ("OrderStatus", "string"), ("TrackingNumber", "string"),
                   ("ItemsInCart", "bigint"), ("CouponCode", "string"), ("ReferralSource", "string"),
                   ("TotalPrice", "double"), ("LoadedAt", "timestamp"), ("SourceFile", "string")]


def _missing_sql(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"{c} IS NULL"


DATASET_OVERVIEW_SQL = with_current("""
, per AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS dtype, count(*) FILTER (WHERE {_missing_sql(c, t)}) AS n_missing, "
    f"count(*) AS n, count(DISTINCT CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END) AS n_unique FROM cur_raw"
    for c, t in _OVERVIEW_TYPES) + """
)
SELECT "column", dtype, CAST(n_missing AS BIGINT) AS n_missing,
       coalesce(round_even(100.0 * n_missing / nullif(n, 0) * 100, 0) / 100, 0.0) AS pct_missing,
       CAST(n_unique AS BIGINT) AS n_unique,
       CAST(row_number() OVER (ORDER BY n_missing DESC, "column") AS INTEGER) AS rank
FROM per""")

DESCRIBE_COLUMNS_SQL = with_current("\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM cur" for c in NUMERIC_COLUMNS))

VALUE_COUNTS_SQL = with_current("""
, long AS (
  SELECT "column", value FROM (UNPIVOT (SELECT Product, PaymentMethod, OrderStatus, CouponCode, ReferralSource FROM cur)
    ON Product, PaymentMethod, OrderStatus, CouponCode, ReferralSource INTO NAME "column" VALUE value)
  WHERE value IS NOT NULL
), c AS (SELECT "column", value, count(*) AS cnt FROM long GROUP BY 1, 2)
SELECT "column", value, CAST(cnt AS BIGINT) AS count,
       round_even(cnt * 100.0 / sum(cnt) OVER (PARTITION BY "column") * 10, 0) / 10 AS pct
FROM c""")

CLASS_BALANCE_SQL = with_current("""
, l AS (SELECT CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS y FROM cur),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS p FROM l)
SELECT 'Legitimate (0)' AS label, CAST(n - p AS BIGINT) AS count,
       coalesce(round_even((n - p) * 100.0 / nullif(n, 0) * 100, 0) / 100, 0.0) AS pct FROM t
UNION ALL
SELECT 'Fraud-proxy (1)', CAST(p AS BIGINT), coalesce(round_even(p * 100.0 / nullif(n, 0) * 100, 0) / 100, 0.0)
FROM t""")

WEEKEND_RETURN_RATE_SQL = with_current("""
SELECT CASE WHEN isodow(Date) IN (6, 7) THEN 1 ELSE 0 END AS IsWeekendOrder, count(*) AS n_rows,
       avg(CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END) * 100.0 AS rate_pct
FROM cur GROUP BY 1""")

RETURN_RATE_BY_GROUP_SQL = with_current("""
, l AS (SELECT *, CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS y FROM cur),
long AS (
  SELECT 'Product' AS group_column, Product AS value, y FROM l
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, y FROM l
  UNION ALL SELECT 'ReferralSource', ReferralSource, y FROM l
)
SELECT group_column, value, count(*) AS n_rows, CAST(sum(y) AS BIGINT) AS n_returns,
       sum(y) * 100.0 / count(*) AS rate_pct
FROM long GROUP BY 1, 2""")

KPI_SUMMARY_SQL = with_current("""
, c AS (SELECT CustomerID, count(*) AS n FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT count(*) AS n_rows, count(DISTINCT cur.CustomerID) AS n_customers,
  round_even(avg(CASE WHEN isodow(Date) IN (6, 7) THEN 1 ELSE 0 END) * 100 * 10, 0) / 10 AS weekend_pct,
  round_even(avg(CASE WHEN CouponCode IS NOT NULL THEN 1 ELSE 0 END) * 100 * 10, 0) / 10 AS coupon_pct,
  round_even(avg(CASE WHEN c.n > 1 THEN 1 ELSE 0 END) * 100 * 10, 0) / 10 AS repeat_pct,
  round_even(avg(TotalPrice) * 100, 0) / 100 AS avg_order_value,
  round_even(avg(round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000) * 100, 0) / 100
    AS avg_cart_fill
FROM cur LEFT JOIN c USING (CustomerID)""")

MONTHLY_VOLUME_SQL = with_current("""
, m AS (SELECT last_day(Date) AS month_end FROM cur WHERE Date IS NOT NULL),
spine AS (SELECT last_day(x) AS month_end FROM (SELECT unnest(generate_series(
    date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS x FROM m))
SELECT spine.month_end, CAST(count(m.month_end) AS BIGINT) AS n_rows
FROM spine LEFT JOIN m USING (month_end) GROUP BY 1""")

PRICE_HISTOGRAM_SQL = with_current("""
, v AS (SELECT UnitPrice AS x FROM cur WHERE UnitPrice IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1)::DOUBLE * ((hi - lo) / 30) AS lower,
             lo + i::DOUBLE * ((hi - lo) / 30) AS upper, hi FROM r, range(1, 31) t(i))
SELECT bin, lower, upper,
  CAST(count(x) FILTER (WHERE x >= lower AND (x < upper OR (bin = 30 AND x <= hi))) AS BIGINT) AS n_rows
FROM b, v GROUP BY bin, lower, upper""")

_CORR_BASE = """
, base AS (
  SELECT Quantity::DOUBLE AS Quantity, UnitPrice, ItemsInCart::DOUBLE AS ItemsInCart, TotalPrice,
    round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS CartFillRatio,
    c.n::DOUBLE AS CustomerOrderCount
  FROM cur LEFT JOIN (SELECT CustomerID, count(*) AS n FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1) c
  USING (CustomerID)
)"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) FILTER (WHERE {both}) / sqrt("
            f"var_pop({a}) FILTER (WHERE {both}) * var_pop({b}) FILTER (WHERE {both})))) END AS correlation FROM base")


CORRELATION_MATRIX_SQL = with_current(_CORR_BASE + "\n" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in CORRELATION_FEATURES for b in CORRELATION_FEATURES))

COLLINEAR_PAIRS_SQL = with_current(_CORR_BASE + ",\nm AS (" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for i, a in enumerate(CORRELATION_FEATURES) for b in CORRELATION_FEATURES[i + 1:]) + """)
SELECT feature_a, feature_b, round_even(correlation * 1000, 0) / 1000 AS correlation FROM m
WHERE abs(correlation) > 0.80""")

UNEXPECTED_VALUES_SQL = with_current("""
, long AS (
  SELECT "column", value FROM (UNPIVOT (SELECT OrderID, CustomerID, Product, ShippingAddress, PaymentMethod,
      OrderStatus, TrackingNumber, CouponCode, ReferralSource, SourceFile FROM cur)
    ON OrderID, CustomerID, Product, ShippingAddress, PaymentMethod, OrderStatus, TrackingNumber, CouponCode,
       ReferralSource, SourceFile INTO NAME "column" VALUE value)
  WHERE value IS NOT NULL
), rules AS (
  SELECT DISTINCT ColumnName, AllowedValues FROM column_rules WHERE RuleSet = 'raw' AND AllowedValues IS NOT NULL
)
SELECT "column", value, count(*) AS n_rows
FROM long JOIN rules ON rules.ColumnName = long."column"
WHERE NOT list_contains(rules.AllowedValues, value) GROUP BY 1, 2""")
