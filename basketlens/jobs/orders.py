"""Order-line jobs: de-duplication, row filters and fills, derived features, imputation,
outlier fences and capping, encoding and scaling. All start from the current order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, encoding, features, scaling
from basketlens.operators.reports import write_report
from basketlens.session import new_run_dir
from basketlens.sources.sql import with_current
from basketlens.sources.tables import (ALL_COLUMNS, CATEGORY_COLUMNS, NUMERIC_COLUMNS,
                                       load_current_lines, read_table)


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every order, as loaded, with how many copies and load versions it had."""
    raw = read_table(spark, tables_dir, "order_lines")
    latest = F.max_by(F.struct(*[F.col(c) for c in ALL_COLUMNS if c != "OrderID"]), F.col("LoadedAt"))
    agg = raw.groupBy("OrderID").agg(latest.alias("_row"), F.count(F.lit(1)).alias("n_copies"),
                                     F.count_distinct("LoadedAt").alias("n_versions"))
    return agg.select("OrderID", *[F.col(f"_row.{c}").alias(c) for c in ALL_COLUMNS if c != "OrderID"],
                      F.col("n_copies").cast("bigint"), F.col("n_versions").cast("bigint"))


def drop_missing_rows(spark: SparkSession, tables_dir: str, column: str = "Quantity") -> DataFrame:
    """Current lines whose ``column`` is neither NULL nor NaN; values exactly as loaded."""
    cur = load_current_lines(spark, tables_dir, ALL_COLUMNS, keep_nan=True)
    return cleaning.drop_missing_rows(cur, column)


def fill_sentinel(spark: SparkSession, tables_dir: str, column: str = "CouponCode",
                  value: str = "NoCoupon") -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", column])
    return cleaning.fill_sentinel(cur, column, value)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date"])
    return features.calendar_features(cur).select("OrderID", "OrderMonth", "OrderDayOfWeek", "IsWeekendOrder")


def coupon_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "CouponCode"])
    return features.coupon_flag(cur).select("OrderID", "CouponUsed", F.col("CouponUsed").alias("HasDiscount"))


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Quantity", "ItemsInCart", "TotalPrice"])
    return features.ratio_features(cur).select("OrderID", "CartFillRatio", "AvgItemValue", "ItemsPerOrder",
                                               "PricePerUnit")


def return_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "OrderStatus"])
    return features.return_label(cur).select("OrderID", "IsFraud")


def high_value_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "TotalPrice"])
    p95 = features.fit_high_value_threshold(cur)
    from basketlens.operators.stats import lit_or_null
    return features.high_value_flag(cur, p95).select("OrderID", "IsHighValue", lit_or_null(p95).alias("p95"))


def weekend_return_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "OrderStatus"])
    return features.weekend_return_interaction(cur).select("OrderID", "WeekendFraud")


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "CustomerID"])
    return features.customer_order_counts(cur).select("OrderID", F.col("CustomerOrderCount").cast("bigint"),
                                                      "IsRepeatCustomer")


def order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "CustomerID", "Quantity", "ItemsInCart",
                                                 "CouponCode"])
    return features.order_features(cur).select(
        "OrderID", "OrderMonth", "OrderDayOfWeek", "IsWeekendOrder", "CouponUsed", "CartFillRatio",
        F.col("CustomerOrderCount").cast("bigint"), "IsRepeatCustomer")


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "OrderStatus", "Quantity", "ItemsInCart",
                                                 "TotalPrice", "CouponCode"])
    p95 = features.fit_high_value_threshold(cur)
    return features.risk_features(cur, p95).select(
        "OrderID", "IsFraud", "AvgItemValue", "ItemsPerOrder", "IsHighValue", "PricePerUnit", "HasDiscount",
        "WeekendFraud")


LEAKY_COLUMNS = ["OrderStatus", "WeekendFraud", "OrderID", "CustomerID", "TrackingNumber", "ShippingAddress",
                 "Date", "CouponCode", "LoadedAt", "SourceFile"]


def drop_leaky_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines without label sources, identifiers, addresses, dates, coupon text or load columns."""
    cur = load_current_lines(spark, tables_dir, ALL_COLUMNS, keep_nan=True)
    return cur.drop(*[c for c in LEAKY_COLUMNS if c in cur.columns])


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *CATEGORY_COLUMNS])
    return encoding.one_hot_levels(cur, CATEGORY_COLUMNS)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with the five category columns replaced by 0/1 dummy columns."""
    cur = load_current_lines(spark, tables_dir, ALL_COLUMNS)
    vocab = encoding.fit_levels(cur, CATEGORY_COLUMNS)
    return encoding.one_hot(cur, vocab)


def impute_mean(spark: SparkSession, tables_dir: str, column: str = "UnitPrice") -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", column])
    return cleaning.impute_mean(cur, column).select("OrderID", column)


def impute_median(spark: SparkSession, tables_dir: str, column: str = "UnitPrice") -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", column])
    return cleaning.impute_median(cur, column).select("OrderID", column)


def approx_median_impute(spark: SparkSession, tables_dir: str, column: str = "UnitPrice") -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", column])
    return cleaning.impute_approx_median(cur, column).select("OrderID", column)


def impute_group_mode(spark: SparkSession, tables_dir: str, column: str = "Product",
                      group_col: str = "CustomerID") -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", group_col, column])
    return cleaning.impute_group_mode(cur, column, group_col).select("OrderID", column)


def mask_at_random(spark: SparkSession, tables_dir: str, column: str = "UnitPrice", fraction: float = 0.15,
                   seed: int = 42) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", column])
    return cleaning.mask_at_random(cur, column, fraction, seed).select("OrderID", column, "original", "masked")


def iqr_bounds(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    return cleaning.iqr_bounds_report(cur, NUMERIC_COLUMNS, k)


def outlier_report(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    return cleaning.outlier_report(cur, NUMERIC_COLUMNS, k)


def approx_outlier_fences(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    return cleaning.approx_outlier_fences(cur, NUMERIC_COLUMNS, k)


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    return cleaning.boxplot_stats(cur, NUMERIC_COLUMNS)


def winsorize(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", *NUMERIC_COLUMNS])
    fences = cleaning.fit_fences(cur, NUMERIC_COLUMNS, k)
    return cleaning.winsorize(cur, fences).select(
        "OrderID", *NUMERIC_COLUMNS, *[f"{c}_was_outlier" for c in NUMERIC_COLUMNS])


SCALED_COLUMNS = ["Quantity", "UnitPrice", "ItemsInCart", "TotalPrice", "CartFillRatio", "CustomerOrderCount",
                  "OrderMonth", "OrderDayOfWeek"]


def scaling_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", "CustomerID", *NUMERIC_COLUMNS])
    out = features.calendar_features(cur)
    out = features.ratio_features(out, ("CartFillRatio",))
    return features.customer_order_counts(out)


def standardize(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """The eight preparation columns scaled to mean 0 and population std 1.

    Writes the scaling log and, unrounded, the fitted values that ``Scaler`` needs to scale new rows alike.
    """
    base = scaling_input(spark, tables_dir).select("OrderID", *SCALED_COLUMNS)
    scaled, scaler = scaling.standardize(base, SCALED_COLUMNS)
    reports = reports or new_run_dir(spark, "reports")
    write_report(scaler.log(spark), reports, "scaling_log")
    write_report(spark.createDataFrame([(c, scaler.means[c], scaler.stds[c], scaler.sample_stds[c]) for c in SCALED_COLUMNS],
                                       "column string, mean double, std double, sample_std double"), reports, "fitted_scaler")
    return scaled.select("OrderID", *[F.col(c).cast("double") for c in SCALED_COLUMNS])


def scaling_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-scaling mean and sample std (4 places) of the eight preparation columns."""
    base = scaling_input(spark, tables_dir).select("OrderID", *SCALED_COLUMNS)
    return scaling.fit_scaler(base, SCALED_COLUMNS).log(spark)


def apply_fitted_scaler(spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Fit on lines dated before ``cutoff``, apply unchanged to lines dated at or after it."""
    cur = load_current_lines(spark, tables_dir, ["OrderID", "Date", *NUMERIC_COLUMNS])
    cut = F.lit(cutoff).cast("timestamp_ntz")
    fit_set = cur.where(F.col("Date") < cut)
    apply_set = cur.where(F.col("Date") >= cut)
    sc = scaling.fit_scaler(fit_set, NUMERIC_COLUMNS)
    return sc.transform(apply_set).select("OrderID", *NUMERIC_COLUMNS)


# --- Reference queries (DuckDB) for the jobs above whose answer is exactly stated. ---

CURRENT_ORDER_LINES_SQL = """
SELECT o.*, CAST(c.n_copies AS BIGINT) AS n_copies, CAST(c.n_versions AS BIGINT) AS n_versions
FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY LoadedAt DESC) = 1) o
JOIN (SELECT OrderID, count(*) AS n_copies, count(DISTINCT LoadedAt) AS n_versions
      FROM order_lines GROUP BY OrderID) c USING (OrderID)
"""

DROP_MISSING_ROWS_SQL = with_current("SELECT * FROM cur_raw WHERE Quantity IS NOT NULL")

FILL_SENTINEL_SQL = with_current("SELECT OrderID, coalesce(CouponCode, 'NoCoupon') AS CouponCode FROM cur")

CALENDAR_FEATURES_SQL = with_current("""
SELECT OrderID, CAST(month(Date) AS INTEGER) AS OrderMonth, CAST(isodow(Date) - 1 AS INTEGER) AS OrderDayOfWeek,
       CASE WHEN isodow(Date) IN (6, 7) THEN 1 ELSE 0 END AS IsWeekendOrder
FROM cur""")

COUPON_FLAG_SQL = with_current("""
SELECT OrderID, CASE WHEN CouponCode IS NOT NULL THEN 1 ELSE 0 END AS CouponUsed,
       CASE WHEN CouponCode IS NOT NULL THEN 1 ELSE 0 END AS HasDiscount
FROM cur""")

RATIO_FEATURES_SQL = with_current("""
SELECT OrderID,
  round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS CartFillRatio,
  round_even(TotalPrice / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS AvgItemValue,
  round_even(ItemsInCart::DOUBLE / nullif(Quantity + 1, 0) * 1000, 0) / 1000 AS ItemsPerOrder,
  round_even(TotalPrice / nullif(Quantity, 0) * 1000, 0) / 1000 AS PricePerUnit
FROM cur""")

RETURN_LABEL_SQL = with_current("""
SELECT OrderID, CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS IsFraud FROM cur""")

HIGH_VALUE_FLAG_SQL = with_current("""
SELECT OrderID, CASE WHEN TotalPrice > p.p95 THEN 1 ELSE 0 END AS IsHighValue, p.p95
FROM cur, (SELECT quantile_cont(TotalPrice, 0.95) AS p95 FROM cur) p""")

WEEKEND_RETURN_INTERACTION_SQL = with_current("""
SELECT OrderID, CASE WHEN isodow(Date) IN (6, 7) AND OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END
       AS WeekendFraud FROM cur""")

CUSTOMER_ORDER_COUNTS_SQL = with_current("""
SELECT OrderID, CAST(c.n AS BIGINT) AS CustomerOrderCount, CASE WHEN c.n > 1 THEN 1 ELSE 0 END AS IsRepeatCustomer
FROM cur LEFT JOIN (SELECT CustomerID, count(*) AS n FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1) c
USING (CustomerID)""")

ORDER_FEATURES_SQL = with_current("""
SELECT OrderID, CAST(month(Date) AS INTEGER) AS OrderMonth, CAST(isodow(Date) - 1 AS INTEGER) AS OrderDayOfWeek,
       CASE WHEN isodow(Date) IN (6, 7) THEN 1 ELSE 0 END AS IsWeekendOrder,
       CASE WHEN CouponCode IS NOT NULL THEN 1 ELSE 0 END AS CouponUsed,
       round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS CartFillRatio,
       CAST(c.n AS BIGINT) AS CustomerOrderCount, CASE WHEN c.n > 1 THEN 1 ELSE 0 END AS IsRepeatCustomer
FROM cur LEFT JOIN (SELECT CustomerID, count(*) AS n FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1) c
USING (CustomerID)""")

RISK_FEATURES_SQL = with_current("""
SELECT OrderID, CASE WHEN OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS IsFraud,
  round_even(TotalPrice / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS AvgItemValue,
  round_even(ItemsInCart::DOUBLE / nullif(Quantity + 1, 0) * 1000, 0) / 1000 AS ItemsPerOrder,
  CASE WHEN TotalPrice > p.p95 THEN 1 ELSE 0 END AS IsHighValue,
  round_even(TotalPrice / nullif(Quantity, 0) * 1000, 0) / 1000 AS PricePerUnit,
  CASE WHEN CouponCode IS NOT NULL THEN 1 ELSE 0 END AS HasDiscount,
  CASE WHEN isodow(Date) IN (6, 7) AND OrderStatus IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS WeekendFraud
FROM cur, (SELECT quantile_cont(TotalPrice, 0.95) AS p95 FROM cur) p""")

DROP_LEAKY_COLUMNS_SQL = with_current("""
SELECT Product, Quantity, UnitPrice, PaymentMethod, ItemsInCart, ReferralSource, TotalPrice FROM cur_raw""")

ONE_HOT_LEVELS_SQL = with_current("""
SELECT "column", level, "column" || '_' || level AS dummy_name,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) AS INTEGER) AS position,
       CAST(n_rows AS BIGINT) AS n_rows
FROM (SELECT "column", level, count(*) AS n_rows FROM (
        UNPIVOT (SELECT Product, PaymentMethod, OrderStatus, ReferralSource, CouponCode FROM cur)
        ON Product, PaymentMethod, OrderStatus, ReferralSource, CouponCode INTO NAME "column" VALUE level)
      WHERE level IS NOT NULL GROUP BY 1, 2)""")

IMPUTE_MEAN_SQL = with_current("""
SELECT OrderID, coalesce(UnitPrice, (SELECT avg(UnitPrice) FROM cur)) AS UnitPrice FROM cur""")

IMPUTE_MEDIAN_SQL = with_current("""
SELECT OrderID, coalesce(UnitPrice, (SELECT quantile_cont(UnitPrice, 0.5) FROM cur)) AS UnitPrice FROM cur""")

IMPUTE_GROUP_MODE_SQL = with_current("""
SELECT OrderID, coalesce(cur.Product, m.Product) AS Product
FROM cur LEFT JOIN (
  SELECT CustomerID, Product FROM (SELECT CustomerID, Product, count(*) AS n FROM cur
    WHERE CustomerID IS NOT NULL AND Product IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Product) = 1) m USING (CustomerID)""")

MASK_AT_RANDOM_SQL = with_current("""
SELECT OrderID, CASE WHEN m.OrderID IS NOT NULL THEN NULL ELSE cur.UnitPrice END AS UnitPrice,
       cur.UnitPrice AS original, CASE WHEN m.OrderID IS NOT NULL THEN 1 ELSE 0 END AS masked
FROM cur LEFT JOIN (
  SELECT OrderID FROM (SELECT OrderID, row_number() OVER (
      ORDER BY ('0x' || substr(md5('42:' || OrderID), 1, 15))::BIGINT, OrderID) AS rk FROM cur
      WHERE UnitPrice IS NOT NULL)
  WHERE rk <= floor(0.15 * (SELECT count(UnitPrice) FROM cur))) m USING (OrderID)""")

_NUMERIC_LONG = """num AS (
  SELECT "column", value FROM (UNPIVOT (SELECT Quantity::DOUBLE AS Quantity, UnitPrice, ItemsInCart::DOUBLE AS
    ItemsInCart, TotalPrice FROM cur) ON Quantity, UnitPrice, ItemsInCart, TotalPrice INTO NAME "column" VALUE value)
),
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM num GROUP BY 1
)"""

IQR_BOUNDS_SQL = with_current(f"""
, {_NUMERIC_LONG}
SELECT "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM q""")

OUTLIER_REPORT_SQL = with_current(f"""
, {_NUMERIC_LONG}
SELECT q."column", round_even(q1 * 100, 0) / 100 AS q1, round_even(q3 * 100, 0) / 100 AS q3,
  round_even((q3 - q1) * 100, 0) / 100 AS iqr,
  round_even((q1 - 1.5 * (q3 - q1)) * 100, 0) / 100 AS lower_bound,
  round_even((q3 + 1.5 * (q3 - q1)) * 100, 0) / 100 AS upper_bound,
  CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers,
  round_even(100.0 * count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
             / (SELECT count(*) FROM cur) * 100, 0) / 100 AS pct_outliers
FROM q JOIN num USING ("column") GROUP BY q."column", q1, q3""")

BOXPLOT_STATS_SQL = with_current(f"""
, {_NUMERIC_LONG}
SELECT q."column", q1, m.median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q JOIN num USING ("column")
JOIN (SELECT "column", quantile_cont(value, 0.5) AS median FROM num GROUP BY 1) m USING ("column")
GROUP BY q."column", q1, m.median, q3""")

WINSORIZE_SQL = with_current(f"""
, {_NUMERIC_LONG},
f AS (SELECT "column", q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
fw AS (SELECT
  max(lo) FILTER (WHERE "column" = 'Quantity') AS Quantity_lo, max(hi) FILTER (WHERE "column" = 'Quantity') AS Quantity_hi,
  max(lo) FILTER (WHERE "column" = 'UnitPrice') AS UnitPrice_lo, max(hi) FILTER (WHERE "column" = 'UnitPrice') AS UnitPrice_hi,
  max(lo) FILTER (WHERE "column" = 'ItemsInCart') AS ItemsInCart_lo,
  max(hi) FILTER (WHERE "column" = 'ItemsInCart') AS ItemsInCart_hi,
  max(lo) FILTER (WHERE "column" = 'TotalPrice') AS TotalPrice_lo, max(hi) FILTER (WHERE "column" = 'TotalPrice') AS TotalPrice_hi
  FROM f)
SELECT OrderID,
  CASE WHEN Quantity < Quantity_lo THEN Quantity_lo WHEN Quantity > Quantity_hi THEN Quantity_hi
       ELSE Quantity::DOUBLE END AS Quantity,
  CASE WHEN UnitPrice < UnitPrice_lo THEN UnitPrice_lo WHEN UnitPrice > UnitPrice_hi THEN UnitPrice_hi
       ELSE UnitPrice END AS UnitPrice,
  CASE WHEN ItemsInCart < ItemsInCart_lo THEN ItemsInCart_lo WHEN ItemsInCart > ItemsInCart_hi THEN ItemsInCart_hi
       ELSE ItemsInCart::DOUBLE END AS ItemsInCart,
  CASE WHEN TotalPrice < TotalPrice_lo THEN TotalPrice_lo WHEN TotalPrice > TotalPrice_hi THEN TotalPrice_hi
       ELSE TotalPrice END AS TotalPrice,
  CASE WHEN Quantity < Quantity_lo OR Quantity > Quantity_hi THEN 1 ELSE 0 END AS Quantity_was_outlier,
  CASE WHEN UnitPrice < UnitPrice_lo OR UnitPrice > UnitPrice_hi THEN 1 ELSE 0 END AS UnitPrice_was_outlier,
  CASE WHEN ItemsInCart < ItemsInCart_lo OR ItemsInCart > ItemsInCart_hi THEN 1 ELSE 0 END AS ItemsInCart_was_outlier,
  CASE WHEN TotalPrice < TotalPrice_lo OR TotalPrice > TotalPrice_hi THEN 1 ELSE 0 END AS TotalPrice_was_outlier
FROM cur, fw""")

STANDARDIZE_SQL = with_current("""
, base AS (
  SELECT OrderID, Quantity::DOUBLE AS Quantity, UnitPrice, ItemsInCart::DOUBLE AS ItemsInCart, TotalPrice,
    round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS CartFillRatio,
    c.n::DOUBLE AS CustomerOrderCount, month(Date)::DOUBLE AS OrderMonth, (isodow(Date) - 1)::DOUBLE AS OrderDayOfWeek
  FROM cur LEFT JOIN (SELECT CustomerID, count(*) AS n FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1) c
  USING (CustomerID)
), s AS (
  SELECT avg(Quantity) mq, stddev_pop(Quantity) sq, avg(UnitPrice) mu, stddev_pop(UnitPrice) su,
    avg(ItemsInCart) mi, stddev_pop(ItemsInCart) si, avg(TotalPrice) mt, stddev_pop(TotalPrice) st,
    avg(CartFillRatio) mc, stddev_pop(CartFillRatio) sc, avg(CustomerOrderCount) mo, stddev_pop(CustomerOrderCount) so,
    avg(OrderMonth) mm, stddev_pop(OrderMonth) sm, avg(OrderDayOfWeek) md, stddev_pop(OrderDayOfWeek) sd FROM base
)
SELECT OrderID,
  CASE WHEN sq = 0 THEN Quantity * 0 ELSE (Quantity - mq) / sq END AS Quantity,
  CASE WHEN su = 0 THEN UnitPrice * 0 ELSE (UnitPrice - mu) / su END AS UnitPrice,
  CASE WHEN si = 0 THEN ItemsInCart * 0 ELSE (ItemsInCart - mi) / si END AS ItemsInCart,
  CASE WHEN st = 0 THEN TotalPrice * 0 ELSE (TotalPrice - mt) / st END AS TotalPrice,
  CASE WHEN sc = 0 THEN CartFillRatio * 0 ELSE (CartFillRatio - mc) / sc END AS CartFillRatio,
  CASE WHEN so = 0 THEN CustomerOrderCount * 0 ELSE (CustomerOrderCount - mo) / so END AS CustomerOrderCount,
  CASE WHEN sm = 0 THEN OrderMonth * 0 ELSE (OrderMonth - mm) / sm END AS OrderMonth,
  CASE WHEN sd = 0 THEN OrderDayOfWeek * 0 ELSE (OrderDayOfWeek - md) / sd END AS OrderDayOfWeek
FROM base, s""")

APPLY_FITTED_SCALER_SQL = with_current("""
, s AS (
  SELECT avg(Quantity) mq, stddev_pop(Quantity) sq, avg(UnitPrice) mu, stddev_pop(UnitPrice) su,
    avg(ItemsInCart) mi, stddev_pop(ItemsInCart) si, avg(TotalPrice) mt, stddev_pop(TotalPrice) st
  FROM cur WHERE Date < TIMESTAMP '2024-01-01 00:00:00'
)
SELECT OrderID,
  CASE WHEN sq = 0 THEN Quantity * 0.0 ELSE (Quantity - mq) / sq END AS Quantity,
  CASE WHEN su = 0 THEN UnitPrice * 0.0 ELSE (UnitPrice - mu) / su END AS UnitPrice,
  CASE WHEN si = 0 THEN ItemsInCart * 0.0 ELSE (ItemsInCart - mi) / si END AS ItemsInCart,
  CASE WHEN st = 0 THEN TotalPrice * 0.0 ELSE (TotalPrice - mt) / st END AS TotalPrice
FROM cur, s WHERE Date >= TIMESTAMP '2024-01-01 00:00:00'""")

SCALING_LOG_SQL = with_current("""
, base AS (
  SELECT Quantity::DOUBLE AS Quantity, UnitPrice, ItemsInCart::DOUBLE AS ItemsInCart, TotalPrice,
    round_even(Quantity::DOUBLE / nullif(ItemsInCart, 0) * 1000, 0) / 1000 AS CartFillRatio,
    c.n::DOUBLE AS CustomerOrderCount, month(Date)::DOUBLE AS OrderMonth, (isodow(Date) - 1)::DOUBLE AS OrderDayOfWeek
  FROM cur LEFT JOIN (SELECT CustomerID, count(*) AS n FROM cur WHERE CustomerID IS NOT NULL GROUP BY 1) c
  USING (CustomerID)
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", round_even(avg({c}) * 10000, 0) / 10000 AS pre_scale_mean, "
    f"round_even(stddev_samp({c}) * 10000, 0) / 10000 AS pre_scale_std FROM base" for c in SCALED_COLUMNS))
