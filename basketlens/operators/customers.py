"""Customer rollups: one row per customer with spend, basket, timing and rate features,
favourite categories and their dummies, recency and tenure, capped spend ranking.

A single ``groupBy(CustomerID).agg`` produces all of the rollup: every aggregate is
algebraic or a small map (``mode``), so the guest-checkout customer, which holds a large
share of all lines, is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.core import flag, is_return, safe_ratio, weekend_flag
from basketlens.operators.cleaning import group_modes
from basketlens.operators.ranking import global_rank
from basketlens.operators.stats import lit_or_null, quantiles

NEAR_CONSTANT = ["TotalOrders", "IsRepeatCustomer", "TenureDays", "StdOrderValue"]
PROFILE_COLUMNS = ["AvgOrderValue", "TotalSpend", "CouponUsageRate", "WeekendOrderRate",
                   "HighValueOrderRate", "FraudProxyRate", "AvgQuantity", "UniqueProducts"]
MODE_SOURCES = [("Product", "TopProduct"), ("PaymentMethod", "TopPayment"), ("ReferralSource", "TopReferral")]


def line_features(lines: DataFrame, high_value_threshold: float | None) -> DataFrame:
    """Per-line inputs of the customer rollup."""
    return lines.withColumns({
        "CartFillRatio": safe_ratio("Quantity", "ItemsInCart"),
        "AvgItemValue": safe_ratio("TotalPrice", "ItemsInCart"),
        "PricePerUnit": safe_ratio("TotalPrice", "Quantity"),
        "OrderMonth": F.month("Date"),
        "OrderDayOfWeek": F.weekday("Date"),
        "CouponUsed": flag(F.col("CouponCode").isNotNull()),
        "IsWeekendOrder": weekend_flag("Date"),
        "IsHighValue": flag(F.col("TotalPrice") > lit_or_null(high_value_threshold)),
        "IsFraud": is_return("OrderStatus"),
    })


def customer_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate per-line features to one row per non-NULL CustomerID (plus first/last dates)."""
    c = lines.where(F.col("CustomerID").isNotNull())
    agg = c.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("TotalOrders"),
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).alias("TotalSpend"),
        F.avg("TotalPrice").alias("AvgOrderValue"),
        F.coalesce(F.stddev_samp("TotalPrice"), F.lit(0.0)).alias("StdOrderValue"),
        F.avg(F.col("Quantity").cast("double")).alias("AvgQuantity"),
        F.avg("UnitPrice").alias("AvgUnitPrice"),
        F.avg(F.col("ItemsInCart").cast("double")).alias("AvgItemsInCart"),
        F.avg("CartFillRatio").alias("AvgCartFillRatio"),
        F.avg("PricePerUnit").alias("AvgPricePerUnit"),
        F.avg("AvgItemValue").alias("AvgItemValue"),
        F.avg(F.col("OrderMonth").cast("double")).alias("AvgOrderMonth"),
        F.avg(F.col("OrderDayOfWeek").cast("double")).alias("AvgOrderDayOfWeek"),
        F.avg(F.col("CouponUsed").cast("double")).alias("CouponUsageRate"),
        F.avg(F.col("IsWeekendOrder").cast("double")).alias("WeekendOrderRate"),
        F.avg(F.col("IsHighValue").cast("double")).alias("HighValueOrderRate"),
        F.avg(F.col("IsFraud").cast("double")).alias("FraudProxyRate"),
        # As sets: counting distinct values of two columns would copy every line, with all sums, for each of them.
        F.size(F.collect_set("Product")).cast("bigint").alias("UniqueProducts"),
        F.size(F.collect_set("PaymentMethod")).cast("bigint").alias("UniquePaymentMethods"),
        F.min("Date").alias("FirstOrderDate"),
        F.max("Date").alias("LastOrderDate"),
    )
    return agg


def latest_date(lines: DataFrame) -> str | None:
    """The latest order date as text: a Python datetime would pass through the session's time zone."""
    return lines.agg(F.max("Date").cast("string")).first()[0]


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days between two dates without a zone."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def recency_columns(df: DataFrame, latest) -> DataFrame:
    """RecencyDays to (latest date + 1 day), TenureDays, IsRepeatCustomer; whole elapsed days."""
    if latest is None:
        ref = F.lit(None).cast("timestamp_ntz")
    else:
        ref = F.lit(latest).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return df.withColumns({
        "RecencyDays": whole_days(F.col("LastOrderDate"), ref),
        "TenureDays": whole_days(F.col("FirstOrderDate"), F.col("LastOrderDate")),
        "IsRepeatCustomer": flag(F.col("TotalOrders") > 1),
    })


CUSTOMER_FEATURE_COLUMNS = [
    "CustomerID", "TotalOrders", "TotalSpend", "AvgOrderValue", "StdOrderValue", "AvgQuantity",
    "AvgUnitPrice", "AvgItemsInCart", "AvgCartFillRatio", "AvgPricePerUnit", "AvgItemValue",
    "AvgOrderMonth", "AvgOrderDayOfWeek", "CouponUsageRate", "WeekendOrderRate", "HighValueOrderRate",
    "FraudProxyRate", "UniqueProducts", "UniquePaymentMethods", "RecencyDays", "TenureDays",
    "IsRepeatCustomer"]


def feature_columns(table: DataFrame) -> DataFrame:
    """The rollup's columns in their order and with their types."""
    return table.select(*[F.col(c).cast("bigint") if c in ("TotalOrders", "UniqueProducts", "UniquePaymentMethods") else F.col(c)
                          for c in CUSTOMER_FEATURE_COLUMNS])


def features_as_of(lines: DataFrame, high_value_threshold: float | None, latest: str | None) -> DataFrame:
    """One row per customer with the rollup features, by a threshold and a latest date that were found elsewhere."""
    return feature_columns(recency_columns(customer_rollup(line_features(lines, high_value_threshold)), latest))


def customer_features(lines: DataFrame, high_value_method: str = "exact") -> DataFrame:
    """One row per customer with the 21 numeric rollup features (see CUSTOMER_FEATURE_COLUMNS)."""
    p95 = quantiles(lines, ["TotalPrice"], [0.95], high_value_method)["TotalPrice"][0]
    return features_as_of(lines, p95, latest_date(lines))


def customer_modes(lines: DataFrame) -> DataFrame:
    """Most frequent non-NULL Product, PaymentMethod and ReferralSource per customer (ties: smallest)."""
    return group_modes(lines, "CustomerID", [s for s, _ in MODE_SOURCES], [n for _, n in MODE_SOURCES])


def fit_top_levels(modes: DataFrame, column: str, n: int = 5) -> list[str]:
    """The n favourite values held by most customers, ties to the smaller value."""
    rows = (modes.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.desc("n"), F.asc(column)).limit(n).collect())
    return [r[column] for r in rows]


def cap_levels(df: DataFrame, levels: dict[str, list[str]], other: str = "Other") -> DataFrame:
    """Values outside the kept levels (and NULL) become ``other``."""
    return df.withColumns({c: F.when(F.col(c).isin(*lv), F.col(c)).otherwise(F.lit(other))
                           for c, lv in levels.items()})


def top_n_categories(modes: DataFrame, n: int = 5) -> DataFrame:
    levels = {name: fit_top_levels(modes, name, n) for _, name in MODE_SOURCES}
    return cap_levels(modes, levels)


def preference_dummies(customers: DataFrame, capped_modes: DataFrame) -> DataFrame:
    """Join 0/1 dummies ``TopProduct_<v>``, ``TopPayment_<v>``, ``TopReferral_<v>`` onto customers.

    Levels are the values present among the capped favourites (at most n + 1 per column).
    """
    from basketlens.operators.encoding import fit_levels, one_hot
    cols = [name for _, name in MODE_SOURCES]
    vocab = fit_levels(capped_modes, cols)
    dummies = one_hot(capped_modes, vocab, drop_source=True)
    return customers.join(dummies, "CustomerID", "left")


def clustering_feature_names(df: DataFrame, id_col: str = "CustomerID") -> list[str]:
    return [c for c in df.columns if c != id_col and c not in NEAR_CONSTANT]


def capped_customer_spend(lines: DataFrame, fences: dict) -> DataFrame:
    """Per customer: lines, spend and mean of the fence-clipped TotalPrice, returns, spend rank."""
    from basketlens.operators.cleaning import winsorize
    capped = winsorize(lines.select("CustomerID", "TotalPrice", "OrderStatus"),
                       {"TotalPrice": fences["TotalPrice"]}, add_flags=False)
    per = (capped.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("TotalOrders"),
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).alias("CappedSpend"),
        F.avg("TotalPrice").alias("CappedAvgOrderValue"),
        F.sum(is_return("OrderStatus")).cast("bigint").alias("Returns")))
    return global_rank(per, [("CappedSpend", False), ("CustomerID", True)], "spend_rank")


def customer_totals(lines: DataFrame) -> DataFrame:
    """Lines and known spend per non-NULL customer."""
    return (lines.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
                 .agg(F.count(F.lit(1)).alias("TotalOrders"),
                      F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).alias("TotalSpend")))


def attach_clusters(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Left equi-join of the stored segment onto each customer (NULL if unassigned)."""
    seg = assignments.select("CustomerID", F.col("Cluster").cast("int"))
    return customers.join(seg, "CustomerID", "left")


def cluster_profile(customers_with_cluster: DataFrame,
                    profile_columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Size, share (1 place) and rounded (2 places) mean profile per cluster."""
    from pyspark.sql import Window
    from basketlens.functions.core import round_half_even
    per = customers_with_cluster.where(F.col("Cluster").isNotNull()).groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("ClusterSize"),
        *[round_half_even(F.avg(F.col(c).cast("double")), 2).alias(c) for c in profile_columns])
    # One row per cluster: an unpartitioned window over it is bounded by the cluster count.
    total = F.sum("ClusterSize").over(Window.partitionBy())
    return per.select(F.col("Cluster").cast("int"), F.col("ClusterSize").cast("bigint"),
                      round_half_even(F.col("ClusterSize") * 100.0 / total, 1).alias("PctOfCustomers"),
                      *profile_columns)
