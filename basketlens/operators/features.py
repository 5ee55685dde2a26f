"""Row-level feature derivation for order lines (preparation and return-risk features)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.core import flag, is_return, safe_ratio, weekend_flag
from basketlens.operators.stats import lit_or_null, quantiles


def calendar_features(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """OrderMonth 1-12, OrderDayOfWeek with Monday 0, IsWeekendOrder for days 5 and 6 (0 if no date)."""
    return df.withColumns({
        "OrderMonth": F.month(date_col).cast("int"),
        "OrderDayOfWeek": F.weekday(date_col).cast("int"),
        "IsWeekendOrder": weekend_flag(date_col),
    })


def coupon_flag(df: DataFrame, coupon_col: str = "CouponCode", name: str = "CouponUsed") -> DataFrame:
    """1 where a coupon code is present (any text). Must run before any sentinel fill."""
    return df.withColumn(name, flag(F.col(coupon_col).isNotNull()))


def ratio_features(df: DataFrame, which: tuple[str, ...] = ("CartFillRatio", "AvgItemValue",
                                                          "ItemsPerOrder", "PricePerUnit")) -> DataFrame:
    """Basket ratios at 3 places, half to even; NULL on a NULL input or a zero denominator."""
    exprs = {
        "CartFillRatio": safe_ratio("Quantity", "ItemsInCart"),
        "AvgItemValue": safe_ratio("TotalPrice", "ItemsInCart"),
        "ItemsPerOrder": safe_ratio("ItemsInCart", F.col("Quantity") + F.lit(1)),
        "PricePerUnit": safe_ratio("TotalPrice", "Quantity"),
    }
    return df.withColumns({k: exprs[k] for k in which})


def return_label(df: DataFrame, status_col: str = "OrderStatus", name: str = "IsFraud") -> DataFrame:
    """Proxy label: 1 for Returned or Cancelled (exact text), else 0."""
    return df.withColumn(name, is_return(status_col))


def customer_order_counts(df: DataFrame, customer_col: str = "CustomerID") -> DataFrame:
    """CustomerOrderCount = rows of the same customer (NULL key -> NULL), IsRepeatCustomer = count > 1.

    A grouped count joined back on the key rather than a window: the count is partially
    aggregated before the shuffle, and a hot key (guest checkout) only skews the join,
    which adaptive execution splits, instead of one window task holding all its rows.
    """
    counts = (df.where(F.col(customer_col).isNotNull())
                .groupBy(customer_col).agg(F.count(F.lit(1)).alias("CustomerOrderCount")))
    out = df.join(counts, customer_col, "left")
    return out.withColumn("IsRepeatCustomer", flag(F.col("CustomerOrderCount") > 1))


def order_features(df: DataFrame) -> DataFrame:
    """The seven preparation features: calendar, coupon flag, cart fill, customer count, repeat flag."""
    out = calendar_features(df)
    out = coupon_flag(out)
    out = ratio_features(out, ("CartFillRatio",))
    return customer_order_counts(out)


def fit_high_value_threshold(df: DataFrame, price_col: str = "TotalPrice", p: float = 0.95,
                             method: str = "exact") -> float | None:
    """The p-th percentile of the known prices (linear interpolation)."""
    return quantiles(df, [price_col], [p], method)[price_col][0]


def high_value_flag(df: DataFrame, threshold: float | None, price_col: str = "TotalPrice",
                    name: str = "IsHighValue") -> DataFrame:
    """1 where the price is strictly above the fitted threshold (missing price -> 0)."""
    return df.withColumn(name, flag(F.col(price_col) > lit_or_null(threshold)))


def weekend_return_interaction(df: DataFrame) -> DataFrame:
    """WeekendFraud = IsWeekendOrder x IsFraud; an analysis column, never a model input."""
    return df.withColumn("WeekendFraud", weekend_flag("Date") * is_return("OrderStatus"))


def risk_features(df: DataFrame, high_value_threshold: float | None) -> DataFrame:
    """The six return-risk features (plus the label they need)."""
    out = return_label(df)
    out = ratio_features(out, ("AvgItemValue", "ItemsPerOrder", "PricePerUnit"))
    out = high_value_flag(out, high_value_threshold)
    out = coupon_flag(out, name="HasDiscount")
    return out.withColumn("WeekendFraud", weekend_flag("Date") * F.col("IsFraud"))
