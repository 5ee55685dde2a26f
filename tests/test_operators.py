"""Operator behaviour on small frames built here (including odd rows), plus published goldens."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions.core import round_half_even, safe_ratio, seeded_hash
from basketlens.operators import (cleaning, contracts, correlation, customers, features,
                                   scaling)
from basketlens.operators.stats import iqr_fences
from basketlens.sources import exports


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders: a Saturday and a Sunday, an unknown date, guests, one very dear item, gaps."""
    rows = [("A", dt.datetime(2023, 7, 1, 9), "ann", 1, 8.0, 4, "SUN", 8.0, "Returned"),
            ("B", dt.datetime(2023, 7, 2, 23, 59), "ann", 3, 12.0, 4, None, 36.0, "Delivered"),
            ("C", dt.datetime(2023, 7, 5), "bo", 2, 12.0, 3, None, 24.0, "Shipped"),
            ("D", dt.datetime(2023, 11, 30), "cy", 5, 15.0, 0, "SUN", 75.0, "Delivered"),
            ("E", None, "bo", 1, 21.0, 8, None, 21.0, None),
            ("F", dt.datetime(2024, 2, 29), "bo", 2, 24.0, None, "", 48.0, "Cancelled"),
            ("G", dt.datetime(2024, 3, 4), "di", 1, 900.0, 1, None, 900.0, "Pending")]
    schema = ("OrderID string, Date timestamp_ntz, CustomerID string, Quantity bigint, UnitPrice double, "
              "ItemsInCart bigint, CouponCode string, TotalPrice double, OrderStatus string")
    return spark.createDataFrame(rows, schema)


def test_fences_cap_the_dear_item(orders):
    # Quartiles of 8 12 12 15 21 24 900 are 12 and 22.5, so the fences lie 15.75 outside them.
    f = iqr_fences(orders, ["UnitPrice"])["UnitPrice"]
    assert (f["lower"], f["upper"]) == (pytest.approx(-3.75), pytest.approx(38.25))
    capped = {r["OrderID"]: r for r in cleaning.winsorize(orders, {"UnitPrice": f}).collect()}
    assert [k for k, r in capped.items() if r["UnitPrice_was_outlier"]] == ["G"] and capped["G"]["UnitPrice"] == pytest.approx(38.25)
    assert len(capped) == 7


def test_published_fence_example(spark):
    df = spark.createDataFrame([(float(x),) for x in (4, 4, 7, 7)], "x double")
    f = iqr_fences(df, ["x"])["x"]
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (4.0, 7.0, -0.5, 11.5)


def test_order_features(orders):
    out = {r["OrderID"]: r for r in features.order_features(orders).collect()}
    assert [out[k]["CartFillRatio"] for k in "ABCDEF"] == [0.25, 0.75, 0.667, None, 0.125, None]
    assert [k for k, r in out.items() if r["IsRepeatCustomer"] == 0] == ["D", "G"]
    assert [k for k, r in sorted(out.items()) if r["IsWeekendOrder"]] == ["A", "B"]
    assert (out["C"]["OrderDayOfWeek"], out["D"]["OrderMonth"]) == (2, 11)


def test_sentinel_fills_gaps_only(orders):
    filled = {r["OrderID"]: r["CouponCode"] for r in cleaning.fill_sentinel(orders, "CouponCode", "none").collect()}
    assert filled == {"A": "SUN", "B": "none", "C": "none", "D": "SUN", "E": "none", "F": "", "G": "none"}


def test_recency_does_not_depend_on_the_session_zone(orders, spark):
    totals = orders.groupBy("CustomerID").agg(F.count("*").alias("TotalOrders"), F.min("Date").alias("FirstOrderDate"),
                                              F.max("Date").alias("LastOrderDate"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = customers.recency_columns(totals, customers.latest_date(orders)).collect()
            # The reference day is 5 March 2024, 0:00.
            assert {r["CustomerID"]: (r["RecencyDays"], r["TenureDays"]) for r in got} == {
                "ann": (246, 1), "bo": (5, 239), "cy": (96, 0), "di": (1, 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unreadable_numbers_and_dates_are_missing(spark):
    texts = spark.createDataFrame([("12345678901234567890", "2024-01-01 10:00:60"), ("1,204.0", "2024-01-01 10:00:59")], "n string, d string")
    got = texts.select(exports.parse_integer(F.col("n")), exports.parse_date(F.col("d")).cast("string")).collect()
    assert [tuple(r) for r in got] == [(None, None), (1204, "2024-01-01 10:00:59")]


def test_rounding_and_safe_ratio(spark):
    df = spark.createDataFrame([(0.0005, 1.0, 0.0), (0.0015, None, 3.0), (2.675, 4.0, 8.0)], "x double, a double, b double")
    r = df.select(round_half_even("x", 3).alias("r"), safe_ratio("a", "b").alias("s")).collect()
    assert [x["r"] for x in r] == [0.0, 0.002, 2.675]
    assert r[0]["s"] is None and r[1]["s"] is None and r[2]["s"] == 0.5


def test_seeded_hash_is_stable(spark):
    df = spark.createDataFrame([("ORD-1",)], "id string")
    h = df.select(seeded_hash("42:", "id").alias("h")).first()["h"]
    import hashlib
    assert h == int(hashlib.md5(b"42:ORD-1").hexdigest()[:15], 16)


def test_group_mode_ties_to_smallest(spark):
    rows = [("1", "C1", "b"), ("2", "C1", "a"), ("3", "C1", None), ("4", None, None), ("5", "C2", None)]
    df = spark.createDataFrame(rows, "OrderID string, CustomerID string, Product string")
    out = {r["OrderID"]: r["Product"] for r in cleaning.impute_group_mode(df).collect()}
    assert out == {"1": "b", "2": "a", "3": "a", "4": None, "5": None}


def test_collinear_pairs_fall_as_well_as_rise(spark):
    df = spark.createDataFrame([(i, 100 - 3 * i, i * i % 7, 4) for i in range(28)], "rise long, fall long, wave long, flat long")
    pairs = correlation.collinear_pairs(df, df.columns).collect()
    assert [({r["feature_a"], r["feature_b"]}, r["correlation"]) for r in pairs] == [({"rise", "fall"}, -1.0)]
    whole = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in correlation.correlation_matrix(df, ["rise", "flat"]).collect()}
    assert whole[("rise", "flat")] is None


def test_rules_report_each_breach(spark):
    rules = [contracts.ColumnRule("ItemsInCart", "numeric", min_value=1.0, max_value=50.0)]
    checks = lambda values, name="ItemsInCart": sorted(
        r["check"] for r in contracts.validate(spark.createDataFrame([(v,) for v in values], f"{name} long"), rules).collect())
    assert checks([1, 50]) == [] and checks([0, 7]) == ["min_bound"] and checks([51, None]) == ["max_bound", "nullability"]
    assert checks([3], "Basket") == ["presence"]


def test_scaler_applies_to_later_rows(spark):
    df = spark.createDataFrame([(float(x),) for x in (2, 4, 4, 4, 5, 5, 7, 9)], "x double")  # mean 5, deviation 2
    scaled, fitted = scaling.standardize(df, ["x"])
    assert sorted(r["x"] for r in scaled.collect()) == pytest.approx([-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2])
    assert fitted.transform(spark.createDataFrame([(11.0,)], "x double")).first()["x"] == pytest.approx(3.0)


def test_mask_is_exact_and_stable(spark):
    df = spark.createDataFrame([(f"O{i}", None if i % 10 == 0 else float(i)) for i in range(200)],
                               "OrderID string, UnitPrice double")
    a = cleaning.mask_at_random(df).collect()
    b = cleaning.mask_at_random(df.repartition(5)).collect()
    assert sum(r["masked"] for r in a) == math.floor(0.15 * 180)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r["original"] is not None for r in a if r["masked"] == 1)
