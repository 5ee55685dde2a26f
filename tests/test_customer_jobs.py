"""Filling categories by route, placing new customers, and the customer table built through CSV files."""

import os
from basketlens.operators import customers
from basketlens.operators.placement import Segments


def test_nearest_segment_and_ties(spark):
    known = spark.createDataFrame([(0.0, 5.0, 2), (2.0, 5.0, 2), (8.0, 5.0, 1), (10.0, 5.0, 1), (None, 5.0, 1)], "a double, b double, Cluster int")
    segments = Segments.fit(known, ["a", "b"])
    deviation = 17 ** 0.5  # of 0, 2, 8 and 10, around 5; the missing figure counts as 5
    assert segments.scale["b"] == (5.0, 0.0)
    placed = segments.place(spark.createDataFrame([("p", 1.0, 99.0), ("q", 9.0, 0.0), ("r", None, None)], "id string, a double, b double"))
    got = {r.id: (r.Cluster, round(r.distance * deviation, 6)) for r in placed.collect()}
    assert got == {"p": (2, 0.0), "q": (1, round(9 - 23 / 3, 6)), "r": (1, round(23 / 3 - 5, 6))}
    even = Segments(["a"], {"a": (0.0, 1.0)}, {3: [1.0], 1: [-1.0]})
    assert even.place(spark.createDataFrame([(0.0,)], "a double")).first().Cluster == 1


def test_rollup_reads_each_line_once(spark):
    """Distinct products and payment methods are counted without a copy of every line for each of them."""
    schema = ("CustomerID string, Date timestamp_ntz, Product string, PaymentMethod string, Quantity long, UnitPrice double, "
              "ItemsInCart long, TotalPrice double, CouponCode string, OrderStatus string")
    line = lambda product, payment: ("c1", None, product, payment, 1, 2.0, 1, 2.0, None, "Shipped")  # made-up lines
    rows = spark.createDataFrame([line("Desk", "Card"), line("desk", None), line("Desk", "Card"), line(None, None)], schema)
    table = customers.features_as_of(rows, 5.0, None)
    got = table.first()
    assert (got["TotalOrders"], got["UniqueProducts"], got["UniquePaymentMethods"]) == (4, 2, 1)
    assert "Expand" not in table._jdf.queryExecution().toString()
