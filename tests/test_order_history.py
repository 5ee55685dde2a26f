"""Order history against a brute-force query, with versions that change customer and date and load before the order's own date."""

import datetime as dt
import random

import pytest

from basketlens.jobs import customers
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("seed", [3, 4])
def test_history_of_restless_orders(spark, tmp_path, seed):
    pick, start = random.Random(seed), dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=pick.randrange(6000))
    rows = [(str(order), pick.choice(["a", "a", "b", None]), moment() if pick.random() > 0.05 else None, moment() + dt.timedelta(microseconds=order * 4 + k),
             pick.choice(["Returned", "Shipped", None]), pick.choice([1.25, float("nan"), None, 7.1]), 1.0)
            for order in range(250) for k in range(pick.choice([1, 1, 2, 3]))]
    lines = spark.createDataFrame(rows + rows[:30], "OrderID string, CustomerID string, Date timestamp_ntz, LoadedAt timestamp_ntz, "
                                                    "OrderStatus string, TotalPrice double, UnitPrice double")
    lines.toPandas().to_parquet(tmp_path / "order_lines.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    assert_same(customers.order_history_features(spark, str(tmp_path)), duck(str(tmp_path), customers.ORDER_HISTORY_FEATURES_SQL))
