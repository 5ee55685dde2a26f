"""Ranks, running sums and order statistics over many ranges, against plain Python."""

import random

import numpy as np
import pytest

from basketlens.operators.ranking import global_rank, running_sums
from basketlens.operators.stats import order_statistics, quantiles


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 0.5, rng.random()]), rng.randrange(5)) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "id long, model string, score double, n long").repartition(5)


@pytest.mark.parametrize("n_ranges", [1, 7])
@pytest.mark.parametrize("ascending", [True, False])
def test_running_sums_over_ranges(scored, n_ranges, ascending):
    rows, df = scored
    got = {r["id"]: r["cum_n"] for r in running_sums(
        df, ["model"], [("score", ascending), ("id", True)], ["n"], n_ranges=n_ranges).collect()}
    sign = 1 if ascending else -1
    want, sums = {}, {}
    # Missing scores come first in ascending and last in descending order.
    for i, model, _, n in sorted(rows, key=lambda r: (sign * (r[2] is not None), sign * (r[2] or 0), r[0])):
        want[i] = sums[model] = sums.get(model, 0) + n
    assert got == want


def test_earlier_rows_only(scored):
    rows, df = scored
    got = {r["id"]: r["before_n"] for r in running_sums(
        df, [], [("id", True)], ["n"], prefix="before_", inclusive=False, n_ranges=4).collect()}
    assert got == {r[0]: sum(x[3] for x in rows[:r[0]]) for r in rows}


def test_rank_of_equal_lead_values_and_plan_size(spark):
    df = spark.range(5000).selectExpr("id", "1 AS same")
    ranked = global_rank(df, [("same", True), ("id", False)], n_ranges=50)
    assert {r["id"]: r["rank"] for r in ranked.collect()} == {i: 5000 - i for i in range(5000)}
    few = global_rank(df, [("same", True), ("id", False)], n_ranges=5)
    plan = lambda d: len(d._jdf.queryExecution().optimizedPlan().toString())
    assert plan(ranked) < plan(few) + 200  # more ranges don't make the plan longer


def test_order_statistics_search(spark):
    rng = np.random.default_rng(5)
    # Half of the values are equal, and the others are all different.
    values = np.concatenate([np.full(20_000, 1.5), rng.lognormal(size=20_000)])
    df = spark.createDataFrame([(float(v), float(-v) if i % 3 else None) for i, v in enumerate(values)], "x double, y double")
    xs, ys = np.sort(values), np.sort([-v for i, v in enumerate(values) if i % 3])
    at = [0, 1, 10_000, 20_000, 33_333, 39_999]
    got = order_statistics(df, {"x": at, "y": [0, 13_000, len(ys) - 1]}, rows_to_sort=50, accuracy=100)
    assert got == {("x", r): xs[r] for r in at} | {("y", r): ys[r] for r in (0, 13_000, len(ys) - 1)}


def test_quantiles_of_many_distinct_values_equal_the_direct_ones(spark):
    df = spark.range(30_000).selectExpr("sqrt(id) * 1.1 AS x", "CAST(id % 7 AS double) AS y", "CAST(NULL AS double) AS z")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    direct = quantiles(df, ["x", "y", "z"], probs)
    assert quantiles(df, ["x", "y", "z"], probs, distinct_in_task=100) == direct
    assert direct["z"] == [None] * 5
