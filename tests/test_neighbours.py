"""Nearest neighbours with missing coordinates, equal points and ties, against all pairs in plain Python."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from basketlens.operators import neighbors
from basketlens.operators.neighbors import _nearest_in_block, knn


def brute(queries, donors, k, exclude_self=False):
    out = {}
    for q, *x in queries:
        near = []
        for p, *y in donors:
            both = [(a - b) ** 2 for a, b in zip(x, y) if a is not None and b is not None]
            if both and not (exclude_self and p == q):
                near.append((round(math.sqrt(len(x) / len(both) * sum(both)), 9), p))
        for rank, (dist, p) in enumerate(sorted(near)[:k], 1):
            out[q, rank] = (p, dist)
    return out


@pytest.mark.parametrize("exclude_self", [False, True])
def test_equals_all_pairs(spark, exclude_self):
    rng = random.Random(11)
    # Few different quantities and carts, so that most lines without a total tie; one far-out total.
    point = lambda i: (i, *(None if rng.random() < 0.2 else float(v) for v in (
        rng.randint(1, 4), rng.randint(1, 6), rng.choice([10, 10, 25, rng.randint(1, 900), 50_000 if i == 3 else 5]))))
    donors = [point(i) for i in range(1200)]
    queries = donors[:150] if exclude_self else [point(i) for i in range(5000, 5150)]
    q = spark.createDataFrame(queries, "qid long, a double, b double, c double")
    d = spark.createDataFrame(donors, "did long, a double, b double, c double")
    got = {(r["qid"], r["rank"]): (r["did"], r["distance"]) for r in knn(q, d, ["a", "b", "c"], 5, exclude_self=exclude_self).collect()}
    assert got == brute(queries, donors, 5, exclude_self)


@pytest.mark.parametrize("sent_whole", [0, 200_000])
def test_far_out_queries_need_no_wider_cells(spark, monkeypatch, sent_whole):
    monkeypatch.setattr(neighbors, "SENT_WHOLE", sent_whole, raising=False)
    rounds, one_round = [], neighbors._round
    monkeypatch.setattr(neighbors, "_round", lambda *args: rounds.append(args) or one_round(*args))
    donors = [(i, float(i % 40), float(i // 40)) for i in range(1600)]
    queries = [(1, -30.0, 7.2), (2, 20.3, 95.0), (3, 12.1, 12.4), (4, 70.0, 70.5)]
    q = spark.createDataFrame(queries, "qid long, a double, b double")
    d = spark.createDataFrame(donors, "did long, a double, b double")
    got = {(r["qid"], r["rank"]): (r["did"], r["distance"]) for r in knn(q, d, ["a", "b"], 5).collect()}
    assert got == brute(queries, donors, 5)
    assert len(rounds) == 1


def test_no_shared_coordinate_and_no_donor(spark):
    q = spark.createDataFrame([(1, 1.0, None), (2, None, None)], "qid long, a double, b double")
    d = spark.createDataFrame([(7, None, 2.0)], "did long, a double, b double")
    assert knn(q, d, ["a", "b"], 3).count() == 0
    assert knn(q, d.where("did > 7"), ["a", "b"], 3).count() == 0
    assert knn(q.where("qid > 7"), d, ["a", "b"], 3).count() == 0


def test_only_nearest_donors_of_a_block_become_rows():
    rng = np.random.default_rng(5)
    queries = pd.DataFrame({"_qkey": [str(i) for i in range(40)], "_x0": rng.normal(size=40), "_x1": rng.normal(size=40), "_b0": 1, "_b1": 1})
    donors = pd.DataFrame({"_dkey": [str(i) for i in range(900)], "_s": 3, "_cnt": 1, "_p0": rng.normal(size=900), "_p1": rng.normal(size=900),
                           "_b0": rng.integers(0, 4, 900), "_b1": 1})
    for around in (False, True):
        pairs = _nearest_in_block(["_x0", "_x1"], 5, around)(queries, donors)
        usable = donors[donors["_b0"] < 3] if around else donors
        wanted = set()
        for q in queries.itertuples():
            away = np.hypot(usable["_p0"] - q._2, usable["_p1"] - q._3)
            wanted |= {(q._1, d) for d in usable["_dkey"][away.nsmallest(5).index]}
        assert set(zip(pairs["_qkey"], pairs["_dkey"])) == wanted and len(pairs) == 200
