"""Approximate jobs stay within their stated error bounds on the test tables."""

import os

import duckdb
import pytest

from basketlens.jobs import orders, profiling
from basketlens.sources.sql import with_current


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["month_end"]: (r["n_lines"], r["customers_approx"])
           for r in profiling.approx_distinct_customers(spark, d).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{d}/order_lines.parquet')")
    exact = con.execute(with_current(
        "SELECT last_day(Date) AS m, count(*) AS n, count(DISTINCT CustomerID) AS c FROM cur "
        "WHERE Date IS NOT NULL AND CustomerID IS NOT NULL GROUP BY 1")).fetchall()
    assert len(got) == len(exact)
    for m, n, c in exact:
        lines, est = got[m]
        assert lines == n
        assert est == c if c <= 100 else abs(est - c) <= 0.05 * c


def test_approx_median_rank_tolerance(spark, data_root):
    from pyspark.sql import functions as F
    from basketlens.sources.tables import load_current_lines
    d = os.path.join(data_root, "sf0.01")
    cur = load_current_lines(spark, d, ["OrderID", "UnitPrice"])
    known = sorted(r[0] for r in cur.where(F.col("UnitPrice").isNotNull()).select("UnitPrice").collect())
    missing = {r[0] for r in cur.where(F.col("UnitPrice").isNull()).select("OrderID").collect()}
    fills = {r["UnitPrice"] for r in orders.approx_median_impute(spark, d).collect() if r["OrderID"] in missing}
    assert len(fills) == 1
    m = fills.pop()
    n = len(known)
    target = 0.5 * (n - 1)
    ranks = [i for i, v in enumerate(known) if v == m]
    assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n
