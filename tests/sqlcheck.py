"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = sorted(rows_of(got), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or (x is None and y is None), (a, b)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    n = 10 if len(str(x)) == 10 or len(str(y)) == 10 else 26
                    assert str(x)[:n] == str(y)[:n], (a, b)
                else:
                    assert x == y, (a, b)
