"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

Each job that has an exactly stated answer carries a reference query as a module constant;
the tests run it in DuckDB over the same Parquet tables and compare with the Spark result.
"""

# Current order lines exactly as loaded: per OrderID the row with the greatest LoadedAt.
CURRENT_RAW_CTE = """cur_raw AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY LoadedAt DESC) = 1
)"""

# The same with NaN read as missing.
CURRENT_CTE = CURRENT_RAW_CTE + """,
cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
    CASE WHEN isnan(TotalPrice) THEN NULL ELSE TotalPrice END AS TotalPrice)
  FROM cur_raw
)"""


def with_current(body: str) -> str:
    """Prefix a query with the current-lines CTEs (``cur`` and ``cur_raw``).

    A body that starts with ``, name AS (...)`` adds further CTEs before its SELECT.
    """
    return f"WITH {CURRENT_CTE}\n{body.lstrip(chr(10))}"
