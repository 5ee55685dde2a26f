"""Table access and the "current order lines" view that almost every job starts from.

Raw order lines arrive from daily workbook loads: a file may be loaded twice (exact repeats)
and an order may be re-sent later with a new status. The current view keeps, per OrderID,
the row with the greatest LoadedAt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.core import missing_as_null

ORDER_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("OrderID", T.StringType()),
    ("Date", T.TimestampNTZType()),
    ("CustomerID", T.StringType()),
    ("Product", T.StringType()),
    ("Quantity", T.LongType()),
    ("UnitPrice", T.DoubleType()),
    ("ShippingAddress", T.StringType()),
    ("PaymentMethod", T.StringType()),
    ("OrderStatus", T.StringType()),
    ("TrackingNumber", T.StringType()),
    ("ItemsInCart", T.LongType()),
    ("CouponCode", T.StringType()),
    ("ReferralSource", T.StringType()),
    ("TotalPrice", T.DoubleType()),
]
ORDER_COLUMNS = [n for n, _ in ORDER_LINE_FIELDS]
LOAD_COLUMNS = ["LoadedAt", "SourceFile"]
ALL_COLUMNS = ORDER_COLUMNS + LOAD_COLUMNS
ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ORDER_LINE_FIELDS]
    + [T.StructField("LoadedAt", T.TimestampNTZType(), True), T.StructField("SourceFile", T.StringType(), True)]
)
NUMERIC_COLUMNS = ["Quantity", "UnitPrice", "ItemsInCart", "TotalPrice"]
DOUBLE_COLUMNS = ["UnitPrice", "TotalPrice"]
CATEGORY_COLUMNS = ["Product", "PaymentMethod", "OrderStatus", "ReferralSource", "CouponCode"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def latest_version(df: DataFrame, key: str = "OrderID", version: str = "LoadedAt",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    A hash aggregate with ``max_by`` rather than a window: partial aggregation collapses
    repeats before the shuffle and no per-key sort is needed. Only ``columns`` travel.
    """
    cols = [c for c in (columns if columns is not None else df.columns) if c not in (key,)]
    if version not in cols:
        cols.append(version)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_row")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def normalise_missing(df: DataFrame, columns: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Fold NaN into NULL so that "missing" has one representation downstream."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: missing_as_null(c) for c in present}) if present else df


def current_lines(order_lines: DataFrame, columns: Sequence[str] | None = None,
                  keep_nan: bool = False) -> DataFrame:
    """Latest version of every order line, NaN read as missing unless ``keep_nan``.

    Pass ``columns`` to carry only what a job needs through the de-duplication shuffle;
    the scan then reads only those columns (plus OrderID and LoadedAt).
    """
    wanted = list(columns) if columns is not None else list(ALL_COLUMNS)
    for c in ("OrderID",):
        if c not in wanted:
            wanted.insert(0, c)
    scan_cols = list(dict.fromkeys(wanted + ["LoadedAt"]))
    cur = latest_version(order_lines.select(*scan_cols), "OrderID", "LoadedAt", scan_cols)
    cur = cur.select(*wanted)
    return cur if keep_nan else normalise_missing(cur)


def load_current_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None,
                       keep_nan: bool = False) -> DataFrame:
    return current_lines(read_table(spark, tables_dir, "order_lines"), columns, keep_nan)
