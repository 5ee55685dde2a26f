"""Typed loading of raw CSV export lines.

Every field arrives as text. Dates are accepted in exactly four layouts, numbers after
removing one leading ``$`` and thousands commas; anything else becomes NULL and the raw text
is kept in a quarantine table. Parsing is pure column expressions, so bad text never fails a
job and the work stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.snapshots import read_if_any
from basketlens.sources.tables import ORDER_COLUMNS, ORDER_LINE_FIELDS

EXPORT_SCHEMA = T.StructType([T.StructField("SourceFile", T.StringType()), T.StructField("LineNo", T.LongType())]
                             + [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])

# Accepted date layouts: (anchored pattern, group index of year, month, day, hour, minute, second).
DATE_LAYOUTS = [
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3, None, None, None)),
    (r"^(\d{2})/(\d{2})/(\d{4})$", (3, 1, 2, None, None, None)),
]
INTEGER_PATTERN = r"^[+-]?\d+(\.0)?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_date(text: Column) -> Column:
    """Trimmed text in one of the accepted layouts to timestamp_ntz; anything else NULL."""
    t = F.trim(text)
    out = F.lit(None).cast("timestamp_ntz")
    for pattern, groups in reversed(DATE_LAYOUTS):
        parts = [F.regexp_extract(t, pattern, g).cast("int") if g else F.lit(0) for g in groups]
        ts = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4],
                                      (parts[5] if groups[5] else F.lit(0)).cast("decimal(16,6)"))
        out = F.when(t.rlike(pattern) & (parts[5] < 60), ts).otherwise(out)
    return out


def _clean_number(text: Column) -> Column:
    t = F.trim(text)
    t = F.regexp_replace(t, r"^\$", "")
    return F.regexp_replace(t, r"(?<=\d),(?=\d)", "")


def parse_integer(text: Column) -> Column:
    t = _clean_number(text)
    return F.when(t.rlike(INTEGER_PATTERN), F.regexp_extract(t, r"^([+-]?\d+)", 1).try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    t = _clean_number(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_text(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t != F.lit(""), t)


def typed_value(name: str, dtype: T.DataType, text: Column) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return parse_date(text)
    if isinstance(dtype, T.LongType):
        return parse_integer(text)
    if isinstance(dtype, T.DoubleType):
        return parse_decimal(text)
    return parse_text(text)


def is_header(df_cols=ORDER_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in df_cols:
        cond = cond & (F.col(c) == F.lit(c))
    return F.coalesce(cond, F.lit(False))


def distinct_lines(exports: DataFrame) -> DataFrame:
    """One row per (SourceFile, LineNo) without stray header lines; a re-delivered file counts once."""
    return exports.where(~is_header()).dropDuplicates(["SourceFile", "LineNo"])


def typed_lines(lines: DataFrame) -> DataFrame:
    """SourceFile, LineNo and the fourteen order-line columns with their proper types."""
    return lines.select("SourceFile", F.col("LineNo").cast("bigint"),
                        *[typed_value(n, t, F.col(n)).alias(n) for n, t in ORDER_LINE_FIELDS])


def quarantine(lines: DataFrame) -> DataFrame:
    """(SourceFile, LineNo, column, raw) for every non-empty field that did not parse."""
    checks = [F.struct(F.lit(n).alias("column"), F.col(n).alias("raw"),
                       ((F.trim(F.col(n)) != F.lit("")) & typed_value(n, t, F.col(n)).isNull()).alias("bad"))
              for n, t in ORDER_LINE_FIELDS if not isinstance(t, T.StringType)]
    return (lines.select("SourceFile", F.col("LineNo").cast("bigint"), F.explode(F.array(*checks)).alias("_q"))
                 .where(F.col("_q.bad")).select("SourceFile", "LineNo", "_q.column", "_q.raw"))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw export CSV files read as text with an explicit all-string schema (no inference).

    Stray header lines inside files are kept as data and dropped by ``distinct_lines``.
    """
    return (spark.read.schema(TEXT_SCHEMA).option("header", False).option("escape", '"').csv(path)
                 .withColumn("SourceFile", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)))


def ingest_exports(spark: SparkSession, exports: DataFrame, target_dir: str) -> dict[str, str]:
    """Append new export files to a typed table and a quarantine table under ``target_dir``.

    Files already listed in the target's manifest are skipped, so a restart never loads a file twice. All files of one
    load share a numbered folder, so that many small files don't become as many folders. The manifest is written last:
    a load that was interrupted isn't in it, and the next run takes its number and rewrites it whole.
    """
    paths = {"orders": f"{target_dir}/orders", "quarantine": f"{target_dir}/quarantine",
             "manifest": f"{target_dir}/loaded_files"}
    loaded = read_if_any(spark, paths["manifest"], "SourceFile string, load int")
    load, new = 0, exports
    if loaded is not None:
        load = loaded.agg(F.coalesce(F.max("load") + 1, F.lit(0))).first()[0]
        new = exports.join(loaded.select(F.col("SourceFile").alias("_loaded")), F.col("SourceFile").eqNullSafe(F.col("_loaded")), "left_anti")
    lines = distinct_lines(new).persist()
    if load == 0 or not lines.isEmpty():
        for name, df in (("orders", typed_lines(lines)), ("quarantine", quarantine(lines))):
            df.write.mode("overwrite").parquet(f"{paths[name]}/load={load}")
        lines.select("SourceFile").distinct().withColumn("load", F.lit(load)).write.mode("append").parquet(paths["manifest"])
    lines.unpersist()
    return paths
