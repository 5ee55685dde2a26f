"""One order table from several sales channels: the channel that comes first wins, and categories get one spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.changes import apply_changes
from basketlens.sources.tables import CATEGORY_COLUMNS, ORDER_COLUMNS, normalise_missing


def first_channel(channels: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per OrderID, from the first channel that has it, and there the row with the greatest ``version``.

    Each channel has the order columns, SourceFile and a ``version`` of one type. Adds ``Channel``.
    """
    rest = ["SourceFile", *[c for c in ORDER_COLUMNS if c != "OrderID"]]
    rows = [df.select("OrderID", F.struct(F.lit(-i).alias("rank"), "version", F.lit(name).alias("Channel"), *rest).alias("row"))
            for i, (name, df) in enumerate(channels)]
    best = reduce(DataFrame.unionByName, rows).groupBy("OrderID").agg(F.max("row").alias("row"))
    return best.select("OrderID", *[f"row.{c}" for c in ["Channel", *rest]])


def _spelling(column: str, allowed: list[str]) -> Column:
    text = F.trim(F.col(column))
    text = F.when(text != "", text)
    known = {}
    for value in allowed:
        known.setdefault(value.lower(), value)
    if not known:
        return text
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.coalesce(F.element_at(table, F.lower(text)), text)


def unify_categories(orders: DataFrame, rules: DataFrame, rule_set: str = "raw") -> DataFrame:
    """Category values without outer spaces, and in the spelling of the first allowed value that differs only in case.

    Values outside the allowed ones stay, empty ones become null. ``rules`` is the small table of data-contract rules.
    """
    rows = rules.where((F.col("RuleSet") == rule_set) & F.col("ColumnName").isin(CATEGORY_COLUMNS) & F.col("AllowedValues").isNotNull())
    allowed = {c: [] for c in CATEGORY_COLUMNS}
    for row in rows.select("ColumnName", "AllowedValues").collect():
        allowed[row["ColumnName"]] += [v for v in row["AllowedValues"] if v is not None]
    return orders.withColumns({c: _spelling(c, values) for c, values in allowed.items()})


def consolidate(lines: DataFrame, exports: DataFrame, files: DataFrame, updates: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one current row per order from all channels with all changes applied, changes for orders that no channel knows).

    ``lines`` are versions by LoadedAt, ``exports`` and ``files`` typed lines with SourceFile or FileName and their number.
    """
    order = lambda moment, file, line: F.struct(moment.alias("moment"), file.alias("file"), line.cast("long").alias("line"))
    none = lambda kind: F.lit(None).cast(kind)
    channels = [
        ("daily", lines.withColumn("version", order(F.col("LoadedAt"), none("string"), none("long")))),
        ("export", exports.where("OrderID IS NOT NULL").withColumn(
            "version", order(none("timestamp_ntz"), F.col("SourceFile"), F.col("LineNo")))),
        ("drop", files.where("OrderID IS NOT NULL").withColumnRenamed("FileName", "SourceFile").withColumn(
            "version", order(none("timestamp_ntz"), F.col("SourceFile"), F.col("RowNo"))))]
    orders, unknown = apply_changes(normalise_missing(first_channel(channels)), updates)
    return unify_categories(orders, rules).select("OrderID", "Channel", "SourceFile", *ORDER_COLUMNS[1:]), unknown
