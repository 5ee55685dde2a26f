"""The order table kept up to date in place: order lines and the change feed, taken in as they arrive.

Per order the table holds the latest loaded line and, for each field that changes may set, the last change that set it.
Both only ever move forward, by load time and by change time, so late, repeated and out-of-order arrivals end in the same
state, and a batch that is taken in twice does nothing the second time. Changes for orders that no line has named yet wait
in the table: they are quarantined, and apply once the order is loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.changes import UPDATABLE, latest_changes, with_changes
from basketlens.sources import snapshots
from basketlens.sources.tables import ALL_COLUMNS, ORDER_LINE_SCHEMA, current_lines

_TYPES = {f.name: f.dataType for f in ORDER_LINE_SCHEMA}
_MOMENT = T.StructType([T.StructField("ChangedAt", T.TimestampNTZType()), T.StructField("ChangeID", T.LongType())])
_CHANGE = T.StructType([T.StructField("ChangedAt", T.TimestampNTZType()), T.StructField("ChangeID", T.LongType()),
                        T.StructField("Op", T.StringType()), T.StructField("IngestedAt", T.TimestampNTZType()),
                        *[T.StructField(c, _TYPES[c]) for c in UPDATABLE]])
STATE = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("line", T.StructType([T.StructField("LoadedAt", T.TimestampNTZType()), *[
        T.StructField(c, _TYPES[c]) for c in ALL_COLUMNS if c not in ("OrderID", "LoadedAt")]])),
    *[T.StructField(f"_last_{c}", T.StructType([T.StructField("k", _MOMENT), T.StructField("v", _TYPES[c])])) for c in UPDATABLE],
    T.StructField("_deleted", T.IntegerType()),
    T.StructField("waiting", T.ArrayType(_CHANGE)),
])
ORDERS_PER_BUCKET = 1_000_000


def _as_state(rows: DataFrame) -> DataFrame:
    return rows.select("OrderID", *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                    for f in STATE.fields[1:]])


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One state per order from several: the later line, the later change of each field, deleted if any says so."""
    merged = reduce(DataFrame.unionByName, parts).groupBy("OrderID").agg(
        *[F.max(f.name).alias(f.name) for f in STATE.fields[1:-1]], F.array_distinct(F.flatten(F.collect_list("waiting"))).alias("waiting"))
    return merged.withColumn("waiting", F.when(F.col("line").isNull(), F.array_sort("waiting")))


def take_in(spark: SparkSession, target: str, lines: DataFrame | None = None, updates: DataFrame | None = None) -> DataFrame:
    """Bring the table at ``target`` up to date with new order lines and changes; returns its state (columns ``STATE``).

    ``updates`` may be the whole feed: what arrived before the last change already taken in is skipped. After a stop, the same
    call goes on from the last complete step.
    """
    before = snapshots.latest(spark, target)
    parts, mark = [], before.mark
    if lines is not None:
        latest = current_lines(lines, ALL_COLUMNS).where("OrderID IS NOT NULL")
        parts.append(_as_state(latest.select("OrderID", F.struct(*[f.name for f in STATE["line"].dataType]).alias("line"))))
    if updates is not None:
        updates = updates.where("OrderID IS NOT NULL")
        new = updates if mark is None else updates.where((F.col("IngestedAt") >= F.lit(mark).cast("timestamp_ntz")) | F.col("IngestedAt").isNull())
        mark = updates.agg(F.max("IngestedAt").cast("string")).first()[0] or mark
        waiting = new.groupBy("OrderID").agg(F.collect_set(F.struct(*[f.name for f in _CHANGE])).alias("waiting"))
        parts.append(_as_state(latest_changes(new).join(waiting, "OrderID")))
    arrived = reduce(DataFrame.unionByName, parts)
    buckets = before.buckets or -(-max(arrived.count(), 1) // ORDERS_PER_BUCKET)
    touched = snapshots.touched_buckets(arrived, "OrderID", buckets)
    if touched:
        state = _merged([*parts, snapshots.read_snapshot(spark, target, before, STATE, touched)])
        before = snapshots.commit(spark, target, state, "OrderID", buckets, before, touched, mark)
    return snapshots.read_snapshot(spark, target, before, STATE)


def current_orders(state: DataFrame) -> DataFrame:
    """The surviving orders with all their changes applied."""
    known = state.where("line IS NOT NULL AND coalesce(_deleted, 0) = 0")
    return with_changes(known.select("OrderID", "line.*", *[f"_last_{c}" for c in UPDATABLE])).select(*ALL_COLUMNS)


def unknown_changes(state: DataFrame) -> DataFrame:
    """Quarantine: changes whose order no line has named yet."""
    return state.where("line IS NULL").select("OrderID", F.inline("waiting"))
