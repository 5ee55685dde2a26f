"""Applying an order change feed (upserts and deletes) to the current order lines.

Per order, changes apply in (ChangedAt, ChangeID) order whatever their arrival order. Because
an upsert only ever replaces a field with a non-NULL value, the result of the sequential
fold is: each field's last non-NULL value, the order gone if any delete exists (later changes
to a deleted order are ignored), and TotalPrice recomputed from the final quantity and price
when either was set. All three are plain aggregates per OrderID, combined map-side, so
re-delivered and late changes need no per-order sort and applying the feed twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.core import missing_as_null, round_half_even

UPDATABLE = ["OrderStatus", "Quantity", "UnitPrice", "CouponCode"]


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per OrderID: last non-NULL value of each updatable field, whether deleted, whether Q/UP were set."""
    u = updates.dropDuplicates().withColumn("UnitPrice", missing_as_null("UnitPrice"))
    order_key = F.struct("ChangedAt", "ChangeID")
    ups = F.col("Op") == F.lit("upsert")
    aggs = [F.max(F.when(ups & F.col(c).isNotNull(), F.struct(order_key.alias("k"), F.col(c).alias("v"))))
            .alias(f"_last_{c}") for c in UPDATABLE]
    return u.groupBy("OrderID").agg(
        *aggs,
        F.max(F.when(F.col("Op") == F.lit("delete"), F.lit(1)).otherwise(F.lit(0))).alias("_deleted"),
    )


def with_changes(orders: DataFrame) -> DataFrame:
    """Orders with the fields that their last changes set, and the total price that follows from them."""
    new_vals = {c: F.coalesce(F.col(f"_last_{c}.v"), F.col(c)) for c in UPDATABLE}
    set_qp = F.col("_last_Quantity").isNotNull() | F.col("_last_UnitPrice").isNotNull()
    q, p = new_vals["Quantity"], new_vals["UnitPrice"]
    total = F.when(set_qp & q.isNotNull() & p.isNotNull(), round_half_even(q.cast("double") * p, 2)).otherwise(
        F.col("TotalPrice"))
    return orders.withColumns({**new_vals, "TotalPrice": total})


def apply_changes(current: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged current lines, quarantined changes for unknown orders)."""
    ch = latest_changes(updates)
    merged = current.join(ch, "OrderID", "left").where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    out = with_changes(merged).select(*current.columns)
    orphans = updates.dropDuplicates().join(current.select("OrderID"), "OrderID", "left_anti")
    return out, orphans
