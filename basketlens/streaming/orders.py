"""Streaming upkeep of current order lines and of figures derived from them.

Source: Parquet files of order lines arriving in a landing folder (file stream source,
explicit schema). Each micro-batch goes through ``foreachBatch``:

* **Current lines** live in a table bucketed by a hash of OrderID. A batch keeps its latest
  row per order, reads only the buckets it touches, keeps the greater LoadedAt per order and
  rewrites those buckets (dynamic partition overwrite). Replaying a batch gives the same
  table, and an older row never replaces a newer one, whatever the arrival order.
* **Monthly distinct orders** are kept as delta rows (+1 for an order's new month, -1 for the
  month of the version it replaced). The deltas of a batch are written, under its batch id,
  *before* the current-lines table changes; a replayed batch reuses them. The month table is
  the sum of all deltas, so no order is counted twice across restarts.
* **Customer totals** are recomputed for the customers a batch touched (old and new owner of
  each changed order) from the updated current lines and upserted by customer bucket. Who was
  touched is also written before the current lines change, so a replayed batch still knows an
  order's old owner. A customer left without orders stays as a row of zeros that readers don't see.

Progress is tracked by the stream checkpoint in the shared folder; ``availableNow`` runs
process everything that has arrived and stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.core import is_return, missing_as_null
from basketlens.operators.ranking import range_cuts
from basketlens.sources.tables import ALL_COLUMNS, ORDER_LINE_SCHEMA, latest_version

N_BUCKETS = 64
BATCHES = 8


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def bucket_of(key: str, n: int = N_BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")


def stage_arrivals(spark: SparkSession, order_lines: DataFrame, landing: str, n_slices: int = 8) -> int:
    """Write order lines into ``landing`` in LoadedAt order, one write per load-time slice.

    Slices follow approximate LoadedAt quantiles; writing them one after another gives the file
    stream its arrival order. Returns the number of slices written.
    """
    # Load time as microseconds: only used to cut the arrivals into ordered slices.
    t = F.unix_micros(F.col("LoadedAt").cast("timestamp")).cast("double")
    cuts = range_cuts(order_lines.select(t.alias("t")), "t", n_slices)
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(lo))
        if hi is not None:
            cond = cond & (t < F.lit(hi))
        order_lines.where(cond).write.mode("append").parquet(landing)
    return len(bounds) - 1


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, by default in batches of an eighth of its files, but four at least.

    Each batch rewrites the buckets it touches, so the number of batches must not grow with the files.
    """
    if files_per_batch is None:
        arrived = len(spark.read.schema(ORDER_LINE_SCHEMA).parquet(landing).inputFiles())
        files_per_batch = max(4, -(-arrived // BATCHES))
    return (spark.readStream.schema(ORDER_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(landing))


def set_aside(rows: DataFrame, target: str) -> DataFrame:
    """The rows, written beside ``target`` and read back, so that the files they came from can be overwritten.

    Parquet takes a fraction of the space of a checkpoint's serialised rows.
    """
    path = f"{target}_next/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def upsert_current(spark: SparkSession, batch: DataFrame, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a batch into the bucketed current-lines table.

    Returns (previous rows of the batch's orders, batch rows that win, merged rows of the touched
    buckets). Everything is read and materialised before the caller overwrites the buckets.
    """
    updates = latest_version(batch.select(*ALL_COLUMNS)).withColumn("_bucket", bucket_of("OrderID")).persist()
    buckets = [r[0] for r in updates.select("_bucket").distinct().collect()]
    if path_exists(spark, target):
        existing = spark.read.parquet(target).where(F.col("_bucket").isin(*buckets))
    else:
        existing = spark.createDataFrame([], updates.schema)
    existing = existing.select(*ALL_COLUMNS, "_bucket")
    # Rows are dealt by bucket, so that one task writes a bucket's file, and merged without being moved again.
    merged = existing.unionByName(updates).repartition("_bucket").groupBy("_bucket", "OrderID").agg(
        F.max_by(F.struct(*[c for c in ALL_COLUMNS if c != "OrderID"]), "LoadedAt").alias("_row")).select("OrderID", "_row.*", "_bucket")
    before = existing.join(updates.select("OrderID"), "OrderID", "left_semi")
    winners = (updates.join(existing.select("OrderID", F.col("LoadedAt").alias("_old")), "OrderID", "left")
                      .where(F.col("_old").isNull() | (F.col("LoadedAt") > F.col("_old"))).drop("_old"))
    return before, winners.persist(), set_aside(merged, target)


def write_buckets(df: DataFrame, target: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(target))


def month_deltas(before: DataFrame, winners: DataFrame) -> DataFrame:
    """+1 for each winner's month, -1 for the month of the version it replaced (NULL dates ignored)."""
    old = (before.join(winners.select("OrderID"), "OrderID", "left_semi")
                 .where(F.col("Date").isNotNull()).select(F.last_day("Date").alias("month_end"), F.lit(-1).alias("d")))
    new = winners.where(F.col("Date").isNotNull()).select(F.last_day("Date").alias("month_end"), F.lit(1).alias("d"))
    return old.unionByName(new).groupBy("month_end").agg(F.sum("d").cast("bigint").alias("delta"))


def customer_totals(current: DataFrame) -> DataFrame:
    c = current.where(F.col("CustomerID").isNotNull())
    return c.groupBy("CustomerID").agg(
        F.count(F.lit(1)).cast("bigint").alias("TotalOrders"),
        F.coalesce(F.sum(missing_as_null("TotalPrice")), F.lit(0.0)).alias("TotalSpend"),
        F.sum(is_return("OrderStatus")).cast("bigint").alias("Returns"),
        F.min("Date").alias("FirstOrderDate"), F.max("Date").alias("LastOrderDate"))


def run_stream(spark: SparkSession, landing: str, work: str, months: bool = False, customers: bool = False,
               files_per_batch: int | None = None) -> None:
    """Process everything in ``landing`` (availableNow), maintaining the tables under ``work``."""
    target = f"{work}/current_lines"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        delta_path = f"{work}/month_deltas/batch={batch_id}"
        if batch.isEmpty():
            return
        before, winners, merged = upsert_current(spark, batch, target)
        if months and not committed(spark, delta_path):
            month_deltas(before, winners).write.mode("overwrite").parquet(delta_path)
        touched_path = f"{work}/touched_customers/batch={batch_id}"
        if customers and not committed(spark, touched_path):
            (before.select("CustomerID").unionByName(winners.select("CustomerID")).where(F.col("CustomerID").isNotNull())
             .distinct().write.mode("overwrite").parquet(touched_path))
        write_buckets(merged, target)
        if customers:
            touched = spark.read.parquet(touched_path).select("CustomerID").withColumn("_cb", bucket_of("CustomerID"))
            cbuckets = [r[0] for r in touched.select("_cb").distinct().collect()]
            current = spark.read.parquet(target)
            fresh = customer_totals(current.join(touched.select("CustomerID"), "CustomerID", "left_semi"))
            fresh = touched.select("CustomerID").join(fresh, "CustomerID", "left").fillna(0, ["TotalOrders", "TotalSpend", "Returns"])
            ctable = f"{work}/customer_totals"
            old = (spark.read.parquet(ctable).where(F.col("_cb").isin(*cbuckets))
                   .join(touched.select("CustomerID"), "CustomerID", "left_anti").drop("_cb")
                   if path_exists(spark, ctable) else fresh.limit(0))
            new_rows = set_aside(old.unionByName(fresh).withColumn("_cb", bucket_of("CustomerID")), ctable)
            (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                     .partitionBy("_cb").parquet(ctable))
        winners.unpersist()

    q = (read_arrivals(spark, landing, files_per_batch).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def current_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/current_lines").select(*ALL_COLUMNS)


def month_table(spark: SparkSession, work: str) -> DataFrame:
    d = spark.read.parquet(f"{work}/month_deltas")
    return (d.groupBy("month_end").agg(F.sum("delta").cast("bigint").alias("n_orders"))
             .where(F.col("n_orders") > 0))


def customer_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/customer_totals").where("TotalOrders > 0").drop("_cb")


def run_scoring_stream(spark: SparkSession, landing: str, work: str, model, prep, model_name: str,
                       files_per_batch: int | None = None) -> None:
    """Score arriving lines with a fitted model and keep, per order, the score of its latest row.

    The model and its feature statistics (threshold, vocabulary, medians, scaler) are applied
    unchanged; rows without a Date get NULL scores. Scores are upserted by OrderID bucket.
    """
    target = f"{work}/scores"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        latest = latest_version(batch.select(*ALL_COLUMNS))
        dated = latest.where(F.col("Date").isNotNull())
        scored = model.score(prep.transform(dated))
        rows = (latest.select("OrderID", "LoadedAt").join(scored, "OrderID", "left")
                      .select("OrderID", "LoadedAt", F.lit(model_name).alias("model"), "Score",
                              F.col("Predicted").cast("int").alias("Predicted"))
                      .withColumn("_bucket", bucket_of("OrderID")))
        buckets = [r[0] for r in rows.select("_bucket").distinct().collect()]
        old = (spark.read.parquet(target).where(F.col("_bucket").isin(*buckets))
               if path_exists(spark, target) else rows.limit(0))
        both = old.unionByName(rows)
        keep = latest_version(both, "OrderID", "LoadedAt", ["LoadedAt", "model", "Score", "Predicted", "_bucket"])
        write_buckets(set_aside(keep, target), target)

    q = (read_arrivals(spark, landing, files_per_batch).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
