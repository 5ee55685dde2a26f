"""Streams stopped and resumed on the same checkpoint give the batch answer, counted once."""

import datetime
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketlens.session import shared_dir
from basketlens.sources.tables import ALL_COLUMNS, ORDER_LINE_SCHEMA, current_lines, read_table
from basketlens.streaming import orders as st


def test_resume_after_stop_matches_batch(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "odd"), "order_lines")
    work = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    landing = f"{work}/landing"
    t = F.unix_micros(F.col("LoadedAt").cast("timestamp"))
    cut = lines.select(F.percentile_approx(t, 0.6)).first()[0]
    # First run sees the earlier 60% of loads, the second run the rest plus a re-delivery of
    # earlier rows (late and repeated arrivals).
    st.stage_arrivals(spark, lines.where(t < cut), landing, n_slices=3)
    st.run_stream(spark, landing, work, months=True, customers=True)
    st.stage_arrivals(spark, lines.where(t >= cut).unionByName(lines.where(t < cut).limit(500)), landing, n_slices=3)
    st.run_stream(spark, landing, work, months=True, customers=True)

    want = current_lines(lines, ALL_COLUMNS, keep_nan=True)
    got = st.current_table(spark, work)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    months = {r["month_end"]: r["n_orders"] for r in st.month_table(spark, work).collect()}
    batch = {r["m"]: r["n"] for r in want.where(F.col("Date").isNotNull())
             .groupBy(F.last_day("Date").alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert months == batch

    totals = {r["CustomerID"]: (r["TotalOrders"], r["Returns"]) for r in st.customer_table(spark, work).collect()}
    bt = {r["CustomerID"]: (r["TotalOrders"], r["Returns"]) for r in st.customer_totals(want).collect()}
    assert totals == bt


def test_order_that_changes_customer_counts_once_after_a_stop(spark, monkeypatch):
    """The stream stops after the current lines were written and before the totals are."""
    work = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:8]}"

    def arrive(order, customer, day):  # made-up lines
        known = {"OrderID": order, "CustomerID": customer, "OrderStatus": "Delivered", "LoadedAt": datetime.datetime(2024, 1, day)}
        row = tuple(known.get(c) for c in ORDER_LINE_SCHEMA.fieldNames())
        spark.createDataFrame([row], ORDER_LINE_SCHEMA).write.mode("append").parquet(f"{work}/landing")

    arrive("o1", "c1", 1)
    st.run_stream(spark, f"{work}/landing", work, customers=True)
    arrive("o1", "c2", 2)

    def write_then_stop(df, target, write=st.write_buckets):
        write(df, target)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(st, "write_buckets", write_then_stop)
        with pytest.raises(StreamingQueryException):
            st.run_stream(spark, f"{work}/landing", work, customers=True)
    st.run_stream(spark, f"{work}/landing", work, customers=True)
    assert [(r["CustomerID"], r["TotalOrders"]) for r in st.customer_table(spark, work).collect()] == [("c2", 1)]


def test_many_small_files_arrive_in_few_batches(spark):
    """Every batch rewrites the table, so forty files must not mean ten batches."""
    work = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    rows = [tuple({"OrderID": f"o{i}", "LoadedAt": datetime.datetime(2024, 1, 1)}.get(c) for c in ORDER_LINE_SCHEMA.fieldNames()) for i in range(80)]  # made up
    spark.createDataFrame(rows, ORDER_LINE_SCHEMA).repartition(40).write.parquet(f"{work}/landing")
    st.run_stream(spark, f"{work}/landing", work)
    batches = spark.read.format("binaryFile").load(f"{work}/checkpoint/commits").where("path NOT LIKE '%.crc'").count()
    assert batches <= 8
    assert st.current_table(spark, work).count() == 80


def test_rows_set_aside_outlive_the_files_they_came_from(spark):
    target = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:8]}/table"
    st.write_buckets(spark.range(100).withColumn("_bucket", F.col("id").cast("int") % 4), target)
    next_rows = st.set_aside(spark.read.parquet(target).where("_bucket < 2").withColumn("id", F.col("id") + 1000), target)
    st.write_buckets(next_rows, target)
    got = sorted((r["id"], r["_bucket"]) for r in spark.read.parquet(target).collect())
    assert got == sorted((i + 1000 if i % 4 < 2 else i, i % 4) for i in range(100))
