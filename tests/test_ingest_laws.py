"""Laws of ingestion and merging: re-running adds nothing; applying changes twice equals once."""

import os
import uuid

from basketlens.operators import changes
from basketlens.session import shared_dir
from basketlens.sources import exports as ex
from basketlens.sources.tables import ALL_COLUMNS, ORDER_COLUMNS, current_lines, read_table


def test_export_reload_adds_nothing(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "order_exports")
    target = f"{shared_dir(spark)}/exports-test-{uuid.uuid4().hex[:8]}"
    paths = ex.ingest_exports(spark, raw, target)
    first = spark.read.parquet(paths["orders"]).count()
    q_first = spark.read.parquet(paths["quarantine"]).count()
    ex.ingest_exports(spark, raw, target)
    assert spark.read.parquet(paths["orders"]).count() == first
    assert spark.read.parquet(paths["quarantine"]).count() == q_first
    assert first == ex.distinct_lines(raw).count()


def test_many_export_files_are_loaded_into_few(spark):
    """A table file per export file and task would make large loads take hours; a stopped load is rewritten whole."""
    target = f"{shared_dir(spark)}/exports-test-{uuid.uuid4().hex[:8]}"
    lines = lambda files: spark.createDataFrame(  # made-up lines, each with a quantity that isn't a number
        [(f"{f:03}", n, *("many" if c == "Quantity" else f"{c} {f}" for c in ORDER_COLUMNS)) for f in files for n in range(3)], ex.EXPORT_SCHEMA)
    paths = ex.ingest_exports(spark, lines(range(60)), target)
    assert len(spark.read.parquet(paths["orders"]).inputFiles()) < 60
    # Two more files arrive; their first load stops before it is recorded.
    ex.typed_lines(lines([60])).write.parquet(f"{paths['orders']}/load=1")
    ex.ingest_exports(spark, lines(range(62)), target)
    for name in ("orders", "quarantine"):
        rows = spark.read.parquet(paths[name])
        got = [tuple(r) for r in rows.where("column = 'Quantity'" if name == "quarantine" else "true").select("SourceFile", "LineNo").collect()]
        assert sorted(got) == [(f"{f:03}", n) for f in range(62) for n in range(3)]


def test_change_feed_is_idempotent(spark, data_root):
    d = os.path.join(data_root, "odd")
    cur = current_lines(read_table(spark, d, "order_lines"), ALL_COLUMNS)
    feed = read_table(spark, d, "order_updates")
    once, orphans = changes.apply_changes(cur, feed)
    twice, _ = changes.apply_changes(once, feed.join(once.select("OrderID"), "OrderID", "left_semi"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled, _ = changes.apply_changes(cur, feed.repartition(5).unionByName(feed.limit(50)))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    assert orphans.join(cur.select("OrderID"), "OrderID", "left_semi").count() == 0
