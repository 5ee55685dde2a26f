"""Loading files, merging changes and consolidating channels, on small tables. All orders and files are made up for the tests."""

import datetime as dt
import io
import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from basketlens.operators import consolidation
from basketlens.session import shared_dir
from basketlens.sources.csv_tables import read_csv, write_csv
from basketlens.sources.tables import ALL_COLUMNS, ORDER_COLUMNS, ORDER_LINE_SCHEMA, current_lines, read_table
from basketlens.operators.changes import apply_changes
from basketlens.streaming import order_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows):
    """A workbook whose first sheet has these rows, and whose second sheet has notes."""
    def cell(v):
        if v is None:
            return "<c/>"
        return f"<c><v>{v}</v></c>" if isinstance(v, (int, float)) else f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    sheet = lambda rows: f'<worksheet xmlns="{MAIN}"><sheetData>' + "".join(
        f"<row>{''.join(map(cell, r))}</row>" for r in rows) + "</sheetData></worksheet>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Orders" sheetId="2" r:id="a"/>'
                                      '<sheet name="Notes" sheetId="1" r:id="b"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="b" Target="worksheets/sheet1.xml"/>'
                                                 '<Relationship Id="a" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet([["only notes"]]))
        z.writestr("xl/worksheets/sheet2.xml", sheet(rows))
    return out.getvalue()


@pytest.fixture
def target(spark):
    return f"{shared_dir(spark)}/channels-{uuid.uuid4().hex[:12]}"


def deliveries(spark, *rows):
    return spark.createDataFrame([(n, dt.datetime(2024, 1, day), bytearray(c)) for n, day, c in rows],
                                 "FileName string, ModifiedAt timestamp_ntz, Content binary")


BOOK = workbook([[" orderid", "DATE ", "Quantity", "UnitPrice", "Remarks", "Product"],
                 ["B1", 45292.5, 2, 1.25, "x", " Desk"], [None, None], ["B2", "2024-02-30 10:00:00", 1.5, "n/a", None, None],
                 ["B3", "2024-02-29 10:00:00", "-3", "+.5", None, "Lamp"]])
SHEET = '﻿OrderID,ShippingAddress,ItemsInCart,CouponCode\r\nC1,"12 ""Old"" Rd,\r\nTown ",4,\r\n\r\n,,,\r\nC2,,1e3,\\n\r\n'.encode()


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_changes_taken_in_bit_by_bit_equal_one_merge(spark, data_root, target):
    tables = os.path.join(data_root, "odd")
    lines, updates = read_table(spark, tables, "order_lines"), read_table(spark, tables, "order_updates")
    want, orphans = apply_changes(current_lines(lines, ALL_COLUMNS), updates)
    a, b = (F.col("IngestedAt") < F.lit(moment).cast("timestamp_ntz") for moment in ("2023-09-01", "2024-08-01"))
    early = F.col("LoadedAt") < F.lit("2024-03-01").cast("timestamp_ntz")
    order_table.take_in(spark, target, lines.where(early), updates.where(a))
    order_table.take_in(spark, target, lines.where(~early), updates.where(b))
    for _ in range(2):  # the second time adds nothing
        state = order_table.take_in(spark, target, updates=updates)
        assert rows_of(order_table.current_orders(state)) == rows_of(want)
        assert order_table.unknown_changes(state).count() == orphans.count() > 0


def test_one_order_from_several_channels(spark):
    def rows(extra, *orders):
        names = [*extra, "OrderID", "Product", "CouponCode"]
        df = spark.createDataFrame(orders, ", ".join(f"{n} {'long' if n in ('LineNo', 'RowNo') else 'string'}" for n in names))
        return df.select(*extra, *[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in ORDER_LINE_SCHEMA if f.name in ORDER_COLUMNS])
    lines = rows(["LoadedAt", "SourceFile"], ("2024-01-02", "d2", "1", " desk", "a"), ("2024-01-01", "d9", "1", "old", "a"))
    lines = lines.withColumn("LoadedAt", F.col("LoadedAt").cast("timestamp_ntz"))
    exports = rows(["SourceFile", "LineNo"], ("e1", 9, "2", "x", None), ("e2", 2, "2", "LAMP ", " "), ("e2", 1, "2", "y", None),
                   ("e3", 1, "1", "z", None), ("e3", 2, None, "z", None))
    files = rows(["FileName", "RowNo"], ("f", 1, "3", "Sofa", " save5"), ("f", 1, "2", "q", None), ("f", 2, "4", None, None))
    updates = spark.createDataFrame([(1, "3", "upsert", None, 2), (2, "4", "delete", None, None), (3, "5", "upsert", None, 2)],
                                    "ChangeID long, OrderID string, Op string, OrderStatus string, Quantity long").selectExpr(
        "*", "TIMESTAMP_NTZ'2024-01-05' AS ChangedAt", "TIMESTAMP_NTZ'2024-01-05' AS IngestedAt", "CAST(NULL AS double) AS UnitPrice", "CAST(NULL AS string) AS CouponCode")
    rules = spark.createDataFrame([("raw", "Product", ["Desk", "Lamp", "DESK"]), ("raw", "CouponCode", ["SAVE5"]), ("strict", "Product", ["SOFA"])],
                                  "RuleSet string, ColumnName string, AllowedValues array<string>")
    got, unknown = consolidation.consolidate(lines, exports, files, updates, rules)
    assert sorted((r.OrderID, r.Channel, r.SourceFile, r.Product, r.CouponCode, r.Quantity) for r in got.collect()) == [
        ("1", "daily", "d2", "Desk", "a", None), ("2", "export", "e2", "Lamp", None, None), ("3", "drop", "f", "Sofa", "SAVE5", 2)]
    assert [r.OrderID for r in unknown.collect()] == ["5"]


def test_csv_hand_over_keeps_every_character(spark, target):
    texts = ["a,b", 'say "x"', "back\\slash", "\\", '"', " outer ", "two\nlines", "a\r\nb", "\r", "#x", "é ß 漢", "null", "", None, "\t", "\\\"", ",", "''"]
    table = spark.createDataFrame([(i, t, 0.1 + i, dt.datetime(2024, 1, 1, 0, 0, 0, i)) for i, t in enumerate(texts)],
                                  "id long, text string, x double, at timestamp_ntz")
    for name in ("first", "second"):
        write_csv(table, f"{target}/{name}")
        table = read_csv(spark, f"{target}/{name}", table.schema)
    assert sorted(map(tuple, table.collect())) == [(i, t or None, 0.1 + i, dt.datetime(2024, 1, 1, 0, 0, 0, i)) for i, t in enumerate(texts)]
