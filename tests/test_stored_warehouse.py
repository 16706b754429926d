"""The stored warehouse: batches one by one, stops anywhere, changed rows only."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators import changes, incremental, quality
from orderlake.plans import warehouse as wh
from orderlake.plans.warehouse import PUBLISHED_TABLES, Warehouse
from orderlake.sinks.versions import VersionedTable
from orderlake.sources.tables import ExtractTables
from tests import docs
from tests.frames import diff_rows, spark_rows

DAYS = {day: {"batchid": f"scheduled__2026-06-{day}T02", "creationdate": f"2026-06-{day} 02:00:00", "islatest": True} for day in (25, 26, 27)}


def _extract(spark, folder, batches):
    """Extract tables with a few made-up documents; ``batches`` lists (day, order quantity, customer's display name)."""
    rows = {name: [] for name in ("customer", "item", "order", "invoice", "quotation")}
    for day, qty, customer_name in batches:
        b = DAYS[day]
        rows["customer"] += [docs.customer("C1", "One", b), docs.customer("C2", customer_name, b)]
        rows["item"] += [docs.item("I1", "Bolt", batch=b), docs.item("I2", "Nut", batch=b)]
        lines = [docs.line("a", "I1", qty, 0.0, 2.0), docs.line("b", "I2", 1.0, 0.0, 3.0)]
        rows["order"] += [
            docs.order("O1", "One", lines[: 1 if day == 26 else 2], b, order_date="2026-05-03"),
            docs.order("O2", "One", lines[1:], b, order_date="2026-06-01"),
            docs.order("O3", "Two", lines[1:], b, order_date="2026-04-01"),
        ]
        paid = {"status": "Paid", "items": None, "payments": None, "sales_team": None}
        rows["invoice"].append({"name": "V1", "customer_name": "Two", "posting_date": "2026-05-09", **paid, **b})
        rows["quotation"].append({"name": "Q1", "customer_name": "One", "transaction_date": "2026-05-03", "items": None, **b})
    for name, found in rows.items():
        frame = {"customer": docs.customers, "item": docs.items, "order": docs.orders, "invoice": docs.invoices, "quotation": docs.quotations}[name]
        frame(spark, found).write.parquet(os.path.join(folder, f"{name}_docs.parquet"))
    return folder


def _same_content(stored, expected, name):
    columns = changes.content(expected, name)
    assert diff_rows(spark_rows(stored.select(*columns)), spark_rows(expected.select(*columns))) is None, name


def test_a_small_batch_changes_only_its_rows(spark, scratch):
    base = _extract(spark, os.path.join(scratch, "x"), [(25, 5.0, "Two"), (26, 5.0, "Two"), (27, 6.0, "Two Ltd")])
    out = os.path.join(scratch, "wh")
    tables = [t for t in PUBLISHED_TABLES if not t.startswith("snapshot_")]
    steps = wh.load_batches(spark, base, out, tables)
    report = {(r.batchid[-5:-3], r.table_name): tuple(r)[2:] for r in wh.batch_load_report(steps).collect()}
    assert report["25", "stg_sales_order"] == (3, 0, 0, 0, 3)
    assert report["26", "stg_sales_order"] == (0, 1, 2, 0, 3) and report["27", "stg_sales_order"] == (0, 1, 2, 0, 3)
    assert report["27", "stg_customer"] == (0, 1, 1, 0, 2) and report["26", "stg_item"] == (0, 0, 2, 0, 2)

    feed = {(r.batchid[-5:-3], r.fact_name[5:], r.document_id, r.line_no, r.change) for r in wh.fact_change_feed(steps[-1]).collect()}
    assert {x for x in feed if x[0] == "26"} == {("26", "sales_order", "O1", 2, "delete")}
    # the renamed customer no longer matches its order and invoice
    assert {x for x in feed if x[0] == "27"} == {
        ("27", "sales_order", "O1", 1, "update"), ("27", "sales_order", "O1", 2, "insert"),
        ("27", "sales_order", "O3", 1, "update"), ("27", "sales_invoice", "V1", None, "update"),
    }
    first, second, third = (VersionedTable(spark, os.path.join(out, "fact_sales_order")).version(s.mark).parts for s in steps)
    assert {m for m in first if first[m] != second[m]} == {"2026-05"} and {m for m in first if second[m] != third[m]} == {"2026-04", "2026-05"}
    versions = {name: len(os.listdir(os.path.join(out, name, "versions"))) for name in tables}
    wh.load_batches(spark, base, out, tables)
    assert versions == {name: len(os.listdir(os.path.join(out, name, "versions"))) for name in tables}


def test_only_rows_that_can_match_are_joined(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("O"), "id").alias("name")).unionByName(spark.createDataFrame([(None,)], "name string"))
    keys = spark.createDataFrame([("O7",), ("O8",), ("gone",), (None,)], "name string")
    found = {r.name for r in incremental.possible_matches(rows, "name", keys).collect()}
    assert {"O7", "O8", None} <= found and len(found) < 10
    new = spark.createDataFrame([("O7",)], "name string")
    kept = incremental.replace_keys(rows, new.unionByName(new), "name")
    assert Counter(r.name for r in kept.collect()) == Counter([r.name for r in rows.collect()] + ["O7"])


def test_orders_with_other_columns_changed_leave_the_fact_alone(spark):
    ddl = "sales_order_id string, qty double, modified string, batchid string, creationdate string"
    before = spark.createDataFrame([("O1", 1.0, "a", "b1", "d1"), ("O2", 1.0, "a", "b1", "d1")], ddl)
    after = spark.createDataFrame([("O1", 1.0, "b", "b2", "d2"), ("O2", 2.0, "b", "b2", "d2")], ddl)
    found = changes.document_changes(before, after, "stg_sales_order", changes.FACTS["fact_sales_order"].unused)
    assert {r.document_id: r.same for r in found.collect()} == {"O1": True, "O2": False}


def test_a_build_stopped_at_any_write_equals_a_fresh_one(spark, scratch, monkeypatch):
    base = _extract(spark, os.path.join(scratch, "x"), [(25, 5.0, "Two"), (27, 6.0, "Two Ltd")])
    out, publish, stops = os.path.join(scratch, "wh"), VersionedTable.publish, Counter()
    first = wh.batch_marks(ExtractTables(spark, base))[0]
    wh.build_warehouse(spark, base, out, through=first)

    def stopping(table, *args):
        """Stop once before and once after each table becomes visible."""
        stops[table.path] += 1
        if stops[table.path] == 1:
            raise InterruptedError
        publish(table, *args)
        if stops[table.path] == 2:
            raise InterruptedError

    monkeypatch.setattr(VersionedTable, "publish", stopping)
    while True:
        try:
            wh.build_warehouse(spark, base, out)
            break
        except InterruptedError:
            continue
    assert len(stops) >= len(PUBLISHED_TABLES) and min(stops.values()) == 2
    monkeypatch.undo()
    for name in PUBLISHED_TABLES:
        _same_content(VersionedTable(spark, os.path.join(out, name)).read(), getattr(Warehouse(spark, base), name), name)


@pytest.fixture(scope="module")
def loaded(spark, odd):
    return wh.load_batches(spark, odd, tempfile.mkdtemp(prefix="orderlake-test-"))


@pytest.mark.parametrize("table", ["fact_sales_order", "fact_sales_invoice", "fact_quotation"])
def test_facts_grown_by_changes_equal_a_fresh_build(spark, odd, loaded, table):
    _same_content(getattr(loaded[-1], table), getattr(Warehouse(spark, odd), table), table)
    # the changes, applied in order, lead to the rows stored
    rows = {}
    for r in sorted(loaded[-1].change_feed(table).collect(), key=lambda r: r.mark):
        key = (r.document_id, r.line_no)
        assert (key in rows) == (r.change != "insert")
        rows.pop(key, None)
        if r.change != "delete":
            rows[key] = r.new
    stored = getattr(loaded[-1], table)
    columns = changes.content(stored, table)
    assert diff_rows([tuple(r[c] for c in columns) for r in rows.values()], [tuple(r) for r in stored.select(*columns).collect()]) is None


def test_batch_report_adds_up(loaded):
    report = wh.batch_load_report(loaded).collect()
    assert len(report) == 5 * len(loaded)
    assert all(r.stored == r.inserted + r.updated + r.unchanged + r.absent for r in report)


def test_stored_quality_counts_equal_a_scan(spark, odd, loaded):
    scanned = quality.quality_report(Warehouse(spark, odd).quality_tables())
    stored = loaded[-1].quality_report()
    assert diff_rows(spark_rows(stored), spark_rows(scanned)) is None
    assert not any("/dim_customer/" in file for file in stored.inputFiles())
