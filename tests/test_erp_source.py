"""The ERP document source reads every page, keeps failed fetches, and feeds Bronze unchanged."""

import json
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import bronze
from orderlake.sources.erp import ErpDocumentSource, HttpTransport, name_ranges, names_in
from orderlake.sources.tables import ExtractTables


def _export(payloads, root, extra_missing=0):
    """Write valid documents of one batch as files, like an ERP export (names are from the test data)."""
    written = {}
    for r in payloads.collect():
        folder = os.path.join(root, r.doctype)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{r.doc_name}.json"), "w", encoding="utf-8") as f:
            f.write(r.data)
        written.setdefault(r.doctype, []).append(r.doc_name)
    for doctype, names in written.items():
        with open(os.path.join(root, doctype, "_names.txt"), "w", encoding="utf-8") as f:
            for n in sorted(names) + [f"MISSING-{i}" for i in range(extra_missing)]:
                f.write(n + "\n")
    return written


def test_pages_cover_every_document_and_failures_are_rows(spark, data_root, scratch):
    p = ExtractTables(spark, os.path.join(data_root, "sf0.01")).payloads
    batch = p.filter(
        (F.col("batchid") == p.agg(F.max("batchid")).first()[0]) & F.col("data").isNotNull()
    ).dropDuplicates(["doctype", "doc_name"])
    written = _export(batch, scratch, extra_missing=1)
    spark.dataSource.register(ErpDocumentSource)
    read = (
        spark.read.format("erp_documents")
        .option("transport", "folder")
        .option("path", scratch)
        .option("doctypes", ",".join(sorted(written)))
        .option("page_size", "7")
        .option("batchid", "manual__test")
        .option("creationdate", "2026-06-29 02:00:00")
        .load()
    )
    assert read.rdd.getNumPartitions() == sum(-(-(len(v) + 1) // 7) for v in written.values())
    rows = read.collect()
    assert len(rows) == sum(len(v) + 1 for v in written.values())
    failed = [r for r in rows if r.data is None]
    assert len(failed) == len(written) and all(r.fetch_error for r in failed)
    assert len({r.payload_id for r in rows}) == len(rows)
    ok = {(r.doctype, r.doc_name): json.loads(r.data) for r in rows if r.data is not None}
    src = {(r.doctype, r.doc_name): json.loads(r.data) for r in batch.collect()}
    assert ok == src
    assert bronze.bronze_envelope_load(read).count() == len(src)


def test_field_projection(spark, data_root, scratch):
    p = ExtractTables(spark, os.path.join(data_root, "sf0.001")).payloads
    batch = p.filter((F.col("doctype") == "Customer") & F.col("data").isNotNull()).dropDuplicates(["doc_name"])
    _export(batch, scratch)
    spark.dataSource.register(ErpDocumentSource)
    read = (
        spark.read.format("erp_documents").option("path", scratch).option("doctypes", "Customer")
        .option("fields", "name,customer_name").load()
    )
    for r in read.collect():
        if r.data is not None and r.data.startswith("{"):
            assert set(json.loads(r.data)) <= {"name", "customer_name"}


class ChangingListing(HttpTransport):
    """Answers listing calls from a set of names that changes before every page; made up for the test."""

    def __init__(self, names, changes=()):
        super().__init__({"url": "", "count_path": "/count", "params": '{"filters": [["docstatus", "=", 1]]}'})
        self.listed, self.changes = set(names), iter(changes)

    def _get(self, path, params=None):
        if path == "/count":
            return {"message": len(self.listed)}
        added, deleted = next(self.changes, ((), ()))
        self.listed = (self.listed | set(added)) - set(deleted)
        first, *bounds = json.loads(params["filters"])
        assert first == ["docstatus", "=", 1] and params["order_by"] == "name asc"
        within = {">": lambda name, bound: name > bound, "<=": lambda name, bound: name <= bound}
        names = sorted(n for n in self.listed if all(within[sign](n, bound) for _, sign, bound in bounds))
        return {"data": [{"name": n} for n in names[params["limit_start"] :][: params["limit_page_length"]]]}


@pytest.mark.parametrize("max_ranges", [1, 3, 100])
def test_documents_added_or_deleted_during_the_read_move_no_other(max_ranges):
    names = [f"SO-{i:03}" for i in range(0, 100, 2)]
    # before each listing call one document appears ahead of all others, and one of the first ones goes
    changes = [([f"A-{k:03}"], [f"SO-{2 * k:03}"]) for k in range(10)]
    server = ChangingListing(names, changes)
    ranges = name_ranges(server, "Sales Order", 7, max_ranges)
    assert len(ranges) <= max_ranges
    read = [n for part in ranges for n in names_in(server, part, 7)]
    assert len(read) == len(set(read))
    assert set(names[10:]) <= set(read)


def test_names_after_the_last_one_listed_belong_to_the_last_range():
    server = ChangingListing([f"SO-{i}" for i in range(10, 40)])
    ranges = name_ranges(server, "Sales Order", 10, 100)
    assert [(r.after, r.upto) for r in ranges] == [(None, "SO-19"), ("SO-19", "SO-29"), ("SO-29", None)]
    server.listed |= {"SO-15b", "SO-99", "A"}
    assert [n for part in ranges for n in names_in(server, part, 10)] == sorted(server.listed)
    assert [list(names_in(ChangingListing([]), part, 5)) for part in name_ranges(ChangingListing([]), "Item", 5, 9)] == [[]]
