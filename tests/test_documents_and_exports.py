"""Paged listings, reconciliation with a second export, the forecast backtest and the CSV files."""

import calendar
import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake.functions.json_content import content_md5
from orderlake.operators import forecast, reconcile
from orderlake.plans import jobs
from orderlake.sinks import export_csv_file
from orderlake.sources.schemas import PAYLOAD_TABLE, REEXPORT_TABLE
from orderlake.sources.tables import ExtractTables


@pytest.mark.parametrize("page_size", [7, 999])
def test_every_document_has_its_page(spark, sf01, page_size):
    source = ExtractTables(spark, sf01).payloads.collect()
    pages = jobs.erp_document_pages(spark, sf01, page_size)
    read = {r.payload_id: r for r in pages.collect()}
    assert len(read) == len(source) == pages.count()
    place = {}
    for r in sorted(source, key=lambda r: (r.doc_name.encode(), r.payload_id)):
        place[r.doctype, r.batchid] = n = place.get((r.doctype, r.batchid), 0) + 1
        error = r.fetch_error or ("no data" if r.data is None else None)
        got = read[r.payload_id]
        assert (got.page_no, got.data, got.error) == (-(-n // page_size), r.data, error)
    # every page is one task
    tasks = pages.groupBy(F.spark_partition_id()).agg(F.count_distinct("doctype", "batchid", "page_no").alias("n"))
    assert {r.n for r in tasks.collect()} == {1}


def test_numbers_are_the_same_however_written(spark):
    same = [
        ['{"a":25000000}', '{"a":2.5e7}', '{"a":2.5E+7}', '{"a":25000000.0}'],
        ['{"a":0.00025}', '{"a":2.5e-4}'],
        ['{"a":12345678.25,"b":"1E7"}', '{"b":"1E7","a":1.234567825e7}'],
        ['{"a":"10000000","b":100}', '{"a":"10000000","b":1e2}'],
        ['{"a":1e25}', '{"a":10000000000000000000000000}'],
    ]
    rows = [(i, text) for i, texts in enumerate(same) for text in texts]
    hashes = spark.createDataFrame(rows, "i int, data string").select("i", content_md5("data").alias("h")).distinct().collect()
    assert len(hashes) == len(same) == len({r.h for r in hashes})


def test_reconciliation_of_planted_documents(spark):
    # Payloads are made up for the test.
    def landed(name, data, batch="b2", flag=True):
        return (0, "Item", name, batch, f"2026-06-2{batch[1]}", flag, data, None)

    payloads = spark.createDataFrame(
        [
            landed("same", '{"a":100,"b":[1,2]}'),
            landed("same", '{"b":[1,2],"a":1e2}'),
            landed("edited", '{"a":1,"b":[1,2],"c":null}'),
            landed("gone", "{}"),
            landed("old", '{"a":1}', "b1"),
            landed("broken", '{"a":'),
            landed("failed", None),
            landed("two versions", '{"a":1}'),
            landed("two versions", '{"a":2}'),
        ],
        PAYLOAD_TABLE,
    )
    exports = [
        ("same", ' {"b" : [1.0, 2], "a" : 1E+2}'),
        ("edited", '{"a":1,"b":[2,1]}'),
        ("old", '{"a":1}'),
        ("broken", '{"a":1}'),
        ("two versions", '{"a":2}'),
        ("cut", '{"a'),
    ]
    exports = spark.createDataFrame([(i, "Item", n, "2026-06-29", d) for i, (n, d) in enumerate(exports)], REEXPORT_TABLE)
    sides = reconcile.both_sides(payloads, exports)
    got = {r.doc_name: (r.status, r.changed_fields) for r in reconcile.reconcile_documents(sides).collect()}
    assert got == {
        "same": ("same", []),
        "edited": ("changed", ["b", "c"]),
        "gone": ("not exported", []),
        "old": ("not landed", []),
        "broken": ("not landed", []),
        "two versions": ("changed", ["a"]),
    }
    counts = {(r.side, r.state): r.rows for r in reconcile.quarantine_counts(sides).collect()}
    assert counts == {("landed", "unparsed"): 1, ("landed", "failed"): 1, ("exported", "unparsed"): 1}


def test_backtest_uses_only_days_up_to_each_month_end(spark):
    start, horizon = dt.date(2026, 1, 20), 20
    sales = [100.0 + 7 * (i % 5) + i for i in range(75)]
    rollup = spark.createDataFrame([(start + dt.timedelta(days=i), y) for i, y in enumerate(sales)], "posting_date date, sales double")
    rows = {r.origin: r for r in forecast.invoice_forecast_backtest(rollup, horizon).collect()}
    days = [start + dt.timedelta(days=i) for i in range(75)]
    ends = [d for d in days[1 : 75 - horizon] if d.day == calendar.monthrange(d.year, d.month)[1]]
    assert sorted(rows) == ends and len(ends) == 2
    for end in ends:
        n = days.index(end) + 1
        known = rollup.filter(F.col("posting_date") <= F.lit(end))
        fit = forecast.invoice_forecast(known, horizon).orderBy("ds").collect()
        errors = [f.forecast - y for f, y in zip(fit, sales[n:], strict=False)]
        actual, mean = sales[n : n + horizon], sum(sales[:n]) / n
        row = rows[end]
        assert (row.alpha, row.beta) == (fit[0].alpha, fit[0].beta)
        assert row.mae == pytest.approx(sum(map(abs, errors)) / horizon)
        assert row.bias == pytest.approx(sum(errors) / horizon)
        assert row.wape == pytest.approx(sum(map(abs, errors)) / sum(actual))
        assert row.flat_mae == pytest.approx(sum(abs(mean - y) for y in actual) / horizon)
    assert forecast.invoice_forecast_backtest(rollup.limit(0), horizon).count() == 0


def test_csv_file_reads_back_the_same(spark, scratch):
    # Names are made up for the test.
    names = ['say "hi", twice', "two\nlines", " padded ", "Café", None, "back\\slash"]
    df = spark.createDataFrame([(n, i + 0.5) for i, n in enumerate(names)], "name string, value double")
    assert export_csv_file(df, scratch, "names.csv") == (6, 18.0)
    with open(os.path.join(scratch, "names.csv"), encoding="utf-8", newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["name", "value"]
    assert {(n or None, float(v)) for n, v in rows[1:]} == set(map(tuple, df.collect()))
    assert export_csv_file(df.limit(0), scratch, "names.csv") == (0, 0.0)
    with open(os.path.join(scratch, "names.csv"), encoding="utf-8") as f:
        assert f.read().strip() == "name,value"


def test_forecast_files_match_their_control_rows(spark, sf001, scratch):
    control = jobs.forecast_csv_export(spark, sf001, scratch).collect()
    assert len(control) == 9
    for row in control:
        with open(os.path.join(scratch, row.file_name), encoding="utf-8", newline="") as f:
            header, *rows = csv.reader(f)
        assert (",".join(header), len(rows)) == (row.header, row.row_count)
        assert row.total == pytest.approx(sum(float(r[-1] or 0) for r in rows), abs=1e-6)
    assert {r.file_name for r in control} >= {"sales_quotation_history.csv", "sales_quotation_forecast.csv"}
