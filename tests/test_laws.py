"""Laws the reports promise: filters only remove rows, sorts only reorder, splits add up."""

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators import bronze, forecast
from orderlake.operators import invoice_reports as inv
from orderlake.operators import order_reports as orders
from orderlake.operators import quotation_reports as quotes
from orderlake.operators.filters import FilterSet
from orderlake.plans import jobs
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.tables import ExtractTables
from tests.frames import spark_rows

AS_OF = "2026-06-29"


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.01"))


def _keys(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_adding_a_condition_never_adds_rows(wh):
    lines = wh.open_order_lines
    top = [r.customer_name for r in orders.backlog_by_customer(lines, 3).collect()]
    steps = [
        FilterSet(),
        FilterSet(customers=tuple(top)),
        FilterSet(customers=tuple(top), start_date="2025-01-01"),
        FilterSet(customers=tuple(top), start_date="2025-01-01", end_date="2026-06-30", min_value=50.0),
        FilterSet(customers=tuple(top), start_date="2025-01-01", end_date="2026-06-30", min_value=50.0, search="2026"),
    ]
    prev = None
    for f in steps:
        cur = _keys(orders.backlog_search(lines, f, AS_OF), "sales_order_id", "line_no")
        if prev is not None:
            assert cur <= prev
        prev = cur
    prev = None
    for f in steps:
        cur = _keys(orders.orders_overview_search(lines, f), "sales_order_id", "line_no")
        if prev is not None:
            assert cur <= prev
        prev = cur


def test_quotation_search_conditions_only_remove(wh):
    exp = quotes.quotation_expiry(quotes.quotation_rollup(wh.fact_quotation), AS_OF)
    all_ids = _keys(exp, "quotation_id")
    some = _keys(quotes.quotation_search(exp, pattern="qtn-2025"), "quotation_id")
    assert some and some <= all_ids and all(q[0].lower().startswith("sal-qtn-2025") for q in some)
    fewer = _keys(quotes.quotation_search(exp, pattern="qtn-2025", min_value=1000.0), "quotation_id")
    assert fewer <= some


def test_backlog_sorts_reorder_rows_only(wh):
    lines = wh.open_order_lines
    base = sorted(spark_rows(orders.backlog_detail(lines, AS_OF)), key=repr)
    for sort in orders.BACKLOG_SORTS:
        rows = spark_rows(orders.backlog_detail(lines, AS_OF, sort))
        assert sorted(rows, key=repr) == base, sort
    by_value = [r.pending_amount for r in orders.backlog_detail(lines, AS_OF, "pending_amount_desc").collect()]
    assert by_value == sorted(by_value, reverse=True)


def test_approximate_counts_within_ten_percent(wh):
    lines = wh.open_order_lines
    exact = {r.period_start: r.order_count for r in orders.orders_over_time(lines).collect()}
    approx = {r.period_start: r.order_count for r in orders.orders_over_time_approx(lines).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
    e = orders.backlog_kpis(lines).first()
    a = orders.backlog_kpis_approx(lines).first()
    assert a.open_value == pytest.approx(e.open_value)
    for c in ("order_count", "customer_count", "item_count"):
        assert abs(a[c] - e[c]) <= 0.1 * e[c]


def test_order_grains(wh):
    lines = wh.open_order_lines
    days = orders.orders_over_time(lines, "day").collect()
    years = orders.orders_over_time(lines, "year").collect()
    assert all(r.period_start is None or (r.period_start.month, r.period_start.day) == (1, 1) for r in years)
    assert sum(r.order_count for r in days) >= sum(r.order_count for r in years)


def test_customer_forecast_sums_to_the_day_forecast(wh):
    rollup = inv.invoice_rollup(wh.fact_sales_invoice)
    fc = forecast.invoice_forecast(rollup)
    split = forecast.invoice_customer_forecast(fc, inv.invoice_by_customer(inv.invoice_status(rollup)))
    per_day = {r.ds: r.total for r in split.groupBy("ds").agg(F.sum("forecast").alias("total")).collect()}
    for r in fc.collect():
        assert per_day[r.ds] == pytest.approx(r.forecast, rel=1e-9, abs=1e-6)


def test_quotation_shares_sum_to_net_totals(wh):
    rows = wh.fact_quotation.select("quotation_id", "item_name", "net_total").collect()
    per_q = {}
    for r in rows:
        per_q.setdefault(r.quotation_id, []).append(r)
    want = {}
    for lines in per_q.values():
        header = max((r.net_total for r in lines if r.net_total is not None), default=None)
        shares = [header / len(lines) if header is not None else None for _ in lines]
        assert header is None or sum(shares) == pytest.approx(header)
        for r, sh in zip(lines, shares):
            if r.item_name is not None and sh is not None:
                want[r.item_name] = want.get(r.item_name, 0.0) + sh
    got = {r.item_name: r.net_total for r in quotes.quotation_by_item(wh.fact_quotation).collect()}
    assert set(got) <= set(want) | {n for n in got if got[n] == 0}
    assert all(got[n] == pytest.approx(v) for n, v in want.items())


def test_single_line_invoice_puts_whole_outstanding_on_its_item(wh):
    lines = inv.allocated_lines(wh.fact_sales_invoice)
    single = lines.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("sales_invoice_id")))
    bad = single.filter((F.col("_n") == 1) & ~F.col("allocated_outstanding").eqNullSafe(F.col("outstanding_amount")))
    assert bad.count() == 0


def test_item_forecast_top_uses_forecast_rows_after_last_date(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    daily = jobs.daily_item_units(spark, base)
    model = forecast.item_forecast(daily)
    fallback = forecast.item_forecast_fallback(daily)
    top = forecast.item_forecast_top(model, fallback, daily).collect()
    last = daily.agg(F.max("order_date")).first()[0]
    rows = model.filter(F.col("kind") == "forecast").select("item_name", "ds", "units").unionByName(fallback)
    totals = {r.item_name: r.t for r in rows.filter(F.col("ds") > F.lit(last)).groupBy("item_name").agg(F.sum("units").alias("t")).collect()}
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert [(r.item_name, r.rank) for r in top] == [(n, i + 1) for i, (n, _) in enumerate(want)]
    assert all(r.predicted_units == pytest.approx(totals[r.item_name]) for r in top)


def _canonical(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return json.dumps(v, sort_keys=True) if isinstance(v, dict) else None


def test_silver_orders_from_payloads_match_python(spark, data_root):
    p = ExtractTables(spark, os.path.join(data_root, "sf0.01")).payloads
    pdf = p.filter(F.col("doctype") == "Sales Order").toPandas()
    flagged = pdf[pdf.islatest]
    newest = flagged.sort_values(["creationdate", "batchid"]).iloc[-1]
    batch = pdf[(pdf.batchid == newest.batchid)]
    docs = {}
    for _, r in batch.iterrows():
        c = _canonical(r.data)
        if c is not None:
            docs[(r.doc_name, c)] = json.loads(c)
    want_rows = sum(max(len(d.get("items") or []), 1) * max(len(d.get("payment_schedule") or []), 1) for d in docs.values())
    got = bronze.silver_orders_from_payloads(p)
    assert got.count() == want_rows
    assert got.filter(F.col("md5").isNull()).count() == 0
    assert {r.sales_order_id for r in got.select("sales_order_id").distinct().collect()} == {d.get("name") for d in docs.values()}


def test_daily_ingest_summary_matches_python(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    p = ExtractTables(spark, base).payloads
    pdf = p.toPandas()
    newest = pdf.sort_values(["creationdate", "batchid"]).iloc[-1].batchid
    got = {r.doctype: r for r in jobs.daily_ingest_run(spark, base, out_dir=os.path.join(scratch, "run")).collect()}
    fanout_keys = {
        "Customer": [], "Item": [], "Sales Order": ["items", "payment_schedule"],
        "Sales Invoice": ["items", "payments", "sales_team"], "Quotation": ["items"],
    }
    for doctype, g in pdf[pdf.batchid == newest].groupby("doctype"):
        parsed = {(r.doc_name, _canonical(r.data)) for _, r in g.iterrows() if r.data is not None and _canonical(r.data)}
        silver = 0
        for _, c in parsed:
            d = json.loads(c)
            n = 1
            for k in fanout_keys[doctype]:
                v = d.get(k)
                n *= max(len(v) if isinstance(v, list) else 0, 1)
            silver += n
        r = got[doctype]
        assert (r.fetched, r.failed, r.documents, r.silver_rows) == (len(g), int(g.data.isna().sum()), len({n for n, _ in parsed}), silver)
    assert os.path.isdir(os.path.join(scratch, "run", "silver", "sales_order_items"))
    again = {r.doctype: tuple(r) for r in jobs.daily_ingest_run(spark, base, out_dir=os.path.join(scratch, "run")).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def test_daily_runs_in_order_detect_changes_from_stored_bronze(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    p = ExtractTables(spark, base).payloads
    expected = {
        (r.doctype, r.batchid): r.changed
        for r in bronze.bronze_change_detect(bronze.bronze_envelope_load(p)).collect()
    }
    batches = [r.batchid for r in p.select("batchid", "creationdate").distinct().orderBy("creationdate").collect()]
    out = os.path.join(scratch, "daily")
    for b in batches + batches[-1:]:
        for r in jobs.daily_ingest_run(spark, base, batchid=b, out_dir=out).collect():
            if (r.doctype, r.batchid) in expected:
                assert r.changed == expected[(r.doctype, r.batchid)], (r.doctype, b)
