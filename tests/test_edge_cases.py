"""Hand-built edge cases: grain, NULLs, name matching, literal search, date rules."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from orderlake.operators import bronze, forecast, silver, staging, star
from orderlake.operators import invoice_reports as inv
from orderlake.operators import order_reports as orders
from orderlake.operators import quotation_reports as quotes
from orderlake.operators.filters import FilterSet
from tests import docs

AS_OF = "2026-06-29"


def _star(spark, order_rows, customer_rows, item_rows):
    stg = staging.stg_sales_order(docs.orders(spark, order_rows))
    dc = star.dim_customer(staging.stg_customer(docs.customers(spark, customer_rows)))
    di = star.dim_item(staging.stg_item(docs.items(spark, item_rows)))
    return star.fact_sales_order(stg, dc, di, star.dim_company(stg))


def test_items_times_instalments_in_silver_one_row_per_line_in_staging(spark):
    o = docs.orders(
        spark,
        [docs.order("SO-1", "Acme", [docs.line("a", "I1", 2.0, 0.0, 5.0), docs.line("b", "I2", 1.0, 1.0, 3.0)],
                    instalments=[docs.instalment(4.0), docs.instalment(4.0)])],
    )
    assert silver.silver_sales_order(o).count() == 4
    stg = staging.stg_sales_order(o)
    assert sorted(r.line_no for r in stg.collect()) == [1, 2]


def test_order_without_items_keeps_one_row_with_null_key(spark):
    o = [docs.order("SO-2", "Acme", []), docs.order("SO-3", "Acme", None)]
    s = silver.silver_sales_order(docs.orders(spark, o)).collect()
    assert len(s) == 2 and all(r.is_fully_delivered == "No" and r.line_no is None for r in s)
    fact = _star(spark, o, [docs.customer("Acme", "Acme")], []).collect()
    assert len(fact) == 2 and all(r.fact_sales_key is None for r in fact)


def test_over_delivered_line_is_not_fully_delivered_and_not_in_backlog(spark):
    o = [docs.order("SO-4", "Acme", [docs.line("a", "I1", 10.0, 13.0, 2.0)])]
    s = silver.silver_sales_order(docs.orders(spark, o)).first()
    assert s.open_qty == -3.0 and s.is_fully_delivered == "No"
    fact = _star(spark, o, [docs.customer("Acme", "Acme")], [docs.item("I1", "Widget")])
    assert orders.open_order_lines(fact).count() == 0


def test_namesakes_do_not_duplicate_lines_and_lowest_id_wins(spark):
    custs = [docs.customer("Acme - 1", "Acme"), docs.customer("Acme", " ACME ")]
    o = [docs.order("SO-5", " acme", [docs.line("a", "I1", 1.0, 0.0, 2.0)])]
    fact = _star(spark, o, custs, [docs.item("I1", "Widget")]).collect()
    assert len(fact) == 1
    assert fact[0].customer_key == hashlib.md5(b"Acme").hexdigest()
    assert fact[0].customer_name == " ACME "


def test_literal_search_and_quotes(spark):
    custs = [docs.customer("O'Neil", "O'Neil")]
    o = [
        docs.order("SO-50%", "O'Neil", [docs.line("a", "I1", 1.0, 0.0, 2.0)]),
        docs.order("SO-5000", "O'Neil", [docs.line("a", "I1", 1.0, 0.0, 2.0)]),
    ]
    lines = orders.open_order_lines(_star(spark, o, custs, [docs.item("I1", "Widget")]))
    hit = orders.orders_overview_search(lines, FilterSet(search="50%", customers=("O'Neil",)))
    assert [r.sales_order_id for r in hit.collect()] == ["SO-50%"]
    assert orders.backlog_search(lines, FilterSet(search="_")).count() == 0


def test_overview_status_without_promised_date_is_an_error(spark):
    lines = orders.open_order_lines(_star(spark, [docs.order("SO-1", "A", [])], [], []))
    with pytest.raises(ValueError):
        orders.orders_overview_search(lines, FilterSet(delivery_status="Overdue"))


def test_backlog_delivery_status_boundaries(spark):
    deliveries = {"SO-a": "2026-06-28", "SO-b": "2026-06-29", "SO-c": "2026-07-02", "SO-d": "2026-07-03", "SO-e": None}
    o = [docs.order(k, "Acme", [docs.line("a", "I1", 1.0, 0.0, 2.0)], delivery=v) for k, v in deliveries.items()]
    lines = orders.open_order_lines(_star(spark, o, [docs.customer("Acme", "Acme")], [docs.item("I1", "W")]))
    got = {r.sales_order_id: r.delivery_status for r in orders.backlog_detail(lines, AS_OF).collect()}
    assert got == {"SO-a": "Overdue", "SO-b": "Urgent", "SO-c": "Urgent", "SO-d": "On Track", "SO-e": "On Track"}


def _rollup_rows(spark, rows):
    schema = "sales_invoice_id string, customer_name string, sales double, posting_date date, due_date date, payment double, outstanding double"
    return spark.createDataFrame(rows, schema)


def test_aging_buckets_and_due_today(spark):
    as_of = dt.date(2026, 6, 29)
    ages = [0, 1, 30, 31, 60, 61, 90, 91, None]
    rows = [
        (f"INV-{i}", "Acme", 10.0, as_of, None if a is None else as_of - dt.timedelta(days=a), 0.0, 5.0)
        for i, a in enumerate(ages)
    ]
    st = inv.invoice_status(_rollup_rows(spark, rows), as_of)
    got = {r.sales_invoice_id: r for r in st.collect()}
    assert got["INV-0"].status == "Overdue" and got["INV-0"].aging_days == 0
    buckets = {r.sales_invoice_id: r.b for r in st.select("sales_invoice_id", inv.aging_bucket(F.col("aging_days")).alias("b")).collect()}
    assert [buckets[f"INV-{i}"] for i in range(9)] == [
        "Not Due", "0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "90+", "Unknown"]


def test_completion_pct_zero_amount(spark):
    rows = [("A", "c", 0.0, None, None, 5.0, 1.0), ("B", "c", 0.0, None, None, 0.0, 1.0), ("C", "c", 10.0, None, None, None, 1.0)]
    got = {r.sales_invoice_id: r.completion_pct for r in inv.invoice_status(_rollup_rows(spark, rows), AS_OF).collect()}
    assert got == {"A": 0.0, "B": None, "C": None}


def test_outstanding_allocation_follows_line_amounts(spark):
    schema = "sales_invoice_id string, customer_name string, item_name string, item_qty double, item_amount double, outstanding_amount double"
    fact = spark.createDataFrame(
        [("I", "c", "x", 1.0, 60.0, 50.0), ("I", "c", "y", 1.0, 40.0, 50.0), ("J", "c", "x", 1.0, 0.0, 10.0), ("J", "c", "y", 1.0, 0.0, 10.0)],
        schema,
    )
    got = {(r.sales_invoice_id, r.item_name): r.allocated_outstanding for r in inv.allocated_lines(fact).collect()}
    assert got == {("I", "x"): 30.0, ("I", "y"): 20.0, ("J", "x"): 5.0, ("J", "y"): 5.0}


def test_quotation_expiry_boundaries(spark):
    as_of = dt.date(2026, 6, 29)
    schema = "quotation_id string, customer_name string, status string, transaction_date date, valid_till date, net_total double, total_qty double"
    rows = [(f"Q{d}", "c", "Open", as_of, as_of + dt.timedelta(days=d), 1.0, 1.0) for d in (0, 1, 8, 9)]
    exp = quotes.quotation_expiry(spark.createDataFrame(rows, schema), as_of)
    states = {r.quotation_id: r.quotation_state for r in exp.collect()}
    assert states == {"Q0": "Expired", "Q1": "Active", "Q8": "Active", "Q9": "Active"}
    assert sorted(r.quotation_id for r in quotes.quotation_expiring(exp).collect()) == ["Q1", "Q8"]


def test_score_is_null_for_order_dated_tomorrow(spark):
    schema = "customer_name string, sales_order_id string, order_date date, qty double"
    lines = spark.createDataFrame([("A", "S1", dt.date(2026, 6, 30), 1.0), ("B", "S2", dt.date(2026, 6, 28), 2.0)], schema)
    got = {r.customer_name: r.score for r in forecast.customer_likelihood(lines, AS_OF).collect()}
    assert got["A"] is None and got["B"] == pytest.approx(0.5)


def test_holt_fixed_parameters(spark):
    schema = "ds date, y double"
    start = dt.date(2026, 1, 1)
    s = spark.createDataFrame([(start + dt.timedelta(days=i), v) for i, v in enumerate([10.0, 12.0, 0.0, 15.0, 18.0])], schema)
    f = forecast.holt_grid_forecast(s, "ds", "y", 2, alphas=[0.5], betas=[0.25]).orderBy("ds").collect()
    level, trend = 15.171875, 1.92578125
    assert f[0].forecast == pytest.approx(level + trend) and f[1].forecast == pytest.approx(level + 2 * trend)
    one = forecast.holt_grid_forecast(s.limit(1), "ds", "y", 3).collect()
    assert [r.forecast for r in one] == [10.0, 10.0, 10.0] and one[0].alpha is None


def test_fallback_versus_model_threshold(spark):
    schema = "order_date date, item_name string, units double"
    start = dt.date(2026, 5, 1)
    rows = [(start + dt.timedelta(days=i), "four", 1.0) for i in range(4)]
    rows += [(start + dt.timedelta(days=i), "five", 2.0) for i in range(5)]
    daily = spark.createDataFrame(rows, schema)
    assert {r.item_name for r in forecast.item_forecast(daily, 7).collect()} == {"five"}
    fb = forecast.item_forecast_fallback(daily, 7, AS_OF).collect()
    assert {r.item_name for r in fb} == {"four"} and len(fb) == 7 and fb[0].ds == dt.date(2026, 6, 30)


def test_truncated_payload_is_quarantined_and_key_order_does_not_change_hash(spark):
    # Payload texts are made up for the test.
    rows = [
        (1, "Customer", "C1", "b1", "2026-06-28 02:00:00", True, '{"name": "C1", "a": 1, "b": {"x": 1.0}}', None),
        (2, "Customer", "C1", "b1", "2026-06-28 02:00:00", True, '{"b": {"x": 1}, "a": 1.0, "name": "C1"}', None),
        (3, "Customer", "C2", "b1", "2026-06-28 02:00:00", True, '{"name": "C2", "a": ', None),
        (4, "Customer", "C3", "b1", "2026-06-28 02:00:00", True, None, "timeout"),
        (5, "Customer", "C4", "b1", "2026-06-28 02:00:00", True, "[]", None),
        (6, "Customer", "C5", "b1", "2026-06-28 02:00:00", True, '{"name": "C5"} trailing', None),
    ]
    schema = "payload_id long, doctype string, doc_name string, batchid string, creationdate string, islatest boolean, data string, fetch_error string"
    p = spark.createDataFrame(rows, schema)
    b = bronze.bronze_envelope_load(p).collect()
    assert [r.doc_name for r in b] == ["C1"]
    q = bronze.payload_parse_quarantine(p).first()
    assert (q.fetched, q.failed, q.unparsed, q.parsed, q.with_error) == (6, 1, 3, 2, 1)


def test_document_grain_keeps_the_lowest_line(spark):
    rows = [
        {"name": "INV-1", "customer_name": "Acme", "company": "Test Co", "docstatus": 1, "outstanding_amount": 50.0,
         "items": [{"item_code": "A", "amount": 60.0}, {"item_code": "B", "amount": 40.0}], **docs.B2},
    ]
    doc = staging.stg_sales_invoice(docs.invoices(spark, rows), grain="document").collect()
    assert [(r.line_no, r.item_code, r.item_amount) for r in doc] == [(1, "A", 60.0)]
    assert staging.stg_sales_invoice(docs.invoices(spark, rows)).count() == 2
    with pytest.raises(ValueError):
        staging.stg_quotation(docs.quotations(spark, []), grain="page")


def test_item_changed_nulled_deleted_and_restored(spark):
    from orderlake.operators import history

    def batch(day):
        return {"batchid": f"scheduled__2026-06-0{day}", "creationdate": f"2026-06-0{day} 02:00:00", "islatest": day >= 4}

    rows = [
        docs.item("I1", "Widget", 10.0, batch=batch(1)),
        docs.item("I1", "Widget", 12.0, batch=batch(2)),
        docs.item("I1", "Widget", None, batch=batch(3)),
        docs.item("I2", "Other", 1.0, batch=batch(4)),
        docs.item("I1", "Widget", None, batch=batch(5)),
    ]
    items = docs.items(spark, rows)
    versions = sorted(
        ((r.standard_rate, str(r.valid_from), str(r.valid_to)) for r in history.snapshot_item_history(items).collect() if r.item_code == "I1"),
        key=lambda v: v[1],
    )
    assert versions == [
        (10.0, "2026-06-01 02:00:00", "2026-06-02 02:00:00"),
        (12.0, "2026-06-02 02:00:00", "2026-06-03 02:00:00"),
        (None, "2026-06-03 02:00:00", "2026-06-04 02:00:00"),
        (None, "2026-06-05 02:00:00", "None"),
    ]
    h = None
    for day in range(1, 6):
        snap = items.filter(F.col("creationdate") == batch(day)["creationdate"]).select("item_code", *history.ITEM_TRACKED)
        h = history.scd2_merge(h, snap, "item_code", history.ITEM_TRACKED, F.to_timestamp(F.lit(batch(day)["creationdate"])))
    incremental = sorted(
        ((r.standard_rate, str(r.valid_from), str(r.valid_to)) for r in h.collect() if r.item_code == "I1"), key=lambda v: v[1]
    )
    assert incremental == versions
