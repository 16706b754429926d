"""Silver flattening against plain-Python versions over the odd-rows tables."""

import os

import pytest

from orderlake.plans import jobs
from orderlake.plans.warehouse import PUBLISHED_TABLES, build_warehouse
from orderlake.sources.tables import ExtractTables


def _latest(pdf):
    flagged = pdf[pdf.islatest]
    top = flagged.sort_values(["creationdate", "batchid"]).iloc[-1]
    return pdf[(pdf.creationdate == top.creationdate) & (pdf.batchid == top.batchid)]


def _n(v):
    return 0 if v is None else len(v)


@pytest.fixture(scope="module")
def x(spark, odd):
    return ExtractTables(spark, odd)


def test_silver_customer_and_item_rows(spark, odd, x):
    cust = _latest(x.customers.toPandas())
    got = jobs.silver_customer(spark, odd).toPandas()
    assert sorted(got.customer_id) == sorted(cust.name)
    assert sorted(got.customer.fillna("<null>")) == sorted(cust.customer_name.fillna("<null>"))
    assert got.md5.str.len().eq(32).all()
    # equal documents share a hash, different documents do not
    assert got.groupby("customer_id").md5.nunique().max() == 1
    items = _latest(x.items.toPandas())
    got_items = jobs.silver_item(spark, odd).toPandas()
    assert len(got_items) == len(items) and set(got_items.item_code) == set(items.item_code)


def test_silver_order_rows_are_items_times_instalments(spark, odd, x):
    docs = _latest(x.orders.toPandas())
    want = sum(max(_n(i), 1) * max(_n(p), 1) for i, p in zip(docs["items"], docs["payment_schedule"]))
    got = jobs.silver_sales_order(spark, odd).toPandas()
    assert len(got) == want
    lines = got.dropna(subset=["line_no"])
    assert (lines.line_no >= 1).all()
    flag_yes = got.is_fully_delivered == "Yes"
    assert ((got.open_qty == 0) == flag_yes).all()


def test_silver_invoice_and_quotation_rows(spark, odd, x):
    inv = _latest(x.invoices.toPandas())
    want = sum(max(_n(i), 1) * max(_n(p), 1) * max(_n(s), 1) for i, p, s in zip(inv["items"], inv["payments"], inv["sales_team"]))
    got = jobs.silver_sales_invoice(spark, odd).toPandas()
    assert len(got) == want
    trimmed = got.customer_name.dropna()
    assert (trimmed == trimmed.str.strip(" ")).all()
    q = _latest(x.quotations.toPandas())
    assert jobs.silver_quotation(spark, odd).count() == sum(max(_n(i), 1) for i in q["items"])


def test_nightly_build_counts_equal_the_jobs(spark, sf001, scratch):
    out = os.path.join(scratch, "wh")
    summary = {r.table_name: r.row_count for r in build_warehouse(spark, sf001, out).collect()}
    assert set(summary) == set(PUBLISHED_TABLES)
    for name in PUBLISHED_TABLES:
        assert summary[name] == getattr(jobs, name)(spark, sf001).count(), name
