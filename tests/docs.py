"""Build small extract tables from Python dicts for edge-case tests.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.schemas import CUSTOMER_DOC, INVOICE_DOC, ITEM_DOC, ORDER_DOC, QUOTATION_DOC, parse_schema

BATCH_DDL = "batchid string, creationdate string, islatest boolean"

B1 = {"batchid": "scheduled__2026-06-27T02:00:00+00:00", "creationdate": "2026-06-27 02:00:09", "islatest": False}
B2 = {"batchid": "scheduled__2026-06-28T02:00:00+00:00", "creationdate": "2026-06-28 02:00:11", "islatest": True}
B3 = {"batchid": "manual__2026-06-28T16:41:02+00:00", "creationdate": "2026-06-28 16:41:05", "islatest": True}


def _frame(spark: SparkSession, ddl: str, rows: list[dict]) -> DataFrame:
    schema = parse_schema(ddl + ", " + BATCH_DDL)
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def orders(spark, rows):
    return _frame(spark, ORDER_DOC, rows)


def customers(spark, rows):
    return _frame(spark, CUSTOMER_DOC, rows)


def items(spark, rows):
    return _frame(spark, ITEM_DOC, rows)


def invoices(spark, rows):
    return _frame(spark, INVOICE_DOC, rows)


def quotations(spark, rows):
    return _frame(spark, QUOTATION_DOC, rows)


def line(name, code, qty, delivered, rate, item_name=None, warehouse="Main"):
    return {
        "name": name,
        "item_code": code,
        "item_name": item_name or f"Item {code}",
        "qty": qty,
        "delivered_qty": delivered,
        "rate": rate,
        "amount": None if qty is None or rate is None else qty * rate,
        "warehouse": warehouse,
    }


def instalment(amount):
    return {
        "base_payment_amount": amount,
        "due_date": "2026-07-01",
        "payment_amount": amount,
        "outstanding": amount,
        "invoice_portion": 50.0,
    }


def order(name, customer, lines, batch=B2, instalments=None, order_date="2026-06-01", delivery="2026-06-30", **kw):
    row = {
        "name": name,
        "customer": customer,
        "transaction_date": order_date,
        "delivery_date": delivery,
        "status": "To Deliver",
        "company": "Test Co",
        "currency": "EUR",
        "items": lines,
        "payment_schedule": instalments,
        "modified": "2026-06-01 10:00:00.000000",
        **batch,
    }
    row.update(kw)
    return row


def customer(cid, name, batch=B2, **kw):
    row = {
        "name": cid,
        "customer_name": name,
        "customer_type": "Company",
        "creation": "2025-01-01 00:00:00.000000",
        "modified": "2025-02-01 00:00:00.000000",
        **batch,
    }
    row.update(kw)
    return row


def item(code, name, rate=10.0, batch=B2, **kw):
    row = {"item_code": code, "item_name": name, "standard_rate": rate, **batch}
    row.update(kw)
    return row
