"""Ready-to-run jobs: each reads the extract tables under ``base_dir`` and returns a report.

Every job is ``job(spark, base_dir, **parameters) -> DataFrame`` and builds only
the layers it needs through a lazy ``Warehouse``.  Parameters default to the
dashboard's values; ``as_of`` always replaces the wall clock.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import activity, batches, billing, bronze, forecast, history, quality, reconcile, sales_insights, silver, staging, star
from orderlake.operators import invoice_reports as inv
from orderlake.operators import order_reports as orders
from orderlake.operators import quotation_reports as quotes
from orderlake.operators.filters import NO_FILTER, FilterSet, apply, backlog_filter
from orderlake.plans import warehouse
from orderlake.plans.ingest import run_daily_ingest
from orderlake.plans.warehouse import Warehouse, build_warehouse, quality_input_tables
from orderlake.session import checkpoint_root
from orderlake.sinks import export_csv_file, table_append, table_overwrite
from orderlake.sources import listing
from orderlake.sources.tables import ExtractTables

AS_OF = star.DEFAULT_AS_OF


def _wh(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> Warehouse:
    """A lazy warehouse over the extract tables under ``base_dir``."""
    return Warehouse(spark, base_dir, as_of=as_of)


def _x(spark: SparkSession, base_dir: str) -> ExtractTables:
    """Handles on the extract tables under ``base_dir``."""
    return ExtractTables(spark, base_dir)


# ---------------------------------------------------------------- batches, Silver, Bronze


def latest_batch_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch each document table's Silver load reads under the batch-time rule and the batch-id rule, with row counts."""
    x = _x(spark, base_dir)
    return batches.latest_batch_pick(
        {
            "customer_docs": x.customers,
            "item_docs": x.items,
            "order_docs": x.orders,
            "invoice_docs": x.invoices,
            "quotation_docs": x.quotations,
        }
    )


def silver_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver customers from the newest extract batch: ids renamed, text untouched, with lineage."""
    return silver.silver_customer(_x(spark, base_dir).customers)


def silver_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver items from the newest extract batch, with lineage."""
    return silver.silver_item(_x(spark, base_dir).items)


def silver_sales_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver order rows (order x item x instalment) from the newest batch, with open quantity, open amount and the delivered flag."""
    return silver.silver_sales_order(_x(spark, base_dir).orders)


def silver_sales_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver invoice rows (invoice x item x payment x salesperson) from the newest batch."""
    return silver.silver_sales_invoice(_x(spark, base_dir).invoices)


def silver_quotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver quotation rows (quotation x item) from the newest batch, dates typed."""
    return silver.silver_quotation(_x(spark, base_dir).quotations)


def silver_orders_from_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver order rows parsed from the raw JSON payloads of the newest order batch; unparsable payloads give no rows."""
    return bronze.silver_orders_from_payloads(_x(spark, base_dir).payloads)


def bronze_envelope_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows: one per document content per batch over valid payloads, with a content hash."""
    return bronze.bronze_envelope_load(_x(spark, base_dir).payloads)


def bronze_change_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents added and removed by content per document type and batch, against the previous batch."""
    return bronze.bronze_change_detect(bronze.bronze_envelope_load(_x(spark, base_dir).payloads))


def payload_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched, failed, unparsable and parsed payload counts per document type and batch."""
    return bronze.payload_parse_quarantine(_x(spark, base_dir).payloads)


def _run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def daily_ingest_run(
    spark: SparkSession, base_dir: str, batchid: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run one extract batch end to end into ``out_dir`` (a fresh folder by default); return its summary."""
    out = out_dir or _run_folder(spark, "daily-ingest")
    return run_daily_ingest(spark, _x(spark, base_dir).payloads, out, batchid)


def erp_document_pages(spark: SparkSession, base_dir: str, page_size: int = listing.PAGE_SIZE) -> DataFrame:
    """Every listed ERP document with its page, read one page per task; failed fetches stay as rows with their error."""
    payloads = _x(spark, base_dir).payloads
    path = os.path.join(_run_folder(spark, "listing"), "listing")
    return listing.read_pages(payloads, path, listing.export_listing(payloads, path, page_size))


def payload_export_reconcile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed documents against a second export: same, changed (with the fields) or on one side only.

    Failed and malformed rows of both sides go to ``quarantine`` in ``out_dir``
    (a fresh folder by default), and their numbers to ``quarantine_counts``.
    """
    x = _x(spark, base_dir)
    out = out_dir or _run_folder(spark, "reconcile")
    sides = reconcile.both_sides(x.payloads, x.reexports)
    quarantine = os.path.join(out, "quarantine")
    table_overwrite(sides.filter("state <> 'parsed'"), quarantine, refuse_empty=False)
    counts = reconcile.quarantine_counts(spark.read.parquet(quarantine))
    table_overwrite(counts, os.path.join(out, "quarantine_counts"), refuse_empty=False)
    return reconcile.reconcile_documents(sides)


# ---------------------------------------------------------------- staging and history


def stg_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer staging over all batches: newest version per customer, group and territory defaulted, dates typed."""
    return _wh(spark, base_dir).stg_customer


def stg_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item staging over all batches: newest version per item code, category and country defaulted."""
    return _wh(spark, base_dir).stg_item


def stg_sales_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line staging over all batches: newest version per order, one row per line, trimmed and typed."""
    return _wh(spark, base_dir).stg_sales_order


def stg_sales_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice-line staging over all batches: newest version per invoice, one row per line, largest payment kept."""
    return _wh(spark, base_dir).stg_sales_invoice


def stg_quotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotation-line staging over all batches: newest version per quotation, one row per line."""
    return _wh(spark, base_dir).stg_quotation


def stg_quotation_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-only quotation staging: one row per quotation, loaded only past the largest creation time seen."""
    return staging.stg_quotation_append(_x(spark, base_dir).quotations)


def snapshot_item_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 item history over all batches, closing versions on change or disappearance."""
    return history.snapshot_item_history(_x(spark, base_dir).items)


def snapshot_item_current(spark: SparkSession, base_dir: str, as_of_time: str = "2026-06-27 12:00:00") -> DataFrame:
    """The items as they stood at ``as_of_time``, read from the type-2 item history."""
    hist = history.snapshot_item_history(_x(spark, base_dir).items)
    return history.items_as_of(hist, F.to_timestamp(F.lit(as_of_time)))


def snapshot_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 customer history dated by modified date; vanished customers stay open."""
    return history.snapshot_customer_history(_x(spark, base_dir).customers)


def snapshot_company_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each selling company from the first batch whose orders show it, as insert-only history."""
    return history.snapshot_company_history(_x(spark, base_dir).orders)


# ---------------------------------------------------------------- star schema


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension with MD5 surrogate keys."""
    return _wh(spark, base_dir).dim_customer


def dim_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item dimension with MD5 surrogate keys."""
    return _wh(spark, base_dir).dim_item


def dim_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company dimension from the companies seen on order lines."""
    return _wh(spark, base_dir).dim_company


def dim_date(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Date dimension over distinct order dates with calendar attributes."""
    return _wh(spark, base_dir, as_of).dim_date


def fact_sales_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line fact with customer, item and company keys, zero-filled measures and text defaults."""
    return _wh(spark, base_dir).fact_sales_order


def fact_sales_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice-line fact with customer, company and item keys and a document key."""
    return _wh(spark, base_dir).fact_sales_invoice


def fact_quotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotation-line fact with item attributes, customer and company keys and three date-role keys."""
    return _wh(spark, base_dir).fact_quotation


# ---------------------------------------------------------------- nightly build


def warehouse_nightly_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the whole warehouse into ``out_dir`` (a fresh folder by default)."""
    return build_warehouse(spark, base_dir, out_dir or _run_folder(spark, "warehouse"))


def warehouse_batch_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the extract batches one by one to a stored warehouse; documents inserted, updated and unchanged per batch."""
    return warehouse.batch_load_report(warehouse.load_batches(spark, base_dir, out_dir or _run_folder(spark, "warehouse")))


def fact_change_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each extract batch added, changed and removed in the three facts, row by row."""
    return warehouse.fact_change_feed(warehouse.load_batches(spark, base_dir, out_dir or _run_folder(spark, "warehouse"))[-1])


# ---------------------------------------------------------------- quality


def _quality_tables(spark: SparkSession, base_dir: str, out_dir: str | None) -> dict[str, DataFrame]:
    """Rule tables over staging computed once (published to ``out_dir`` or checkpointed)."""
    return quality_input_tables(spark, base_dir, out_dir)


def quality_not_null(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Not-null rules; staging is materialised once (into ``out_dir`` when given)."""
    return quality.quality_not_null(_quality_tables(spark, base_dir, out_dir))


def quality_unique(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uniqueness rules; staging is materialised once (into ``out_dir`` when given)."""
    return quality.quality_unique(_quality_tables(spark, base_dir, out_dir))


def quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All quality rules; staging is materialised once (into ``out_dir`` when given)."""
    return quality.quality_report(_quality_tables(spark, base_dir, out_dir))


# ---------------------------------------------------------------- order overview


def orders_mtd_kpis(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, f: FilterSet = NO_FILTER) -> DataFrame:
    """Month-to-date amount, distinct orders and mean line amount over open order lines."""
    return orders.orders_mtd_kpis(_wh(spark, base_dir, as_of).open_order_lines, as_of, f)


def orders_over_time(spark: SparkSession, base_dir: str, grain: str = "month", f: FilterSet = NO_FILTER) -> DataFrame:
    """Distinct open orders per day, month or year of order date."""
    return orders.orders_over_time(_wh(spark, base_dir).open_order_lines, grain, f)


def orders_over_time_approx(spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER) -> DataFrame:
    """Estimated distinct open orders per month (HyperLogLog++)."""
    return orders.orders_over_time_approx(_wh(spark, base_dir).open_order_lines, f)


def orders_top_customers(spark: SparkSession, base_dir: str, k: int = 10, f: FilterSet = NO_FILTER) -> DataFrame:
    """Top customers by open-line amount."""
    return orders.orders_top_customers(_wh(spark, base_dir).open_order_lines, k, f)


def orders_top_items(spark: SparkSession, base_dir: str, k: int = 10, f: FilterSet = NO_FILTER) -> DataFrame:
    """Top item names by open-line amount."""
    return orders.orders_top_items(_wh(spark, base_dir).open_order_lines, k, f)


def orders_recent(spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER) -> DataFrame:
    """Every open order line, newest order date first."""
    return orders.orders_recent(_wh(spark, base_dir).open_order_lines, f)


def orders_overview_search(spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER) -> DataFrame:
    """Open order lines restricted by the overview filter set."""
    return orders.orders_overview_search(_wh(spark, base_dir).open_order_lines, f)


# ---------------------------------------------------------------- backlog


def backlog_kpis(
    spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Open value, orders, mean lead days, open quantity, customers and items of the backlog."""
    return orders.backlog_kpis(_wh(spark, base_dir).open_order_lines, f, as_of)


def backlog_kpis_approx(
    spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Backlog KPIs with estimated distinct counts."""
    return orders.backlog_kpis_approx(_wh(spark, base_dir).open_order_lines, f, as_of)


def backlog_by_customer(
    spark: SparkSession, base_dir: str, k: int = 15, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Top customers by open backlog value, with open quantity and order count."""
    return orders.backlog_by_customer(_wh(spark, base_dir).open_order_lines, k, f, as_of)


def backlog_by_item(
    spark: SparkSession, base_dir: str, k: int = 15, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Top item names by open backlog value, with open quantity and order count."""
    return orders.backlog_by_item(_wh(spark, base_dir).open_order_lines, k, f, as_of)


def backlog_by_warehouse(
    spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Open backlog value, quantity, orders and lines per shipping warehouse."""
    return orders.backlog_by_warehouse(_wh(spark, base_dir).open_order_lines, f, as_of)


def backlog_monthly_trend(
    spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Open value, quantity and distinct orders per order month."""
    return orders.backlog_monthly_trend(_wh(spark, base_dir).open_order_lines, f, as_of)


def _backlog_lines(spark: SparkSession, base_dir: str, f: FilterSet, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Open order lines that pass the backlog filters."""
    return apply(_wh(spark, base_dir, as_of).open_order_lines, backlog_filter(f, as_of))


def backlog_detail(
    spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, sort: str = "delivery_date_asc", f: FilterSet = NO_FILTER
) -> DataFrame:
    """Open lines with pending amount, days until delivery and delivery status."""
    return orders.backlog_detail(_wh(spark, base_dir, as_of).open_order_lines, as_of, sort, f)


def backlog_search(
    spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Backlog detail restricted by the user filter set."""
    return orders.backlog_search(_wh(spark, base_dir, as_of).open_order_lines, f, as_of)


def backlog_status_distribution(spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER) -> DataFrame:
    """Distinct open orders per order status."""
    return orders.backlog_status_distribution(_backlog_lines(spark, base_dir, f))


def backlog_daily_by_status(
    spark: SparkSession, base_dir: str, status: str | None = None, f: FilterSet = NO_FILTER
) -> DataFrame:
    """Distinct open orders per order date and status."""
    return orders.backlog_daily_by_status(_backlog_lines(spark, base_dir, f), status)


def backlog_order_drilldown(
    spark: SparkSession, base_dir: str, status: str | None = None, order_date: str | dt.date | None = None, f: FilterSet = NO_FILTER
) -> DataFrame:
    """One row per open order: its first open line and that line's pending value."""
    return orders.backlog_order_drilldown(_backlog_lines(spark, base_dir, f), status, order_date)


def backlog_summary(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, f: FilterSet = NO_FILTER) -> DataFrame:
    """Overdue and urgent line counts, mean days to delivery and largest pending amount."""
    wh = _wh(spark, base_dir, as_of)
    return orders.backlog_summary(orders.backlog_detail(wh.open_order_lines, as_of, f=f))


def active_customers_by_window(
    spark: SparkSession, base_dir: str, windows: tuple[int, ...] = activity.WINDOWS, out_dir: str | None = None
) -> DataFrame:
    """Estimated active customers and items in the week, month, quarter and year before each day, from stored summaries."""
    path = os.path.join(out_dir or _run_folder(spark, "activity"), "daily_activity")
    table_append(activity.daily_summaries(_wh(spark, base_dir).fact_sales_order), path)
    return activity.active_by_window(spark.read.parquet(path), windows)


# ---------------------------------------------------------------- delivery and filters


def delivery_kpis(
    spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Orders promised on or before their order date, orders promised later, and the mean lead time."""
    return orders.delivery_kpis(_wh(spark, base_dir).open_fact_lines, f, as_of)


def delivery_top_customers(
    spark: SparkSession, base_dir: str, k: int = 10, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Top customers by open-line amount, unmatched lines kept as Unknown Customer."""
    return orders.delivery_top_customers(_wh(spark, base_dir).open_fact_lines, k, f, as_of)


def delivery_customer_items(
    spark: SparkSession, base_dir: str, customer: str | None = None, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """One customer's open quantity and amount per item name (default: the top customer)."""
    return orders.delivery_customer_items(_wh(spark, base_dir).open_fact_lines, customer, f, as_of)


def delivery_top_items(
    spark: SparkSession, base_dir: str, k: int = 10, f: FilterSet = NO_FILTER, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Top item names by open ordered quantity."""
    return orders.delivery_top_items(_wh(spark, base_dir).open_fact_lines, k, f, as_of)


def filter_date_bounds(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Default filter dates: earliest order date and latest delivery date of open lines."""
    return orders.filter_date_bounds(_wh(spark, base_dir).open_fact_lines, as_of)


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct customers, items and statuses of open lines, for filter choices."""
    return orders.filter_options(_wh(spark, base_dir).open_fact_lines)


# ---------------------------------------------------------------- billing


def order_billing_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order line: ordered quantity, net quantity on submitted invoices, unbilled remainder and invoice count."""
    x = _x(spark, base_dir)
    return billing.order_billing_status(x.orders, x.invoices)


# ---------------------------------------------------------------- invoices


def _status_rows(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Invoice rollup rows with aging days, status and completion."""
    return inv.invoice_status(inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice), as_of)


def invoice_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per invoice: customer, summed line sales, latest dates, payment and outstanding."""
    return inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice)


def invoice_status(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Paid, Overdue or Unpaid per invoice with aging days and completion, newest first."""
    return _status_rows(spark, base_dir, as_of)


def invoice_kpis(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Total sales, paid, unpaid, collection rate, customers, mean invoice value and mean aging."""
    return inv.invoice_kpis(_status_rows(spark, base_dir, as_of))


def invoice_alerts(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.date = AS_OF,
    max_unpaid: float = inv.DEFAULT_MAX_UNPAID,
    max_overdue: int = inv.DEFAULT_MAX_OVERDUE,
) -> DataFrame:
    """Alert flags for total unpaid above a limit and too many overdue invoices."""
    return inv.invoice_alerts(_status_rows(spark, base_dir, as_of), max_unpaid, max_overdue)


def invoice_aging(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Outstanding amount and invoice count per aging bucket."""
    return inv.invoice_aging(_status_rows(spark, base_dir, as_of))


def invoice_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, payments and outstanding per posting date."""
    return inv.invoice_daily_trend(_status_rows(spark, base_dir))


def invoice_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, payments, outstanding and collection rate per customer."""
    return inv.invoice_by_customer(_status_rows(spark, base_dir))


def invoice_top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top customers by invoiced value and by outstanding."""
    return inv.invoice_top_customers(inv.invoice_by_customer(_status_rows(spark, base_dir)), k)


def invoice_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoiced quantity, amount and allocated outstanding per item name."""
    return inv.invoice_by_item(_wh(spark, base_dir).fact_sales_invoice)


def invoice_top_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top item names by revenue and by allocated outstanding."""
    return inv.invoice_top_items(inv.invoice_by_item(_wh(spark, base_dir).fact_sales_invoice), k)


def invoice_customer_items(spark: SparkSession, base_dir: str, customer: str | None = None) -> DataFrame:
    """One customer's invoiced quantity, amount and allocated outstanding per item (default: the top customer)."""
    return inv.invoice_customer_items(_wh(spark, base_dir).fact_sales_invoice, customer)


def invoice_daily_sales_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily invoiced sales with missing days filled by zero."""
    return forecast.invoice_daily_sales_filled(inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice))


def invoice_forecast(spark: SparkSession, base_dir: str, horizon: int = forecast.DEFAULT_REVENUE_HORIZON) -> DataFrame:
    """Holt forecast of daily invoiced sales."""
    return forecast.invoice_forecast(inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice), horizon)


def invoice_forecast_backtest(
    spark: SparkSession, base_dir: str, horizon: int = forecast.DEFAULT_REVENUE_HORIZON
) -> DataFrame:
    """How far the sales forecast would have been off from every past month end."""
    return forecast.invoice_forecast_backtest(inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice), horizon)


def invoice_forecast_by_customer(
    spark: SparkSession, base_dir: str, horizon: int = forecast.DEFAULT_REVENUE_HORIZON
) -> DataFrame:
    """Holt forecast of each customer's own daily invoiced sales, all customers fitted in parallel."""
    rollup = inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice).filter("customer_name IS NOT NULL")
    return forecast.invoice_forecast(rollup, horizon, keys=["customer_name"])


def invoice_customer_forecast(
    spark: SparkSession, base_dir: str, horizon: int = forecast.DEFAULT_REVENUE_HORIZON
) -> DataFrame:
    """The sales forecast split among customers by their share of invoiced value."""
    rollup = inv.invoice_rollup(_wh(spark, base_dir).fact_sales_invoice)
    return forecast.invoice_customer_forecast(
        forecast.invoice_forecast(rollup, horizon), inv.invoice_by_customer(inv.invoice_status(rollup))
    )


# ---------------------------------------------------------------- quotations


def _expiry(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Quotation rollup rows with days to expiry and state."""
    return quotes.quotation_expiry(quotes.quotation_rollup(_wh(spark, base_dir).fact_quotation), as_of)


def quotation_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per dated quotation with customer, status, dates and header totals."""
    return quotes.quotation_rollup(_wh(spark, base_dir).fact_quotation)


def quotation_expiry(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Active or Expired per quotation with days to expiry, newest first."""
    return _expiry(spark, base_dir, as_of)


def quotation_kpis(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, **filters) -> DataFrame:
    """Total quoted value, count, active and expired counts and mean value."""
    return quotes.quotation_kpis(quotation_search(spark, base_dir, as_of, **filters))


def quotation_status_counts(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, **filters) -> DataFrame:
    """Quotations per Active or Expired state."""
    return quotes.quotation_status_counts(quotation_search(spark, base_dir, as_of, **filters))


def quotation_expiring(spark: SparkSession, base_dir: str, days: int = 7, as_of: str | dt.date = AS_OF, **filters) -> DataFrame:
    """Quotations expiring within the coming days (default seven)."""
    return quotes.quotation_expiring(quotation_search(spark, base_dir, as_of, **filters), days)


def quotation_by_customer(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Every customer ranked by quoted net value."""
    return quotes.quotation_by_customer(quotation_search(spark, base_dir, **filters))


def quotation_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item name ranked by quoted value, each quotation split equally over its lines."""
    return quotes.quotation_by_item(_wh(spark, base_dir).fact_quotation)


def quotation_daily_trend(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Quoted net value per transaction date."""
    return quotes.quotation_daily_trend(quotation_search(spark, base_dir, **filters))


def quotation_search(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, **filters) -> DataFrame:
    """Quotations restricted by customers, date bounds, minimum value and an id pattern."""
    return quotes.quotation_search(_expiry(spark, base_dir, as_of), **filters)


def quotation_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotations per customer, how many were ordered or lost, and the conversion rate."""
    return quotes.quotation_conversion(quotes.quotation_rollup(_wh(spark, base_dir).fact_quotation))


def quotation_forecast(spark: SparkSession, base_dir: str, horizon: int = forecast.DEFAULT_REVENUE_HORIZON) -> DataFrame:
    """Holt forecast of daily quoted value when quoted value is positive."""
    return forecast.quotation_forecast(quotes.quotation_daily_trend(_expiry(spark, base_dir)), horizon)


# ---------------------------------------------------------------- demand


def _forecast_lines(spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER) -> DataFrame:
    """Order lines used by demand forecasts: both dimensions matched, delivered lines included."""
    return forecast.forecast_lines(_wh(spark, base_dir).fact_sales_order, f)


def daily_item_units(spark: SparkSession, base_dir: str, f: FilterSet = NO_FILTER) -> DataFrame:
    """Units ordered per day and item name, the input of the demand forecasts."""
    return forecast.daily_item_units(_forecast_lines(spark, base_dir, f))


def item_forecast(
    spark: SparkSession, base_dir: str, horizon: int = forecast.DEFAULT_ITEM_HORIZON, f: FilterSet = NO_FILTER
) -> DataFrame:
    """History and trend-plus-weekly forecast per item name with at least five sale dates."""
    return forecast.item_forecast(forecast.item_daily_series(_forecast_lines(spark, base_dir, f)), horizon)


def item_forecast_fallback(
    spark: SparkSession,
    base_dir: str,
    horizon: int = forecast.DEFAULT_ITEM_HORIZON,
    as_of: str | dt.date = AS_OF,
    f: FilterSet = NO_FILTER,
) -> DataFrame:
    """Flat forecast from as_of for item names with one to four sale dates."""
    daily = forecast.item_daily_series(_forecast_lines(spark, base_dir, f))
    return forecast.item_forecast_fallback(daily, horizon, as_of)


def item_forecast_top(
    spark: SparkSession,
    base_dir: str,
    horizon: int = forecast.DEFAULT_ITEM_HORIZON,
    as_of: str | dt.date = AS_OF,
    k: int = 15,
    f: FilterSet = NO_FILTER,
) -> DataFrame:
    """Item names ranked by forecast units after the last order date."""
    daily = forecast.item_daily_series(_forecast_lines(spark, base_dir, f))
    return forecast.item_forecast_top(
        forecast.item_forecast(daily, horizon), forecast.item_forecast_fallback(daily, horizon, as_of), daily, k
    )


def customer_likelihood(
    spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF, f: FilterSet = NO_FILTER
) -> DataFrame:
    """Customers scored by how likely they are to order again."""
    return forecast.customer_likelihood(_forecast_lines(spark, base_dir, f), as_of)


def customer_item_forecast(
    spark: SparkSession,
    base_dir: str,
    horizon: int = forecast.DEFAULT_ITEM_HORIZON,
    customer: str | None = None,
    f: FilterSet = NO_FILTER,
) -> DataFrame:
    """Each customer's top five items spread evenly over the days after the last order date."""
    return forecast.customer_item_forecast(_forecast_lines(spark, base_dir, f), horizon, customer)


# ---------------------------------------------------------------- exports


def forecast_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sales history and forecasts as named CSV files for spreadsheets; return a control row per file."""
    folder = out_dir or _run_folder(spark, "forecast-csv")
    daily = forecast.item_daily_series(_forecast_lines(spark, base_dir))
    products = forecast.item_forecast_after_last_order(
        forecast.item_forecast(daily), forecast.item_forecast_fallback(daily), daily
    )
    # file name -> rows, and each column's name in the file
    files = {
        "historical_sales.csv": (
            daily_item_units(spark, base_dir),
            {"order_date": "date", "item_name": "item_name", "units": "daily_units"},
        ),
        "product_forecast.csv": (products, {"item_name": "item_name", "ds": "date", "units": "predicted_units"}),
        "customer_forecast.csv": (
            customer_likelihood(spark, base_dir),
            {
                "customer_name": "customer_name",
                "days_since_last_order": "days_since_last_order",
                "order_count": "num_orders",
                "total_qty": "total_qty",
                "score": "likelihood_score",
            },
        ),
        "customer_item_forecast.csv": (
            customer_item_forecast(spark, base_dir),
            {"customer_name": "customer_name", "item_name": "item_name", "ds": "predicted_date", "predicted_units": "predicted_units"},
        ),
        "sales_invoice_history.csv": (invoice_daily_sales_filled(spark, base_dir), {"ds": "date", "sales": "sales"}),
        "sales_invoice_forecast.csv": (invoice_forecast(spark, base_dir), {"ds": "date", "forecast": "forecasted_sales"}),
        "sales_invoice_customer_forecast.csv": (
            invoice_customer_forecast(spark, base_dir),
            {"customer_name": "customer", "ds": "date", "forecast": "forecasted_sales"},
        ),
        "sales_quotation_history.csv": (
            quotation_daily_trend(spark, base_dir),
            {"transaction_date": "date", "net_total": "net_total"},
        ),
        "sales_quotation_forecast.csv": (quotation_forecast(spark, base_dir), {"ds": "date", "forecast": "forecast_value"}),
    }
    control = []
    for name, (rows, columns) in files.items():
        renamed = rows.select(*[F.col(c).alias(title) for c, title in columns.items()])
        control.append((name, ",".join(renamed.columns), *export_csv_file(renamed, folder, name)))
    return spark.createDataFrame(control, "file_name string, header string, row_count bigint, total double")


# ---------------------------------------------------------------- promises, baskets, unmatched lines, revenue


def orders_by_promise_status(spark: SparkSession, base_dir: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Open orders on time, overdue, upcoming and urgent against the date promised to the customer."""
    return sales_insights.orders_by_promise_status(_wh(spark, base_dir).open_order_lines, _x(spark, base_dir).promises, as_of)


def items_ordered_together(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The items most often bought together with each item, for cross-selling."""
    return sales_insights.items_ordered_together(_wh(spark, base_dir).fact_sales_order, k)


def orders_dropped_from_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines that order reports leave out because their customer or item is unknown, with the value lost."""
    wh = _wh(spark, base_dir)
    return sales_insights.orders_dropped_from_reports(wh.stg_sales_order, wh.dim_customer, wh.dim_item)


def revenue_by_company_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per selling company from submitted invoices, returns netted off."""
    return sales_insights.revenue_by_company_month(_wh(spark, base_dir).stg_sales_invoice)


def invoice_staging_document_grain(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write invoice staging at one row per invoice, its lowest line, and read it back; a rerun replaces the table."""
    path = os.path.join(out_dir or _run_folder(spark, "invoices"), "stg_sales_invoice_document")
    table_overwrite(staging.stg_sales_invoice(_x(spark, base_dir).invoices, grain="document"), path, refuse_empty=False)
    return spark.read.parquet(path)
