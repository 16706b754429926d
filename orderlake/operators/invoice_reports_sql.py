"""Reference SQL (DuckDB dialect) for the receivables and quotation reports.

Defaults: no user filters, ``as_of`` = 2026-06-29.
"""

from __future__ import annotations

from orderlake.operators.order_reports_sql import AS_OF, money_sum, money_sum0, ranked
from orderlake.operators.star_sql import over_warehouse

INVOICE_ROLLUP_ROWS = f"""SELECT sales_invoice_id, MIN(customer_name) AS customer_name, {money_sum0('item_amount')} AS sales,
       MAX(posting_date) AS posting_date, MAX(due_date) AS due_date, MAX(payment_amount) AS payment,
       MAX(outstanding_amount) AS outstanding
    FROM fact_sales_invoice GROUP BY sales_invoice_id"""


def _pct(paid: str, amount: str) -> str:
    return (
        f"CASE WHEN {paid} IS NULL THEN NULL WHEN {amount} = 0 THEN CASE WHEN {paid} <> 0 THEN 0.0 END "
        f"ELSE 100.0 * {paid} / {amount} END"
    )


INVOICE_STATUS_ROWS = f"""SELECT sales_invoice_id, customer_name, sales, posting_date, due_date, payment, outstanding,
       CAST(date_diff('day', due_date, {AS_OF}) AS INTEGER) AS aging_days,
       CASE WHEN outstanding = 0 THEN 'Paid' WHEN due_date <= {AS_OF} THEN 'Overdue' ELSE 'Unpaid' END AS status,
       {_pct('payment', 'sales')} AS completion_pct
    FROM ({INVOICE_ROLLUP_ROWS})"""

INVOICE_BY_CUSTOMER_ROWS = f"""SELECT customer_name, sales, payments, outstanding, {_pct('payments', 'sales')} AS collection_pct FROM (
    SELECT customer_name, {money_sum0('sales')} AS sales, {money_sum0('payment')} AS payments,
           {money_sum0('outstanding')} AS outstanding
    FROM ({INVOICE_STATUS_ROWS}) WHERE customer_name IS NOT NULL GROUP BY customer_name)"""

ALLOCATED_LINES = """SELECT *, CASE WHEN tot = 0 THEN hdr / n ELSE hdr * (coalesce(item_amount, 0.0) / tot) END AS allocated_outstanding
    FROM (SELECT *, CAST(SUM(CAST(coalesce(item_amount, 0.0) AS DECIMAL(38,10))) OVER w AS DOUBLE) AS tot,
                 COUNT(*) OVER w AS n, MAX(outstanding_amount) OVER w AS hdr
          FROM fact_sales_invoice WINDOW w AS (PARTITION BY sales_invoice_id))"""


def _item_sums(where: str = "") -> str:
    return f"""SELECT item_name, {money_sum0('item_qty')} AS qty, {money_sum0('item_amount')} AS amount,
       {money_sum0('allocated_outstanding')} AS outstanding
    FROM ({ALLOCATED_LINES}) WHERE item_name IS NOT NULL {where} GROUP BY item_name"""


def _two_rankings(rows: str, name: str, measures: dict[str, str], k: int) -> str:
    parts = [
        f"SELECT '{m}' AS measure, rank, {name}, value FROM ("
        + ranked(f"SELECT {name}, {c} AS value FROM ({rows})", "value", name, f"rank, {name}, value", k)
        + ")"
        for m, c in measures.items()
    ]
    return " UNION ALL ".join(parts)


INVOICE_REPORTS_SQL = {
    "invoice_rollup": over_warehouse(INVOICE_ROLLUP_ROWS),
    "invoice_status": over_warehouse(
        f"SELECT * FROM ({INVOICE_STATUS_ROWS}) ORDER BY posting_date DESC NULLS LAST, sales_invoice_id"
    ),
    "invoice_kpis": over_warehouse(
        f"""SELECT total_sales, total_paid, total_unpaid,
           CASE WHEN coalesce(total_sales, 0) = 0 THEN 0.0 ELSE 100.0 * total_paid / total_sales END AS collection_pct,
           customer_count, avg_invoice_value, avg_aging_days FROM (
           SELECT {money_sum('sales')} AS total_sales, {money_sum0('payment')} AS total_paid,
                  {money_sum0('outstanding')} AS total_unpaid, COUNT(DISTINCT customer_name) AS customer_count,
                  CAST(SUM(CAST(sales AS DECIMAL(38,10))) AS DOUBLE) / COUNT(sales) AS avg_invoice_value,
                  AVG(aging_days) AS avg_aging_days
           FROM ({INVOICE_STATUS_ROWS}))"""
    ),
    "invoice_alerts": over_warehouse(
        f"""SELECT total_unpaid, overdue_count, total_unpaid > 100000000.0 AS unpaid_alert, overdue_count > 5 AS overdue_alert
        FROM (SELECT {money_sum0('outstanding')} AS total_unpaid, count_if(status = 'Overdue') AS overdue_count
              FROM ({INVOICE_STATUS_ROWS}))"""
    ),
    "invoice_aging": over_warehouse(
        f"""SELECT bucket, {money_sum0('outstanding')} AS outstanding, COUNT(*) AS invoice_count FROM (
            SELECT *, CASE WHEN aging_days IS NULL THEN 'Unknown' WHEN aging_days <= 0 THEN 'Not Due'
                           WHEN aging_days <= 30 THEN '0-30' WHEN aging_days <= 60 THEN '31-60'
                           WHEN aging_days <= 90 THEN '61-90' ELSE '90+' END AS bucket
            FROM ({INVOICE_STATUS_ROWS})) GROUP BY bucket"""
    ),
    "invoice_daily_trend": over_warehouse(
        f"""SELECT posting_date, {money_sum0('sales')} AS sales, {money_sum0('payment')} AS payments,
           {money_sum0('outstanding')} AS outstanding
        FROM ({INVOICE_STATUS_ROWS}) WHERE posting_date IS NOT NULL GROUP BY posting_date ORDER BY posting_date"""
    ),
    "invoice_by_customer": over_warehouse(INVOICE_BY_CUSTOMER_ROWS),
    "invoice_top_customers": over_warehouse(
        _two_rankings(INVOICE_BY_CUSTOMER_ROWS, "customer_name", {"sales": "sales", "outstanding": "outstanding"}, 10)
    ),
    "invoice_by_item": over_warehouse(_item_sums()),
    "invoice_top_items": over_warehouse(
        _two_rankings(_item_sums(), "item_name", {"revenue": "amount", "outstanding": "outstanding"}, 10)
    ),
    "invoice_customer_items": over_warehouse(
        f"""SELECT * FROM ({_item_sums(f"AND customer_name = (SELECT customer_name FROM ({INVOICE_BY_CUSTOMER_ROWS}) ORDER BY sales DESC NULLS LAST, customer_name LIMIT 1)")})
        ORDER BY amount DESC NULLS LAST, item_name"""
    ),
    "invoice_daily_sales_filled": over_warehouse(
        f"""SELECT CAST(g.ds AS DATE) AS ds, coalesce(d.sales, 0.0) AS sales FROM
            (SELECT unnest(generate_series(MIN(posting_date), MAX(posting_date), INTERVAL 1 DAY)) AS ds
             FROM ({INVOICE_ROLLUP_ROWS}) WHERE posting_date IS NOT NULL) g
            LEFT JOIN (SELECT posting_date AS ds, {money_sum0('sales')} AS sales FROM ({INVOICE_ROLLUP_ROWS})
                       WHERE posting_date IS NOT NULL GROUP BY posting_date) d ON CAST(g.ds AS DATE) = d.ds
            ORDER BY 1"""
    ),
}

QUOTATION_ROLLUP_ROWS = """SELECT quotation_id, MIN(customer_name) AS customer_name, MIN(status) AS status,
       MAX(transaction_date) AS transaction_date, MAX(valid_till) AS valid_till,
       MAX(net_total) AS net_total, MAX(total_qty) AS total_qty
    FROM fact_quotation WHERE transaction_date IS NOT NULL GROUP BY quotation_id"""

QUOTATION_EXPIRY_ROWS = f"""SELECT quotation_id, customer_name, status, transaction_date, valid_till, net_total, total_qty,
       CAST(date_diff('day', {AS_OF}, valid_till) - 1 AS INTEGER) AS days_to_expiry,
       CASE WHEN valid_till <= {AS_OF} THEN 'Expired' ELSE 'Active' END AS quotation_state
    FROM ({QUOTATION_ROLLUP_ROWS})"""

QUOTATION_REPORTS_SQL = {
    "quotation_rollup": over_warehouse(QUOTATION_ROLLUP_ROWS),
    "quotation_expiry": over_warehouse(
        f"SELECT * FROM ({QUOTATION_EXPIRY_ROWS}) ORDER BY transaction_date DESC NULLS LAST, quotation_id"
    ),
    "quotation_search": over_warehouse(f"SELECT * FROM ({QUOTATION_EXPIRY_ROWS})"),
    "quotation_kpis": over_warehouse(
        f"""SELECT {money_sum0('net_total')} AS total_value, COUNT(*) AS quotation_count,
           count_if(quotation_state = 'Active') AS active_count, count_if(quotation_state = 'Expired') AS expired_count,
           CAST(SUM(CAST(net_total AS DECIMAL(38,10))) AS DOUBLE) / COUNT(net_total) AS avg_value
        FROM ({QUOTATION_EXPIRY_ROWS})"""
    ),
    "quotation_status_counts": over_warehouse(
        f"SELECT quotation_state, COUNT(*) AS quotation_count FROM ({QUOTATION_EXPIRY_ROWS}) GROUP BY quotation_state"
    ),
    "quotation_expiring": over_warehouse(
        f"SELECT * FROM ({QUOTATION_EXPIRY_ROWS}) WHERE days_to_expiry BETWEEN 0 AND 7"
    ),
    "quotation_by_customer": over_warehouse(
        ranked(
            f"""SELECT customer_name, {money_sum0('net_total')} AS net_total FROM ({QUOTATION_EXPIRY_ROWS})
            WHERE customer_name IS NOT NULL GROUP BY customer_name""",
            "net_total", "customer_name", "rank, customer_name, net_total", None,
        )
    ),
    "quotation_by_item": over_warehouse(
        ranked(
            f"""SELECT item_name, {money_sum0('share')} AS net_total FROM (
                SELECT item_name, MAX(net_total) OVER (PARTITION BY quotation_id) / COUNT(*) OVER (PARTITION BY quotation_id) AS share
                FROM fact_quotation) WHERE item_name IS NOT NULL GROUP BY item_name""",
            "net_total", "item_name", "rank, item_name, net_total", None,
        )
    ),
    "quotation_conversion": over_warehouse(
        f"""SELECT customer_name, quotations, ordered, lost, 100.0 * ordered / quotations AS conversion_pct, ordered_value
        FROM (SELECT customer_name, COUNT(*) AS quotations,
                     count_if(status IN ('Ordered', 'Partially Ordered')) AS ordered,
                     count_if(status IN ('Lost')) AS lost,
                     {money_sum0("CASE WHEN status IN ('Ordered', 'Partially Ordered') THEN net_total END")} AS ordered_value
              FROM ({QUOTATION_ROLLUP_ROWS}) WHERE customer_name IS NOT NULL GROUP BY customer_name)
        ORDER BY customer_name"""
    ),
    "quotation_daily_trend": over_warehouse(
        f"""SELECT transaction_date, {money_sum0('net_total')} AS net_total FROM ({QUOTATION_EXPIRY_ROWS})
        GROUP BY transaction_date ORDER BY transaction_date"""
    ),
}
