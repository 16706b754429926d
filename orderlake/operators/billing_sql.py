"""Reference SQL (DuckDB dialect) for order-to-invoice reconciliation."""

from __future__ import annotations

from orderlake.operators.order_reports_sql import money_sum0
from orderlake.operators.star_sql import exploded

ORDER_BILLING_STATUS_SQL = f"""
WITH billed AS (
    SELECT u.item.so_detail AS order_line_id, {money_sum0('u.item.qty')} AS invoiced_qty,
           {money_sum0('u.item.amount')} AS invoiced_amount, COUNT(DISTINCT name) AS invoice_count
    FROM (SELECT * FROM {exploded('invoice_docs')} WHERE docstatus = 1)
    WHERE u.item.so_detail IS NOT NULL GROUP BY 1
), lines AS (
    SELECT trim(name, ' ') AS sales_order_id, CAST(u.pos AS INTEGER) AS line_no, u.item.name AS order_line_id,
           u.item.item_code AS item_code, coalesce(u.item.qty, 0.0) AS ordered_qty
    FROM {exploded('order_docs')} WHERE u.item IS NOT NULL
)
SELECT l.sales_order_id, l.line_no, l.order_line_id, l.item_code, l.ordered_qty,
       coalesce(b.invoiced_qty, 0.0) AS invoiced_qty, l.ordered_qty - coalesce(b.invoiced_qty, 0.0) AS unbilled_qty,
       coalesce(b.invoiced_amount, 0.0) AS invoiced_amount, CAST(coalesce(b.invoice_count, 0) AS BIGINT) AS invoice_count
FROM lines l LEFT JOIN billed b ON l.order_line_id = b.order_line_id
"""

BILLING_SQL = {"order_billing_status": ORDER_BILLING_STATUS_SQL}
