"""Reference SQL (DuckDB dialect) for promise, basket, unmatched-line and revenue reports."""

from __future__ import annotations

from orderlake.operators.order_reports_sql import OPEN_ORDER_LINES, money_sum0
from orderlake.operators.star_sql import over_warehouse

ORDERS_BY_PROMISE_STATUS_SQL = over_warehouse(f"""
, newest AS (
    SELECT trim(sales_order, ' ') AS sales_order_id, promised_date FROM order_promises
    QUALIFY row_number() OVER (PARTITION BY trim(sales_order, ' ') ORDER BY modified DESC, promise_id DESC) = 1
), promised AS (
    SELECT l.*, CASE WHEN regexp_full_match(n.promised_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(n.promised_date AS DATE) END AS promised
    FROM {OPEN_ORDER_LINES} l LEFT JOIN newest n USING (sales_order_id)
), met AS (
    SELECT 'All' AS delivery_status, * FROM promised
    UNION ALL SELECT 'On Time', * FROM promised WHERE delivery_date >= promised
    UNION ALL SELECT 'Overdue', * FROM promised WHERE delivery_date < promised
    UNION ALL SELECT 'Upcoming', * FROM promised WHERE promised > DATE '2026-06-29'
    UNION ALL SELECT 'Urgent (< 3 days)', * FROM promised WHERE promised <= DATE '2026-07-02'
)
SELECT s.delivery_status, COUNT(DISTINCT sales_order_id) AS orders, COUNT(sales_order_id) AS lines, {money_sum0('amount')} AS amount
FROM (VALUES ('All'), ('On Time'), ('Overdue'), ('Upcoming'), ('Urgent (< 3 days)')) s(delivery_status)
LEFT JOIN met USING (delivery_status) GROUP BY 1
""")

ITEMS_ORDERED_TOGETHER_SQL = over_warehouse("""
, baskets AS (
    SELECT DISTINCT sales_order_id, item_name FROM fact_sales_order WHERE customer_key IS NOT NULL AND item_key IS NOT NULL
), sizes AS (SELECT item_name, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.item_name, b.item_name AS companion, COUNT(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.sales_order_id = b.sales_order_id AND a.item_name <> b.item_name GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_name ORDER BY shared_orders DESC, companion) AS INTEGER) AS rank FROM pairs
)
SELECT r.item_name, r.companion, r.rank, r.shared_orders, r.shared_orders / i.n AS share,
       (r.shared_orders / i.n) / (c.n / (SELECT COUNT(DISTINCT sales_order_id) FROM baskets)) AS lift
FROM ranked r JOIN sizes i ON r.item_name = i.item_name JOIN sizes c ON r.companion = c.item_name WHERE rank <= 5
""")

ORDERS_DROPPED_FROM_REPORTS_SQL = over_warehouse(f"""
, lines AS (
    SELECT s.*, c.customer_key, i.item_key FROM stg_sales_order s
    LEFT JOIN customer_lookup c ON lower(trim(s.customer_name, ' ')) = c.cust_norm LEFT JOIN dim_item i ON s.item_code = i.item_code
), dropped AS (
    SELECT 'customer' AS side, customer_name AS value, * FROM lines WHERE customer_key IS NULL
    UNION ALL SELECT 'item', item_code, * FROM lines WHERE item_key IS NULL
)
SELECT side, value, COUNT(DISTINCT sales_order_id) AS orders, COUNT(*) AS lines, {money_sum0('amount')} AS amount,
       CASE WHEN side = 'customer' THEN (SELECT MIN(customer_id) FROM dim_customer
            WHERE lower(trim(customer_id, ' ')) = lower(trim(value, ' '))) END AS suggested_customer_id
FROM dropped GROUP BY side, value
""")

REVENUE_BY_COMPANY_MONTH_SQL = over_warehouse(f"""
, documents AS (
    SELECT DISTINCT sales_invoice_id, trim(company, ' ') AS company, CAST(date_trunc('month', posting_date) AS DATE) AS month,
           coalesce(is_return = 1, false) AS returned, net_total * conversion_rate AS amount
    FROM stg_sales_invoice WHERE docstatus = 1
), totals AS (
    SELECT company, month, COUNT(*) FILTER (NOT returned) AS invoices, COUNT(*) FILTER (returned) AS returns,
           {money_sum0('CASE WHEN NOT returned THEN amount END')} AS sales, {money_sum0('CASE WHEN returned THEN amount END')} AS credits,
           COUNT(*) FILTER (amount IS NULL) AS unconverted
    FROM documents GROUP BY 1, 2
)
SELECT company, month, invoices, returns, sales, credits, sales + credits AS revenue, unconverted FROM totals
""")

INVOICE_STAGING_DOCUMENT_GRAIN_SQL = over_warehouse("SELECT * FROM stg_sales_invoice WHERE coalesce(line_no, 1) = 1")

SALES_INSIGHTS_SQL = {
    "orders_by_promise_status": ORDERS_BY_PROMISE_STATUS_SQL,
    "items_ordered_together": ITEMS_ORDERED_TOGETHER_SQL,
    "orders_dropped_from_reports": ORDERS_DROPPED_FROM_REPORTS_SQL,
    "revenue_by_company_month": REVENUE_BY_COMPANY_MONTH_SQL,
    "invoice_staging_document_grain": INVOICE_STAGING_DOCUMENT_GRAIN_SQL,
}
