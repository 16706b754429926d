"""Reference SQL (DuckDB dialect) for the order, backlog and delivery reports.

Every query starts from the warehouse CTEs of ``star_sql`` with no user
filters and ``as_of`` = 2026-06-29, the report defaults.
"""

from __future__ import annotations

from orderlake.operators.star_sql import over_warehouse

AS_OF = "DATE '2026-06-29'"


def money_sum(expr: str) -> str:
    """Exact sum of a money expression, returned as DOUBLE."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"


def money_sum0(expr: str) -> str:
    return f"CAST(coalesce(SUM(CAST({expr} AS DECIMAL(38,10))), 0) AS DOUBLE)"


# Open lines whose customer and item matched; open fact lines without that requirement.
OPEN_ORDER_LINES = "(SELECT * FROM fact_sales_order WHERE open_qty > 0 AND customer_key IS NOT NULL AND item_key IS NOT NULL)"
OPEN_FACT_LINES = "(SELECT * FROM fact_sales_order WHERE open_qty > 0)"


def ranked(inner: str, value: str, name: str, cols: str, k: int | None) -> str:
    keep = f"WHERE rank <= {k}" if k is not None else ""
    return (
        f"SELECT {cols} FROM (SELECT CAST(row_number() OVER (ORDER BY {value} DESC NULLS LAST, {name} ASC) AS INTEGER) AS rank, * "
        f"FROM ({inner})) {keep}"
    )


ORDERS_MTD_KPIS_SQL = over_warehouse(
    f"""SELECT {money_sum('amount')} AS total_amount, COUNT(DISTINCT sales_order_id) AS order_count,
       CAST(round(SUM(CAST(amount AS DECIMAL(38,10))) / COUNT(amount), 2) AS DOUBLE) AS avg_line_amount
    FROM {OPEN_ORDER_LINES} WHERE order_date >= date_trunc('month', {AS_OF})"""
)

ORDERS_OVER_TIME_SQL = over_warehouse(
    f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, COUNT(DISTINCT sales_order_id) AS order_count
    FROM {OPEN_ORDER_LINES} GROUP BY 1 ORDER BY 1 NULLS LAST"""
)

ORDERS_TOP_CUSTOMERS_SQL = over_warehouse(
    ranked(
        f"SELECT customer_name, {money_sum('amount')} AS total_amount FROM {OPEN_ORDER_LINES} GROUP BY customer_name",
        "total_amount", "customer_name", "rank, customer_name, total_amount", 10,
    )
)

ORDERS_TOP_ITEMS_SQL = over_warehouse(
    ranked(
        f"SELECT item_name, {money_sum('amount')} AS total_amount FROM {OPEN_ORDER_LINES} GROUP BY item_name",
        "total_amount", "item_name", "rank, item_name, total_amount", 10,
    )
)

ORDERS_RECENT_SQL = over_warehouse(
    f"""SELECT sales_order_id, line_no, customer_name, item_name, order_date, amount, order_status
    FROM {OPEN_ORDER_LINES} ORDER BY order_date DESC NULLS LAST, sales_order_id, line_no"""
)

BACKLOG_KPIS_SQL = over_warehouse(
    f"""SELECT {money_sum0('open_qty * rate')} AS open_value, COUNT(DISTINCT sales_order_id) AS order_count,
       coalesce(AVG(date_diff('day', order_date, delivery_date)), 0.0) AS avg_lead_days,
       {money_sum0('open_qty')} AS open_qty, COUNT(DISTINCT customer_name) AS customer_count,
       COUNT(DISTINCT item_name) AS item_count
    FROM {OPEN_ORDER_LINES}"""
)


def _backlog_group(key: str) -> str:
    return (
        f"SELECT {key}, {money_sum('open_qty * rate')} AS open_value, {money_sum('open_qty')} AS open_qty, "
        f"COUNT(DISTINCT sales_order_id) AS order_count FROM {OPEN_ORDER_LINES} GROUP BY {key}"
    )


BACKLOG_BY_CUSTOMER_SQL = over_warehouse(
    ranked(_backlog_group("customer_name"), "open_value", "customer_name",
           "rank, customer_name, open_value, open_qty, order_count", 15)
)

BACKLOG_BY_ITEM_SQL = over_warehouse(
    ranked(_backlog_group("item_name"), "open_value", "item_name", "rank, item_name, open_value, open_qty, order_count", 15)
)

BACKLOG_MONTHLY_TREND_SQL = over_warehouse(
    f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, {money_sum('open_qty * rate')} AS open_value,
       {money_sum('open_qty')} AS open_qty, COUNT(DISTINCT sales_order_id) AS order_count
    FROM {OPEN_ORDER_LINES} GROUP BY 1 ORDER BY 1 NULLS LAST"""
)

BACKLOG_BY_WAREHOUSE_SQL = over_warehouse(
    f"""SELECT warehouse, {money_sum('open_qty * rate')} AS open_value, {money_sum('open_qty')} AS open_qty,
       COUNT(DISTINCT sales_order_id) AS order_count, COUNT(*) AS line_count
    FROM {OPEN_ORDER_LINES} GROUP BY warehouse ORDER BY open_value DESC NULLS LAST, warehouse"""
)

BACKLOG_DETAIL_ROWS = f"""SELECT sales_order_id, line_no, customer_name, item_name, order_date, delivery_date, open_qty, rate,
       open_qty * rate AS pending_amount,
       CAST(date_diff('day', {AS_OF}, delivery_date) AS INTEGER) AS days_until_delivery,
       CASE WHEN delivery_date < {AS_OF} THEN 'Overdue'
            WHEN delivery_date <= {AS_OF} + INTERVAL 3 DAY THEN 'Urgent' ELSE 'On Track' END AS delivery_status
    FROM {OPEN_ORDER_LINES}"""

BACKLOG_DETAIL_SQL = over_warehouse(
    f"SELECT * FROM ({BACKLOG_DETAIL_ROWS}) ORDER BY delivery_date NULLS LAST, sales_order_id, line_no"
)

BACKLOG_STATUS_DISTRIBUTION_SQL = over_warehouse(
    f"SELECT order_status, COUNT(DISTINCT sales_order_id) AS order_count FROM {OPEN_ORDER_LINES} GROUP BY order_status"
)

BACKLOG_DAILY_BY_STATUS_SQL = over_warehouse(
    f"""SELECT order_date, order_status, COUNT(DISTINCT sales_order_id) AS order_count
    FROM {OPEN_ORDER_LINES} WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
)

BACKLOG_ORDER_DRILLDOWN_SQL = over_warehouse(
    f"""SELECT sales_order_id, line_no, customer_name, item_name, order_date, delivery_date, order_status,
       open_qty * rate AS amount
    FROM {OPEN_ORDER_LINES}
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY line_no NULLS LAST) = 1"""
)

BACKLOG_SUMMARY_SQL = over_warehouse(
    f"""SELECT count_if(delivery_status = 'Overdue') AS overdue_lines, count_if(delivery_status = 'Urgent') AS urgent_lines,
       AVG(days_until_delivery) AS avg_days_until_delivery, MAX(pending_amount) AS max_pending_amount
    FROM ({BACKLOG_DETAIL_ROWS})"""
)

DELIVERY_KPIS_SQL = over_warehouse(
    f"""SELECT COUNT(DISTINCT CASE WHEN delivery_date <= order_date THEN sales_order_id END) AS on_time_orders,
       COUNT(DISTINCT CASE WHEN delivery_date > order_date THEN sales_order_id END) AS late_orders,
       AVG(date_diff('day', order_date, delivery_date)) AS avg_day_diff
    FROM {OPEN_FACT_LINES}"""
)

DELIVERY_TOP_CUSTOMERS_SQL = over_warehouse(
    ranked(
        f"SELECT customer_name, {money_sum('amount')} AS total_amount FROM {OPEN_FACT_LINES} GROUP BY customer_name",
        "total_amount", "customer_name", "rank, customer_name, total_amount", 10,
    )
)

DELIVERY_CUSTOMER_ITEMS_SQL = over_warehouse(
    f"""SELECT item_name, {money_sum('qty')} AS qty, {money_sum('amount')} AS amount
    FROM {OPEN_FACT_LINES}
    WHERE item_key IS NOT NULL AND customer_name = (
        SELECT customer_name FROM {OPEN_FACT_LINES} GROUP BY customer_name
        ORDER BY {money_sum('amount')} DESC NULLS LAST, customer_name LIMIT 1)
    GROUP BY item_name ORDER BY qty DESC NULLS LAST, item_name"""
)

DELIVERY_TOP_ITEMS_SQL = over_warehouse(
    ranked(
        f"SELECT item_name, {money_sum('qty')} AS total_qty FROM {OPEN_FACT_LINES} WHERE item_key IS NOT NULL GROUP BY item_name",
        "total_qty", "item_name", "rank, item_name, total_qty", 10,
    )
)

FILTER_DATE_BOUNDS_SQL = over_warehouse(
    f"""SELECT coalesce(MIN(order_date), CAST({AS_OF} - INTERVAL 365 DAY AS DATE)) AS start_date,
       coalesce(MAX(delivery_date), {AS_OF}) AS end_date FROM {OPEN_FACT_LINES}"""
)

FILTER_OPTIONS_SQL = over_warehouse(
    f"""SELECT DISTINCT option_type, value FROM (
        SELECT 'customer' AS option_type, customer_name AS value FROM {OPEN_FACT_LINES}
        UNION ALL SELECT 'item', item_name FROM {OPEN_FACT_LINES}
        UNION ALL SELECT 'status', order_status FROM {OPEN_FACT_LINES})
    WHERE value IS NOT NULL ORDER BY option_type, value"""
)

ORDER_REPORTS_SQL = {
    "orders_mtd_kpis": ORDERS_MTD_KPIS_SQL,
    "orders_over_time": ORDERS_OVER_TIME_SQL,
    "orders_top_customers": ORDERS_TOP_CUSTOMERS_SQL,
    "orders_top_items": ORDERS_TOP_ITEMS_SQL,
    "orders_recent": ORDERS_RECENT_SQL,
    "orders_overview_search": ORDERS_RECENT_SQL,
    "backlog_kpis": BACKLOG_KPIS_SQL,
    "backlog_by_customer": BACKLOG_BY_CUSTOMER_SQL,
    "backlog_by_item": BACKLOG_BY_ITEM_SQL,
    "backlog_monthly_trend": BACKLOG_MONTHLY_TREND_SQL,
    "backlog_by_warehouse": BACKLOG_BY_WAREHOUSE_SQL,
    "backlog_detail": BACKLOG_DETAIL_SQL,
    "backlog_search": BACKLOG_DETAIL_SQL,
    "backlog_status_distribution": BACKLOG_STATUS_DISTRIBUTION_SQL,
    "backlog_daily_by_status": BACKLOG_DAILY_BY_STATUS_SQL,
    "backlog_order_drilldown": BACKLOG_ORDER_DRILLDOWN_SQL,
    "backlog_summary": BACKLOG_SUMMARY_SQL,
    "delivery_kpis": DELIVERY_KPIS_SQL,
    "delivery_top_customers": DELIVERY_TOP_CUSTOMERS_SQL,
    "delivery_customer_items": DELIVERY_CUSTOMER_ITEMS_SQL,
    "delivery_top_items": DELIVERY_TOP_ITEMS_SQL,
    "filter_date_bounds": FILTER_DATE_BOUNDS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
}
