"""Reference SQL (DuckDB dialect) for the demand series, customer scoring and Holt forecasts.

Holt's grid search is written as a recursive CTE that steps every (alpha, beta)
pair through the series one day at a time; the Spark operator folds the same
series with ``aggregate``.  Defaults: no filters, as_of 2026-06-29, horizon 30
for demand and 90 for revenue.
"""

from __future__ import annotations

from orderlake.operators.invoice_reports_sql import INVOICE_BY_CUSTOMER_ROWS, INVOICE_ROLLUP_ROWS, QUOTATION_EXPIRY_ROWS
from orderlake.operators.order_reports_sql import AS_OF, money_sum, money_sum0
from orderlake.operators.star_sql import WAREHOUSE_CTES, over_warehouse

FORECAST_LINES = "(SELECT * FROM fact_sales_order WHERE customer_key IS NOT NULL AND item_key IS NOT NULL)"

DAILY_ITEM_UNITS_ROWS = f"""SELECT order_date, item_name, {money_sum('qty')} AS units
    FROM {FORECAST_LINES} WHERE order_date IS NOT NULL GROUP BY order_date, item_name"""


HOLT_FORECAST_SELECT = """SELECT CAST(last_day + CAST(h AS INTEGER) AS DATE) AS ds, l + CAST(h AS DOUBLE) * b AS forecast, alpha, beta
    FROM (SELECT *, unnest(range(1, {end})) AS h FROM best) ORDER BY ds"""


def holt_sql(filled_series: str, horizon: int, final_select: str = HOLT_FORECAST_SELECT) -> str:
    """Holt grid forecast of a gap-filled series given as SELECT ds, y ..., over the warehouse.

    ``final_select`` reads the winning fit from ``best`` (alpha, beta, l, b, last_day).
    """
    return f"""WITH RECURSIVE {WAREHOUSE_CTES},
    series AS (SELECT CAST(row_number() OVER (ORDER BY ds) AS INTEGER) AS t, ds, CAST(y AS DOUBLE) AS y FROM ({filled_series})),
    grid AS (SELECT CAST(i // 9 + 1 AS DOUBLE) / 10.0 AS alpha, CAST(i % 9 + 1 AS DOUBLE) / 10.0 AS beta
             FROM range(81) r(i)),
    fold AS (
        SELECT g.alpha, g.beta, 2 AS t, (SELECT y FROM series WHERE t = 1) AS l,
               (SELECT y FROM series WHERE t = 2) - (SELECT y FROM series WHERE t = 1) AS b, CAST(0 AS DOUBLE) AS sse
        FROM grid g
        UNION ALL
        SELECT f.alpha, f.beta, f.t + 1,
               f.alpha * s.y + (1 - f.alpha) * (f.l + f.b),
               f.beta * ((f.alpha * s.y + (1 - f.alpha) * (f.l + f.b)) - f.l) + (1 - f.beta) * f.b,
               f.sse + (s.y - f.l - f.b) * (s.y - f.l - f.b)
        FROM fold f JOIN series s ON s.t = f.t
    ),
    best AS (
        SELECT f.alpha, f.beta, f.l, f.b, (SELECT MAX(ds) FROM series) AS last_day
        FROM fold f WHERE f.t = (SELECT MAX(t) FROM series) + 1
        ORDER BY f.sse, f.alpha, f.beta LIMIT 1
    )
    {final_select.format(end=horizon + 1)}"""


INVOICE_DAILY_FILLED_ROWS = f"""SELECT CAST(g.ds AS DATE) AS ds, coalesce(d.sales, 0.0) AS y FROM
    (SELECT unnest(generate_series(MIN(posting_date), MAX(posting_date), INTERVAL 1 DAY)) AS ds
     FROM ({INVOICE_ROLLUP_ROWS}) WHERE posting_date IS NOT NULL) g
    LEFT JOIN (SELECT posting_date AS ds, {money_sum0('sales')} AS sales FROM ({INVOICE_ROLLUP_ROWS})
               WHERE posting_date IS NOT NULL GROUP BY posting_date) d ON CAST(g.ds AS DATE) = d.ds"""

QUOTATION_DAILY_FILLED_ROWS = f"""SELECT CAST(g.ds AS DATE) AS ds, coalesce(d.y, 0.0) AS y FROM
    (SELECT unnest(generate_series(MIN(transaction_date), MAX(transaction_date), INTERVAL 1 DAY)) AS ds
     FROM ({QUOTATION_EXPIRY_ROWS})) g
    LEFT JOIN (SELECT transaction_date AS ds, {money_sum0('net_total')} AS y FROM ({QUOTATION_EXPIRY_ROWS})
               GROUP BY transaction_date) d ON CAST(g.ds AS DATE) = d.ds"""

INVOICE_FORECAST_SQL = holt_sql(INVOICE_DAILY_FILLED_ROWS, 90)

QUOTATION_FORECAST_SQL = holt_sql(QUOTATION_DAILY_FILLED_ROWS, 90)

INVOICE_CUSTOMER_FORECAST_SQL = holt_sql(
    INVOICE_DAILY_FILLED_ROWS,
    90,
    f"""SELECT customer_name, CAST((SELECT last_day FROM best) + CAST(h AS INTEGER) AS DATE) AS ds, share,
           ((SELECT l FROM best) + CAST(h AS DOUBLE) * (SELECT b FROM best)) * share AS forecast
    FROM (SELECT customer_name, sales / total AS share, unnest(range(1, {{end}})) AS h
          FROM (SELECT *, (SELECT {money_sum('sales')} FROM ({INVOICE_BY_CUSTOMER_ROWS})) AS total
                FROM ({INVOICE_BY_CUSTOMER_ROWS}))
          WHERE total <> 0)""",
)

FORECAST_SQL = {
    "daily_item_units": over_warehouse(f"SELECT * FROM ({DAILY_ITEM_UNITS_ROWS}) ORDER BY item_name, order_date"),
    "item_forecast_fallback": over_warehouse(
        f"""SELECT item_name, CAST(CAST({AS_OF} AS DATE) + CAST(h AS INTEGER) AS DATE) AS ds, units FROM (
            SELECT item_name, CAST(round_even(SUM(CAST(units AS DECIMAL(38,10))) / COUNT(units), 1) AS DOUBLE) AS units,
                   unnest(range(1, 31)) AS h
            FROM ({DAILY_ITEM_UNITS_ROWS}) GROUP BY item_name HAVING COUNT(*) BETWEEN 1 AND 4)"""
    ),
    "customer_likelihood": over_warehouse(
        f"""SELECT customer_name, last_order_date, days_since_last_order, order_count, total_qty,
               CASE WHEN days_since_last_order + 1 = 0 THEN NULL
                    ELSE CAST(order_count AS DOUBLE) / CAST(days_since_last_order + 1 AS DOUBLE) END AS score
        FROM (SELECT customer_name, MAX(order_date) AS last_order_date,
                     CAST(date_diff('day', MAX(order_date), {AS_OF}) AS INTEGER) AS days_since_last_order,
                     COUNT(DISTINCT sales_order_id) AS order_count, {money_sum('qty')} AS total_qty
              FROM {FORECAST_LINES} GROUP BY customer_name)
        ORDER BY score DESC NULLS LAST, customer_name"""
    ),
    "customer_item_forecast": over_warehouse(
        f"""SELECT CAST((SELECT MAX(order_date) FROM {FORECAST_LINES}) + CAST(h AS INTEGER) AS DATE) AS ds,
               customer_name, item_name, CAST(round_even(total / 30, 1) AS DOUBLE) AS predicted_units
        FROM (SELECT customer_name, item_name, total, unnest(range(1, 31)) AS h FROM (
              SELECT customer_name, item_name, SUM(CAST(qty AS DECIMAL(38,10))) AS total
              FROM {FORECAST_LINES} GROUP BY customer_name, item_name
              QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY SUM(CAST(qty AS DECIMAL(38,10))) DESC, item_name) <= 5))
        ORDER BY ds, customer_name, predicted_units DESC, item_name"""
    ),
    "invoice_forecast": INVOICE_FORECAST_SQL,
    "quotation_forecast": QUOTATION_FORECAST_SQL,
    "invoice_customer_forecast": INVOICE_CUSTOMER_FORECAST_SQL,
}
