"""Reference SQL (DuckDB dialect) for the staging tables, dimensions and facts.

Each constant is a complete query over the extract tables registered as views
under their own names (``order_docs``, ``customer_docs`` ...).  Tests run them
in DuckDB and compare the results with the Spark operators.  The all-batches
staging form is used: newest version of each document by batch time.
"""

from __future__ import annotations

# Strict yyyy-MM-dd text to DATE; anything else is NULL.
_ISO = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast({c} AS DATE) END"


def iso_date(c: str) -> str:
    return _ISO.format(c=c)


def newest(table: str, key: str = "name") -> str:
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY creationdate DESC, batchid DESC) = 1)"
    )


def exploded(table: str, key: str = "name") -> str:
    """Newest documents with their items unnested; u.pos is the 1-based line number."""
    return (
        f"(SELECT *, unnest(CASE WHEN len(items) > 0 THEN list_transform(items, lambda x, i: "
        f"{{'item': x, 'pos': i}}) ELSE [NULL] END) AS u FROM {newest(table, key)})"
    )


STG_CUSTOMER_SQL = f"""
SELECT name AS customer_id, customer_name,
       coalesce(customer_group, 'N/A') AS customer_group, customer_type,
       coalesce(territory, 'N/A') AS territory, customer_primary_address, sales_team_name,
       is_internal_customer, email_id, mobile_no,
       CAST(try_cast(creation AS TIMESTAMP) AS DATE) AS creation,
       CAST(try_cast(modified AS TIMESTAMP) AS DATE) AS modified_date,
       batchid, creationdate
FROM {newest('customer_docs')}
"""

STG_ITEM_SQL = f"""
SELECT item_code, item_name, standard_rate,
       coalesce(asset_category, 'N/A') AS asset_category,
       coalesce(country_of_origin, 'N/A') AS country_of_origin,
       customer_code, owner, warranty_period, weight_uom, weight_per_unit,
       CAST(try_cast(creationdate AS TIMESTAMP) AS DATE) AS creation, batchid, creationdate
FROM {newest('item_docs', 'item_code')}
"""

STG_SALES_ORDER_SQL = f"""
SELECT trim(name, ' ') AS sales_order_id,
       CAST(u.pos AS INTEGER) AS line_no,
       trim(u.item.item_code, ' ') AS item_code,
       coalesce(trim(company, ' '), 'N/A') AS company,
       coalesce(trim(u.item.item_name, ' '), 'Unknown') AS item_name,
       coalesce(trim(customer, ' '), 'N/A') AS customer_name,
       {iso_date('transaction_date')} AS order_date,
       {iso_date('delivery_date')} AS delivery_date,
       u.item.qty AS qty, u.item.rate AS rate, u.item.amount AS amount,
       u.item.qty - u.item.delivered_qty AS open_qty,
       (u.item.qty - u.item.delivered_qty) * u.item.rate AS open_amount,
       coalesce(trim(status, ' '), 'Open') AS status,
       CASE WHEN u.item.qty - u.item.delivered_qty = 0 THEN 1 ELSE 0 END AS is_fully_delivered,
       coalesce(trim(u.item.warehouse, ' '), 'N/A') AS warehouse,
       coalesce(trim(currency, ' '), 'N/A') AS currency,
       coalesce(trim(quotation_item, ' '), 'N/A') AS quotation_item,
       per_delivered, per_billed, modified, batchid, creationdate
FROM {exploded('order_docs')}
"""

STG_SALES_INVOICE_SQL = f"""
SELECT trim(name, ' ') AS sales_invoice_id,
       CAST(u.pos AS INTEGER) AS line_no,
       trim(customer, ' ') AS customer, trim(customer_name, ' ') AS customer_name,
       trim(customer_group, ' ') AS customer_group, trim(territory, ' ') AS territory,
       trim(company, ' ') AS company,
       u.item.item_name AS item_name, u.item.item_code AS item_code,
       u.item.description AS item_description, u.item.rate AS item_rate,
       u.item.qty AS item_qty, u.item.amount AS item_amount,
       {iso_date('posting_date')} AS posting_date,
       {iso_date('due_date')} AS due_date,
       try_cast(creationdate AS TIMESTAMP) AS creation_ts,
       {iso_date('posting_date')} AS posting_date_ts,
       {iso_date('due_date')} AS due_date_ts,
       is_pos, is_return, docstatus, trim(status, ' ') AS status, is_internal_customer, is_discounted,
       trim(currency, ' ') AS currency, conversion_rate, total_qty, net_total, grand_total,
       rounded_total, outstanding_amount, paid_amount,
       trim(apply_discount_on, ' ') AS apply_discount_on, discount_amount,
       additional_discount_percentage,
       trim(customer_address, ' ') AS customer_address,
       trim(shipping_address, ' ') AS shipping_address, remarks,
       list_max(list_transform(payments, lambda p: p.payment_amount)) AS payment_amount,
       batchid, creationdate
FROM {exploded('invoice_docs')}
"""

STG_QUOTATION_SQL = f"""
SELECT name AS quotation_id, CAST(u.pos AS INTEGER) AS line_no, customer_name, party_name, creation,
       {iso_date('transaction_date')} AS transaction_date,
       {iso_date('valid_till')} AS valid_till,
       try_cast(creation AS TIMESTAMP) AS creation_ts,
       {iso_date('transaction_date')} AS transaction_date_ts,
       {iso_date('valid_till')} AS valid_till_ts,
       company, status, docstatus, order_type, customer_group, territory,
       u.item.item_code AS item_code, u.item.item_name AS item_name,
       u.item.description AS item_description,
       currency, conversion_rate, total_qty, net_total, discount_amount,
       additional_discount_percentage, customer_address, shipping_address, batchid, creationdate
FROM {exploded('quotation_docs')}
"""

DIM_CUSTOMER_SQL = """
SELECT md5(customer_id) AS customer_key, customer_id, customer_name,
       coalesce(territory, 'N/A') AS territory, customer_type,
       coalesce(customer_group, 'N/A') AS customer_group, customer_primary_address,
       sales_team_name, is_internal_customer, email_id, mobile_no
FROM stg_customer
"""

DIM_ITEM_SQL = """
SELECT md5(item_code) AS item_key, item_code, item_name, standard_rate,
       coalesce(asset_category, 'N/A') AS asset_category,
       coalesce(country_of_origin, 'N/A') AS country_of_origin,
       customer_code, owner, warranty_period, weight_uom, weight_per_unit
FROM stg_item
"""

DIM_COMPANY_SQL = """
SELECT md5(company) AS company_key, company FROM (SELECT DISTINCT company FROM stg_sales_order)
"""

DIM_DATE_SQL = """
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_key, d AS date_value,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       monthname(d) AS month_name, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       'Y' AS current_flag, DATE '2026-06-29' AS start_date, CAST(NULL AS DATE) AS end_date
FROM (SELECT DISTINCT order_date AS d FROM stg_sales_order WHERE order_date IS NOT NULL)
"""

CUSTOMER_LOOKUP_SQL = """
SELECT lower(trim(customer_name, ' ')) AS cust_norm, customer_key, customer_name,
       territory, customer_type, customer_group
FROM dim_customer WHERE customer_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(customer_name, ' ')) ORDER BY customer_id) = 1
"""

COMPANY_LOOKUP_SQL = """
SELECT lower(trim(company, ' ')) AS comp_norm, company_key
FROM dim_company WHERE company IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(company, ' ')) ORDER BY company) = 1
"""

FACT_SALES_ORDER_SQL = """
SELECT md5(s.sales_order_id || '-' || s.item_code) AS fact_sales_key,
       s.sales_order_id, s.line_no, s.item_code, c.customer_key, i.item_key, co.company_key,
       coalesce(c.customer_name, 'Unknown Customer') AS customer_name,
       c.territory, c.customer_type, c.customer_group,
       coalesce(i.item_name, 'Unknown Item') AS item_name,
       s.order_date, s.delivery_date,
       coalesce(s.qty, 0.0) AS qty, coalesce(s.rate, 0.0) AS rate, coalesce(s.amount, 0.0) AS amount,
       coalesce(s.open_qty, 0.0) AS open_qty, coalesce(s.open_amount, 0.0) AS open_amount,
       s.status AS order_status, s.is_fully_delivered, s.quotation_item, s.warehouse,
       coalesce(co.company, 'Unknown Company') AS company
FROM stg_sales_order s
LEFT JOIN customer_lookup c ON lower(trim(s.customer_name, ' ')) = c.cust_norm
LEFT JOIN dim_item i ON s.item_code = i.item_code
LEFT JOIN dim_company co ON s.company = co.company
"""

FACT_SALES_INVOICE_SQL = """
SELECT s.sales_invoice_id, s.line_no, c.customer_key, co.company_key, i.item_key,
       s.item_name, s.item_code, s.customer, s.customer_name, s.customer_group, s.territory, s.company,
       s.posting_date, s.due_date, s.creation_ts, s.posting_date_ts, s.due_date_ts,
       s.is_pos, s.is_return, s.docstatus, s.status, s.is_internal_customer, s.is_discounted,
       s.currency, s.conversion_rate, s.total_qty, s.net_total, s.grand_total, s.rounded_total,
       s.outstanding_amount, s.paid_amount, s.apply_discount_on, s.discount_amount,
       s.additional_discount_percentage, s.customer_address, s.shipping_address,
       s.item_description, s.item_rate, s.item_qty, s.item_amount, s.remarks, s.payment_amount,
       s.batchid, s.creationdate,
       md5(concat_ws('', s.sales_invoice_id, coalesce(strftime(s.creation_ts, '%Y-%m-%d %H:%M:%S'), '0'))) AS sales_invoice_key
FROM stg_sales_invoice s
LEFT JOIN customer_lookup c ON lower(trim(s.customer_name, ' ')) = c.cust_norm
LEFT JOIN company_lookup co ON lower(trim(s.company, ' ')) = co.comp_norm
LEFT JOIN dim_item i ON s.item_code = i.item_code
"""

FACT_QUOTATION_SQL = """
SELECT md5(coalesce(s.quotation_id, '') || '|' || coalesce(s.item_code, '')) AS fact_quotation_item_key,
       s.quotation_id, s.line_no, c.customer_key, s.customer_name, s.territory, s.customer_group,
       co.company_key, s.company,
       dc.date_key AS creation_date_key, dt.date_key AS transaction_date_key,
       dv.date_key AS valid_till_date_key,
       s.transaction_date, s.valid_till, s.status, s.docstatus, s.order_type, s.currency,
       s.conversion_rate, s.total_qty, s.net_total, s.discount_amount,
       s.additional_discount_percentage, s.customer_address, s.shipping_address,
       s.item_code, s.item_name, s.item_description,
       i.item_key, i.item_name AS dim_item_name, i.standard_rate, i.asset_category,
       i.country_of_origin, i.customer_code AS item_customer_code, i.owner AS item_owner,
       i.warranty_period, i.weight_uom AS item_weight_uom, i.weight_per_unit AS item_weight_per_unit,
       s.creationdate, s.batchid
FROM stg_quotation s
LEFT JOIN customer_lookup c ON lower(trim(s.customer_name, ' ')) = c.cust_norm
LEFT JOIN company_lookup co ON lower(trim(s.company, ' ')) = co.comp_norm
LEFT JOIN dim_item i ON s.item_code = i.item_code
LEFT JOIN dim_date dc ON CAST(s.creation_ts AS DATE) = dc.date_value
LEFT JOIN dim_date dt ON s.transaction_date = dt.date_value
LEFT JOIN dim_date dv ON s.valid_till = dv.date_value
"""

# The warehouse as common table expressions, in dependency order.
WAREHOUSE_CTES = f"""
stg_customer AS ({STG_CUSTOMER_SQL}),
stg_item AS ({STG_ITEM_SQL}),
stg_sales_order AS ({STG_SALES_ORDER_SQL}),
stg_sales_invoice AS ({STG_SALES_INVOICE_SQL}),
stg_quotation AS ({STG_QUOTATION_SQL}),
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_item AS ({DIM_ITEM_SQL}),
dim_company AS ({DIM_COMPANY_SQL}),
dim_date AS ({DIM_DATE_SQL}),
customer_lookup AS ({CUSTOMER_LOOKUP_SQL}),
company_lookup AS ({COMPANY_LOOKUP_SQL}),
fact_sales_order AS ({FACT_SALES_ORDER_SQL}),
fact_sales_invoice AS ({FACT_SALES_INVOICE_SQL}),
fact_quotation AS ({FACT_QUOTATION_SQL})
"""


def over_warehouse(select: str) -> str:
    """A query that can name any warehouse table."""
    return f"WITH {WAREHOUSE_CTES} {select}"


STAR_SQL = {
    name: over_warehouse(f"SELECT * FROM {name}")
    for name in [
        "stg_customer",
        "stg_item",
        "stg_sales_order",
        "stg_sales_invoice",
        "stg_quotation",
        "dim_customer",
        "dim_item",
        "dim_company",
        "dim_date",
        "fact_sales_order",
        "fact_sales_invoice",
        "fact_quotation",
    ]
}
