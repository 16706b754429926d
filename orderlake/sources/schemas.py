"""Document schemas of the five ERP document types.

Each schema is DDL text listing the fields a document of that type carries in the extract.
They are used to read raw JSON payloads (unknown keys are dropped, missing or
mistyped values become NULL) and they match the typed ``*_docs`` tables.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

CUSTOMER_DOC = (
    "name string, customer_name string, customer_group string, customer_type string, "
    "territory string, customer_primary_address string, sales_team_sales_person string, "
    "sales_team_name string, is_internal_customer double, email_id string, mobile_no string, "
    "creation string, modified string"
)

ITEM_DOC = (
    "item_code string, item_name string, standard_rate double, asset_category string, "
    "country_of_origin string, customer_code string, owner string, warranty_period string, "
    "weight_uom string, weight_per_unit double, valid_from double, valid_to string, "
    "is_current double"
)

ORDER_DOC = (
    "name string, customer string, transaction_date string, delivery_date string, "
    "status string, company string, grand_total double, currency string, quotation_item string, "
    "items array<struct<name: string, item_code: string, item_name: string, qty: double, "
    "delivered_qty: double, rate: double, amount: double, warehouse: string>>, "
    "payment_schedule array<struct<base_payment_amount: double, due_date: string, "
    "payment_amount: double, outstanding: double, invoice_portion: double>>, "
    "modified string, per_delivered double, per_billed double"
)

INVOICE_DOC = (
    "name string, customer string, customer_name string, customer_group string, "
    "territory string, company string, posting_date string, due_date string, is_pos int, "
    "is_return int, currency string, conversion_rate double, total_qty double, "
    "net_total double, grand_total double, rounded_total double, outstanding_amount double, "
    "paid_amount double, apply_discount_on string, discount_amount double, "
    "additional_discount_percentage double, customer_address string, shipping_address string, "
    "status string, docstatus int, is_internal_customer int, is_discounted int, remarks string, "
    "items array<struct<item_code: string, item_name: string, description: string, qty: double, "
    "rate: double, amount: double, name: string, item_group: string, image: string, uom: string, "
    "custom_margin_amount: double, custom_margin_percentage: double, stock_qty: double, "
    "price_list_rate: double, base_price_list_rate: double, discount_percentage: double, "
    "sales_order: string, so_detail: string, expense_account: string, cost_center: string, "
    "delivered_qty: double, incoming_rate: double, total_weight: double>>, "
    "payments array<struct<payment_method: string, amount: double, date: string, "
    "invoice_portion: double, due_date: string, name: string, payment_amount: double>>, "
    "payment_schedule array<string>, "
    "sales_team array<struct<name: string, sales_person: string, allocated_amount: double, "
    "allocated_percentage: double>>, "
    "taxes array<string>"
)

QUOTATION_DOC = (
    "name string, owner string, creation string, modified string, modified_by string, "
    "docstatus int, idx int, title string, naming_series string, quotation_to string, "
    "party_name string, customer_name string, transaction_date string, valid_till string, "
    "custom_delivery_date string, order_type string, company string, currency string, "
    "conversion_rate double, selling_price_list string, price_list_currency string, "
    "plc_conversion_rate double, ignore_pricing_rule int, total_qty double, "
    "total_net_weight double, base_total double, base_net_total double, total double, "
    "net_total double, base_grand_total double, grand_total double, "
    "rounding_adjustment double, rounded_total double, in_words string, "
    "apply_discount_on string, discount_amount double, additional_discount_percentage double, "
    "customer_address string, shipping_address string, language string, status string, "
    "customer_group string, territory string, doctype string, "
    "items array<struct<item_code: string, item_name: string, description: string>>, "
    "taxes array<string>, lost_reasons array<string>"
)

# Raw payload rows: one fetched document per row.
PAYLOAD_TABLE = (
    "payload_id bigint, doctype string, doc_name string, batchid string, creationdate string, "
    "islatest boolean, data string, fetch_error string"
)

# Delivery dates promised to customers, one row per promise or revision.
PROMISE_TABLE = "promise_id bigint, sales_order string, promised_date string, modified string"

# Documents as a second, independent tool exported them.
REEXPORT_TABLE = "export_id bigint, doctype string, doc_name string, exported string, data string"

# ERP document type name -> (document schema, name of the typed extract table).
DOCTYPES = {
    "Customer": (CUSTOMER_DOC, "customer_docs"),
    "Item": (ITEM_DOC, "item_docs"),
    "Sales Order": (ORDER_DOC, "order_docs"),
    "Sales Invoice": (INVOICE_DOC, "invoice_docs"),
    "Quotation": (QUOTATION_DOC, "quotation_docs"),
}


@lru_cache(maxsize=None)
def parse_schema(ddl: str) -> StructType:
    """The StructType of a document DDL (needs an active Spark session)."""
    return StructType.fromDDL(ddl)


def doc_fields(ddl: str) -> list[str]:
    """Top-level field names of a document schema, in order."""
    return [f.name for f in parse_schema(ddl).fields]


BATCH_DDL = "batchid string, creationdate string, islatest boolean"

# Full schema of each extract table: document fields followed by the batch columns.
EXTRACT_TABLE_SCHEMAS = {
    **{table: ddl + ", " + BATCH_DDL for ddl, table in DOCTYPES.values()},
    "erp_payloads": PAYLOAD_TABLE,
    "order_promises": PROMISE_TABLE,
    "erp_reexports": REEXPORT_TABLE,
}
