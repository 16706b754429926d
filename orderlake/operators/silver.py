"""Bronze to Silver: flatten documents into rows with lineage columns.

Input frames hold one row per document with the document fields as columns
plus ``batchid``, ``creationdate`` and ``md5`` (see ``with_content_hash`` and
``orderlake.operators.bronze.documents_from_payloads``).  Child arrays are
unnested with ``posexplode_outer`` so a childless document keeps one row; the
item position becomes ``line_no``.  Several child arrays give their cross
product, which is the Silver grain; staging collapses it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from orderlake.functions.columns import strict_iso_date
from orderlake.functions.json_content import struct_content_md5
from orderlake.operators.batches import latest_batch_by_time
from orderlake.sources.schemas import (
    CUSTOMER_DOC,
    INVOICE_DOC,
    ITEM_DOC,
    ORDER_DOC,
    QUOTATION_DOC,
    doc_fields,
    parse_schema,
)

LINEAGE = ["batchid", "creationdate", "md5"]


def with_content_hash(docs: DataFrame, schema) -> DataFrame:
    """Typed extract rows with ``md5``, a hash of the document fields only."""
    return docs.withColumn("md5", struct_content_md5(*doc_fields(schema)))


def explode_items(docs: DataFrame, array_col: str = "items") -> DataFrame:
    """One row per child as ``item`` with its position ``_pos``; childless docs keep one row.

    Select ``line_no()`` to turn the position into the 1-based line number.
    """
    return docs.select("*", F.posexplode_outer(array_col).alias("_pos", "item"))


def line_no() -> Column:
    """1-based position of the unnested item, NULL for a document without items."""
    return (F.col("_pos") + 1).cast("int").alias("line_no")


def explode_child(docs: DataFrame, array_col: str, alias: str) -> DataFrame:
    """Unnest another child array; an empty or NULL array counts as one NULL child."""
    return docs.select("*", F.explode_outer(array_col).alias(alias))


def order_line_fulfilment(qty: Column, delivered: Column, rate: Column) -> list[Column]:
    """open_qty, open_amount and the Yes/No fully-delivered flag of an order line."""
    open_qty = qty - delivered
    return [
        open_qty.alias("open_qty"),
        (open_qty * rate).alias("open_amount"),
        F.when(open_qty == 0, F.lit("Yes")).otherwise(F.lit("No")).alias("is_fully_delivered"),
    ]


def flatten_customers(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("name").alias("customer_id"),
        F.col("customer_name").alias("customer"),
        "customer_group",
        "customer_type",
        "territory",
        "customer_primary_address",
        "sales_team_sales_person",
        "sales_team_name",
        "is_internal_customer",
        "email_id",
        "mobile_no",
        "creation",
        "modified",
        *LINEAGE,
    )


def flatten_items(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_fields(ITEM_DOC), *LINEAGE)


def flatten_orders(docs: DataFrame) -> DataFrame:
    """Order x item x instalment rows with the fulfilment columns."""
    rows = explode_child(explode_items(docs), "payment_schedule", "ps")
    return rows.select(
        F.col("name").alias("sales_order_id"),
        "customer",
        F.col("transaction_date").alias("order_date"),
        "delivery_date",
        "status",
        "company",
        "grand_total",
        "currency",
        "quotation_item",
        "modified",
        "per_delivered",
        "per_billed",
        line_no(),
        F.col("item.name").alias("item_id"),
        F.col("item.item_code").alias("item_code"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.qty").alias("qty"),
        F.col("item.delivered_qty").alias("delivered_qty"),
        F.col("item.rate").alias("rate"),
        F.col("item.amount").alias("amount"),
        F.col("item.warehouse").alias("warehouse"),
        F.col("ps.base_payment_amount").alias("base_payment_amount"),
        F.col("ps.payment_amount").alias("payment_amount"),
        F.col("ps.outstanding").alias("outstanding"),
        F.col("ps.invoice_portion").alias("invoice_portion"),
        *order_line_fulfilment(F.col("item.qty"), F.col("item.delivered_qty"), F.col("item.rate")),
        *LINEAGE,
    )


# Invoice dates that Silver types, and the text field that keeps its spacing.
INVOICE_DATES = ("posting_date", "due_date")
INVOICE_FREE_TEXT = "remarks"


def invoice_header() -> list[Column]:
    """Every single-valued invoice field: trimmed text, dates parsed as strict yyyy-MM-dd, ``name`` as the invoice id."""
    out = []
    for field in parse_schema(INVOICE_DOC).fields:
        value = F.col(field.name)
        if isinstance(field.dataType, ArrayType):
            continue
        if field.name in INVOICE_DATES:
            value = strict_iso_date(value)
        elif isinstance(field.dataType, StringType) and field.name != INVOICE_FREE_TEXT:
            value = F.trim(value)
        out.append(value.alias("sales_invoice_id" if field.name == "name" else field.name))
    return out


def child_columns(schema: str, array_col: str, child: str) -> list[Column]:
    """Every field of an unnested child, named after its array: ``items_qty``, ``payments_amount``."""
    fields = parse_schema(schema)[array_col].dataType.elementType.names
    return [F.col(child)[f].alias(f"{array_col}_{f}") for f in fields]


def flatten_invoices(docs: DataFrame) -> DataFrame:
    """Invoice x item x payment x salesperson rows."""
    rows = explode_child(explode_child(explode_items(docs), "payments", "pay"), "sales_team", "st")
    return rows.select(
        *invoice_header(),
        line_no(),
        *child_columns(INVOICE_DOC, "items", "item"),
        *child_columns(INVOICE_DOC, "payments", "pay"),
        *child_columns(INVOICE_DOC, "sales_team", "st"),
        *LINEAGE,
    )


def quotation_header_fields() -> list[str]:
    """Quotation header fields kept in Silver, in document order."""
    return [f for f in doc_fields(QUOTATION_DOC) if f not in ("items", "taxes", "lost_reasons")]


def flatten_quotations(docs: DataFrame) -> DataFrame:
    """Quotation x item rows; transaction_date and valid_till become dates."""
    rows = explode_items(docs)
    header = []
    for f in quotation_header_fields():
        if f in ("transaction_date", "valid_till"):
            header.append(strict_iso_date(f).alias(f))
        else:
            header.append(F.col(f))
    return rows.select(
        *header,
        line_no(),
        F.col("item.item_code").alias("item_code"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.description").alias("item_description"),
        *LINEAGE,
    )


def silver_customer(customer_docs: DataFrame, pick=latest_batch_by_time) -> DataFrame:
    """Latest customer extract as Silver rows: ids renamed, text untouched."""
    return flatten_customers(with_content_hash(pick(customer_docs), CUSTOMER_DOC))


def silver_item(item_docs: DataFrame, pick=latest_batch_by_time) -> DataFrame:
    """Latest item extract as Silver rows."""
    return flatten_items(with_content_hash(pick(item_docs), ITEM_DOC))


def silver_sales_order(order_docs: DataFrame, pick=latest_batch_by_time) -> DataFrame:
    """Latest order extract as order x item x instalment rows."""
    return flatten_orders(with_content_hash(pick(order_docs), ORDER_DOC))


def silver_sales_invoice(invoice_docs: DataFrame, pick=latest_batch_by_time) -> DataFrame:
    """Latest invoice extract as invoice x item x payment x salesperson rows."""
    return flatten_invoices(with_content_hash(pick(invoice_docs), INVOICE_DOC))


def silver_quotation(quotation_docs: DataFrame, pick=latest_batch_by_time) -> DataFrame:
    """Latest quotation extract as quotation x item rows."""
    return flatten_quotations(with_content_hash(pick(quotation_docs), QUOTATION_DOC))
