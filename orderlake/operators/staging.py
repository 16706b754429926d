"""Staging tables: cleaned, typed rows that persist across extract batches.

Each builder takes the typed extract rows of every batch it should apply and
the current staging table (``None`` for a full rebuild).  The result keeps,
per document key, the version from the newest batch that contains it; keys
missing from later batches keep their last version.  Document-level work
(picking the version) happens before lines are unnested, so the only shuffle
is one hash partitioning on the document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import lenient_timestamp, normalize_flag, strict_iso_date
from orderlake.operators.incremental import WATERMARK_FLOOR, dedup_by_key, keyed_document_load
from orderlake.operators.silver import explode_items, flatten_quotations, invoice_header, line_no, order_line_fulfilment


def _ts_date(c: str):
    """Date part of a timestamp text, NULL when the text is not a timestamp."""
    return F.to_date(lenient_timestamp(c))


def _customer_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("name").alias("customer_id"),
        "customer_name",
        F.coalesce("customer_group", F.lit("N/A")).alias("customer_group"),
        "customer_type",
        F.coalesce("territory", F.lit("N/A")).alias("territory"),
        "customer_primary_address",
        "sales_team_name",
        "is_internal_customer",
        "email_id",
        "mobile_no",
        _ts_date("creation").alias("creation"),
        _ts_date("modified").alias("modified_date"),
        "batchid",
        "creationdate",
    )


def stg_customer(customer_docs: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Customer staging: one row per id, group and territory defaulted, dates typed."""
    return keyed_document_load(customer_docs, "name", _customer_rows, "customer_id", target)


def _item_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        "item_code",
        "item_name",
        "standard_rate",
        F.coalesce("asset_category", F.lit("N/A")).alias("asset_category"),
        F.coalesce("country_of_origin", F.lit("N/A")).alias("country_of_origin"),
        "customer_code",
        "owner",
        "warranty_period",
        "weight_uom",
        "weight_per_unit",
        _ts_date("creationdate").alias("creation"),
        "batchid",
        "creationdate",
    )


def stg_item(item_docs: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Item staging: one row per item code, category and country defaulted."""
    return keyed_document_load(item_docs, "item_code", _item_rows, "item_code", target)


def _trim_or(c, default: str):
    return F.coalesce(F.trim(c), F.lit(default))


def order_line_rows(docs: DataFrame) -> DataFrame:
    """Staging order lines of the given documents: one row per (order, line)."""
    lines = explode_items(docs)
    open_qty, open_amount, silver_flag = order_line_fulfilment(
        F.col("item.qty"), F.col("item.delivered_qty"), F.col("item.rate")
    )
    return lines.select(
        F.trim("name").alias("sales_order_id"),
        line_no(),
        F.trim("item.item_code").alias("item_code"),
        _trim_or(F.col("company"), "N/A").alias("company"),
        _trim_or(F.col("item.item_name"), "Unknown").alias("item_name"),
        _trim_or(F.col("customer"), "N/A").alias("customer_name"),
        strict_iso_date("transaction_date").alias("order_date"),
        strict_iso_date("delivery_date").alias("delivery_date"),
        F.col("item.qty").alias("qty"),
        F.col("item.rate").alias("rate"),
        F.col("item.amount").alias("amount"),
        open_qty,
        open_amount,
        _trim_or(F.col("status"), "Open").alias("status"),
        normalize_flag(silver_flag).alias("is_fully_delivered"),
        _trim_or(F.col("item.warehouse"), "N/A").alias("warehouse"),
        _trim_or(F.col("currency"), "N/A").alias("currency"),
        _trim_or(F.col("quotation_item"), "N/A").alias("quotation_item"),
        "per_delivered",
        "per_billed",
        "modified",
        "batchid",
        "creationdate",
    )


def stg_sales_order(order_docs: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Order-line staging: newest version per order, one row per line, cleaned."""
    return keyed_document_load(order_docs.withColumn("name", F.trim("name")), "name", order_line_rows, "sales_order_id", target)


def invoice_line_rows(docs: DataFrame) -> DataFrame:
    """Staging invoice lines: payments and salespeople collapse to one row per line.

    ``payment_amount`` is the largest payment of the invoice, computed on the
    array itself instead of through the Silver cross product.
    """
    lines = explode_items(docs).withColumn(
        "_max_payment", F.array_max(F.transform("payments", lambda p: p["payment_amount"]))
    )
    return lines.select(*invoice_header(), line_no(), "item", "_max_payment", "creationdate", "batchid").select(
        "sales_invoice_id",
        "line_no",
        "customer",
        "customer_name",
        "customer_group",
        "territory",
        "company",
        F.col("item.item_name").alias("item_name"),
        F.col("item.item_code").alias("item_code"),
        F.col("item.description").alias("item_description"),
        F.col("item.rate").alias("item_rate"),
        F.col("item.qty").alias("item_qty"),
        F.col("item.amount").alias("item_amount"),
        "posting_date",
        "due_date",
        lenient_timestamp("creationdate").alias("creation_ts"),
        F.col("posting_date").alias("posting_date_ts"),
        F.col("due_date").alias("due_date_ts"),
        "is_pos",
        "is_return",
        "docstatus",
        "status",
        "is_internal_customer",
        "is_discounted",
        "currency",
        "conversion_rate",
        "total_qty",
        "net_total",
        "grand_total",
        "rounded_total",
        "outstanding_amount",
        "paid_amount",
        "apply_discount_on",
        "discount_amount",
        "additional_discount_percentage",
        "customer_address",
        "shipping_address",
        "remarks",
        F.col("_max_payment").alias("payment_amount"),
        "batchid",
        "creationdate",
    )


def document_grain(rows: DataFrame, key: str) -> DataFrame:
    """One row per document: its lowest line (NULL line last), the grain older reports summed over."""
    return dedup_by_key(rows, key, [F.col("line_no").asc_nulls_last()])


def _at_grain(build_rows, key: str, grain: str):
    if grain == "line":
        return build_rows
    if grain == "document":
        return lambda docs: document_grain(build_rows(docs), key)
    raise ValueError(f"unknown grain {grain!r}; choose 'line' or 'document'")


def stg_sales_invoice(invoice_docs: DataFrame, target: DataFrame | None = None, grain: str = "line") -> DataFrame:
    """Invoice staging: newest version per invoice, one row per invoice line (or per invoice)."""
    rows = _at_grain(invoice_line_rows, "sales_invoice_id", grain)
    return keyed_document_load(invoice_docs.withColumn("name", F.trim("name")), "name", rows, "sales_invoice_id", target)


def quotation_line_rows(docs: DataFrame) -> DataFrame:
    """Staging quotation lines from Silver quotation rows of the given documents."""
    silver = flatten_quotations(docs.withColumn("md5", F.lit(None).cast("string")))
    return silver.select(
        F.col("name").alias("quotation_id"),
        "line_no",
        "customer_name",
        "party_name",
        "creation",
        "transaction_date",
        "valid_till",
        lenient_timestamp("creation").alias("creation_ts"),
        F.col("transaction_date").alias("transaction_date_ts"),
        F.col("valid_till").alias("valid_till_ts"),
        "company",
        "status",
        "docstatus",
        "order_type",
        "customer_group",
        "territory",
        "item_code",
        "item_name",
        "item_description",
        "currency",
        "conversion_rate",
        "total_qty",
        "net_total",
        "discount_amount",
        "additional_discount_percentage",
        "customer_address",
        "shipping_address",
        "batchid",
        "creationdate",
    )


def stg_quotation(quotation_docs: DataFrame, target: DataFrame | None = None, grain: str = "line") -> DataFrame:
    """Quotation staging: newest version per quotation, one row per line (or per quotation)."""
    rows = _at_grain(quotation_line_rows, "quotation_id", grain)
    return keyed_document_load(quotation_docs, "name", rows, "quotation_id", target)


def stg_quotation_append(quotation_docs: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Append-only quotation staging keyed by creation time.

    Batches are applied oldest first.  Each batch contributes one row per
    quotation (its lowest line) whose creation time is strictly above the
    largest creation time loaded before that batch (floor 1900-01-01).  The
    threshold seen by a batch is the running maximum of the per-batch maxima of
    all earlier batches, so the whole sequence is computed declaratively from a
    per-batch summary that is as small as the number of batches.
    """
    rows = quotation_line_rows(quotation_docs)
    one_per_batch = dedup_by_key(
        rows, ["batchid", "creationdate", "quotation_id"], [F.col("line_no").asc_nulls_last()]
    ).filter(F.col("creation_ts").isNotNull())

    floor = F.lit(WATERMARK_FLOOR).cast("timestamp")
    start = floor if target is None else F.coalesce(target.agg(F.max("creation_ts")).scalar(), floor)

    per_batch = one_per_batch.groupBy("batchid", "creationdate").agg(F.max("creation_ts").alias("_batch_max"))
    w = Window.orderBy("creationdate", "batchid").rowsBetween(Window.unboundedPreceding, -1)
    thresholds = per_batch.select(
        "batchid",
        "creationdate",
        F.greatest(start, F.coalesce(F.max("_batch_max").over(w), start)).alias("_threshold"),
    )

    appended = (
        one_per_batch.join(F.broadcast(thresholds), ["batchid", "creationdate"])
        .filter(F.col("creation_ts") > F.col("_threshold"))
        .select(
            "quotation_id",
            "line_no",
            "item_code",
            "creation_ts",
            "status",
            "net_total",
            "transaction_date",
            "valid_till",
            "batchid",
        )
    )
    return appended if target is None else target.unionByName(appended)
