"""Order-to-invoice reconciliation: how much of each order line has been invoiced.

Invoice lines name the order line they bill (``so_detail``, the order line
id).  Submitted invoices (``docstatus`` 1) are counted, returns included with
their negative quantities, so the billed quantity is net.  Both sides use the
newest version of each document.  The invoice side is reduced to one row per
order line before the join, so the join is between two tables keyed by order
line and a line billed by many invoices never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import money_sum_or_zero
from orderlake.operators.incremental import newest_version
from orderlake.operators.silver import explode_items, line_no

SUBMITTED = 1


def invoiced_by_order_line(invoice_docs: DataFrame) -> DataFrame:
    """Net invoiced quantity and amount, and invoice count, per order line id."""
    lines = explode_items(newest_version(invoice_docs, "name").filter(F.col("docstatus") == SUBMITTED))
    return (
        lines.filter(F.col("item.so_detail").isNotNull())
        .groupBy(F.col("item.so_detail").alias("order_line_id"))
        .agg(
            money_sum_or_zero(F.col("item.qty")).alias("invoiced_qty"),
            money_sum_or_zero(F.col("item.amount")).alias("invoiced_amount"),
            F.countDistinct("name").alias("invoice_count"),
        )
    )


def order_billing_status(order_docs: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """One row per order line of the newest order versions with its billing position."""
    orders = explode_items(newest_version(order_docs, "name")).filter(F.col("item").isNotNull())
    order_lines = orders.select(
        F.trim("name").alias("sales_order_id"),
        line_no(),
        F.col("item.name").alias("order_line_id"),
        F.col("item.item_code").alias("item_code"),
        F.coalesce(F.col("item.qty"), F.lit(0.0)).alias("ordered_qty"),
    )
    billed = invoiced_by_order_line(invoice_docs)
    joined = order_lines.join(billed, "order_line_id", "left")
    invoiced = F.coalesce("invoiced_qty", F.lit(0.0))
    return joined.select(
        "sales_order_id",
        "line_no",
        "order_line_id",
        "item_code",
        "ordered_qty",
        invoiced.alias("invoiced_qty"),
        (F.col("ordered_qty") - invoiced).alias("unbilled_qty"),
        F.coalesce("invoiced_amount", F.lit(0.0)).alias("invoiced_amount"),
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
    )
