"""Reports that join order lines with promises, with each other and with what the dimensions miss.

All of them start from the order fact or from staging and reduce to one row per
order, item name or text value before they join, so no join fans out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import as_date_literal, money_sum_or_zero, norm_text, strict_iso_date
from orderlake.operators.star import DEFAULT_AS_OF, customer_lookup
from orderlake.session import checkpoint_root

PROMISE_STATUSES = ("All", "On Time", "Overdue", "Upcoming", "Urgent (< 3 days)")
URGENT_DAYS = 3
SUBMITTED = 1


def latest_promises(order_promises: DataFrame) -> DataFrame:
    """The promised date in force per order: the one modified last, NULL if its text is no date."""
    newest = F.max(F.struct("modified", "promise_id", "promised_date"))["promised_date"]
    promised = order_promises.groupBy(F.trim("sales_order").alias("sales_order_id")).agg(newest.alias("promised"))
    return promised.select("sales_order_id", strict_iso_date("promised").alias("promised_date"))


def orders_by_promise_status(lines: DataFrame, order_promises: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open orders, lines and amount per delivery status against the promised date; always one row per status.

    An order counts under every status it meets, and a missing date meets none but ``All``.
    """
    delivered, promised, today = F.col("delivery_date"), F.col("promised_date"), as_date_literal(as_of)
    met = (F.lit(True), delivered >= promised, delivered < promised, promised > today, promised <= F.date_add(today, URGENT_DAYS))
    statuses = F.array_compact(F.array(*[F.when(c, F.lit(s)) for s, c in zip(PROMISE_STATUSES, met, strict=True)]))
    found = (
        lines.join(latest_promises(order_promises), "sales_order_id", "left")
        .select("sales_order_id", "amount", F.explode(statuses).alias("delivery_status"))
        .groupBy("delivery_status")
        .agg(
            F.countDistinct("sales_order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            money_sum_or_zero("amount").alias("amount"),
        )
    )
    every = lines.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, PROMISE_STATUSES))).alias("delivery_status"))
    return every.join(found, "delivery_status", "left").na.fill(0)


def items_ordered_together(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` item names most often in the same orders as each item name, with share and lift.

    An order lists an item name once.  Pairs are made within an order, whose
    size does not grow with the data, and counted before they are shuffled.
    """
    known = fact.filter(F.col("customer_key").isNotNull() & F.col("item_key").isNotNull())
    checkpoint_root(fact.sparkSession)
    orders = known.groupBy("sales_order_id").agg(F.collect_set("item_name").alias("names")).checkpoint(eager=True)
    pairs = (
        orders.select(F.explode("names").alias("item_name"), "names")
        .select("item_name", F.explode("names").alias("companion"))
        .filter(F.col("item_name") != F.col("companion"))
        .groupBy("item_name", "companion")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    holding = orders.select(F.explode("names").alias("item_name")).groupBy("item_name").agg(F.count(F.lit(1)).alias("_item_orders"))
    companion = holding.select(F.col("item_name").alias("companion"), F.col("_item_orders").alias("_companion_orders"))
    order = Window.partitionBy("item_name").orderBy(F.desc("shared_orders"), "companion")
    top = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    share = F.col("shared_orders") / F.col("_item_orders")
    total = orders.agg(F.count(F.lit(1))).scalar()
    return (
        top.join(holding, "item_name")
        .join(companion, "companion")
        .select("item_name", "companion", "rank", "shared_orders", share.alias("share"), (share / (F.col("_companion_orders") / total)).alias("lift"))
    )


def orders_dropped_from_reports(stg_order: DataFrame, dim_customer: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Order lines whose customer or item matches no dimension row, per staged value, with the likely customer.

    A customer name that is in fact a customer id is suggested as that customer.
    """
    by_name = stg_order.withColumn("_cust_norm", norm_text("customer_name"))
    no_customer = by_name.join(customer_lookup(dim_customer), "_cust_norm", "left_anti")
    no_item = stg_order.join(dim_item, "item_code", "left_anti")

    def dropped(lines: DataFrame, side: str, value: str) -> DataFrame:
        return lines.groupBy(F.lit(side).alias("side"), F.col(value).alias("value")).agg(
            F.countDistinct("sales_order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            money_sum_or_zero("amount").alias("amount"),
        )

    ids = dim_customer.groupBy(norm_text("customer_id").alias("_id")).agg(F.min("customer_id").alias("suggested_customer_id"))
    customers = dropped(no_customer, "customer", "customer_name")
    customers = customers.join(ids, norm_text("value") == F.col("_id"), "left").drop("_id")
    return customers.unionByName(dropped(no_item, "item", "item_code"), allowMissingColumns=True)


def revenue_by_company_month(stg_invoice: DataFrame) -> DataFrame:
    """Invoices, returns and revenue in company currency per company and month, submitted documents only."""
    # header values repeat on every line, so the first line (or the only row) stands for the document
    documents = stg_invoice.filter((F.coalesce("line_no", F.lit(1)) == 1) & (F.col("docstatus") == SUBMITTED))
    value, returned = F.col("net_total") * F.col("conversion_rate"), F.coalesce(F.col("is_return") == 1, F.lit(False))
    totals = documents.groupBy(F.trim("company").alias("company"), F.trunc("posting_date", "month").alias("month")).agg(
        F.count_if(~returned).alias("invoices"),
        F.count_if(returned).alias("returns"),
        money_sum_or_zero(F.when(~returned, value)).alias("sales"),
        money_sum_or_zero(F.when(returned, value)).alias("credits"),
        F.count_if(value.isNull()).alias("unconverted"),
    )
    return totals.select("company", "month", "invoices", "returns", "sales", "credits", (F.col("sales") + F.col("credits")).alias("revenue"), "unconverted")
