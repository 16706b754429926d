"""Receivables reports over the invoice-line fact.

``invoice_rollup`` reduces lines to one row per invoice with a single
grouped aggregate; every other invoice report starts from it (or, for item
views, from the lines with the outstanding amount allocated to them).
Allocation is a window over one invoice's lines, which is bounded by the size
of a document, never by a customer or item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import MONEY_SUM_TYPE, as_date_literal, money, money_sum_or_zero
from orderlake.operators.ranking import rank_order
from orderlake.operators.star import DEFAULT_AS_OF

# Aging buckets by days past due; upper bounds are inclusive.
AGING_BUCKETS = ("Unknown", "Not Due", "0-30", "31-60", "61-90", "90+")

DEFAULT_MAX_UNPAID = 100_000_000.0
DEFAULT_MAX_OVERDUE = 5


def invoice_rollup(fact: DataFrame) -> DataFrame:
    """One row per invoice: first customer, summed line sales, latest dates, payment and outstanding."""
    return fact.groupBy("sales_invoice_id").agg(
        F.min("customer_name").alias("customer_name"),
        money_sum_or_zero("item_amount").alias("sales"),
        F.max("posting_date").alias("posting_date"),
        F.max("due_date").alias("due_date"),
        F.max("payment_amount").alias("payment"),
        F.max("outstanding_amount").alias("outstanding"),
    )


def completion_pct(paid: Column, amount: Column) -> Column:
    """100 x paid / amount; a zero amount gives 0 for a non-zero payment, else NULL."""
    return (
        F.when(paid.isNull(), F.lit(None).cast("double"))
        .when(amount == 0, F.when(paid != 0, F.lit(0.0)))
        .otherwise(F.lit(100.0) * paid / amount)
    )


def invoice_status(rollup: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Paid / Overdue / Unpaid per invoice with aging days and completion, newest first."""
    today = as_date_literal(as_of)
    status = (
        F.when(F.col("outstanding") == 0, "Paid")
        .when(F.col("due_date") <= today, "Overdue")
        .otherwise("Unpaid")
    )
    return rollup.select(
        "sales_invoice_id",
        "customer_name",
        "sales",
        "posting_date",
        "due_date",
        "payment",
        "outstanding",
        F.datediff(today, "due_date").alias("aging_days"),
        status.alias("status"),
        completion_pct(F.col("payment"), F.col("sales")).alias("completion_pct"),
    ).orderBy(F.col("posting_date").desc_nulls_last(), F.col("sales_invoice_id").asc())


def invoice_kpis(status_rows: DataFrame) -> DataFrame:
    """Total sales, paid and unpaid, collection rate, customers, mean invoice value and aging."""
    sales = F.sum(money("sales"))
    paid = F.coalesce(F.sum(money("payment")), F.lit(0).cast(MONEY_SUM_TYPE))
    unpaid = F.coalesce(F.sum(money("outstanding")), F.lit(0).cast(MONEY_SUM_TYPE))
    k = status_rows.agg(
        sales.cast("double").alias("total_sales"),
        paid.cast("double").alias("total_paid"),
        unpaid.cast("double").alias("total_unpaid"),
        F.countDistinct("customer_name").alias("customer_count"),
        (sales.cast("double") / F.count("sales")).alias("avg_invoice_value"),
        F.avg("aging_days").alias("avg_aging_days"),
    )
    pct = F.when(
        F.coalesce(F.col("total_sales"), F.lit(0.0)) == 0, F.lit(0.0)
    ).otherwise(F.lit(100.0) * F.col("total_paid") / F.col("total_sales"))
    return k.select(
        "total_sales",
        "total_paid",
        "total_unpaid",
        pct.alias("collection_pct"),
        "customer_count",
        "avg_invoice_value",
        "avg_aging_days",
    )


def invoice_alerts(
    status_rows: DataFrame,
    max_unpaid: float = DEFAULT_MAX_UNPAID,
    max_overdue: int = DEFAULT_MAX_OVERDUE,
) -> DataFrame:
    """Alert flags: total unpaid above a limit, too many overdue invoices."""
    k = status_rows.agg(
        money_sum_or_zero("outstanding").alias("total_unpaid"),
        F.count_if(F.col("status") == "Overdue").alias("overdue_count"),
    )
    return k.select(
        "total_unpaid",
        "overdue_count",
        (F.col("total_unpaid") > F.lit(float(max_unpaid))).alias("unpaid_alert"),
        (F.col("overdue_count") > F.lit(int(max_overdue))).alias("overdue_alert"),
    )


def aging_bucket(days: Column) -> Column:
    """The aging bucket of a number of days past due (see ``AGING_BUCKETS``)."""
    unknown, not_due, b30, b60, b90, over = AGING_BUCKETS
    return (
        F.when(days.isNull(), unknown)
        .when(days <= 0, not_due)
        .when(days <= 30, b30)
        .when(days <= 60, b60)
        .when(days <= 90, b90)
        .otherwise(over)
    )


def invoice_aging(status_rows: DataFrame) -> DataFrame:
    """Outstanding and invoice count per aging bucket, paid invoices included."""
    return status_rows.groupBy(aging_bucket(F.col("aging_days")).alias("bucket")).agg(
        money_sum_or_zero("outstanding").alias("outstanding"),
        F.count(F.lit(1)).alias("invoice_count"),
    )


def invoice_daily_trend(status_rows: DataFrame) -> DataFrame:
    """Sales, payments and outstanding per posting date, ascending."""
    return (
        status_rows.filter(F.col("posting_date").isNotNull())
        .groupBy("posting_date")
        .agg(
            money_sum_or_zero("sales").alias("sales"),
            money_sum_or_zero("payment").alias("payments"),
            money_sum_or_zero("outstanding").alias("outstanding"),
        )
        .orderBy("posting_date")
    )


def invoice_by_customer(status_rows: DataFrame) -> DataFrame:
    """Sales, payments, outstanding and collection rate per customer."""
    g = (
        status_rows.filter(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            money_sum_or_zero("sales").alias("sales"),
            money_sum_or_zero("payment").alias("payments"),
            money_sum_or_zero("outstanding").alias("outstanding"),
        )
    )
    return g.select(
        "customer_name",
        "sales",
        "payments",
        "outstanding",
        completion_pct(F.col("payments"), F.col("sales")).alias("collection_pct"),
    )


def _two_rankings(rows: DataFrame, name: str, measures: dict[str, str], k: int) -> DataFrame:
    """The ``k`` best rows by each measure, ranked from one pass over ``rows``."""
    values = [
        F.struct(F.lit(place).alias("_place"), F.lit(measure).alias("measure"), F.col(column).alias("value"))
        for place, (measure, column) in enumerate(measures.items())
    ]
    # the filter on the rank leaves k rows per task and measure before the shuffle
    best = Window.partitionBy("_place").orderBy(*rank_order("value", name))
    ranked = rows.select(name, F.inline(F.array(*values))).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).orderBy("_place", "rank").select("measure", "rank", name, "value")


def invoice_top_customers(by_customer: DataFrame, k: int = 10) -> DataFrame:
    """Top customers by invoiced value and, separately, by outstanding."""
    return _two_rankings(by_customer, "customer_name", {"sales": "sales", "outstanding": "outstanding"}, k)


def allocated_lines(fact: DataFrame) -> DataFrame:
    """Invoice lines with the invoice's outstanding amount allocated to them.

    Allocation follows line amounts (NULL as 0), or is equal when they total 0,
    so the allocations of an invoice sum to its outstanding amount.
    """
    w = Window.partitionBy("sales_invoice_id")
    amount = F.coalesce(F.col("item_amount"), F.lit(0.0))
    total = F.sum(money(amount)).over(w).cast("double")
    n = F.count(F.lit(1)).over(w)
    header_out = F.max("outstanding_amount").over(w)
    alloc = F.when(total == 0, header_out / n).otherwise(header_out * (amount / total))
    return fact.withColumn("allocated_outstanding", alloc)


def _item_sums(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(
            money_sum_or_zero("item_qty").alias("qty"),
            money_sum_or_zero("item_amount").alias("amount"),
            money_sum_or_zero("allocated_outstanding").alias("outstanding"),
        )
    )


def invoice_by_item(fact: DataFrame) -> DataFrame:
    """Quantity, amount and allocated outstanding per item name."""
    return _item_sums(allocated_lines(fact))


def invoice_top_items(by_item: DataFrame, k: int = 10) -> DataFrame:
    """Top item names by revenue and, separately, by allocated outstanding."""
    return _two_rankings(by_item, "item_name", {"revenue": "amount", "outstanding": "outstanding"}, k)


def invoice_customer_items(fact: DataFrame, customer: str | None = None, rollup: DataFrame | None = None) -> DataFrame:
    """One customer's quantity, amount and allocated outstanding per item, largest amount first.

    Without a customer, the top customer by sales is used, joined as a one-row
    frame.
    """
    lines = allocated_lines(fact)
    if customer is None:
        if rollup is None:
            rollup = invoice_rollup(fact)
        top = invoice_top_customers(invoice_by_customer(rollup), 1).filter(F.col("measure") == "sales")
        mine = lines.join(F.broadcast(top.select("customer_name")), "customer_name", "left_semi")
    else:
        mine = lines.filter(F.col("customer_name") == F.lit(customer))
    return _item_sums(mine).orderBy(F.col("amount").desc_nulls_last(), F.col("item_name").asc())
