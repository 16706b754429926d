"""Quotation reports over the quotation-line fact.

``quotation_rollup`` gives one row per dated quotation; its header values
(``net_total``, ``total_qty``) are taken once per quotation (the largest
repeated value), never summed over lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import MONEY_SUM_TYPE, as_date_literal, money, money_sum_or_zero
from orderlake.operators.filters import apply, quotation_filter
from orderlake.operators.ranking import global_rank, rank_order, ranked_top
from orderlake.operators.star import DEFAULT_AS_OF

def quotation_rollup(fact: DataFrame) -> DataFrame:
    """One row per dated quotation with customer, status, dates and header totals."""
    return (
        fact.filter(F.col("transaction_date").isNotNull())
        .groupBy("quotation_id")
        .agg(
            F.min("customer_name").alias("customer_name"),
            F.min("status").alias("status"),
            F.max("transaction_date").alias("transaction_date"),
            F.max("valid_till").alias("valid_till"),
            F.max("net_total").alias("net_total"),
            F.max("total_qty").alias("total_qty"),
        )
    )


def quotation_expiry(rollup: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active or Expired per quotation with days to expiry, newest first."""
    today = as_date_literal(as_of)
    return rollup.select(
        "quotation_id",
        "customer_name",
        "status",
        "transaction_date",
        "valid_till",
        "net_total",
        "total_qty",
        (F.datediff("valid_till", today) - 1).alias("days_to_expiry"),
        F.when(F.col("valid_till") <= today, "Expired").otherwise("Active").alias("quotation_state"),
    ).orderBy(F.col("transaction_date").desc_nulls_last(), F.col("quotation_id").asc())


def quotation_search(
    expiry: DataFrame,
    customers: tuple[str, ...] = (),
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    min_value: float = 0.0,
    pattern: str = "",
) -> DataFrame:
    """Quotations meeting every active filter condition."""
    return apply(expiry, quotation_filter(customers, start_date, end_date, min_value, pattern))


def quotation_kpis(expiry: DataFrame) -> DataFrame:
    """Total value, count, active and expired counts, mean value."""
    total = F.sum(money("net_total"))
    return expiry.agg(
        F.coalesce(total, F.lit(0).cast(MONEY_SUM_TYPE)).cast("double").alias("total_value"),
        F.count(F.lit(1)).alias("quotation_count"),
        F.count_if(F.col("quotation_state") == "Active").alias("active_count"),
        F.count_if(F.col("quotation_state") == "Expired").alias("expired_count"),
        (total.cast("double") / F.count("net_total")).alias("avg_value"),
    )


def quotation_status_counts(expiry: DataFrame) -> DataFrame:
    """Quotations per Active / Expired state."""
    return expiry.groupBy("quotation_state").agg(F.count(F.lit(1)).alias("quotation_count"))


def quotation_expiring(expiry: DataFrame, days: int = 7) -> DataFrame:
    """Quotations with 0 <= days_to_expiry <= days."""
    return expiry.filter(F.col("days_to_expiry").between(0, days))


def quotation_by_customer(expiry: DataFrame, k: int | None = None) -> DataFrame:
    """Customers ranked by quoted net value; all are returned unless k is given."""
    g = (
        expiry.filter(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(money_sum_or_zero("net_total").alias("net_total"))
    )
    if k is not None:
        return ranked_top(g, "net_total", "customer_name", k).select(
            F.col("rank").cast("int"), "customer_name", "net_total"
        )
    return _rank_all(g, "net_total", "customer_name")


def _rank_all(g: DataFrame, value: str, name: str) -> DataFrame:
    """Every group ranked, computed per range partition (see ``global_rank``)."""
    return global_rank(g, rank_order(value, name)).select(F.col("rank").cast("int"), name, value)


def quotation_by_item(fact: DataFrame, k: int | None = None) -> DataFrame:
    """Item names ranked by quoted value, each quotation's total split equally over its lines."""
    w = Window.partitionBy("quotation_id")
    share = F.max("net_total").over(w) / F.count(F.lit(1)).over(w)
    lines = fact.withColumn("_share", share)
    g = (
        lines.filter(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(money_sum_or_zero("_share").alias("net_total"))
    )
    if k is not None:
        return ranked_top(g, "net_total", "item_name", k).select(F.col("rank").cast("int"), "item_name", "net_total")
    return _rank_all(g, "net_total", "item_name")


def quotation_daily_trend(expiry: DataFrame) -> DataFrame:
    """Quoted net value per transaction date, ascending."""
    return (
        expiry.groupBy("transaction_date")
        .agg(money_sum_or_zero("net_total").alias("net_total"))
        .orderBy("transaction_date")
    )


# Quotation statuses that mean the customer ordered, and that it was lost.
ORDERED_STATUSES = ["Ordered", "Partially Ordered"]
LOST_STATUSES = ["Lost"]


def quotation_conversion(rollup: DataFrame) -> DataFrame:
    """Per customer: quotations, how many were ordered or lost, and the conversion rate in percent."""
    st = F.col("status")
    g = (
        rollup.filter(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.count(F.lit(1)).alias("quotations"),
            F.count_if(st.isin(ORDERED_STATUSES)).alias("ordered"),
            F.count_if(st.isin(LOST_STATUSES)).alias("lost"),
            money_sum_or_zero(F.when(st.isin(ORDERED_STATUSES), F.col("net_total"))).alias("ordered_value"),
        )
    )
    return g.select(
        "customer_name",
        "quotations",
        "ordered",
        "lost",
        (F.lit(100.0) * F.col("ordered") / F.col("quotations")).alias("conversion_pct"),
        "ordered_value",
    ).orderBy("customer_name")
