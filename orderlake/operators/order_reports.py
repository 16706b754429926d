"""Order, backlog and delivery reports over the order-line fact.

Report inputs are order lines with ``open_qty > 0``.  Overview and backlog
reports also require both the customer and item dimension to match
(``open_order_lines``); delivery reports keep unmatched lines
(``open_fact_lines``).  Every aggregate is a plain grouped aggregation, so
Spark combines partial results before shuffling and a hot customer never lands
whole in one task.  Top-k reports sort with ``orderBy().limit()``, which plans
as a per-partition top-k followed by a merge of at most k rows per partition;
ranks are numbered on those k rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    MONEY_SUM_TYPE,
    as_date_literal,
    money,
    money_sum,
)
from orderlake.operators.filters import (
    NO_FILTER,
    FilterSet,
    apply,
    backlog_filter,
    delivery_filter,
    overview_filter,
)
from orderlake.operators.incremental import dedup_by_key
from orderlake.operators.ranking import ranked_top
from orderlake.operators.star import DEFAULT_AS_OF


def open_fact_lines(fact: DataFrame) -> DataFrame:
    """Fact lines still to deliver (open quantity above zero)."""
    return fact.filter(F.col("open_qty") > 0)


def open_order_lines(fact: DataFrame) -> DataFrame:
    """Open fact lines whose customer and item both matched a dimension row."""
    return open_fact_lines(fact).filter(F.col("customer_key").isNotNull() & F.col("item_key").isNotNull())


def _pending() -> Column:
    return F.col("open_qty") * F.col("rate")


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM_TYPE)


# ---------------------------------------------------------------- overview


def orders_mtd_kpis(
    lines: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, f: FilterSet = NO_FILTER
) -> DataFrame:
    """Month-to-date KPIs: total amount, distinct orders and mean amount per line."""
    mtd = apply(lines, overview_filter(f, as_of, use_dates=False)).filter(
        F.col("order_date") >= F.trunc(as_date_literal(as_of), "month")
    )
    total = F.sum(money("amount"))
    return mtd.agg(
        total.cast("double").alias("total_amount"),
        F.countDistinct("sales_order_id").alias("order_count"),
        F.round(total / F.count("amount"), 2).cast("double").alias("avg_line_amount"),
    )


def _period(grain: str) -> Column:
    if grain == "day":
        return F.col("order_date")
    if grain in ("month", "year"):
        return F.trunc("order_date", grain)
    raise ValueError(f"unknown grain {grain!r}")


def orders_over_time(
    lines: DataFrame, grain: str = "month", f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Distinct orders per day, month or year of order date, ascending, NULL last."""
    rows = apply(lines, overview_filter(f, as_of))
    return (
        rows.groupBy(_period(grain).alias("period_start"))
        .agg(F.countDistinct("sales_order_id").alias("order_count"))
        .orderBy(F.col("period_start").asc_nulls_last())
    )


def orders_over_time_approx(
    lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF, rsd: float = 0.02
) -> DataFrame:
    """Monthly distinct-order estimate (HyperLogLog++), mergeable across partitions."""
    rows = apply(lines, overview_filter(f, as_of))
    return (
        rows.groupBy(_period("month").alias("period_start"))
        .agg(F.approx_count_distinct("sales_order_id", rsd).cast("double").alias("order_count"))
        .orderBy(F.col("period_start").asc_nulls_last())
    )


def orders_top_customers(
    lines: DataFrame, k: int = 10, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Customers ranked by open-line amount."""
    g = apply(lines, overview_filter(f, as_of)).groupBy("customer_name").agg(money_sum("amount").alias("total_amount"))
    return ranked_top(g, "total_amount", "customer_name", k).select(
        F.col("rank").cast("int"), "customer_name", "total_amount"
    )


def orders_top_items(
    lines: DataFrame, k: int = 10, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Item names ranked by open-line amount; codes sharing a name merge."""
    g = apply(lines, overview_filter(f, as_of)).groupBy("item_name").agg(money_sum("amount").alias("total_amount"))
    return ranked_top(g, "total_amount", "item_name", k).select(F.col("rank").cast("int"), "item_name", "total_amount")


RECENT_COLUMNS = ["sales_order_id", "line_no", "customer_name", "item_name", "order_date", "amount", "order_status"]


def orders_recent(lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every open line, newest order date first (NULL last), then order id and line."""
    return (
        apply(lines, overview_filter(f, as_of))
        .select(*RECENT_COLUMNS)
        .orderBy(F.col("order_date").desc_nulls_last(), F.col("sales_order_id").asc(), F.col("line_no").asc())
    )


def orders_overview_search(
    lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Open lines restricted by the overview filter set, in orders_recent order."""
    return orders_recent(lines, f, as_of)


# ---------------------------------------------------------------- backlog


def backlog_kpis(lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open value, orders, mean lead days, open quantity, customers and items; zeros when empty."""
    rows = apply(lines, backlog_filter(f, as_of))
    lead = F.datediff("delivery_date", "order_date")
    return rows.agg(
        F.coalesce(F.sum(money(_pending())), _zero_money()).cast("double").alias("open_value"),
        F.countDistinct("sales_order_id").alias("order_count"),
        F.coalesce(F.avg(lead), F.lit(0.0)).alias("avg_lead_days"),
        F.coalesce(F.sum(money("open_qty")), _zero_money()).cast("double").alias("open_qty"),
        F.countDistinct("customer_name").alias("customer_count"),
        F.countDistinct("item_name").alias("item_count"),
    )


def backlog_kpis_approx(
    lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF, rsd: float = 0.02
) -> DataFrame:
    """Backlog KPIs with HyperLogLog++ distinct counts; no Expand, one partial aggregate per task."""
    rows = apply(lines, backlog_filter(f, as_of))
    return rows.agg(
        F.coalesce(F.sum(money(_pending())), _zero_money()).cast("double").alias("open_value"),
        F.approx_count_distinct("sales_order_id", rsd).cast("double").alias("order_count"),
        F.approx_count_distinct("customer_name", rsd).cast("double").alias("customer_count"),
        F.approx_count_distinct("item_name", rsd).cast("double").alias("item_count"),
    )


def _backlog_group(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        money_sum(_pending()).alias("open_value"),
        money_sum("open_qty").alias("open_qty"),
        F.countDistinct("sales_order_id").alias("order_count"),
    )


def backlog_by_customer(
    lines: DataFrame, k: int = 15, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Customers ranked by open backlog value, with open quantity and order count."""
    g = _backlog_group(apply(lines, backlog_filter(f, as_of)), "customer_name")
    return ranked_top(g, "open_value", "customer_name", k).select(
        F.col("rank").cast("int"), "customer_name", "open_value", "open_qty", "order_count"
    )


def backlog_by_item(
    lines: DataFrame, k: int = 15, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Item names ranked by open backlog value, with open quantity and order count."""
    g = _backlog_group(apply(lines, backlog_filter(f, as_of)), "item_name")
    return ranked_top(g, "open_value", "item_name", k).select(
        F.col("rank").cast("int"), "item_name", "open_value", "open_qty", "order_count"
    )


def backlog_monthly_trend(
    lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Open value, quantity and distinct orders per order month, ascending, NULL last."""
    rows = apply(lines, backlog_filter(f, as_of)).withColumn("month_start", F.trunc("order_date", "month"))
    return _backlog_group(rows, "month_start").orderBy(F.col("month_start").asc_nulls_last())


def backlog_by_warehouse(lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open backlog per shipping warehouse: value, quantity, orders and lines, largest value first."""
    rows = apply(lines, backlog_filter(f, as_of))
    return (
        rows.groupBy("warehouse")
        .agg(
            money_sum(_pending()).alias("open_value"),
            money_sum("open_qty").alias("open_qty"),
            F.countDistinct("sales_order_id").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .orderBy(F.col("open_value").desc_nulls_last(), F.col("warehouse").asc_nulls_last())
    )


def _status_rank() -> Column:
    return (
        F.when(F.col("delivery_status") == "Overdue", 1)
        .when(F.col("delivery_status") == "Urgent", 2)
        .otherwise(3)
    )


# The sort choices of the backlog detail: name -> (column, ascending) pairs.
# "status" is the rank Overdue, Urgent, On Track.
BACKLOG_SORTS = {
    "delivery_date_asc": [("delivery_date", True)],
    "delivery_date_desc": [("delivery_date", False)],
    "days_until_delivery_asc": [("days_until_delivery", True)],
    "days_until_delivery_desc": [("days_until_delivery", False)],
    "pending_amount_asc": [("pending_amount", True)],
    "pending_amount_desc": [("pending_amount", False)],
    "open_qty_asc": [("open_qty", True)],
    "open_qty_desc": [("open_qty", False)],
    "customer_name_asc": [("customer_name", True)],
    "customer_name_desc": [("customer_name", False)],
    "order_date_asc": [("order_date", True)],
    "order_date_desc": [("order_date", False)],
    "sales_order_id": [],
    "status": [("status", True)],
    "status_then_delivery": [("status", True), ("delivery_date", True), ("pending_amount", False)],
}


def backlog_sort(name: str) -> list[Column]:
    """Sort columns of a backlog sort choice; NULLs go last in both directions."""
    out = []
    for c, ascending in BACKLOG_SORTS[name]:
        expr = _status_rank() if c == "status" else F.col(c)
        out.append(expr.asc_nulls_last() if ascending else expr.desc_nulls_last())
    return out


def delivery_status_of(days: Column) -> Column:
    """Overdue before as_of, Urgent up to three days ahead, otherwise On Track (NULL included)."""
    return F.when(days < 0, "Overdue").when(days <= 3, "Urgent").otherwise("On Track")


def backlog_detail(
    lines: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    sort: str = "delivery_date_asc",
    f: FilterSet = NO_FILTER,
) -> DataFrame:
    """Open lines with pending amount, days until delivery and a delivery status."""
    if sort not in BACKLOG_SORTS:
        raise ValueError(f"unknown sort {sort!r}; choose one of {sorted(BACKLOG_SORTS)}")
    days = F.datediff("delivery_date", as_date_literal(as_of))
    rows = apply(lines, backlog_filter(f, as_of)).select(
        "sales_order_id",
        "line_no",
        "customer_name",
        "item_name",
        "order_date",
        "delivery_date",
        "open_qty",
        "rate",
        _pending().alias("pending_amount"),
        days.alias("days_until_delivery"),
        delivery_status_of(days).alias("delivery_status"),
    )
    tie = [F.col("sales_order_id").asc(), F.col("line_no").asc()]
    return rows.orderBy(*backlog_sort(sort), *tie)


def backlog_search(
    lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF, sort: str = "delivery_date_asc"
) -> DataFrame:
    """Backlog detail rows restricted by the filter set (minimum applies to pending amount)."""
    detail = backlog_detail(lines, as_of, sort)
    conds = f.common() + f.minimum(F.col("pending_amount")) + f.id_search()
    return apply(detail, conds)


def backlog_status_distribution(lines: DataFrame) -> DataFrame:
    """Distinct open orders per order status."""
    return lines.groupBy("order_status").agg(F.countDistinct("sales_order_id").alias("order_count"))


def backlog_daily_by_status(lines: DataFrame, status: str | None = None) -> DataFrame:
    """Distinct open orders per order date and status, optionally for one status."""
    rows = lines.filter(F.col("order_date").isNotNull())
    if status is not None:
        rows = rows.filter(F.col("order_status") == F.lit(status))
    return (
        rows.groupBy("order_date", "order_status")
        .agg(F.countDistinct("sales_order_id").alias("order_count"))
        .orderBy("order_date", "order_status")
    )


def backlog_order_drilldown(
    lines: DataFrame, status: str | None = None, order_date: str | dt.date | None = None
) -> DataFrame:
    """One row per open order: its lowest open line and that line's pending value."""
    rows = lines
    if status is not None:
        rows = rows.filter(F.col("order_status") == F.lit(status))
    if order_date is not None:
        rows = rows.filter(F.col("order_date") == as_date_literal(order_date))
    first = dedup_by_key(rows, "sales_order_id", [F.col("line_no").asc_nulls_last()])
    return first.select(
        "sales_order_id",
        "line_no",
        "customer_name",
        "item_name",
        "order_date",
        "delivery_date",
        "order_status",
        _pending().alias("amount"),
    )


def backlog_summary(detail: DataFrame) -> DataFrame:
    """Overdue and urgent line counts, mean days to delivery and largest pending amount."""
    return detail.agg(
        F.count_if(F.col("delivery_status") == "Overdue").alias("overdue_lines"),
        F.count_if(F.col("delivery_status") == "Urgent").alias("urgent_lines"),
        F.avg("days_until_delivery").alias("avg_days_until_delivery"),
        F.max("pending_amount").alias("max_pending_amount"),
    )


# ---------------------------------------------------------------- delivery


def delivery_kpis(lines: DataFrame, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Orders promised on or before their order date, orders promised later, mean lead time."""
    rows = apply(lines, delivery_filter(f, as_of))
    d, o = F.col("delivery_date"), F.col("order_date")
    return rows.agg(
        F.countDistinct(F.when(d <= o, F.col("sales_order_id"))).alias("on_time_orders"),
        F.countDistinct(F.when(d > o, F.col("sales_order_id"))).alias("late_orders"),
        F.avg(F.datediff(d, o)).alias("avg_day_diff"),
    )


def delivery_top_customers(
    lines: DataFrame, k: int = 10, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Customers (Unknown Customer included) ranked by open-line amount."""
    g = apply(lines, delivery_filter(f, as_of)).groupBy("customer_name").agg(money_sum("amount").alias("total_amount"))
    return ranked_top(g, "total_amount", "customer_name", k).select(
        F.col("rank").cast("int"), "customer_name", "total_amount"
    )


def delivery_customer_items(
    lines: DataFrame,
    customer: str | None = None,
    f: FilterSet = NO_FILTER,
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Quantity and amount per item name for one customer, largest quantity first.

    Without a customer, the top customer of ``delivery_top_customers`` is
    used; it is joined as a one-row frame, never brought to the driver.
    """
    rows = apply(lines, delivery_filter(f, as_of))
    if customer is None:
        pick = delivery_top_customers(lines, 1, f, as_of).select("customer_name")
        mine = rows.join(F.broadcast(pick), "customer_name", "left_semi")
    else:
        mine = rows.filter(F.col("customer_name") == F.lit(customer))
    return (
        mine.filter(F.col("item_key").isNotNull())
        .groupBy("item_name")
        .agg(money_sum("qty").alias("qty"), money_sum("amount").alias("amount"))
        .orderBy(F.col("qty").desc_nulls_last(), F.col("item_name").asc())
    )


def delivery_top_items(
    lines: DataFrame, k: int = 10, f: FilterSet = NO_FILTER, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Item names ranked by open ordered quantity."""
    g = (
        apply(lines, delivery_filter(f, as_of))
        .filter(F.col("item_key").isNotNull())
        .groupBy("item_name")
        .agg(money_sum("qty").alias("total_qty"))
    )
    return ranked_top(g, "total_qty", "item_name", k).select(F.col("rank").cast("int"), "item_name", "total_qty")


# ---------------------------------------------------------------- filter helpers


def filter_date_bounds(lines: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Default filter dates: earliest order date and latest delivery date, with fallbacks."""
    today = as_date_literal(as_of)
    return lines.agg(
        F.coalesce(F.min("order_date"), F.date_sub(today, 365)).alias("start_date"),
        F.coalesce(F.max("delivery_date"), today).alias("end_date"),
    )


def filter_options(lines: DataFrame) -> DataFrame:
    """Sorted distinct customer names, item names and statuses as filter choices."""
    columns = {"customer": "customer_name", "item": "item_name", "status": "order_status"}
    choices = [F.struct(F.lit(kind).alias("option_type"), F.col(c).alias("value")) for kind, c in columns.items()]
    return lines.select(F.inline(F.array(*choices))).filter(F.col("value").isNotNull()).distinct().orderBy("option_type", "value")
