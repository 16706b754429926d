"""User filter sets as Spark ``Column`` predicates.

Values are bound as literals, never pasted into SQL text, so quotes cannot
break a query and ``%`` or ``_`` in a search are ordinary characters.  An
empty list, a missing date, ``min_value == 0`` or an empty search switches its
condition off.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import as_date_literal, literal_contains

DELIVERY_STATUSES = ("All", "On Time", "Overdue", "Upcoming", "Urgent")


@dataclass(frozen=True)
class FilterSet:
    """The report filter set: dates, customers, items, delivery status, minimum value, id search."""

    start_date: str | dt.date | None = None
    end_date: str | dt.date | None = None
    customers: tuple[str, ...] = field(default_factory=tuple)
    items: tuple[str, ...] = field(default_factory=tuple)
    delivery_status: str = "All"
    min_value: float = 0.0
    search: str = ""

    def date_range(self, c: str | Column = "order_date") -> Column | None:
        c = F.col(c) if isinstance(c, str) else c
        conds = []
        if self.start_date is not None:
            conds.append(c >= as_date_literal(self.start_date))
        if self.end_date is not None:
            conds.append(c <= as_date_literal(self.end_date))
        return _and(conds)

    def common(self, date_col: str = "order_date", use_dates: bool = True) -> list[Column]:
        conds = []
        if use_dates:
            rng = self.date_range(date_col)
            if rng is not None:
                conds.append(rng)
        if self.customers:
            conds.append(F.col("customer_name").isin(list(self.customers)))
        if self.items:
            conds.append(F.col("item_name").isin(list(self.items)))
        return conds

    def id_search(self, c: str = "sales_order_id") -> list[Column]:
        return [literal_contains(c, self.search)] if self.search else []

    def minimum(self, value: Column) -> list[Column]:
        return [value >= F.lit(float(self.min_value))] if self.min_value else []


NO_FILTER = FilterSet()


def _and(conds: list[Column]) -> Column | None:
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def apply(df: DataFrame, conds: list[Column]) -> DataFrame:
    cond = _and(conds)
    return df if cond is None else df.filter(cond)


def overview_filter(
    f: FilterSet,
    as_of: str | dt.date,
    use_dates: bool = True,
    promised_col: str | None = None,
) -> list[Column]:
    """Overview predicates: amount minimum, id search and the delivery-status rules.

    The status rules compare a promised date, which the order fact does not
    carry; asking for a status without naming that column is an error.
    """
    conds = f.common(use_dates=use_dates) + f.minimum(F.col("amount")) + f.id_search()
    if f.delivery_status not in DELIVERY_STATUSES:
        raise ValueError(f"unknown delivery status {f.delivery_status!r}")
    if f.delivery_status != "All":
        if promised_col is None:
            raise ValueError("delivery status filters need a promised-date column")
        d, p, today = F.col("delivery_date"), F.col(promised_col), as_date_literal(as_of)
        rule = {
            "On Time": d >= p,
            "Overdue": d < p,
            "Upcoming": p > today,
            "Urgent": p <= F.date_add(today, 3),
        }[f.delivery_status]
        conds.append(rule)
    return conds


def backlog_filter(f: FilterSet, as_of: str | dt.date) -> list[Column]:
    """Backlog predicates: open value minimum, id search and delivery-date windows."""
    conds = f.common() + f.minimum(F.col("open_qty") * F.col("rate")) + f.id_search()
    if f.delivery_status not in DELIVERY_STATUSES:
        raise ValueError(f"unknown delivery status {f.delivery_status!r}")
    today = as_date_literal(as_of)
    d = F.col("delivery_date")
    if f.delivery_status == "Overdue":
        conds.append(d < today)
    elif f.delivery_status == "Urgent":
        conds.append((d >= today) & (d <= F.date_add(today, 3)))
    elif f.delivery_status == "Upcoming":
        conds.append(d > F.date_add(today, 3))
    return conds


def delivery_filter(f: FilterSet, as_of: str | dt.date) -> list[Column]:
    """Delivery-page predicates; 'late' and 'on time' compare delivery with order date."""
    conds = f.common() + f.minimum(F.col("amount")) + f.id_search()
    if f.delivery_status not in DELIVERY_STATUSES:
        raise ValueError(f"unknown delivery status {f.delivery_status!r}")
    today = as_date_literal(as_of)
    d, o = F.col("delivery_date"), F.col("order_date")
    rule = {
        "All": None,
        "On Time": d <= o,
        "Overdue": d > o,
        "Upcoming": d > today,
        "Urgent": F.datediff(d, today) <= 3,
    }[f.delivery_status]
    if rule is not None:
        conds.append(rule)
    return conds


def forecast_filter(f: FilterSet) -> list[Column]:
    """Forecast input predicates: dates, customers and items only."""
    return f.common()


def quotation_filter(
    customers: tuple[str, ...] = (),
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    min_value: float = 0.0,
    pattern: str = "",
) -> list[Column]:
    """Quotation predicates; the id pattern is a case-insensitive regular expression."""
    conds = []
    if customers:
        conds.append(F.col("customer_name").isin(list(customers)))
    if start_date is not None:
        conds.append(F.col("transaction_date") >= as_date_literal(start_date))
    if end_date is not None:
        conds.append(F.col("transaction_date") <= as_date_literal(end_date))
    if min_value:
        conds.append(F.col("net_total") >= F.lit(float(min_value)))
    if pattern:
        conds.append(F.col("quotation_id").rlike("(?i)" + pattern))
    return conds
