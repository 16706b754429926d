"""Report filters change what they should; estimated activity stays near the exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import activity
from orderlake.operators.filters import FilterSet
from orderlake.plans import jobs
from orderlake.plans.warehouse import Warehouse


@pytest.mark.parametrize(
    "job", ["backlog_detail", "backlog_order_drilldown", "customer_likelihood", "customer_item_forecast"]
)
def test_order_filters_keep_one_customer(spark, odd, job):
    rows = getattr(jobs, job)(spark, odd)
    name = rows.where("customer_name IS NOT NULL").agg(F.min("customer_name")).first()[0]
    kept = getattr(jobs, job)(spark, odd, f=FilterSet(customers=(name,)))
    assert {r.customer_name for r in kept.select("customer_name").distinct().collect()} == {name}


def test_filters_reach_counts(spark, odd):
    day = FilterSet(start_date="2026-01-01")
    everything, late = (
        sum(r.order_count for r in jobs.backlog_status_distribution(spark, odd, **f).collect()) for f in ({}, {"f": day})
    )
    assert 0 < late < everything
    assert {r.order_date >= dt.date(2026, 1, 1) for r in jobs.backlog_daily_by_status(spark, odd, f=day).collect()} == {True}
    total, some = (jobs.quotation_kpis(spark, odd, **f).first().quotation_count for f in ({}, {"min_value": 1000.0}))
    assert 0 < some < total
    trend = jobs.quotation_daily_trend(spark, odd, start_date="2026-01-01")
    assert trend.agg(F.min("transaction_date")).first()[0] >= dt.date(2026, 1, 1)


def test_active_customers_are_near_the_exact_counts(spark, odd):
    lines = Warehouse(spark, odd).fact_sales_order
    seen = lines.where("customer_key IS NOT NULL AND item_key IS NOT NULL AND order_date IS NOT NULL")
    seen = seen.select("order_date", "customer_key", "item_name").distinct().collect()
    summaries = activity.daily_summaries(lines)
    found = {(r.end_date, r.days): r for r in activity.active_by_window(summaries.unionAll(summaries)).collect()}
    dates = {r.order_date for r in seen}
    assert set(found) == {(d, n) for d in dates for n in activity.WINDOWS}
    for end in sorted(dates)[::20]:
        for days in activity.WINDOWS:
            inside = [r for r in seen if 0 <= (end - r.order_date).days < days]
            assert found[end, days].customers == pytest.approx(len({r.customer_key for r in inside}), rel=0.1)
            assert found[end, days]["items"] == pytest.approx(len({r.item_name for r in inside}), rel=0.1)
