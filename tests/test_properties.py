"""Property tests: the JVM fold of Holt's method against plain Python, allocations against their totals."""

import datetime as dt
import inspect

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.operators import forecast
from orderlake.operators import invoice_reports as inv
from orderlake.plans import jobs

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_holt(ys, alpha, beta):
    level, trend, sse = ys[0], ys[1] - ys[0], 0.0
    for y in ys[1:]:
        sse += (y - level - trend) * (y - level - trend)
        new_level = alpha * y + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return sse, level, trend


@SLOW
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=2, max_size=40))
def test_holt_grid_matches_python(spark, ys):
    start = dt.date(2026, 1, 1)
    series = spark.createDataFrame([(start + dt.timedelta(days=i), y) for i, y in enumerate(ys)], "ds date, y double")
    got = forecast.holt_grid_forecast(series, "ds", "y", 3).orderBy("ds").collect()
    best = min(
        (python_holt(ys, a, b) + (a, b) for a in forecast.HOLT_GRID for b in forecast.HOLT_GRID),
        key=lambda t: (t[0], t[3], t[4]),
    )
    sse, level, trend, alpha, beta = best
    assert (got[0].alpha, got[0].beta) == (alpha, beta)
    for h, row in enumerate(got, start=1):
        assert row.forecast == pytest.approx(level + h * trend, rel=1e-9, abs=1e-6)
        assert row.ds == start + dt.timedelta(days=len(ys) - 1 + h)


@SLOW
@given(
    st.lists(
        st.tuples(
            st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=1e5)), min_size=1, max_size=6),
            st.floats(min_value=-1e5, max_value=1e5),
        ),
        min_size=1,
        max_size=8,
    )
)
def test_allocations_sum_to_outstanding(spark, invoices):
    rows = []
    for i, (amounts, outstanding) in enumerate(invoices):
        rows += [(f"INV-{i}", "c", f"item-{j}", 1.0, a, outstanding) for j, a in enumerate(amounts)]
    schema = "sales_invoice_id string, customer_name string, item_name string, item_qty double, item_amount double, outstanding_amount double"
    alloc = inv.allocated_lines(spark.createDataFrame(rows, schema)).collect()
    totals = {}
    for r in alloc:
        totals[r.sales_invoice_id] = totals.get(r.sales_invoice_id, 0.0) + r.allocated_outstanding
    for i, (_, outstanding) in enumerate(invoices):
        assert totals[f"INV-{i}"] == pytest.approx(outstanding, rel=1e-9, abs=1e-6)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
MODEL_JOBS = {"item_forecast", "item_forecast_top", "export_forecasts"}
WRITING_JOBS = {
    "daily_ingest_run", "warehouse_nightly_build", "warehouse_batch_load", "fact_change_feed",
    "quality_not_null", "quality_unique", "quality_report",
}


def _report_jobs():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if name in MODEL_JOBS or name in WRITING_JOBS:
            continue
        names.append(name)
    return names


@pytest.mark.parametrize("name", _report_jobs())
def test_report_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_keyed_forecasts_equal_separate_forecasts(spark):
    start = dt.date(2026, 1, 1)
    rows = [("a", start + dt.timedelta(days=i), float(i % 5) + i) for i in range(20)]
    rows += [("b", start + dt.timedelta(days=3 * i), 100.0 - i) for i in range(7)]
    schema = "sales_invoice_id string, customer_name string, sales double, posting_date date"
    rollup = spark.createDataFrame([(f"I{n}", c, y, d) for n, (c, d, y) in enumerate(rows)], schema)
    keyed = {(r.customer_name, r.ds): (r.forecast, r.alpha) for r in forecast.invoice_forecast(rollup, 5, ["customer_name"]).collect()}
    for c in ("a", "b"):
        alone = forecast.invoice_forecast(rollup.filter(rollup.customer_name == c), 5).collect()
        assert len(alone) == 5
        for r in alone:
            assert keyed[(c, r.ds)] == (r.forecast, r.alpha)


def test_forecast_by_customer_covers_every_customer(spark, sf001):
    per_customer = jobs.invoice_forecast_by_customer(spark, sf001, 7)
    customers = jobs.invoice_rollup(spark, sf001).filter("customer_name IS NOT NULL").select("customer_name").distinct()
    assert per_customer.count() == 7 * customers.count()
    assert per_customer.groupBy("customer_name").count().filter("count != 7").count() == 0
