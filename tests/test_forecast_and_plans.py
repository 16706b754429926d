"""Forecast behaviour on planted signals, plan shape checks, and the stored warehouse build."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from orderlake.operators import forecast
from orderlake.plans import jobs
from orderlake.operators import order_reports
from orderlake.plans.warehouse import PUBLISHED_TABLES, Warehouse, build_warehouse, published_warehouse
from orderlake.sinks.versions import VersionedTable
from tests.frames import diff_rows, spark_rows


def test_item_model_recovers_trend_and_weekly_pattern(spark):
    start = dt.date(2026, 1, 5)
    weekly = [5.0, 1.0, 1.0, 1.0, 1.0, 1.0, 8.0]
    rows = [(start + dt.timedelta(days=i), "planted", 10.0 + 0.1 * i + weekly[i % 7]) for i in range(140)]
    daily = spark.createDataFrame(rows, "order_date date, item_name string, units double")
    out = forecast.item_forecast(daily, 14).toPandas()
    fc = out[out.kind == "forecast"].sort_values("ds")
    hist = out[out.kind == "actual"].sort_values("ds")
    assert len(fc) == 14 and len(hist) == 140
    assert np.allclose(hist.units.to_numpy(), [r[2] for r in rows])
    expected = [10.0 + 0.1 * i + weekly[i % 7] for i in range(140, 154)]
    assert np.max(np.abs(fc.units.to_numpy() - expected)) < 1.0
    assert (fc.units >= 0).all() and np.allclose(fc.units * 10, np.round(fc.units * 10))


def test_forecast_is_clipped_at_zero(spark):
    start = dt.date(2026, 1, 1)
    rows = [(start + dt.timedelta(days=i), "falling", max(30.0 - 2.0 * i, 0.5)) for i in range(14)]
    out = forecast.item_forecast(spark.createDataFrame(rows, "order_date date, item_name string, units double"), 30)
    assert out.filter((F.col("kind") == "forecast") & (F.col("units") < 0)).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    df = jobs.backlog_by_customer(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "grand_total" not in plan and "per_billed" not in plan


def test_latest_batch_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.silver_customer(spark, sf001))
    assert "PushedFilters: [IsNotNull(islatest), EqualTo(islatest,true)]" in plan


def test_warehouse_build_is_resumable(spark, sf001, scratch):
    out = os.path.join(scratch, "wh")
    first = {r.table_name: (r.row_count, r.failed_checks) for r in build_warehouse(spark, sf001, out).collect()}
    assert set(first) == set(PUBLISHED_TABLES)
    again = {r.table_name: (r.row_count, r.failed_checks) for r in build_warehouse(spark, sf001, out).collect()}
    assert again == first
    assert os.path.exists(os.path.join(out, "export", "fact_sales_order", "_SUCCESS"))

    stored = published_warehouse(spark, out)
    lazy = Warehouse(spark, sf001)
    assert diff_rows(
        spark_rows(order_reports.backlog_by_customer(stored.open_order_lines)),
        spark_rows(order_reports.backlog_by_customer(lazy.open_order_lines)),
    ) is None


def test_quality_report_is_the_same_published_or_checkpointed(spark, sf001, scratch):
    from orderlake.plans import jobs

    out = os.path.join(scratch, "q")
    published = jobs.quality_report(spark, sf001, out_dir=out)
    assert diff_rows(spark_rows(published), spark_rows(jobs.quality_report(spark, sf001))) is None
    assert VersionedTable(spark, os.path.join(out, "stg_sales_order")).read().count() == jobs.stg_sales_order(spark, sf001).count()
