"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from orderlake.oracles import ORACLE_SQL
from orderlake.plans import jobs
from tests.frames import diff_rows, duck, duck_rows, spark_rows

# Reports whose row order is part of the result.
ORDERED = {
    "orders_recent",
    "orders_overview_search",
    "backlog_detail",
    "backlog_search",
    "invoice_status",
    "quotation_expiry",
    "customer_likelihood",
    "customer_item_forecast",
    "daily_item_units",
    "filter_options",
    "invoice_daily_trend",
    "invoice_daily_sales_filled",
    "quotation_daily_trend",
    "backlog_daily_by_status",
    "backlog_by_warehouse",
    "quotation_conversion",
    "invoice_forecast",
    "quotation_forecast",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, base)
    cols, want = duck_rows(duck(base), ORACLE_SQL[name])
    assert list(df.columns) == cols
    got = spark_rows(df)
    # Money is summed exactly and every expression mirrors the SQL, so results agree to the bit.
    assert diff_rows(got, want, rel=0.0, abs_=0.0) is None, diff_rows(got, want, rel=0.0, abs_=0.0)
    if name in ORDERED:
        assert diff_rows(got, want, ordered=True) is None, diff_rows(got, want, ordered=True)
