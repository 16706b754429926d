"""Daily series, demand and revenue forecasts, and customer scoring.

* Holt's additive-trend smoothing (``holt_grid_forecast``) runs inside the
  JVM: the daily series is folded with the ``aggregate`` higher-order function
  once per (alpha, beta) pair of a fixed 9 x 9 grid, and the pair with the
  smallest one-step squared error wins.  The series holds one value per
  calendar day, so its size is bounded by the length of the history, not by
  the number of documents.
* The per-item model (``item_forecast``) fits a piecewise-linear trend plus
  weekly Fourier terms by ridge regression in ``applyInPandas``, one group per
  item name; a group is that item's daily series, again bounded by days.
* Forecast grids over future days are generated with ``sequence`` and
  ``explode`` so customers x days never meet on the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import as_date_literal, money, money_avg, money_sum, money_sum_or_zero
from orderlake.operators.filters import NO_FILTER, FilterSet, apply, forecast_filter
from orderlake.operators.ranking import ranked_top
from orderlake.operators.star import DEFAULT_AS_OF
from orderlake.session import checkpoint_root

# Smoothing parameters tried for alpha and for beta.
HOLT_GRID = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

MIN_MODEL_DATES = 5
DEFAULT_ITEM_HORIZON = 30
DEFAULT_REVENUE_HORIZON = 90


def forecast_lines(fact: DataFrame, f: FilterSet = NO_FILTER) -> DataFrame:
    """Order lines used by forecasts: both dimensions matched, delivered lines included."""
    lines = fact.filter(F.col("customer_key").isNotNull() & F.col("item_key").isNotNull())
    return apply(lines, forecast_filter(f))


def item_daily_series(lines: DataFrame) -> DataFrame:
    """Units ordered per order date and item name (names merge codes), in no order."""
    return (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy("order_date", "item_name")
        .agg(money_sum("qty").alias("units"))
        .select("order_date", "item_name", "units")
    )


def daily_item_units(lines: DataFrame) -> DataFrame:
    """The daily item series as a report, by item name then date."""
    return item_daily_series(lines).orderBy("item_name", "order_date")


def fill_daily_gaps(series: DataFrame, date_col: str, value_col: str, keys: list[str] | None = None) -> DataFrame:
    """Add the missing days between each series' first and last date with value 0."""
    keys = keys or []
    bounds = series.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date_col))
    return (
        days.join(series, keys + [date_col], "left")
        .select(*keys, date_col, F.coalesce(F.col(value_col), F.lit(0.0)).alias(value_col))
    )


def holt_grid_forecast(
    series: DataFrame,
    date_col: str,
    value_col: str,
    horizon: int = DEFAULT_REVENUE_HORIZON,
    alphas: list[float] = HOLT_GRID,
    betas: list[float] = HOLT_GRID,
    keys: list[str] | None = None,
) -> DataFrame:
    """Holt's additive-trend forecast of gap-filled daily series, one per ``keys`` value.

    Start l = y1, b = y2 - y1; for t >= 2, l' = a y + (1-a)(l+b) and
    b' = B (l' - l) + (1-B) b; the error is the sum of (y - l - b)^2 of each
    one-step prediction.  Ties in error go to the smaller alpha, then beta.
    A one-point series forecasts flat with NULL parameters; an empty series
    gives no rows.

    Each series becomes one row holding its values in date order; every
    (alpha, beta) pair is folded over that array with ``aggregate`` and the
    best fit is the smallest (sse, alpha, beta) struct.  Series are grouped by
    key, so many series are fitted in parallel, each in one task.
    """
    keys = list(keys or [])
    grid = F.array(
        *[F.struct(F.lit(float(a)).alias("alpha"), F.lit(float(b)).alias("beta")) for a in alphas for b in betas]
    )
    packed = (
        series.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(date_col).alias("d"), F.col(value_col).cast("double").alias("y")))).alias("s"))
        .filter(F.size("s") > 0)
        .select(*keys, "s", F.expr("transform(s, x -> x.y)").alias("ys"), grid.alias("grid"))
    )
    fitted = F.expr(
        """transform(grid, p -> named_struct('alpha', p.alpha, 'beta', p.beta, 'fit', aggregate(
            slice(ys, 2, greatest(size(ys) - 1, 0)),
            named_struct('l', ys[0], 'b', coalesce(try_element_at(ys, 2) - ys[0], 0D), 'sse', 0D),
            (acc, y) -> named_struct(
                'l', p.alpha * y + (1 - p.alpha) * (acc.l + acc.b),
                'b', p.beta * ((p.alpha * y + (1 - p.alpha) * (acc.l + acc.b)) - acc.l) + (1 - p.beta) * acc.b,
                'sse', acc.sse + (y - acc.l - acc.b) * (y - acc.l - acc.b)))))"""
    )
    fits = F.array_min(
        F.transform(
            fitted,
            lambda q: F.struct(
                q["fit"]["sse"].alias("sse"),
                q["alpha"].alias("alpha"),
                q["beta"].alias("beta"),
                q["fit"]["l"].alias("l"),
                q["fit"]["b"].alias("b"),
            ),
        )
    )
    best = packed.select(
        *keys,
        F.size("ys").alias("n"),
        F.element_at("s", -1)["d"].alias("last_day"),
        fits.alias("m"),
    )
    single = F.col("n") == 1
    return best.select(*keys, "*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("h")).select(
        *keys,
        F.date_add("last_day", F.col("h")).alias("ds"),
        (F.col("m.l") + F.col("h").cast("double") * F.col("m.b")).alias("forecast"),
        F.when(~single, F.col("m.alpha")).alias("alpha"),
        F.when(~single, F.col("m.beta")).alias("beta"),
    )


# ---------------------------------------------------------------- item demand


def _design(t: np.ndarray, dow: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t]
    for c in changepoints:
        cols.append(np.maximum(t - c, 0.0))
    for k in (1, 2, 3):
        cols.append(np.sin(2.0 * np.pi * k * dow / 7.0))
        cols.append(np.cos(2.0 * np.pi * k * dow / 7.0))
    return np.column_stack(cols)


def fit_trend_weekly(days: np.ndarray, y: np.ndarray, future_days: np.ndarray, n_changepoints: int = 10,
                     ridge: float = 1.0) -> np.ndarray:
    """Predict ``future_days`` from a piecewise-linear trend plus weekly seasonality.

    ``days`` are day numbers (days since 1970-01-01).  Changepoints sit at
    quantiles of the first 80% of the history and their slope changes are
    ridge-penalised, after Taylor and Letham, "Forecasting at Scale" (2018).
    """
    t0, span = days.min(), max(float(days.max() - days.min()), 1.0)
    t = (days - t0) / span
    tf = (future_days - t0) / span
    n_cp = int(min(n_changepoints, max(len(days) - 3, 0)))
    cps = np.quantile(t[: max(int(len(t) * 0.8), 1)], np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp else np.array([])
    dow = np.mod(days + 3, 7).astype(float)
    dowf = np.mod(future_days + 3, 7).astype(float)
    x = _design(t, dow, cps)
    xf = _design(tf, dowf, cps)
    penalty = np.zeros(x.shape[1])
    penalty[2 : 2 + len(cps)] = ridge
    penalty[2 + len(cps):] = ridge * 0.01
    lhs = x.T @ x + np.diag(penalty)
    coef = np.linalg.lstsq(lhs, x.T @ y, rcond=None)[0]
    return xf @ coef


ITEM_FORECAST_SCHEMA = "item_name string, ds date, units double, kind string"


def _item_model(horizon: int):
    def per_item(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < MIN_MODEL_DATES:
            return pd.DataFrame(
                {
                    "item_name": pd.Series([], dtype=object),
                    "ds": pd.Series([], dtype=object),
                    "units": pd.Series([], dtype=float),
                    "kind": pd.Series([], dtype=object),
                }
            )
        pdf = pdf.sort_values("order_date")
        dates = pd.to_datetime(pdf["order_date"])
        days = (dates - pd.Timestamp("1970-01-01")).dt.days.to_numpy()
        y = pdf["units"].to_numpy(dtype=float)
        future = days.max() + np.arange(1, horizon + 1)
        pred = fit_trend_weekly(days, y, future)
        name = pdf["item_name"].iloc[0]
        hist = pd.DataFrame({"item_name": name, "ds": pdf["order_date"].to_numpy(), "units": y, "kind": "actual"})
        fut = pd.DataFrame(
            {
                "item_name": name,
                "ds": (pd.Timestamp("1970-01-01") + pd.to_timedelta(future, unit="D")).date,
                "units": pred,
                "kind": "forecast",
            }
        )
        return pd.concat([hist, fut], ignore_index=True)

    return per_item


def item_forecast(daily: DataFrame, horizon: int = DEFAULT_ITEM_HORIZON) -> DataFrame:
    """History and trend-plus-weekly forecast for item names with at least five sale dates.

    ``daily`` holds one row per (order_date, item_name), so a group is one
    item's daily series; items below the threshold return no rows from their
    group, which keeps the job to a single shuffle.  Forecast values are rounded to one decimal (half to even) and clipped at 0
    on the JVM side after the per-item fit.
    """
    if not 7 <= horizon <= 90:
        raise ValueError("horizon must be between 7 and 90 days")
    raw = daily.groupBy("item_name").applyInPandas(_item_model(horizon), ITEM_FORECAST_SCHEMA)
    return raw.select(
        "item_name",
        "ds",
        F.when(F.col("kind") == "forecast", F.greatest(F.bround("units", 1), F.lit(0.0)))
        .otherwise(F.col("units"))
        .alias("units"),
        "kind",
    )


def item_forecast_fallback(
    daily: DataFrame, horizon: int = DEFAULT_ITEM_HORIZON, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Flat forecast for item names with 1 to 4 sale dates: mean units per sale date from as_of + 1."""
    stats = daily.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bround(F.sum(money("units")) / F.count("units"), 1).cast("double").alias("avg_units"),
    )
    start = as_date_literal(as_of)
    few = stats.filter(F.col("_n").between(1, MIN_MODEL_DATES - 1))
    return few.select(
        "item_name",
        F.explode(F.sequence(F.date_add(start, 1), F.date_add(start, int(horizon)))).alias("ds"),
        F.col("avg_units").alias("units"),
    )


def item_forecast_after_last_order(model_rows: DataFrame, fallback_rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecast units per item name and day after the last order date, whichever model made them."""
    last = daily.agg(F.max("order_date")).scalar()
    rows = model_rows.filter(F.col("kind") == "forecast").select("item_name", "ds", "units").unionByName(
        fallback_rows.select("item_name", "ds", "units")
    )
    return rows.filter(F.col("ds") > last)


def item_forecast_top(
    model_rows: DataFrame, fallback_rows: DataFrame, daily: DataFrame, k: int = 15
) -> DataFrame:
    """Item names ranked by forecast units after the last order date."""
    after = item_forecast_after_last_order(model_rows, fallback_rows, daily)
    g = after.groupBy("item_name").agg(money_sum("units").alias("predicted_units"))
    return ranked_top(g, "predicted_units", "item_name", k).select(
        F.col("rank").cast("int"), "item_name", "predicted_units"
    )


# ---------------------------------------------------------------- customers


def customer_likelihood(lines: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency and frequency per customer; score = orders / (1 + days since last order)."""
    today = as_date_literal(as_of)
    g = lines.groupBy("customer_name").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("sales_order_id").alias("order_count"),
        money_sum("qty").alias("total_qty"),
    )
    days = F.datediff(today, "last_order_date")
    return g.select(
        "customer_name",
        "last_order_date",
        days.alias("days_since_last_order"),
        "order_count",
        "total_qty",
        F.try_divide(F.col("order_count").cast("double"), (days + 1).cast("double")).alias("score"),
    ).orderBy(F.col("score").desc_nulls_last(), F.col("customer_name").asc())


def customer_item_forecast(
    lines: DataFrame, horizon: int = DEFAULT_ITEM_HORIZON, customer: str | None = None, top_n: int = 5
) -> DataFrame:
    """Each customer's top items by quantity, spread evenly over the days after the last order date."""
    last = lines.agg(F.max("order_date")).scalar()
    rows = lines if customer is None else lines.filter(F.col("customer_name") == F.lit(customer))
    totals = rows.groupBy("customer_name", "item_name").agg(F.sum(money("qty")).alias("_total"))
    w = Window.partitionBy("customer_name").orderBy(F.col("_total").desc(), F.col("item_name").asc())
    top = totals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_n)
    days = F.sequence(F.date_add(last, 1), F.date_add(last, int(horizon)))
    out = top.select(
        F.explode(days).alias("ds"),
        "customer_name",
        "item_name",
        F.bround(F.col("_total") / F.lit(int(horizon)), 1).cast("double").alias("predicted_units"),
    )
    return out.orderBy("ds", "customer_name", F.col("predicted_units").desc(), "item_name")


# ---------------------------------------------------------------- revenue


def invoice_daily_sales(rollup: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily invoiced sales per key with missing days between first and last posting date as 0."""
    keys = list(keys or [])
    daily = (
        rollup.filter(F.col("posting_date").isNotNull())
        .groupBy(*keys, F.col("posting_date").alias("ds"))
        .agg(money_sum_or_zero("sales").alias("sales"))
    )
    return fill_daily_gaps(daily, "ds", "sales", keys)


def invoice_daily_sales_filled(rollup: DataFrame) -> DataFrame:
    """The gap-filled daily sales series as a report, by day."""
    return invoice_daily_sales(rollup).orderBy("ds")


def invoice_forecast(
    rollup: DataFrame, horizon: int = DEFAULT_REVENUE_HORIZON, keys: list[str] | None = None
) -> DataFrame:
    """Holt forecast of daily invoiced sales: one series in total, or one per ``keys`` value."""
    return holt_grid_forecast(invoice_daily_sales(rollup, keys), "ds", "sales", horizon, keys=keys)


def invoice_forecast_backtest(rollup: DataFrame, horizon: int = DEFAULT_REVENUE_HORIZON) -> DataFrame:
    """Accuracy of the sales forecast from every past month end, beside a flat forecast.

    A month end counts once two days of sales lie behind it and ``horizon`` days
    after it.  Each one is a series of its own, so all are fitted in parallel;
    there are as many rows as days times months, whatever the number of invoices.
    """
    checkpoint_root(rollup.sparkSession)
    # one row per day, read five times below
    daily = invoice_daily_sales(rollup).checkpoint(eager=True)
    first, last = daily.agg(F.min("ds")).scalar(), daily.agg(F.max("ds")).scalar()
    months = F.sequence(F.trunc("ds", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    known = daily.select(F.explode(months).alias("month"), "ds", "sales").select(F.last_day("month").alias("origin"), "ds", "sales")
    known = known.filter(
        (F.col("origin") > first) & (F.date_add("origin", horizon) <= last)
    )
    predicted = holt_grid_forecast(known, "ds", "sales", horizon, keys=["origin"])
    flat = known.groupBy("origin").agg(money_avg("sales").alias("flat"))
    error, missed = F.col("forecast") - F.col("sales"), F.abs(F.col("flat") - F.col("sales"))
    return (
        predicted.join(daily, "ds")
        .join(flat, "origin")
        .groupBy("origin", "alpha", "beta")
        .agg(
            money_avg(F.abs(error)).alias("mae"),
            money_avg(error).alias("bias"),
            F.try_divide(money_sum(F.abs(error)), money_sum(F.abs("sales"))).alias("wape"),
            money_avg(missed).alias("flat_mae"),
        )
    )


def invoice_customer_forecast(forecast: DataFrame, by_customer: DataFrame) -> DataFrame:
    """Split the sales forecast among customers by their share of all invoiced value.

    The total and the forecast (one value per horizon day, so its size is fixed
    by the horizon) are scalar subqueries; each customer row unnests the
    forecast days, so the customer x day rows are produced in parallel.
    """
    total = by_customer.agg(F.sum(money("sales")).cast("double")).scalar()
    days = forecast.agg(F.sort_array(F.collect_list(F.struct("ds", "forecast")))).scalar()
    shares = by_customer.filter(total != 0).select("customer_name", (F.col("sales") / total).alias("share"))
    return shares.select("customer_name", "share", F.explode(days).alias("_d")).select(
        "customer_name", F.col("_d.ds").alias("ds"), "share", (F.col("_d.forecast") * F.col("share")).alias("forecast")
    )


def quotation_forecast(daily_trend: DataFrame, horizon: int = DEFAULT_REVENUE_HORIZON) -> DataFrame:
    """Holt forecast of daily quoted value, only when total quoted value is positive."""
    daily = daily_trend.filter(F.col("transaction_date").isNotNull()).select(
        F.col("transaction_date").alias("ds"), F.col("net_total").alias("y")
    )
    total = daily.agg(F.sum(money("y"))).scalar()
    guarded = daily.filter(total > 0)
    return holt_grid_forecast(fill_daily_gaps(guarded, "ds", "y"), "ds", "y", horizon)


__all__ = [
    "HOLT_GRID",
    "customer_item_forecast",
    "customer_likelihood",
    "daily_item_units",
    "fill_daily_gaps",
    "fit_trend_weekly",
    "forecast_lines",
    "holt_grid_forecast",
    "invoice_customer_forecast",
    "invoice_daily_sales",
    "invoice_daily_sales_filled",
    "invoice_forecast",
    "invoice_forecast_backtest",
    "item_forecast",
    "item_forecast_after_last_order",
    "item_forecast_fallback",
    "item_daily_series",
    "item_forecast_top",
    "quotation_forecast",
]
