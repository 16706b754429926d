"""How many customers and items were active in the days before each date, from stored daily summaries.

A summary holds two HyperLogLog sketches per order date.  Sketches of any days
merge, so a date range is answered from a few kilobytes per day instead of the
order lines.  New lines, late ones included, only add summaries of their own;
counting a line twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches of 2^12 registers have a standard error of 1.6 percent.
REGISTERS_LOG2 = 12
WINDOWS = (7, 30, 90, 365)


def daily_summaries(lines: DataFrame) -> DataFrame:
    """One summary per order date: (order_date, customers, items), both sketches."""
    known = lines.where("customer_key IS NOT NULL AND item_key IS NOT NULL AND order_date IS NOT NULL")
    return known.groupBy("order_date").agg(
        F.hll_sketch_agg("customer_key", REGISTERS_LOG2).alias("customers"), F.hll_sketch_agg("item_name", REGISTERS_LOG2).alias("items")
    )


def active_by_window(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Estimated active customers and items per (end_date, days); a window's days end with ``end_date``.

    ``summaries`` may hold several rows for a date.  Every date that has one
    ends a window of each length.
    """
    dates = summaries.select(F.col("order_date").alias("end_date")).distinct()
    reached = summaries.withColumn("days", F.explode(F.array(*map(F.lit, windows)))).withColumn(
        "end_date", F.explode(F.sequence("order_date", F.date_add("order_date", F.col("days") - 1)))
    )
    merged = reached.join(dates, "end_date", "left_semi").groupBy("end_date", "days")
    return merged.agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("customers", "items")]
    )
