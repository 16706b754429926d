"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked node's component: (node, component).

    ``links`` holds longs (a, b); direction, repeats and self-links do not
    matter.  Each step hooks every node's larger neighbours, then its smaller
    ones, to the smallest node it sees, until only stars are left; a node with
    very many links is reduced before its rows are shuffled.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            low.select("a", F.col("low").alias("b"))
        )
        links = stored(small.where("a <> b").distinct())
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
