"""Choosing the extract batch a Silver load reads.

Two rules exist.  ``by_time`` takes the newest batch time among batches
flagged ``islatest`` (ties to the greater batch id).  ``by_id`` takes the
greatest batch id compared as text, under which a ``manual__`` run loses to
any ``scheduled__`` run whatever its time.  Both reduce the table to a
one-row choice first (a partial aggregate, then a one-row broadcast), so the
table itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_batch_by_time(docs: DataFrame) -> DataFrame:
    """Flagged rows of the newest flagged batch by batch time (batch id breaks a tie).

    The batch is a scalar subquery, so its filter reaches the scan.
    """
    flagged = docs.filter(F.col("islatest"))
    newest = flagged.agg(F.max(F.struct("creationdate", "batchid")).alias("b"))
    return flagged.filter(
        (F.col("creationdate") == newest.select("b.creationdate").scalar())
        & (F.col("batchid") == newest.select("b.batchid").scalar())
    )


def latest_batch_by_id(docs: DataFrame) -> DataFrame:
    """Flagged rows of the flagged batch with the greatest batch id text."""
    flagged = docs.filter(F.col("islatest"))
    return flagged.filter(F.col("batchid") == flagged.agg(F.max("batchid")).scalar())


def latest_batch_pick(tables: dict[str, DataFrame]) -> DataFrame:
    """For each named extract table, the batch each rule picks and its row count.

    Counting is a grouped aggregate per (batchid, creationdate), which is as
    small as the number of batches; the rules then run over that summary.
    """
    parts = []
    for source_table, docs in tables.items():
        batches = docs.groupBy("batchid", "creationdate").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max(F.col("islatest").cast("int")).alias("flagged"),
        )
        flagged = batches.filter(F.col("flagged") == 1)
        by_time = (
            flagged.agg(F.max(F.struct("creationdate", "batchid")).alias("b"))
            .select(F.col("b.batchid").alias("batchid"), F.col("b.creationdate").alias("creationdate"))
            .withColumn("rule", F.lit("time"))
        )
        by_id = (
            flagged.agg(F.max("batchid").alias("batchid"))
            .withColumn("rule", F.lit("id"))
        )
        by_id = by_id.join(flagged.select("batchid", "creationdate"), "batchid")
        picked = by_time.unionByName(by_id).filter(F.col("batchid").isNotNull())
        parts.append(
            picked.join(batches.select("batchid", "creationdate", "row_count"), ["batchid", "creationdate"])
            .select(
                F.lit(source_table).alias("source_table"),
                "rule",
                "batchid",
                "creationdate",
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
