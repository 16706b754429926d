"""Rankings: top-k and full global ranks without gathering all rows in one task.

``ranked_top`` keeps ranks 1..k: Spark plans ``orderBy().limit(k)`` as a
per-partition top-k and a merge of at most k rows per partition, and the rank
is numbered on those k rows only.

``global_rank`` numbers every row.  An unpartitioned window would move all
rows into one task, so instead the rows are range-partitioned and sorted,
checkpointed so that the partition boundaries stay fixed, and each row's rank
is its position inside its partition plus the number of rows in earlier
partitions.  Only the per-partition counts (one row per partition) are
brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root


def rank_order(value: str, name: str) -> list[Column]:
    """Descending value, ties by name ascending, NULLs last."""
    return [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()]


def ranked_top(grouped: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """Rows ranked by ``value`` descending, ties by ``name``; ranks 1..k."""
    order = rank_order(value, name)
    return grouped.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Add the 1-based position of every row under ``order`` (a total order)."""
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy(*order)
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast(rank_type))
        .drop("_pid", "_offset")
        .orderBy(rank_col)
    )
