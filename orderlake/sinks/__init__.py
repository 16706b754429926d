"""Sinks: publishing tables, guarded overwrites, exports and quarantine.

Writes go through Spark's data source API, so they scale with the cluster and
are atomic per job commit.  Delta Lake can be named with ``fmt`` where it is
installed; Parquet is the default and what the tests exercise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import money_sum_or_zero


class EmptyOutputError(RuntimeError):
    """Raised instead of publishing an empty table over a good one."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write: its ``_SUCCESS`` marker, or partition folders.

    Overwriting single partitions moves them into place whole and leaves no marker.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return False
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return "_SUCCESS" in names or any("=" in name for name in names)


def create_empty_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create a table with ``df``'s schema and no rows."""
    df.limit(0).write.format(fmt).mode("overwrite").save(path)


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", refuse_empty: bool = True) -> None:
    """Replace all rows and the schema of a table; refuse to publish an empty result."""
    if refuse_empty and df.isEmpty():
        raise EmptyOutputError(f"refusing to overwrite {path} with an empty result")
    df.write.format(fmt).mode("overwrite").save(path)


def table_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows; readers merge differing file schemas with ``read_evolving``."""
    df.write.format(fmt).mode("append").save(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files carry different column sets."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def partition_overwrite(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; a rerun of the same batch rewrites the same files."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def export_parquet(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Copy each named table to ``<out_dir>/<name>`` as Parquet."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))


def export_csv(df: DataFrame, path: str) -> None:
    """Export as UTF-8 CSV with a header, written in parallel as part files."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def export_csv_file(df: DataFrame, folder: str, name: str) -> tuple[int, float]:
    """Write ``df`` as the one CSV file ``<folder>/<name>``; return its records and the sum of its last column.

    One task writes the file row by row, so it never holds the file in memory.
    NULL is an empty field and a quote inside a field is doubled.  An earlier
    file of that name is replaced.
    """
    spark = df.sparkSession
    totals = Observation()
    written = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    (
        df.repartition(1)
        .observe(totals, F.count(F.lit(1)).alias("rows"), money_sum_or_zero(df.columns[-1]).alias("total"))
        .write.options(header=True, encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(written)
    )
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    (part,) = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, target, False, True, spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(source, True)
    return totals.get["rows"], totals.get["total"]


__all__ = [
    "EmptyOutputError",
    "create_empty_table",
    "export_csv",
    "export_csv_file",
    "export_parquet",
    "partition_overwrite",
    "read_evolving",
    "table_append",
    "table_exists",
    "table_overwrite",
]
