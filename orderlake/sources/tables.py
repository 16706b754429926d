"""Table scans.

Every table lives under a base directory as ``<base>/<name>.parquet`` (a file
or a directory of part files).  Readers take the base directory as an
argument; nothing here names a location of its own.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.schemas import EXTRACT_TABLE_SCHEMAS, parse_schema

# The extract tables this engine reads.
EXTRACT_TABLES = (
    "customer_docs",
    "item_docs",
    "order_docs",
    "invoice_docs",
    "quotation_docs",
    "erp_payloads",
    "order_promises",
    "erp_reexports",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Read a stored table by path.  Parquet by default; any installed format by name.

    A known ``schema`` skips inferring it from file footers; columns are
    matched by name and a column missing from the files reads as NULL.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(parse_schema(schema))
    return reader.load(path)


@dataclass(frozen=True)
class ExtractTables:
    """Lazy handles on the extract tables under one base directory."""

    spark: SparkSession
    base_dir: str
    fmt: str = "parquet"

    def read(self, name: str) -> DataFrame:
        return table_scan(self.spark, table_path(self.base_dir, name), self.fmt, EXTRACT_TABLE_SCHEMAS.get(name))

    @property
    def customers(self) -> DataFrame:
        return self.read("customer_docs")

    @property
    def items(self) -> DataFrame:
        return self.read("item_docs")

    @property
    def orders(self) -> DataFrame:
        return self.read("order_docs")

    @property
    def invoices(self) -> DataFrame:
        return self.read("invoice_docs")

    @property
    def quotations(self) -> DataFrame:
        return self.read("quotation_docs")

    @property
    def payloads(self) -> DataFrame:
        return self.read("erp_payloads")

    @property
    def promises(self) -> DataFrame:
        return self.read("order_promises")

    @property
    def reexports(self) -> DataFrame:
        return self.read("erp_reexports")
