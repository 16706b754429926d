"""Data-quality rules over the built warehouse tables.

Each table is scanned once for all its not-null rules (one aggregate of
``count_if(col IS NULL)`` per column, turned into rows with ``stack``).  A
uniqueness rule is a grouped count of the key tuple followed by a count of the
tuples seen more than once; tuples with a NULL part are ignored.  A failing
rule is reported, never raised, so the report is always complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared not-null rules: table -> columns that must never be NULL.
NOT_NULL_RULES = {
    "stg_sales_order": ["sales_order_id"],
    "stg_customer": ["customer_id"],
    "stg_sales_invoice": ["sales_invoice_id", "customer_name", "company", "creationdate"],
    "stg_quotation": ["quotation_id", "customer_name", "company", "creation"],
    "fact_sales_order": ["sales_order_id", "customer_name", "item_code", "order_date", "qty", "amount"],
    "dim_customer": ["customer_key", "customer_id", "customer_name", "territory", "customer_type", "customer_group"],
    "dim_item": ["item_key", "item_code", "item_name"],
    "dim_company": ["company_key", "company"],
    "dim_date": ["date_key", "date_value", "year", "month", "day"],
    "fact_sales_invoice": ["sales_invoice_id"],
    "fact_quotation": ["fact_quotation_item_key", "quotation_id"],
}

# The declared uniqueness rules, at line grain: table -> key columns.
UNIQUE_RULES = {
    "stg_sales_invoice": ["sales_invoice_id", "line_no"],
    "stg_quotation": ["quotation_id", "line_no"],
    "dim_company": ["company_key"],
    "fact_quotation": ["quotation_id", "line_no"],
}


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: (table_name, column_name, 'not_null', failures)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit("not_null").alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def check_unique(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row: the number of distinct non-NULL key tuples that occur more than once."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    repeated = df.filter(complete).groupBy(*columns).count().filter(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit(", ".join(columns)).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_not_null(tables: dict[str, DataFrame], rules: dict[str, list[str]] = NOT_NULL_RULES) -> DataFrame:
    return reduce(DataFrame.unionByName, [check_not_null(tables[t], t, cols) for t, cols in rules.items()])


def quality_unique(tables: dict[str, DataFrame], rules: dict[str, list[str]] = UNIQUE_RULES) -> DataFrame:
    return reduce(DataFrame.unionByName, [check_unique(tables[t], t, cols) for t, cols in rules.items()])


def quality_report(tables: dict[str, DataFrame], counted: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """All rules with pass flags, one row per (table, column, check).

    ``counted`` gives the NULLs of each rule's column, (table, column, count),
    where they were counted before; the tables are then not scanned for them.
    """
    if counted is None:
        not_null = quality_not_null(tables)
    else:
        spark = next(iter(tables.values())).sparkSession
        not_null = spark.createDataFrame(
            [(t, c, "not_null", n) for t, c, n in counted], "table_name string, column_name string, check_name string, failures bigint"
        )
    rows = not_null.unionByName(quality_unique(tables))
    return rows.withColumn("passed", F.col("failures") == 0)
