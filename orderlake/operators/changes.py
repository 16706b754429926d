"""What changed between two states of a table: documents, lookup keys and fact rows.

Rows are compared by a hash over all values that matter, so each comparison is
one grouped aggregate of small rows.  Columns that only carry the extract batch
are left out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import norm_text
from orderlake.operators import star

# Columns that name the batch a row was read from, not the document's content.
BATCH_COLUMNS = {
    "stg_item": {"batchid", "creationdate", "creation"},
    "stg_sales_invoice": {"batchid", "creationdate", "creation_ts"},
    "fact_sales_invoice": {"batchid", "creationdate", "creation_ts", "sales_invoice_key"},
}
DEFAULT_BATCH_COLUMNS = {"batchid", "creationdate"}

# The document id of each staging table.
DOCUMENT_ID = {
    "stg_customer": "customer_id",
    "stg_item": "item_code",
    "stg_sales_order": "sales_order_id",
    "stg_sales_invoice": "sales_invoice_id",
    "stg_quotation": "quotation_id",
}


def content(df: DataFrame, table: str) -> list[str]:
    """Columns of ``table`` that hold content."""
    return [c for c in df.columns if c not in BATCH_COLUMNS.get(table, DEFAULT_BATCH_COLUMNS)]


def row_hash(columns: list[str]) -> Column:
    """Hash of named values; a NULL differs from a missing neighbour."""
    return F.xxhash64(F.to_json(F.struct(*columns)))


def _both(before: DataFrame, after: DataFrame, *columns: Column) -> DataFrame:
    return before.select(F.lit(False).alias("_new"), *columns).unionAll(after.select(F.lit(True), *columns))


def document_changes(before: DataFrame, after: DataFrame, table: str, ignored: frozenset[str] = frozenset()) -> DataFrame:
    """Documents of a staging table in two states: (document_id, known, kept, same, batchid).

    ``known`` and ``kept`` say whether the document exists before and after,
    ``same`` whether all of its lines are equal but for ``ignored`` columns, and ``batchid`` is the batch
    that its later state was read from.
    """
    value = row_hash([c for c in content(after, table) if c not in ignored]).cast("decimal(20,0)").alias("_hash")
    rows = _both(before, after, F.col(DOCUMENT_ID[table]).alias("document_id"), value, F.col("batchid"))
    old, new = ~F.col("_new"), F.col("_new")
    return rows.groupBy("document_id").agg(
        F.bool_or(old).alias("known"),
        F.bool_or(new).alias("kept"),
        (
            F.sum(F.when(old, F.col("_hash"))).eqNullSafe(F.sum(F.when(new, F.col("_hash")))) & (F.count_if(old) == F.count_if(new))
        ).alias("same"),
        F.max(F.when(new, F.col("batchid"))).alias("batchid"),
    )


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Values of the first column whose rows differ between two states of a lookup."""
    key = after.columns[0]
    rows = _both(before, after, F.col(key).alias("_key"), row_hash(after.columns).alias("_hash"))
    sides = rows.groupBy("_key").agg(
        F.max(F.when(F.col("_new"), F.col("_hash"))).alias("after"), F.max(F.when(~F.col("_new"), F.col("_hash"))).alias("before")
    )
    return sides.where(~F.col("after").eqNullSafe(F.col("before"))).select("_key")


@dataclass(frozen=True)
class FactSource:
    """How a fact follows from staging: its document id and date, and the lookups that its rows take values from.

    ``lookups`` gives, for a warehouse, pairs of a staging expression and the
    lookup table whose first column it is matched with.  ``unused`` staging
    columns have no part in the fact.
    """

    staging: str
    document: str
    date: str
    build: Callable
    lookups: Callable
    unused: frozenset[str] = frozenset()


def _customers(wh, *columns: str) -> tuple[Column, DataFrame]:
    return norm_text("customer_name"), star.customer_lookup(wh.dim_customer).select("_cust_norm", "customer_key", *columns)


def _order_dates(wh) -> DataFrame:
    return star.dim_date(wh.stg_sales_order, wh.as_of)


def _quotation_lookups(wh) -> list[tuple[Column, DataFrame]]:
    dates = _order_dates(wh).select("date_value", "date_key")
    return [
        _customers(wh),
        (norm_text("company"), star.company_lookup(wh.dim_company)),
        (F.col("item_code"), wh.dim_item.select("item_code", *[c for c in wh.dim_item.columns if c != "item_code"])),
        (F.to_date("creation_ts"), dates),
        (F.col("transaction_date"), dates),
        (F.col("valid_till"), dates),
    ]


FACTS = {
    "fact_sales_order": FactSource(
        "stg_sales_order",
        "sales_order_id",
        "order_date",
        lambda wh, stg: star.fact_sales_order(stg, wh.dim_customer, wh.dim_item, wh.dim_company, wh.default_company),
        lambda wh: [
            _customers(wh, "customer_name", "territory", "customer_type", "customer_group"),
            (F.col("item_code"), wh.dim_item.select("item_code", "item_key", "item_name")),
            (F.col("company"), wh.dim_company.select("company", "company_key")),
        ],
        frozenset({"item_name", "currency", "per_delivered", "per_billed", "modified"}),
    ),
    "fact_sales_invoice": FactSource(
        "stg_sales_invoice",
        "sales_invoice_id",
        "posting_date",
        lambda wh, stg: star.fact_sales_invoice(stg, wh.dim_customer, wh.dim_company, wh.dim_item),
        lambda wh: [
            _customers(wh),
            (norm_text("company"), star.company_lookup(wh.dim_company)),
            (F.col("item_code"), wh.dim_item.select("item_code", "item_key")),
        ],
    ),
    "fact_quotation": FactSource(
        "stg_quotation",
        "quotation_id",
        "transaction_date",
        lambda wh, stg: star.fact_quotation(stg, wh.dim_item, wh.dim_customer, wh.dim_company, _order_dates(wh)),
        _quotation_lookups,
    ),
}


def affected_documents(name: str, before, after) -> DataFrame:
    """Ids of documents whose fact rows can differ between two states of the warehouse.

    These are the documents that changed themselves, and those that refer to a
    customer, item, company or date that did.
    """
    source = FACTS[name]
    staged = getattr(after, source.staging)
    changed = document_changes(getattr(before, source.staging), staged, source.staging, source.unused).where("NOT same").select("document_id")
    for (expression, new), (_, old) in zip(source.lookups(after), source.lookups(before), strict=True):
        referring = staged.select(F.col(source.document).alias("document_id"), expression.alias("_key"))
        changed = changed.unionAll(referring.join(changed_keys(old, new), "_key", "left_semi").select("document_id"))
    return changed.distinct()


def fact_changes(name: str, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows that differ between two states of a fact: (document_id, line_no, change, old, new).

    ``old`` and ``new`` hold the whole rows, NULL where the row does not exist.
    """
    source = FACTS[name]
    row, compared = F.struct(*new_rows.columns), row_hash(content(new_rows, name))
    rows = _both(old_rows, new_rows, F.col(source.document).alias("document_id"), F.col("line_no"), row.alias("_row"), compared.alias("_hash"))
    both = rows.groupBy("document_id", "line_no").agg(
        *[F.first(F.when(side, F.col(c)), ignorenulls=True).alias(alias)
          for side, c, alias in [(~F.col("_new"), "_row", "old"), (F.col("_new"), "_row", "new"), (~F.col("_new"), "_hash", "_was"), (F.col("_new"), "_hash", "_is")]]
    )
    change = F.when(F.col("_was").isNull(), "insert").when(F.col("_is").isNull(), "delete").otherwise("update")
    return both.where(~F.col("_was").eqNullSafe(F.col("_is"))).select("document_id", "line_no", change.alias("change"), "old", "new")
