"""The warehouse as a graph of lazily built DataFrames.

``Warehouse`` wires the layers together: extract tables -> staging -> history
-> dimensions -> facts -> report inputs.  Every property is a lazy DataFrame
built once per ``Warehouse`` object, so a report that needs the order fact
plans staging, dimensions and fact once and Catalyst optimises the whole
chain: column pruning reaches the Parquet scans of the extract tables.

``build_warehouse`` materialises the layers in dependency order into an
output directory, each table written once and read back by the next layer,
which also cuts the lineage.  A table already published is read back instead
of recomputed, so a run resumed after a stop does not duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators import changes, history, quality, staging, star
from orderlake.operators.incremental import flag_possible_matches, possible_matches, replace_keys
from orderlake.operators.order_reports import open_fact_lines, open_order_lines
from orderlake.session import checkpoint_root
from orderlake.sinks import export_parquet
from orderlake.sinks.versions import Version, VersionedTable
from orderlake.sources.tables import ExtractTables


class Warehouse:
    """Lazy star schema over the extract tables under one base directory."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: str | dt.date = star.DEFAULT_AS_OF,
        default_company: str = star.DEFAULT_COMPANY,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.extract = ExtractTables(spark, base_dir, fmt)
        self.as_of = as_of
        self.default_company = default_company

    # staging
    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.extract.customers)

    @cached_property
    def stg_item(self) -> DataFrame:
        return staging.stg_item(self.extract.items)

    @cached_property
    def stg_sales_order(self) -> DataFrame:
        return staging.stg_sales_order(self.extract.orders)

    @cached_property
    def stg_sales_invoice(self) -> DataFrame:
        return staging.stg_sales_invoice(self.extract.invoices)

    @cached_property
    def stg_quotation(self) -> DataFrame:
        return staging.stg_quotation(self.extract.quotations)

    # history
    @cached_property
    def snapshot_item_history(self) -> DataFrame:
        return history.snapshot_item_history(self.extract.items)

    @cached_property
    def snapshot_customer_history(self) -> DataFrame:
        return history.snapshot_customer_history(self.extract.customers)

    @cached_property
    def snapshot_company_history(self) -> DataFrame:
        return history.snapshot_company_history(self.extract.orders)

    # dimensions
    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.stg_customer)

    @cached_property
    def dim_item(self) -> DataFrame:
        return star.dim_item(self.stg_item)

    @cached_property
    def dim_company(self) -> DataFrame:
        return star.dim_company(self.stg_sales_order)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.stg_sales_order, self.as_of)

    # facts
    @cached_property
    def fact_sales_order(self) -> DataFrame:
        return star.fact_sales_order(
            self.stg_sales_order, self.dim_customer, self.dim_item, self.dim_company, self.default_company
        )

    @cached_property
    def fact_sales_invoice(self) -> DataFrame:
        return star.fact_sales_invoice(self.stg_sales_invoice, self.dim_customer, self.dim_company, self.dim_item)

    @cached_property
    def fact_quotation(self) -> DataFrame:
        return star.fact_quotation(
            self.stg_quotation, self.dim_item, self.dim_customer, self.dim_company, self.dim_date
        )

    # report inputs
    @cached_property
    def open_order_lines(self) -> DataFrame:
        return open_order_lines(self.fact_sales_order)

    @cached_property
    def open_fact_lines(self) -> DataFrame:
        return open_fact_lines(self.fact_sales_order)

    def table(self, name: str) -> DataFrame:
        if name not in PUBLISHED_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def quality_tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in set(quality.NOT_NULL_RULES) | set(quality.UNIQUE_RULES)}


# Published tables in build order: staging, history, dimensions, facts.
PUBLISHED_TABLES = [
    "stg_customer",
    "stg_item",
    "stg_sales_order",
    "stg_sales_invoice",
    "stg_quotation",
    "snapshot_item_history",
    "snapshot_customer_history",
    "snapshot_company_history",
    "dim_customer",
    "dim_item",
    "dim_company",
    "dim_date",
    "fact_sales_order",
    "fact_sales_invoice",
    "fact_quotation",
]

# Tables exported to Parquet for downstream tools after the build.
STAR_TABLES = ["dim_customer", "dim_item", "dim_company", "dim_date", "fact_sales_order", "fact_sales_invoice", "fact_quotation"]


# Column each published table is sorted by inside its files, so that Parquet
# row-group statistics let date filters and key lookups skip row groups.
CLUSTER_BY = {
    "stg_sales_order": "sales_order_id",
    "stg_sales_invoice": "sales_invoice_id",
    "stg_quotation": "quotation_id",
    "fact_sales_order": "order_date",
    "fact_sales_invoice": "posting_date",
    "fact_quotation": "transaction_date",
}


# Extract tables that a published table is loaded from batch by batch; the others are derived from published ones.
LOADED_FROM = {
    "stg_customer": "customers",
    "stg_item": "items",
    "stg_sales_order": "orders",
    "stg_sales_invoice": "invoices",
    "stg_quotation": "quotations",
    "snapshot_item_history": "items",
    "snapshot_customer_history": "customers",
    "snapshot_company_history": "orders",
}


def batch_mark() -> Column:
    """Orders extract batches: their time, then their id."""
    return F.concat_ws(" ", "creationdate", "batchid")


class StoredWarehouse(Warehouse):
    """A warehouse whose layers are stored under ``out_dir`` and brought up to date by new batches.

    Each stored version of a table names the newest batch it reflects, and both
    become visible together.  A build that stopped anywhere therefore goes on
    where it was: a table is loaded either with all of a run's batches or with
    none of them.  ``through`` leaves out batches after that mark.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str, through: str | None = None, **kw):
        super().__init__(spark, base_dir, **kw)
        self.out_dir, self.through = out_dir, through

    @cached_property
    def mark(self) -> str:
        """The newest batch of this run."""
        newest = [getattr(self.extract, x).agg(F.max(batch_mark()).alias("mark")) for x in sorted(set(LOADED_FROM.values()))]
        found = reduce(DataFrame.unionAll, newest).agg(F.max("mark")).first()[0] or ""
        return found if self.through is None else min(found, self.through)

    def stored(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.out_dir, name))

    def before(self, mark: str) -> Warehouse:
        """The stored warehouse as it was when ``mark`` was its newest batch."""
        wh = Warehouse(self.spark, self.extract.base_dir, self.as_of, self.default_company)
        for name in PUBLISHED_TABLES:
            if self.stored(name).version(mark):
                wh.__dict__[name] = self.stored(name).read(mark)
        return wh

    def _new_docs(self, name: str, after: str) -> DataFrame:
        """Extract rows of the batches that a stored table has not seen yet."""
        docs = getattr(self.extract, LOADED_FROM[name])
        return docs.filter((batch_mark() > after) & (batch_mark() <= self.mark))

    def store(self, name: str, build) -> DataFrame:
        """The stored table, written by ``build(its version or None)`` unless it is up to date."""
        table = self.stored(name)
        version = table.version()
        if version is None or version.mark < self.mark:
            df = build(version)
            if name in CLUSTER_BY:
                df = df.sortWithinPartitions(CLUSTER_BY[name])
            nulls, rules = Observation(), quality.NOT_NULL_RULES.get(name, [])
            if rules:
                df = df.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in rules])
            parts = table.write(df)
            table.publish(df.schema, self.mark, parts, nulls.get if rules else None)
        return table.read(self.mark)

    def publish(self, name: str) -> DataFrame:
        if name in changes.FACTS:
            self._publish_fact(name)
            df = self.stored(name).read(self.mark)
        else:
            df = self.store(name, lambda version: self._build(name, version))
        self.__dict__[name] = df
        return df

    def _build(self, name: str, version: Version | None) -> DataFrame:
        stored = self.stored(name).read() if version else None
        if name == "dim_date":
            return star.dim_date(self.stg_sales_order, self.as_of, stored)
        if name not in LOADED_FROM:
            return getattr(Warehouse, name).func(self)
        docs = self._new_docs(name, version.mark if version else "")
        if name.startswith("stg_"):
            rows = getattr(staging, name)(docs)
            if stored is None:
                return rows
            # A document has the same id without its lines, which are most of its bytes.
            lines = {c: F.lit(None).cast(docs.schema[c].dataType) for c in {"items"} & set(docs.columns)}
            return replace_keys(stored, rows, changes.DOCUMENT_ID[name], getattr(staging, name)(docs.withColumns(lines)))
        return getattr(history, name)(docs) if stored is None else history.extend_history(name, stored, docs)

    def _publish_fact(self, name: str) -> None:
        """Bring a stored fact up to date, writing only the months with changed rows.

        The changed rows are stored first, as part of the fact's change feed.  A
        run that stops in between finds the same changes again and stores them
        in their place.
        """
        table, feed, source = self.stored(name), self.stored(f"changes/{name}"), changes.FACTS[name]
        version, rules = table.version(), quality.NOT_NULL_RULES[name]
        month = F.coalesce(F.date_format(source.date, "yyyy-MM"), F.lit("none"))
        nulls = Observation()
        if version is None:
            df = source.build(self, getattr(self, source.staging))
            observed = df.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in rules])
            table.publish(df.schema, self.mark, table.write(observed, month), nulls.get)
            return
        if version.mark >= self.mark:
            return
        before, stored = self.before(version.mark), table.read()
        affected = changes.affected_documents(name, before, self).select(F.col("document_id").alias(source.document))
        checkpoint_root(self.spark)
        affected = affected.checkpoint(eager=True)

        def of_affected(rows: DataFrame) -> DataFrame:
            return possible_matches(rows, source.document, affected).join(affected, source.document, "left_semi")

        new_rows = source.build(self, of_affected(getattr(self, source.staging)))
        changed = changes.fact_changes(name, of_affected(stored), new_rows.select(*stored.columns))

        def lost_or_gained(c: str) -> Column:
            gained, lost = F.col("new").isNotNull() & F.col(f"new.{c}").isNull(), F.col("old").isNotNull() & F.col(f"old.{c}").isNull()
            return (F.count_if(gained) - F.count_if(lost)).alias(c)

        written = feed.write(changed.observe(nulls, *map(lost_or_gained, rules)))
        earlier = feed.version()
        kept = {mark: folder for mark, folder in earlier.parts.items() if mark != self.mark} if earlier else {}
        feed.publish(changed.schema, self.mark, kept | {self.mark: written[""]})

        changed = feed.read(parts=[self.mark])
        dates = changed.select(F.explode(F.array("old", "new")).alias("row")).where("row IS NOT NULL").select(f"row.{source.date}")
        # As many rows as there are months.
        touched = [m for (m,) in dates.select(month).distinct().collect()]
        counts = {c: n + nulls.get[c] for c, n in version.counts.items()}
        parts = {m: folder for m, folder in version.parts.items() if m not in touched}
        if touched:
            line = F.coalesce("line_no", F.lit(-1)).alias("_line")
            gone = changed.select(F.col("document_id").alias(source.document), line)
            flagged = flag_possible_matches(table.read(parts=touched), source.document, gone)
            unchanged = flagged.where("_possible").withColumn("_line", line).join(gone, [source.document, "_line"], "left_anti")
            rows = unchanged.select(*stored.columns).unionByName(changed.where("new IS NOT NULL").select("new.*"))
            parts |= table.write(rows, month, in_place=flagged.where("NOT _possible").select(*stored.columns))
        table.publish(stored.schema, self.mark, parts, counts)

    def change_feed(self, name: str) -> DataFrame:
        """Changes of a stored fact by batch: (mark, document_id, line_no, change, new), its first load as inserts."""
        table, feed, source = self.stored(name), self.stored(f"changes/{name}"), changes.FACTS[name]
        first = table.first_version()
        rows = table.read(first.mark)
        feeds = [rows.select(F.lit(first.mark).alias("mark"), F.col(source.document).alias("document_id"), "line_no",
                             F.lit("insert").alias("change"), F.struct(*rows.columns).alias("new"))]
        for mark in (feed.version(self.mark).parts if feed.version(self.mark) else []):
            if mark <= self.mark:
                feeds.append(feed.read(parts=[mark]).select(F.lit(mark).alias("mark"), "document_id", "line_no", "change", "new"))
        return reduce(DataFrame.unionAll, feeds)

    def quality_report(self) -> DataFrame:
        """All quality rules over the stored tables; NULLs were counted while the tables were written."""
        counts = [(t, c, self.stored(t).version(self.mark).counts[c]) for t, columns in quality.NOT_NULL_RULES.items() for c in columns]
        return quality.quality_report(self.quality_tables(), counts)


def quality_input_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The tables the quality rules read, with every staging table computed once.

    Checking a lazily built warehouse would recompute a staging table once per
    dimension or fact that uses it (the order staging feeds five of them), each
    time scanning and shuffling its extract table.  Here each staging table is
    materialised first: published as Parquet under ``out_dir`` when given,
    otherwise checkpointed to the shared ``spark.checkpoint.dir``.  Dimensions
    and facts are then planned over the materialised staging tables.
    """
    staging_tables = [name for name in PUBLISHED_TABLES if name.startswith("stg_")]
    if out_dir is not None:
        stored = StoredWarehouse(spark, base_dir, out_dir)
        for name in staging_tables:
            stored.publish(name)
        return stored.quality_tables()
    checkpoint_root(spark)
    wh = Warehouse(spark, base_dir)
    for name in staging_tables:
        wh.__dict__[name] = getattr(Warehouse, name).func(wh).checkpoint(eager=True)
    return wh.quality_tables()


def published_warehouse(spark: SparkSession, out_dir: str, as_of: str | dt.date = star.DEFAULT_AS_OF) -> Warehouse:
    """A warehouse whose tables are read from a nightly build under ``out_dir``.

    Reports built on it read the stored facts and dimensions instead of
    recomputing them from the extract tables.
    """
    wh = Warehouse(spark, out_dir, as_of=as_of)
    for name in PUBLISHED_TABLES:
        wh.__dict__[name] = VersionedTable(spark, os.path.join(out_dir, name)).read()
    return wh


def build_warehouse(
    spark: SparkSession, base_dir: str, out_dir: str, as_of: str | dt.date = star.DEFAULT_AS_OF, through: str | None = None
) -> DataFrame:
    """Build and publish every table, then the quality report; return a summary per table.

    Staging comes first, history after staging, dimensions before facts, and
    the quality rules run over the published tables.  Star tables are also
    exported to ``<out_dir>/export``.  A later build applies only the batches
    that are newer than the stored tables; rerunning, or resuming after a
    stop, reuses what is up to date and gives the same tables.
    """
    wh = StoredWarehouse(spark, base_dir, out_dir, through, as_of=as_of)
    for name in PUBLISHED_TABLES:
        wh.publish(name)
    report = wh.store("quality_report", lambda _: wh.quality_report())
    exported = wh.stored("export_log")
    if exported.version() is None or exported.version().mark < wh.mark:
        export_parquet({name: wh.table(name) for name in STAR_TABLES}, os.path.join(out_dir, "export"))
        exported.publish(StructType(), wh.mark, {})
    return warehouse_summary(wh, report)


def batch_marks(extract: ExtractTables) -> list[str]:
    """All extract batches, oldest first; there is one per load of the ERP."""
    found = [getattr(extract, x).select(batch_mark().alias("mark")) for x in sorted(set(LOADED_FROM.values()))]
    return sorted(m for (m,) in reduce(DataFrame.unionAll, found).distinct().collect())


def load_batches(spark: SparkSession, base_dir: str, out_dir: str, tables: list[str] = PUBLISHED_TABLES) -> list[StoredWarehouse]:
    """Apply the extract batches one by one to the stored tables; return the warehouse as of each batch.

    Batches that a table already reflects are not applied again.
    """
    steps = []
    for mark in batch_marks(ExtractTables(spark, base_dir)):
        wh = StoredWarehouse(spark, base_dir, out_dir, mark)
        for name in tables:
            wh.publish(name)
        steps.append(wh)
    return steps


def batch_load_report(steps: list[StoredWarehouse]) -> DataFrame:
    """What each batch did to the documents of each staging table, one row per (batchid, table_name).

    A document counts once, whatever its lines.  ``absent`` ones were stored
    before, are not in the batch and stay.
    """
    reports = []
    for earlier, wh in zip([None, *steps], steps, strict=False):
        batchid = wh.mark.split(" ", 2)[2]
        for name in changes.DOCUMENT_ID:
            now = getattr(wh, name)
            before = getattr(earlier, name) if earlier else now.limit(0)
            inside = F.col("batchid").eqNullSafe(F.lit(batchid))
            counts = changes.document_changes(before, now, name).agg(
                F.count_if(inside & ~F.col("known")).alias("inserted"),
                F.count_if(inside & F.col("known") & ~F.col("same")).alias("updated"),
                F.count_if(inside & F.col("known") & F.col("same")).alias("unchanged"),
                F.count_if(~inside).alias("absent"),
                F.count_if("kept").alias("stored"),
            )
            # A batch without rows for a table has no row for it either.
            loaded = counts.where("inserted + updated + unchanged > 0")
            reports.append(loaded.select(F.lit(batchid).alias("batchid"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, reports)


def fact_change_feed(wh: StoredWarehouse) -> DataFrame:
    """Every fact row that a batch added, changed or removed: (batchid, fact_name, document_id, line_no, change)."""
    return reduce(
        DataFrame.unionAll,
        [
            wh.change_feed(name).select(F.substring_index("mark", " ", -1).alias("batchid"), F.lit(name).alias("fact_name"), "document_id", "line_no", "change")
            for name in changes.FACTS
        ],
    )


def warehouse_summary(wh: Warehouse, report: DataFrame) -> DataFrame:
    """One row per published table: its row count and failed quality rules."""
    counts = None
    for name in PUBLISHED_TABLES:
        c = wh.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    failed = report.groupBy("table_name").agg(F.count_if(F.col("failures") > 0).cast("bigint").alias("failed_checks"))
    return counts.join(failed, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")
    )
