"""The daily ingest run: payloads -> raw landing -> Bronze -> five Silver tables.

One extract batch is processed end to end under an output folder:

* ``raw/``        the batch's payload rows as JSON lines, by doctype and batch;
* ``quarantine/`` failed and unparsable payloads, by doctype and batch;
* ``bronze/``     one row per document content, by doctype and batch, written
                  only for doctypes whose content changed against the previous
                  batch;
* ``hashes/``     the content hashes of every batch, which later runs compare
                  with; a run adds those of batches that earlier runs missed;
* ``silver/<doctype>``  the flattened documents of the batch, replacing the
                  previous Silver table (an empty result is refused).

Every write replaces exactly the partitions or tables of this batch, so
rerunning a batch, or resuming after a stop, leaves the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import bronze
from orderlake.operators.silver import flatten_customers, flatten_invoices, flatten_items, flatten_orders, flatten_quotations
from orderlake.sinks import EmptyOutputError, partition_overwrite, table_exists, table_overwrite
from orderlake.sources.schemas import DOCTYPES

# Silver flattening per ERP document type, and the Silver table it publishes.
SILVER_BUILDERS = {
    "Customer": (flatten_customers, "customer"),
    "Item": (flatten_items, "item"),
    "Sales Order": (flatten_orders, "sales_order_items"),
    "Sales Invoice": (flatten_invoices, "sales_invoice"),
    "Quotation": (flatten_quotations, "quotation"),
}


HASHES = "creationdate string, doc_name string, md5 string, doctype string, batchid string"


def run_daily_ingest(spark: SparkSession, payloads: DataFrame, out_dir: str, batchid: str | None = None) -> DataFrame:
    """Process one batch (default: the newest) and return its per-doctype summary."""
    if batchid is None:
        newest = payloads.agg(F.max(F.struct("creationdate", "batchid")).alias("b")).select("b.batchid").first()
        batchid = newest.batchid or ""
    batch = payloads.filter(F.col("batchid") == batchid)
    partition_overwrite(batch, os.path.join(out_dir, "raw"), ["doctype", "batchid"], fmt="json")
    partition_overwrite(
        bronze.quarantined_payloads(batch), os.path.join(out_dir, "quarantine"), ["doctype", "batchid"]
    )
    bronze_dir, hashes_dir = os.path.join(out_dir, "bronze"), os.path.join(out_dir, "hashes")
    new = payloads
    if table_exists(spark, hashes_dir):
        # This batch is hashed again, as it may have grown since; so are batches that no run has hashed.
        new = bronze.not_hashed(payloads, spark.read.schema(HASHES).parquet(hashes_dir).filter(F.col("batchid") != batchid))
    partition_overwrite(bronze.content_hashes(new), hashes_dir, ["doctype", "batchid"])
    changes = bronze.changes_from_hashes(spark.read.schema(HASHES).parquet(hashes_dir), batchid)
    summary = bronze.daily_ingest_summary(batch, changes)
    # The summary has one row per document type.
    summary_rows = summary.collect()
    changed = [r.doctype for r in summary_rows if r.changed]
    landed = bronze.bronze_envelope_load(batch).filter(F.col("doctype").isin(changed))
    if changed and not landed.isEmpty():
        partition_overwrite(landed, bronze_dir, ["doctype", "batchid"])
    for doctype, (schema, _) in DOCTYPES.items():
        flatten, table = SILVER_BUILDERS[doctype]
        docs = bronze.documents_from_payloads(batch.filter(F.col("doctype") == F.lit(doctype)), schema)
        try:
            table_overwrite(flatten(docs), os.path.join(out_dir, "silver", table))
        except EmptyOutputError:
            continue
    return spark.createDataFrame(summary_rows, summary.schema)
