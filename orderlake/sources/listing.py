"""Reading documents page by page from an exported listing.

The listing holds only the keys of the documents and each one's page.  Every
page is then read by a task of its own, so a lost executor costs its pages only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import global_rank

PAGE_SIZE = 999
LISTING = ["doctype", "batchid"]


def export_listing(payloads: DataFrame, path: str, page_size: int = PAGE_SIZE) -> int:
    """Write (payload_id, page_no, page) to ``path`` and return the number of pages.

    ``page_no`` counts from 1 within a document type's batch, in order of
    document name, and ``page`` from 0 over all of them.
    """
    keys = [*LISTING, "doc_name", "payload_id"]
    ranked = global_rank(payloads.select(*keys), [F.col(k) for k in keys], rank_type="bigint")
    # one row per document type and batch
    starts, pages = [], 0
    for row in ranked.groupBy(*LISTING).agg(F.min("rank").alias("first"), F.count("*").alias("n")).orderBy("first").collect():
        starts.append((row.doctype, row.batchid, row.first, pages))
        pages += -(-row.n // page_size)
    listings = payloads.sparkSession.createDataFrame(starts, "_doctype string, _batchid string, first bigint, before int")
    own = F.col("doctype").eqNullSafe(F.col("_doctype")) & F.col("batchid").eqNullSafe(F.col("_batchid"))
    number = F.floor((F.col("rank") - F.col("first")) / page_size).cast("int")
    listed = ranked.join(F.broadcast(listings), own).select("payload_id", (number + 1).alias("page_no"), (number + F.col("before")).alias("page"))
    listed.write.parquet(path)
    return pages


def read_pages(payloads: DataFrame, path: str, pages: int) -> DataFrame:
    """All listed documents, one task per page; a failed fetch keeps its row with the ``error``."""
    listing = payloads.sparkSession.read.parquet(path)
    missing = F.when(F.col("data").isNull(), F.lit("no data"))
    return (
        payloads.join(listing, "payload_id")
        .repartitionById(max(pages, 1), F.col("page"))
        .select("payload_id", "doctype", "batchid", "page_no", "doc_name", "data", F.coalesce("fetch_error", missing).alias("error"))
    )
