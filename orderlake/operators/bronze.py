"""Bronze: landing raw ERP payloads with content hashes, validation and change detection.

A payload row holds one fetched document as JSON text.  Rows are classified
as ``failed`` (no data), ``unparsed`` (not exactly one JSON object) or
``parsed``.  Parsed payloads are identified by the MD5 of their canonical
JSON, so re-deliveries, key reordering and escaping differences collapse.
Everything here is a projection or a grouped aggregate on document keys; no
batch is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.json_content import content_md5, is_json_object, parsed_variant, typed_json
from orderlake.operators.batches import latest_batch_by_time
from orderlake.operators.silver import flatten_orders
from orderlake.sources.schemas import DOCTYPES, ORDER_DOC, doc_fields, parse_schema

BRONZE_COLUMNS = ["doctype", "doc_name", "batchid", "creationdate", "islatest", "data", "md5"]


def payload_state(data: str | Column = "data") -> Column:
    """'failed', 'unparsed' or 'parsed' for a payload text."""
    d = F.col(data) if isinstance(data, str) else data
    return F.when(d.isNull(), "failed").when(is_json_object(d), "parsed").otherwise("unparsed")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("state", payload_state("data"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Failed and unparsable payload rows, kept whole for inspection."""
    return classify_payloads(payloads).filter(F.col("state") != "parsed")


def bronze_envelope_load(payloads: DataFrame) -> DataFrame:
    """One Bronze row per (doctype, document, batch, content) over valid payloads."""
    valid = classify_payloads(payloads).filter(F.col("state") == "parsed").withColumn("md5", content_md5("data"))
    return valid.groupBy("doctype", "doc_name", "batchid", "md5").agg(
        F.min("creationdate").alias("creationdate"),
        F.max("islatest").alias("islatest"),
        F.min("data").alias("data"),
    ).select(*BRONZE_COLUMNS)


def payload_parse_quarantine(payloads: DataFrame) -> DataFrame:
    """Fetched, failed, unparsed, parsed and with-error counts per doctype and batch."""
    s = F.col("state")
    return (
        classify_payloads(payloads)
        .groupBy("doctype", "batchid")
        .agg(
            F.count(F.lit(1)).alias("fetched"),
            F.count_if(s == "failed").alias("failed"),
            F.count_if(s == "unparsed").alias("unparsed"),
            F.count_if(s == "parsed").alias("parsed"),
            F.count_if(F.col("fetch_error").isNotNull()).alias("with_error"),
        )
    )


def _content_pairs(bronze: DataFrame) -> DataFrame:
    return bronze.select("doctype", "batchid", "creationdate", "doc_name", "md5").distinct()


def numbered_batches(pairs: DataFrame) -> DataFrame:
    """Batches with valid payloads, numbered per document type from the oldest: one row per batch."""
    oldest_first = Window.partitionBy("doctype").orderBy("creationdate", "batchid")
    batches = pairs.select("doctype", "batchid", "creationdate").distinct()
    return batches.withColumn("number", F.row_number().over(oldest_first)).withColumn("next_batchid", F.lead("batchid").over(oldest_first))


def bronze_change_detect(bronze: DataFrame) -> DataFrame:
    """Documents added and removed by content against each doctype's previous batch.

    Every (document, content) pair is looked at once, with the batches that
    hold it in order: it is added where the batch before lacks it, and removed
    in the batch after the last one that holds it.
    """
    pairs = _content_pairs(bronze)
    batches = numbered_batches(pairs)
    held = pairs.join(F.broadcast(batches.drop("creationdate")), ["doctype", "batchid"])
    by_pair = Window.partitionBy("doctype", "doc_name", "md5").orderBy("number")
    number = F.col("number")
    added = ~F.lag("number").over(by_pair).eqNullSafe(number - 1)
    removed = ~F.lead("number").over(by_pair).eqNullSafe(number + 1)
    moved = held.select("doctype", "batchid", "next_batchid", added.alias("added"), removed.alias("removed"))
    counts = (
        moved.groupBy("doctype", "batchid", "next_batchid")
        .agg(F.count_if("added").alias("added"), F.count_if("removed").alias("removed"))
        .select("doctype", F.inline(F.array(
            F.struct(F.col("batchid"), F.col("added"), F.lit(0).cast("bigint").alias("removed")),
            F.struct(F.col("next_batchid").alias("batchid"), F.lit(0).cast("bigint").alias("added"), F.col("removed")),
        )))
        .groupBy("doctype", "batchid")
        .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    )
    out = batches.join(counts, ["doctype", "batchid"])
    return out.select("doctype", "batchid", "creationdate", "added", "removed", (F.col("added") + F.col("removed") > 0).alias("changed"))


def latest_payload_batch(payloads: DataFrame, doctype: str) -> DataFrame:
    """Payload rows of one doctype in its newest flagged batch (by time, then batch id)."""
    return latest_batch_by_time(payloads.filter(F.col("doctype") == F.lit(doctype)))


def documents_from_payloads(payloads: DataFrame, schema) -> DataFrame:
    """Parse valid payloads into typed document columns plus lineage and content hash.

    Unknown keys are dropped; missing keys and values of the wrong JSON type
    become NULL.  Re-delivered copies with the same document name and content
    count once.
    """
    valid = classify_payloads(payloads).filter(F.col("state") == "parsed")
    distinct = valid.withColumn("md5", content_md5("data")).groupBy("doc_name", "batchid", "md5").agg(
        F.min("creationdate").alias("creationdate"), F.min("data").alias("data")
    )
    parsed = distinct.withColumn("doc", typed_json(parsed_variant("data"), parse_schema(schema)))
    return parsed.select(*[F.col(f"doc.{f}").alias(f) for f in doc_fields(schema)], "batchid", "creationdate", "md5")


def silver_orders_from_payloads(payloads: DataFrame) -> DataFrame:
    """Silver order rows from the newest batch of raw sales order payloads."""
    latest = latest_payload_batch(payloads, "Sales Order")
    return flatten_orders(documents_from_payloads(latest, ORDER_DOC))


def unparsed_count(payloads: DataFrame, doctype: str) -> DataFrame:
    """Number of unparsable payloads in the newest batch of one doctype."""
    latest = classify_payloads(latest_payload_batch(payloads, doctype))
    return latest.agg(F.count_if(F.col("state") == "unparsed").alias("unparsed"))


def _one(c: str) -> Column:
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(1))


# Silver rows a document yields: the product of its child arrays (empty counts as one).
SILVER_FANOUT = {
    "Customer": lambda: F.lit(1),
    "Item": lambda: F.lit(1),
    "Sales Order": lambda: _one("items") * _one("payment_schedule"),
    "Sales Invoice": lambda: _one("items") * _one("payments") * _one("sales_team"),
    "Quotation": lambda: _one("items"),
}


def content_hashes(payloads: DataFrame) -> DataFrame:
    """Document contents per batch: (doctype, batchid, creationdate, doc_name, md5)."""
    return _content_pairs(bronze_envelope_load(payloads))


def not_hashed(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Payloads of every batch whose content hashes are not stored yet, batches of missed days included."""
    return payloads.join(stored.select("doctype", "batchid").distinct(), ["doctype", "batchid"], "left_anti")


def changes_from_hashes(stored: DataFrame, batchid: str) -> DataFrame:
    """(doctype, batchid, changed) of one batch against each doctype's batch before it.

    ``stored`` holds the content hashes of both; only these two batches are
    compared, as ``bronze_change_detect`` does for all.
    """
    batches = numbered_batches(stored)
    last = batches.where(F.col("batchid") == batchid).select("doctype", F.col("number").alias("_last"))
    compared = batches.join(F.broadcast(last), "doctype").where("number BETWEEN _last - 1 AND _last")
    two = stored.join(F.broadcast(compared.select("doctype", "batchid")), ["doctype", "batchid"], "left_semi")
    changes = bronze_change_detect(two).where(F.col("batchid") == batchid)
    return changes.select("doctype", "batchid", "changed")


def daily_ingest_summary(batch: DataFrame, changes: DataFrame) -> DataFrame:
    """Per-doctype load summary of one extract batch, with its (doctype, batchid, changed) flags."""
    counts = classify_payloads(batch).groupBy("doctype", "batchid").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "unparsed").alias("unparsed"),
        F.count_distinct(F.when(F.col("state") == "parsed", F.col("doc_name"))).alias("documents"),
    )
    fanouts = []
    for doctype, (schema, _) in DOCTYPES.items():
        docs = documents_from_payloads(batch.filter(F.col("doctype") == F.lit(doctype)), schema)
        fanouts.append(
            docs.groupBy("batchid").agg(F.sum(SILVER_FANOUT[doctype]()).alias("silver_rows")).select(
                F.lit(doctype).alias("doctype"), "batchid", "silver_rows"
            )
        )
    silver = reduce(DataFrame.unionByName, fanouts)
    out = counts.join(changes, ["doctype", "batchid"], "left").join(silver, ["doctype", "batchid"], "left")
    return out.select(
        "doctype",
        "batchid",
        "fetched",
        "failed",
        "unparsed",
        "documents",
        F.coalesce("changed", F.lit(False)).alias("changed"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
    )
