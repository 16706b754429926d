"""Comparing landed ERP documents with a second export of the same documents.

Documents are compared by content: key order, white space and escaping do not
matter, and numbers compare by value.  After copies are folded, everything is
counted per document on one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.json_content import canonical_text, parsed_variant
from orderlake.operators.bronze import classify_payloads

DOCUMENT = ["doctype", "doc_name"]


def latest_batches(payloads: DataFrame) -> DataFrame:
    """Payload rows of each document type's newest flagged batch (by time, then batch id)."""
    flagged = payloads.filter("islatest")
    newest = flagged.groupBy("doctype").agg(F.max(F.struct("creationdate", "batchid")).alias("b"))
    # one row per document type
    picks = F.broadcast(newest.select("doctype", "b.creationdate", "b.batchid"))
    return flagged.join(picks, ["doctype", "creationdate", "batchid"], "left_semi")


def both_sides(payloads: DataFrame, exports: DataFrame) -> DataFrame:
    """The newest landed documents and the exported ones, with ``side`` and payload ``state``."""
    columns = [*DOCUMENT, "data"]
    landed = latest_batches(payloads).select(F.lit("landed").alias("side"), *columns)
    return classify_payloads(landed.unionByName(exports.select(F.lit("exported").alias("side"), *columns)))


def reconcile_documents(sides: DataFrame) -> DataFrame:
    """Status per document, and the top-level fields whose values differ between the sides.

    A field that only some contents of a side carry has absence as one of its values.
    """
    valid = sides.filter(F.col("state") == "parsed").withColumn("doc", parsed_variant("data"))
    fields = F.map_entries(F.try_variant_get("doc", "$", "map<string,variant>"))
    contents = (
        valid.select(
            *DOCUMENT, "side", F.transform(fields, lambda e: F.struct(e["key"].alias("field"), F.md5(canonical_text(e["value"])).alias("value"))).alias("fields")
        )
        .withColumn("fields", F.array_sort("fields"))
        .groupBy(*DOCUMENT, "fields")
        .agg(F.max((F.col("side") == "landed").cast("int")).alias("landed"), F.max((F.col("side") == "exported").cast("int")).alias("exported"))
    )
    document = Window.partitionBy(*DOCUMENT)
    counted = contents.select(
        "*",
        F.sum("landed").over(document).alias("n_landed"),
        F.sum("exported").over(document).alias("n_exported"),
        F.min(F.col("landed") * F.col("exported")).over(document).alias("same"),
    ).withColumn(
        "status",
        F.when(F.col("n_landed") == 0, "not landed")
        .when(F.col("n_exported") == 0, "not exported")
        .when(F.col("same") == 1, "same")
        .otherwise("changed"),
    )
    totals = [*DOCUMENT, "status", "n_landed", "n_exported"]
    values = (
        counted.select(*totals, "landed", "exported", F.explode_outer(F.when(F.col("status") == "changed", F.col("fields"))).alias("f"))
        .groupBy(*totals, "f.field", "f.value")
        .agg(F.sum("landed").alias("landed"), F.sum("exported").alias("exported"))
    )
    one_sided = F.max((F.col("landed") > 0) != (F.col("exported") > 0))
    absence = (F.sum("landed") < F.col("n_landed")) != (F.sum("exported") < F.col("n_exported"))
    compared = values.groupBy(*totals, "field").agg((one_sided | absence).alias("differs"))
    changed = F.array_sort(F.collect_list(F.when(F.col("differs"), F.col("field"))))
    return compared.groupBy(*DOCUMENT, "status").agg(changed.alias("changed_fields"))


def quarantine_counts(sides: DataFrame) -> DataFrame:
    """Failed and malformed rows per side and document type."""
    return sides.filter(F.col("state") != "parsed").groupBy("side", "doctype", "state").agg(F.count(F.lit(1)).alias("rows"))
