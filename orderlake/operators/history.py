"""Type-2 history of items, customers and companies across extract batches.

Two forms are offered:

* ``scd2_merge`` applies one snapshot to a stored history: a full outer join of
  the open versions with the snapshot rows on the key, compared NULL-safely on
  the tracked columns.  This is the nightly, incremental form.
* The ``snapshot_*_history`` builders compute the history of all batches at
  once.  Per key they order its appearances by batch with a window (bounded by
  the number of batches), start a version where the tracked values change, and
  close it at the next batch that no longer shows it.  Batches are numbered
  from a summary frame that is as small as the number of batches.

Both give the same versions; tests check that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import lenient_timestamp
from orderlake.operators.incremental import incremental_new_keys
from orderlake.operators.staging import _customer_rows, stg_customer

# Item attributes whose change opens a new item version.
ITEM_TRACKED = [
    "item_name",
    "standard_rate",
    "asset_category",
    "country_of_origin",
    "customer_code",
    "owner",
    "warranty_period",
    "weight_uom",
    "weight_per_unit",
]

# Customer attributes whose change opens a new customer version.
CUSTOMER_TRACKED = [
    "customer_name",
    "customer_group",
    "customer_type",
    "territory",
    "customer_primary_address",
    "sales_team_name",
    "is_internal_customer",
    "email_id",
    "mobile_no",
]


def _same(cols: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def reject_conflicting_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fail the job when one key carries differing rows inside one batch.

    ``rows`` are distinct, so two rows for the same keys differ.  The check is
    a filter that calls ``raise_error``, evaluated lazily with the plan; when it
    follows a window on the first key it reuses that partitioning.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ok = F.coalesce(F.when(F.col("_n") > 1, F.raise_error(F.lit("a batch holds one key with differing rows"))), F.lit(True))
    return rows.withColumn("_n", n).filter(ok).drop("_n")


def batch_sequence(docs: DataFrame) -> DataFrame:
    """Extract batches numbered oldest first: (batchid, creationdate, batch_no, run_ts)."""
    batches = docs.select("batchid", "creationdate").distinct()
    w = Window.orderBy("creationdate", "batchid")
    return batches.withColumn("batch_no", F.row_number().over(w)).withColumn(
        "run_ts", lenient_timestamp("creationdate")
    )


def _versions_from_appearances(
    appear: DataFrame, key: str, tracked: list[str], order_col: str = "batch_no"
) -> DataFrame:
    """Number versions per key: a version starts where values differ from the previous appearance."""
    w = Window.partitionBy(key).orderBy(order_col)
    sig = F.md5(F.to_json(F.struct(*tracked)))
    prev_sig = F.lag(sig).over(w)
    prev_no = F.lag(order_col).over(w)
    starts = F.when(prev_no.isNull() | (prev_no != F.col(order_col) - 1) | (prev_sig != sig), 1).otherwise(0)
    marked = appear.withColumn("_start", starts)
    return marked.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def snapshot_item_history(item_docs: DataFrame) -> DataFrame:
    """Item versions over all batches: opened at run time, closed on change or disappearance."""
    seq = batch_sequence(item_docs)
    rows = item_docs.select("item_code", "batchid", "creationdate", *ITEM_TRACKED).distinct()
    appear = rows.join(F.broadcast(seq), ["batchid", "creationdate"])
    versions = reject_conflicting_keys(_versions_from_appearances(appear, "item_code", ITEM_TRACKED), ["item_code", "batch_no"])
    spans = versions.groupBy("item_code", "_version").agg(
        F.min(F.struct("batch_no", "run_ts", *ITEM_TRACKED)).alias("first"),
        F.max("batch_no").alias("_last_no"),
    )
    closing = seq.select((F.col("batch_no") - 1).alias("_last_no"), F.col("run_ts").alias("valid_to"))
    return spans.join(F.broadcast(closing), "_last_no", "left").select(
        "item_code",
        *[F.col(f"first.{c}").alias(c) for c in ITEM_TRACKED],
        F.col("first.run_ts").alias("valid_from"),
        "valid_to",
    )


def snapshot_customer_history(customer_docs: DataFrame) -> DataFrame:
    """Customer versions dated by modified date; vanished customers stay open."""
    seq = batch_sequence(customer_docs)
    staged = _customer_rows(customer_docs).select(
        "customer_id", "batchid", "creationdate", "modified_date", *CUSTOMER_TRACKED
    ).distinct()
    appear = staged.join(F.broadcast(seq), ["batchid", "creationdate"])
    w = Window.partitionBy("customer_id").orderBy("batch_no")
    sig = F.md5(F.to_json(F.struct(*CUSTOMER_TRACKED)))
    marked = appear.withColumn("_sig", sig).withColumn("_prev", F.lag("_sig").over(w))
    starts = reject_conflicting_keys(marked, ["customer_id", "batch_no"]).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_sig"))
    )
    wv = Window.partitionBy("customer_id").orderBy("batch_no")
    return starts.select(
        "customer_id",
        *CUSTOMER_TRACKED,
        F.col("modified_date").alias("valid_from"),
        F.lead("modified_date").over(wv).alias("valid_to"),
    )


def snapshot_company_history(order_docs: DataFrame) -> DataFrame:
    """Each trimmed selling company once, from the first batch that shows it."""
    per_batch = (
        order_docs.filter(F.trim("company").isNotNull())
        .groupBy(F.trim("company").alias("company"), "creationdate", "batchid")
        .agg(F.min(lenient_timestamp("modified")).alias("_first_modified"))
    )
    first = per_batch.groupBy("company").agg(
        F.min(F.struct("creationdate", "batchid", "_first_modified")).alias("f")
    )
    return first.select(
        "company",
        F.col("f._first_modified").alias("first_modified"),
        F.col("f._first_modified").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def scd2_merge(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    tracked: list[str],
    run_ts: Column,
    close_missing: bool = True,
    valid_from: Column | None = None,
) -> DataFrame:
    """Apply one snapshot to a type-2 history.

    New keys open a version at ``valid_from`` (default ``run_ts``); a changed
    key closes its open version and opens a new one; with ``close_missing`` a
    key absent from the snapshot has its open version closed at ``run_ts``.
    Closed versions pass through untouched.
    """
    start = valid_from if valid_from is not None else run_ts
    snap = snapshot.select(key, *tracked, start.alias("_from"))
    if history is None:
        vt0 = snap.schema["_from"].dataType
        return snap.select(key, *tracked, F.col("_from").alias("valid_from"), F.lit(None).cast(vt0).alias("valid_to"))
    vt = history.schema["valid_to"].dataType
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    j = open_.alias("o").join(snap.alias("s"), F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    same = _same(tracked, "o", "s")
    has_o, has_s = F.col(f"o.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()

    keep_open = j.filter(has_o & has_s & same).select(*[F.col(f"o.{c}") for c in [key, *tracked, "valid_from", "valid_to"]])
    close_to = F.col("s._from") if valid_from is not None else run_ts
    closed_now = j.filter(has_o & has_s & ~same).select(
        *[F.col(f"o.{c}") for c in [key, *tracked, "valid_from"]], close_to.cast(vt).alias("valid_to")
    )
    opened = j.filter(has_s & (~has_o | ~same)).select(
        *[F.col(f"s.{c}") for c in [key, *tracked]],
        F.col("s._from").alias("valid_from"),
        F.lit(None).cast(vt).alias("valid_to"),
    )
    missing = j.filter(has_o & ~has_s)
    if close_missing:
        missing = missing.select(*[F.col(f"o.{c}") for c in [key, *tracked, "valid_from"]], run_ts.cast(vt).alias("valid_to"))
    else:
        missing = missing.select(*[F.col(f"o.{c}") for c in [key, *tracked, "valid_from", "valid_to"]])
    return reduce(DataFrame.unionByName, [closed, keep_open, closed_now, missing, opened])


def extend_history(name: str, stored: DataFrame, docs: DataFrame) -> DataFrame:
    """A stored history table (by its published name) after the new batches in ``docs``, oldest first."""
    if name == "snapshot_company_history":
        return incremental_new_keys(stored, snapshot_company_history(docs), "company")
    history = stored
    for time, batchid in docs.select("creationdate", "batchid").distinct().orderBy("creationdate", "batchid").collect():
        rows = docs.filter((F.col("creationdate") == time) & (F.col("batchid") == batchid))
        run_ts = F.to_timestamp(F.lit(time))
        if name == "snapshot_item_history":
            snapshot = rows.select("item_code", *ITEM_TRACKED).distinct()
            history = scd2_merge(history, snapshot, "item_code", ITEM_TRACKED, run_ts)
        else:
            history = scd2_merge(
                history, stg_customer(rows), "customer_id", CUSTOMER_TRACKED, run_ts,
                close_missing=False, valid_from=F.col("modified_date"),
            )
    return history.select(*stored.columns)


def items_as_of(item_history: DataFrame, as_of_ts: Column) -> DataFrame:
    """The item versions in effect at a moment: valid_from <= moment < valid_to (open versions included)."""
    in_effect = (F.col("valid_from") <= as_of_ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts))
    return item_history.filter(in_effect)
