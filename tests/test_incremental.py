"""Incremental loads and history: batch-at-a-time equals all-at-once; reloading changes nothing."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators import history, staging
from orderlake.operators import incremental as staging_ops
from orderlake.plans.warehouse import LOADED_FROM, StoredWarehouse, Warehouse
from orderlake.sources.tables import ExtractTables
from tests.frames import diff_rows, spark_rows

LOADERS = {
    "order_docs": staging.stg_sales_order,
    "customer_docs": staging.stg_customer,
    "item_docs": staging.stg_item,
    "invoice_docs": staging.stg_sales_invoice,
    "quotation_docs": staging.stg_quotation,
}


def _batches(docs):
    return [r.creationdate for r in docs.select("creationdate").distinct().orderBy("creationdate").collect()]


@pytest.mark.parametrize("table", sorted(LOADERS))
def test_one_batch_at_a_time_equals_all_at_once(spark, odd, table):
    docs = ExtractTables(spark, odd).read(table)
    load = LOADERS[table]
    target = None
    for b in _batches(docs):
        target = load(docs.filter(F.col("creationdate") == b), target)
        target = spark.createDataFrame(target.collect(), target.schema)
    assert diff_rows(spark_rows(target), spark_rows(load(docs))) is None
    last = _batches(docs)[-1]
    again = load(docs.filter(F.col("creationdate") == last), target)
    assert diff_rows(spark_rows(again), spark_rows(target)) is None


def test_item_history_incremental_equals_all_at_once(spark, odd):
    docs = ExtractTables(spark, odd).items
    h = None
    for b in _batches(docs):
        snap = docs.filter(F.col("creationdate") == b).select("item_code", *history.ITEM_TRACKED).distinct()
        h = history.scd2_merge(h, snap, "item_code", history.ITEM_TRACKED, F.to_timestamp(F.lit(b)))
        h = spark.createDataFrame(h.collect(), h.schema)
    full = history.snapshot_item_history(docs)
    assert diff_rows(spark_rows(h.select(*full.columns)), spark_rows(full)) is None
    open_counts = full.groupBy("item_code").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert open_counts.filter("n > 1").count() == 0
    rows = sorted(spark_rows(full.select("item_code", "valid_from", "valid_to")), key=lambda r: (r[0], r[1]))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] is not None and a[2] <= b[1]


def test_customer_history_incremental_equals_all_at_once(spark, odd):
    docs = ExtractTables(spark, odd).customers
    h, stg = None, None
    for b in _batches(docs):
        stg = staging.stg_customer(docs.filter(F.col("creationdate") == b), stg)
        stg = spark.createDataFrame(stg.collect(), stg.schema)
        h = history.scd2_merge(
            h, stg, "customer_id", history.CUSTOMER_TRACKED, F.to_timestamp(F.lit(b)),
            close_missing=False, valid_from=F.col("modified_date"),
        )
        h = spark.createDataFrame(h.collect(), h.schema)
    full = history.snapshot_customer_history(docs)
    assert diff_rows(spark_rows(h.select(*full.columns)), spark_rows(full)) is None


def test_conflicting_rows_in_one_batch_are_rejected(spark, odd):
    docs = ExtractTables(spark, odd).items
    first = docs.orderBy("item_code").limit(1)
    changed = first.withColumn("item_name", F.lit("made-up other name"))
    with pytest.raises(Exception, match="differing rows"):
        history.snapshot_item_history(docs.unionByName(changed)).collect()


def test_quotation_append_matches_a_batch_by_batch_loop(spark, odd):
    docs = ExtractTables(spark, odd).quotations
    got = spark_rows(staging.stg_quotation_append(docs))
    rows = staging.quotation_line_rows(docs).collect()
    loaded, floor = [], datetime(1900, 1, 1)
    for b in _batches(docs):
        firsts = {}
        for r in rows:
            if r.creationdate != b:
                continue
            cur = firsts.get(r.quotation_id)
            rank = (r.line_no is None, r.line_no or 0)
            if cur is None or rank < (cur.line_no is None, cur.line_no or 0):
                firsts[r.quotation_id] = r
        batch_max = floor
        for r in firsts.values():
            if r.creation_ts is not None and r.creation_ts > floor:
                loaded.append((r.quotation_id, r.line_no, r.item_code, r.creation_ts, r.status, r.net_total,
                               r.transaction_date, r.valid_till, r.batchid))
                batch_max = max(batch_max, r.creation_ts)
        floor = max(floor, batch_max)
    assert diff_rows(got, loaded) is None


def test_quotation_append_skips_a_reloaded_batch(spark, odd):
    docs = ExtractTables(spark, odd).quotations
    target = staging.stg_quotation_append(docs)
    target = spark.createDataFrame(target.collect(), target.schema)
    last = _batches(docs)[-1]
    again = staging.stg_quotation_append(docs.filter(F.col("creationdate") == last), target)
    assert again.count() == target.count()


def test_watermark_rows_equal_to_the_maximum_are_skipped(spark):
    schema = "k string, v int, wm date"
    target = spark.createDataFrame([("a", 1, datetime(2026, 6, 1).date()), ("b", 1, datetime(2026, 6, 2).date())], schema)
    source = spark.createDataFrame(
        [("b", 2, datetime(2026, 6, 2).date()), ("a", 2, datetime(2026, 6, 3).date()), ("c", 1, datetime(2026, 6, 4).date())],
        schema,
    )
    appended = {tuple(r) for r in staging_ops.incremental_append(target, source, "wm").collect()}
    assert ("b", 2, datetime(2026, 6, 2).date()) not in appended and len(appended) == 4
    upserted = {r.k: r.v for r in staging_ops.incremental_upsert(target, source, "k", "wm").collect()}
    assert upserted == {"a": 2, "b": 1, "c": 1}
    assert staging_ops.incremental_upsert(None, source, "k", "wm").count() == 3


def test_batch_id_rule_prefers_scheduled_over_a_newer_manual_run(spark):
    from orderlake.operators.batches import latest_batch_by_id, latest_batch_by_time
    from tests import docs

    rows = [docs.customer("C1", "One", batch=docs.B2), docs.customer("C2", "Two", batch=docs.B3)]
    df = docs.customers(spark, rows)
    assert [r.name for r in latest_batch_by_id(df).collect()] == ["C1"]
    assert [r.name for r in latest_batch_by_time(df).collect()] == ["C2"]



def test_items_as_of_match_the_batch_then_current(spark, odd):
    from orderlake.plans import jobs

    docs = ExtractTables(spark, odd).items
    batches = _batches(docs)
    moment = batches[1]
    got = {r.item_code: r.item_name for r in jobs.snapshot_item_current(spark, odd, moment).collect()}
    want = {r.item_code: r.item_name for r in docs.filter(F.col("creationdate") == moment).collect()}
    assert got == want


def test_stored_tables_grown_batch_by_batch_equal_one_build(spark, odd, scratch):
    names = [*LOADED_FROM, "dim_date"]
    batches = _batches(ExtractTables(spark, odd).orders)
    for number, newest in enumerate((batches[1], batches[-1])):
        for name in LOADERS:
            docs = spark.read.parquet(os.path.join(odd, f"{name}.parquet")).filter(F.col("creationdate") <= newest)
            docs.write.parquet(os.path.join(scratch, str(number), f"{name}.parquet"))
        grown = StoredWarehouse(spark, os.path.join(scratch, str(number)), os.path.join(scratch, "grown"))
        tables = {name: grown.publish(name) for name in names}
    fresh = Warehouse(spark, os.path.join(scratch, "1"))
    for name in LOADED_FROM:
        expected = fresh.table(name)
        assert diff_rows(spark_rows(tables[name].select(*expected.columns)), spark_rows(expected)) is None, name
    # dates stay once they are stored, also when the order that brought them changes its date
    assert fresh.dim_date.join(tables["dim_date"], "date_key", "left_anti").count() == 0
    written = {name: sorted(os.listdir(os.path.join(scratch, "grown", name, "data"))) for name in names}
    again = StoredWarehouse(spark, os.path.join(scratch, "1"), os.path.join(scratch, "grown"))
    for name in names:
        again.publish(name)
    assert written == {name: sorted(os.listdir(os.path.join(scratch, "grown", name, "data"))) for name in names}
