"""Sinks: guarded overwrite, partition rewrite on rerun, schema evolution, CSV and Parquet exports."""

import csv
import glob
import os

import pytest

from orderlake import sinks


def test_overwrite_refuses_an_empty_result(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    sinks.table_overwrite(df, path)
    with pytest.raises(sinks.EmptyOutputError):
        sinks.table_overwrite(df.limit(0), path)
    assert spark.read.parquet(path).count() == 1
    assert sinks.table_exists(spark, path) and not sinks.table_exists(spark, os.path.join(scratch, "missing"))


def test_empty_table_keeps_the_schema(spark, scratch):
    path = os.path.join(scratch, "empty")
    sinks.create_empty_table(spark.createDataFrame([(1, "a")], "id int, v string"), path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.columns == ["id", "v"]


def test_partition_rewrite_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "p")
    b1 = spark.createDataFrame([("x", "b1", 1), ("x", "b1", 2)], "doctype string, batchid string, n int")
    b2 = spark.createDataFrame([("x", "b2", 3)], "doctype string, batchid string, n int")
    sinks.partition_overwrite(b1, path, ["doctype", "batchid"])
    sinks.partition_overwrite(b2, path, ["doctype", "batchid"])
    sinks.partition_overwrite(b1, path, ["doctype", "batchid"])
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_appends_with_new_columns_read_back_merged(spark, scratch):
    path = os.path.join(scratch, "evolve")
    sinks.table_append(spark.createDataFrame([(1,)], "id int"), path)
    sinks.table_append(spark.createDataFrame([(2, "new")], "id int, extra string"), path)
    rows = sorted(sinks.read_evolving(spark, path).collect(), key=lambda r: r.id)
    assert [(r.id, r.extra) for r in rows] == [(1, None), (2, "new")]


def test_csv_export_has_a_header_and_utf8_text(spark, scratch):
    path = os.path.join(scratch, "csv")
    # Names with accents are made up for the test.
    sinks.export_csv(spark.createDataFrame([("Café Ünïon", 1.5)], "customer_name string, value double"), path)
    data = []
    for part in glob.glob(os.path.join(path, "part-*.csv")):
        with open(part, encoding="utf-8") as f:
            rows = list(csv.reader(f))
        if rows:
            assert rows[0] == ["customer_name", "value"]
            data += rows[1:]
    assert data == [["Café Ünïon", "1.5"]]


def test_parquet_export_copies_each_table(spark, scratch):
    tables = {"a": spark.createDataFrame([(1,)], "id int"), "b": spark.createDataFrame([(2,)], "id int")}
    sinks.export_parquet(tables, scratch)
    assert [r.id for r in spark.read.parquet(os.path.join(scratch, "b")).collect()] == [2]


def test_cluster_settings_scale_with_the_input():
    from orderlake.session import TARGET_PARTITION_BYTES, cluster_settings

    small = cluster_settings(10 * TARGET_PARTITION_BYTES, executor_cores=4, executors=10)
    big = cluster_settings(100 * 1024**4, executor_cores=8, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // TARGET_PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
