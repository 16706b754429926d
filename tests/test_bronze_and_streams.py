"""Bronze landing, validation and change detection against plain-Python versions; streaming laws."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderlake.functions import json_content
from orderlake.operators import bronze, staging
from orderlake.plans.ingest import run_daily_ingest
from orderlake.sources.schemas import ORDER_DOC, PAYLOAD_TABLE
from orderlake.sources.tables import ExtractTables
from tests import docs
from tests.frames import diff_rows, spark_rows


def _canonical(text):
    """Parsed JSON object or None, with numbers compared by value."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None

    def norm(x):
        if isinstance(x, dict):
            return {k: norm(x[k]) for k in sorted(x)}
        if isinstance(x, list):
            return [norm(i) for i in x]
        if isinstance(x, float) and x.is_integer():
            return int(x)
        return x

    return json.dumps(norm(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def payloads(spark, data_root):
    return ExtractTables(spark, os.path.join(data_root, "sf0.01")).payloads


def test_parse_quarantine_counts_match_python(payloads):
    pdf = payloads.toPandas()
    pdf["state"] = [
        "failed" if d is None else ("parsed" if _canonical(d) is not None else "unparsed") for d in pdf["data"]
    ]
    want = pdf.groupby(["doctype", "batchid"]).agg(
        fetched=("state", "size"),
        failed=("state", lambda s: (s == "failed").sum()),
        unparsed=("state", lambda s: (s == "unparsed").sum()),
        parsed=("state", lambda s: (s == "parsed").sum()),
        with_error=("fetch_error", lambda s: s.notna().sum()),
    )
    want = [(a, b, *map(int, r)) for (a, b), r in want.iterrows()]
    assert diff_rows(spark_rows(bronze.payload_parse_quarantine(payloads)), want) is None


def test_bronze_rows_and_hash_classes_match_python(payloads):
    pdf = payloads.toPandas()
    pdf["canon"] = [_canonical(d) for d in pdf["data"]]
    valid = pdf[pdf["canon"].notna()]
    want = valid.drop_duplicates(["doctype", "doc_name", "batchid", "canon"])
    got = bronze.bronze_envelope_load(payloads).toPandas()
    assert len(got) == len(want)
    got["canon"] = [_canonical(d) for d in got["data"]]
    # md5 equal exactly when content is equal
    assert got.groupby("md5")["canon"].nunique().max() == 1
    assert got.groupby("canon")["md5"].nunique().max() == 1
    assert set(got["md5"].str.len()) == {32}


def test_change_detection_matches_python(payloads):
    pdf = payloads.toPandas()
    pdf["canon"] = [_canonical(d) for d in pdf["data"]]
    valid = pdf[pdf["canon"].notna()]
    want = []
    for doctype, g in valid.groupby("doctype"):
        batches = g[["batchid", "creationdate"]].drop_duplicates().sort_values(["creationdate", "batchid"])
        prev = set()
        for _, b in batches.iterrows():
            cur = set(map(tuple, g[g.batchid == b.batchid][["doc_name", "canon"]].values))
            added, removed = len(cur - prev), len(prev - cur)
            want.append((doctype, b.batchid, b.creationdate, added, removed, added + removed > 0))
            prev = cur
    got = spark_rows(bronze.bronze_change_detect(bronze.bronze_envelope_load(payloads)))
    assert diff_rows(got, want) is None


def test_unparsed_count_of_the_newest_batch(payloads):
    pdf = payloads.filter(F.col("doctype") == "Sales Order").toPandas()
    newest = pdf[pdf.islatest].sort_values(["creationdate", "batchid"]).iloc[-1].batchid
    batch = pdf[pdf.batchid == newest]
    want = sum(1 for d in batch.data if d is not None and _canonical(d) is None)
    assert bronze.unparsed_count(payloads, "Sales Order").first().unparsed == want


def test_reloading_a_batch_changes_nothing(payloads):
    once = bronze.bronze_envelope_load(payloads)
    twice = bronze.bronze_envelope_load(payloads.unionByName(payloads))
    assert diff_rows(spark_rows(twice), spark_rows(once)) is None


def test_exactly_one_json_object_counts_as_parsed(spark):
    texts = ['{"a":1}', '{"a":1}\n', ' {}', '{"a":1} {"b":2}', '{"a":1}xx}', '{"a":1},{"b":2}', '{"a":1}] [1', "[]", "null", '"x"', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    parsed = {r.i for r in rows.filter(json_content.is_json_object("data")).collect()}
    assert parsed == {0, 1, 2}


def test_numbers_compare_by_value(spark):
    same = ['{"a":100,"b":"5.0,"}', '{"b":"5.0,","a":1e2}', '{"a":100.0,"b":"5.0,"}', '{"a":1E+2,"b":"5.0,"}']
    rows = spark.createDataFrame([(t,) for t in [*same, '{"a":100,"b":"5,"}']], "data string")
    hashes = [r[0] for r in rows.select(json_content.content_md5("data")).collect()]
    assert len(set(hashes[:4])) == 1 and hashes[4] != hashes[0]


def test_mistyped_payload_values_become_null(spark):
    """Documents made up for this test, with numbers, objects and text in the wrong fields."""
    docs = {
        "right": {"name": "A", "customer": "C", "grand_total": 1e2, "items": [{"item_code": "I", "qty": 2}]},
        "wrong": {"name": "B", "customer": 12, "company": {"x": 1}, "grand_total": "7", "items": [{"item_code": 5, "qty": "2"}, 3]},
        "no list": {"name": "C", "items": {"item_code": "I"}},
    }
    rows = [(i, "Sales Order", k, "b", "2026-01-01", True, json.dumps(d), None) for i, (k, d) in enumerate(docs.items())]
    payloads = spark.createDataFrame(rows, PAYLOAD_TABLE)
    got = {r.name: r for r in bronze.documents_from_payloads(payloads, ORDER_DOC).collect()}
    right, wrong = got["A"], got["B"]
    assert (right.customer, right.grand_total, right["items"][0].item_code, right["items"][0].qty) == ("C", 100.0, "I", 2.0)
    assert (wrong.customer, wrong.company, wrong.grand_total) == (None, None, None)
    assert (wrong["items"][0].item_code, wrong["items"][0].qty, wrong["items"][1]) == (None, None, None)
    assert got["C"]["items"] is None


def test_a_run_after_missed_days_compares_with_the_batch_before(spark, scratch):
    """A made-up customer changes on the second day and back on the third; another one has no name."""
    days = [f"2026-06-2{d} 02:00:00" for d in range(4)]
    texts = ['{"name":"A"}', '{"name":"B"}', '{"name":"A"}', '{"name":"A"}']
    rows = [(k, "Customer", name, f"b{k}", days[k], k > 1, text, None) for k, text in enumerate(texts) for name in ("A", None)]
    payloads = spark.createDataFrame(rows, PAYLOAD_TABLE)
    truth = {r.batchid: r.changed for r in bronze.bronze_change_detect(bronze.bronze_envelope_load(payloads)).collect()}
    assert truth == {"b0": True, "b1": True, "b2": True, "b3": False}
    for day in (0, 2, 3, 1):
        seen = payloads.filter(F.col("creationdate") <= days[day])
        (row,) = run_daily_ingest(spark, seen, scratch, f"b{day}").collect()
        assert row.changed == truth[f"b{day}"], day
    assert {r.batchid for r in spark.read.parquet(os.path.join(scratch, "bronze")).collect()} == {"b0", "b1", "b2"}
