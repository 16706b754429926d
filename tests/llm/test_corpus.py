"""Source mix, search, token files, web archives and the corpus pipeline."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import udf

import corpus_pipeline
from orderlake.llm import mixing, search, token_counts, warc
from orderlake.llm.files import run_folder


def test_budget_is_met_as_closely_as_any_subset_meets_it():
    pick = random.Random(1)
    for _ in range(200):
        lengths = np.array(pick.sample(range(1, 30), 4))
        counts = np.array([pick.randrange(1, 4) for _ in lengths])
        budget = pick.randrange(int((lengths * counts).sum()) + 1)
        sums = {sum(n * length for n, length in zip(c, lengths)) for c in itertools.product(*(range(n + 1) for n in counts))}
        chosen = mixing.fit_budget(lengths, counts, budget)
        assert (chosen <= counts).all() and (chosen >= 0).all()
        assert (chosen * lengths).sum() == max(s for s in sums if s <= budget)


def test_mix_meets_targets_and_reruns_agree(spark):
    pick = random.Random(2)
    sources = ["b", "a", None, "c", "d"]
    rows = [(i, " ".join("w" * pick.randrange(60)), sources[min(4, i % 9)], "x") for i in range(900)]
    rows += [(900, None, "a", "x"), (901, "", "empty", "x"), (5, "w w", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = [tuple(r) for r in mixing.mix(docs).collect()]
    assert sorted(mixed, key=repr) == sorted((tuple(r) for r in mixing.mix(docs.repartition(7)).collect()), key=repr)
    assert len(mixed) == len(rows)
    sizes, goals, taken = Counter(), {}, Counter()
    for _, source, size, source_size, target, copies in mixed:
        sizes[source] += size
        taken[source] += size * copies
        goals[source] = (source_size, target)
        assert 0 <= copies <= 3
    assert all(goals[s][0] == sizes[s] and abs(goals[s][1] - taken[s]) <= 1 for s in goals)
    assert sum(t for _, t in goals.values()) == pytest.approx(sum(sizes.values()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_corpus_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i % 50, " ".join([f"w{i}"] * (1 + i % 7)), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, wanted = Counter(), Counter()
    for r in mixing.mix(docs).collect():
        wanted[r.doc_id, r.source, r.size] += r.copies
    for r in mixing.mixed_corpus(docs).collect():
        assert tuple(r) in rows
        taken[r.doc_id, r.source, len(r.text.split())] += 1
    assert taken == wanted and any(i is None for i, _, _ in taken)


def test_search_matches_brute_force(spark):
    pick = random.Random(3)
    texts = [(i, " ".join(f"t{int(pick.expovariate(0.1))}" for _ in range(pick.randrange(1, 40)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, texts[0][1]), (303, texts[0][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame([(i, t) for i, t in texts if i % 20 == 0], "query_id long, text string")
    found: dict = {}
    for r in search.top_documents(queries, docs, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.doc_id)
    bags = {i: Counter((t or "").split()) for i, t in texts}
    holds = Counter(w for bag in bags.values() for w in bag)
    mean = sum(bag.total() for bag in bags.values()) / len(bags)

    def score(query, bag):
        return sum(
            n * math.log1p((len(bags) - holds[w] + 0.5) / (holds[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / mean))
            for w, n in query.items() if w in bag
        )

    for i, text in texts:
        if i % 20 == 0 and text:
            ranked = sorted((-round(score(bags[i], bag), 6), j) for j, bag in bags.items())
            assert found[i] == [j for s, j in ranked if s < 0][:7]
    assert set(found) == {i for i, t in texts if i % 20 == 0 and t}


def test_search_reads_each_text_once_for_any_number_of_query_groups(spark, monkeypatch):
    pick = random.Random(4)
    read = spark.sparkContext.accumulator(0)

    @udf("string")
    def noted(text):
        read.add(1)
        return text

    rows = [(i, " ".join(f"{'ab'[i % 2]}{int(pick.expovariate(0.1))}" for _ in range(30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame([r for r in rows if r[0] % 20 < 2], "query_id long, text string")
    whole = search.top_documents(queries, docs, 5).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(search, "GROUP_TERMS", 300)
    found = search.top_documents(queries, docs.withColumn("text", noted("text")), 5).orderBy("query_id", "rank").collect()
    assert found == whole and len(found) == 200
    assert read.value == len(rows)


def test_search_with_nothing_to_find(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "doc_id long, text string")
    queries = texts.withColumnRenamed("doc_id", "query_id")
    assert search.top_documents(queries.where("query_id > 1"), texts).count() == 0
    assert search.top_documents(queries, texts.limit(0)).count() == 0
    assert search.top_documents(queries.limit(0), texts).count() == 0
    assert [r.doc_id for r in search.top_documents(queries, texts).collect()] == [1]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files_give_their_lengths_back(spark, scratch, block):
    files = {"a": [[5, 5], [], [1] * 9, [2]], "b": [[7]], "c": [], "d": [[], [3] * 4]}
    rows = []
    for name, docs in files.items():
        ids = [t for doc in docs for t in [*doc, 0]]
        ids = ids[:-1] if name == "b" else ids  # no separator at the end
        path = os.path.join(scratch, name)
        np.array(ids, "<u2").tofile(path)
        rows.append((path, len(ids)))
    found: dict = {name: [] for name in files}
    counted = token_counts.count_tokens(spark.createDataFrame(rows, "path string, tokens long"), 0, block_tokens=block)
    for r in counted.orderBy("path", "document").collect():
        assert r.document == len(found[os.path.basename(r.path)])
        found[os.path.basename(r.path)].append(r.n_tokens)
    assert found == {name: [len(doc) for doc in docs] for name, docs in files.items()}


def test_every_document_gets_its_own_token_count(spark):
    from tokenizers import Tokenizer

    tokenizers = os.environ["TOKENIZER_DIR"]
    texts = [(i, f"Order {i} " + "was shipped, wasn't it?\n" * i) for i in range(40)]
    texts += [(40, None), (41, ""), (None, "no id"), (7, "the same id again"), (42, "<|endoftext|>"), (43, "word " * 100_000)]
    table = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, tokens int").repartition(3)
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with run_folder(spark, "test") as folder:
        found = [tuple(r) for r in token_counts.document_tokens(table, folder, ranks).collect()]
        assert token_counts.document_tokens(table.limit(0), folder, ranks).count() == 0
    direct = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    direct.encode_special_tokens = True
    expected = [(i, len(direct.encode(text or "", add_special_tokens=False).ids)) for i, text in texts]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_web_archives_give_pages_back(spark):
    long, other = "<p>é</p>" * 40, "<html>" + "x" * 200
    pages = [(3, "http://a.example/", long), (1, None, long), (2, "u v", "short"), (4, "x", "short"), (5, "x", None), (6, "x", ""), (2**53 + 1, "x", long), (7, "x", other)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    with run_folder(spark, "test") as folder:
        found = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, folder)).collect()}
        assert warc.read_archives(warc.write_archives(table.limit(0), folder)).count() == 0
    assert {i: r.refers_to for i, r in found.items()} == {p[0]: 1 if p[0] in (3, 2**53 + 1) else None for p in pages}
    assert all(found[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)


def test_damaged_records_are_refused():
    record = warc.to_record(1, "http://a.example/", b"payload", "0" * 64, None)
    with pytest.raises(ValueError, match="payload"):
        warc.from_record(record)
    with pytest.raises(ValueError, match="length"):
        warc.from_record(record[:-5])


def test_pipeline_runs_on_odd_rows(spark, odd, scratch):
    docs = corpus_pipeline.run(spark, odd, os.path.join(scratch, "corpus"))
    first = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert docs.columns == first.columns and 0 < docs.count()
