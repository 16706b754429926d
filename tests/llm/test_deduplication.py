"""Near duplicates, components and repeated passages against brute force."""

import random
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import components, repeated_passages, simhash

SCHEMA = "doc_id long, text string, fingerprint string, component int"


def _docs(spark, texts):
    # extra columns whose names the operators use themselves
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def _groups(prints, max_bits):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    pick = random.Random(1)
    words = [f"w{k}É" for k in range(400)]
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two")]
    for i in range(6, 60, 3):
        base = [pick.choice(words) for _ in range(300)]
        edited = base[:150] + ["new"] + base[151:]
        texts += [(i, " ".join(base)), (i + 1, "  ".join(edited)), (i + 2, " ".join(base).upper().replace("É", "É"))]
    found = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = {i: _fingerprint(t) for i, t in texts}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == _groups(prints, 3)
    kept = simhash.keep_one_per_group(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "fingerprint", "component"]
    assert {r.doc_id for r in kept.collect()} == set(_groups(prints, 3).values())


@pytest.mark.parametrize("bucket_rows", [8, 4096])
def test_buckets_over_the_limit_lose_no_link(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    pick = random.Random(2)
    prints = {i: 0 for i in range(80)}
    for i in range(1, 80):  # a chain in which neighbours are near and the ends are far apart
        prints[i] = prints[i - 1] ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63))
    distinct = {p: i for i, p in reversed(prints.items())}
    rows = spark.createDataFrame([(i, p) for p, i in distinct.items()], "doc_id long, fingerprint long")
    found = {r.node: r.component for r in components.components(simhash._links(rows, 3)).collect()}
    assert set(found.values()) == {0} and len(found) == len(distinct) - 1


def test_components_of_paths_stars_and_loops(spark):
    links = [(1, 2), (3, 2), (4, 3), (9, 9), (10, 12), (12, 10), (11, 12), *((100, k) for k in range(101, 140))]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {2: 1, 3: 1, 4: 1, 11: 10, 12: 10} | dict.fromkeys(range(101, 140), 100)


@pytest.mark.parametrize("hot_docs", [2, 20])
def test_repeated_passages_match_brute_force(spark, monkeypatch, hot_docs):
    monkeypatch.setattr(repeated_passages, "HOT_DOCS", hot_docs)
    pick = random.Random(3)
    shared = [[f"s{k}w{j}" for j in range(k + 10)] for k in range(12)]
    texts = [(0, None), (1, ""), (2, "a b c")]
    for i in range(3, 60):
        parts = [[pick.choice("abcdefgh") for _ in range(20)] + pick.choice(shared) for _ in range(3)]
        texts.append((i, " \n".join(w for part in parts for w in part)))
    texts += [(60, texts[-1][1]), (61, texts[5][1] + " end")]
    first, expected = {}, {}
    for i, text in texts:
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                covered.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        expected[i] = (len(words), len(covered), sha256(kept.encode()).hexdigest(), kept)
    found = repeated_passages.remove_repeated(_docs(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0


def test_repeated_rows_are_one_document(spark):
    texts = [(7, "the same row"), (7, "the same row"), (8, "the same row")]
    assert [r.component_id for r in simhash.near_duplicates(_docs(spark, texts)).collect()] == [7, 7, 7]
    assert simhash.keep_one_per_group(_docs(spark, texts)).count() == 2
