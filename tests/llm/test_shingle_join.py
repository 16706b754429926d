"""Documents with similar shingle sets against brute force over small made-up texts."""

import random

import pytest

from orderlake.llm import shingle_join

SCHEMA = "doc_id long, text string, size string, component int"


def _docs(spark, texts):
    # extra columns whose names the operator uses itself
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def _set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def _expected(texts, percent=90):
    sets = [(i, _set(t)) for i, t in texts]
    group = {i: i for i, _ in sets}
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return sorted((i, len(s), group[i]) for i, s in sets)


def _near_copies(pick, texts, words, copies, most_edits):
    base = pick.choices(words, k=pick.randrange(40, 200))
    for _ in range(copies):
        copy = list(base)
        for _ in range(pick.randrange(most_edits)):
            copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
        texts.append((len(texts), " ".join(copy)))


@pytest.mark.parametrize("percent", [90, 60])
def test_groups_match_brute_force(spark, percent):
    pick = random.Random(7)
    words = [f"w{k}É" for k in range(300)]
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "One  two"), (7, "one one")]
    for _ in range(12):
        _near_copies(pick, texts, words, 12, 9)
    passage = " ".join(pick.choices(words, k=60))
    texts += [(len(texts) + k, passage + " " + " ".join(pick.choices(words, k=k // 2))) for k in range(40)]
    texts += [(len(texts) + k, texts[40][1].upper().replace("É", "É")) for k in range(3)]
    found = shingle_join.similar_documents(_docs(spark, texts), percent=percent)
    assert sorted(map(tuple, found.collect())) == _expected(texts, percent)


def test_a_large_group_of_near_copies(spark):
    pick = random.Random(8)
    texts = []
    _near_copies(pick, texts, [f"w{k}" for k in range(300)], 400, 25)
    pick.shuffle(texts)
    found = shingle_join.similar_documents(_docs(spark, texts))
    assert sorted(map(tuple, found.collect())) == _expected(texts)


def test_null_and_repeated_ids(spark):
    texts = [(None, "a b c d"), (3, "a b c d"), (5, "a b c d"), (5, "x y z"), (5, "x y z"), (9, "x y z"), (10, "p q r")]
    found = shingle_join.similar_documents(_docs(spark, texts)).collect()
    assert sorted(((r.doc_id or 0), r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 2, 0), (3, 2, 3), (5, 1, 3), (5, 1, 3), (5, 2, 3), (9, 1, 3), (10, 1, 10)
    ]


def test_empty_table(spark):
    assert shingle_join.similar_documents(_docs(spark, [])).count() == 0
