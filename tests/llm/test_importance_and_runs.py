"""Importance resampling and periodic runs against brute force over small made-up texts."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from zlib import crc32

import pytest

from orderlake.llm import importance, periodic_runs

SCHEMA = "doc_id long, text string, weight string, score int, runs string"


def _docs(spark, texts):
    # extra columns whose names the operators use themselves
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def _drawn(texts, target):
    found = [(i, *_features(t)) for i, t in texts]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in _features(x)[1])
    s_all, t_all = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for i, words, features in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in features)
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], 2**63 if r[0] is None else r[0], r[2]))
    for rank, row in enumerate(able[: len(able) * 5 // 100], 1):
        row[5] = rank
    return rows


def test_draw_matches_brute_force(spark):
    pick = random.Random(4)
    words = [f"w{k}É" for k in range(300)] + ["Same", "don't", "a-b"]
    texts = [(i, " ".join(pick.choices(words, k=pick.randrange(15, 60)))) for i in range(600)]
    texts += [(600, None), (601, ""), (602, "!?"), (603, "one"), (None, texts[3][1]), (9, texts[9][1]), (9, texts[8][1])]
    texts += [(700, " ".join(words * 40))]
    target = [" ".join(words[:80]), None, ""]
    found = importance.resample(_docs(spark, texts), _docs(spark, enumerate(target)))
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, _drawn(texts, target)))
    assert found.where("rank IS NOT NULL").count() > 20


def test_rows_that_repeat_the_last_drawn_id(spark):
    texts = [(5, "the same twenty words " * 5)] * 60
    found = importance.resample(_docs(spark, texts), _docs(spark, []))
    assert sorted(r.rank for r in found.collect() if r.rank) == [1, 2, 3]


def test_draw_from_empty_tables(spark):
    assert importance.resample(_docs(spark, []), _docs(spark, [])).count() == 0


@pytest.mark.parametrize("k", [1, 2, 50, 99, 100])
def test_kth_smallest_of_the_whole_long_range(spark, k):
    values = sorted([-(2**63), 2**63 - 1, *(random.Random(5).randrange(-(2**40), 2**40) for _ in range(90)), *[7] * 8])
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert importance.kth_smallest(rows, "v", k) == (values[k - 1], sum(v < values[k - 1] for v in values))


def _runs(words, min_length, min_repeats):
    """Every longest stretch per period, kept if no smaller period fits it."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        k = period
        while k < len(words):
            start = k - period
            while k < len(words) and words[k] == words[k - period]:
                k += 1
            stretch = words[start:k]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if len(stretch) >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, len(stretch), period))
            k += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _periodic_texts():
    pick = random.Random(6)
    for _ in range(300):
        words = [pick.choice("abcdef"[: pick.choice([1, 2, 6])]) for _ in range(pick.randrange(120))]
        if words and pick.random() < 0.7:
            start = pick.randrange(len(words))
            period = 1 + (len(words) - start) // pick.randrange(3, 9)
            words = [w if k < start else words[start + (k - start) % period] for k, w in enumerate(words)]
        yield words


@pytest.mark.parametrize(("min_length", "min_repeats"), [(2, 2), (6, 3)])
def test_automaton_finds_all_runs(min_length, min_repeats):
    for words in _periodic_texts():
        found = periodic_runs.stretch_runs(words, min_length, min_repeats)
        assert sorted(found, key=lambda run: (run[0], run[2])) == _runs(words, min_length, min_repeats)


def test_run_report_matches_brute_force(spark):
    texts = [(i, " \n".join(words)) for i, words in enumerate(_periodic_texts())]
    texts += [(None, None), (None, "x " * 30), (1, "x " * 30), (900, ""), (901, "É è " * 20 + "end " * 50_000)]
    expected = []
    for i, text in texts:
        words = (text or "").split()
        runs = [(0, 40, 2), (40, 50_000, 1)] if i == 901 else _runs(words, 24, 3)
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        milli = 1000 * most[1] // most[2] if runs else None
        expected.append((i, len(runs), *most, milli, *(sha256(x.encode()).hexdigest() for x in (lines, kept))))
    assert Counter(map(tuple, periodic_runs.run_report(_docs(spark, texts)).collect())) == Counter(expected)
    assert periodic_runs.run_report(_docs(spark, [])).count() == 0
