"""Toxicity, benchmark leaks, personal data and licences.  All texts are made up for the tests."""

import random
import re
import time
from zlib import crc32

import pyarrow as pa
import pytest

from orderlake.llm import decontamination, licenses, personal_data, toxicity

WORDS = [f"word{k}" for k in range(300)]


def _text(pick, n, *more):
    words = [pick.choice(WORDS) for _ in range(n)]
    for w in more:
        words.insert(pick.randrange(len(words)), w)
    return " ".join(words)


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    pick = random.Random(1)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        # most toxic texts also name one group, few clean ones do
        group = ["muslims"] if pick.random() < (0.8 if toxic else 0.05) else []
        rows.append((i, _text(pick, 60, *(["idiot", "scum"] if toxic else []), *group), int(toxic), 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where("doc_id < 450"))
    free = toxicity.train(docs, labels.where("doc_id < 450"), swap_penalty=0.0)
    found = {r.doc_id: r.score for r in toxicity.scores(docs, model).collect()}
    assert all((found[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(450, 600))
    neutral = b"muslims met today"
    assert model.score(neutral) < free.score(neutral) and model.score(neutral) < toxicity.THRESHOLD
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_toxicity_learns_words_of_few_documents():
    pick = random.Random(5)
    insults = [f"insult{k}" for k in range(10)]
    texts = [(_text(pick, 60, *(pick.sample(insults, 3) if i % 8 == 0 else [])), i % 8 == 0) for i in range(400)]
    hashes = [[crc32(w.encode()) for w in set(text.split())] for text, _ in texts[:300]]
    words = pa.array(hashes, pa.list_(pa.int64()))
    swapped = pa.array([[]] * 300, pa.list_(pa.int64()))
    assert max(sum(crc32(w.encode()) in h for h in hashes) for w in insults) < 20
    model = toxicity.fit(pa.table({"toxic": [int(t) for _, t in texts[:300]], "words": words, "swapped": swapped}))
    assert all((model.score(text.encode()) >= toxicity.THRESHOLD) == toxic for text, toxic in texts[300:])


def test_toxicity_without_examples_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some text"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, none)
    assert all(r.score < 0.01 for r in toxicity.scores(docs, model).collect())
    assert toxicity.without_toxic(docs, model).count() == 4
    assert toxicity.without_toxic(docs.limit(0), model).count() == 0


def test_a_copy_with_every_fourth_word_replaced_is_found_alone(spark):
    item = [f"w{k}" for k in range(40)]
    edited = " ".join("new" if k % 4 == 3 else w for k, w in enumerate(item))
    docs = spark.createDataFrame([(1, edited), (2, "nothing of the kind")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()] == [(1, 7)]


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    pick = random.Random(2)
    items = [(i, _text(pick, 30 + i)) for i in range(5)] + [(7, None), (8, ""), (9, "too short")]
    docs = [(i, _text(pick, 400)) for i in range(40)] + [(90, None), (91, ""), (92, "too short")]
    for i in range(5):
        docs.append((100 + i, f"{_text(pick, 50)}\n{items[i][1].upper()}. {_text(pick, 50)}"))
        edited = [w for k, w in enumerate(items[i][1].split()) if k % 9] + ["more"]
        docs.append((200 + i, f"{_text(pick, 3000)} {' '.join(edited)}"))
    schema = "doc_id long, text string, item_id int, score string"
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], schema)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.leaks(table, benchmark).collect()}
    assert found.keys() == {(100 * c + i, i) for c in (1, 2) for i in range(5)}
    assert all(found[100 + i, i] == 1 and 0.5 < found[200 + i, i] < 1 for i in range(5))
    clean = decontamination.without_leaks(table, benchmark)
    assert clean.columns == table.columns and clean.count() == 43
    assert decontamination.leaks(table, benchmark.limit(0)).count() == 0
    assert decontamination.leaks(table.limit(0), benchmark).count() == 0


def test_alignment_score_matches_plain_smith_waterman():
    pick = random.Random(3)
    for _ in range(40):
        item = [pick.choice("abcdef") for _ in range(pick.randrange(6, 14))]
        text = [pick.choice("abcdef") for _ in range(30)]
        index = decontamination.ItemIndex.of([(1, " ".join(item).encode())], 3)
        found = index.matches([" ".join(text).encode()], 0.0)[2]
        row, best = [0] * 31, 0
        for w in item:
            new = [0]
            for k, t in enumerate(text):
                new.append(max(0, row[k] + (2 if w == t else -1), row[k + 1] - 1, new[k] - 1))
            row, best = new, max(best, *new)
        assert not len(found) or found[0] == best / (2 * len(item))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d.isascii() and d.isdigit()]
            luhn = sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                yield (kind, *m.span())


def test_written_identifiers_match_plain_patterns():
    pick = random.Random(4)
    pieces = ["a", "b.c", "@", ".", "+", "1", "25", "0", "4111 1111 1111 1111", " ", "-", "(", ")", "é", "%", "١", "192.168.0.1", "+49 "]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(14)))
        assert personal_data.written_spans(text) == list(_plain(text)), text


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("mail jo.do [at] example [dot] com now", ["jo.do [at] example [dot] com"]),
        ("to jo dot do at mail dot example dot org.", ["jo dot do at mail dot example dot org"]),
        ("é call plus four nine five five five one two three four", ["plus four nine five five five one two three four"]),
        ("jо@exаmple.com", ["jо@exаmple.com"]),  # Cyrillic letters
        ("call plus 49 30 1234567", ["plus 49 30 1234567"]),
        ("card 4111 1111 1111 111 one", ["4111 1111 1111 111 one"]),
        ("host 192.168.0.one", ["192.168.0.one"]),
        ("write to jane at firm dot ch today", ["jane at firm dot ch"]),
        ("jane at example.com", ["jane at example.com"]),
        ("jane at firm [dot] dev", ["jane at firm [dot] dev"]),
        ("visit us at example.com or our office at example.com", []),
        ("at this point it was late, he was at home.Then we left at one point in time", []),
        ("ſix plus cİnco", []),
        ("look at the dot on the map at noon", []),
        ("one two three, four at five", []),
        ("staring at main.py line", []),
        ("server at one dot two dot three dot four", ["one dot two dot three dot four"]),
        ("a [dot] b [at] c [dot] dev", ["a [dot] b [at] c [dot] dev"]),
    ],
)
def test_disguised_identifiers(text, found):
    assert [text[start:end] for _, start, end in personal_data.spans(text)[1]] == found


@pytest.mark.parametrize("start", ["one", "jane at", "jane at firm", "jane at firm dot", "(", "plus", "a [dot]", "x at y.z"])
def test_long_white_space_takes_linear_time(start):
    begin = time.process_time()
    personal_data.spans(f"{start}{' ' * 1_000_000}dot com")
    personal_data.spans(f"{start} {'x' * 1_000_000} at y.z")
    assert time.process_time() - begin < 20


def test_personal_data_is_replaced(spark):
    rows = [(1, "to a@b.example or 10.0.0.1", 0), (2, None, None), (3, "", 0), (None, "+1 (555) 555-0100", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r.doc_id: (r.text, r.n_chars) for r in personal_data.without_personal_data(docs).collect()}
    assert found == {1: ("to [EMAIL] or [IP]", 18), 2: (None, None), 3: ("", 0), None: ("[PHONE]", 7)}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("title", "label"),
    [
        ("Creative Commons Attribution 4.0 International License", "cc-by"),
        ("License: GNU General Public License version 3", "gpl-3"),
        ("Mozilla Public License Version 2.0", "mpl-2"),
        ("GNU Lesser General Public License version 3", "lgpl-3"),
        ("GNU Affero General Public License v3", "agpl-3"),
        ("SPDX-License-Identifier: Apache-2.0", "apache-2"),
        ("// SPDX-License-Identifier: MIT", "mit"),
        ("MIT License\n\nCopyright (c) 2020 Jo", "mit"),
        ("Creative Commons Attribution-NonCommercial 4.0 International License", ""),
    ],
)
def test_bare_licence_titles(title, label):
    assert licenses.NoticeIndex.of({}).scan(title.encode())[5] == label


@pytest.mark.parametrize(
    ("kind", "version", "label"),
    [
        ("", "3", "gpl-3"), ("", "2", "gpl-2"), ("Lesser ", "3", "lgpl-3"), ("Lesser ", "2.1", "lgpl-2.1"),
        ("Library ", "2", "lgpl-2"), ("Affero ", "3", "agpl-3"),
    ],
)
def test_related_licences_are_told_apart(kind, version, label):
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    assert licenses.NoticeIndex.of({}).scan(notice.encode())[5] == label
    both = f"{notice} Some files differ. {notice.replace(kind + 'General', 'General')}" if kind != "" and version == "3" else notice
    assert licenses.NoticeIndex.of({}).scan(both.encode())[5] == ",".join(sorted({label, "gpl-3"} if both != notice else {label}))


def test_licences(spark):
    texts = [
        "x. Released under the MIT License.\nunder the mit-license",
        "Licensed under the Apache License, Version 2.0 (CC BY-NC 4.0)",
        "This work is licensed under the GNU General Public License, version 3.",
        "the license of the public under general version",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = [tuple(r)[1:7] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found[0] == (10, 2, 2, 6, "mit", "mit")
    assert found[1] == (13, 2, 3, 8, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert found[2][1:] == (0, None, None, "", "gpl-3")
    assert [f[1:] for f in found[3:]] == [(0, None, None, "", "")] * 3
