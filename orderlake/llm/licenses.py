"""Licence notices in files, by a positional index of rare licence words.

The index holds, for each notice template, the few of its words that the corpus
has least often, with their places.  A file's words are looked up there, and
places that agree on where a template would start select the candidates.  A
candidate counts if the template's key phrase stands there word for word and
enough of its other words stand near their places.  Related licences share key
phrases; at each of them the notice with the most words in place counts.

Short fixed phrases (``PHRASES``) are always found as written and label a file
by themselves.  Words are runs of ASCII letters, digits and all non-ASCII
characters, A-Z as lower case.  Null and empty texts have no words.  Only
``doc_id`` and ``text`` are read; repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import plain_words, slices, utf8

# Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Customary licence notices: label, mandatory key phrase, notice.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "either version 3 of the license", "gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2", "either version 2 of the license", "gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("lgpl-3", "either version 3 of the license", "gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl-2.1", "either version 2 1 of the license", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-2", "either version 2 of the license", "gnu lesser general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("lgpl-2", "either version 2 of the license", "gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("agpl-3", "either version 3 of the license", "gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "mozilla public license v 2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution 4", "this work is licensed under a creative commons attribution 4 0 international license"),
    # Identifier lines of source files.
    ("mit", "spdx license identifier mit", "spdx license identifier mit"),
    ("apache-2", "spdx license identifier apache 2", "spdx license identifier apache 2 0"),
    ("gpl-2", "spdx license identifier gpl 2", "spdx license identifier gpl 2 0"),
    ("gpl-3", "spdx license identifier gpl 3", "spdx license identifier gpl 3 0"),
    ("lgpl-3", "spdx license identifier lgpl 3", "spdx license identifier lgpl 3 0"),
    ("agpl-3", "spdx license identifier agpl 3", "spdx license identifier agpl 3 0"),
    ("mpl-2", "spdx license identifier mpl 2", "spdx license identifier mpl 2 0"),
    # Bare titles, as in headers and footers.
    ("mit", "mit license copyright", "mit license copyright c"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", "gnu general public license v3", "gnu general public license v3"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-2", "gnu general public license v2", "gnu general public license v2"),
    ("lgpl-3", "gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("lgpl-3", "gnu lesser general public license v3", "gnu lesser general public license v3"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1", "gnu lesser general public license version 2 1"),
    ("agpl-3", "gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("agpl-3", "gnu affero general public license v3", "gnu affero general public license v3"),
    ("mpl-2", "mozilla public license v 2", "mozilla public license v 2 0"),
    ("mpl-2", "mozilla public license version 2", "mozilla public license version 2 0"),
    ("cc-by", "creative commons attribution 4", "creative commons attribution 4 0 international license"),
)
RARE_WORDS = 4
# Rare words that must agree on a template's place, and the words it may be shifted by between them.
MIN_VOTES = 2
DRIFT = 3
MIN_SCORE = 0.6


def _starts(ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where ``phrase`` stands word for word."""
    at = np.flatnonzero(ids[: max(0, len(ids) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[ids[at + k] == word]
    return at


@dataclass
class NoticeIndex:
    """Word numbers of phrases and templates, and the places of each template's rare words."""

    vocabulary: dict[bytes, int]
    phrases: list[tuple[str, np.ndarray]]
    templates: list[tuple[str, np.ndarray, np.ndarray]]
    postings: dict[int, list[tuple[int, int]]]

    @classmethod
    def of(cls, document_counts: dict[bytes, int]) -> NoticeIndex:
        vocabulary: dict[bytes, int] = {}

        def numbers(text: str) -> np.ndarray:
            return np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in text.encode().split()])

        phrases = [(label, numbers(phrase)) for phrase, label in PHRASES.items()]
        templates = [(label, numbers(key), numbers(notice)) for label, key, notice in TEMPLATES]
        postings: dict[int, list[tuple[int, int]]] = {}
        words = {number: word for word, number in vocabulary.items()}
        for t, (_, _, notice) in enumerate(templates):
            rare = sorted(set(notice.tolist()), key=lambda n: (document_counts.get(words[n], 0), n))[:RARE_WORDS]
            for place, number in enumerate(notice.tolist()):
                if number in rare:
                    postings.setdefault(number, []).append((t, place))
        return cls(vocabulary, phrases, templates, postings)

    def notices(self, ids: np.ndarray) -> dict[str, float]:
        """Labels of the templates found among a file's words, with the share of words in place."""
        rare = np.flatnonzero(np.isin(ids, list(self.postings)))
        votes: dict[int, list[int]] = {}
        for at in rare.tolist():
            for t, place in self.postings[int(ids[at])]:
                votes.setdefault(t, []).append(at - place)
        best: dict[int, tuple[int, float, str]] = {}  # by place of the key phrase
        for t, begins in votes.items():
            label, key, notice = self.templates[t]
            begins.sort()
            agree = {a for a, b in zip(begins, begins[MIN_VOTES - 1 :], strict=False) if b - a <= DRIFT}
            for begin in sorted(agree):
                first = max(0, begin - DRIFT)
                around = ids[first : begin + len(notice) + DRIFT]
                keys = _starts(around, key)
                if len(keys):
                    near = np.isin(notice, around)
                    if near.mean() >= MIN_SCORE:
                        for place in (keys + first).tolist():
                            best[place] = max(best.get(place, (0, 0.0, "")), (int(near.sum()), float(near.mean()), label))
        found: dict[str, float] = {}
        for _, score, label in best.values():
            found[label] = max(found.get(label, 0.0), score)
        return found

    def scan(self, text: bytes) -> tuple:
        """(words, phrase places, first, last, phrase labels, all labels, score) of one file."""
        words = plain_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        if np.count_nonzero(ids) < 2:
            return len(words), 0, None, None, "", "", 0.0
        hits = [(label, _starts(ids, phrase)) for label, phrase in self.phrases]
        places = np.concatenate([at for _, at in hits])
        base = {label for label, at in hits if len(at)}
        notices = self.notices(ids)
        first, last = (int(places.min()), int(places.max())) if len(places) else (None, None)
        score = 1.0 if base else max(notices.values(), default=0.0)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | notices.keys())), score


def word_counts(docs: DataFrame) -> dict[bytes, int]:
    """Documents of the corpus that hold each licence word."""
    known = {w.encode() for _, _, notice in TEMPLATES for w in notice.split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(known, 0)
        for batch in slices(batches):
            for text in utf8(batch.column(0)):
                for word in known.intersection(plain_words(text)):
                    total[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    # one row per word of the templates
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each document.

    (doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score): ``n_base`` counts the places of fixed phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start, and ``labels`` adds the
    notices that the index finds.  The score is 1 for a fixed phrase, else the
    best notice's share of words in place.
    """
    index = NoticeIndex.of(word_counts(docs))
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [field.split()[0] for field in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = zip(*map(index.scan, utf8(batch.column(1))), strict=True)
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
