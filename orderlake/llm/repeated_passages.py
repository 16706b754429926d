"""Removes passages that an earlier document holds already.

A window of ``window_words`` consecutive words is repeated if the same words
also start in a document with a smaller ``doc_id``; every word under such a
window is removed.  Windows are judged on the texts as given.

Windows are compared by 64-bit hashes, in two steps that keep most of the
corpus out of the shuffle.  First each window names the smallest hash among its
``anchor_words``-word parts, its anchor.  Equal windows have equal anchors, and
neighbours mostly share theirs and form a run.  If all runs of an anchor hold
the same windows, as within a copied passage, the first document keeps its run
and the others lose theirs.  Only where runs of one anchor differ, as at the
ends of a passage, are their windows compared one by one.

A passage that many documents share would send all its rows to one task.  Such
hashes are found in a sample of ``SAMPLED_DOCS`` documents and spread over
``PARTS`` tasks each, whose findings are then combined.  The sample decides only
where rows are compared, never what is removed.

Words end at ASCII white space and are compared as written.  A null or empty
text has no words.  Rows that repeat a ``doc_id`` are judged each and never
against each other; rows without one keep all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, utf8
from orderlake.llm.word_hashes import FACTOR, WordHashes, sequence_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Anchors are even; in a document's list, an odd one marks runs that are removed whole.
EVEN = np.uint64(0xFFFFFFFFFFFFFFFE)
# A hash in HOT_DOCS of the sampled documents is spread over PARTS tasks.
SAMPLED_DOCS, HOT_DOCS, PARTS = 2000, 20, 256


class WindowReader:
    """Window and anchor hashes of texts."""

    def __init__(self, window_words: int, anchor_words: int) -> None:
        self.window, self.anchor, self.hashes = window_words, anchor_words, WordHashes()

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, window hash, anchor hash) of every window of the texts, in order."""
        sizes = np.array([len(words) for words in texts], np.int64)
        codes = self.hashes.codes([word for words in texts for word in words])
        text = np.repeat(np.arange(len(texts)), sizes)
        windows, parts = sequence_hashes(codes, self.window), sequence_hashes(codes, self.anchor) * FACTOR & EVEN
        anchors = parts[: len(windows)]
        for k in range(1, self.window - self.anchor + 1):
            anchors = np.minimum(anchors, parts[k : k + len(windows)])
        whole = text[: len(windows)] == text[self.window - 1 :][: len(windows)]
        return text[: len(windows)][whole], windows.view(np.int64)[whole], anchors.view(np.int64)[whole]

    def read_each(self, texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window hashes, anchor hashes) of each text."""
        text, windows, anchors = self.read(texts)
        for start, end in pairwise(np.searchsorted(text, np.arange(len(texts) + 1))):
            yield windows[start:end], anchors[start:end]


def _hot_hashes(texts: DataFrame, window_words: int, anchor_words: int) -> np.ndarray:
    """Window and anchor hashes that about one in a hundred documents holds, sorted.

    They are at most as many as a twentieth of the hashes in the sample.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WindowReader(window_words, anchor_words)
        for batch in slices(batches):
            for windows, anchors in reader.read_each([t.split() for t in utf8(batch.column(1))]):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([windows, anchors])))], ["key"])

    sample = texts.sample(min(1.0, SAMPLED_DOCS / max(1, texts.count())), seed=1)
    hot = sample.mapInArrow(read, "key long").groupBy("key").count().where(F.col("count") >= HOT_DOCS).select("key")
    return np.sort(hot.toArrow()["key"].to_numpy())


def _parts(keys: np.ndarray, doc_ids: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """0 for a hash compared in one task, else the document's part of a hot one."""
    if not len(hot):
        return np.zeros(len(keys), np.int32)
    is_hot = hot[np.minimum(np.searchsorted(hot, keys), len(hot) - 1)] == keys
    return np.where(is_hot, 1 + doc_ids % PARTS, 0).astype(np.int32)


def _with_extremes(rows: DataFrame, key: str, extremes: dict[str, tuple[Callable[[str], Column], str]]) -> DataFrame:
    """``rows`` (key, part, ...) with the least or greatest values among all rows of their key."""
    # the join below asks for known keys on one side; asked for on both, one shuffle serves both
    placed = rows.where(F.col(key).isNotNull()).repartition(key, "part")
    same_part = Window.partitionBy(key, "part")
    found = placed.select("*", *[pick(column).over(same_part).alias(name) for name, (pick, column) in extremes.items()])
    # "split" repeats "part": a filter on "part" itself would move below the shuffle, and the texts would be read again
    parts = placed.groupBy(key, "part").agg(
        F.max("part").alias("split"), *[pick(column).alias(name) for name, (pick, column) in extremes.items()]
    )
    whole = parts.where("split > 0").groupBy(F.col(key).alias("_key")).agg(
        *[pick(name).alias(f"_{name}") for name, (pick, _) in extremes.items()]
    )
    # one row per hot hash
    return found.join(F.broadcast(whole), F.col(key) == F.col("_key"), "left").select(
        "doc_id", key, *[F.coalesce(f"_{name}", name).alias(name) for name in extremes]
    )


def remove_repeated(docs: DataFrame, window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """What is left of each document: (doc_id, n_words, n_removed, kept_sha256, kept).

    ``kept`` holds the words left, joined by one space.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    hot = _hot_hashes(known, window_words, anchor_words)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WindowReader(window_words, anchor_words)
        for batch in slices(batches):
            text, window, anchor = reader.read([t.split() for t in utf8(batch.column(1))])
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            starts = np.flatnonzero(new)
            run = np.add.reduceat(window, starts) if len(starts) else window
            ids, anchor = batch.column(0).to_numpy()[text[new]], anchor[new]
            columns = [ids, anchor, _parts(anchor, ids, hot), run]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "anchor", "part", "run"])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WindowReader(window_words, anchor_words)
        for batch in slices(batches):
            lists = batch.column(2)
            compared = [k for k in range(batch.num_rows) if lists[k].is_valid and (lists[k].values.to_numpy() & 1 == 0).any()]
            batch = batch.take(pa.array(compared, pa.int64()))
            text, window, anchor = reader.read([t.split() for t in utf8(batch.column(1))])
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            kept = np.zeros(len(text), bool)
            for k, (start, end) in enumerate(pairwise(ends)):
                kept[start:end] = np.isin(anchor[start:end], batch.column(2)[k].values.to_numpy())
            ids, window = batch.column(0).to_numpy()[text[kept]], window[kept]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, window, _parts(window, ids, hot))], ["doc_id", "window", "part"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WindowReader(window_words, anchor_words)
        for batch in slices(batches):
            rows, texts = [], [t.split() for t in utf8(batch.column(1))]
            hashes = reader.read_each([words for words, anchors in zip(texts, batch.column(2), strict=True) if anchors.is_valid])
            for words, anchors, windows in zip(texts, batch.column(2), batch.column(3), strict=True):
                kept = words
                if anchors.is_valid:
                    window, anchor = next(hashes)
                    repeated = np.isin(anchor | 1, anchors.values.to_numpy())
                    if windows.is_valid:
                        repeated |= np.isin(window, windows.values.to_numpy())
                    covered = np.zeros(len(words) + 1, np.int64)
                    at = np.flatnonzero(repeated)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window_words, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), sha256(left).hexdigest(), left))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            columns[3] = columns[3].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    runs = _with_extremes(
        known.mapInArrow(find_runs, "doc_id long, anchor long, part int, run long"),
        "anchor",
        {"first": (F.min, "doc_id"), "last": (F.max, "doc_id"), "low": (F.min, "run"), "high": (F.max, "run")},
    ).withColumn("same", F.col("low") == F.col("high"))
    shared = runs.where("first < last AND (NOT same OR doc_id > first)")
    # a document's own anchors and windows are as many as its words at most
    shared = shared.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.col("anchor").bitwiseOR(F.col("same").cast("long"))).alias("anchors")
    )
    # both uses of this join read the same shuffled texts
    marked = texts.join(shared, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "anchors")
    windows = marked.mapInArrow(find_windows, "doc_id long, window long, part int")
    later = _with_extremes(windows, "window", {"first": (F.min, "doc_id")}).where("doc_id > first")
    later = later.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("window").alias("windows"))
    return marked.join(later, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "anchors", "windows").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    )
