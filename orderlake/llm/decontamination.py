"""Benchmark decontamination: documents that contain test items, edited copies included.

Word n-grams of the test items seed the search.  Of every few neighbouring
n-grams of an item, the rarest one that the corpus holds is its seed, so a copied run of
``seed_words + SEED_GAP - 1`` words always holds a seed, however common the
passage is, and a shorter one does unless its neighbours are rarer.  Where a seed occurs in a document, Smith-Waterman alignment of the
item with the words around it gives the score: 1 for a full copy, less for each
replaced, added or missing word.

Items are indexed in blocks of bounded size, and each block is searched for in
all documents.  Words are compared without ASCII case and punctuation.  Items
with fewer than ``seed_words`` words, null or empty ones included, match
nothing; null and empty documents contain nothing.  Rows that repeat an
``item_id`` or ``doc_id`` are searched each and reported once per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import plain_words, slices, utf8

SEED_WORDS = 3
# One n-gram of this many neighbours is a seed.
SEED_GAP = 2
MIN_SCORE = 0.5
# Words of test items that are indexed, sent to the tasks and searched for at once.
BLOCK_WORDS = 500_000
# Alignment scores in half matches: a word that matches, one that does not, one added or missing.
MATCH, MISMATCH, GAP = 2, -1, -1
# Alignment cells held in memory at once.
CELLS = 1 << 20
# Seeds whose alignments start in the same stretch of this many words are aligned once.
STRETCH = 32


@dataclass
class ItemIndex:
    """Test items as word numbers, with the places of their seed n-grams."""

    ids: np.ndarray
    vocabulary: dict[bytes, int]
    words: np.ndarray  # all items end to end
    starts: np.ndarray  # first word of each item, and the end of the last one
    seed_words: int
    codes: np.ndarray  # n-grams, sorted
    places: np.ndarray  # where in ``words`` each of them starts

    @classmethod
    def of(cls, items: list[tuple[int, bytes]], seed_words: int) -> ItemIndex:
        texts = [plain_words(text) for _, text in items]
        vocabulary: dict[bytes, int] = {}
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for words in texts for w in words]
        starts = np.concatenate([[0], np.cumsum([len(w) for w in texts])]).astype(np.int64)
        index = cls(
            np.array([i for i, _ in items], np.int64), vocabulary, np.array(numbers, np.int64), starts, seed_words,
            np.array([], np.uint64), np.array([], np.int64),
        )
        item = np.repeat(np.arange(len(items)), np.diff(starts))
        places = np.arange(max(0, len(numbers) - seed_words + 1))
        places = places[item[places] == item[places + seed_words - 1]]
        return index.with_places(places)

    def with_places(self, places: np.ndarray) -> ItemIndex:
        codes = self.grams(self.words)[places]
        order = np.argsort(codes, kind="stable")
        return ItemIndex(self.ids, self.vocabulary, self.words, self.starts, self.seed_words, codes[order], places[order])

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """Code of the n-gram at each position; 0 where it holds a word that no item has."""
        n = max(0, len(numbers) - self.seed_words + 1)
        code, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for k in range(self.seed_words):
            part = numbers[k : k + n]
            code = code * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
            known &= part > 0
        return np.where(known, code, np.uint64(0))

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the texts, each followed by a 0, and where each text starts."""
        parts = []
        for text in texts:
            words = plain_words(text)
            parts.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)))
            parts.append(np.zeros(1, np.int64))
        starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts[::2]])]).astype(np.int64)
        return np.concatenate(parts), starts

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in the texts, position in the items) at which the same indexed n-gram starts."""
        codes = self.grams(numbers)
        at = np.flatnonzero(codes)
        low, high = (np.searchsorted(self.codes, codes[at], side=s) for s in ("left", "right"))
        found = high > low
        at, low, count = at[found], low[found], (high - low)[found]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.places[np.repeat(low, count) + offset]

    def matches(self, texts: list[bytes], min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, score) for every item that a text holds with ``min_score`` or more."""
        numbers, starts = self.read(texts)
        at, place = self.hits(numbers)
        item = np.searchsorted(self.starts, place, side="right") - 1
        text = np.searchsorted(starts, at, side="right") - 1
        stretch = (at - (place - self.starts[item])) // STRETCH
        text, item, stretch = np.unique(np.stack([text, item, stretch]), axis=1) if len(at) else (text, item, stretch)
        length = np.diff(self.starts)[item]
        slack = length // 2 + 1
        low = np.maximum(stretch * STRETCH - slack, starts[text])
        high = np.minimum((stretch + 1) * STRETCH + length + slack, starts[text + 1] - 1)
        score = np.zeros(len(text))
        by_length = np.argsort(length, kind="stable")
        while len(by_length):
            wide = int(length[by_length[0]])
            # items of similar length are aligned together, as many as fit
            alike = int(np.searchsorted(length[by_length], wide + wide // 4 + 1))
            rows = by_length[: max(1, min(alike, CELLS // (STRETCH + 3 * wide + 3)))]
            by_length = by_length[len(rows) :]
            score[rows] = self._align(numbers, item[rows], low[rows], high[rows]) / (MATCH * length[rows])
        good = score >= min_score
        if not good.any():
            return text[good], item[good], score[good]
        pair, row = np.unique(np.stack([text[good], item[good]]), axis=1, return_inverse=True)
        best = np.zeros(pair.shape[1])
        np.maximum.at(best, row.ravel(), score[good])
        return pair[0], pair[1], best

    def _align(self, numbers: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Best local alignment of each item with the words from ``low`` to ``high``."""
        column = np.arange(int((high - low).max()))
        place = low[:, None] + column
        region = np.where(place < high[:, None], numbers[np.minimum(place, len(numbers) - 1)], 0)
        cells = np.zeros((len(item), len(column) + 1), np.int32)
        best = np.zeros(len(item), np.int32)
        slope = GAP * np.arange(len(column) + 1, dtype=np.int32)
        length = np.diff(self.starts)[item]
        for k in range(int(length.max())):
            word = np.where(k < length, self.words[np.minimum(self.starts[item] + k, len(self.words) - 1)], -1)
            step = np.where(region == word[:, None], MATCH, MISMATCH)
            above = np.maximum(cells + GAP, 0)
            above[:, 1:] = np.maximum(above[:, 1:], cells[:, :-1] + step)
            # words added in the document: a running maximum with the gap cost taken out
            cells = np.maximum.accumulate(above - slope, axis=1) + slope
            best = np.maximum(best, cells.max(axis=1))
        return best


def _rarest(index: ItemIndex, docs: DataFrame) -> ItemIndex:
    """The index with the rarest n-gram of each stretch of neighbours, among those that the corpus has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.words) + 1, np.int64)
        for batch in slices(batches):
            total += np.bincount(index.hits(index.read(utf8(batch.column(0)))[0])[1], minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    seen = counted.toArrow()  # one row per n-gram of the block at most
    often = np.zeros(len(index.words) + 1, np.int64)
    often[seen["place"].to_numpy()] = seen["n"].to_numpy()
    often[often == 0] = np.iinfo(np.int64).max  # what no document holds finds nothing
    places = np.sort(index.places)
    item = np.searchsorted(index.starts, places, side="right") - 1
    kept = np.zeros(len(places), bool)
    for start in range(len(places)):
        window = np.arange(start, min(start + SEED_GAP, len(places)))
        window = window[item[window] == item[start]]
        if len(window) == SEED_GAP or start == 0 or item[start - 1] != item[start]:
            kept[window[np.argmin(often[places[window]])]] = True
    return index.with_places(places[kept])


def _indexes(docs: DataFrame, benchmark: DataFrame, seed_words: int) -> Iterator[ItemIndex]:
    """Indexes of the test items, one per block of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL")
    for item_id, text in rows.distinct().toLocalIterator():
        block.append((item_id, text.encode()))
        size += len(text) // 4 + 1
        if size >= BLOCK_WORDS:
            yield _rarest(ItemIndex.of(block, seed_words), docs)
            block, size = [], 0
    if block:
        yield _rarest(ItemIndex.of(block, seed_words), docs)


def leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, seed_words: int = SEED_WORDS) -> DataFrame:
    """Test items found in documents: one row (doc_id, item_id, score) per pair."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, score double"

    def search(index: ItemIndex) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                text, item, score = index.matches(utf8(batch.column(1)), min_score)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array(index.ids[item]), pa.array(score)],
                    ["doc_id", "item_id", "score"],
                )

        return texts.mapInArrow(scan, schema)

    found = [search(index) for index in _indexes(docs, benchmark, seed_words)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, seed_words: int = SEED_WORDS) -> DataFrame:
    """The documents that hold no test item, with all their columns."""

    def drop(rest: DataFrame, index: ItemIndex) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[index.matches(utf8(batch.column(batch.schema.get_field_index("text"))), min_score)[0]] = False
                yield batch.filter(pa.array(clean))

        return rest.mapInArrow(keep, rest.schema)

    return reduce(drop, _indexes(docs, benchmark, seed_words), docs)
