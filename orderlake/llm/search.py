"""Exact BM25 top-k search over a corpus.

Every text is split into words once; the counts of its words are stored and
then read for each group of queries.  Document frequencies and the mean length
come from the whole corpus, so scores do not depend on how it is split.  Words
are told apart by 64-bit hashes.

Documents are indexed slice by slice where they are read.  A query's rarer
terms are scored from their postings.  Terms that many queries and documents
hold are kept as dense columns and added by matrix products in single
precision; whatever may be among the k best by that is scored again in full.
Queries and documents are put in order by topic (in practice, mostly by
language), as texts of one topic share their frequent words; this changes the
work, not the results.  Within a slice, documents of one topic and similar
length stand in blocks, and each dense column has a block maximum.  These maxima bound what a document of a block can
score; blocks that cannot reach a query's k-th best score so far are skipped.
Each task returns its own k best, which are merged exactly.  A small part of the
corpus is searched first, and its k-th best scores bound what later tasks return.

Queries are sent to the tasks in groups of bounded size, each of which searches
the whole corpus, so the work grows with queries times documents.  A repeated
query word counts each time.  Equal scores rank by ``doc_id``.  Null and empty
documents match nothing, and null and empty queries find nothing; only scores
above 0 count.  Repeated rows are found each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import plain_words, slices, stored, utf8
from orderlake.llm.word_hashes import WordHashes

K1, B = 1.2, 0.75
# Distinct words, summed over the queries sent out together, and queries scored at once.
GROUP_TERMS = 1 << 22
SCORED = 512
# Documents and postings indexed at once.
SLICE_DOCS = 8192
SLICE_TERMS = 1 << 22
BLOCK_DOCS = 128
# A term is a dense column if more than one of this many pairs of query and document share it.
DENSE = 400
MAX_DENSE = 1024
# The corpus is searched in parts: every 16th partition, then every 4th, then the rest.
PARTS = (16, 4, 1)
# Topics at most, the frequent terms that tell them apart, and the queries that they are learned from.
TOPICS = 8
TOPIC_TERMS = 512
TOPIC_QUERIES = 4096
# Postings scored at once: their arrays fit a processor's cache.
SCORED_TERMS = 1 << 17
# Scores are rounded to six digits, so those this close may be equal.
CLOSE = 2e-6
# Twice the share by which a sum of MAX_DENSE products in single precision can be off.
ROUGH = 2 * (MAX_DENSE + 4) * 2.0**-24


def _expand(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``low[i], low[i] + 1, ...`` for ``count[i]`` numbers each, end to end."""
    return np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


def _word_counts(texts: DataFrame) -> DataFrame:
    """(id, text) as (id, length, terms, counts): the hashes of its distinct words and how often each stands there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            lengths, terms, counts = [], [], []
            for text in utf8(batch.column(1)):
                codes = hashes.codes(plain_words(text))
                term, n = np.unique(codes, return_counts=True)
                lengths.append(len(codes))
                terms.append(term.tobytes())
                counts.append(n.astype(np.int32).tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "counts"])

    return texts.mapInArrow(count, "id long, length long, terms binary, counts binary")


@dataclass
class Topics:
    """Groups of texts, such as languages, that share frequent words: one direction per topic."""

    terms: np.ndarray
    centres: np.ndarray

    @classmethod
    def learn(cls, terms: np.ndarray, held: np.ndarray) -> Topics:
        """From a table of texts and the terms they hold: each topic starts from the commonest word of the texts left."""
        left, starts = np.ones(len(held), bool), []
        while len(starts) < TOPICS and left.sum() * 50 > len(held) and held[left].any():
            word = held[:, held[left].sum(axis=0).argmax()] > 0
            starts.append(held[left & word].mean(axis=0))
            left &= ~word
        topics = cls(terms, np.array(starts, np.float32).reshape(len(starts), len(terms)))
        for _ in range(5):
            topic = topics.of(held)
            means = [held[topic == t].mean(axis=0) for t in np.unique(topic)] if starts else []
            topics = cls(terms, np.array(means, np.float32).reshape(len(means), len(terms)))
        return topics

    def of(self, held: np.ndarray) -> np.ndarray:
        """The nearest topic of each text."""
        if len(self.centres) < 2:
            return np.zeros(len(held), np.int64)
        return (held @ (self.centres / np.linalg.norm(self.centres, axis=1, keepdims=True).clip(1e-9)).T).argmax(axis=1)


@dataclass
class Postings:
    """The words of some documents, sorted by term."""

    ids: np.ndarray
    lengths: np.ndarray
    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Postings:
        ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        terms = batch.column(2).to_pylist()
        term = np.frombuffer(b"".join(terms), np.uint64)
        count = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int32)
        doc = np.repeat(np.arange(len(ids)), [len(t) // 8 for t in terms])
        order = np.argsort(term)
        return cls(ids, lengths, term[order], doc[order], count[order])

    def places(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term begin, and how many there are."""
        low = np.searchsorted(self.term, vocabulary)
        return low, np.searchsorted(self.term, vocabulary, "right") - low

    def by_topic(self, topics: Topics) -> Postings:
        """The same documents, numbered by topic and length."""
        low, count = self.places(topics.terms)
        held = np.zeros((len(self.ids), len(topics.terms)), np.float32)
        held[self.doc[_expand(low, count)], np.repeat(np.arange(len(low)), count)] = 1
        order = np.lexsort([self.lengths, topics.of(held)])
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        return Postings(self.ids[order], self.lengths[order], self.term, number[self.doc], self.count)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, min(SLICE_DOCS, SLICE_TERMS * 8 * batch.num_rows // max(1, batch.column(2).nbytes)))
        for start in range(0, batch.num_rows, step):
            yield Postings.of(batch.slice(start, step))


@dataclass
class Queries:
    """A group of queries as (term, weight) entries; those of query i start at ``first[i]``.  Queries stand by topic."""

    ids: np.ndarray
    first: np.ndarray
    vocabulary: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    topics: Topics
    ends: np.ndarray  # where each topic's queries end
    mean_length: float = 1.0

    @classmethod
    def of(cls, rows: list[tuple[int, bytes, bytes]]) -> Queries:
        words, term = np.unique(np.frombuffer(b"".join(t for _, t, _ in rows), np.uint64), return_inverse=True)
        sizes = np.array([len(t) // 8 for _, t, _ in rows])
        frequent = np.sort(np.argsort(-np.bincount(term, minlength=len(words)), kind="stable")[:TOPIC_TERMS])
        column = np.full(len(words), -1)
        column[frequent] = np.arange(len(frequent))
        first = np.cumsum([0, *sizes])

        def held(start: int, stop: int) -> np.ndarray:
            table = np.zeros((stop - start, len(frequent)), np.float32)
            place = column[term[first[start] : first[stop]]]
            table[np.repeat(np.arange(stop - start), sizes[start:stop])[place >= 0], place[place >= 0]] = 1
            return table

        topics = Topics.learn(words[frequent], held(0, min(len(rows), TOPIC_QUERIES)))
        topic = np.concatenate([topics.of(held(a, min(len(rows), a + TOPIC_QUERIES))) for a in range(0, len(rows), TOPIC_QUERIES)])
        order = np.argsort(topic, kind="stable")
        entry = _expand(first[order], sizes[order])
        weight = np.frombuffer(b"".join(c for _, _, c in rows), np.int32)[entry].astype(float)
        ids = np.array([i for i, _, _ in rows], np.int64)[order]
        return cls(ids, np.cumsum([0, *sizes[order]]), words, term[entry].astype(np.int32), weight, topics, np.cumsum(np.bincount(topic)))

    def search(self, docs: Postings, floor: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, document, score) of all that may be among the k best; ``floor`` is each query's k-th score so far."""
        n = len(docs.ids)
        score = docs.count * (K1 + 1) / (docs.count + K1 * (1 - B + B * docs.lengths[docs.doc] / self.mean_length))
        low, spread = docs.places(self.vocabulary)
        for begin, end in pairwise([0, *self.ends]):
            if begin < end:
                yield from self._search_topic(begin, end, docs.doc, score, low, spread, n, floor, k)

    def _search_topic(
        self, begin: int, end: int, doc: np.ndarray, score: np.ndarray, low: np.ndarray, spread: np.ndarray, n: int, floor: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same for the queries from ``begin`` to ``end`` over ``n`` documents, by their postings."""
        blocks = -(-n // BLOCK_DOCS)
        width = blocks * BLOCK_DOCS
        # terms that many queries of the topic and many documents hold
        asked = np.bincount(self.term[self.first[begin] : self.first[end]], minlength=len(self.vocabulary))
        shared = asked * spread
        common = np.flatnonzero(shared > (end - begin) * n / DENSE)
        common = common[np.argsort(-shared[common], kind="stable")[:MAX_DENSE]]
        column = np.full(len(self.vocabulary), -1)
        column[common] = np.arange(len(common))
        dense = np.zeros((width, len(common)))
        found = _expand(low[common], spread[common])
        dense[doc[found], np.repeat(np.arange(len(common)), spread[common])] = score[found]
        rough = dense.astype(np.float32)
        maxima = rough.reshape(blocks, BLOCK_DOCS, len(common)).max(axis=1)
        for start in range(begin, end, SCORED):
            first = self.first[start : min(end, start + SCORED) + 1]
            size = len(first) - 1
            query = np.repeat(np.arange(size), np.diff(first))
            asked, weight = self.term[first[0] : first[-1]], self.weight[first[0] : first[-1]]
            place = column[asked]
            weights = np.zeros((size, len(common)))
            weights[query[place >= 0], place[place >= 0]] = weight[place >= 0]
            rare = np.flatnonzero((place < 0) & (spread[asked] > 0))
            total = _from_postings(query[rare], low[asked[rare]], spread[asked[rare]], weight[rare], doc, score, (size, width))
            # common terms: bounded by block first, then scored roughly
            rough_weights = weights.astype(np.float32)
            bound = total.reshape(size, blocks, BLOCK_DOCS).max(axis=2) + rough_weights @ maxima.T
            least = _under(floor[start : start + size])
            hits = []
            for block in reversed(range(blocks)):
                rows = np.flatnonzero((bound[:, block] > 0) & (bound[:, block] >= least))
                part = slice(block * BLOCK_DOCS, min(n, (block + 1) * BLOCK_DOCS))
                sums = total[rows, part] + rough_weights[rows] @ rough[part].T
                hit = (sums > 0) & (sums >= least[rows, None])
                many = np.flatnonzero(np.count_nonzero(hit, axis=1) > k)
                if len(many):
                    least[rows[many]] = _under(np.partition(sums[many], -k, axis=1)[:, -k])
                    hit[many] &= sums[many] >= least[rows[many], None]
                row, at = np.nonzero(hit)
                hits.append((rows[row], at + part.start, sums[row, at]))
            row, at, sums = map(np.concatenate, zip(*hits, strict=True))
            order = np.lexsort([-sums, row])
            row, at, sums = row[order], at[order], sums[order]
            last = np.searchsorted(row, row) + k - 1
            near = (last >= len(row)) | (np.arange(len(row)) <= last)
            near[~near] = sums[~near] >= _under(sums[last[~near]])
            row, at = row[near], at[near]
            for a in range(0, len(row), SCORED):
                q, d = row[a : a + SCORED], at[a : a + SCORED]
                yield q + start, d, total[q, d] + np.einsum("ij,ij->i", weights[q], dense[d])


def _under(score: np.ndarray) -> np.ndarray:
    """A bound below every rough sum whose exact score, rounded, can equal or exceed that of a rough ``score``."""
    return score * (1 - ROUGH) - CLOSE


def _from_postings(query: np.ndarray, low: np.ndarray, count: np.ndarray, weight: np.ndarray, doc: np.ndarray, score: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Scores by query and document; each entry adds ``weight`` times ``score`` for its ``count`` postings from ``low``."""
    size, width = shape
    total = np.empty(shape)
    entry = np.searchsorted(query, np.arange(size + 1))
    work = np.append(0, np.cumsum(count))[entry[:-1]] // SCORED_TERMS
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(work)) + 1), size]):
        own = slice(entry[a], entry[b])
        found = _expand(low[own], count[own])
        added = np.repeat(weight[own], count[own])
        added *= score[found]
        cell = np.repeat((query[own] - a) * width, count[own])
        cell += doc[found]
        total[a:b] = np.bincount(cell, added, (b - a) * width).reshape(b - a, width)
    return total


def _best(query: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, best first."""
    order = np.lexsort([doc_id, -score, query])
    query, doc_id, score = query[order], doc_id[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], doc_id[kept], score[kept]


def _with_statistics(group: Queries, words: DataFrame) -> Queries:
    """The queries weighted by the corpus's document frequencies."""
    width = len(group.vocabulary)
    vocabulary = group.vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 2, np.int64)
        for docs in _postings(batches):
            total[:width] += docs.places(vocabulary)[1]
            total[width:] += len(docs.ids), int(docs.lengths.sum())
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    # one row per word of the group at most
    seen = words.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(width + 2)
    total[seen["place"].to_numpy()] = seen["n"].to_numpy()
    docs, length = total[width:]
    rarity = np.log1p((docs - total[:width] + 0.5) / (total[:width] + 0.5))
    return replace(group, weight=group.weight * rarity[group.term], mean_length=max(length / max(docs, 1), 1e-9))


def _groups(queries: DataFrame) -> Iterator[Queries]:
    rows, size = [], 0
    asked = queries.where("query_id IS NOT NULL AND text IS NOT NULL").select(F.col("query_id").cast("long"), "text")
    for query_id, terms, counts in _word_counts(asked).select("id", "terms", "counts").toLocalIterator():
        rows.append((query_id, bytes(terms), bytes(counts)))
        size += len(terms) // 8
        if size >= GROUP_TERMS:
            yield Queries.of(rows)
            rows, size = [], 0
    if rows:
        yield Queries.of(rows)


def top_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query (query_id, text): (query_id, rank, doc_id, score)."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    words = stored(_word_counts(texts))

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))

    def search(group: Queries, part: DataFrame, known: np.ndarray) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for docs in (p.by_topic(group.topics) for p in _postings(batches)):
                floor = known.copy()
                full, at = np.unique(best[0], return_index=True)
                held = np.diff(np.append(at, len(best[0]))) == k
                floor[full[held]] = np.maximum(floor[full[held]], best[2][at[held] + k - 1])
                parts, waiting = [best], 0
                for query, doc, score in group.search(docs, floor, k):
                    score = score.round(6)
                    near = score >= floor[query]
                    parts.append((query[near], docs.ids[doc[near]], score[near]))
                    waiting += len(query)
                    if waiting > 1 << 20:
                        parts, waiting = [_best(*map(np.concatenate, zip(*parts, strict=True)), k)], 0
                best = _best(*map(np.concatenate, zip(*parts, strict=True)), k)
            yield pa.RecordBatch.from_arrays([pa.array(group.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "doc_id", "score"])

        return part.mapInArrow(scan, "query_id long, doc_id long, score double")

    found = []
    for group in _groups(queries):
        group = _with_statistics(group, words)
        known, seen = np.full(len(group.ids), -np.inf), []
        for step, before in zip(PARTS, (None, *PARTS), strict=False):
            place = F.spark_partition_id()
            part = words.where((place % step == 0) & (place % before != 0 if before else F.lit(True)))
            seen.append(search(group, part, known))
            if step > 1:  # the k-th best scores so far spare the next part most of its candidates
                seen = [stored(reduce(DataFrame.unionAll, seen).withColumn("rank", ranked).where(F.col("rank") <= k))]
                last = seen[0].where(F.col("rank") == k).select("query_id", "score").sort("query_id").toArrow()
                seen = [seen[0].drop("rank")]
                if last.num_rows:
                    ids, scores = last["query_id"].to_numpy(), last["score"].to_numpy()
                    at = np.searchsorted(ids, group.ids).clip(max=len(ids) - 1)
                    known = np.where(ids[at] == group.ids, scores[at], -np.inf)
        found += seen
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    return reduce(DataFrame.unionAll, found).withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
