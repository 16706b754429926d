"""Links documents whose sets of word shingles are nearly equal (Jaccard similarity).

Two sets that are similar enough share one of their few rarest shingles, so
only these prefixes are compared:

* shingles are ordered by how often their hash bucket occurs in the whole
  corpus, rarest first, and a document's prefix is as long as the similarity
  allows partners to differ, plus one;
* documents meet under the shingles that their prefixes share.  A pair goes on
  only if the length, positional and suffix filters leave it a chance: what
  stands before the first shared shingle is not shared, and what follows is
  counted in four parts of the hash range, whose sizes may not differ too much;
* each pair left is verified once, on the whole sets, after their sizes by finer
  parts of the hash range.

Equal sets are linked beforehand and one document stands for them.  The others
are first compared with one leader per shared shingle, the document with the
fewest rarer shingles, which links a group of near copies in one pass.  After
that only documents that are still apart are paired, so a large group does not
yield all of its pairs.

A-Z count as lower case, and words end at ASCII white space.  A text of fewer
words than a shingle has its whole sequence as one shingle; a null or empty
text has an empty set, which is linked with nothing.  Rows that repeat a
``doc_id`` are one node: links of either row count for the id.  A null
``doc_id`` gets its set size, but no component.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, stored, utf8
from orderlake.llm.components import components
from orderlake.llm.files import run_folder
from orderlake.llm.word_hashes import FACTOR, WordHashes, sequence_hashes

SHINGLE_WORDS = 3
# Least similarity in percent.
PERCENT = 90
# Counters for how common shingles are; a fixed number, so that every task can hold them all.
COUNTERS = 1 << 18
# Document ids sent to every task at most, 16 MB.
SENT_IDS = 1 << 21
# The suffix filter counts up to this many shingles per part.
PART_MAX = (1 << 15) - 1
PART_SHIFTS = np.array([0, 15, 30, 45])
# Two sums over a set's shingle hashes tell different sets apart.
DIGESTS = (lambda s: s, lambda s: (s ^ s >> np.uint64(29)) * FACTOR ^ s >> np.uint64(7))


def shingle_set(words: list[bytes], hashes: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(sequence_hashes(hashes.codes(words), max(1, min(width, len(words)))))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of (doc_id, text) batches."""
    hashes = WordHashes()
    for batch in slices(batches):
        yield batch.column(0), [shingle_set(text.lower().split(), hashes, width) for text in utf8(batch.column(1))]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles * FACTOR >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _suffix_parts(shingles: np.ndarray, prefix: int) -> np.ndarray:
    """For each of the first ``prefix`` positions, how many later shingles fall into each quarter of the hash range."""
    quarter = (shingles >> np.uint64(62)).astype(np.int64)
    inside = np.cumsum(quarter[:prefix, None] == np.arange(4), axis=0)
    parts = np.minimum(np.bincount(quarter, minlength=4) - inside, PART_MAX)
    return (parts << PART_SHIFTS).sum(axis=1)


def set_sizes(texts: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, size, digest_a, digest_b) per document, and how many shingles of all documents fall on each counter."""
    names = ["doc_id", "size", "digest_a", "digest_b", "counts"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for ids, sets in _sets(batches, width):
            total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
            size = np.array([len(s) for s in sets])
            digests = [np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for mix in DIGESTS]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (size, *digests)), pa.nulls(len(ids), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 4 + [pa.array([total.tobytes()])], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS)), pa.array(total)], ["counter", "n"])

    found = stored(texts.mapInArrow(measure, "doc_id long, size long, digest_a long, digest_b long, counts binary"))
    sums = found.where("counts IS NOT NULL").select("counts").mapInArrow(add, "counter long, n long")
    by_counter = sums.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[by_counter["counter"]] = by_counter["n"]
    return found.where("counts IS NULL").drop("counts"), total


def prefixes(texts: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each document: (doc_id, size, prefix), ``prefix`` a list of (shingle, parts)."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, width):
            chosen, parts = [], []
            for shingles in sets:
                ordered = shingles[np.argsort(common[_counter(shingles)], kind="stable")]
                length = min(len(ordered), len(ordered) * (100 - percent) // 100 + 1)
                chosen.append(ordered[:length].view(np.int64))
                parts.append(_suffix_parts(ordered, length))
            ends = np.cumsum([0, *map(len, chosen)], dtype=np.int32)
            fields = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (chosen, parts)], ["shingle", "parts"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), fields)],
                ["doc_id", "size", "prefix"],
            )

    return texts.mapInArrow(select, "doc_id long, size long, prefix array<struct<shingle: long, parts: long>>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two rows of one shingle can belong to similar sets, if it is the first that the sets share."""
    apart = [F.abs(_part(f"{a}.parts", shift) - _part(f"{b}.parts", shift)) for shift in PART_SHIFTS.tolist()]
    unshared = sum(apart, F.col(f"{a}.place") + F.col(f"{b}.place"))
    return (100 + percent) * unshared <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _part(column: str, shift: int) -> Column:
    return F.shiftright(column, shift).bitwiseAND(PART_MAX)


def _sent(ids: DataFrame) -> DataFrame:
    """Stored ids, sent to every task while they are few; beyond that, Spark shuffles both sides."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets are similar."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, width):
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            counts = [np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=64) for s in sets]
            columns = [ids, pa.array(np.diff(ends).astype(np.int64)), pa.array(counts, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(ends), values)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "counts", "shingles"])

    def ids(pairs: DataFrame) -> DataFrame:
        return _sent(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))

    def with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        # Many pairs can share their first document, so what belongs to the others travels.
        for side in ("b", "a"):
            named = [F.col(c).alias(f"{c}_{side}") for c in ("size", *columns)]
            pairs = pairs.join(sets.select(F.col("doc_id").alias(side), *named), side)
        return pairs

    pairs = stored(pairs.distinct())
    schema = "doc_id long, size long, counts array<long>, shingles array<long>"
    sets = stored(texts.join(ids(pairs), "doc_id", "left_semi").mapInArrow(read, schema))
    # Sizes by 64th of the hash range rule out most pairs before whole sets move.
    apart = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.abs(x - y)), F.lit(0).cast("long"), lambda x, y: x + y)
    both = F.col("size_a") + F.col("size_b")
    near = with_sets(pairs, sets, "counts").where((100 + percent) * apart <= (100 - percent) * both)
    near = stored(near.select("a", "b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    found = with_sets(near, sets.join(ids(near), "doc_id", "left_semi"), "shingles").where(100 * shared >= percent * (both - shared))
    return stored(found.select("a", "b"))


def _similar_pairs(prefix_rows: DataFrame, texts: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents with similar sets."""

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return df.sparkSession.read.parquet(os.path.join(folder, name))

    holders = prefix_rows.groupBy(F.col("shingle").alias("_key")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = prefix_rows.join(holders.where("first < last"), F.col("shingle") == F.col("_key"))
    # The first field decides who leads: the document with the fewest rarer shingles.
    shared = written(shared.select("shingle", F.struct("place", "size", "doc_id", "parts").alias("a")), "shared")
    led = written(shared.join(shared.groupBy("shingle").agg(F.min("a").alias("b")), "shingle"), "led")
    near_leader = led.where((F.col("a.doc_id") != F.col("b.doc_id")) & _may_link("a", "b", percent))
    links = _links(near_leader.select(F.col("b.doc_id").alias("a"), F.col("a.doc_id").alias("b")), texts, width, percent)

    groups = _sent(stored(components(links)))

    def grouped(rows: DataFrame, side: str) -> DataFrame:
        named = groups.select(F.col("node").alias(f"_{side}_node"), F.col("component").alias(f"_{side}_component"))
        found = rows.join(named, F.col(f"{side}.doc_id") == F.col(f"_{side}_node"), "left")
        return found.withColumn(f"{side}_group", F.coalesce(f"_{side}_component", f"{side}.doc_id")).drop(*named.columns)

    # Of two documents that are still apart, one at least is not in the leader's group.
    others = grouped(grouped(led, "a"), "b").where("a_group <> b_group").select("shingle", "a", "a_group")
    everyone = grouped(shared.withColumnRenamed("a", "b"), "b")
    apart = others.join(everyone, "shingle").where((F.col("a_group") != F.col("b_group")) & _may_link("a", "b", percent))
    rest = apart.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
    return links.unionAll(_links(rest, texts, width, percent))


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Set size and group of every document: (doc_id, n_shingles, component_id).

    Documents link when their sets share ``percent`` of their union or more;
    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes, common = set_sizes(texts, width)
    same_set = ["size", "digest_a", "digest_b"]
    stand_ins = sizes.where("size > 0").groupBy(*same_set).agg(F.min("doc_id").alias("stand_in"))
    named = stored(sizes.join(stand_ins, same_set, "left").select("doc_id", "size", "stand_in"))
    with run_folder(docs.sparkSession, "shingles") as folder:
        kept = _sent(named.where("doc_id = stand_in").select("doc_id"))
        rows = prefixes(texts, common, width, percent).join(kept, "doc_id", "left_semi")
        rows = rows.select("doc_id", "size", F.posexplode("prefix").alias("place", "first"))
        rows.select("first.shingle", "doc_id", "size", "place", "first.parts").write.parquet(os.path.join(folder, "prefixes"))
        prefix_rows = docs.sparkSession.read.parquet(os.path.join(folder, "prefixes"))
        links = _similar_pairs(prefix_rows, texts, folder, width, percent)
        # An id that comes with several texts connects their sets.
        several = named.groupBy("doc_id").agg(F.min("stand_in").alias("a"), F.max("stand_in").alias("b")).where("a < b")
        links = links.unionAll(named.join(several.select("doc_id", "a"), "doc_id").select("a", F.col("stand_in").alias("b")))
        groups = components(links)
    found = named.join(groups, F.col("stand_in") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "stand_in", "doc_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
