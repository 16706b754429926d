"""Near-duplicate documents by SimHash fingerprint.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so small edits flip few bits.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form one group.

Two fingerprints that differ in at most three bits agree on at least two of
five bit blocks, so rows meet under the ten pairs of blocks.  Within such a
bucket, fingerprints are compared bit-sliced: 64 of them share one machine word
per bit position, carry-save counters add up 64 distances at once, and a block
is dropped as soon as all of its distances exceed the limit.  Exact copies
share one fingerprint and are compared once.

Rows that repeat a ``doc_id`` count as one document; a null ``doc_id`` gets a
fingerprint but no group.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.batches import slices, stored, utf8
from orderlake.llm.components import components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints compared in one task group; larger buckets are cut into blocks of this size.
BUCKET_ROWS = 4096
# (fingerprint, block of 64) comparisons held in memory at once.
CHUNK = 1 << 14
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the shingle hashes' bits; A-Z count as lower case, words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        size = min(1 << 16, n - start)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, size), repeat(SEED)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(size, 64)
        # sums of up to 255 rows fit in a byte
        ones += np.add.reduceat(bits, np.arange(0, size, 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, fingerprint) per document; the 64 bits are held in a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, fingerprint long"
    )


def _bucket_keys(max_bits: int) -> list[Column]:
    """One key per pair of bit blocks; fingerprints within ``max_bits`` share at least one of them."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = list(zip(edges, edges[1:], strict=False))
    keys = []
    for number, pair in enumerate(combinations(blocks, 2)):
        mask = sum(((1 << (end - start)) - 1) << start for start, end in pair)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))))
    return keys


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes, shape (64, blocks): bit ``j`` of word ``[p, b]`` is bit ``p`` of fingerprint ``64 * b + j``."""
    padded = np.concatenate([prints, np.zeros(-len(prints) % 64, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64, 64)
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def _near(planes: np.ndarray, prints: np.ndarray, row: np.ndarray, block: np.ndarray, max_bits: int):
    """Pairs (row, other) within ``max_bits`` of each other, for each row against the 64 rows of its block."""
    query = prints[row]
    # The sliced counter starts so that it overflows at distance max_bits + 1.
    width = (max_bits + 1).bit_length() - (max_bits & (max_bits + 1) == 0)
    start = (1 << width) - (max_bits + 1)
    counter = [np.full(len(row), ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(len(row), np.uint64)
    for p in range(64):
        carry = planes[p, block] ^ (-(query >> np.uint64(p) & np.uint64(1)).astype(np.int64)).view(np.uint64)
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if p % 8 == 7:
            live = np.flatnonzero(over != ALL)
            if len(live) < len(over):
                row, block, query, over = row[live], block[live], query[live], over[live]
                counter = [c[live] for c in counter]
            if not len(live):
                break
    unit, lane = np.nonzero(np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64))
    other = block[unit] * 64 + lane
    later = (other > row[unit]) & (other < len(prints))
    return row[unit][later], other[later]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of every pair (a, b); ``root`` names each row's group by its first row."""
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        if np.array_equal(root, before):
            return root


def bucket_links(keys: np.ndarray, ids: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each bucket; ``keys`` is sorted.

    One link per row at most is returned, to the first row of its group, which
    connects the same rows as all pairs would.
    """
    root = np.arange(len(keys))
    ends = np.searchsorted(keys, keys, side="right")
    first = root // 64
    blocks = np.where(ends - root > 1, (ends - 1) // 64 - first + 1, 0)
    planes = _planes(prints)
    done = np.concatenate([[0], np.cumsum(blocks)])
    start = 0
    while start < len(keys):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + CHUNK, side="right")) - 1)
        row = np.repeat(np.arange(start, stop), blocks[start:stop])
        if len(row):
            block = first[row] + np.arange(len(row)) - (done[row] - done[start])
            a, b = _near(planes, prints, row, block, max_bits)
            if len(a):
                root = _merge(root, a, b)
        start = stop
    linked = np.flatnonzero(ids != ids[root])
    return ids[linked], ids[root[linked]]


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the documents that stand for the distinct fingerprints."""
    keyed = stored(prints.select("doc_id", "fingerprint", F.explode(F.array(*_bucket_keys(max_bits))).alias("key")))
    sizes = keyed.groupBy("key").count().where("count > 1")
    # A bucket over the limit is cut into blocks, and each pair of blocks is compared apart.
    parts = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.xxhash64("key", F.least(x, own), F.greatest(x, own))
    )
    shared = (
        keyed.join(sizes.select("key", parts.alias("parts")), "key")
        .select(F.explode(cells).alias("cell"), "doc_id", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                ready = rows
            else:
                new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                rows = np.concatenate([rows, new], axis=1)
                cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
                ready, rows = rows[:, :cut], rows[:, cut:]
            if ready.shape[1]:
                a, b = bucket_links(ready[0], ready[1], np.ascontiguousarray(ready[2]).view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return shared.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  An empty text has fingerprint zero.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = components(_links(distinct, max_bits))
    named = distinct.join(groups, distinct.doc_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that a smaller ``doc_id`` of their group stands for."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
