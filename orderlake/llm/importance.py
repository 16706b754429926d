"""Draws documents that resemble a target text collection (importance resampling).

A text's features are its runs of one to ``MAX_WORDS`` words, hashed into
``BUCKETS`` buckets.  A bucket's gain says how much more often it occurs in the
target texts than in the documents, and a document's weight is the sum of the
gains of its features.  Seeded Gumbel noise on the weight turns "take the
highest scores" into a weighted draw without replacement.

Nothing is sorted to find who is drawn.  The scores are stored, and jobs that
count rows up to a few cutoffs at once close in on the last drawn score, then
on the last drawn id among its ties.  Only the drawn rows are range-partitioned
to number them.

A null text has no words and no features.  A null ``doc_id`` counts as the
largest id.  Rows that repeat a ``doc_id`` are drawn each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import plain_words, slices, stored, utf8
from orderlake.operators.ranking import global_rank

BUCKETS = 10_000
MAX_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Cutoffs that one counting job tries.
CUTOFFS = 15
LAST_ID = (1 << 63) - 1


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Bucket of every run of up to ``MAX_WORDS`` words."""
    runs = [map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False)) for width in range(2, MAX_WORDS + 1)]
    found = [np.fromiter(map(crc32, run), np.uint32) for run in (words, *runs)]
    return np.concatenate(found) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text in utf8(batch.column(0)):
                total += np.bincount(feature_buckets(plain_words(text)), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share of the target and of the documents."""
    s_all, t_all = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """One row per document: (doc_id, n_words, n_features, weight)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in utf8(batch.column(1)):
                words = plain_words(text)
                features = feature_buckets(words)
                rows.append((len(words), len(features), int(gains[features].sum())))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )


def gumbel_noise(seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variate that only the seed and ``doc_id`` decide."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def kth_smallest(rows: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The ``k``-th smallest value of a long column, and how many rows are below it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        cutoffs = sorted({low + (high - low) * part // (CUTOFFS + 1) for part in range(1, CUTOFFS + 1)})
        counts = rows.agg(*(F.count_if(F.col(column) <= F.lit(c).cast("long")) for c in cutoffs)).first()
        for cutoff, count in zip(cutoffs, counts, strict=True):
            if count >= k:
                high = cutoff
                break
            low, below = cutoff + 1, count
    return low, below


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, those like ``target`` more often.

    Returns every document: (doc_id, n_words, n_features, weight, score, rank).
    ``rank`` numbers the drawn ones from the highest score, ties by smaller
    ``doc_id``, and is null for the others.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = stored(
        scored.select(
            "*",
            (-F.col("score")).alias("_place"),
            F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= min_words)
    size = able.count() * percent // 100
    if not size:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    place, before = kth_smallest(able, "_place", size)
    last_id, _ = kth_smallest(able.where(F.col("_place") == place), "_id", size - before)
    tied = (F.col("_place") == place) & (F.col("_id") <= last_id)
    drawn = (F.col("n_words") >= min_words) & ((F.col("_place") < place) | tied)
    # Rows that repeat the last drawn id can exceed the size; their rank is taken back.
    order = [F.col(c) for c in ("_place", "_id", "n_features", "_row")]
    ranked = global_rank(scored.where(drawn), order, rank_type="long")
    rank = F.when(F.col("rank") <= size, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).unionAll(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
