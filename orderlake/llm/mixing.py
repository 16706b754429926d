"""Mix the sources of a corpus to target weights, in words.

Every source gets a share of the corpus by weight, at most ``MAX_REPEATS``
times its own size; what it cannot take is shared out again among the others.
A source below its target repeats all of its documents as often as they fit
whole; the rest of the budget is filled with a subset of its documents:

* documents are counted by exact length, and most of the budget is spread over
  the lengths in proportion;
* the last ``FIT_WORDS`` words are fitted by bounded-knapsack dynamic
  programming over the counts left, which hits the target exactly where some
  subset does;
* which documents of a length are taken is decided by a seeded hash of their
  id, so reruns agree.

A null text has size 0, and null is a source of its own.  Rows that repeat a
``doc_id`` are documents of their own.  Empty documents are never taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 42
FIT_WORDS = 65_536
WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source and length are ranked in this many hash ranges.
HASH_RANGES = 1024


def document_sizes(docs: DataFrame, *more: Column) -> DataFrame:
    """Words per document: (doc_id, source, size), and ``more`` columns."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *more,
    )


def targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give: (source, source_size) with ``target``.

    Sources in code point order, null last, take ``weights`` in turn.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    cap = max_repeats * F.col("source_size").cast("double")
    # Sources fill up in the order of cap over weight; the level is what one unit of weight gets once they have.
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    full_before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    placed = (
        totals.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("place", F.row_number().over(by_cap))
        .withColumn("level", (total - full_before) / weight_left)
    )
    open_level = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct("place", "level"))
    level = F.min(open_level).over(everything)["level"]
    return placed.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, fit_words: int = FIT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below."""
    chosen = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return chosen
    spread, due, taken = max(0, budget - fit_words), 0.0, 0
    order = np.argsort(-lengths, kind="stable")
    for k in order:
        if lengths[k]:
            due += float(lengths[k] * counts[k]) * spread / total
            chosen[k] = min(int(counts[k]), int(max(0.0, due - taken) // lengths[k]))
            taken += int(chosen[k] * lengths[k])
    left = budget - taken
    # What a very long document leaves open beyond the dynamic programme goes to the longest ones that fit.
    for k in order:
        if left > 2 * fit_words and lengths[k]:
            more = min(int(counts[k] - chosen[k]), (left - fit_words) // int(lengths[k]))
            chosen[k] += more
            left -= more * int(lengths[k])
    room = min(left, 2 * fit_words)
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    last = np.full(room + 1, -1)  # the bundle that first reached each sum
    bundles: list[tuple[int, int]] = []
    for k in order[::-1]:
        spare, size = int(counts[k] - chosen[k]), 1
        while lengths[k] and spare and size * lengths[k] <= room and not reached[room]:
            size = min(size, spare)
            words = int(size * lengths[k])
            if words > room:
                break
            new = reached[:-words] & ~reached[words:]
            last[words:][new] = len(bundles)
            reached[words:] |= new
            bundles.append((k, size))
            spare, size = spare - size, size * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, size = bundles[last[at]]
        chosen[k] += size
        at -= int(size * lengths[k])
    return chosen


def _with_copies(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int, seed: int, *ties: Column) -> DataFrame:
    """The rows of ``sizes`` with ``source_size``, ``target`` and ``copies``; ``ties`` order rows of the same ``doc_id``."""
    rank = F.xxhash64(F.lit(seed), "doc_id")
    ranked = sizes.withColumn("rank", rank).withColumn("range", F.shiftrightunsigned("rank", 64 - (HASH_RANGES - 1).bit_length()))
    ranges = stored(ranked.groupBy("source", "size", "range").count())
    lengths = ranges.groupBy("source", "size").agg(F.sum("count").alias("count"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    wanted = targets(totals, weights, max_repeats)

    def choose(source: pd.DataFrame) -> pd.DataFrame:
        size, target = int(source["source_size"].iloc[0]), float(source["target"].iloc[0])
        whole = min(max_repeats, int(target // size)) if size else 0
        rest = round(target - whole * size) if whole < max_repeats else 0
        more = fit_budget(source["size"].to_numpy(), source["count"].to_numpy(), rest)
        return source.assign(whole=whole * (source["size"] > 0), more=more)[
            ["source", "size", "source_size", "target", "whole", "more"]
        ]

    plan = (
        lengths.join(wanted.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("source")
        .applyInPandas(choose, "source string, size long, source_size long, target double, whole long, more long")
        .withColumnsRenamed({"source": "_source", "size": "_size"})
    )
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        ranges.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .select("_source", "_size", F.col("range").alias("_range"), "source_size", "target", "whole", (F.col("more") - F.col("before")).alias("quota"))
    )
    in_range = Window.partitionBy("source", "size", "range").orderBy("rank", "doc_id", *ties)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("range") == F.col("_range"))
    return (
        ranked.withColumn("number", F.row_number().over(in_range))
        .join(quotas, same)
        .select(*sizes.columns, "source_size", "target", (F.col("whole") + (F.col("number") <= F.col("quota")).cast("long")).alias("copies"))
    )


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """Copies of each document in the mix: (doc_id, source, size, source_size, target, copies)."""
    return _with_copies(stored(document_sizes(docs)), weights, max_repeats, seed)


def mixed_corpus(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    # Each row carries its columns along, as ids may be null or repeated.
    sizes = document_sizes(docs, F.struct("*").alias("_row"))
    copies = _with_copies(sizes, weights, max_repeats, seed, F.xxhash64("_row.text"))
    repeated = copies.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("_row.*")
