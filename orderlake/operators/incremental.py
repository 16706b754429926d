"""Incremental loads: newest version per key, watermark filters and upserts.

A staging table is rebuilt from its current contents (``target``, or ``None``
on the first run) and new source rows.  Parquet has no MERGE, so every
operator returns the new table as a DataFrame; callers write it to a new
location and never overwrite the path they read.

All operators shuffle at most once on the business key.  The watermark is a
scalar subquery over the target, evaluated once and used as a constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WATERMARK_FLOOR = "1900-01-01"
# Bits of a key filter.  Every task gets the filter, so its size is bounded: 8 MB, however many keys there are.
FILTER_BITS = 1 << 24


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def dedup_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with many rows ships one row per map task.
    """
    w = Window.partitionBy(*_as_list(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def newest_version(docs: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One extract row per document key: the one from the newest batch.

    Copies inside one batch are identical, so which copy survives does not
    matter; batch id breaks a tie in batch time.
    """
    return dedup_by_key(docs, key, [F.col("creationdate").desc(), F.col("batchid").desc()])


def watermark_filter(
    source: DataFrame, target: DataFrame | None, wm: str, floor: str = WATERMARK_FLOOR
) -> DataFrame:
    """Source rows whose ``wm`` is strictly above the target's maximum (or the floor)."""
    floor_col = F.lit(floor).cast(source.schema[wm].dataType)
    if target is None:
        return source.filter(F.col(wm) > floor_col)
    target_max = target.agg(F.max(wm)).scalar()
    return source.filter(F.col(wm) > F.coalesce(target_max, floor_col))


def incremental_append(
    target: DataFrame | None, source: DataFrame, wm: str, floor: str = WATERMARK_FLOOR
) -> DataFrame:
    """Append source rows past the watermark; rows at or below it are skipped."""
    inc = watermark_filter(source, target, wm, floor)
    return inc if target is None else target.unionByName(inc)


def flag_possible_matches(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``df`` with ``_possible``: true where ``key`` is in the column ``key`` of ``keys``, and for a few other rows.

    A join after this filter shuffles few rows of a large table, also when the
    keys themselves are too many to be broadcast.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("_word"), (place % 64).cast("int").alias("_bit")
    words = keys.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    flagged = df.select("*", word, bit).join(F.broadcast(words), "_word", "left")
    return flagged.select(*df.columns, F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False)).alias("_possible"))


def possible_matches(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` that a join with ``keys`` can match, and a few others."""
    return flag_possible_matches(df, key, keys).where("_possible").drop("_possible")


def replace_keys(target: DataFrame, rows: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """The target with all rows of the keys in ``rows`` replaced by ``rows``.

    ``keys`` has the same keys as ``rows``, where there is a cheaper way to them.  Most keys of a full extract come again, so the few that stay are found by
    their keys first, and only their rows are shuffled.
    """
    new = (rows if keys is None else keys).select(key).distinct()
    staying = target.select(key).distinct().join(new, key, "left_anti")
    return possible_matches(target, key, staying).join(new, key, "left_anti").unionByName(rows)


def incremental_upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str | Sequence[str],
    wm: str,
    floor: str = WATERMARK_FLOOR,
) -> DataFrame:
    """Replace every target row whose key reappears past the watermark.

    A key may cover many rows (all lines of one order); they are replaced
    together.
    """
    inc = watermark_filter(source, target, wm, floor)
    if target is None:
        return inc
    keys = _as_list(key)
    kept = target.join(inc.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(inc)


def incremental_new_keys(target: DataFrame | None, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert only source rows whose key is not yet in the target; existing rows stay."""
    if target is None:
        return source
    keys = _as_list(key)
    return target.unionByName(source.join(target.select(*keys), keys, "left_anti"))


def keyed_document_load(
    docs: DataFrame,
    doc_key: str,
    build_rows,
    row_key: str,
    target: DataFrame | None = None,
) -> DataFrame:
    """Load extract batches into a keyed staging table.

    Batches are applied oldest first, each upserting on the document key with
    the batch time ``creationdate`` as watermark.  Applied all at once this is
    the newest version of each document over all batches, which is what the
    first branch computes; with a ``target`` only batches newer than its
    watermark are applied.  Loading a batch again changes nothing.
    """
    if target is None:
        return build_rows(newest_version(docs, doc_key))
    fresh = watermark_filter(docs, target, "creationdate")
    rows = build_rows(newest_version(fresh, doc_key))
    return replace_keys(target, rows, row_key)
