"""Document lengths in flat token files that have no index.

A token file is a plain run of fixed-width token ids in which every document
ends with a separator id.  Files are cut into blocks that tasks search for the
separator in one vectorised comparison each.  A document can span blocks, so a
prefix scan over the block summaries gives each block the number of documents
and the start of the open document before it.

A last document without a separator counts if it has tokens.  Empty documents
have 0 tokens, and an empty file has no documents.

``document_tokens`` writes a corpus to such files and tells each document its
length.  A null text has 0 tokens; rows without or with a repeated ``doc_id``
are counted each.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, stored
from orderlake.llm.files import locate

BLOCK_TOKENS = 1 << 22
# Byte-level BPE vocabularies of 50,256 ranks leave this id free.
END_OF_DOCUMENT = 50256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _read(uri: str, start: int, tokens: int, width: str) -> np.ndarray:
    store, path = locate(uri)
    kind = np.dtype(width)
    with store.open_input_file(path) as file:
        file.seek(start * kind.itemsize)
        return np.frombuffer(file.read(tokens * kind.itemsize), kind)


def count_tokens(files: DataFrame, separator: int, width: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of each token file in order: (path, document, first_token, n_tokens).

    ``files`` has one row (path, tokens) per file; ``width`` is the NumPy type
    of a token id.  Separators are not counted as tokens.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))
    blocks = files.where("tokens > 0").select("path", "tokens", F.explode(starts).alias("start")).repartition("path", "start")

    def summarise(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                ends = np.flatnonzero(_read(row.path, row.start, block_tokens, width) == separator)
                last = row.start + ends[-1] + 1 if len(ends) else None
                yield pd.DataFrame({"path": [row.path], "tokens": row.tokens, "start": row.start, "ends": len(ends), "next": pd.array([last], "Int64")})

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        blocks.mapInPandas(summarise, "path string, tokens long, start long, ends long, next long")
        .withColumn("document", F.coalesce(F.sum("ends").over(before), F.lit(0)))
        .withColumn("open", F.coalesce(F.max("next").over(before), F.lit(0)))
        .repartition("path", "start")
    )

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                ends = row.start + np.flatnonzero(_read(row.path, row.start, block_tokens, width) == separator)
                if row.start + block_tokens >= row.tokens and (ends[-1] + 1 if len(ends) else row.open) < row.tokens:
                    ends = np.append(ends, row.tokens)
                first = np.concatenate([[row.open], ends[:-1] + 1]) if len(ends) else ends
                yield pd.DataFrame({"path": row.path, "document": row.document + np.arange(len(ends)), "first_token": first, "n_tokens": ends - first})

    return placed.mapInPandas(measure, "path string, document long, first_token long, n_tokens long")


def write_token_files(docs: DataFrame, folder: str, ranks: str) -> DataFrame:
    """Tokenise documents into flat files of 16-bit ids in ``folder``, one file per task.

    ``ranks`` is a vocabulary file in tiktoken's format.  Returns the documents in
    file order, in groups (path, document, doc_ids, tokens), where ``document`` is
    the place of a group's first document and ``tokens`` counts separators too.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        # a task that is run again writes a file of its own
        path = os.path.join(folder, f"{uuid.uuid4().hex}.bin")
        store, place = locate(path)
        document = 0
        with store.open_output_stream(place) as file:
            for batch in slices(batches):
                tokens = 0
                for text in batch.column(1).to_pylist():
                    ids = np.array([*encoding.encode_ordinary(text or ""), END_OF_DOCUMENT], "<u2")
                    file.write(ids.tobytes())
                    tokens += len(ids)
                group = {"path": path, "document": document, "doc_ids": batch.column(0).to_pylist(), "tokens": tokens}
                yield pa.RecordBatch.from_pylist([group], pa.schema({"path": pa.string(), "document": pa.int64(), "doc_ids": pa.list_(pa.int64()), "tokens": pa.int64()}))
                document += batch.num_rows

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(write, "path string, document long, doc_ids array<long>, tokens long"))


def document_tokens(docs: DataFrame, folder: str, ranks: str) -> DataFrame:
    """Tokens of every document: (doc_id, n_tokens), counted in token files written to ``folder``."""
    written = write_token_files(docs, folder, ranks)
    counts = count_tokens(written.groupBy("path").agg(F.sum("tokens").alias("tokens")), END_OF_DOCUMENT)
    ids = written.select("path", "document", F.posexplode("doc_ids").alias("place", "doc_id"))
    ids = ids.select("path", (F.col("document") + F.col("place")).alias("document"), "doc_id")
    # sorted on both sides: few shuffled bytes of equal paths can be a large hash table
    return ids.join(counts.hint("merge"), ["path", "document"]).select("doc_id", "n_tokens")
