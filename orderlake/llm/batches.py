"""Helpers shared by the text operators: checkpoints and row batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import checkpoint_root
from orderlake.sources.tables import table_path

# Text bytes that one task tokenises at a time.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where it outlives its executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices holding about ``SLICE_BYTES`` of text each (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        per_row = max(1, batch.column(batch.schema.get_field_index(text)).nbytes // batch.num_rows)
        step = max(1, SLICE_BYTES // per_row)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


# ASCII letters as lower case and every other ASCII character but digits as a space.
_FOLD = bytes(
    c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text without ASCII punctuation or upper case."""
    return text.translate(_FOLD).split()
