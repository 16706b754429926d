"""Binary files that tasks write and read in storage shared by the cluster."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from orderlake.session import checkpoint_root


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a plain path is local."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


@contextmanager
def run_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the shared checkpoint folder, removed again at the end, errors included."""
    uri = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
    store, path = locate(uri)
    store.create_dir(path, recursive=True)
    try:
        yield uri
    finally:
        store.delete_dir(path)
