"""Stored tables whose readers always see one complete version.

New rows go into a folder of their own.  One small file then publishes them: it
names the folders that make up the table, the last batch that the rows reflect
and what was counted while they were written.  The file is moved into place in
one step, so a table and its batch mark change together, and a write that stops
earlier changes nothing.

A table can be split into parts, such as months; a new version then writes only
the parts that changed and goes on naming the folders of the others.  Earlier
versions stay readable by their batch mark.  Their folders are never deleted
here; expire them by age where storage does so.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"


@dataclass(frozen=True)
class Version:
    """One published state: its batch mark, schema, folder per part and counts made while writing."""

    mark: str
    schema: dict
    parts: dict[str, str]
    counts: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @cached_property
    def _files(self):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *names))

    def _names(self, *names: str) -> list[str]:
        folder = self._at(*names)
        return [s.getPath().getName() for s in self._files.listStatus(folder)] if self._files.exists(folder) else []

    def version(self, mark: str | None = None) -> Version | None:
        """The newest version, or the newest whose batch is not after ``mark``."""
        for name in reversed(self._version_files()):
            version = self._load(name)
            if mark is None or version.mark <= mark:
                return version
        return None

    def first_version(self) -> Version | None:
        return next(map(self._load, self._version_files()), None)

    def _version_files(self) -> list[str]:
        return sorted(n for n in self._names("versions") if n.endswith(".json"))

    def _load(self, name: str) -> Version:
        stream = self._files.open(self._at("versions", name))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(**json.loads(text))

    def read(self, mark: str | None = None, parts: list[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts."""
        version = self.version(mark)
        if version is None:
            raise FileNotFoundError(f"{self.path} has no published version")
        schema = StructType.fromJson(version.schema)
        folders = [os.path.join(self.path, f) for p, f in version.parts.items() if parts is None or p in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, part: Column | None = None, in_place: DataFrame | None = None) -> dict[str, str]:
        """Write rows into a new folder that no version names yet; return the folder of each part.

        ``in_place`` has more rows, read from the parts of this table; they lie together already and are not shuffled.
        """
        folder = f"data/{uuid.uuid4().hex}"
        if part is None:
            df.write.parquet(os.path.join(self.path, folder))
            return {"": folder}
        # Parts of very different sizes are dealt into files of about the same size.
        rows = df.withColumn(PART, part).hint("rebalance", PART)
        if in_place is not None:
            rows = rows.unionByName(in_place.withColumn(PART, part))
        rows.write.partitionBy(PART).parquet(os.path.join(self.path, folder))
        return {n.split("=", 1)[1]: f"{folder}/{n}" for n in self._names(folder) if n.startswith(f"{PART}=")}

    def publish(self, schema: StructType, mark: str, parts: dict[str, str], counts: dict[str, int] | None = None) -> None:
        """Make the written folders the newest version, in one step."""
        version = Version(mark, json.loads(schema.json()), parts, counts or {})
        number = 1 + max((int(n.removesuffix(".json")) for n in self._version_files()), default=0)
        draft, final = self._at("versions", f".{uuid.uuid4().hex}"), self._at("versions", f"{number:08}.json")
        stream = self._files.create(draft)
        try:
            stream.write(bytearray(json.dumps(asdict(version)).encode()))
        finally:
            stream.close()
        if not self._files.rename(draft, final):
            raise RuntimeError(f"{self.path} was published by another run at the same time")
