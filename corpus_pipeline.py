"""Builds a training corpus from raw documents.

The stages drop toxic documents, keep one document of each near-duplicate
group, drop documents that hold benchmark items, replace personal data, and
mix the sources to their target weights.  Each stage is written as Parquet and
read again by the next one, so a run survives lost executors.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import decontamination, mixing, personal_data, simhash, toxicity
from orderlake.llm.batches import read_table
from orderlake.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with identifiers of people replaced by their kind."""
    return personal_data.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target takes it."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; their tables are kept in ``out_dir``.

    Without ``out_dir``, a fresh folder in the shared checkpoint folder is used.
    """
    out_dir = out_dir or os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(out_dir, f"{number}_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
