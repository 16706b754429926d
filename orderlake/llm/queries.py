"""One job per text operator, each over the whole tables under ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, importance, licenses, mixing, personal_data, repeated_passages, search, shingle_join, simhash, token_counts, toxicity, warc
from orderlake.llm.batches import read_table, stored
from orderlake.llm.files import run_folder


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is held out of training."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    return toxicity.scores(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, edited copies included, with the alignment score."""
    return decontamination.leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    return mixing.mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts by kind as written, and all spans with the disguised ones."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    counts = [F.regexp_count("written", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("written", 256).alias("base_sha256"), "spans")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report the records read back from them."""
    with run_folder(spark, "warc") as folder:
        archives = warc.write_archives(read_table(spark, base_dir, "pages"), folder)
        return stored(warc.read_archives(archives).drop("url"))


def tokens_per_document(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length of every document in tokens of a vocabulary for many languages, to plan training runs.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with run_folder(spark, "tokens") as folder:
        return stored(token_counts.document_tokens(read_table(spark, base_dir, "documents"), folder, ranks))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps once passages that an earlier document holds are removed."""
    return repeated_passages.remove_repeated(read_table(spark, base_dir, "documents")).drop("kept")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best BM25 matches in the corpus for every twentieth document, itself included."""
    docs = read_table(spark, base_dir, "documents")
    return search.top_documents(docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text"), docs)


def shingle_jaccard_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, base_dir, "documents"))


def benchmark_like_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they resemble the benchmark texts."""
    drawn = importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
