"""Cleaning a corpus for training: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. :func:`run` writes each
result as Parquet below the shared folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chemlists.llm import bpe, decontamination, jobs, quality, simhash
from chemlists.session import ensure_checkpoint_dir, shared_uri
from chemlists.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones accepts."""
    return quality.keep_good(docs, quality.fit_on_labels(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text: that with the largest id."""
    index = jobs.new_digest_index(spark)
    index.add(docs)
    return index.first_rows(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near-duplicates: that with the smallest id."""
    ensure_checkpoint_dir(spark)
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids, ready for training."""
    return bpe.encode(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    folder = f"{shared_uri(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
