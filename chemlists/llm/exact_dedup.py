"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by the text's SHA-256. A new batch is reduced to its own distinct
digests, anti-joined with the index by sort-merge (the index side is neither
shuffled nor sorted anew), and what remains is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.llm.rows import text_or_empty

BUCKETS = 64


class DigestIndex:
    """An index stored under ``path``, a folder that all executors share.

    The files hold everything; the session's catalog only gets a table
    that points at them, so a later session goes on with the same index.
    ``buckets`` is fixed when the index is first made: choose it so that a
    bucket of 40 bytes a text fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} "
                  "(digest STRING, keep_id BIGINT, group_size BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path.replace(chr(39), chr(92) + chr(39))}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, batch: DataFrame, text: str = "text", key: str = "doc_id") -> None:
        """Append the batch's texts that the index lacks, each with the largest ``key`` that has it.

        Copies are counted before the shuffle, so a text that fills a third
        of the batch is one row per task. Adding the same batch again adds nothing.
        """
        groups = (batch.select(F.sha2(text_or_empty(text), 256).alias("digest"), F.col(f"`{key}`").alias("_id"))
                       .groupBy("digest")
                       .agg(F.max("_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
        known = self.rows().select("digest").hint("merge")
        (groups.join(known, "digest", "left_anti")
               .repartition(self.buckets, "digest")
               .write.mode("append").format("parquet")
               .bucketBy(self.buckets, "digest").sortBy("digest")
               .option("path", self.path).saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)

    def _unbucketed(self) -> DataFrame:
        # Read as plain files, this side gets an exchange of its own, and so Spark may split a hot digest.
        return self.spark.read.schema("digest STRING, keep_id BIGINT, group_size BIGINT").parquet(self.path)

    def verdicts(self, batch: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """For each row of a batch that was added: key, text_sha256, keep_id, group_size and kept.

        A null text counts as empty. Where all copies of a text have a null
        key, keep_id is null and they are marked as kept; rows that share key
        and text share a verdict (:meth:`first_rows` keeps one of them).
        """
        digests = batch.select(F.col(f"`{key}`"), F.sha2(text_or_empty(text), 256).alias("digest"))
        return (digests.join(self._unbucketed(), "digest")
                       .select(F.col(f"`{key}`"), "keep_id", "group_size",
                               F.col(f"`{key}`").eqNullSafe(F.col("keep_id")).alias("kept"),
                               F.col("digest").alias("text_sha256")))

    def first_rows(self, batch: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """The batch's rows that stay, whole: one for each text, with the largest key."""
        columns = [F.col(f"_row.`{c}`") for c in batch.columns]
        rows = batch.select(F.sha2(text_or_empty(text), 256).alias("digest"), F.col(f"`{key}`").alias("_id"),
                            F.struct(*(F.col(f"`{c}`") for c in batch.columns)).alias("_row"))
        kept = self._unbucketed().select("digest", F.col("keep_id"))
        return (rows.join(kept, (rows["digest"] == kept["digest"]) & rows["_id"].eqNullSafe(kept["keep_id"]))
                    .select(rows["digest"], "_id", "_row")
                    .dropDuplicates(["digest", "_id"])
                    .select(*columns))
