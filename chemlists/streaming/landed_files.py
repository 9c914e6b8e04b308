"""Continuous ingest of landed files, and what each landing changed.

Files land in any order: an older version of a path may arrive long after a newer one. Every batch therefore notes what it saw of
each path, and readers decide from all notes. Notes and records go to a folder of the batch's own, so
a batch that is repeated after a stop replaces itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemlists.operators.files import DATA_SUFFIXES, ends_with_any, is_partial
from chemlists.operators.partitioning import small_side
from chemlists.plans.landing import data_file_records
from chemlists.session import job_dir
from chemlists.sources.folders import folder_stream
from chemlists.streaming.runner import batch_folder, has_output, run_available, table_stream
from chemlists.tables import table_path

RECORDS_SCHEMA = "file_id long, path string, row_no int, fields map<string,string>"
UPDATES_SCHEMA = "file_id long, path string, modified_at timestamp, previous_file_id long, change string"


def earliest_versions(files: DataFrame) -> DataFrame:
    """``path``, ``modified_at`` and ``file_id`` of each path's earliest version (ties: lowest file id)."""
    return (files.groupBy("path").agg(F.min(F.struct("modified_at", "file_id")).alias("_v"))
                 .select("path", "_v.modified_at", "_v.file_id"))


def ingest_batch(out: str) -> Callable[[DataFrame, int], None]:
    """Decodes a batch's files that are older than every version of their path before them, or the first."""
    versions_root = os.path.join(out, "versions")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.where(~is_partial(F.col("path")) & ends_with_any(F.col("path"), DATA_SUFFIXES))
        versions = earliest_versions(files)
        if has_output(spark, versions_root):
            known = earliest_versions(spark.read.parquet(versions_root).where(F.col("batch_id") < batch_id))
            known = known.select("path", F.struct("modified_at", "file_id").alias("_known"))
            versions = (versions.join(known, "path", "left")
                                .where(F.col("_known").isNull() | (F.struct("modified_at", "file_id") < F.col("_known"))).drop("_known"))
        versions.write.mode("overwrite").parquet(batch_folder(versions_root, batch_id))
        wanted = small_side(spark.read.parquet(batch_folder(versions_root, batch_id)).select("file_id"))
        (data_file_records(files.join(wanted, "file_id", "left_semi").select("file_id", "path", "content"))
            .write.mode("overwrite").parquet(batch_folder(os.path.join(out, "records"), batch_id)))

    return process


def ingested_records(spark: SparkSession, out: str) -> DataFrame:
    """The records of each path's earliest version among all that have landed so far."""
    if not has_output(spark, os.path.join(out, "records")):
        return spark.createDataFrame([], RECORDS_SCHEMA)
    earliest = earliest_versions(spark.read.parquet(os.path.join(out, "versions"))).select("file_id")
    return (spark.read.parquet(os.path.join(out, "records")).join(earliest, "file_id", "left_semi")
                 .select("file_id", "path", "row_no", "fields"))


def folder_ingest(spark: SparkSession, landing_path: str, output_dir: str, glob: str | None = None) -> DataFrame:
    """Drain newly landed CSV and workbook files of a real landing folder.

    Same rules as :func:`landed_file_stream`, over files read with Spark's
    ``binaryFile`` stream; returns the records of all files landed so far.
    """
    run_available(folder_stream(spark, landing_path, glob), ingest_batch(output_dir), os.path.join(output_dir, "checkpoint"))
    return ingested_records(spark, output_dir)


def landed_file_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drain the landed-files stream; the records of each path's earliest version, in whatever order the versions landed.

    Only a path's first landing and versions older than all before them are decoded.
    """
    out = output_dir or job_dir(spark, "landed_file_stream", table_path(tables_dir, "landed_files"))
    run_available(table_stream(spark, tables_dir, "landed_files"), ingest_batch(out), os.path.join(out, "checkpoint"))
    return ingested_records(spark, out)


def note_landings(out: str) -> Callable[[DataFrame, int], None]:
    """Keeps a digest of every complete file that landed, not its content."""
    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.where(~is_partial(F.col("path")))
              .select("file_id", "path", "modified_at", F.sha2("content", 256).alias("digest"))
              .write.mode("overwrite").parquet(batch_folder(out, batch_id)))

    return process


def landing_changes(landings: DataFrame) -> DataFrame:
    """Each landing with the one before it on its path, and whether it is new, changed or unchanged against that.

    ``landings`` has file_id, path, modified_at and digest, in any order. Those of a path are compared within a day; the first of a
    day is compared with the last of the latest day before. So a path that lands all the time is spread over as many tasks as days.
    """
    order, day = F.struct("modified_at", "file_id", "digest"), F.to_date("modified_at").alias("day")
    landings = landings.select("*", order.alias("_this"), day)
    lasts = landings.groupBy("path", "day").agg(F.max("_this").alias("_last"))
    before = lasts.select("path", "day", F.lag("_last").over(Window.partitionBy("path").orderBy("day")).alias("_before"))
    within = landings.withColumn("_previous", F.lag("_this").over(Window.partitionBy("path", "day").orderBy("_this")))
    previous = F.coalesce("_previous", "_before")
    change = (F.when(previous.isNull(), "new").when(previous["digest"] == F.col("digest"), "unchanged").otherwise("changed"))
    return within.join(before, ["path", "day"]).select(
        "file_id", "path", "modified_at", previous["file_id"].alias("previous_file_id"), change.alias("change"))


def document_updates(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drain the landed-files stream; for every complete file, whether its content was new to its path, changed or the same.

    A version that arrives late also corrects what is said of the one after it.
    """
    out = output_dir or job_dir(spark, "document_updates", table_path(tables_dir, "landed_files"))
    landings = os.path.join(out, "landings")
    run_available(table_stream(spark, tables_dir, "landed_files"), note_landings(landings), os.path.join(out, "checkpoint"))
    if not has_output(spark, landings):
        return spark.createDataFrame([], UPDATES_SCHEMA)
    return landing_changes(spark.read.parquet(landings).drop("batch_id"))
