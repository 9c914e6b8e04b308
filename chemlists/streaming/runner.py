"""Shared plumbing for the incremental jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chemlists.storage import file_system
from chemlists.tables import table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one stored table's Parquet files."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_folder(spark, path):  # part files, and those that arrive later
        return reader.parquet(path)
    # A file stream reads folders only, so a table in a single file is picked out of the one it lies in.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark reads."""
    fs, at = file_system(spark, path)
    return fs.getFileStatus(at(path)).isDirectory()


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def has_output(spark: SparkSession, root: str) -> bool:
    """Whether any batch has written under ``root``; works for any Hadoop file system."""
    try:
        spark.read.parquet(root).schema
    except AnalysisException:
        return False
    return True
