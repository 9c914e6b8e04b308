"""Reading landing folders of real files as a listing with contents.

Spark's ``binaryFile`` source lists a folder (recursively) and reads every
file's bytes on the executors; the result has the columns of the stored
``landed_files`` table, so every file decoder runs on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def as_listing(files: DataFrame) -> DataFrame:
    """``binaryFile`` rows as (file_id, folder, path, modified_at, length, content).

    The id is a hash of the path and modification time, so a file that lands
    again with a new time is a new landing of the same path.
    """
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        "path",
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def read_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` (optionally matching ``glob``) with its bytes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return as_listing(reader.load(path))


def folder_stream(spark: SparkSession, path: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: each newly landed file arrives once."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return as_listing(reader.load(path))


def read_export_files(spark: SparkSession, path: str, source: str | None = None,
                      glob: str = "*.xml") -> DataFrame:
    """XML export files as rows shaped like the stored exports table.

    ``source`` names the list; by default it is the name of each file's
    folder. The document stays as bytes, so its own encoding declaration is
    honoured when it is parsed.
    """
    files = read_folder(spark, path, glob)
    src = F.lit(source) if source else F.regexp_extract("folder", r"([^/]+)$", 1)
    return files.select(F.col("file_id").alias("doc_id"), src.alias("source"), "path",
                        "modified_at", F.col("content").alias("xml"))


def read_envelope_files(spark: SparkSession, path: str, kind: str, glob: str = "*.json") -> DataFrame:
    """Stored JSON outputs as rows shaped like the stored envelope table."""
    files = read_folder(spark, path, glob)
    return files.select("file_id", "path", F.lit(kind).alias("kind"), "modified_at",
                        F.col("content").alias("body"))
