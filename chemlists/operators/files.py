"""Landing-folder listings: new files and the newest complete file per folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of downloads still in progress.
PARTIAL_SUFFIXES = (".crdownload", ".part", ".tmp")

# Data files the collectors decode.
DATA_SUFFIXES = (".xlsx", ".csv")


def ends_with_any(c: Column, suffixes: Sequence[str]) -> Column:
    """Case-sensitive match of any suffix at the end of the value."""
    if not suffixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.endswith(s) for s in suffixes])


def is_partial(path: Column) -> Column:
    return ends_with_any(path, PARTIAL_SUFFIXES)


def new_files(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Paths in ``current`` that appear nowhere in ``earlier``, compared exactly."""
    fresh = current.join(earlier.select("path"), "path", "left_anti")
    return (fresh.groupBy("path")
                 .agg(F.min(F.struct("modified_at", "file_id", "folder")).alias("_first"))
                 .select("path", F.col("_first.folder").alias("folder"),
                         F.col("_first.modified_at").alias("first_modified")))


def utc_instant(text: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC whatever the session time zone."""
    return F.to_timestamp(F.lit(text.strip() + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def new_files_since(listing: DataFrame, cutoff: str) -> DataFrame:
    """Paths first landed at or after ``cutoff``.

    The earlier listing is the rows before the cutoff and the current one is
    all rows; a path is new exactly when its first landing is not before the
    cutoff, so one aggregation replaces the anti-join.
    """
    first = (listing.groupBy("path")
                    .agg(F.min(F.struct("modified_at", "file_id", "folder")).alias("_first")))
    return (first.filter(F.col("_first.modified_at") >= utc_instant(cutoff))
                 .select("path", F.col("_first.folder").alias("folder"),
                         F.col("_first.modified_at").alias("first_modified")))


def newest_complete_file(listing: DataFrame, suffixes: Sequence[str] = DATA_SUFFIXES) -> DataFrame:
    """Per folder, the newest data file, unless the folder holds a partial download.

    One aggregation per folder: whether any partial download is present, and
    the best data file by (newest modification, then path, then file id).
    """
    matching = ends_with_any(F.col("path"), suffixes)
    candidate = F.when(matching, F.struct(
        (-F.unix_micros("modified_at")).alias("_neg_time"), "path", "file_id", "modified_at", "length"))
    per_folder = (listing.groupBy("folder")
                         .agg(F.bool_or(is_partial(F.col("path"))).alias("_partial"),
                              F.min(candidate).alias("_best")))
    return (per_folder.filter(~F.col("_partial") & F.col("_best").isNotNull())
                      .select("folder", F.col("_best.file_id").alias("file_id"),
                              F.col("_best.path").alias("path"),
                              F.col("_best.modified_at").alias("modified_at"),
                              F.col("_best.length").alias("length")))
