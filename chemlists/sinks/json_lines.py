"""JSON-lines output of records, partitioned by source."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources whose output escapes every non-ASCII character as \uXXXX.
ASCII_SOURCES = ("svhc", "annex_xiv", "annex_xvii")

# ISO-8601 with microseconds, so timestamps read back unchanged.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_line(columns: Sequence[str], ascii_only: bool = False) -> Column:
    """One JSON object with every column, nulls written as null; ``ascii_only`` escapes all other characters."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP,
                      "writeNonAsciiCharacterAsCodePoint": str(ascii_only).lower()})


def write_json_lines(df: DataFrame, path: str, partition: str = "source",
                     order: Sequence[str] = (), ascii_values: Iterable[str] = ASCII_SOURCES) -> None:
    """Write JSON lines under ``path/<partition>=<value>/``, replacing only those partitions.

    Rows are rebalanced on ``partition`` and sorted by (partition, order)
    within each task: a source's rows meet in few tasks, so the file count
    follows the sources, and adaptive execution splits a very large source
    over several tasks. Unlike a range repartition this needs no sampling
    pass over the input. The lines of ``ascii_values`` have their non-ASCII
    characters escaped.
    """
    escaped = F.coalesce(F.col(partition).isin(*ascii_values), F.lit(False))
    line = F.when(escaped, json_line(df.columns, ascii_only=True)).otherwise(json_line(df.columns))
    (df.hint("rebalance", partition).sortWithinPartitions(partition, *order)
       .select(F.col(partition), line.alias("value"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition).text(path))
