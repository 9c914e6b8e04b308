"""Spreading small inputs over the cluster before CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A table beyond this size has row groups enough to share out, and moving it would cost more than it gains.
SPREAD_BYTES = 512 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size of ``df``: for a table scan, that of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, min_partitions: int | None = None, most_bytes: int = SPREAD_BYTES) -> DataFrame:
    """Repartition ``df`` only when it is small and has fewer partitions than cores.

    A small stored table is often a single Parquet row group and so a single
    scan task; decoding documents or routing cells is CPU-bound, so such an
    input is spread over the default parallelism first. An input over
    ``most_bytes`` is left untouched, however many cores there are, so no
    shuffle is added at scale. Apply it to a table scan: counting a scan's
    partitions only plans it, while an input that already contains a shuffle
    would have its upstream stages run just to be counted.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) > most_bytes or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# Keys are a few dozen bytes a row, so this many take some 10 MB on each executor.
BROADCAST_KEYS = 200_000


def small_side(keys: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """``keys`` marked for broadcast if there are at most ``most`` rows of them.

    For joins that pick a few documents out of many: otherwise Spark shuffles the documents' bodies before it knows
    how few are wanted. Pass a stored or checkpointed table of narrow rows, since they are counted first.
    """
    return F.broadcast(keys) if keys.count() <= most else keys
