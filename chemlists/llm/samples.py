"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows: those whose ``key`` has the smallest hashes; rows with a null key are left out.

    The choice does not depend on partitioning or order. Only keys are sorted,
    by a top-k in each task, and the chosen ones are broadcast (8 bytes each).
    """
    keys = (rows.select(key).where(F.col(key).isNotNull()).distinct()
                .orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(most))
    return rows.join(F.broadcast(keys), key, "left_semi")
