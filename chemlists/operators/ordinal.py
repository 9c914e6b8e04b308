"""Dense 1-based positions over a globally sorted DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemlists.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the row's place within its partition in
# the low 33 bits and the partition index above them.
_ROW_BITS = 33


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ord",
                 kind: str = "int") -> DataFrame:
    """Sort ``df`` by ``order`` and number the rows 1, 2, ... in that order, as type ``kind``."""
    return numbered(df, order, name, kind).orderBy(name)


def numbered(df: DataFrame, order: Sequence[Column], name: str, kind: str) -> DataFrame:
    """Number the rows as :func:`with_ordinal` does, for jobs that need no second sort by number, such as a write in blocks.

    The rows are range-sorted and checkpointed, which fixes their partitions.
    Each row's place within its partition comes from
    ``monotonically_increasing_id``; the partition's offset comes from a table
    of partition sizes, one row per partition (so bounded by the partition
    count) and broadcast. No step gathers the rows into one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), "_part", "inner")
    within = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ord_col = (F.coalesce(F.col("_offset"), F.lit(0)) + within + 1).cast(kind).alias(name)
    return placed.select(ord_col, *df.columns)
