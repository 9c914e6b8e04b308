"""The source registry: attaching list metadata and per-source manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemlists.operators.partitioning import estimated_bytes

# A registry is one row per collected list; beyond this many rows or bytes of
# files it is treated as data and joined without a broadcast.
REGISTRY_BROADCAST_ROWS = 100_000
REGISTRY_BROADCAST_BYTES = 32 * 1024 * 1024


def registry_is_small(sources: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> bool:
    """True when the registry is small in rows and bytes, so it and anything
    with at most one row per source may be broadcast."""
    return estimated_bytes(sources) <= REGISTRY_BROADCAST_BYTES and sources.count() <= max_rows


def registry_side(sources: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> DataFrame:
    """The registry marked for broadcast once its row count is checked to be small."""
    return F.broadcast(sources) if registry_is_small(sources, max_rows) else sources


def source_lookup(df: DataFrame, sources: DataFrame,
                  columns=("name", "description", "base_url", "file_name")) -> DataFrame:
    """Attach registry columns by exact source; unknown sources get ``error``."""
    reg = registry_side(sources.select("source", *columns).withColumn("_known", F.lit(True)))
    return (df.join(reg, "source", "left")
              .withColumn("error", F.when(F.col("_known").isNull(), F.lit("unknown source")))
              .drop("_known"))


def dataset_manifest(records: DataFrame, sources: DataFrame,
                     max_rows: int = REGISTRY_BROADCAST_ROWS) -> DataFrame:
    """Per registered source: records, load batches and first/last load time.

    Unregistered sources are dropped by a semi-join before the aggregation,
    so the aggregate has at most one row per registered source. When the
    registry's row count is within ``max_rows``, both the registry keys and
    that aggregate are broadcast; otherwise both joins shuffle.
    """
    mark = F.broadcast if registry_is_small(sources, max_rows) else (lambda df: df)
    per_source = (records.join(mark(sources.select("source")), "source", "left_semi")
                         .groupBy("source")
                         .agg(F.count(F.lit(1)).alias("item_count"),
                              F.count_distinct("batch_id").alias("n_batches"),
                              F.min("loaded_at").alias("first_loaded"),
                              F.max("loaded_at").alias("last_loaded")))
    return (sources.select("source", "name", "base_url")
                   .join(mark(per_source), "source", "left")
                   .select("source", "name", "base_url",
                           F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                           F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"),
                           "first_loaded", "last_loaded"))
