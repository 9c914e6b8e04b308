"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chemlists.session import ship_package

# Up to this many ids are broadcast (16 bytes each, so a few MB); more are joined by a shuffle.
BROADCAST_IDS = 500_000


# Bytes (or list elements) of the source column that are worked on at once in a task.
SLICE = 8_000_000


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def add_by_batch(df: DataFrame, source: str, fields: list[T.StructField],
                 compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` plus ``fields``, computed from the column ``source`` by Arrow batches.

    ``compute`` gets the column's values for some rows, about :data:`SLICE` bytes or one
    longer value, and returns one array per field. A field that ``df`` has already is replaced.
    """
    ship_package(df.sparkSession)
    names = {f.name.lower() for f in fields}
    value = free_name(df, "_value")
    rest = [c for c in df.columns if c.lower() not in names]
    shown = df.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{source}`").alias(value))
    schema = T.StructType([*(f for f in shown.schema.fields if f.name != value), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            made = compute(batch.column(batch.num_columns - 1))
            own = [batch.column(i).cast(arrow.field(i).type) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*own, *made], names=[f.name for f in schema.fields])

    return shown.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose last column has about :data:`SLICE` bytes or elements."""
    values = batch.column(batch.num_columns - 1)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield batch.slice(start, end - start)
        start = end


def without_ids(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``dropped``; a null key stays.

    ``dropped`` is counted first and broadcast only when it has at most
    :data:`BROADCAST_IDS` rows, so pass a stored or checkpointed table.
    """
    ids = dropped.select(F.col(f"`{key}`")).where(F.col(f"`{key}`").isNotNull())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, key, "left_anti").select(*(F.col(f"`{c}`") for c in df.columns))


def filter_by(df: DataFrame, added: set[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``keep`` leaves of ``df``, with the columns of ``df`` and no others.

    ``keep`` may add columns named in ``added`` on its way; those that ``df`` has of that name are set aside for it.
    """
    aside = {c: free_name(df, f"_own_{c}") for c in df.columns if c.lower() in added}
    kept = keep(df.withColumnsRenamed(aside))
    return kept.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in df.columns))
