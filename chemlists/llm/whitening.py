"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The mean and the centred covariance are summed over all distinct vectors in Spark. The driver gets one matrix with a
row and a column for each dimension, finds its leading components (see :mod:`.eigen`), and sends them back to project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemlists.llm.eigen import leading_components
from chemlists.llm.rows import add_by_batch
from chemlists.session import ship_package

MEETING = 16


class Whitening(NamedTuple):
    """``n`` distinct vectors with their ``sums`` by dimension; ``variances`` and ``components`` (columns) of the leading ones."""
    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has an entry at least, none of them null, NaN or infinite."""
    good = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, good), F.lit(False))


def of_common_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the most frequent length, the shorter of two that tie."""
    length = F.size(vector)
    most = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(length == most.length) if most else rows


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: T.DataType) -> DataFrame:
    """One row for each task: the sum of ``part`` over its rows, taken as matrices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0))).ravel() for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["entries"])

    return rows.mapInArrow(run, T.StructType([T.StructField("entries", T.ArrayType(kind))]))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: T.DataType) -> np.ndarray:
    """The sum of ``part`` over all rows. The tasks' sums meet in :data:`MEETING` further tasks, whose sums reach the driver."""
    ship_package(vectors.sparkSession)
    sums = _added_up(_added_up(vectors, part, kind).repartition(MEETING), lambda x: x.sum(axis=0), kind).collect()
    return np.sum([r.entries for r in sums], axis=0) if sums else np.empty(0)


def fit(rows: DataFrame, vector: str, most: int) -> Whitening:
    """Up to ``most`` leading components of the distinct vectors in ``rows``.

    Every vector must have the same length and only finite entries (:func:`is_finite`, :func:`of_common_length`). Sums
    of whole numbers are exact. Components without variance are left out, so identical vectors or an empty table give none.
    Repeated vectors are merged within tasks before the shuffle.
    """
    distinct = rows.select(vector).distinct().checkpoint()
    n = distinct.count()
    whole = isinstance(rows.schema[vector].dataType.elementType, T.IntegralType)
    sums = _summed(distinct, lambda x: x.sum(axis=0, dtype=np.int64 if whole else float), T.LongType() if whole else T.DoubleType())
    if not n:
        return Whitening(0, sums, np.empty(0), np.empty((0, 0)), 0.0, 0.0)
    mean, size = sums / n, len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, T.DoubleType()).reshape(size, size) / n
    variances, components = leading_components((covariance + covariance.T) / 2, most)
    scaled = components / np.sqrt(variances)

    def projected(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), (x - mean) @ scaled])
        return z.T @ z

    moments = _summed(distinct, projected, T.DoubleType()).reshape(len(variances) + 1, -1) / n
    error = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(variances))
    return Whitening(n, sums, variances, components, float(np.trace(covariance)), float(np.abs(error).max(initial=0)))


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``rows`` plus ``whitened``: each vector's place along each component, in standard deviations.

    The vectors must be such as the model was fitted on. A column named whitened is replaced.
    """
    scaled = model.components / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list[pa.Array]:
        x = _matrix(vectors)
        z = (x - model.sums / model.n) @ scaled if len(x) else np.empty((0, 0))
        return [pa.array(list(z), pa.list_(pa.float64()))]

    return add_by_batch(rows, vector, [T.StructField("whitened", T.ArrayType(T.DoubleType()))], project)
