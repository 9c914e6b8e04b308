"""Token files: the ids of a corpus, entropy-coded in blocks that can be read in parallel.

The ids of all documents, in the order of their keys, form one sequence, as a training job reads it. It is stored as Parquet:

* ``counts``: how often each id occurs (``id``, ``count``). All blocks share the coding table made from it.
* ``blocks``: one row for each run of whole documents. ``keys`` and ``lengths`` list them, ``start`` is the number of ids
  before the block, and ``words``, ``states`` and ``offsets`` are its coded ids (see :mod:`.range_coding`). ``checks`` holds a
  CRC-32 for each segment, taken over its ids as little-endian 32-bit integers.

A block needs nothing of the others, and within a long one each checkpoint is a place to begin.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chemlists.llm.bpe import ChunkStore
from chemlists.llm.range_coding import LANES, SEGMENT, Coded, Table
from chemlists.llm.rows import text_or_empty
from chemlists.session import ship_package

#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 20
_ID = np.dtype("<u4")
_PACKING = "zstd"  # of ids that wait for the counts
_CODED = (("words", "<u4"), ("states", "<u8"), ("offsets", "<i8"), ("checks", "<u4"))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> ChunkStore:
    return ChunkStore(path)


def _by_row(df: DataFrame, schema: T.StructType, rows: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """What ``rows`` makes of each partition's rows, for rows so large that each gets a batch of its own."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows))
        for made in rows(taken):
            yield pa.RecordBatch.from_pylist([made], arrow)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def _document_fields(key: T.DataType) -> list[T.StructField]:
    return [T.StructField("start", T.LongType()), T.StructField("keys", T.ArrayType(key)), T.StructField("lengths", T.ArrayType(T.LongType()))]


def _runs(rows: Iterator[dict], tokenizer: str, end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The keys and ids of documents, in runs of about :data:`BLOCK_IDS` ids."""
    keys, ids, held = [], [], 0
    for row in rows:
        keys.append(row["key"])
        ids.append(np.append(_tokenizer(tokenizer).fresh_ids(row["text"]), end_id).astype(_ID))
        held += len(ids[-1])
        if held >= BLOCK_IDS:
            yield keys, ids
            keys, ids, held = [], [], 0
    if keys:
        yield keys, ids


def _plain_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of packed ids, whose ``start`` counts within the partition; then a row with the partition's length and counts."""
    def blocks(rows: Iterator[dict]) -> Iterator[dict]:
        part, start, counts = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        for keys, ids in _runs(rows, tokenizer, end_id):
            every = np.concatenate(ids)
            more = np.bincount(every, minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
            yield {"part": part, "start": start, "keys": keys, "lengths": [*map(len, ids)], "ids": pa.compress(every, _PACKING, asbytes=True)}
            start += len(every)
        seen = np.flatnonzero(counts)
        yield {"part": part, "start": start, "counts": [*zip(seen.tolist(), counts[seen].tolist())]}

    return _by_row(docs, T.StructType([
        T.StructField("part", T.IntegerType()), *_document_fields(docs.schema["key"].dataType), T.StructField("ids", T.BinaryType()),
        T.StructField("counts", T.MapType(T.LongType(), T.LongType()))]), blocks)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to the new folder ``folder``.

    Documents are ordered by ``key``, nulls first; those with equal keys by text. A null text counts as
    empty and gives ``end_id`` alone. Texts are encoded once; their ids wait in the checkpoint folder
    until all are counted. Only a count for each id and a total for each partition reach the driver.
    """
    texts = docs.select(F.col(f"`{key}`").alias("key"), text_or_empty(text).alias("text"))
    plain = _plain_blocks(texts.repartitionByRange("key").sortWithinPartitions("key", "text"), tokenizer, end_id).checkpoint()
    ends = plain.where("counts is not null")
    ends.select(F.explode("counts").alias("id", "count")).groupBy("id").agg(F.sum("count").alias("count")).write.parquet(f"{folder}/counts")
    totals = ends.select("part", "start").orderBy("part").collect()
    before = dict(zip((t.part for t in totals), np.cumsum([0, *(t.start for t in totals)]).tolist()))
    ids, counts = _counts(docs.sparkSession, folder)

    def code(rows: Iterator[dict]) -> Iterator[dict]:
        table = Table(ids, counts)
        for row in rows:
            plain_ids = np.frombuffer(pa.decompress(row["ids"], sum(row["lengths"]) * _ID.itemsize, _PACKING), _ID)
            checks = [zlib.crc32(plain_ids[k:k + SEGMENT]) for k in range(0, len(plain_ids), SEGMENT)]
            yield {"start": before[row["part"]] + row["start"], "keys": row["keys"], "lengths": row["lengths"]} | {
                name: np.asarray(values).astype(kind).tobytes() for (name, kind), values in zip(_CODED, (*table.encode(plain_ids), checks))}

    _by_row(plain.where("ids is not null").drop("counts"), T.StructType([
        *_document_fields(texts.schema["key"].dataType), *(T.StructField(name, T.BinaryType()) for name, _ in _CODED)]), code).write.parquet(f"{folder}/blocks")


def _counts(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Every id that occurs, and how often; as many as the vocabulary has at most."""
    rows = spark.read.parquet(f"{folder}/counts").orderBy("id").collect()
    return np.array([r.id for r in rows], np.int64), np.array([r["count"] for r in rows], np.int64)


def _segments(table: Table, row: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block at the places from ``first`` up to ``last``, out of checked segments."""
    words, states, offsets, checks = (np.frombuffer(row[name], kind) for name, kind in _CODED)
    coded, length = Coded(words, states.reshape(-1, LANES), offsets), sum(row["lengths"])
    last = length if last is None else min(last, length)
    parts = []
    for segment in range(first // SEGMENT, -(-last // SEGMENT)):
        at = segment * SEGMENT
        parts.append(table.decode(coded, segment, min(SEGMENT, length - at)).astype(_ID))
        if zlib.crc32(parts[-1]) != checks[segment]:
            raise ValueError(f"token block at {row['start']}: segment {segment} does not match its checksum")
    skipped = first // SEGMENT * SEGMENT
    return np.concatenate(parts)[first - skipped:last - skipped]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` as little-endian 32-bit integers.

    A segment whose ids do not match their checksum raises an error.
    """
    known, counts = _counts(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    schema = T.StructType([T.StructField("key", blocks.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(known, counts)
        for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows)):
            ends = np.cumsum([0, *row["lengths"]])
            ids = _segments(table, row)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["keys"], arrow.field("key").type), pa.array(row["start"] + ends[:-1]), pa.array(row["lengths"], pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], schema=arrow)

    return blocks.mapInArrow(documents, schema)


def read_range(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """The ids at the places from ``first`` up to ``last`` of the whole sequence: ``start`` of each piece and its ``ids``.

    Only blocks that reach into the range are read, and in them only the segments that do.
    """
    known, counts = _counts(spark, folder)
    schema = T.StructType([T.StructField("start", T.LongType()), T.StructField("ids", T.ArrayType(T.LongType()))])

    def pieces(rows: Iterator[dict]) -> Iterator[dict]:
        table = Table(known, counts)
        for row in rows:
            low = max(first - row["start"], 0)
            yield {"start": row["start"] + low, "ids": _segments(table, row, low, last - row["start"]).tolist()}

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    return _by_row(spark.read.parquet(f"{folder}/blocks").where((F.col("start") < last) & (F.col("start") + size > first)), schema, pieces)
