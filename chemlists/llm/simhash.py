"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Fingerprints that differ in at most :data:`MAX_DISTANCE` bits are linked.
To find those pairs, the 64 bits are cut into a ring of eight segments of
eight bits. If two fingerprints differ in at most four bits, there is a segment from
which every chain of l consecutive segments holds at most l/2 differing bits
(else the chains' shares would add up to more than four). Such a chain has
its first segment equal, at most one difference in the next two, and at
most two in the next four; so three of the first five segments are equal, in
one of the five patterns below. Fingerprints meet on those 24 bits, are
pruned by the whole chain, and only then get the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemlists.llm.components import components
from chemlists.llm.rows import add_by_batch, filter_by, without_ids

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SEGMENTS = 8
WIDTH = 64 // SEGMENTS
#: Segments after the chain's first that are equal with it.
PATTERNS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4))

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None) -> int:
    """The 64 majority bits over the hashes of all shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS]), SEED)
              for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # bounded memory for very long texts
        part = np.array(hashes[i:i + 65_536], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(texts: pa.Array) -> list[pa.Array]:
    values = np.array([fingerprint(t.as_py()) for t in texts], dtype=np.uint64)
    return [pa.array(values.view(np.int64))]


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``fingerprint`` (its 64 bits as a long)."""
    return add_by_batch(docs, text, [T.StructField("fingerprint", T.LongType())], _fingerprints).drop(text)


def _mask(start: int, segments: tuple[int, ...]) -> int:
    bits = sum(((1 << WIDTH) - 1) << (WIDTH * ((start + s) % SEGMENTS)) for s in segments)
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def _chain_holds(differing: Column, start: int) -> Column:
    """Whether each chain from ``start`` stays within its share of the differences."""
    holds = F.lit(True)
    for length in range(1, SEGMENTS):
        within = F.bit_count(differing.bitwiseAND(F.lit(_mask(start, tuple(range(length))))))
        holds = holds & (within <= length * MAX_DISTANCE // SEGMENTS)
    return holds


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints within :data:`MAX_DISTANCE`, each once.

    ``fingerprints`` has distinct values in the column ``fingerprint``.
    """
    keys = [(start, (0, *pattern)) for start in range(SEGMENTS) for pattern in PATTERNS]
    meeting = fingerprints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(k).cast("int").alias("k"), F.col("fingerprint").bitwiseAND(F.lit(_mask(*key))).alias("bits"))
        for k, key in enumerate(keys)))).alias("_key")).select("fingerprint", "_key.k", "_key.bits")
    a, b = meeting.alias("a"), meeting.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    own_chain = F.lit(False)
    for start in range(SEGMENTS):
        mine = (F.col("a.k") >= start * len(PATTERNS)) & (F.col("a.k") < (start + 1) * len(PATTERNS))
        own_chain = own_chain | (mine & _chain_holds(differing, start))
    # A pair may meet on several keys; the first whose chain holds reports it.
    first = F.coalesce(*(F.when(_chain_holds(differing, start), F.coalesce(*(
        F.when(differing.bitwiseAND(F.lit(_mask(start, (0, *pattern)))) == 0, F.lit(start * len(PATTERNS) + i))
        for i, pattern in enumerate(PATTERNS)))) for start in range(SEGMENTS)))
    return (a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & own_chain & (F.bit_count(differing) <= MAX_DISTANCE) & (first == F.col("a.k")))
             .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    component_id is the smallest key that is reachable over links, the row's
    own included. Equal fingerprints are one node, so a group of thousands of
    exact copies costs one row in the pair search. Texts that are null, empty
    or without words have fingerprint zero and are linked like any other. Rows with
    a null key take part; if a whole group has null keys, so is its component_id.
    """
    docs = docs.select(F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").cast("string").alias("_text"))
    marked = with_fingerprints(docs, "_text").checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("_id").alias("first_id")).checkpoint()
    groups = components(linked_fingerprints(classes))
    joined = (classes.join(groups, classes["fingerprint"] == groups["node"], "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    # Stored first, so that the join below gets an exchange on each side and Spark may split a large group.
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = joined.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return (marked.join(named, "fingerprint")
                  .select(F.col("_id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id"))


def first_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that have the smallest key of their group; rows with a null key stay.

    Where different texts share a key, each is judged by its own group.
    """
    groups = near_duplicate_groups(docs, text, key)
    later = F.col(key) != F.col("component_id")
    dropped = (groups.groupBy(key).agg(F.bool_or(later).alias("_any"), F.bool_and(later).alias("_all"))
                     .where("_any").checkpoint())
    kept = without_ids(docs, dropped, key)
    shared = dropped.where("not _all").select(key)
    if shared.isEmpty():
        return kept
    copies = groups.where(later).join(shared, key, "left_semi").select(key, "fingerprint").distinct()

    def firsts(rows: DataFrame) -> DataFrame:
        marked = with_fingerprints(rows.withColumn("_text", F.col(f"`{text}`").cast("string")), "_text")
        return (marked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
                      .join(copies, [key, "fingerprint"], "left_anti"))

    return kept.union(filter_by(docs.join(shared, key, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns)),
                                {"fingerprint", "_text"}, firsts))
