"""Trie of the turns that conversations begin with, to see how much a prefix cache saves.

A node stands for a sequence of turns, its members are the conversations that begin with it. Sequences are told apart by a
polynomial of their turns' digests modulo a prime. Polynomials of pieces can be put together, so a conversation
may lie over many tasks: each works out its own piece, and a row for each task says what comes before the next one.

Totals over subtrees come from a centroid decomposition of the parent edges: in every component one node is taken out
such that no part left has more than half the weight. The total below it is added to the nodes on its path to the
component's top, and the parts go into the next round. A chain of a million turns takes as many rounds as a broad tree of that size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chemlists.llm.rows import text_or_empty
from chemlists.session import ship_package

_PRIME = (1 << 127) - 1
_BASE = 3 ** 79  # any large number below the prime
_ROOT = bytes(16)
#: Ids from so many neighbouring numbers are joined before they meet the others of their node.
_ID_BLOCK = 1024


def _pack(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _after(before: int, length: int, piece: int) -> int:
    """The polynomial of a sequence and a piece of ``length`` turns behind it."""
    return (before * pow(_BASE, length, _PRIME) + piece) % _PRIME


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text and any others) plus ``depth``, ``prefix`` and ``above``, stored at the checkpoint folder.

    Turns are numbered from 1 by ``turn``, nulls first, and those with equal ones by content. Null roles and texts become empty;
    rows without a ``conv_id`` are left out. ``prefix`` tells apart the sequences up to this turn, and ``above`` those up to the one before.
    """
    own = ("depth", "prefix", "above", "_digest", "_part")
    kept = turns.select(*(F.col(f"`{c}`") for c in turns.columns if c.lower() not in own)).where("conv_id is not null")
    kept = kept.withColumns({"role": text_or_empty("role"), "text": text_or_empty("text")})
    content = F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    order = ("conv_id", "turn", "_digest")
    ordered = (kept.withColumn("_digest", F.unhex(F.substring(F.sha2(content, 256), 1, 30)))
                   .repartitionByRange(*order).sortWithinPartitions(*order))
    added = [T.StructField("depth", T.LongType()), T.StructField("prefix", T.BinaryType()), T.StructField("above", T.BinaryType())]
    schema = T.StructType([*ordered.schema.fields, *added, T.StructField("_part", T.IntegerType())])
    arrow, names = to_arrow_schema(schema), kept.columns

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, depth, prefix = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            made = []
            for conv, digest in zip(batch.column("conv_id").to_pylist(), batch.column("_digest").to_pylist()):
                if conv != last:
                    last, depth, prefix = conv, 0, 0
                above, depth = prefix, depth + 1
                prefix = (above * _BASE + int.from_bytes(digest, "big")) % _PRIME
                made.append((depth, _pack(prefix), _pack(above), part))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*made))] if made else [pa.array([], f.type) for f in arrow], schema=arrow)

    ship_package(turns.sparkSession)
    pieces = ordered.mapInArrow(within_task, schema).checkpoint()
    before, running = {}, None
    ends = pieces.groupBy("_part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "prefix")).alias("last"))
    for end in ends.orderBy("_part").toLocalIterator():
        conv, depth, prefix = end.last.conv_id, end.last.depth, int.from_bytes(end.last.prefix, "big")
        if running and running[0] == end.first:
            before[end._part] = running
            if conv == end.first:
                depth, prefix = running[1] + depth, _after(running[2], depth, prefix)
        running = conv, depth, prefix

    def over_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rest = batch.select([f.name for f in added]).to_pydict(), batch.select(names).columns
            for row, (conv, part) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("_part").to_pylist())):
                first, depth, prefix = before.get(part, (None, 0, 0))
                if conv == first:
                    here = own["depth"][row]
                    for name, length in (("prefix", here), ("above", here - 1)):
                        own[name][row] = _pack(_after(prefix, length, int.from_bytes(own[name][row], "big")))
                    own["depth"][row] += depth
            yield pa.RecordBatch.from_arrays([*rest, *(pa.array(own[f.name], arrow.field(f.name).type) for f in added)], names=[*names, *own])

    return pieces.mapInArrow(over_tasks, T.StructType([*kept.schema.fields, *added])).checkpoint()


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``prefix`` and ``ends_sha256``: the SHA-256 of the ids that end there, in rising order, joined by commas."""
    block = F.floor(F.col("conv_id") / _ID_BLOCK)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("prefix", block.alias("block")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        row = lambda: pa.RecordBatch.from_pydict({"prefix": pa.array([node], pa.binary()), "ends_sha256": [sha.hexdigest()]})
        for batch in batches:
            for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if prefix == node:
                    sha.update(b"," + ids.encode())
                else:
                    if sha:
                        yield row()
                    node, sha = prefix, hashlib.sha256(ids.encode())
        if sha:
            yield row()

    return pieces.repartition("prefix").sortWithinPartitions("prefix", "block").mapInArrow(digest, "prefix binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``prefix`` and the sum of each of ``values`` over the node's subtree, itself included.

    ``nodes`` has prefix, conv_id (a member), depth and weight (of the subtree); ``paths`` has conv_id, depth, prefix and above for each turn of
    these members. Rounds grow with the logarithm of the whole weight. Each is stored, so a lost executor costs one round at most.
    """
    paths = paths.select("conv_id", F.col("depth").alias("_depth"), F.col("prefix").alias("branch"), F.col("above").alias("over"))
    parts = nodes.select("prefix", "conv_id", "depth", "weight", *values, F.lit(_ROOT).alias("component"))
    rounds = []
    while True:
        parts = parts.checkpoint()
        if parts.isEmpty():
            break
        # Stored before each join, so that Spark may split the rows of a large component.
        whole = parts.groupBy("component").agg(F.max("weight").alias("whole")).checkpoint()
        heavy = F.col("weight") * 2 > F.col("whole")  # holds on the path from the top to the centroid, and nowhere else
        centres = (parts.join(whole, "component").where(heavy).groupBy("component", "whole")
                        .agg(F.min(F.struct("weight", "prefix", "depth")).alias("centre")).checkpoint())
        split = (parts.join(centres, "component")
                      .withColumns({"above_centre": heavy, "_depth": F.col("centre.depth") + 1})
                      .join(paths, ["conv_id", "_depth"], "left")
                      .withColumn("below", F.coalesce((F.col("depth") >= F.col("_depth")) & (F.col("over") == F.col("centre.prefix")), F.lit(False)))
                      .drop("_depth", "over").checkpoint())
        rounds.append(split)
        parts = split.where(F.col("prefix") != F.col("centre.prefix")).select(
            "prefix", "conv_id", "depth", (F.col("weight") - F.when(F.col("above_centre"), F.col("centre.weight")).otherwise(0)).alias("weight"),
            *values, F.when(F.col("below"), F.col("branch")).otherwise(F.col("component")).alias("component"))
    if not rounds:
        return nodes.select("prefix", *values)
    steps = rounds[0]
    for later in rounds[1:]:
        steps = steps.unionByName(later)
    centre = F.col("centre.prefix").alias("centre")
    below = (steps.where(F.col("below") | (F.col("prefix") == F.col("centre.prefix"))).groupBy(centre)
                  .agg(*(F.sum(v).alias(v) for v in values)).checkpoint())
    return (steps.where("above_centre").select("prefix", centre).join(below, "centre")
                 .groupBy("prefix").agg(*(F.sum(v).alias(v) for v in values)))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each node of the trie, from the root, which has no turns and every conversation as member.

    ``turns`` has conv_id, turn, role and text (see :func:`number_turns` for their order, nulls and ties); ``conversations`` lists every
    ``conv_id``, also those without turns. No conversation gives no row.

    ``conv_id`` is the smallest member, which names the node together with ``depth``; ``parent_conv_id`` names its parent that way. ``n_convs`` counts
    members, ``n_children`` nodes one turn longer, ``n_leaves`` nodes without children in the subtree. ``saved_tokens`` sums, over the subtree, the
    characters that a cache spares when all members but one reuse a node's last turn. ``ends_sha256`` is a digest of the members that end here.
    """
    numbered = number_turns(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", "depth", "prefix", "above", F.length("text").cast("long").alias("n_chars"))
    ids = conversations.select(F.col("conv_id").cast("long")).union(numbered.select("conv_id")).where("conv_id is not null").distinct()
    starts = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("prefix"),
                        F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("n_chars"))
    paths = numbered.union(starts).checkpoint()
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("last")).checkpoint()
    placed = paths.join(last, "conv_id")
    nodes = placed.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"), F.count(F.lit(1)).alias("n_convs"),
        F.min("n_chars").alias("n_chars"), F.sum(F.col("last") - F.col("depth") + 1).alias("weight")).checkpoint()
    children = nodes.where("above is not null").groupBy(F.col("above").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                  .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars")}).checkpoint())
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"])
    ends = _digests_of_ends(placed.where("depth = last").select("prefix", "conv_id"))
    parents = nodes.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(parents, "above", "left").join(totals, "prefix").join(ends, "prefix", "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
