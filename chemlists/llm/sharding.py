"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, and each claims the first free slot of its
order, so all hold nearly the same number of slots, and adding or removing a
shard moves few of the others' slots. A row's key hashes to a slot; the table
is small and broadcast, so placing a row is one lookup.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemlists.llm.rows import free_name

#: A prime; at 64 shards each holds about 1,024 slots, so shards differ by 0.1 % at most.
SLOTS = 65_537
MAX_SLOTS = 1_000_003


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position in ``shards`` of the shard that claimed it."""
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be unique, and there must be one at least")
    if slots < len(shards) or slots > MAX_SLOTS or any(slots % n == 0 for n in range(2, math.isqrt(slots) + 1)):
        raise ValueError(f"slots must be a prime from the number of shards to {MAX_SLOTS}")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1)
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def place_on_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """``rows`` plus ``slot`` (int) and ``shard`` (string).

    Rows with equal keys share a shard. A null key would gather all such rows
    on one shard, so they are placed by their whole content instead; identical
    ones stay together. Columns named slot or shard are replaced. An
    empty table gives an empty one.
    """
    spark = rows.sparkSession
    rows = rows.drop("slot", "shard")
    lookup = (spark.range(1)
              .select(F.posexplode(F.from_json(F.lit(json.dumps(lookup_table(shards, slots))), "array<int>"))
                      .alias("slot", "_shard_no"))
              .select("slot", F.element_at(F.from_json(F.lit(json.dumps(list(shards))), "array<string>"),
                                           F.col("_shard_no") + 1).alias("shard")))
    name = F.col(f"`{key}`")
    hashed = (F.when(name.isNull(), F.xxhash64(F.to_json(F.struct(*(F.col(f"`{c}`") for c in rows.columns)))))
               .otherwise(F.xxhash64(name.cast("string"))))
    columns = rows.columns
    return (rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
                .join(F.broadcast(lookup), "slot")
                .select(*(F.col(f"`{c}`") for c in columns), "slot", "shard"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as one Parquet folder per shard.

    The rebalance gathers a shard's rows in few files, and splits a shard
    that holds far more than the others over several tasks.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
