"""Final messages from a chat's event log, by sorting and grouping alone.

A message is what was said in its turn since the last event that removed or replaced it. That event is found for every
turn as a running maximum, so no event has to wait for the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemlists.session import ensure_checkpoint_dir

#: Turns whose removals are compared within one group.
TURN_BLOCK = 1024
_APPLIED = ("delta", "edit", "regenerate")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every message that exists at the end.

    ``events`` has log_id, conv_id, seq, turn, role, kind and text, in any order. Of rows with the same conv_id and seq the one with the lowest
    log_id counts. delta appends its text, edit replaces the message, regenerate empties it; the latter two also remove all later turns. Other
    kinds change nothing. A null text counts as empty. The role is that of the last event applied. Memory is bounded by the longest message.
    """
    ensure_checkpoint_dir(events.sparkSession)
    first = events.groupBy("conv_id", "seq").agg(F.min_by(F.struct("turn", "role", "kind", "text"), "log_id").alias("_e"))
    applied = first.select("conv_id", "seq", "_e.*").where(F.col("kind").isin(*_APPLIED)).checkpoint()

    block = F.floor(F.col("turn") / TURN_BLOCK).alias("block")
    turns = applied.groupBy("conv_id", "turn").agg(F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("cut")).select("*", block)
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.max("cut").alias("cut")).select(
        "conv_id", "block", F.max("cut").over(before("conv_id", "block")).alias("_blocks_before"))
    removed = (turns.withColumn("_turns_before", F.max("cut").over(before("conv_id", "block", "turn")))
                    .join(blocks, ["conv_id", "block"])
                    .select("conv_id", "turn", F.greatest("_turns_before", "_blocks_before").alias("removed")).checkpoint())

    alive = applied.join(removed, ["conv_id", "turn"]).where(F.col("removed").isNull() | (F.col("seq") > F.col("removed")))
    said = F.struct("seq", F.when(F.col("kind") != "regenerate", F.coalesce("text", F.lit(""))).otherwise("").alias("text"))
    messages = alive.groupBy("conv_id", "turn").agg(
        F.max_by("role", "seq").alias("role"), F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("_from"), F.sort_array(F.collect_list(said)).alias("_said"))
    kept = F.filter("_said", lambda s: F.col("_from").isNull() | (s["seq"] >= F.col("_from")))
    return messages.select("conv_id", "turn", "role", F.array_join(F.transform(kept, lambda s: s["text"]), "").alias("text"))
