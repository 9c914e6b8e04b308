"""Messages from the event log against applying the events one by one."""

from __future__ import annotations

import os
import random

import pytest

from chemlists.llm.event_log import TURN_BLOCK, final_messages


def applied(rows) -> dict:
    """(conv_id, turn): role and text, from rows (log_id, conv_id, seq, turn, role, kind, text)."""
    once, chats = {}, {}
    for row in sorted(rows, key=lambda r: r[0]):
        once.setdefault((row[1], row[2]), row)
    for _, conv, _, turn, role, kind, text in sorted(once.values(), key=lambda r: (r[1], r[2])):
        chat = chats.setdefault(conv, {})
        if kind in ("edit", "regenerate"):
            chats[conv] = chat = {t: m for t, m in chat.items() if t < turn}
        if kind in ("edit", "delta", "regenerate"):
            chat[turn] = role, chat.get(turn, ("", ""))[1] + ("" if kind == "regenerate" else text or "")
    return {(conv, turn): message for conv, chat in chats.items() for turn, message in chat.items()}


def made_up(seed: int, n: int, turns: int) -> list[tuple]:
    rng = random.Random(seed)
    kinds = ["delta"] * 20 + ["edit", "regenerate", "stop", "other"]
    rows = [(rng.randrange(10 ** 9), rng.randrange(3), rng.randrange(n), rng.randrange(turns), rng.choice(["user", "assistant"]),
             rng.choice(kinds), rng.choice([None, "", " ", "\n", "a", "벤", "́"])) for _ in range(n)]
    return rows + [(r[0] + 10 ** 9, *r[1:]) for r in rows[::7]]


@pytest.mark.parametrize("rows", [made_up(1, 400, 12), made_up(2, 900, 3 * TURN_BLOCK), []], ids=["short", "many turns", "empty"])
def test_equals_applying_events_in_order(spark, rows):
    events = spark.createDataFrame(rows, "log_id long, conv_id long, seq int, turn int, role string, kind string, text string").repartition(4)
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in final_messages(events).collect()} == applied(rows)


def test_stored_log(spark, odd_dir, sf001):
    for tables in (odd_dir, sf001):
        log = spark.read.parquet(os.path.join(tables, "chat_log.parquet")).select("log_id", "conv_id", "seq", "turn", "role", "kind", "text")
        assert {(r.conv_id, r.turn): (r.role, r.text) for r in final_messages(log).collect()} == applied([tuple(r) for r in log.collect()])
