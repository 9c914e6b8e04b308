"""The prefix trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chemlists.llm.prefix_trie import number_turns, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def built(spark, conversations, parts=5):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(parts)
    return {tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()}


# Made-up turns of a letter or two.
def branching(rng: random.Random) -> dict:
    return {c: [("user", rng.choice("ab") * rng.randint(0, 2)) for _ in range(rng.randint(0, 7))] for c in range(-3, 90)}


@pytest.mark.parametrize("conversations", [
    branching(random.Random(2)),
    {5: [("user", str(k)) for k in range(300)], 6: [("user", str(k)) for k in range(150)] + [("user", "x")], 7: []},  # a chain over several tasks
    {c: [("user", "same"), ("assistant", "same")] for c in range(60)},
    {3: []},
    {},
], ids=["branching", "chain", "copies", "no turns", "empty"])
def test_equals_a_plain_trie(spark, conversations):
    assert built(spark, conversations) == plain_trie(conversations)


def test_turns_without_order_role_or_text(spark):
    rows = [(1, None, None, "first"), (1, 4, "user", None), (None, 1, "user", "lost"), (1, 2, "user", "b"), (1, 2, "user", "b")]
    numbered = number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [(r.depth, r.role, r.text) for r in numbered.orderBy("depth").collect()] == [
        (1, "", "first"), (2, "user", "b"), (3, "user", "b"), (4, "user", "")]
