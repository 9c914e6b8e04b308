"""Chat training texts from an event log.

A conversation is stored as events: a message starts, grows by streamed deltas, is edited, or is
generated anew. The log is partitioned by conversation and sorted by message and sequence number; a single
pass folds each message's events into its final text and renders it. Memory is
bounded by the longest message, not by the longest conversation.

A turn is rendered as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. In
roles and texts each ``<|`` is written ``<||``, so no text can hold a control string, and reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemlists.session import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turns that a model is trained to write.
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE) + r"\n", re.S)
_BATCH_CHARS = 4_000_000

TURNS = "conv_id long, role string, formatted string, loss_start int, loss_end int"
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def fold(events: Iterable[tuple[str, str | None, str | None]]) -> tuple[str, str]:
    """Role and final text after (action, role, text) events in order.

    start: an empty message of this role, then its text; delta: text goes at the end; edit: text
    replaces all; regenerate: all goes, and deltas follow. A role is changed by a later one that is not null.
    """
    role, parts = "", []
    for action, said_by, text in events:
        role = role if said_by is None else said_by
        if action != "delta":
            parts = []
        if text:
            parts.append(text)
    return role, "".join(parts)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where in it the part under the loss mask starts and ends."""
    # A line feed would end the role early.
    before = f"{OPEN}{escape(role).replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n"
    body = escape(text)
    trained = len(body) if role == TRAINED_ROLE else 0
    return f"{before}{body}{CLOSE}\n", len(before), len(before) + trained


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    for role, text in _TURN.findall(formatted):
        plain = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        yield unescape(plain), unescape(text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (len(row[text]) if text is not None else 0)
        if size > _BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_chats(events: DataFrame) -> DataFrame:
    """One row for each final turn: conv_id, role, formatted, loss_start, loss_end.

    ``events`` has conv_id (long), turn (long), copy (int; tells messages of one turn apart), seq (long), action, role
    and text; more columns are ignored. A conversation's training text is its rows' formatted parts, one after the other: they
    lie in one partition, in order. loss_start and loss_end count characters in formatted.
    Null texts and roles count as empty; events with equal numbers are taken by action, role and text.
    """
    ship_package(events.sparkSession)
    order = ["conv_id", "turn", "copy", "seq"]
    events = (events.select(*order, "action", "role", "text").repartition("conv_id")
                    .sortWithinPartitions(*order, "action", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
                        ("loss_start", pa.int32()), ("loss_end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for (conversation, _, _), own in groupby(_rows(batches), lambda r: r[:3]):
                role, text = fold(r[4:] for r in own)
                yield conversation, role, *render(role, text)
        yield from _batches(turns(), schema, text=2)

    return events.mapInArrow(run, TURNS)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each conversation with digests of what its formatted text says, parsed again.

    turns_sha256 covers role, line feed, text, line feed of each turn; loss_sha256 all text
    under the loss mask. ``formatted`` comes straight from :func:`format_chats`, so
    each conversation lies in one partition, in order, and is digested as it streams by.
    """
    ship_package(formatted.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conversation, own in groupby(_rows(batches), lambda r: r[0]):
                all_turns, trained, n, loss, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, _, text, start, end in own:
                    for role, said in parse(text):
                        n += 1
                        all_turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                    masked = unescape(text[start:end])
                    loss += len(masked)
                    chars += len(text)
                    trained.update(masked.encode("utf-8", "replace"))
                yield conversation, n, all_turns.hexdigest(), loss, trained.hexdigest(), chars
        yield from _batches(conversations(), schema)

    return formatted.mapInArrow(run, READ_BACK)
