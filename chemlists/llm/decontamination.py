"""Finding benchmark passages in documents by Wu-Manber search.

An item is searched as all its windows of ten consecutive words. Texts and
windows are normalised to words between single spaces, so an occurrence of
a window's words is an occurrence of its string. The search looks at the last
eight bytes of where a window's head would lie. A shift table says how far ahead the next
window can be, most often past all of it; where the shift is zero, the windows with
that end of head are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemlists.llm.rows import add_by_batch, filter_by, free_name, text_or_empty

WINDOW = 10
BLOCK = 8
#: Bytes of item texts searched for in one pass over the documents; more take more passes.
PASS_BYTES = 2_000_000
#: Results of several passes are joined by broadcast up to this many word positions and ids.
BROADCAST_VALUES = 2_000_000

_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("hit_runs", T.ArrayType(T.IntegerType())),
           T.StructField("item_ids", T.ArrayType(T.StringType()))]

# A word has digits, ASCII letters in lower case, and all characters beyond ASCII.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
               for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


class Search:
    """Shift and bucket tables for windows of about equal length; ``windows``: string to item positions."""

    def __init__(self, windows: dict[bytes, list[int]]):
        self.windows = windows
        self.head = min(map(len, windows))
        self.block = min(BLOCK, self.head)
        self.longest = self.head - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.bucket: dict[bytes, list[bytes]] = defaultdict(list)
        for window in windows:
            for end in range(self.block, self.head + 1):
                part = window[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.longest), self.head - end)
            self.bucket[window[self.head - self.block:self.head]].append(window)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        shift, longest, block, head = self.shift.get, self.longest, self.block, self.head
        at, end = head, len(text)
        while at <= end:
            part = text[at - block:at]
            ahead = shift(part, longest)
            if ahead:
                at += ahead
                continue
            for window in self.bucket[part]:
                if text.startswith(window, at - head):
                    yield at - head, window
            at += 1


def searches(items: list[tuple[int, str | None]]) -> list[Search]:
    """One search for each class of window lengths, so that a short item does not slow the rest."""
    classes: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - WINDOW + 1) if found else 0):
            window = b" %s " % b" ".join(found[i:i + WINDOW])
            owners = classes[min(6, len(window).bit_length())][window]
            if item not in owners[-1:]:
                owners.append(item)
    return [Search(dict(windows)) for windows in classes.values()]


def hits(text: str | None, tables: list[Search]) -> tuple[int, list[int], list[int]]:
    """Number of words, hit words as runs [from, to, from, to, ...], positions of the items found."""
    found = words(text)
    line = b" %s " % b" ".join(found)
    runs, items = [], set()
    for table in tables:
        word = last = 0
        for start, window in table.occurrences(line):
            word += line.count(b" ", last, start)
            last = start
            runs.append((word, word + window.count(b" ") - 1))
            items.update(table.windows[window])
    return len(found), joined(runs), sorted(items)


def joined(runs: list[tuple[int, int]]) -> list[int]:
    """The runs in order, those that touch or overlap as one."""
    out: list[int] = []
    for a, b in sorted(runs):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _passes(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in items.select(F.col(f"`{key}`").cast("string"), text_or_empty(text)).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size > PASS_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` plus ``n_words``, ``hit_runs`` and ``item_ids``, over whole texts.

    hit_runs holds [first, end) of each run of hit words, one after the other;
    item_ids the ids of the items with occurring windows, distinct, sorted as strings. An item of
    fewer words than a window is one window; one without words has none. A null document has no words.
    An item with a null id counts for hit_runs only. Columns of these names are replaced.

    The benchmark is read in blocks of :data:`PASS_BYTES`. If it has more than one, each is searched for in a pass of its own
    over the texts, and what it finds is stored before the next begins: a task holds the tables of one block only.
    """
    blocks = _passes(benchmark, item_key, item_text)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return add_by_batch(docs, text, _FIELDS, _search(docs.sparkSession, first))

    found = None
    for block in chain([first, second], blocks):
        hit = _hit_texts(docs, text, _search(docs.sparkSession, block)).checkpoint()
        found = hit if found is None else found.union(hit)
    found = found.groupBy("_digest").agg(F.flatten(F.collect_list("hit_runs")).alias("_runs"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("_items"))
    found = add_by_batch(found, "_runs", _FIELDS[1:2], _joined_runs).select(
        F.col("_digest").alias("_hit"), F.struct("hit_runs", "_items").alias("_found")).checkpoint()
    held = found.agg(F.sum(F.size("_found.hit_runs") + F.size("_found._items") + 10)).first()[0] or 0
    counted = add_by_batch(docs, text, _FIELDS, _search(docs.sparkSession, []))  # words only
    digest, hit, both = (free_name(counted, name) for name in ("_digest", "_hit", "_found"))
    found = found.toDF(hit, both)
    counted = counted.withColumn(digest, F.sha2(text_or_empty(text), 256))
    marked = counted.join(F.broadcast(found) if held <= BROADCAST_VALUES else found, F.col(digest) == F.col(hit), "left")
    return (marked.withColumn("hit_runs", F.coalesce(F.col(f"{both}.hit_runs"), "hit_runs"))
                  .withColumn("item_ids", F.coalesce(F.col(f"{both}._items"), "item_ids")).drop(digest, hit, both))


def _search(spark: SparkSession, block: list[tuple[str | None, str]]) -> Callable[[pa.Array], list[pa.Array]]:
    shared = spark.sparkContext.broadcast(block)

    def search(texts: pa.Array) -> list[pa.Array]:
        block = shared.value
        tables = _tables(block)
        rows = [hits(t.as_py(), tables) for t in texts]
        return [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                pa.array([sorted({block[i][0] for i in r[2]} - {None}) for r in rows], pa.list_(pa.string()))]
    return search


def _hit_texts(docs: DataFrame, text: str, search: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """What a search finds in each distinct text that has any hit, by the text's digest."""
    texts = docs.select(F.sha2(text_or_empty(text), 256).alias("_digest"), F.col(f"`{text}`").alias("_text"))
    return (add_by_batch(texts, "_text", _FIELDS, search).where(F.size("hit_runs") > 0)
            .select("_digest", "hit_runs", "item_ids").dropDuplicates(["_digest"]))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no window of the benchmark occurs."""
    return filter_by(docs, {"n_words", "hit_runs", "item_ids"},
                     lambda rows: mark_contamination(rows, benchmark, text).where(F.size("hit_runs") == 0))


def _joined_runs(rows: pa.Array) -> list[pa.Array]:
    return [pa.array([joined(list(zip(r[::2], r[1::2]))) for r in rows.to_pylist()], pa.list_(pa.int32()))]


_BUILT: dict = {}


def _tables(block) -> list[Search]:
    """The tables of a block, built once in each worker process."""
    if _BUILT.get("block") is not block:
        _BUILT.update(block=block, tables=searches([(i, text) for i, (_, text) in enumerate(block)]))
    return _BUILT["tables"]
