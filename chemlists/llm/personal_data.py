"""Finding personal data: fixed formats, and what boosted trees accept beyond them.

Generators propose every span that could be personal data, overlapping ones too: each run of
digit groups within a longer one, and addresses written around filters. Boosted trees
judge a span's format and context. What reaches its kind's calibrated threshold and
overlaps nothing better is added to the spans in fixed formats.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator
from functools import partial
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemlists.llm.boosting import CUTS, Tree, bin_edges, boosted_trees, sigmoid, to_bins
from chemlists.llm.rows import add_by_batch
from chemlists.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: Different descriptions that a model is fitted on at most; if there are more, their numbers are told apart less finely.
MOST_DESCRIPTIONS = 300_000
#: Candidates that are described and scored at once.
SLICE_CANDIDATES = 20_000
#: Share of the accepted spans on held-out candidates that must be right.
PRECISION = 0.99
RATE = 0.3

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)++")
# A match takes a run of digits to its end, so none can start within one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
# Possessive: else each number of a long list is kept to go back to.
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_NUMBERS = re.compile(r"\+?\(?[0-9]+(?:[\x20().-]{1,3}[0-9]+)*+")
_GROUP = re.compile("[0-9]+")
_AT = re.compile(r"\x20?(?:@|\(at\)|\[at\])\x20?")
_NAME_END = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
_HOST = re.compile(r"[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63})+")
_HINT = re.compile(r"mail|phone|tel|call|mobile|fax|card|visa|account|address|host|server|ip", re.I)

Span = tuple[int, int, int]  # place in KINDS, start, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _small_parts(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def fixed_formats(text: str) -> list[Span]:
    """The spans in fixed formats by kind, then start: leftmost and non-overlapping within a kind."""
    out: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        last = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            out.append((0, start, last))
        at = text.find("@", last)
    if not _DIGIT.search(text):
        return out
    out += [(1, *m.span()) for m in _IP.finditer(text) if _small_parts(m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= len(m[0]) <= 37 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def candidates(text: str) -> Iterator[Span]:
    """Every span that could be personal data, and the kinds it could be."""
    for at in _AT.finditer(text):
        name, host = _NAME_END.search(text, max(0, at.start() - 64), at.start()), _HOST.match(text, at.end())
        if name and host:
            yield 0, name.start(), host.end()
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        ahead = deque[tuple[int, int]]()  # groups from the current one on, 20 at most
        groups = (m.span() for m in _GROUP.finditer(text, *run.span()))
        while ahead.extend(islice(groups, 20 - len(ahead))) or ahead:
            first, digits = ahead[0][0], 0
            begin = first
            while begin > run.start() and text[begin - 1] in "+(":
                begin -= 1
            for j, (start, end) in enumerate(ahead):  # ends after 19 groups at most
                digits += end - start
                if digits > 19:
                    break
                if j == 3 and text.count(".", first, end) == 3:
                    yield 1, first, end
                if digits >= 13:
                    yield 2, first, end
                if 8 <= digits <= 15:
                    yield 3, begin, end
            ahead.popleft()


def rewritten(text: str, span: Span) -> tuple[str, Span] | None:
    """An address or phone number as people also write it, which no fixed format matches, in its surroundings."""
    kind, start, end = span
    before, value, after = text[max(0, start - 24):start], text[start:end], text[end:end + 1]
    if KINDS[kind] == "email":
        name, host = value.split("@")
        value = f"{name} (at) {host}" if start % 2 else f"{name}[at]{host.replace('.', ' [dot] ')}"
    elif KINDS[kind] == "phone":
        value = value.removeprefix("+")
    else:
        return None
    return before + value + after, (kind, len(before), len(before) + len(value))


def _side(char: str) -> int:
    return 0 if not char or char.isspace() else 1 if char.isalpha() else 2 if char.isdigit() else 3


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, in numbers."""
    kind, start, end = span
    value = text[start:end]
    groups = _GROUP.findall(value)
    digits = "".join(groups)
    return [kind, len(value), len(digits), len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
            bool(digits) and _luhn(digits), bool(groups) and _small_parts(groups), value.startswith("+"), value.count("("),
            value.count("."), value.count("-"), value.count(" "), "@" in value, _side(text[start - 1:start]), _side(text[end:end + 1]),
            bool(_HINT.search(text, max(0, start - 24), start))]


def labelled_candidates(text: str) -> Iterator[list[float]]:
    """1 or 0 and the description of each candidate, and of the right ones in other writings."""
    right = set(fixed_formats(text))
    for span in candidates(text):
        yield [float(span in right), *map(float, describe(text, span))]
    for other in filter(None, map(partial(rewritten, text), sorted(right))):
        yield [1.0, *map(float, describe(*other))]


class SpanModel(NamedTuple):
    edges: list[np.ndarray]
    trees: list[Tree]
    thresholds: list[float]  # by kind

    def score(self, rows: list[list[float]]) -> np.ndarray:
        bins = to_bins(np.array(rows, float), self.edges)
        return sigmoid(sum(RATE * tree.predict(bins) for tree in self.trees))


def fit(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None, held_out: np.ndarray | None = None,
        edges: list[np.ndarray] | None = None) -> SpanModel:
    """Trees from the candidates that are not held out; thresholds that hold :data:`PRECISION` on the others.

    A row stands for ``counts`` equal candidates, one by default; every fourth row is held out by default.
    A kind without right spans among those held out gets a threshold that nothing reaches.
    """
    counts = np.ones(len(rows)) if counts is None else counts
    rest = np.arange(len(rows)) % 4 == 3 if held_out is None else held_out
    edges = edges or bin_edges(rows)
    bins = to_bins(rows, edges)
    model = SpanModel(edges, boosted_trees(bins[~rest], labels[~rest], rate=RATE, counts=counts[~rest]), [])
    scores = model.score(rows[rest]) if rest.any() else np.zeros(0)
    for kind in range(len(KINDS)):
        own = rows[rest][:, 0] == kind
        order = np.argsort(-scores[own], kind="stable")
        s, right, n = (values[own][order] for values in (scores, labels[rest], counts[rest]))
        good = np.flatnonzero(((right * n).cumsum() / n.cumsum() >= PRECISION) & (np.append(s[1:], -1) < s))
        # The last digits of a score depend on how many rows are scored at once.
        model.thresholds.append(max(0.5, float(s[good[-1]]) - 1e-9) if len(good) else 2.0)
    return model


def _count_descriptions(texts: pa.Array) -> list[pa.Array]:
    """How often each (held out, label, description) occurs in the texts, all in the first entry."""
    found = Counter[tuple[float, ...]]()
    for text in (t.as_py() or "" for t in texts):
        fold = zlib.crc32(text.encode())
        found.update((float((fold + n) % 4 == 3), *row) for n, row in enumerate(labelled_candidates(text)))
    counts = [{"row": row, "n": n} for row, n in found.items()]
    return [pa.array([counts] + [[]] * (len(texts) - 1), pa.list_(pa.struct([("row", pa.list_(pa.float64())), ("n", pa.int64())])))]


def fit_on_documents(docs: DataFrame, text: str = "text", most: int = MOST_DESCRIPTIONS) -> SpanModel | None:
    """A model from every candidate in every document, labelled by the fixed formats; a quarter of them is held out.

    Addresses and phone numbers found there are also shown to it as written without '@' or '+', so that it learns what the
    formats can't express. Equal descriptions are counted where the texts lie. What reaches the driver is at most ``most``
    different ones: beyond that, neighbouring bins are merged until no more remain, and every candidate still counts.
    None if there is no candidate or all have one label; then only fixed formats are reported.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = T.ArrayType(T.StructType([T.StructField("row", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())]))
    found = (add_by_batch(docs.select(F.col(text).alias("found")), "found", [T.StructField("found", counted)], _count_descriptions)
             .select(F.explode("found").alias("c")).groupBy("c.row").agg(F.sum("c.n").alias("n")).checkpoint())
    if found.groupBy(F.get("row", F.lit(1))).count().count() < 2:
        return None
    width = len(describe("", (0, 0, 0)))
    value = lambda column: F.get("row", F.lit(column + 2))
    edges = [np.unique(q) for q in found.agg(*(F.percentile(value(c), CUTS.tolist(), F.col("n")) for c in range(width))).first()]

    def lowered(number: Column, own_edges: np.ndarray) -> Column:
        """The edge below ``number``, which is in the same bin."""
        below = F.filter(F.array(*map(F.lit, own_edges.tolist())).cast("array<double>"), lambda edge: edge <= number)
        return F.coalesce(F.array_max(below), F.lit(-1.0))

    def merged() -> DataFrame:
        """The descriptions with one number for each bin; their kinds stay as they are."""
        numbers = [lowered(value(c), e) for c, e in enumerate(edges) if c]
        return found.groupBy(F.concat(F.slice("row", 1, 3), F.array(*numbers)).alias("row")).agg(F.sum("n").alias("n")).checkpoint()

    while (groups := merged()).count() > most and any(map(len, edges)):
        edges = [e[1::2] for e in edges]
    table = groups.orderBy("row").toArrow()  # in one order, so that sums are the same in each run
    rows = table["row"].combine_chunks().flatten().to_numpy().reshape(-1, width + 2)
    return fit(rows[:, 2:], rows[:, 1], table["n"].to_numpy().astype(float), rows[:, 0] == 1, edges)


def find_spans(text: str, model: SpanModel | None) -> tuple[list[Span], list[Span]]:
    """Spans in fixed formats, and those that the model adds; added ones overlap no other span."""
    fixed = fixed_formats(text)
    if not model:
        return fixed, []
    known = set(fixed)
    proposed, accepted = (s for s in candidates(text) if s not in known), []
    while part := list(islice(proposed, SLICE_CANDIDATES)):
        scores = model.score([describe(text, s) for s in part])
        accepted += [(-score, *s) for score, s in zip(scores.tolist(), part) if score >= model.thresholds[s[0]]]
    reach, top = [], 0  # of fixed spans of two kinds that overlap, the furthest end counts
    for start, end in sorted((start, end) for _, start, end in fixed):
        top = max(top, end)
        reach.append((start, top))
    added: list[Span] = []
    for _, kind, start, end in sorted(accepted, key=itemgetter(0)):
        at = bisect_left(reach, (end, 0))
        if at == 0 or reach[at - 1][1] <= start:
            insort(reach, (start, end))
            added.append((kind, start, end))
    return fixed, sorted(added)


def find_personal_data(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``fixed_spans`` and ``added_spans``: arrays of (kind, start, end), by kind, then start.

    start and end count code points of the whole text, end exclusive. A null text counts
    as empty. Columns of these names are replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def search(texts: pa.Array) -> list[pa.Array]:
        rows = [find_spans(t.as_py() or "", model) for t in texts]
        return [pa.array([named(r[i]) for r in rows], kind) for i in (0, 1)]

    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType())]))
    return add_by_batch(docs, text, [T.StructField("fixed_spans", spans), T.StructField("added_spans", spans)], search)
