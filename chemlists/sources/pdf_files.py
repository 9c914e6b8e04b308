"""PDF files to the rows of their ruled tables.

Each file gives the texts and drawn lines of its pages, with their places. Spark groups lines into tables, sorts
texts into their cells, and carries headers on to tables that continue on later pages.

Reads files with a plain object table, plain or Flate streams and fonts with a
Unicode map, as list publishers' office programs write them. Scanned, encrypted or damaged
files, and those with packed objects, are reported with an error instead of failing the job.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemlists.session import ensure_checkpoint_dir
from chemlists.sources.arrow import decode_documents

_MARK_SCHEMA = ("doc string, file_id long, path string, page int, number int, left double, low double, right double, high double, "
                "text string, error string")

#: A file's bytes to its marks: page, left, low, right, high, and the text, which is null for a drawn line.
Reader = Callable[[bytes], Iterable[tuple[int, float, float, float, float, str | None]]]

#: Lines closer than this many points are one line.
SNAP = 3
_REFERENCE = re.compile(rb"([0-9]+)\s+[0-9]+\s+R")
_PLACES = re.compile(rb"([0-9]+) [0-9]+\s+((?:[0-9]{10} [0-9]{5} [nf]\s*)+)")
_STRING = rb"(?:\\.|[^\\()])*+"
for _ in range(8):  # texts may hold brackets in pairs, as chemical names do
    _STRING = rb"(?:\\.|[^\\()]|\(" + _STRING + rb"\))*+"
_TOKEN = re.compile(rb"<(?P<hex>[0-9A-Fa-f\s]*)>|\((?P<text>" + _STRING + rb")\)|/(?P<name>[^\s/<>\[\]()]+)"
                    rb"|(?P<number>[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))|(?P<operator>[A-Za-z'\"]+[01*]?)", re.S)


class _Objects:
    """The numbered objects of a file."""

    def __init__(self, data: bytes):
        self.data, self.places = data, {}
        at = re.search(rb"startxref\s+([0-9]+)\s+%%EOF\s*\Z", data)
        seen = set()
        while at and int(at[1]) not in seen:  # later versions of a file point to the earlier ones
            seen.add(int(at[1]))
            end = data.find(b"startxref", int(at[1]))
            table, _, self.trailer = data[int(at[1]):end].partition(b"trailer")
            for first, entries in _PLACES.findall(table):
                for number, entry in enumerate(re.findall(rb"([0-9]{10}) [0-9]{5} ([nf])", entries), int(first)):
                    if entry[1] == b"n":
                        self.places.setdefault(number, int(entry[0]))
            at = re.search(rb"/Prev\s+([0-9]+)", self.trailer)
        if not self.places or b"/Encrypt" in self.trailer:
            raise ValueError("no plain object table")

    def entry(self, number: int) -> bytes:
        """An object's text, without its stream."""
        start = self.places[number]
        return self.data[start:self.data.index(b"endobj", start)].partition(b"stream")[0]

    def stream(self, number: int) -> bytes:
        entry = self.entry(number)
        start = re.compile(rb"stream\r?\n").match(self.data, self.places[number] + len(entry)).end()
        length = re.search(rb"/Length\s+([0-9]+)(\s+[0-9]+\s+R)?", entry)
        size = int(self.entry(int(length[1])).split()[3]) if length[2] else int(length[1])
        body = self.data[start:start + size]
        return zlib.decompress(body) if b"/FlateDecode" in entry else body

    def linked(self, entry: bytes, key: bytes) -> list[int]:
        """Numbers of the objects that ``key`` names in an entry."""
        value = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|[0-9]+\s+[0-9]+\s+R)", entry)
        return [int(n) for n in _REFERENCE.findall(value[1])] if value else []

    def pages(self) -> Iterator[tuple[bytes, bytes]]:
        """Each page's entry and its resources, in order."""
        waiting = [(n, b"") for root in self.linked(self.trailer, b"Root") for n in self.linked(self.entry(root), b"Pages")]
        seen = set()
        while waiting:
            number, above = waiting.pop()
            if number in seen:
                continue
            seen.add(number)
            entry = self.entry(number)
            own = entry + b"".join(map(self.entry, self.linked(entry, b"Resources"))) if b"/Resources" in entry else above
            if re.search(rb"/Type\s*/Pages\b", entry):
                waiting += [(kid, own) for kid in reversed(self.linked(entry, b"Kids"))]
            else:
                yield entry, own

    def letters(self, font: int) -> dict[bytes, str]:
        """What the codes of a font stand for."""
        known = {}
        for unicode_map in self.linked(self.entry(font), b"ToUnicode"):
            for kind, part in re.findall(rb"beginbf(char|range)(.*?)endbf", self.stream(unicode_map), re.S):
                codes = [bytes.fromhex(c.decode()) for c in re.findall(rb"<([0-9A-Fa-f\s]*)>", part)]
                step = 2 if kind == b"char" else 3
                for code, last, first in zip(codes[::step], codes[step - 2::step], codes[step - 1::step]):
                    start = int.from_bytes(code)
                    for i in range(int.from_bytes(last) - start + 1 if step == 3 else 1):
                        char = (int.from_bytes(first) + i).to_bytes(len(first))
                        known[(start + i).to_bytes(len(code))] = char.decode("utf-16-be", "replace")
        return known


def _marks(content: bytes, fonts: dict[bytes, dict[bytes, str]]) -> tuple[list, list]:
    """Texts (x, y, text) and drawn lines (x0, y0, x1, y1) of a page."""
    texts, lines, path, values, saved = [], [], [], [], []
    scale, font = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0), {}
    x = y = leading = 0.0

    def place(px: float, py: float) -> tuple[float, float]:
        a, b, c, d, e, f = scale
        return a * px + c * py + e, b * px + d * py + f

    def readable(code: bytes) -> str:
        width = len(next(iter(font), b"?"))
        return "".join(font.get(code[i:i + width], "") for i in range(0, len(code), width)) if font else code.decode("latin-1")

    for token in _TOKEN.finditer(content):
        kind, value = token.lastgroup, token[token.lastgroup]
        if kind != "operator":
            values.append(float(value) if kind == "number" else value if kind == "name" else readable(
                bytes.fromhex(value.decode()) if kind == "hex" else re.sub(rb"\\(.)", rb"\1", value)))
            continue
        if value == b"Tf":
            font = fonts.get(values[0], {})
        elif value == b"BT":
            x = y = 0.0
        elif value in (b"Td", b"TD"):
            x, y = x + values[0], y + values[1]
            leading = -values[1] if value == b"TD" else leading
        elif value == b"Tm":
            x, y = values[4:6]
        elif value == b"TL":
            leading = values[0]
        elif value == b"T*":
            y -= leading
        elif value in (b"Tj", b"TJ", b"'", b'"'):
            y -= leading if value in (b"'", b'"') else 0
            texts.append((*place(x, y), "".join(v for v in values if isinstance(v, str))))
        elif value == b"q":
            saved.append(scale)
        elif value == b"Q" and saved:
            scale = saved.pop()
        elif value == b"cm":
            a, b, c, d, _, _ = values
            (e, f), (p, q, r, s, _, _) = place(*values[4:6]), scale
            scale = (a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s, e, f)
        elif value == b"re":
            (left, low), (right, high) = place(*values[:2]), place(values[0] + values[2], values[1] + values[3])
            path += [(left, low, right, low), (left, high, right, high), (left, low, left, high), (right, low, right, high)]
        elif value == b"m":
            start = place(*values)
        elif value == b"l":
            path.append((*start, *place(*values)))
            start = place(*values)
        elif value in (b"S", b"s", b"f", b"F", b"f*", b"B", b"B*", b"b", b"b*", b"n"):
            lines += path if value != b"n" else []
            path = []
        values = []
    return texts, [(min(a, c), min(b, d), max(a, c), max(b, d)) for a, b, c, d in lines]


def page_marks(content: bytes) -> Iterator[tuple[int, float, float, float, float, str | None]]:
    """The marks of a file, page by page; white space in texts becomes single spaces."""
    objects, letters = _Objects(content), {}
    for page, (entry, resources) in enumerate(objects.pages(), 1):
        listed = re.search(rb"/Font\s*<<(.*?)>>", resources, re.S)
        fonts = {}
        for name, font in re.findall(rb"/(\S+)\s+([0-9]+)\s+[0-9]+\s+R", listed[1]) if listed else []:
            if font not in letters:
                letters[font] = objects.letters(int(font))
            fonts[name] = letters[font]
        texts, lines = _marks(b"\n".join(map(objects.stream, objects.linked(entry, b"Contents"))), fonts)
        yield from ((page, *line, None) for line in dict.fromkeys(lines))
        yield from ((page, x, y, x, y, " ".join(text.split())) for x, y, text in texts if text.strip())


def _decoder(reader: Reader):
    def decode(file_id, path, content):
        doc, error = uuid4().hex, None
        try:
            for number, (page, *place, text) in enumerate(reader(content)):
                yield doc, file_id, path, page, number, *place, text, None
        except Exception as exc:  # a broken file must not fail the job
            error = f"extraction failed: {type(exc).__name__}"
        yield doc, file_id, path, *[None] * 7, error
    return decode


def _in_bands(lines: DataFrame, within: list[str], start: Column, end: Column, name: str) -> DataFrame:
    """``lines`` with the number of their band: bands lie more than :data:`SNAP` apart."""
    before = Window.partitionBy(*within).orderBy("_start", "number")
    reached = F.max("_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (lines.withColumn("_start", start).withColumn("_end", end)
                 .withColumn("_new", F.coalesce(F.col("_start") > reached + SNAP, F.lit(False)).cast("int"))
                 .withColumn(name, F.sum("_new").over(before)).drop("_start", "_end", "_new"))


def _edges(places: Column) -> Column:
    """The places in order, without those within :data:`SNAP` of the one kept before."""
    return F.aggregate(F.array_sort(F.collect_set(places)), F.array().cast("array<double>"), lambda kept, place: F.when(
        (F.size(kept) == 0) | (place > F.element_at(kept, -1) + SNAP), F.concat(kept, F.array(place))).otherwise(kept))


def ruled_frames(lines: DataFrame) -> DataFrame:
    """doc, page, table, across and down (edges of columns and rows) of each table that lines form.

    Lines belong together unless a gap across the page, or across what other gaps leave of it, parts them.
    """
    page = ["doc", "page"]
    parted = _in_bands(lines, page, -F.col("high"), -F.col("low"), "_a")
    parted = _in_bands(parted, [*page, "_a"], F.col("left"), F.col("right"), "_b")
    parted = _in_bands(parted, [*page, "_a", "_b"], -F.col("high"), -F.col("low"), "_c")
    wide, tall = F.col("right") - F.col("left") > SNAP, F.col("high") - F.col("low") > SNAP
    return (parted.groupBy(*page, "_a", "_b", "_c")
                  .agg(_edges(F.when(tall & ~wide, F.col("left"))).alias("across"), _edges(F.when(wide & ~tall, F.col("low"))).alias("down"),
                       F.struct(-F.max("high"), F.min("left"), "_a", "_b", "_c").alias("table"))
                  .where((F.size("across") > 1) & (F.size("down") > 1)).drop("_a", "_b", "_c"))


def table_rows(frames: DataFrame, texts: DataFrame) -> DataFrame:
    """doc, page, table_no, across, row_no and cells of each row of the tables that hold text.

    Lines of text in a cell are kept apart by a line feed. Tables are numbered on their page from the top down.
    """
    table = ["doc", "page", "table"]
    edge = lambda edges, place: F.size(F.filter(edges, lambda e: e <= place))
    inside = (texts.select("doc", "page", "number", "text", F.col("left").alias("x"), F.col("low").alias("y")).join(frames, ["doc", "page"])
                   .withColumn("_right", edge("across", F.col("x"))).withColumn("_above", edge("down", F.col("y")))
                   .where((F.col("_right") > 0) & (F.col("_right") < F.size("across")) & (F.col("_above") > 0) & (F.col("_above") < F.size("down"))))
    cell = [*table, (F.size("down") - 1 - F.col("_above")).alias("row_no"), (F.col("_right") - 1).alias("column")]
    in_order = lambda *parts: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*parts, "text"))), lambda t: t["text"]), " ")
    lines = inside.groupBy(*cell, "y").agg(in_order("x", "number").alias("text"))
    cells = lines.groupBy(*table, "row_no", "column").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct(-F.col("y"), "text"))), lambda t: t["text"]), "\n").alias("text"))
    filled = cells.groupBy(*table, "row_no").agg(F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias("_cells"))
    held = frames.join(filled.select(*table).distinct(), table, "left_semi")
    numbered = held.withColumn("table_no", F.row_number().over(Window.partitionBy("doc", "page").orderBy("table")))
    every = numbered.withColumn("row_no", F.explode(F.sequence(F.lit(0), F.size("down") - 2)))
    return (every.join(filled, [*table, "row_no"], "left")
                 .select("doc", "page", "table_no", "across", "row_no", F.transform(F.sequence(F.lit(0), F.size("across") - 2), lambda c: F.coalesce(
                     F.col("_cells")[c], F.lit(""))).alias("cells")))


def carried_headers(rows: DataFrame) -> DataFrame:
    """doc, page, table_no and header of each table that continues an earlier one.

    That is a table with the columns of the last one before, on this page or an earlier one, but none of its header's
    names. Framed notes between them don't count, and a first row with digits is no header to pass on.
    """
    first = rows.where((F.col("row_no") == 0) & (F.size("across") > 2))
    tables = first.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("page", "table_no", "across", "cells"))).alias("_tables"))
    start = F.expr("named_struct('across', cast(null as array<double>), 'header', cast(null as array<string>), 'found', "
                   "cast(array() as array<struct<page:int,table_no:int,header:array<string>>>))")

    def follow(state: Column, table: Column) -> Column:
        named = F.filter(state["header"], lambda name: name != "")
        goes_on = F.coalesce((state["across"] == table["across"]) & ~F.arrays_overlap(named, table["cells"]), F.lit(False))
        data = F.array_join(table["cells"], " ").rlike("[0-9]")
        pick = lambda new, old, none: F.when(goes_on, old).when(data, none).otherwise(new)
        found = F.struct(table["page"].alias("page"), table["table_no"].alias("table_no"), state["header"].alias("header"))
        return F.struct(pick(table["across"], state["across"], F.lit(None)).alias("across"),
                        pick(table["cells"], state["header"], F.lit(None)).alias("header"),
                        F.when(goes_on, F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    return tables.select("doc", F.inline(F.aggregate("_tables", start, follow)["found"]))


def pdf_tables(files: DataFrame, reader: Reader = page_marks, method: str = "ruled_lines") -> DataFrame:
    """Grid rows (row 0 is each table's header) of PDF files given as file_id, path and content.

    A file without tables, or damaged from some page on, has one row with ``error`` set and null grid
    columns, so the outcome of every file is visible. Another ``reader`` may give the marks of other kinds of files.
    """
    ensure_checkpoint_dir(files.sparkSession)
    marks = decode_documents(files, ["file_id", "path", "content"], _MARK_SCHEMA, _decoder(reader)).checkpoint()
    drawn = marks.where("page is not null")
    rows = table_rows(ruled_frames(drawn.where("text is null")), drawn.where("text is not null")).checkpoint()
    headers = carried_headers(rows).checkpoint()
    table = ["doc", "page", "table_no"]
    moved = rows.join(headers, table, "left").withColumn("row_no", F.col("row_no") + F.col("header").isNotNull().cast("int"))
    grid = moved.select(*table, "row_no", "cells").union(headers.select(*table, F.lit(0), "header"))
    ends = marks.where("page is null").select("doc", "file_id", "path", "error")
    failed = (ends.join(rows.select("doc", F.lit(True).alias("_found")).distinct(), "doc", "left")
                  .withColumn("error", F.coalesce("error", F.when(F.col("_found").isNull(), "no tables found"))).where("error is not null"))
    both = grid.join(ends.drop("error"), "doc").unionByName(failed.drop("_found"), allowMissingColumns=True)
    return both.select("file_id", "path", F.lit(method).alias("method"), "page", "table_no", "row_no", "cells", "error")
