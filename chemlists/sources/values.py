"""Turning parsed JSON and XML values into string fields."""

from __future__ import annotations

import json
import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

# JSON sets no limit to the digits of a number; Python does unless told otherwise.
sys.set_int_max_str_digits(0)

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_XML_ENCODING = re.compile(rb"""\A(?:\xef\xbb\xbf)?\s*<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z0-9._-]+)["'][^>]*\?>""")


def storable(text: str) -> str:
    """``text`` with each half of a broken escape pair, which UTF-8 cannot hold, as U+FFFD."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


class Number(str):
    """A JSON number as its document writes it."""


_JSON = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=Number)
_JSON_SPACE = re.compile(r"[ \t\n\r]*")
# Characters or bytes of an XML document that are parsed at once.
_PIECE = 1 << 16


def _compact(v) -> str:
    if isinstance(v, Number):
        return v
    if isinstance(v, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(x)}" for k, x in v.items()) + "}"
    return "[" + ",".join(map(_compact, v)) + "]" if isinstance(v, list) else json.dumps(v, ensure_ascii=False)


def json_text(v):
    """A JSON value as a field: strings as is, scalars as written, nested as compact JSON.

    null and NaN become null.
    """
    if v is None or isinstance(v, Number) and v == "NaN":
        return None
    if isinstance(v, str):
        return storable(str(v))
    return storable(_compact(v))


def json_fields(obj: dict) -> dict:
    return {storable(str(k)): json_text(v) for k, v in obj.items()}


def parse_json(text: str):
    """The value of a JSON document, with numbers as :class:`Number`; a bare NaN is accepted. ValueError if it is malformed."""
    return _JSON.decode(text)


def json_items(body: bytes) -> Iterator[tuple[int, object]]:
    """The elements of a JSON list with their positions from 1, parsed one at a time; any other document is a single one.

    A malformed document gives what comes before the fault, then ValueError or RecursionError.
    """
    text = body.decode("utf-8")
    skip = lambda at: _JSON_SPACE.match(text, at).end()
    at, position = skip(0), 1
    if text[at:at + 1] != "[":
        yield 1, parse_json(text)
        return
    at = skip(at + 1)
    while position > 1 or text[at:at + 1] != "]":
        value, at = _JSON.raw_decode(text, at)
        yield position, value
        at, position = skip(at), position + 1
        if text[at:at + 1] == "]":
            break
        if text[at:at + 1] != ",":
            raise ValueError(f"no comma at {at}")
        at = skip(at + 1)
    if skip(at + 1) != len(text):
        raise ValueError(f"more after the list at {at + 1}")


def is_json(body: bytes | None) -> bool:
    try:
        return body is not None and all(True for _ in json_items(body))
    except (ValueError, RecursionError):
        return False


def _xml_pieces(doc: str | bytes) -> Iterator[str | bytes]:
    """The document in pieces. Bytes in an encoding that the parser lacks, such as the Korean ones, are decoded first."""
    if not isinstance(doc, str) and (declared := _XML_ENCODING.match(doc)):
        name = declared[1].decode()
        if name.lower() not in ("utf-8", "utf-16", "us-ascii", "iso-8859-1"):
            # Korean servers call the larger code page by the smaller one's name.
            doc = doc[declared.end():].decode("cp949" if name.lower() in ("euc-kr", "ks_c_5601-1987") else name)
    for at in range(0, len(doc), _PIECE):
        yield doc[at:at + _PIECE]


class _Nothing:
    """Parser target that keeps nothing."""

    def close(self):
        return None


def is_xml(doc: str | bytes | None) -> bool:
    """Whether a document is well-formed; one in an encoding that nobody knows isn't."""
    if doc is None:
        return False
    parser = ET.XMLParser(target=_Nothing())
    try:
        for piece in _xml_pieces(doc):
            parser.feed(piece)
        parser.close()
    except (ET.ParseError, ValueError, LookupError):
        return False
    return True


def eu_key(tag: str) -> str:
    """Field key of an EU export child tag: lower case, spaces and dots to '_'."""
    return tag.lower().replace(" ", "_").replace(".", "_")


def item_key(tag: str) -> str:
    """Field key of an API item child tag: lower case, spaces to '_' (dots kept)."""
    return tag.lower().replace(" ", "_")


class _Row:
    __slots__ = ("depth", "position", "fields", "key", "text")

    def __init__(self, depth: int, position: int):
        self.depth, self.position, self.fields = depth, position, {}
        self.key = None     # of the open child
        self.text = None    # its pieces, until an element begins in it


class _Rows:
    """Parser target that keeps the rows which have ended since they were last taken."""

    def __init__(self, row_tag: str, key: Callable[[str], str]):
        self.row_tag, self.key = row_tag, key
        self.depth = self.seen = 0
        self.open: list[_Row] = []
        self.done: list[tuple[int, dict]] = []

    def start(self, tag, attrs):
        self.depth += 1
        for row in self.open:
            if self.depth == row.depth + 1:
                row.key, row.text = self.key(tag), []
                row.fields[row.key] = None
            elif row.text is not None:
                self._keep(row)
        if tag == self.row_tag and self.depth > 1:
            self.seen += 1
            self.open.append(_Row(self.depth, self.seen))

    def data(self, text):
        for row in self.open:
            if row.text is not None:
                row.text.append(text)

    def end(self, tag):
        for row in self.open:
            if self.depth == row.depth + 1 and row.text is not None:
                self._keep(row)
        if self.open and self.open[-1].depth == self.depth:
            row = self.open.pop()
            self.done.append((row.position, row.fields))
        self.depth -= 1

    def close(self):
        return None

    def _keep(self, row: _Row):
        row.fields[row.key] = "".join(row.text).strip() if row.text else None
        row.text = None

    def take(self) -> list[tuple[int, dict]]:
        done, self.done = self.done, []
        return done


def xml_records(doc: str | bytes, row_tag: str, key: Callable[[str], str]) -> Iterator[tuple[int, dict]]:
    """Position and fields of each ``row_tag`` element below the root of a well-formed document, as each one ends.

    Direct children become fields: the text before a child's first nested
    element, stripped (no text gives null); a repeated key keeps the last
    child; attributes are ignored. The root itself never counts, and a
    namespaced tag does not match a plain ``row_tag``. Memory holds one record and a piece of the document.
    """
    rows = _Rows(row_tag, key)
    parser = ET.XMLParser(target=rows)
    for piece in _xml_pieces(doc):
        parser.feed(piece)
        yield from rows.take()
    parser.close()
    yield from rows.take()
