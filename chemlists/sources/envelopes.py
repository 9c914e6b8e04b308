"""Stored JSON outputs of earlier loads: EU catalogs and Korean envelopes.

A catalog maps each EU list key to ``{metadata, data}``; an envelope is one
``{metadata, data}`` of a Korean source. Every file is first classified by
the first check it fails; only files classified 'ok' are read further.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemlists.sources.arrow import decode_documents
from chemlists.sources.values import Number, json_fields, json_text, parse_json

# Keys of which a catalog must hold at least one.
CATALOG_KEYS = ("svhc", "annex_xiv", "annex_xvii")

# Validation outcomes, in the order they are checked.
STATUSES = ("too_small", "not_utf8", "blank", "invalid_json", "not_object", "key_missing", "ok")

# A row for each file (status), each list of a valid file (list_key to n_records) and each record (position, fields).
FILE_SCHEMA = ("file_id long, kind string, status string, list_key string, list_type string, origin string, item_count long, "
               "n_records long, category string, category_description string, position int, fields map<string,string>")


def validate(kind: str, body: bytes | None):
    """(status, parsed value) of one stored file."""
    if body is None or len(body) < 10:
        return "too_small", None
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    if not text.strip():
        return "blank", None
    try:
        value = parse_json(text)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(value, dict):
        return "not_object", value
    if kind == "catalog":
        if not any(k in value for k in CATALOG_KEYS):
            return "key_missing", value
    elif "metadata" not in value:
        return "key_missing", value
    return "ok", value


def _int_or_none(v):
    whole = isinstance(v, Number) and v.removeprefix("-").isdecimal()
    return int(v) if whole and -(2**63) <= int(v) < 2**63 else None


def _records(data, category, description, named):
    """(position, fields) of a list's object records; ``named`` adds the list's category to their fields."""
    for position, element in enumerate(data if isinstance(data, list) else (), 1):
        if isinstance(element, dict):
            fields = json_fields(element)
            if named:
                fields["category"] = category
                fields["category_description"] = description
            yield position, fields


def _list_entry(key, meta, data, list_type, category, description, named=True):
    meta = meta if isinstance(meta, dict) else {}
    return {
        "list_key": key,
        "list_type": list_type,
        "origin": json_text(meta.get("source")),
        "item_count": _int_or_none(meta.get("item_count")),
        "n_records": len(data) if isinstance(data, list) else 0,
        "category": category,
        "category_description": description,
        "records": _records(data, category, description, named),
    }


def read_lists(kind: str, value: dict) -> list[dict]:
    """The lists held by a valid file, with their metadata and records."""
    lists = []
    if kind == "catalog":
        for key, entry in value.items():
            if key == "metadata" or not isinstance(entry, dict):
                continue
            meta = entry.get("metadata")
            meta = meta if isinstance(meta, dict) else {}
            annex = json_text(meta.get("annex_type"))
            lists.append(_list_entry(key, meta, entry.get("data"), annex, key,
                                     annex if annex is not None else key))
    else:
        meta = value.get("metadata")
        meta = meta if isinstance(meta, dict) else {}
        data_type = json_text(meta.get("data_type"))
        lists.append(_list_entry(data_type, meta, value.get("data"), data_type, data_type, data_type,
                                 named=False))
    return lists


def decode_file(detail, file_id, kind, body):
    status, value = validate(kind, body)
    yield file_id, kind, status, *[None] * 9
    for entry in read_lists(kind, value) if status == "ok" and detail != "status" else ():
        named = entry["category"], entry["category_description"]
        yield (file_id, kind, None, *(entry[k] for k in ("list_key", "list_type", "origin", "item_count", "n_records")), *named, None, None)
        for position, fields in entry["records"] if detail == "records" else ():
            yield file_id, kind, *[None] * 6, *named, position, fields


def decode_files(files: DataFrame, detail: str = "records") -> DataFrame:
    """Rows for every stored file; with ``detail`` "lists" or "records" also for its lists, and for their records."""
    return decode_documents(files, ["file_id", "kind", "body"], FILE_SCHEMA, partial(decode_file, detail))


def statuses(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status").isNotNull()).select("file_id", "kind", "status")


def list_metadata(decoded: DataFrame) -> DataFrame:
    """Per list of every valid file: its key, type, origin, declared and actual counts."""
    return decoded.where(F.col("n_records").isNotNull()).select(
        "file_id", "kind", "list_key", "list_type", "origin", "item_count", "n_records")


def flattened_records(decoded: DataFrame, kinds=("catalog", "envelope")) -> DataFrame:
    """One row per object record of every list of every valid file."""
    return decoded.where(F.col("position").isNotNull() & F.col("kind").isin(*kinds)).select(
        "file_id", "kind", "category", "position", "category_description", "fields")
