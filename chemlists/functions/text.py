"""Cleaning text cells and record keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a cell: the characters Python's
# str.strip() removes (Unicode white space plus the separators U+001C to
# U+001F). All of them lie below U+3001.
EDGE_SPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Missing-value markers recognised by default when cleaning cells.
DEFAULT_MARKERS = ("-", "", "N/A")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, even where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends; null stays null.

    A character-set trim, generated code with no regular expression.
    """
    return F.trim(c, F.lit(EDGE_SPACE_CHARS))


def clean_cell(c: Column, markers: Iterable[str] = DEFAULT_MARKERS) -> Column:
    """Strip a cell, then turn a value equal to one of ``markers`` into null."""
    stripped = strip_ws(c)
    markers = list(markers)
    if not markers:
        return stripped
    return F.when(stripped.isin(markers), F.lit(None).cast("string")).otherwise(stripped)


def is_blank(c: Column) -> Column:
    """True when a cell is null or only white space."""
    return c.isNull() | (strip_ws(c) == "")


def normalize_key(k: Column, dots: bool = True) -> Column:
    """Lower-case a key and turn spaces (and, if ``dots``, dots) into underscores."""
    return F.translate(F.lower(k), " .", "__") if dots else F.translate(F.lower(k), " ", "_")


def normalize_map_keys(m: Column, dots: bool = True) -> Column:
    """Normalise every key of a string map.

    When several keys normalise to the same key, the entry whose original key
    is greatest in binary order wins, so the result never depends on the order
    the entries were stored in, and applying it twice equals applying it once.
    """
    entries = F.transform(
        F.map_entries(m),
        lambda e: F.struct(normalize_key(e["key"], dots).alias("nk"),
                           e["key"].alias("ok"), e["value"].alias("v")))

    def last_of_each_key(ordered: Column) -> Column:
        return F.filter(ordered, lambda e, i: (i == F.size(ordered) - 1) | (F.try_element_at(ordered, i + 2)["nk"] != e["nk"]))

    kept = let(F.array_sort(entries), last_of_each_key)
    return F.when(m.isNull(), F.lit(None)).otherwise(
        F.map_from_entries(F.transform(kept, lambda e: F.struct(e["nk"], e["v"]))))


def title_label(name: str, title_case: bool = True) -> str:
    """Display label of a column name: '_' to spaces, optionally title-cased.

    Title case upper-cases every letter that follows a non-letter and lower-cases
    the rest, so 'cas-no' becomes 'Cas-No'.
    """
    label = name.replace("_", " ")
    return label.title() if title_case else label
