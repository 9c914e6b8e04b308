"""The free-text search predicate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive with Unicode case folding, and Unicode classes for \w, \d, \s.
_FLAGS = "(?iuU)"


def search_pattern(term: str, literal: bool = False) -> str:
    return _FLAGS + (_quote(term) if literal else term)


def search_predicate(columns: Sequence[str], term: str | None, literal: bool = False) -> Column:
    """True when ``term`` matches anywhere in at least one of ``columns``.

    ``term`` is a regular expression unless ``literal``; an empty term matches
    every row. Null cells never match. No Unicode normalisation is applied.
    """
    if not term:
        return F.lit(True)
    pattern = search_pattern(term, literal)
    parts = [F.coalesce(F.col(c).cast("string").rlike(pattern), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, parts)


def _quote(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
