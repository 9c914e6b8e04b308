"""Record-level steps over the flattened list records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemlists.functions.cas import extract_cas
from chemlists.functions.dates import parse_inclusion_date
from chemlists.functions.flags import SPECIAL_MARKERS, special_flag
from chemlists.functions.search import search_predicate
from chemlists.functions.text import DEFAULT_MARKERS, clean_cell, normalize_map_keys, title_label

# Text columns of the records table that free-text search looks at.
SEARCH_COLUMNS = (
    "source", "category", "substance_name", "english_name", "cas_no", "ec_no",
    "reason_for_inclusion", "date_of_inclusion", "management_grade", "special_flag", "remarks",
)

# Cell columns that cleaning applies to.
CELL_COLUMNS = (
    "substance_name", "cas_no", "reason_for_inclusion", "date_of_inclusion",
    "management_grade", "special_flag", "remarks",
)


def search_any_column(df: DataFrame, term: str | None,
                      columns: Sequence[str] = SEARCH_COLUMNS, literal: bool = False) -> DataFrame:
    """Rows where ``term`` matches (case-insensitively) in at least one column."""
    if not term:
        return df
    return df.filter(search_predicate([c for c in columns if c in df.columns], term, literal))


def filter_in(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``; an empty selection keeps all."""
    values = list(values or [])
    if not values:
        return df
    return df.filter(F.col(column).isin(values))


def search_and_filter(df: DataFrame, term: str | None, values: Iterable[str] | None,
                      column: str = "category") -> DataFrame:
    """The search, then the membership filter, as the list explorer applies them."""
    return filter_in(search_any_column(df, term), column, values)


def clean_cells(df: DataFrame, columns: Sequence[str] = CELL_COLUMNS,
                markers: Iterable[str] = DEFAULT_MARKERS) -> DataFrame:
    """Strip every cell column and turn missing-value markers into null."""
    markers = list(markers)
    return df.select(*[clean_cell(F.col(c), markers).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def with_cas(df: DataFrame, column: str = "cas_no", out: str = "cas") -> DataFrame:
    return df.withColumn(out, extract_cas(F.col(column)))


def with_special_flag(df: DataFrame, column: str = "special_flag", out: str = "is_special",
                      markers: Iterable[str] = SPECIAL_MARKERS) -> DataFrame:
    return df.withColumn(out, special_flag(F.col(column), markers))


def with_inclusion_date(df: DataFrame, column: str = "date_of_inclusion",
                        out: str = "inclusion_date", slash_order: str = "M/d") -> DataFrame:
    return df.withColumn(out, parse_inclusion_date(F.col(column), slash_order))


def normalize_keys(df: DataFrame, column: str = "other_fields", out: str = "fields",
                   dots: bool = True) -> DataFrame:
    """Normalise the keys of a map column; rows with a null map are dropped."""
    return df.filter(F.col(column).isNotNull()).withColumn(out, normalize_map_keys(F.col(column), dots))


def display_labels(df: DataFrame, title_case: bool = True) -> DataFrame:
    """One row per column of ``df``: its position, name and display label.

    This reads only the schema, never the rows.
    """
    rows = [F.struct(F.lit(i + 1).alias("ord"), F.lit(name).alias("column_name"),
                     F.lit(title_label(name, title_case)).alias("label"))
            for i, name in enumerate(df.columns)]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))
