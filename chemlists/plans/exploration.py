"""Exploration jobs over the flattened list records.

These are the figures, distributions and views of the list explorer: a
summary over all rows, then a free-text search, a list filter and the
counts and pages over what is kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chemlists.operators import records as rec
from chemlists.operators import stored_records as stored
from chemlists.operators import summary as summ
from chemlists.session import shared_uri
from chemlists.tables import read_table

# Defaults of the explorer's main view: substances mentioning a term in the
# candidate and authorisation lists.
DEFAULT_TERM = "vorazine"
DEFAULT_LISTS = ("svhc", "annex_xiv")

# Columns shown by the searched and filtered views.
VIEW_COLUMNS = ("record_id", "source", "category", "substance_name", "cas_no", "reason_for_inclusion")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "list_records")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.row_count(_records(spark, tables_dir))


def distinct_substances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.distinct_substances(_records(spark, tables_dir))


def approx_distinct_substances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.approx_distinct_substances(_records(spark, tables_dir))


def cas_present_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.cas_present_count(_records(spark, tables_dir))


def latest_inclusion_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.latest_inclusion_date(_records(spark, tables_dir))


def search_hit_count(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return summ.search_hit_count(_records(spark, tables_dir), term)


def search_any_column(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return rec.search_any_column(_records(spark, tables_dir), term).select(*VIEW_COLUMNS)


def filter_in(spark: SparkSession, tables_dir: str,
              values: Sequence[str] = DEFAULT_LISTS, column: str = "category") -> DataFrame:
    return (rec.filter_in(_records(spark, tables_dir), column, values)
               .select("record_id", "category", "substance_name", "reason_for_inclusion"))


def category_distribution(spark: SparkSession, tables_dir: str, term: str = "",
                          values: Sequence[str] = (), column: str = "category") -> DataFrame:
    kept = rec.search_and_filter(_records(spark, tables_dir), term, values, column)
    return summ.category_distribution(kept).select("category", "n", "share")


def remark_distribution(spark: SparkSession, tables_dir: str, term: str = "",
                        values: Sequence[str] = (), column: str = "category") -> DataFrame:
    kept = rec.search_and_filter(_records(spark, tables_dir), term, values, column)
    return summ.remark_distribution(kept).select("remarks", "n")


def top_reasons(spark: SparkSession, tables_dir: str, term: str = "",
                values: Sequence[str] = (), k: int = 10, column: str = "category") -> DataFrame:
    kept = rec.search_and_filter(_records(spark, tables_dir), term, values, column)
    return summ.top_reasons(kept, k)


def search_top_reasons(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                       values: Sequence[str] = DEFAULT_LISTS, column: str = "category") -> DataFrame:
    """The ten most common inclusion reasons among matching candidate and authorisation entries."""
    return top_reasons(spark, tables_dir, term, values, 10, column)


def facet_values(spark: SparkSession, tables_dir: str, term: str = "",
                 column: str = "category") -> DataFrame:
    if column not in rec.SEARCH_COLUMNS:
        raise ValueError(f"facet column must be a text column, got {column!r}")
    kept = rec.search_any_column(_records(spark, tables_dir), term)
    return summ.facet_values(kept, column)


def sorted_view(spark: SparkSession, tables_dir: str, term: str = "", values: Sequence[str] = (),
                by: str = "substance_name", ascending: bool = True, offset: int = 0,
                limit: int = 100, column: str = "category") -> DataFrame:
    kept = rec.search_and_filter(_records(spark, tables_dir), term, values, column)
    return summ.sorted_view(kept, by, ascending, offset, limit,
                            ("record_id", "source", "category", "substance_name", "cas_no",
                             "date_of_inclusion"))


def searchable_records(spark: SparkSession, tables_dir: str, by: str = "substance_name") -> str:
    """The folder of a new copy of the records, sorted and indexed for :mod:`chemlists.operators.stored_records`."""
    path = f"{shared_uri(spark)}/searchable/{uuid.uuid4().hex}"
    stored.store_records(_records(spark, tables_dir), path, by)
    return path


def indexed_search(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, path: str | None = None) -> DataFrame:
    """What ``search_any_column`` finds, from only those blocks of a searchable copy that can hold it."""
    return stored.search_stored(spark, path or searchable_records(spark, tables_dir), term).select(*VIEW_COLUMNS)


def record_page(spark: SparkSession, tables_dir: str, after: int = 0, limit: int = 100, path: str | None = None) -> DataFrame:
    """The records that follow position ``after`` in order of substance name; a late page costs what the first does."""
    page = stored.stored_page(spark, path or searchable_records(spark, tables_dir), after, limit)
    return page.select("position", *VIEW_COLUMNS)


def substance_list_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.substance_list_membership(_records(spark, tables_dir))


def clean_cells(spark: SparkSession, tables_dir: str,
                markers: Sequence[str] = ("-", "", "N/A")) -> DataFrame:
    cleaned = rec.clean_cells(_records(spark, tables_dir), rec.CELL_COLUMNS, markers)
    return cleaned.select("record_id", *rec.CELL_COLUMNS)


def extract_cas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.with_cas(_records(spark, tables_dir)).select("record_id", "cas_no", "cas")


def special_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.with_special_flag(_records(spark, tables_dir)).select(
        "record_id", "special_flag", "is_special")


def parse_dates(spark: SparkSession, tables_dir: str, slash_order: str = "M/d") -> DataFrame:
    return rec.with_inclusion_date(_records(spark, tables_dir), slash_order=slash_order).select(
        "record_id", "date_of_inclusion", "inclusion_date")


def normalize_keys(spark: SparkSession, tables_dir: str, dots: bool = True) -> DataFrame:
    return rec.normalize_keys(_records(spark, tables_dir), dots=dots).select("record_id", "fields")


def display_labels(spark: SparkSession, tables_dir: str, title_case: bool = True) -> DataFrame:
    return rec.display_labels(_records(spark, tables_dir), title_case)


def kept_records(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                 values: Sequence[str] = DEFAULT_LISTS, column: str = "category") -> DataFrame:
    """The searched and filtered records, every column."""
    return rec.search_and_filter(_records(spark, tables_dir), term, values, column)


def list_summary(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                 values: Sequence[str] = DEFAULT_LISTS, column: str = "category") -> DataFrame:
    """Headline figures plus the kept count, without the explorer's side outputs."""
    return summ.list_summary(_records(spark, tables_dir), term, values, column)


# SQL (DuckDB dialect) stating what some of the jobs above return,
# over the stored tables registered as views under their names. The tests
# compare each job with its statement.

_SEARCHED_COLUMNS_SQL = ("source", "category", "substance_name", "english_name", "cas_no", "ec_no",
                         "reason_for_inclusion", "date_of_inclusion", "management_grade",
                         "special_flag", "remarks")
_MATCHES_VORAZINE_SQL = "(" + " OR ".join(
    f"coalesce(regexp_matches({c}, 'vorazine', 'i'), false)" for c in _SEARCHED_COLUMNS_SQL) + ")"

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM list_records"

DISTINCT_SUBSTANCES_SQL = "SELECT count(DISTINCT substance_name)::BIGINT AS n_substances FROM list_records"

CAS_PRESENT_COUNT_SQL = """
SELECT (count(*) FILTER (WHERE cas_no IS NOT NULL AND cas_no NOT IN ('', '-')))::BIGINT AS n_with_cas
FROM list_records"""

SEARCH_HIT_COUNT_SQL = f"""
SELECT (count(*) FILTER (WHERE {_MATCHES_VORAZINE_SQL}))::BIGINT AS hits, count(*)::BIGINT AS total
FROM list_records"""

SEARCH_ANY_COLUMN_SQL = f"""
SELECT record_id, source, category, substance_name, cas_no, reason_for_inclusion
FROM list_records WHERE {_MATCHES_VORAZINE_SQL}"""

FILTER_IN_SQL = """
SELECT record_id, category, substance_name, reason_for_inclusion
FROM list_records WHERE category IN ('svhc', 'annex_xiv')"""

CATEGORY_DISTRIBUTION_SQL = """
SELECT category, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM list_records WHERE category IS NOT NULL
GROUP BY category ORDER BY n DESC, category"""

REMARK_DISTRIBUTION_SQL = """
SELECT remarks, count(*)::BIGINT AS n
FROM list_records WHERE remarks IS NOT NULL
GROUP BY remarks ORDER BY n DESC, remarks"""

TOP_REASONS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, reason_for_inclusion))::INT AS rank,
       reason_for_inclusion, count(*)::BIGINT AS n
FROM list_records WHERE reason_for_inclusion IS NOT NULL
GROUP BY reason_for_inclusion ORDER BY rank LIMIT 10"""

SEARCH_TOP_REASONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, reason_for_inclusion))::INT AS rank,
       reason_for_inclusion, count(*)::BIGINT AS n
FROM list_records
WHERE reason_for_inclusion IS NOT NULL AND category IN ('svhc', 'annex_xiv') AND {_MATCHES_VORAZINE_SQL}
GROUP BY reason_for_inclusion ORDER BY rank LIMIT 10"""

FACET_VALUES_SQL = """
SELECT (row_number() OVER (ORDER BY value))::INT AS ord, value
FROM (SELECT DISTINCT category AS value FROM list_records WHERE category IS NOT NULL)
ORDER BY ord"""

SORTED_VIEW_SQL = """
SELECT r.record_id::VARCHAR AS record_id, r.source, r.category, r.substance_name, r.cas_no,
       r.date_of_inclusion
FROM list_records r ORDER BY r.substance_name NULLS LAST, r.record_id LIMIT 100"""

# The white space Python's str.strip() removes, as a regular-expression class.
_EDGE_SPACE_SQL = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                   r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_EDGE_SPACE_SQL}+|{_EDGE_SPACE_SQL}+$', '', 'g')"


EXTRACT_CAS_SQL = f"""
SELECT record_id, cas_no,
       coalesce(nullif(regexp_extract(cas_no, '\\d{{1,7}}-\\d{{2}}-\\d{{1,2}}'), ''),
                {_strip_sql('cas_no')}) AS cas
FROM list_records"""

SUBSTANCE_LIST_MEMBERSHIP_SQL = """
SELECT cas, count(*)::BIGINT AS n_records, list_sort(list_distinct(list(source))) AS sources,
       len(list_distinct(list(source)))::INT AS n_sources
FROM (SELECT nullif(regexp_extract(cas_no, '\\d{1,7}-\\d{2}-\\d{1,2}'), '') AS cas, source
      FROM list_records)
WHERE cas IS NOT NULL GROUP BY cas"""

SPECIAL_FLAG_SQL = """
SELECT record_id, special_flag,
       CASE WHEN special_flag IS NULL THEN NULL ELSE (
         contains(lower(special_flag), '특별관리') OR contains(lower(special_flag), 'special management')
         OR contains(lower(special_flag), '특별') OR contains(lower(special_flag), 'special')
         OR contains(lower(special_flag), '○') OR contains(lower(special_flag), '●')
         OR contains(lower(special_flag), 'yes') OR contains(lower(special_flag), 'true')
         OR contains(lower(special_flag), '1')) END AS is_special
FROM list_records"""

_PARSED_DATE_SQL = """CASE
  WHEN regexp_full_match(date_of_inclusion, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    THEN try_strptime(date_of_inclusion, '%Y-%m-%d')::DATE
  WHEN regexp_full_match(date_of_inclusion, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
    THEN try_strptime(date_of_inclusion, '%d-%b-%Y')::DATE
  WHEN regexp_full_match(date_of_inclusion, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_strptime(date_of_inclusion, '%m/%d/%Y')::DATE END"""

PARSE_DATES_SQL = f"""
SELECT record_id, date_of_inclusion, {_PARSED_DATE_SQL} AS inclusion_date FROM list_records"""

LATEST_INCLUSION_DATE_SQL = f"""
SELECT strftime(max({_PARSED_DATE_SQL}), '%Y-%m-%d') AS latest FROM list_records"""

CLEAN_CELLS_SQL = "SELECT record_id, " + ", ".join(
    f"CASE WHEN {_strip_sql(c)} IN ('-', '', 'N/A') THEN NULL ELSE {_strip_sql(c)} END AS {c}"
    for c in rec.CELL_COLUMNS) + " FROM list_records"

LIST_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS n_rows,
       count(DISTINCT substance_name)::BIGINT AS n_substances,
       (count(*) FILTER (WHERE cas_no IS NOT NULL AND cas_no NOT IN ('', '-')))::BIGINT AS n_with_cas,
       strftime(max({_PARSED_DATE_SQL}), '%Y-%m-%d') AS latest,
       (count(*) FILTER (WHERE {_MATCHES_VORAZINE_SQL}))::BIGINT AS hits,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE {_MATCHES_VORAZINE_SQL} AND category IN ('svhc', 'annex_xiv')))::BIGINT AS kept
FROM list_records"""
