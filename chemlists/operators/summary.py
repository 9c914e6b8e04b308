"""Summary figures, distributions and views over list records.

Every figure is an aggregate with a map-side partial step, so a hot value
(one substance carried by a tenth of all rows) is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemlists.functions.cas import extract_cas, is_cas_number
from chemlists.functions.dates import parse_inclusion_date
from chemlists.functions.search import search_predicate
from chemlists.operators.ordinal import with_ordinal
from chemlists.operators.records import SEARCH_COLUMNS

# Values that do not count as a CAS entry. 'N/A' and untrimmed text still count.
NO_CAS_VALUES = ("", "-")


def n_rows_expr() -> Column:
    return F.count(F.lit(1))


def n_substances_expr(column: str = "substance_name") -> Column:
    return F.count_distinct(F.col(column))


def n_with_cas_expr(column: str = "cas_no") -> Column:
    c = F.col(column)
    return F.count_if(c.isNotNull() & ~c.isin(*NO_CAS_VALUES))


def latest_expr(column: str = "date_of_inclusion", slash_order: str = "M/d") -> Column:
    return F.date_format(F.max(parse_inclusion_date(F.col(column), slash_order)), "yyyy-MM-dd")


def row_count(df: DataFrame) -> DataFrame:
    """Total rows, repeated content included."""
    return df.agg(n_rows_expr().alias("n_rows"))


def distinct_substances(df: DataFrame, column: str = "substance_name") -> DataFrame:
    """Exact number of distinct non-null names; case, spaces and accents all count."""
    return df.agg(n_substances_expr(column).alias("n_substances"))


def approx_distinct_substances(df: DataFrame, column: str = "substance_name",
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct names, in one pass with tiny state."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("long").alias("n_substances"))


def cas_present_count(df: DataFrame, column: str = "cas_no") -> DataFrame:
    """Rows whose CAS cell is not null, '' or '-'."""
    return df.agg(n_with_cas_expr(column).alias("n_with_cas"))


def latest_inclusion_date(df: DataFrame, column: str = "date_of_inclusion",
                          slash_order: str = "M/d") -> DataFrame:
    """Latest parseable inclusion date as yyyy-MM-dd, null when none parses."""
    return df.agg(latest_expr(column, slash_order).alias("latest"))


def search_hit_count(df: DataFrame, term: str | None) -> DataFrame:
    """Rows the search keeps, against all rows, in one pass."""
    match = search_predicate([c for c in SEARCH_COLUMNS if c in df.columns], term)
    return df.agg(F.count_if(match).alias("hits"), n_rows_expr().alias("total"))


def list_summary(df: DataFrame, term: str | None, values: Iterable[str] | None = None,
                 column: str = "category") -> DataFrame:
    """All headline figures of the explorer in a single aggregation pass.

    ``kept`` counts the rows left by the search and then the ``values``
    filter on ``column``; it is computed in the same pass as the rest.
    """
    match = search_predicate([c for c in SEARCH_COLUMNS if c in df.columns], term)
    values = list(values or [])
    keep = match & F.col(column).isin(values) if values else match
    return df.agg(
        n_rows_expr().alias("n_rows"),
        n_substances_expr().alias("n_substances"),
        n_with_cas_expr().alias("n_with_cas"),
        latest_expr().alias("latest"),
        F.count_if(match).alias("hits"),
        n_rows_expr().alias("total"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("kept"),
    )


def category_distribution(df: DataFrame, column: str = "category") -> DataFrame:
    """Rows per non-null category with each one's share, largest first.

    The share is taken over the grouped rows (one per category), so the
    window that totals them never sees the records themselves.
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
                .agg(n_rows_expr().alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n") / total)
                  .orderBy(F.desc("n"), F.asc(column)))


def remark_distribution(df: DataFrame, column: str = "remarks") -> DataFrame:
    """Rows per non-null remarks value, compared exactly, largest first, no limit."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(n_rows_expr().alias("n"))
              .orderBy(F.desc("n"), F.asc(column)))


def top_reasons(df: DataFrame, k: int = 10, column: str = "reason_for_inclusion") -> DataFrame:
    """The ``k`` most frequent non-null reasons; ties by reason in binary order.

    Planned as partial + final hash aggregation and a top-k sort; the rank
    window only ever sees the ``k`` surviving rows.
    """
    top = (df.filter(F.col(column).isNotNull()).groupBy(column)
             .agg(n_rows_expr().alias("n"))
             .orderBy(F.desc("n"), F.asc(column)).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column)))
    return top.select(rank.cast("int").alias("rank"), column, "n").orderBy("rank")


def facet_values(df: DataFrame, column: str = "category") -> DataFrame:
    """Sorted distinct non-null values of one column, numbered from 1."""
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return with_ordinal(values, [F.col("value").asc()], "ord").select("ord", "value")


def sorted_view(df: DataFrame, by: str = "substance_name", ascending: bool = True,
                offset: int = 0, limit: int = 100, columns: Iterable[str] | None = None,
                tie: str = "record_id") -> DataFrame:
    """One page of rows sorted by ``by`` (nulls last), ties by ``tie``, as text.

    Sorting with an offset and a limit is planned as a bounded top-k, so only
    ``offset + limit`` rows per partition travel.
    """
    key = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    page = df.orderBy(key, F.col(tie).asc())
    if offset:
        page = page.offset(offset)
    page = page.limit(limit)
    cols = list(columns) if columns else df.columns
    return page.select(*[F.col(c).cast("string").alias(c) for c in cols])


def substance_list_membership(df: DataFrame, column: str = "cas_no") -> DataFrame:
    """Per CAS number: its records, and which lists carry it.

    The list set per number is bounded by the number of lists, and both the
    count and the set are combined map-side before the shuffle.
    """
    with_cas = df.select(extract_cas(F.col(column)).alias("cas"), "source")
    return (with_cas.filter(F.col("cas").isNotNull() & is_cas_number(F.col("cas")))
                    .groupBy("cas")
                    .agg(n_rows_expr().alias("n_records"),
                         F.array_sort(F.collect_set("source")).alias("sources"))
                    .withColumn("n_sources", F.size("sources").cast("int")))

