"""Records kept ready for many searches and pages.

A stored copy holds the rows in sorted order, numbered and cut into blocks, one folder each. Any page is a range of
positions, so a page deep in the table reads no more blocks than the first. Beside the rows lies a table of the three-character
pieces that each block holds: a search for a plain word reads only the blocks that hold all of its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.functions.search import search_predicate
from chemlists.operators.ordinal import numbered
from chemlists.operators.records import SEARCH_COLUMNS

BLOCK_ROWS = 100_000

# Letters beyond ASCII that a search ignoring case takes for i, s or k.
_ALSO_ASCII = str.maketrans({"İ": "i", "ı": "i", "ſ": "s", "K": "k"})
_OTHER_CASED = r"[\p{javaLowerCase}\p{javaUpperCase}\p{javaTitleCase}&&[^a-z]]"
_PIECE = 3


def _folded(text: Column) -> Column:
    """Equal for texts that a search ignoring case takes as equal; other cased letters become one sign, so some more are equal too."""
    also = "".join(map(chr, _ALSO_ASCII))
    plain = F.translate(text, ascii_uppercase + also, ascii_lowercase + also.translate(_ALSO_ASCII))
    return F.regexp_replace(plain, _OTHER_CASED, "\x01")


def _pieces(text: Column) -> Column:
    # Looks ahead for a piece at each character, so a text is read once however long it is.
    return F.regexp_extract_all(_folded(text), F.lit(f"(?s)(?=(.{{{_PIECE}}}))."), F.lit(1))


def needed_texts(term: str, literal: bool = False) -> list[str]:
    """Texts that every match of ``term`` holds; none if it is an expression of more than plain text and dots."""
    if literal:
        return [term]
    parts = re.split(r"\.[*+]?", term)
    return [] if any(re.search(r"[\\^$.|?*+()\[\]{}]", part) for part in parts) else parts


def store_records(df: DataFrame, path: str, by: str = "substance_name", ascending: bool = True, tie: str = "record_id",
                  searched: Sequence[str] = SEARCH_COLUMNS, block_rows: int = BLOCK_ROWS) -> None:
    """Write ``df`` to a new folder, sorted by ``by`` (nulls last), ties by ``tie``, with its search index."""
    order = [F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last(), F.col(tie).asc()]
    rows = numbered(df, order, "_position", "long")
    (rows.withColumn("_block", F.expr(f"int((_position - 1) div {block_rows})"))
         .sortWithinPartitions("_block", "_position")
         .write.partitionBy("_block").parquet(f"{path}/rows"))
    stored = df.sparkSession.read.parquet(f"{path}/rows")
    texts = F.array(*(F.col(f"`{c}`").cast("string") for c in searched if c in df.columns)).cast("array<string>")
    # A match lies within one column, and many records share a list, a reason or a grade: each text of a block is cut up once.
    (stored.select("_block", F.explode(texts).alias("text")).distinct()
           .select("_block", F.explode(_pieces(F.col("text"))).alias("piece")).distinct()
           .repartitionByRange("piece", "_block").sortWithinPartitions("piece", "_block")
           .withColumnRenamed("_block", "block").write.parquet(f"{path}/pieces"))


def search_stored(spark: SparkSession, path: str, term: str | None, searched: Sequence[str] = SEARCH_COLUMNS,
                  literal: bool = False) -> DataFrame:
    """The stored rows that ``term`` matches in at least one column, as a search of all rows returns them.

    Expressions beyond plain text and dots, and texts under three characters, read every block. ``searched`` may
    name fewer columns than were indexed, but no others.
    """
    rows = spark.read.parquet(f"{path}/rows")
    found = rows.where(search_predicate([c for c in searched if c in rows.columns], term, literal))
    texts = [t for t in needed_texts(term or "", literal) if t]
    if any(len(t) >= _PIECE for t in texts):
        wanted = spark.range(1).select(F.explode(F.array_distinct(F.flatten(F.array(*(_pieces(F.lit(t)) for t in texts))))))
        pieces = [row[0] for row in wanted.collect()]  # those of the search term only
        blocks = (spark.read.parquet(f"{path}/pieces").where(F.col("piece").isin(pieces))
                       .groupBy("block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(pieces)))
        # A number for each block: some kilobytes for a billion rows.
        found = found.join(F.broadcast(blocks), found["_block"] == blocks["block"], "left_semi")
    return found.drop("_block", "_position")


def stored_page(spark: SparkSession, path: str, after: int = 0, limit: int = 100, block_rows: int = BLOCK_ROWS,
                name: str = "position") -> DataFrame:
    """The ``limit`` rows that follow position ``after``, in order, with their position as column ``name``.

    The last position of a page leads to the next. ``block_rows`` is what the rows were stored with. A column of the
    table that is itself called ``name`` is left out: give another name to keep it.
    """
    blocks = F.col("_block").between(after // block_rows, (after + limit - 1) // block_rows)
    rows = spark.read.parquet(f"{path}/rows").where(blocks & F.col("_position").between(after + 1, after + limit))
    return rows.drop("_block", name).withColumnRenamed("_position", name).orderBy(name)
