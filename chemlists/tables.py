"""Reading the stored tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chemlists.operators.partitioning import spread

# The tables a collection deployment keeps, one Parquet dataset each.
TABLES = (
    "file_replies",
    "list_sources", "list_records", "xml_exports", "api_responses",
    "web_pages", "landed_files", "pdf_rows", "envelope_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of documents to decode, spread over the cores when it is small.

    Filters placed after the spread are still pushed into the scan.
    """
    return spread(read_table(spark, tables_dir, name))
