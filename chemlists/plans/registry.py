"""Jobs that combine records or documents with the source registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemlists.operators import registry as reg
from chemlists.tables import read_table


def source_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = read_table(spark, tables_dir, "xml_exports").select("doc_id", "source")
    sources = read_table(spark, tables_dir, "list_sources")
    return reg.source_lookup(exports, sources).select(
        "doc_id", "source", "name", "description", "base_url", "file_name", "error")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "list_records").select("source", "batch_id", "loaded_at")
    return reg.dataset_manifest(records, read_table(spark, tables_dir, "list_sources"))


# SQL (DuckDB dialect) stating what these jobs return, for the tests.

SOURCE_LOOKUP_SQL = """
SELECT x.doc_id, x.source, s.name, s.description, s.base_url, s.file_name,
       CASE WHEN s.source IS NULL THEN 'unknown source' END AS error
FROM xml_exports x LEFT JOIN list_sources s ON x.source = s.source"""

DATASET_MANIFEST_SQL = """
SELECT s.source, s.name, s.base_url, coalesce(r.item_count, 0)::BIGINT AS item_count,
       coalesce(r.n_batches, 0)::BIGINT AS n_batches, r.first_loaded, r.last_loaded
FROM list_sources s LEFT JOIN (
  SELECT source, count(*) AS item_count, count(DISTINCT batch_id) AS n_batches,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM list_records GROUP BY source) r ON s.source = r.source"""
