"""Jobs over stored JSON outputs (EU catalogs and Korean envelopes)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.functions.search import search_pattern
from chemlists.plans.exploration import DEFAULT_TERM
from chemlists.session import job_dir
from chemlists.sources import envelopes as env
from chemlists.tables import read_documents, table_path


def _decoded(spark: SparkSession, tables_dir: str, detail: str = "records") -> DataFrame:
    return env.decode_files(read_documents(spark, tables_dir, "envelope_files"), detail)


def envelope_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.statuses(_decoded(spark, tables_dir, "status"))


def envelope_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.list_metadata(_decoded(spark, tables_dir, "lists"))


def catalog_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.flattened_records(_decoded(spark, tables_dir), kinds=("catalog",)).select(
        "file_id", "category", "position", "category_description", "fields")


def envelope_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every stored output, then flatten the valid ones into records.

    The per-file statuses are written beside the records, under
    ``<output>/status`` and ``<output>/records``.
    """
    out = output_dir or job_dir(spark, "envelope_load", table_path(tables_dir, "envelope_files"))
    decoded_path = os.path.join(out, "decoded")
    _decoded(spark, tables_dir).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    env.statuses(decoded).orderBy("file_id").write.mode("overwrite").json(os.path.join(out, "status"))
    records_path = os.path.join(out, "records")
    env.flattened_records(decoded).write.mode("overwrite").parquet(records_path)
    return spark.read.parquet(records_path).select(
        "file_id", "kind", "category", "position", "category_description", "fields")


DEFAULT_REASONS = ("Carcinogenic", "PBT", "Toxic for reproduction")


def stored_list_search(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, column: str = "reason_for_inclusion",
                       values: Sequence[str] = DEFAULT_REASONS, output_dir: str | None = None) -> DataFrame:
    """Records of the stored outputs that mention ``term`` in any field and hold one of ``values`` under ``column``.

    ``term`` is a regular expression, matched without regard to case; an empty one keeps all. No values, or a column that
    no record has, filter nothing. Beside the records, ``hits`` gets the number of hits against all records, and
    ``facet`` the sorted distinct values of the column among the hits, to pick from.
    """
    out = output_dir or job_dir(spark, "stored_list_search", table_path(tables_dir, "envelope_files"))
    records = envelope_load(spark, tables_dir, output_dir=os.path.join(out, "load"))
    found = (F.exists(F.map_values("fields"), lambda v: F.coalesce(v.rlike(search_pattern(term)), F.lit(False)))
             if term else F.lit(True))
    hits = records.where(found)
    value = F.get(F.transform(F.filter(F.map_entries("fields"), lambda e: e["key"] == column), lambda e: e["value"]), F.lit(0))
    (records.agg(F.count_if(found).alias("hits"), F.count(F.lit(1)).alias("records"))
            .write.mode("overwrite").json(os.path.join(out, "hits")))
    (hits.select(value.alias("value")).where(F.col("value").isNotNull()).distinct().orderBy("value")
         .write.mode("overwrite").json(os.path.join(out, "facet")))
    known = records.where(F.array_contains(F.map_keys("fields"), column)).limit(1).count() > 0
    kept = hits.where(value.isin(list(values))) if values and known else hits
    return kept.select("file_id", "kind", "category", "position", "fields")
