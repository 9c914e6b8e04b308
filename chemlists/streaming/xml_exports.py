"""Continuous decoding of arriving EU XML exports.

Every arriving document is decoded once; its outcome (ok or failed, with a
reason) is written beside its records, so malformed or empty documents are
recorded without stopping the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chemlists.session import job_dir
from chemlists.sources import xml_exports as xe
from chemlists.streaming.runner import batch_folder, has_output, run_available, table_stream
from chemlists.tables import table_path

RECORDS_SCHEMA = "doc_id long, source string, position int, fields map<string,string>"


def process_batch(out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        docs = xe.decode_exports(batch).persist()
        try:
            (xe.document_outcomes(docs).write.mode("overwrite")
               .parquet(batch_folder(os.path.join(out, "status"), batch_id)))
            (xe.result_records(docs).write.mode("overwrite")
               .parquet(batch_folder(os.path.join(out, "records"), batch_id)))
        finally:
            docs.unpersist()

    return process


def xml_export_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drain the export stream and return every record decoded so far."""
    out = output_dir or job_dir(spark, "xml_export_stream", table_path(tables_dir, "xml_exports"))
    run_available(table_stream(spark, tables_dir, "xml_exports"), process_batch(out),
                  os.path.join(out, "checkpoint"))
    records_root = os.path.join(out, "records")
    if not has_output(spark, records_root):
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return spark.read.parquet(records_root).select("doc_id", "source", "position", "fields")
