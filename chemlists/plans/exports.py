"""Export jobs: JSON lines per source, and CSV and workbook exports of a view."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.operators import records as rec
from chemlists.operators import summary as summ
from chemlists.plans.exploration import DEFAULT_LISTS, DEFAULT_TERM, VIEW_COLUMNS
from chemlists.session import job_dir
from chemlists.sinks.csv_export import export_name, write_csv
from chemlists.sinks.json_lines import write_json_lines
from chemlists.sinks.workbooks import write_workbooks
from chemlists.tables import read_table, table_path

DEFAULT_TITLE = "Candidate List"

# Columns left out of exported views: nested extras and load bookkeeping.
NOT_EXPORTED = ("other_fields", "loaded_at")


def records_json_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every list record as JSON lines per source and return the per-source manifest.

    The manifest counts the lines actually written for each source present
    in the input, read back from the output, and is also written beside it.
    """
    out = output_dir or job_dir(spark, "records_json_write", table_path(tables_dir, "list_records"))
    records = read_table(spark, tables_dir, "list_records")
    records_path = os.path.join(out, "records")
    write_json_lines(records, records_path, "source", ["record_id"])
    written = (spark.read.schema("value string, source string").text(records_path)
                    .groupBy("source").agg(F.count(F.lit(1)).alias("item_count")))
    manifest = written.join(records.select("source").distinct(), "source", "left_semi")
    manifest_path = os.path.join(out, "manifest")
    manifest.orderBy("source").write.mode("overwrite").json(manifest_path)
    return spark.read.schema("source string, item_count long").json(manifest_path)


def _export_rows(spark: SparkSession, tables_dir: str, term: str, values: Sequence[str],
                 column: str) -> DataFrame:
    kept = rec.search_and_filter(read_table(spark, tables_dir, "list_records"), term, values, column)
    return kept.select(*[c for c in kept.columns if c not in NOT_EXPORTED])


def records_csv_export(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                       values: Sequence[str] = DEFAULT_LISTS, title: str = DEFAULT_TITLE,
                       output_dir: str | None = None, column: str = "category") -> DataFrame:
    """Export the searched and filtered records as CSV named after ``title``; returns the rows."""
    out = output_dir or job_dir(spark, "records_csv_export", table_path(tables_dir, "list_records"))
    rows = _export_rows(spark, tables_dir, term, values, column)
    write_csv(rows, out, title, ["record_id"])
    return rows.select(*VIEW_COLUMNS)


def records_workbook_export(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                            values: Sequence[str] = DEFAULT_LISTS, title: str = DEFAULT_TITLE,
                            output_dir: str | None = None, column: str = "category") -> DataFrame:
    """Export the searched and filtered records as workbooks with a sheet named Data."""
    out = output_dir or job_dir(spark, "records_workbook_export", table_path(tables_dir, "list_records"))
    rows = _export_rows(spark, tables_dir, term, values, column)
    write_workbooks(rows, out, export_name(title), ["record_id"])
    return rows.select(*VIEW_COLUMNS)


def list_explorer(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                  values: Sequence[str] = DEFAULT_LISTS, title: str = DEFAULT_TITLE,
                  output_dir: str | None = None, column: str = "category") -> DataFrame:
    """Whole exploration job; returns the one-row summary.

    The headline figures over all rows come from one aggregation pass. The
    kept rows (search, then list filter) are checkpointed once to the shared
    folder, and from them the job writes the category and remarks
    distributions, the top reasons, the first sorted page and the CSV export
    under ``<output>/``.
    """
    out = output_dir or job_dir(spark, "list_explorer", table_path(tables_dir, "list_records"))
    records = read_table(spark, tables_dir, "list_records")
    kept = rec.search_and_filter(records, term, values, column).checkpoint(eager=True)
    report = {
        "category_distribution": summ.category_distribution(kept),
        "remark_distribution": summ.remark_distribution(kept),
        "top_reasons": summ.top_reasons(kept, 10),
        "first_page": summ.sorted_view(kept, "substance_name", True, 0, 100,
                                       ("record_id", "source", "category", "substance_name", "cas_no",
                                        "date_of_inclusion")),
    }
    for name, df in report.items():
        df.write.mode("overwrite").json(os.path.join(out, name), ignoreNullFields=False)
    write_csv(kept.select(*[c for c in kept.columns if c not in NOT_EXPORTED]), out, title, ["record_id"])
    return summ.list_summary(records, term, values, column)
