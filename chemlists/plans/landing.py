"""Jobs over the listing of landing folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.operators import files as fl
from chemlists.operators.partitioning import small_side
from chemlists.session import ensure_checkpoint_dir
from chemlists.sources import csv_files as csvf
from chemlists.sources import pdf_files as pdf
from chemlists.sources import workbooks as wb
from chemlists.sources.arrow import decode_documents
from chemlists.tables import read_documents, read_table

DEFAULT_CUTOFF = "2025-01-01 00:00:00"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files").select(
        "file_id", "folder", "path", "modified_at", "length")


def new_files(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return fl.new_files_since(_listing(spark, tables_dir), cutoff)


def newest_complete_file(spark: SparkSession, tables_dir: str,
                         suffixes: Sequence[str] = fl.DATA_SUFFIXES) -> DataFrame:
    return fl.newest_complete_file(_listing(spark, tables_dir), suffixes)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, tables_dir, "landed_files")


def csv_dialect_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvf.csv_dialect_records(_files(spark, tables_dir))


def workbook_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.workbook_file_records(_files(spark, tables_dir))


def data_file_records(files: DataFrame) -> DataFrame:
    """Records of CSV and workbook files, by path suffix."""
    csv_rows = csvf.csv_dialect_records(files).select("file_id", "path", "row_no", "fields")
    book_rows = wb.workbook_file_records(files).select("file_id", "path", "row_no", "fields")
    return csv_rows.unionByName(book_rows)


def newest_file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the newest complete data file in each landing folder."""
    files = _files(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    chosen = small_side(fl.newest_complete_file(_listing(spark, tables_dir)).select("file_id", "folder").checkpoint())
    picked = files.join(chosen, "file_id", "left_semi")
    return (data_file_records(picked.select("file_id", "path", "content"))
            .join(chosen, "file_id", "inner").select("folder", "file_id", "row_no", "fields"))


def count_records(file_id, path, content):
    """(file_id, path, whether it could be read, how many records it gave) of a CSV or workbook file."""
    rows = csvf.decode_csv(file_id, path, content) if path.endswith(".csv") else wb.workbook_records(content)
    yield file_id, path, rows is not None, sum(1 for _ in rows or ())


def landed_file_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reading each landed file gave: its number of records, or why there are none.

    Files in formats that are not read, such as older binary workbooks, are named as such. Each data file is read once, where it lies.
    """
    files = _files(spark, tables_dir)
    path, name = F.col("path"), F.substring_index("path", "/", -1)
    shape = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    known = (F.when(fl.is_partial(path), "partial").when(F.octet_length("content") == 0, "empty")
              .when(~fl.ends_with_any(path, fl.DATA_SUFFIXES), "other_format"))
    unread = files.where(known.isNotNull()).select("file_id", "path", shape.alias("format"), known.alias("status"), F.lit(0).cast("long").alias("n_records"))
    counted = decode_documents(files.where(known.isNull()), ["file_id", "path", "content"],
                               "file_id long, path string, readable boolean, n_records long", count_records)
    read = counted.select("file_id", "path", shape.alias("format"),
                          F.when(~F.col("readable"), "damaged").when(F.col("n_records") == 0, "no_records").otherwise("ok").alias("status"), "n_records")
    return unread.union(read)


def pdf_table_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every ruled table in landed PDF files; one row with an error for a file that gives none."""
    return pdf.pdf_tables(_files(spark, tables_dir).where(F.lower("path").endswith(".pdf")))


# SQL (DuckDB dialect) stating what these jobs return, for the tests.

NEW_FILES_SQL = """
SELECT path, arg_min(folder, (modified_at, file_id)) AS folder, min(modified_at) AS first_modified
FROM landed_files GROUP BY path
HAVING min(modified_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

NEWEST_COMPLETE_FILE_SQL = """
WITH held AS (
  SELECT DISTINCT folder FROM landed_files
  WHERE suffix(path, '.crdownload') OR suffix(path, '.part') OR suffix(path, '.tmp')),
ranked AS (
  SELECT folder, file_id, path, modified_at, length,
         row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path, file_id) AS rn
  FROM landed_files WHERE suffix(path, '.xlsx') OR suffix(path, '.csv'))
SELECT folder, file_id, path, modified_at, length FROM ranked
WHERE rn = 1 AND folder NOT IN (SELECT folder FROM held)"""
