"""Writers: JSON lines read back exactly, CSV quoting, workbooks through the workbook reader."""

import csv
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from chemlists.plans import exports
from chemlists.sinks.csv_export import export_name, write_csv
from chemlists.sinks.json_lines import write_json_lines
from chemlists.sinks.workbooks import write_workbooks
from chemlists.tables import read_table


def test_json_lines_round_trip(spark, sf001, scratch):
    records = read_table(spark, sf001, "list_records")
    path = os.path.join(scratch, "records")
    write_json_lines(records, path, "source", ["record_id"])
    back = spark.read.schema(records.schema).json(path)

    def comparable(df):
        return df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c == "other_fields" else F.col(c)
                           for c in records.columns])
    assert back.count() == records.count()
    assert comparable(back).exceptAll(comparable(records)).count() == 0
    assert comparable(records).exceptAll(comparable(back)).count() == 0


def test_json_lines_escaping_per_source(spark, scratch):
    df = spark.createDataFrame([(1, "svhc", "😀é가"), (2, "mole_data", "é가")], "id long, source string, v string")
    path = os.path.join(scratch, "j")
    write_json_lines(df, path, "source", ["id"])
    eu = open(glob.glob(os.path.join(path, "source=svhc", "*.txt"))[0], encoding="utf-8").read()
    kr = open(glob.glob(os.path.join(path, "source=mole_data", "*.txt"))[0], encoding="utf-8").read()
    assert "\\ud83d\\ude00\\u00e9\\uac00" in eu.lower() and eu.isascii()
    assert "é가" in kr


def test_json_partitions_replaced_only_where_written(spark, scratch):
    path = os.path.join(scratch, "j")
    first = spark.createDataFrame([(1, "svhc"), (2, "annex_xiv")], "id long, source string")
    write_json_lines(first, path, "source", ["id"])
    second = spark.createDataFrame([(3, "svhc")], "id long, source string")
    write_json_lines(second, path, "source", ["id"])
    back = {(r.source, r.id) for r in spark.read.schema("id long").json(path).collect()}
    assert back == {("svhc", 3), ("annex_xiv", 2)}


def test_records_json_write_manifest(spark, sf001, scratch):
    manifest = {r.source: r.item_count for r in exports.records_json_write(spark, sf001, scratch).collect()}
    counts = {r.source: r["count"] for r in read_table(spark, sf001, "list_records").groupBy("source").count().collect()}
    assert manifest == counts


def test_csv_quoting(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 'say "x"', "line\nbreak"), (2, "", None, "  spaced  ")],
                               "id long, a string, b string, c string")
    path = write_csv(df, scratch, "Candidate List", ["id"])
    assert os.path.basename(path) == export_name("Candidate List") == "candidate_list_data"
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))))
    assert not text.startswith("﻿")
    lines = text.split("\n")
    assert lines[0] == "id,a,b,c"
    assert '1,"a,b","say ""x""","line\nbreak"' in text
    assert "2,,,  spaced  " in text
    rows = list(csv.reader(io.StringIO(text)))
    assert rows[1] == ["1", "a,b", 'say "x"', "line\nbreak"]


def test_workbooks_go_to_a_uri(spark, scratch):
    path = write_workbooks(spark.range(5).repartition(2), f"file://{scratch}", "view", ["id"])
    assert path.startswith("file:///") and len(os.listdir(path.removeprefix("file://"))) == 4  # two workbooks with their check sums


def test_a_failed_workbook_export_leaves_nothing(spark, scratch):
    faulty = spark.range(9).repartition(3).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_workbooks(faulty, scratch, "view", ["id"])
    assert [f for _, _, files in os.walk(scratch) for f in files] == []


def test_export_rows_match_search_and_filter(spark, sf001, scratch):
    rows = exports.records_csv_export(spark, sf001, output_dir=scratch)
    kept = read_table(spark, sf001, "list_records").filter(
        F.col("category").isin("svhc", "annex_xiv")
        & (F.lower(F.col("substance_name")).contains("vorazine")
           | F.lower(F.col("english_name")).contains("vorazine")
           | F.lower(F.col("reason_for_inclusion")).contains("vorazine")
           | F.lower(F.col("remarks")).contains("vorazine")
           | F.lower(F.col("cas_no")).contains("vorazine")))
    assert rows.count() == kept.count()
    written = spark.read.option("header", True).csv(os.path.join(scratch, "candidate_list_data"))
    assert written.count() == rows.count()
    assert "other_fields" not in written.columns and "loaded_at" not in written.columns
