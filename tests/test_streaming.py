"""Incremental ingest equals the batch result, and a restart adds nothing."""

import os
import shutil

from pyspark.sql import functions as F

from chemlists.plans import landing
from chemlists.streaming.landed_files import document_updates, landed_file_stream
from chemlists.streaming.xml_exports import xml_export_stream


def key_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_landed_stream_skips_partials_and_repeats(spark, sf001, scratch):
    out = landed_file_stream(spark, sf001, scratch)
    assert out.filter("path like '%.crdownload' or path like '%.part' or path like '%.tmp'").count() == 0
    per_path = out.groupBy("path").agg(F.count_distinct("file_id")).collect()
    assert all(r[1] == 1 for r in per_path)
    assert landed_file_stream(spark, sf001, scratch).count() == out.count()


def test_landed_stream_picks_first_landing(spark, sf001, scratch):
    out = landed_file_stream(spark, sf001, scratch)
    files = spark.read.parquet(os.path.join(sf001, "landed_files.parquet"))
    first = {}
    for r in files.select("path", "modified_at", "file_id").collect():
        if r.path.endswith((".csv", ".xlsx")):
            cur = first.get(r.path)
            if cur is None or (r.modified_at, r.file_id) < cur:
                first[r.path] = (r.modified_at, r.file_id)
    chosen = {r.path: r.file_id for r in out.select("path", "file_id").distinct().collect()}
    for path, fid in chosen.items():
        assert fid == first[path][1]
    batch = landing.data_file_records(files.join(
        spark.createDataFrame([(v[1],) for v in first.values()], "file_id long"), "file_id", "left_semi"))
    assert out.count() == batch.count()


def landings(spark, folder, batches):
    """Drains after each batch of made-up files (file_id, path, minute of change, content)."""
    for number, rows in enumerate(batches):
        files = spark.createDataFrame([(i, "f", path, minute, len(body), body) for i, path, minute, body in rows],
                                      "file_id long, folder string, path string, minute int, length long, content binary")
        (files.withColumn("modified_at", F.timestamp_seconds(F.col("minute") * 60)).drop("minute")
              .coalesce(1).write.mode("append").parquet(os.path.join(folder, "landed_files.parquet")))
        yield number


FIRST = [(1, "a.csv", 50, b"n,v\nnewer,1\n"), (2, "b.csv", 10, b"n,v\nfirst,1\n"), (3, "c.csv.part", 1, b"n,v\n"), (8, "a.csv", 9000, b"n,v\nlate,1\n")]
SECOND = [(4, "a.csv", 20, b"n,v\nolder,1\nolder,2\n"), (5, "b.csv", 30, b"n,v\nfirst,1\n"), (6, "b.csv", 10, b"n,v\ntie,1\n"), (7, "a.csv", 9001, b"n,v\nnewer,1\n")]


def test_earliest_version_wins_whenever_it_arrives(spark, scratch):
    for name, batches in {"in order": [FIRST, SECOND], "reversed": [SECOND, FIRST], "at once": [FIRST + SECOND]}.items():
        tables, out = os.path.join(scratch, name), os.path.join(scratch, name, "out")
        for _ in landings(spark, tables, batches):
            records = landed_file_stream(spark, tables, out)
        assert sorted((r.file_id, r.row_no, r.fields["n"]) for r in records.collect()) == [(2, 1, "first"), (4, 1, "older"), (4, 2, "older")], name


def test_updates_do_not_depend_on_the_order_of_arrival(spark, scratch):
    expected = [(1, 4, "changed"), (2, None, "new"), (4, None, "new"), (5, 6, "changed"), (6, 2, "changed"), (7, 8, "changed"), (8, 1, "changed")]
    for name, batches in {"in order": [FIRST, SECOND], "reversed": [SECOND, FIRST]}.items():
        tables, out = os.path.join(scratch, name), os.path.join(scratch, name, "out")
        for number in landings(spark, tables, batches):
            updates = document_updates(spark, tables, out)
            if name == "in order" and not number:
                assert sorted((r.file_id, r.previous_file_id, r.change) for r in updates.collect()) == [(1, None, "new"), (2, None, "new"), (8, 1, "changed")]
        assert sorted((r.file_id, r.previous_file_id, r.change) for r in updates.collect()) == expected, name


def test_updates_of_the_stored_files(spark, odd_dir, scratch):
    files = [r for r in spark.read.parquet(os.path.join(odd_dir, "landed_files.parquet")).collect() if not r.path.endswith((".crdownload", ".part", ".tmp"))]
    last, expected = {}, {}
    for r in sorted(files, key=lambda r: (r.modified_at, r.file_id)):
        before = last.get(r.path)
        expected[r.file_id] = (before and before.file_id, "new" if before is None else "unchanged" if before.content == r.content else "changed")
        last[r.path] = r
    assert {r.file_id: (r.previous_file_id, r.change) for r in document_updates(spark, odd_dir, scratch).collect()} == expected
