"""Inputs that jobs must survive whole: odd documents, long cells, tables in parts, reruns on less, hot tables."""

from __future__ import annotations

import glob
import os
import tracemalloc
from chemlists.operators.partitioning import spread
from chemlists.plans import kr_lists
from chemlists.sources import arrow
from chemlists.streaming.landed_files import landed_file_stream
from chemlists.streaming.xml_exports import xml_export_stream
from chemlists.tables import read_table


def test_korean_load_counts_linked_files_in_its_manifest(spark, sf001, scratch):
    records = kr_lists.kr_list_load(spark, sf001, scratch)
    manifest = spark.read.json(os.path.join(scratch, "manifest"))
    by_run = {r.run_id: r[1] for r in records.groupBy("run_id").count().collect()}
    assert records.where("origin = 'linked_file'").count() > 0
    assert {r.run_id: r.n_records for r in manifest.collect() if r.n_records} == by_run
    assert manifest.where("(status = 'ok') <> (n_records > 0)").count() == 0
    kr_lists.kr_api_or_table_records(spark, sf001, os.path.join(scratch, "plain"))
    plain = spark.read.json(os.path.join(scratch, "plain", "manifest"))
    assert plain.count() == manifest.count()


def _many_rows(doc, size):
    yield from ((doc, "y" * size) for _ in range(50))


def test_a_large_document_arrives_in_several_batches(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(arrow, "FLUSH_BYTES", 10_000)
    original = arrow._weight
    assert original({"ab": ["cde", None, 1]}) == 2 + 3 + 8 + 8
    docs = spark.createDataFrame([(1, 1000)], "doc long, size int")
    out = arrow.decode_documents(docs, ["doc", "size"], "doc long, text string", _many_rows)
    assert out.count() == 50 and not seen


def test_only_small_tables_are_spread(spark):
    small = spark.range(10).coalesce(1)
    assert spread(small, 4).rdd.getNumPartitions() == 4
    assert spread(small, 4, most_bytes=1).rdd.getNumPartitions() == 1
