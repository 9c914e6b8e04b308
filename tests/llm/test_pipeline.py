"""The corpus pipeline over a small table set: every stage's decision takes effect."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from chemlists.llm import jobs, simhash
from chemlists.tables import read_table


def test_pipeline_keeps_columns_and_leaves_clean_distinct_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, tables, "documents")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "ids"]
    kept = out.collect()
    texts = [r.text for r in kept]
    assert 0 < len(kept) < docs.count() and len(set(texts)) == len(texts)
    values = [simhash.fingerprint(t) for t in texts]
    assert all((a ^ b).bit_count() > simhash.MAX_DISTANCE for i, a in enumerate(values) for b in values[:i])
    leaks = {r.doc_id for r in jobs.benchmark_leaks(spark, tables).where("contaminated").collect()}
    assert not leaks & {r.doc_id for r in kept}


def test_every_stage_takes_odd_rows_clashing_columns_and_empty_tables(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = read_table(spark, tables, "documents").limit(60)
    clash = {"score": F.lit("own"), "digest": F.lit(1), "hit_runs": F.lit(2), "fingerprint": F.lit(3), "component_id": F.lit(4)}
    odd = [(None, None), (None, "a"), (5, None), (5, None), (1000, ""), (1001, "x " * 60_000), (1001, "x " * 60_000), (1002, "é")]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    for c in base.columns[2:]:
        rows = rows.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    rows = base.union(rows.select(base.columns)).withColumns(clash)
    for docs in (rows, rows.limit(0)):
        docs.write.mode("overwrite").parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tables)
            assert out.columns[:len(docs.columns)] == docs.columns, name
            kept = out.collect()
            assert len(kept) <= docs.count()
            if kept:
                assert {r.score for r in kept} == {"own"} and {r.hit_runs for r in kept} == {2}
    for name in ("documents", "labels", "benchmark", "pages"):
        read_table(spark, tables, name).limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
    for job in (jobs.shard_placement, jobs.token_round_trip, jobs.document_secrets, jobs.page_verdicts, jobs.benchmark_leaks,
                jobs.document_personal_data, jobs.near_duplicates, jobs.document_quality, jobs.exact_duplicates):
        assert job(spark, f"{scratch}/empty").count() == 0
