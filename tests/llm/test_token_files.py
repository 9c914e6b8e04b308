"""Token files against plain encoding, and the range coder's exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemlists.llm import token_files
from chemlists.llm.bpe import ChunkStore
from chemlists.llm.range_coding import LANES, SEGMENT, Table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up rows: null and repeated keys, null, empty and repeated texts, and one longer than a segment.
ROWS = [(5, "over the river"), (None, "no key"), (3, None), (3, ""), (9, "<|endoftext|> 東京 é\n\n"), (5, "over the river"), (2, "a b c " * 200_000), (11, "end")]


@pytest.mark.parametrize("length", [0, 1, LANES - 1, LANES, LANES + 1, SEGMENT, SEGMENT + 1, 2 * SEGMENT + 77])
@pytest.mark.parametrize("kinds", [1, 2, 40_000])
def test_coded_ids_come_back(length, kinds):
    ids = np.minimum(np.random.default_rng(length).zipf(1.3, length), kinds) + 7
    table = Table(*np.unique(ids, return_counts=True))
    block = table.encode(ids)
    back = [table.decode(block, k, min(SEGMENT, length - k * SEGMENT)) for k in range(len(block.states))]
    assert np.array_equal(np.concatenate([np.empty(0, int), *back]), ids)


def test_size_is_near_the_entropy():
    ids = np.random.default_rng(1).geometric(0.2, 400_000)
    kinds, counts = np.unique(ids, return_counts=True)
    share = counts / len(ids)
    assert 32 * len(Table(kinds, counts).encode(ids).words) < -1.01 * len(ids) * (share * np.log2(share)).sum()


def test_files_hold_every_text_in_order(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({"key": F.lit("x"), "start": F.lit(1)})
    token_files.write_tokens(docs.repartition(3), TOKENIZER, f"{scratch}/tokens")
    store = ChunkStore(TOKENIZER)
    expected, start = [], 0
    for key, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.append(store.fresh_ids(text or ""), 0).astype("<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    rows = token_files.read_documents(spark, f"{scratch}/tokens").withColumn("check", F.crc32("ids")).drop("ids").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected

    every = np.concatenate([np.append(store.fresh_ids(t or ""), 0) for _, t in sorted(ROWS, key=lambda r: (r[0] is not None, r[0], r[1] or ""))])
    for first, last in ((0, 3), (SEGMENT - 2, SEGMENT + 40), (len(every) - 5, len(every) + 9), (8, 8)):
        pieces = sorted(token_files.read_range(spark, f"{scratch}/tokens", first, last).collect())
        assert [i for p in pieces for i in p.ids] == every[first:last].tolist()


def test_damage_is_noticed(spark, scratch):
    docs = spark.createDataFrame([(1, "over the river and through the woods")], "doc_id long, text string")
    token_files.write_tokens(docs, TOKENIZER, f"{scratch}/a")
    spark.read.parquet(f"{scratch}/a/counts").write.parquet(f"{scratch}/b/counts")
    spark.read.parquet(f"{scratch}/a/blocks").withColumn("checks", F.unhex(F.lit("00000000"))).write.parquet(f"{scratch}/b/blocks")
    with pytest.raises(Exception, match="does not match its checksum"):
        token_files.read_documents(spark, f"{scratch}/b").collect()


def test_no_documents(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, f"{scratch}/none")
    assert token_files.read_documents(spark, f"{scratch}/none").collect() == []
