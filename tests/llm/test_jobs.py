"""What the corpus jobs return, against plain versions of every counted and digested column."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from tests.llm import plain
from tokenizers import Tokenizer

from chemlists.llm import jobs

SECRETS, PERSONAL = ("assign", "access", "hex"), ("email", "ip", "card", "phone")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()]


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select("doc_id", *columns).collect())


def test_tokens(spark, tables, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts}
    expected = sorted((i, len(ids[i]), sha(",".join(map(str, ids[i]))), sha(tokenizer.decode(ids[i], skip_special_tokens=False))) for i, _ in texts)
    assert rows(jobs.token_round_trip(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256") == expected

    stored, start = [], 0
    for i in sorted(ids):
        packed = b"".join(n.to_bytes(4, "little") for n in [*ids[i], 0])
        stored.append((i, start, len(ids[i]) + 1, zlib.crc32(packed)))
        start += len(ids[i]) + 1
    assert rows(jobs.stored_tokens(spark, tables), "start", "n_tokens", "ids_crc32") == stored


def test_secrets(spark, tables, texts):
    found = {r[0]: r[1:] for r in rows(jobs.document_secrets(spark, tables), "n_assign", "n_access", "n_hex", "base_sha256", "spans")}
    for i, text in texts:
        spans = plain.secret_spans(text)
        written = [f"{SECRETS[place]}:{start}:{end}" for start, place, end in spans]
        assert found[i][:4] == (*(sum(s[1] == k for s in spans) for k in range(3)), sha(",".join(written)))
        assert [s for s in found[i][4].split(",") if s and not s.startswith("random:")] == written


def test_personal_data(spark, tables, texts):
    found = {r[0]: r[1:] for r in rows(jobs.document_personal_data(spark, tables), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
    for i, text in texts:
        spans = plain.personal_spans(text)
        written = [f"{PERSONAL[place]}:{start}:{end}" for place, start, end in spans]
        assert found[i][:5] == (*(sum(s[0] == k for s in spans) for k in range(4)), sha(",".join(written)))
        assert set(written) <= set(found[i][5].split(","))


def test_benchmark_leaks(spark, tables, texts):
    items = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "benchmark.parquet")).select("item_id", "text").collect()]
    expected = []
    for i, text in texts:
        n, hit, found = plain.leaks(text, items)
        expected.append((i, n, hit, len(found), sha(",".join(found)), hit > 0))
    assert rows(jobs.benchmark_leaks(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected)


def test_exact_duplicates(spark, tables, texts):
    ids: dict[str, list[int]] = {}
    for i, text in texts:
        ids.setdefault(text, []).append(i)
    expected = sorted((i, max(ids[t]), len(ids[t]), i == max(ids[t]), sha(t)) for i, t in texts)
    assert rows(jobs.exact_duplicates(spark, tables), "keep_id", "group_size", "kept", "text_sha256") == expected
