"""CSV list loads, list changes, comparisons and searches equal plain versions over the stored tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from chemlists.plans import envelopes
from chemlists.tables import read_table

CAS = re.compile(r"\d{1,7}-\d{2}-\d{1,2}")


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def first_cas(value: str | None) -> str | None:
    found = CAS.search(value or "")
    return found[0] if found else None


@pytest.mark.parametrize("term, column, values", [
    ("vorazine", "reason_for_inclusion", ["Carcinogenic", "PBT"]), ("", "category", ["svhc"]), ("VOR.*ne", "no such key", ["x"]), ("디메틸", "비고", [])])
def test_stored_list_search(spark, sf001, scratch, term, column, values):
    records = envelopes.envelope_load(spark, sf001, os.path.join(scratch, "all")).collect()
    hits = [r for r in records if not term or any(re.search(term, v, re.I) for v in r.fields.values() if v is not None)]
    known = any(column in r.fields for r in records)
    want = [r for r in hits if not values or not known or r.fields.get(column) in values]
    got = envelopes.stored_list_search(spark, sf001, term, column, values, scratch).collect()
    key = lambda r: (r.file_id, r.category, r.position, tuple(sorted(r.fields)))
    assert Counter(map(key, got)) == Counter(map(key, want))
    assert tuple(spark.read.json(os.path.join(scratch, "hits")).first()) == (len(hits), len(records))
