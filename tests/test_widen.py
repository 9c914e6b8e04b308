"""Widening key-value records into one column per key."""

import os

import pytest
from pyspark.sql import functions as F

from chemlists.operators import widen
from chemlists.plans import kr_lists

KEEP = ["rid", "pos"]


def _records(spark, rows):
    """Rows of (rid, pos, fields); maps are built from key and value arrays so key order is kept."""
    flat = [(rid, pos, None if f is None else list(f), None if f is None else list(f.values()))
            for rid, pos, f in rows]
    df = spark.createDataFrame(flat, "rid long, pos int, ks array<string>, vs array<string>")
    return df.select("rid", "pos", F.map_from_arrays("ks", "vs").alias("fields"))


def test_keys_in_first_seen_order_with_case_and_blank_keys(spark):
    df = _records(spark, [
        (2, 1, {"A": "4", "": "5", "b": None}),
        (1, 2, {"c": "3"}),
        (1, 1, {"b": "1", "a": "2"}),
        (3, 1, None),
        (3, 2, {}),
    ])
    wide = widen.widen_records(df, KEEP, "fields")
    assert wide.columns == ["rid", "pos", "b", "a", "c", "A_2", "_blank"]
    got = {(r.rid, r.pos): tuple(r)[2:] for r in wide.collect()}
    assert got == {
        (1, 1): ("1", "2", None, None, None),
        (1, 2): (None, None, "3", None, None),
        (2, 1): (None, None, None, "4", "5"),
        (3, 1): (None, None, None, None, None),
        (3, 2): (None, None, None, None, None),
    }


def test_a_key_named_like_a_kept_column_gets_its_own_name(spark):
    wide = widen.widen_records(_records(spark, [(1, 1, {"RID": "x", "pos": "y"})]), KEEP, "fields")
    assert wide.columns == ["rid", "pos", "RID_2", "pos_2"]
    assert tuple(wide.collect()[0]) == (1, 1, "x", "y")


def test_thousands_of_keys_all_become_columns(spark):
    fields = {f"k{i}": "v" for i in range(2001)}
    assert len(widen.widen_records(_records(spark, [(1, 1, fields)]), KEEP, "fields").columns) == len(KEEP) + 2001


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_widen_matches_a_plain_widening(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    # Keys and values as arrays: a map collected into Python loses its key order.
    recs = (kr_lists.api_payload_records(spark, tables)
            .select("response_id", "position", F.map_keys("fields").alias("ks"), F.map_values("fields").alias("vs"))
            .collect())
    recs.sort(key=lambda r: (r.response_id, r.position))
    keys = []
    for r in recs:
        for k in (r.ks or []):
            if k not in keys:
                keys.append(k)
    wide = kr_lists.records_widen(spark, tables)
    assert len(wide.columns) == 4 + len(keys)
    got = {(r.response_id, r.position): tuple(r)[4:] for r in wide.collect()}
    want = {(r.response_id, r.position): tuple(dict(zip(r.ks or [], r.vs or [])).get(k) for k in keys)
            for r in recs}
    assert got == want
