"""Searches and pages of a stored copy return what the whole table returns, from the blocks they need."""

import glob
import time

import pytest

from chemlists.operators import stored_records as stored
from chemlists.operators.ordinal import numbered, with_ordinal
from chemlists.operators.records import search_any_column
from chemlists.operators.summary import sorted_view
from chemlists.plans import exploration


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    names = ["Benzene", "ÉTHER de Söderberg", "ΟΔΟΣ", "οδος x", "kelvin K", "İstanbul ısı", "Straſse", "벤젠 화합물", None, "", "a.b(c)", "😀 acid"]
    rows = [(i, names[i % 12] if i % 12 != 8 else None, f"note {i}") for i in range(600)] + [(600, "Zirconium rareword", None)]
    df = spark.createDataFrame(rows, "record_id long, substance_name string, remarks string")
    path = str(tmp_path_factory.mktemp("stored") / "copy")
    stored.store_records(df, path, block_rows=50)
    return df, path


@pytest.mark.parametrize("term", ["rareword", "éther", "οδοσ", "ΟΔΟΣ", "KELVIN k", "istanbul ISI", "strasse", "벤젠 화", "benz.*e", "be|zi", "^note 1",
                                  "ac", "", None, "no such text", "😀 ac", "note 59.", r"\bether", "söder", "ben+zene"])
def test_a_search_returns_what_the_full_scan_returns(spark, table, term):
    df, path = table
    found = stored.search_stored(spark, path, term)
    assert found.columns == df.columns
    assert sorted(r.record_id for r in found.collect()) == sorted(r.record_id for r in search_any_column(df, term).collect())


def test_literal_terms(spark, table):
    df, path = table
    assert stored.search_stored(spark, path, "a.b(", literal=True).count() == search_any_column(df, "a.b(", literal=True).count() == 50


def test_pages_follow_the_sorted_view(spark, table):
    df, path = table
    seen, after = [], 0
    while page := stored.stored_page(spark, path, after, 170, block_rows=50).collect():
        seen += [str(r.record_id) for r in page]
        after = page[-1].position
    assert seen == [r.record_id for r in sorted_view(df, limit=1000).collect()]


def test_blocks_that_cannot_match_are_not_read(spark, table, tmp_path):
    df, _ = table
    path = str(tmp_path / "copy")
    stored.store_records(df, path, block_rows=50)
    holding = stored.stored_page(spark, path, 0, 601, 50).where("record_id = 600").first().position
    for part in glob.glob(f"{path}/rows/_block=*/*.parquet"):
        if f"_block={(holding - 1) // 50}/" not in part:
            with open(part, "r+b") as file:  # damaged on purpose, but not the schema at its end: reading its rows fails
                file.write(b"\xff" * 256)
    with pytest.raises(Exception):
        stored.search_stored(spark, path, "^note").collect()
    assert [r.record_id for r in stored.search_stored(spark, path, "rareword").collect()] == [600]
    assert 600 in [r.record_id for r in stored.stored_page(spark, path, holding - 1, 1, 50).collect()]


def test_long_texts_are_indexed_in_time_that_grows_with_their_length(spark, tmp_path):
    df = spark.createDataFrame([(1, "lead oxide " * 10_000 + "rareword"), (2, "zinc")], "record_id long, substance_name string")
    start = time.monotonic()
    stored.store_records(df, str(tmp_path / "copy"))
    assert [r.record_id for r in stored.search_stored(spark, str(tmp_path / "copy"), "rareword").collect()] == [1]
    assert time.monotonic() - start < 60  # minutes if each piece cuts up the whole text


def test_numbered_rows_are_not_sorted_a_second_time(spark):
    df = spark.range(1000).selectExpr("id AS record_id", "id * 7 % 1000 AS place").repartition(5)
    order = [df["place"].asc()]
    rows, again = numbered(df, order, "n", "long"), with_ordinal(df, order, "n", "long")
    assert all(r.n == r.place + 1 for r in rows.collect()) and rows.count() == 1000
    sorts = ["rangepartitioning" in each._jdf.queryExecution().toString() for each in (rows, again)]
    assert sorts == [False, True]


def test_jobs_over_the_stored_tables(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        path = exploration.searchable_records(spark, tables)
        for term in ("vorazine", "benz"):
            expected = exploration.search_any_column(spark, tables, term)
            found = exploration.indexed_search(spark, tables, term, path)
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        assert exploration.record_page(spark, tables, 20, 10, path).count() == 10


def test_pages_of_a_table_with_a_position_of_its_own(spark, tmp_path):
    df = spark.createDataFrame([(i, f"name {i:02}", 99 - i) for i in range(20)], "record_id long, substance_name string, position int")
    stored.store_records(df, str(tmp_path / "copy"))
    assert [(r.position, r.record_id) for r in stored.stored_page(spark, str(tmp_path / "copy"), 5, 3).collect()] == [(6, 5), (7, 6), (8, 7)]
    both = stored.stored_page(spark, str(tmp_path / "copy"), 5, 3, name="place")
    assert [(r.place, r.position) for r in both.collect()] == [(6, 94), (7, 93), (8, 92)]


def test_record_pages_follow_the_sorted_view(spark, sf001):
    expected = exploration.sorted_view(spark, sf001, offset=19_000, limit=50).collect()
    page = exploration.record_page(spark, sf001, 19_000, 50).collect()
    assert [(r.position, str(r.record_id)) for r in page] == [(19_001 + n, r.record_id) for n, r in enumerate(expected)]
