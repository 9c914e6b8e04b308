"""Properties over generated cells and tables."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chemlists.functions.text import clean_cell, normalize_map_keys, strip_ws
from chemlists.operators import records as rec
from chemlists.operators import summary as summ

cells = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + " -/\t　\xa0é가" + "N/A", max_size=12))
settings.register_profile("spark", deadline=None, max_examples=25,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(st.lists(cells, min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    once = [r[0] for r in df.select(clean_cell(F.col("c"))).collect()]
    again = [r[0] for r in spark.createDataFrame([(v,) for v in once], "c string")
             .select(clean_cell(F.col("c"))).collect()]
    assert once == again
    stripped = [r[0] for r in df.select(strip_ws(F.col("c"))).collect()]
    assert stripped == [None if v is None else v.strip() for v in values]


@given(st.dictionaries(st.text(alphabet="aAbB .-_", min_size=1, max_size=4), st.text(max_size=3), max_size=6))
def test_key_normalisation_is_idempotent(spark, m):
    df = spark.createDataFrame([(m,)], "m map<string,string>")
    once = df.select(normalize_map_keys(F.col("m")).alias("m"))
    twice = once.select(normalize_map_keys(F.col("m")).alias("m"))
    assert once.collect()[0][0] == twice.collect()[0][0]
    assert set(once.collect()[0][0]) == {k.lower().replace(" ", "_").replace(".", "_") for k in m}


@given(st.lists(st.tuples(st.sampled_from(["svhc", "annex_xiv", None]), st.sampled_from(["a", "b", "c", None])),
                min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(i, c, r) for i, (c, r) in enumerate(rows)],
                               "record_id long, category string, reason_for_inclusion string")
    base = summ.top_reasons(df).collect()
    assert summ.top_reasons(df.repartition(parts)).collect() == base
    assert summ.category_distribution(df.repartition(parts)).collect() == summ.category_distribution(df).collect()
    kept = rec.filter_in(df, "category", ["svhc"])
    assert kept.count() == sum(1 for c, _ in rows if c == "svhc")
    union = df.unionByName(df)
    assert union.count() == 2 * df.count()


replies = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 0, 1, 2]),          # run 0 holds most replies
              st.integers(min_value=0, max_value=3),        # endpoint priority
              st.booleans()),                               # usable
    min_size=1, max_size=40)


listings = st.lists(
    st.tuples(st.sampled_from(["f0", "f0", "f0", "f1", "f2"]),                 # folder f0 holds most files
              st.sampled_from(["a.csv", "b.xlsx", "c.xlsx", "d.pdf", "e.csv.part", "f.xlsx.crdownload"]),
              st.integers(min_value=0, max_value=3)),                          # modification time, ties likely
    min_size=1, max_size=30)


@settings(max_examples=10)
@given(listings, st.integers(min_value=1, max_value=8))
def test_newest_complete_file_with_a_hot_folder_matches_python(spark, rows, parts):
    import datetime

    from chemlists.operators.files import newest_complete_file
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    data = [(i, folder, f"{folder}/{name}", base + datetime.timedelta(hours=t), 10)
            for i, (folder, name, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "file_id long, folder string, path string, modified_at timestamp, length long")
    got = {r.folder: r.file_id for r in newest_complete_file(df.repartition(parts)).collect()}
    want = {}
    for folder in {d[1] for d in data}:
        files = [d for d in data if d[1] == folder]
        if any(d[2].endswith((".crdownload", ".part", ".tmp")) for d in files):
            continue
        data_files = [d for d in files if d[2].endswith((".xlsx", ".csv"))]
        if data_files:
            best = min(data_files, key=lambda d: (-d[3].timestamp(), d[2], d[0]))
            want[folder] = best[0]
    assert got == want


@settings(max_examples=10)
@given(st.lists(st.lists(st.sampled_from(["a", "B", "b", "c d", ""]), max_size=4, unique=True), min_size=1, max_size=25),
       st.integers(min_value=1, max_value=8))
def test_widened_key_order_does_not_depend_on_partitioning(spark, key_lists, parts):
    from chemlists.operators.widen import key_order
    df = (spark.createDataFrame([(i, ks) for i, ks in enumerate(key_lists)], "rid long, ks array<string>")
               .select("rid", F.map_from_arrays("ks", F.transform("ks", lambda k: F.upper(k))).alias("fields")))
    want = []
    for ks in key_lists:
        for k in ks:
            if k not in want:
                want.append(k)
    assert key_order(df.repartition(parts), "fields", ["rid"]) == want
