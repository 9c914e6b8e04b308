"""Jobs over all lists, against plain versions and hand-written rows."""

import os
import re
import unicodedata
from collections import Counter

import pytest

from chemlists.plans import landing
from chemlists.plans.kr_lists import kr_list_load
from chemlists.sinks.workbooks import workbook
from chemlists.tables import read_table


def clean(value):
    value = value and value.strip()
    return None if value in (None, "", "-", "N/A") else value


def first_cas(value):
    found = value and re.search(r"\d{1,7}-\d{2}-\d{1,2}", value)
    return found[0] if found else value and value.strip()


def test_landed_file_outcomes(spark, odd_dir, scratch):
    # Made-up files, damaged ones included.
    book = workbook(["n"], [["x"], ["y"]])
    files = {"a/b.csv": b"n,m\n1,2\n", "a/empty.csv": b"", "a/head.csv": b"n,m\n", "a/b.xlsx": book, "a/cut.xlsx": book[:200], "a/b.csv.part": b"n",
             "a/old.XLS": b"\xd0\xcf", "a.b/none": b"x", "a/c.CSV": b"n,m\n1,2\n", "a/z.tmp": b""}
    rows = [(i, "a", path, None, len(body), body) for i, (path, body) in enumerate(files.items())]
    spark.createDataFrame(rows, "file_id long, folder string, path string, modified_at timestamp, length long, content binary").write.parquet(f"{scratch}/landed_files.parquet")
    got = {r.path: (r.format, r.status, r.n_records) for r in landing.landed_file_outcomes(spark, scratch).collect()}
    assert got == {"a/b.csv": ("csv", "ok", 1), "a/empty.csv": ("csv", "empty", 0), "a/head.csv": ("csv", "no_records", 0), "a/b.xlsx": ("xlsx", "ok", 2),
                   "a/cut.xlsx": ("xlsx", "damaged", 0), "a/b.csv.part": ("part", "partial", 0), "a/old.XLS": ("xls", "other_format", 0),
                   "a.b/none": (None, "other_format", 0), "a/c.CSV": ("csv", "other_format", 0), "a/z.tmp": ("tmp", "partial", 0)}

    counts = Counter(r.file_id for r in landing.data_file_records(read_table(spark, odd_dir, "landed_files")).select("file_id").collect())
    outcomes = landing.landed_file_outcomes(spark, odd_dir).collect()
    assert len(outcomes) == read_table(spark, odd_dir, "landed_files").count()
    assert {r.file_id: r.n_records for r in outcomes if r.n_records} == counts
