"""Landing folders of real files, table selectors, frame roles and reply acceptance."""

import os

from pyspark.sql import functions as F
from chemlists.plans import landing
from chemlists.sources.folders import read_folder
from chemlists.streaming.landed_files import folder_ingest


def land(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_folder_read_and_decode(spark, scratch):
    land(os.path.join(scratch, "in", "svhc"), "a.csv", b"Name;Cas\nx;1\n")
    land(os.path.join(scratch, "in", "svhc"), "b.csv.crdownload", b"Name,Cas\n")
    files = read_folder(spark, os.path.join(scratch, "in"))
    assert files.count() == 2
    recs = landing.data_file_records(files).collect()
    assert [r.fields for r in recs] == [{"Name": "x", "Cas": "1"}]
    assert files.filter(F.col("folder").endswith("/svhc")).count() == 2


def test_folder_ingest_is_incremental(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    land(landing_dir, "a.csv", b"Name,Cas\nx,1\n")
    assert folder_ingest(spark, landing_dir, out).count() == 1
    land(landing_dir, "b.csv", b"Name,Cas\ny,2\nz,3\n")
    land(landing_dir, "c.xlsx.part", b"partial")
    assert folder_ingest(spark, landing_dir, out).count() == 3
    assert folder_ingest(spark, landing_dir, out).count() == 3


def test_linked_files_follow_their_runs_and_are_decoded_once(spark, scratch):
    from chemlists.plans import kr_lists
    from tests.test_decoders import xlsx
    book = xlsx('<row r="1"><c r="A1" t="inlineStr"><is><t>물질명</t></is></c></row>'
                '<row r="2"><c r="A2" t="inlineStr"><is><t>벤젠</t></is></c></row>')
    page = "<a href='/files/list_1.xlsx'>화학물질 목록</a><a href='/files/list_2.csv'>화학물질 목록</a>"
    pages = spark.createDataFrame([(1, 7, "mole_data", "https://h.test/list.do", page), (2, 8, "mole_data", "https://h.test/b.do", page)],
                                  "page_id long, run_id long, source string, url string, html string")
    # Made up for the test: the newest reply for the workbook is an error page, and another source has a file of that URL.
    replies = spark.createDataFrame(
        [(1, "mole_data", "https://h.test/files/list_1.xlsx", 200, book, 1), (2, "mole_data", "https://h.test/files/list_1.xlsx", 200, b"<html>", 2),
         (3, "other", "https://h.test/files/list_1.xlsx", 200, book, 3), (4, "mole_data", "https://h.test/files/list_2.csv", 200, "물질명,비고\n톨루엔,\n".encode("cp949"), 1),
         (5, "mole_data", "https://h.test/files/list_2.csv", 500, b"a,b\n1,2\n", 9)],
        "reply_id long, source string, url string, status int, body binary, t int").withColumn("fetched_at", F.timestamp_seconds("t")).drop("t")
    sources = spark.createDataFrame([("mole_data", ["화학물질"], ["물질명"])],
                                    "source string, keywords array<string>, expected_columns array<string>")
    rows = kr_lists.linked_file_records(pages, replies, sources, scratch).collect()
    book_row, csv_row = {"물질명": "벤젠"}, {"물질명": "톨루엔", "비고": None}
    assert sorted((r.run_id, r.reply_id) for r in rows) == [(7, 1), (7, 4), (8, 1), (8, 4)]
    assert all(r.fields == (book_row if r.reply_id == 1 else csv_row) for r in rows)


def test_linked_files_are_told_by_their_content_not_their_address(spark, scratch):
    from chemlists.plans import kr_lists
    from tests.test_decoders import xlsx
    book = xlsx('<row r="1"><c r="A1" t="inlineStr"><is><t>물질명</t></is></c></row>'
                '<row r="2"><c r="A2" t="inlineStr"><is><t>벤젠</t></is></c></row>')
    # Made up for the test: the third link leads to a web page with commas, the fourth to a PDF file.
    bodies = {"/down/download.do?id=1": book, "/excel/2": "물질명,비고\n톨루엔,\n".encode("cp949"),
              "/down/download.do?id=3": b"\n<!DOCTYPE html><p>a, b\nc, d", "/down/download.do?id=4": b"%PDF-1.4 a, b\nc, d"}
    page = "".join(f"<a href='{path}'>화학물질 목록</a>" for path in bodies)
    pages = spark.createDataFrame([(1, 7, "mole_data", "https://h.test/list.do", page)],
                                  "page_id long, run_id long, source string, url string, html string")
    replies = spark.createDataFrame([(n, "mole_data", f"https://h.test{path}", 200, body) for n, (path, body) in enumerate(bodies.items(), 1)],
                                    "reply_id long, source string, url string, status int, body binary").withColumn("fetched_at", F.timestamp_seconds(F.lit(1)))
    sources = spark.createDataFrame([("mole_data", ["화학물질"], ["물질명"])],
                                    "source string, keywords array<string>, expected_columns array<string>")
    rows = kr_lists.linked_file_records(pages, replies, sources, scratch).collect()
    assert {r.reply_id: r.fields for r in rows} == {1: {"물질명": "벤젠"}, 2: {"물질명": "톨루엔", "비고": None}}
