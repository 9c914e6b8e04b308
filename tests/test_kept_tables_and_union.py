"""Which page tables count as data, and the bag of EU and API records, against hand-written rows."""
from chemlists.plans import kr_lists

# Made-up pages and replies.
PAGE = ("<table><tr><th>메뉴</th></tr><tr><td>공지</td></tr></table>"
        "<table><thead><tr><th>번호</th><th>물질명 (국문)</th></tr></thead><tr><td>1</td><td>벤젠</td></tr><tr><td>2</td><td>톨루엔</td></tr></table>"
        "<table><tr><th>CAS No</th></tr><tr><td>71-43-2</td></tr></table>"
        "<table><tr><td>물질명</td></tr></table>")


def test_union_keeps_every_record_as_it_is(spark, scratch):
    export = "<r><result><Name>a</Name></result><result><Name>a</Name></result></r>"
    spark.createDataFrame([(1, "svhc", "x.xml", export), (2, "svhc", "y.xml", export), (3, "svhc", "z.xml", "<r>")],
                          "doc_id long, source string, path string, xml string").write.parquet(f"{scratch}/xml_exports.parquet")
    replies = [(1, 9, "mole_data", "list", 1, 200, "application/json", b'[{"\xeb\xac\xbc\xec\xa7\x88\xeb\xaa\x85": "a"}]'), (2, 9, "mole_data", "list", 1, 500, "application/json", b"[{}]")]
    spark.createDataFrame(replies, "response_id long, run_id long, source string, endpoint string, priority int, status int, content_type string, body binary"
                          ).write.parquet(f"{scratch}/api_responses.parquet")
    got = [(r.origin, r.origin_id, r.source, r.position, r.fields) for r in kr_lists.union_list_records(spark, scratch).collect()]
    assert sorted(got, key=lambda r: r[:4]) == [
        ("api", 1, "mole_data", 1, {"물질명": "a"}), *(("xml", doc, "svhc", place, {"name": "a"}) for doc in (1, 2) for place in (1, 2))]
