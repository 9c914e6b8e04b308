"""Document decoders on hand-written documents.

Every document here is made up for the test, including the deliberately
broken ones (truncated XML and JSON, bytes that are not UTF-8, a non-zip
workbook, a page cut off mid-table).
"""

import io
import json
import tracemalloc
import zipfile

from chemlists.sources import  envelopes
from chemlists.sources.values import eu_key, is_xml, item_key, xml_records


def eu(doc):
    return sorted(xml_records(doc, "result", eu_key), key=lambda r: r[0]) if is_xml(doc) else None


def test_xml_text_rules():
    doc = ("<results><result><Cas.No> 007 </Cas.No><e/><w> </w><d>1</d><d>2</d>"
           "<n>a<i>b</i></n><Reason For>x</Reason For></result></results>")
    assert eu(doc) is None  # a tag with a space is not well-formed XML
    doc = ("<results><result a='1'><Cas.No> 007 </Cas.No><e/><w> </w><d>1</d><d>2</d>"
           "<n>a<i>b</i></n></result></results>")
    assert eu(doc) == [(1, {"cas_no": "007", "e": None, "w": "", "d": "2", "n": "a"})]


def test_xml_depth_root_and_namespaces():
    doc = ("<result><export><page><result><x>1</x></result></page>"
           "<ns:result xmlns:ns='urn:x'><x>2</x></ns:result><result><x>3</x></result></export></result>")
    assert [f for _, f in eu(doc)] == [{"x": "1"}, {"x": "3"}]
    # Made up for the test: a truncated export.
    assert eu("<results><result><x>1</x></result>") is None
    assert eu("<results/>") == []


def test_item_keys_keep_dots():
    doc = "<r><items><item><CAS.No>71-43-2</CAS.No><Sub_Name/></item></items></r>"
    assert list(xml_records(doc, "item", item_key)) == [(1, {"cas.no": "71-43-2", "sub_name": None})]


def test_nested_xml_records_and_split_text():
    doc = "<r><result><a>x<!-- c -->&amp;y<b>z</b>w</a><result><a>in</a></result></result><result/></r>"
    assert eu(doc) == [(1, {"a": "x&y", "result": None}), (2, {"a": "in"}), (3, {})]
    long = "<r><result><a>" + "é" * 200_000 + "</a></result></r>"
    assert eu(long) == eu(long.encode()) == [(1, {"a": "é" * 200_000})]


def xlsx(sheet_xml, shared=None):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/'
                   f'spreadsheetml/2006/main"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/'
                       f'spreadsheetml/2006/main">{items}</sst>')
    return buf.getvalue()


def test_envelope_statuses():
    cases = [
        ("catalog", b"{}", "too_small"),
        ("catalog", b" " * 12, "blank"),
        # Made up for the test: UTF-16 bytes, then a truncated catalog.
        ("catalog", b"\xff\xfe{\x00}\x00 \x00 \x00 \x00", "not_utf8"),
        ("catalog", b"[1,2,3,4,5]", "not_object"),
        ("envelope", b'{"other": 1}', "key_missing"),
        ("catalog", b'{"svhc": {"data": [1, 2', "invalid_json"),
        ("catalog", b'{"metadata": {}, "annex_xiv": {"data": []}}', "ok"),
        ("envelope", b'{"metadata": {"item_count": NaN}}', "ok"),
        ("catalog", b'{"svhc": NaN, "x": 1}', "ok"),
    ]
    for kind, body, status in cases:
        assert envelopes.validate(kind, body)[0] == status, (body, status)


def test_catalog_lists_and_records():
    body = json.dumps({
        "metadata": {"generated": "x"},
        "svhc": {"metadata": {"annex_type": "svhc", "item_count": 2, "source": "u"},
                 "data": [{"name": "A", "category": "wrong", "n": 1}, 5, {"v": float("nan")}]},
        "annex_xiv": {"metadata": {"item_count": "N/A"}, "data": []},
        "annex_xvii": {"metadata": {"item_count": True}},
        "stray": [1],
    }).encode()
    status, value = envelopes.validate("catalog", body)
    lists = envelopes.read_lists("catalog", value)
    assert status == "ok"
    by_key = {entry["list_key"]: entry for entry in lists}
    assert set(by_key) == {"svhc", "annex_xiv", "annex_xvii"}
    svhc = by_key["svhc"]
    assert (svhc["list_type"], svhc["origin"], svhc["item_count"], svhc["n_records"]) == ("svhc", "u", 2, 3)
    records = list(svhc["records"])
    assert [position for position, _ in records] == [1, 3]
    assert records[0][1] == {"name": "A", "category": "svhc", "n": "1",
                                            "category_description": "svhc"}
    assert records[1][1]["v"] is None
    assert by_key["annex_xiv"]["item_count"] is None and by_key["annex_xiv"]["category_description"] == "annex_xiv"
    assert by_key["annex_xvii"]["item_count"] is None and not list(by_key["annex_xvii"]["records"])
