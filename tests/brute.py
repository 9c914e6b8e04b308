"""Straightforward single-process versions of jobs, written from their definitions.

They read the Parquet tables with pyarrow and loop in plain Python; the tests
compare the Spark jobs with them.
"""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

PARTIAL = (".crdownload", ".part", ".tmp")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def strip(s):
    return None if s is None else s.strip()


def xml_records(text, tag, key):
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    out = []
    for pos, el in enumerate(root.iterfind(".//" + tag), 1):
        fields = {}
        for child in el:
            fields[key(child.tag)] = None if child.text is None else child.text.strip()
        out.append((pos, fields))
    return out


def xml_result_records(tables_dir):
    out = {}
    for r in rows(tables_dir, "xml_exports"):
        recs = xml_records(r["xml"], "result", lambda t: t.lower().replace(" ", "_").replace(".", "_"))
        for pos, fields in recs or []:
            out[(r["doc_id"], pos)] = (r["source"], fields)
    return out


def parses(ct, body):
    low = (ct or "").lower()
    if "json" in low:
        try:
            json.loads(body.decode("utf-8"))
            return True
        except ValueError:
            return False
    if "xml" in low:
        try:
            ET.fromstring(body)
            return True
        except ET.ParseError:
            return False
    return False


def first_usable_response(tables_dir):
    best = {}
    for r in rows(tables_dir, "api_responses"):
        if r["status"] == 200 and parses(r["content_type"], r["body"]):
            key = (r["priority"], r["response_id"])
            if r["run_id"] not in best or key < best[r["run_id"]][0]:
                best[r["run_id"]] = (key, r)
    return {run: (r["source"], r["response_id"], r["endpoint"], r["priority"]) for run, (_, r) in best.items()}


CANON = [
    (("물질명", "유해물질", "화학물질명", "명칭", "이름"), "물질명"),
    (("cas", "cas no", "cas_no", "cas번호"), "CAS_No"),
    (("관리등급", "등급", "위험등급"), "관리등급"),
    (("특별관리", "특별관리물질"), "특별관리물질"),
    (("관리대상",), "관리대상"),
    (("비고", "remarks"), "비고"),
]


def canon(h):
    if h is None or h == "":
        return ""
    s = h.strip()
    low = s.lower()
    for keys, name in CANON:
        if any(k in low for k in keys):
            return name
    return s


def grid_tables(tables_dir):
    grid = rows(tables_dir, "pdf_rows")
    headers = {}
    for r in sorted(grid, key=lambda r: r["row_id"]):
        if r["row_no"] == 0:
            headers.setdefault((r["doc"], r["page"], r["table_no"]), [canon(c) for c in r["cells"]])
    data = [r for r in grid if r["row_no"] >= 1 and any(c is not None and c.strip() != "" for c in r["cells"])]
    return headers, data


def grid_raw_data(tables_dir):
    headers, data = grid_tables(tables_dir)
    out = {}
    for r in data:
        h = headers.get((r["doc"], r["page"], r["table_no"]))
        if h is None:
            continue
        raw = {}
        for k, v in zip(h, r["cells"]):
            raw[k] = v
        out[r["row_id"]] = (r["doc"], r["page"], r["table_no"], r["row_no"], raw)
    return out


MARKERS = ("특별관리", "special management", "특별", "special", "○", "●", "yes", "true", "1")


def substance_fields(tables_dir):
    import re
    cas_re = re.compile(r"\d{1,7}-\d{2}-\d{1,2}")
    headers, data = grid_tables(tables_dir)
    out = {}
    for r in data:
        h = headers.get((r["doc"], r["page"], r["table_no"]))
        if h is None:
            continue
        rec = {"substance_name": None, "substance_name_korean": None, "cas_number": None,
               "management_grade": None, "is_special_management": None}
        extras = {}
        for k, v in zip(h, r["cells"]):
            if v is None or v.strip() in ("-", "", "N/A"):
                continue
            sv = v.strip()
            if k == "물질명":
                rec["substance_name"] = rec["substance_name_korean"] = sv
            elif k == "CAS_No":
                m = cas_re.search(v)
                rec["cas_number"] = m.group(0) if m else sv
            elif k == "관리등급":
                rec["management_grade"] = sv
            elif k == "특별관리물질":
                rec["is_special_management"] = any(m in sv.lower() for m in MARKERS)
            else:
                key = k.lower().replace(" ", "_")
                if key == "substance_name":
                    rec["substance_name"] = sv
                else:
                    extras[key] = sv
        rec["extras"] = extras
        out[r["row_id"]] = rec
    return out


def envelope_statuses(tables_dir):
    out = {}
    for r in rows(tables_dir, "envelope_files"):
        body = r["body"]
        if len(body) < 10:
            status = "too_small"
        else:
            try:
                text = body.decode("utf-8")
            except UnicodeDecodeError:
                text = None
            if text is None:
                status = "not_utf8"
            elif not text.strip():
                status = "blank"
            else:
                try:
                    value = json.loads(text)
                    if not isinstance(value, dict):
                        status = "not_object"
                    elif r["kind"] == "catalog":
                        status = "ok" if any(k in value for k in ("svhc", "annex_xiv", "annex_xvii")) else "key_missing"
                    else:
                        status = "ok" if "metadata" in value else "key_missing"
                except ValueError:
                    status = "invalid_json"
        out[r["file_id"]] = status
    return out


def newest_complete_file(tables_dir, suffixes=(".xlsx", ".csv")):
    by_folder = {}
    for r in rows(tables_dir, "landed_files"):
        by_folder.setdefault(r["folder"], []).append(r)
    out = {}
    for folder, items in by_folder.items():
        if any(i["path"].endswith(PARTIAL) for i in items):
            continue
        cands = [i for i in items if i["path"].endswith(tuple(suffixes))]
        if cands:
            best = sorted(cands, key=lambda i: (-i["modified_at"].timestamp(), i["path"], i["file_id"]))[0]
            out[folder] = best["file_id"]
    return out


def resolve_columns(tables_dir):
    def fold(k):
        return k.lower().replace(" ", "").replace("_", "").replace("-", "")
    by_doc = {}
    for (doc, pos), (_, fields) in xml_result_records(tables_dir).items():
        by_doc.setdefault(doc, []).append((pos, fields))
    out = {}
    for doc, recs in by_doc.items():
        recs.sort()
        seen = []
        for _, fields in recs:
            for k in fields:
                if k not in seen:
                    seen.append(k)
        if not seen:
            continue

        def pick(aliases):
            for a in aliases:
                for k in seen:
                    if fold(k) == fold(a):
                        return k
            return None
        name = pick(["substance name", "물질명", "name"]) or seen[0]
        cas = pick(["cas no", "cas number"])
        for pos, fields in recs:
            out[(doc, pos)] = (name, fields.get(name), cas, fields.get(cas) if cas else None)
    return out
