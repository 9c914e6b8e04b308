"""Workbook (.xlsx) export through Spark's own file writer.

Every task turns its rows into one or more workbooks with a single sheet, starting a new one whenever the sheet row
limit is reached. Spark writes each as a file, on any file system it knows and with its usual commit, so tasks that fail or run twice
leave nothing. Once all are written, they are moved to their names.
"""

from __future__ import annotations

import io
import itertools
import math
import os
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemlists.session import ship_package
from chemlists.storage import file_system

# Data rows a sheet holds below its header row.
SHEET_DATA_ROWS = 1_048_575

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}_")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_BOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')


def _book(sheet: str) -> str:
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>')


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell_text(v: str) -> str:
    """Text made safe for a sheet: characters XML cannot hold use Excel's _xHHHH_ form."""
    return escape(_ILLEGAL_XML.sub(lambda m: "_x005F" + m.group(0) if len(m.group(0)) > 1
                                   else "_x%04X_" % ord(m.group(0)), v))


def _cell(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) and not (isinstance(v, float) and not math.isfinite(v)):
        return f'<c r="{ref}"><v>{v}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_cell_text(str(v))}</t></is></c>'


def workbook(header: list[str], rows: Iterable, sheet: str = "Data") -> bytes:
    """One single-sheet workbook: header row, then ``rows``; nulls are empty cells.

    Rows are packed as they come, so memory holds the packed workbook only. The archive's comment is a line feed.
    """
    letters = [_column_letters(i) for i in range(len(header))]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _book(sheet))
        z.writestr("xl/_rels/workbook.xml.rels", _BOOK_RELS)
        with z.open("xl/worksheets/sheet1.xml", "w") as f:
            f.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                    b'<sheetData>')
            for r, values in enumerate(itertools.chain([header], rows), 1):
                cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
                f.write(f'<row r="{r}">{cells}</row>'.encode("utf-8"))
            f.write(b"</sheetData></worksheet>")
        z.comment = b"\n"
    return packed.getvalue()


def _workbooks(df: DataFrame, rows_per_sheet: int) -> DataFrame:
    """A row for each workbook of a partition, without its last byte."""
    columns = df.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for first in rows:
            book = workbook(columns, itertools.chain([first], itertools.islice(rows, rows_per_sheet - 1)))
            yield pa.RecordBatch.from_pydict({"book": pa.array([book[:-1]], pa.binary())})

    ship_package(df.sparkSession)
    return df.mapInArrow(pack, "book binary")


def write_workbooks(df: DataFrame, folder: str, name: str, order: list[str],
                    rows_per_sheet: int = SHEET_DATA_ROWS) -> str:
    """Write ``df`` as workbooks named ``<name>-NNNNN-NNN.xlsx``; returns their folder.

    ``folder`` is any path or URI that Spark can write to. Each export gets a folder of its own under ``folder/<name>``, so it never
    mixes with an earlier one. Each task writes its own partition, sorted by ``order``; no count or shuffle precedes the write.
    """
    path = os.path.join(folder, name, uuid.uuid4().hex)
    parts = os.path.join(path, "_parts")
    fs, at = file_system(df.sparkSession, path)
    try:
        # The text writer ends every row with a line feed: the byte that each workbook was cut short of.
        (_workbooks(df.sortWithinPartitions(*order), rows_per_sheet).select(F.col("book").cast("string"))
            .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").option("compression", "none").text(parts))
        for part in fs.listStatus(at(parts)):
            number = re.match(r"part-(\d+)-.*-c(\d+)", part.getPath().getName())
            if number and part.getLen():
                fs.rename(part.getPath(), at(os.path.join(path, f"{name}-{number[1]}-{number[2]}.xlsx")))
    finally:
        fs.delete(at(parts), True)
    return path
