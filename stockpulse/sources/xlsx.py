"""Reading and writing usage workbooks (XLSX) inside Spark tasks.

A workbook is a zip of XML parts and cannot be split, so parallelism is
across files: every task decodes whole workbooks from an Arrow batch of
``(file_path, modified_at, content)`` rows.  Only plain cell values are read:
shared and inline strings, numbers, booleans, blanks and cached formula
results.  The module depends on the standard library and pyarrow only and is
shipped to executors by value, so workers need no installed copy of the
package.

Reading rules:

* only the first sheet of the workbook counts;
* the first row is the header, and the four usage columns are found by name,
  in any order; other columns are ignored;
* ``src_row`` is the sheet row number minus 1;
* a blank or missing cell is null; an article code or group held as a number
  becomes its number written without decimals when whole ('4711');
* ``month`` is an integer, the count a double.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.sax.saxutils import escape

import pyarrow as pa

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Header names of the usage sheet columns, as written in the uploaded workbooks.
HEADER_GROUP = "ArtikelGruppe"
HEADER_CODE = "ArtikelCode"
HEADER_MONTH = "month"
HEADER_USAGES = "Number of Usages"
REQUIRED_HEADERS = (HEADER_GROUP, HEADER_CODE, HEADER_MONTH, HEADER_USAGES)

#: A decoded workbook: its data rows, then one row with its status.
DECODED_SCHEMA = pa.schema([
    ("file_path", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")), ("src_row", pa.int64()),
    ("item_group", pa.string()), ("item_code", pa.string()), ("month", pa.int32()), ("usages", pa.float64()),
    ("status", pa.string()), ("reason", pa.string()), ("data_rows", pa.int64()),
])
DECODED_DDL = ("file_path string, modified_at timestamp, src_row bigint, item_group string, item_code string, "
               "month int, usages double, status string, reason string, data_rows bigint")

_CELL_REF = re.compile(r"([A-Za-z]+)(\d+)")


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook this reader understands."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """All text of an ``<si>`` or ``<is>`` node, phonetic runs excluded."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return unescaped_controls("".join(parts))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(_q("sheets"))
    if sheets is None or len(sheets) == 0:
        raise UnreadableWorkbook("no sheet")
    rid = sheets[0].get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return "xl/" + target
    raise UnreadableWorkbook("first sheet has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(_q("si"))]


def _cell_value(c, strings: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        return None if node is None else _text_of(node)
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return strings[int(raw)]
    if kind in ("str", "e"):
        return raw if kind == "str" else None
    if kind == "b":
        return raw == "1"
    try:
        return float(raw)
    except ValueError:
        return raw


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """(sheet row number, {column index: value}) for each row of the first sheet."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        path = _first_sheet_path(zf)
        strings = _shared_strings(zf)
        sheet = zf.open(path)
    except Exception as exc:  # a damaged or encrypted file can fail in any layer of decoding
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    next_row = 1
    try:
        for _, elem in ET.iterparse(sheet, events=("end",)):
            if elem.tag != _q("row"):
                continue
            number = int(elem.get("r") or next_row)
            next_row = number + 1
            cells, pos = {}, 0
            for c in elem.iter(_q("c")):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                pos = _col_index(m.group(1)) if m else pos
                value = _cell_value(c, strings)
                if value is not None and value != "":
                    cells[pos] = value
                pos += 1
            elem.clear()
            yield number, cells
    except Exception as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc


def as_text(value) -> str | None:
    """Cell text; whole numbers print without decimals."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return str(int(value)) if value.is_integer() else repr(value)
    return str(value)


def as_int(value) -> int | None:
    if value is None or isinstance(value, bool):
        return None
    try:
        f = float(value)
    except (TypeError, ValueError):
        return None
    return int(f) if f.is_integer() and abs(f) < 2 ** 31 else None


def as_float(value) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def parse_workbook(content: bytes):
    """``(status, reason, data_rows, rows)`` for one workbook.

    status is 'ok', 'empty', 'missing_column' or 'unreadable'; rows is a list
    of (src_row, item_group, item_code, month, usages).
    """
    try:
        rows = iter_sheet_rows(content)
        header = next(rows, None)
        if header is None:
            return "missing_column", "no header row", 0, []
        _, head = header
        names = {v if isinstance(v, str) else as_text(v): k for k, v in head.items()}
        missing = [h for h in REQUIRED_HEADERS if h not in names]
        if missing:
            return "missing_column", "missing " + ", ".join(missing), sum(bool(cells) for _, cells in rows), []
        gi, ci, mi, ui = (names[h] for h in REQUIRED_HEADERS)
        out = []
        for number, cells in rows:
            if not cells:
                continue
            out.append((number - 1, as_text(cells.get(gi)), as_text(cells.get(ci)), as_int(cells.get(mi)),
                        as_float(cells.get(ui))))
    except UnreadableWorkbook as exc:
        return "unreadable", str(exc), 0, []
    return ("ok" if out else "empty"), None, len(out), out


def _with_time_type(schema: pa.Schema, batch: pa.RecordBatch) -> pa.Schema:
    """The output schema with ``modified_at`` typed exactly as Spark sent it."""
    i = schema.get_field_index("modified_at")
    return schema.set(i, pa.field("modified_at", batch.schema.field("modified_at").type))


# Most rows held in one output batch of the scan.
ROWS_PER_BATCH = 65_536


def decoded_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The typed rows of each workbook in the batch, then one row with its status."""
    for path, modified, content in zip(batch.column("file_path").to_pylist(), batch.column("modified_at").to_pylist(),
                                       batch.column("content")):
        status, reason, data_rows, rows = parse_workbook(content.as_py() or b"")
        for row in rows:
            yield path, modified, *row, None, None, None
        yield path, modified, *[None] * 5, status, reason, None if status == "unreadable" else data_rows


def decoded_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body for ``decoded_rows``.

    Output batches hold at most ``ROWS_PER_BATCH`` rows, so memory stays
    bounded by one workbook however many files an input batch carries.
    """
    for batch in batches:
        schema, rows = _with_time_type(DECODED_SCHEMA, batch), decoded_rows(batch)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield _record_batch(chunk, schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
                                      schema=schema)


# ---------------------------------------------------------------- writing

def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


# Characters that XML cannot hold or would change are written as _xHHHH_, as
# spreadsheet programs do; so is the underscore of a text that looks like one.
_CONTROL = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def escaped_controls(text: str) -> str:
    return _CONTROL.sub(lambda m: f"_x{ord(m[0]):04X}_", text)


def unescaped_controls(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def plain_values(values) -> list:
    """Python values for a sheet: NaN and missing become blanks."""
    out = []
    for v in values:
        if v is None or type(v).__name__ == "NAType" or v != v:
            out.append(None)
        else:
            out.append(v.item() if hasattr(v, "item") else v)
    return out


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, float) and math.isnan(value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{repr(float(value)) if isinstance(value, float) else value}</v></c>'
    text = escape(escaped_controls(str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def rows_xml(rows: Iterable[tuple], first: int) -> Iterator[str]:
    """The XML text of each row; ``first`` is the place of the first in its sheet, where the header has place 1."""
    for r, values in enumerate(rows, start=first):
        cells = "".join(_cell_xml(f"{_col_letters(i)}{r}", v) for i, v in enumerate(values))
        yield f'<row r="{r}">{cells}</row>'


def sheet_xml(header: list[str], rows: Iterable[str]) -> Iterator[str]:
    """The XML text of a sheet, piece by piece, from that of the rows below its header."""
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           f'<worksheet xmlns="{MAIN_NS}"><sheetData>')
    yield from rows_xml([header], 1)
    yield from rows
    yield "</sheetData></worksheet>"


def workbook_bytes(sheets: list[tuple[str, list[str], list[tuple]]]) -> bytes:
    """An XLSX file with one sheet per (name, header, rows), in the given order."""
    buf = io.BytesIO()
    write_workbook(buf, [(name, header, rows_xml(rows, 2)) for name, header, rows in sheets])
    return buf.getvalue()


def write_workbook(stream, sheets: list[tuple[str, list[str], Iterable[str]]]) -> None:
    """Write an XLSX file as the XML text of its rows comes, without holding a sheet in memory."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as zf:
        for path, text in _workbook_parts([name for name, _, _ in sheets]).items():
            zf.writestr(path, text)
        for i, (_, header, rows) in enumerate(sheets, start=1):
            with zf.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as part:
                for text in sheet_xml(header, rows):
                    part.write(text.encode())


def _workbook_parts(names: list[str]) -> dict[str, str]:
    """The parts of a workbook besides its sheets, by path."""
    n = len(names)
    content_types = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
                  'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                  for i in range(1, n + 1))
        + "</Types>")
    root_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
        'Target="xl/workbook.xml"/></Relationships>')
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
        + "".join(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                  for i, name in enumerate(names, start=1))
        + "</sheets></workbook>")
    wb_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<Relationships xmlns="{PKG_REL_NS}">'
        + "".join(f'<Relationship Id="rId{i}" '
                  'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                  f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, n + 1))
        + "</Relationships>")
    return {"[Content_Types].xml": content_types, "_rels/.rels": root_rels, "xl/workbook.xml": workbook,
            "xl/_rels/workbook.xml.rels": wb_rels}


def sheet_names(content: bytes) -> list[str]:
    zf = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    return [s.get("name") for s in wb.find(_q("sheets"))]


def read_sheet(content: bytes, index: int = 0) -> list[list]:
    """All rows of one sheet as value lists (for checks and small read-backs)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = wb.find(_q("sheets"))[index].get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship") if r.get("Id") == rid)
    strings = _shared_strings(zf)
    out = []
    for row in ET.fromstring(zf.read("xl/" + target.lstrip("/").removeprefix("xl/"))).iter(_q("row")):
        cells = {}
        for c in row.iter(_q("c")):
            m = _CELL_REF.match(c.get("r"))
            cells[_col_index(m.group(1))] = _cell_value(c, strings)
        width = max(cells) + 1 if cells else 0
        out.append([cells.get(i) for i in range(width)])
    return out
