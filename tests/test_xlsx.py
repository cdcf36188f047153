"""The workbook reader and writer, on files written here and from literal XML."""

import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from stockpulse.sources import xlsx
from stockpulse.sources.workbooks import classified_uploads, scan_rows

HEADER = ["ArtikelGruppe", "ArtikelCode", "month", "Number of Usages"]
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
SST = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"


def literal_workbook():
    """Shared strings, a numeric code, omitted blank cells, an umlaut, a second sheet."""
    strings = ["ArtikelGruppe", "ArtikelCode", "month", "Number of Usages", "Dübel", "MT-1", "Bemerkung"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    sheet1 = (f'<worksheet {NS}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>3</v></c><c r="C1" t="s"><v>6</v></c>'
              '<c r="D1" t="s"><v>0</v></c><c r="E1" t="s"><v>2</v></c></row>'
              '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>7</v></c><c r="D2" t="s"><v>4</v></c>'
              '<c r="E2"><v>3</v></c></row>'
              '<row r="4"><c r="A4"><v>4711</v></c><c r="D4" t="inlineStr"><is><t>Dübel</t></is></c>'
              '<c r="E4"><v>13</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": (f'<workbook {NS} {REL}><sheets><sheet name="Daten" sheetId="1" r:id="rId1"/>'
                            '<sheet name="Hinweise" sheetId="2" r:id="rId2"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (f'<Relationships {PKG}>'
                                       f'<Relationship Id="rId1" Type="{WS}" Target="worksheets/sheet1.xml"/>'
                                       f'<Relationship Id="rId2" Type="{WS}" Target="worksheets/sheet2.xml"/>'
                                       f'<Relationship Id="rId3" Type="{SST}" Target="sharedStrings.xml"/>'
                                       '</Relationships>'),
        "xl/sharedStrings.xml": f'<sst {NS}>{sst}</sst>',
        "xl/worksheets/sheet1.xml": sheet1,
        "xl/worksheets/sheet2.xml": sheet2,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_literal_workbook():
    status, *_, rows = xlsx.parse_workbook(literal_workbook())
    assert status == "ok"
    # columns found by name in another order; row 3 is absent, so src_row jumps
    assert rows == [(1, "Dübel", "MT-1", 3, 7.0), (3, "Dübel", "4711", 13, None)]


def test_round_trip_of_writer():
    rows = [("Werkzeuge", "A.1", 1, 2.5), ("007", "0815", 2, None), (None, "a", None, -1.0)]
    content = xlsx.workbook_bytes([("Tabelle1", HEADER, rows), ("Extra", ["x"], [(1,)])])
    status, *_, parsed = xlsx.parse_workbook(content)
    assert status == "ok"
    assert parsed == [(1, "Werkzeuge", "A.1", 1, 2.5), (2, "007", "0815", 2, None), (3, None, "a", None, -1.0)]
    assert xlsx.sheet_names(content) == ["Tabelle1", "Extra"]


@pytest.mark.parametrize("content,status", [
    (b"PK\x03\x04 truncated upload", "unreadable"),
    (b"", "unreadable"),
    (xlsx.workbook_bytes([("S", HEADER, [])]), "empty"),
    (xlsx.workbook_bytes([("S", ["ArtikelGruppe", "ArtikelCode", "month", "Anzahl"], [("g", "c", 1, 1.0)])]),
     "missing_column"),
])
def test_status_of_bad_files(content, status):
    assert xlsx.parse_workbook(content)[0] == status


def test_scan_in_spark(spark):
    good = xlsx.workbook_bytes([("S", HEADER, [("G", "C", 1, 4.0)])])
    schema = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("modified_at", T.TimestampType()),
                           T.StructField("content", T.BinaryType())])
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    files = spark.createDataFrame([("archive/S1/2023/usage_counts_2023.xlsx", t1, good),
                                   ("archive/S1/2023/usage_counts_2023.xlsx", t2, literal_workbook()),
                                   ("archive/S2/2024/usage_counts_2024.xlsx", t1, b"broken")], schema)
    rows = scan_rows(files).collect()
    assert len(rows) == 3 and {r.year for r in rows} == {2023}
    status = {(r.file_path, r.modified_at): (r.status, r.data_rows) for r in classified_uploads(files).collect()}
    assert status[("archive/S1/2023/usage_counts_2023.xlsx", t1)] == ("superseded", 1)
    assert status[("archive/S1/2023/usage_counts_2023.xlsx", t2)] == ("ok", 2)
    assert status[("archive/S2/2024/usage_counts_2024.xlsx", t1)] == ("unreadable", None)


def test_scan_batches_are_bounded(monkeypatch):
    import datetime as dt
    import pyarrow as pa
    monkeypatch.setattr(xlsx, "ROWS_PER_BATCH", 2)
    book = xlsx.workbook_bytes([("S", HEADER, [("G", f"C{i}", 1, float(i)) for i in range(3)])])
    batch = pa.RecordBatch.from_pydict({
        "file_path": ["a/2024/x_2024.xlsx", "b/2024/x_2024.xlsx", "c/2024/x_2024.xlsx"],
        "modified_at": [dt.datetime(2024, 1, 1)] * 3,
        "content": [book, b"not a workbook", book]})
    out = list(xlsx.decoded_from_batches(iter([batch])))
    assert [b.num_rows for b in out] == [2, 2, 2, 2, 1]
    codes = [code for b in out for code in b.column("item_code").to_pylist() if code]
    assert codes == ["C0", "C1", "C2", "C0", "C1", "C2"]
