"""Reruns, awkward names and damaged files, on small tables made up for the tests."""

import io
import zipfile

import pytest

from stockpulse.plans import sheet_reports
from stockpulse.sources import xlsx
from stockpulse.sources.workbooks import classified_uploads, scan_rows

SHEETS = ("row_id long, workbook_id long, site_code string, year int, src_row long, item_group string, item_code string, "
          "month int, usages double, remark string")


def stored(spark, folder, rows, name="usage_sheets", schema=SHEETS):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def sheet(*cells, workbook=1, year=2024):
    """Rows from (group, code, month, usages)."""
    return [(i, workbook, "S1", year, i, *cell, None) for i, cell in enumerate(cells, 1)]


def damaged(content, how):
    if how == "encrypted":  # bit 0 of the flags, in the file's own header and in the directory
        data = bytearray(content)
        for mark, offset in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
            at = data.find(mark)
            while at >= 0:
                data[at + offset] |= 1
                at = data.find(mark, at + 1)
        return bytes(data)
    info = zipfile.ZipFile(io.BytesIO(content)).getinfo("xl/worksheets/sheet1.xml")
    extra = int.from_bytes(content[info.header_offset + 28:info.header_offset + 30], "little")
    at = info.header_offset + 30 + len(info.filename) + extra + 5  # within the compressed sheet
    return content[:at] + bytes([content[at] ^ 0xFF]) + content[at + 1:]


def test_damaged_and_encrypted_files_are_listed_beside_good_ones(spark):
    head = ["ArtikelGruppe", "ArtikelCode", "month", "Number of Usages"]
    good = xlsx.workbook_bytes([("s", head, [("G", "A", 1, 2.0)])])
    short = xlsx.workbook_bytes([("s", head[:3], [("G", "A", 1), ("G", "B", 1)])])
    contents = {"good_2024": good, "broken_2024": damaged(good, "flipped"), "locked_2024": damaged(good, "encrypted"),
                "short_2024": short}
    files = spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()], "file_path string, content binary") \
        .selectExpr("file_path", "timestamp '2024-01-01' AS modified_at", "content")
    assert [r["item_code"] for r in scan_rows(files).collect()] == ["A"]
    found = {r["file_path"]: (r["status"], r["data_rows"]) for r in classified_uploads(files).collect()}
    assert found == {"good_2024": ("ok", 1), "broken_2024": ("unreadable", None), "locked_2024": ("unreadable", None),
                     "short_2024": ("missing_column", 2)}


def test_text_reads_back_the_same_from_a_spreadsheet():
    texts = ["a\x0bb", "line\r\nnext", "_x000B_", "\x01 ü <&>", "_x_"]
    content = xlsx.workbook_bytes([("s", ["h"], [(t,) for t in texts])])
    assert [row[0] for row in xlsx.read_sheet(content)[1:]] == texts


def test_turnover_covers_workbooks_without_kept_rows(spark, out_dir):
    data = stored(spark, out_dir, sheet(("G", "A", None, 1.0)))
    found = sheet_reports.top_n_turnover(spark, data).collect()
    assert sorted(r["month"] for r in found) == list(range(2, 13)) and all(r["kept"] == 0 for r in found)


def test_year_is_checked_before_the_table_is_opened(spark):
    with pytest.raises(ValueError):
        sheet_reports.year_select(spark, "/no/such/folder", year=1999)
