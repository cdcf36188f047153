"""Usage sheets of a longer log are numbered, written and exported in more tasks."""

import glob

import pytest
from stockpulse.plans import workbook_export
from stockpulse.sources import files, xlsx
from helpers import sheet


def test_exported_workbook_is_made_of_blocks_in_order(spark, out_dir, monkeypatch):
    monkeypatch.setattr(workbook_export, "BLOCK_ROWS", 7)
    rows = [(i + 1, None if i % 5 == 0 else f"G{i % 3}", f"{i // 12:04d}", i % 12 + 1, i) for i in range(100)]
    sheets = sheet(spark, rows).unionByName(sheet(spark, rows[:14], site="S/2"))
    blocks = workbook_export.text_blocks(sheets, 5)
    assert blocks.rdd.getNumPartitions() == 5
    assert sorted(r.data_rows for r in blocks.where("site_code = 'S1'").collect()) == [2] + [7] * 14
    listed = {r.site_code: r for r in workbook_export.write_year_workbooks(sheets, out_dir, 5).collect()}
    for site, expected in (("S1", rows), ("S/2", rows[:14])):
        assert (listed[site].data_rows, listed[site].usages) == (len(expected), sum(r[-1] for r in expected))
        content = files.read_file(f"{listed[site].folder}/{listed[site].file_name}")
        assert xlsx.read_sheet(content) == [list(xlsx.REQUIRED_HEADERS), *(list(r[1:]) for r in expected)]
