"""Outputs written by the sinks and jobs, read back."""

import glob
import os

import pytest

from helpers import sheet
from stockpulse.plans import sheet_reports as sr, sinks
from stockpulse.sources import files, xlsx


def test_monthly_workbook_read_back(spark, sf_dir, out_dir):
    written = sinks.monthly_workbook_sink(spark, sf_dir, out_dir=out_dir).collect()
    assert written
    report = sr.monthly_top_report(spark, sf_dir).toPandas()
    for w in written:
        content = files.read_file(glob.glob(f"{out_dir}/run=*/workbook_id={w.workbook_id}/{w.file_name}")[0])
        rows = xlsx.read_sheet(content)
        assert rows[0] == sinks.MONTHLY_HEADER
        mine = report[report.workbook_id == w.workbook_id].sort_values(["month", "rank"])
        assert len(rows) - 1 == len(mine) == w.data_rows
        assert [r[sinks.MONTHLY_HEADER.index("row_id")] for r in rows[1:]] == [float(x) for x in mine.row_id]


def test_group_workbook_tabs(spark, out_dir):
    groups = ["Werkzeuge", "werkzeuge", "a/b", "007"]
    df = sheet(spark, [(i + 1, g, f"C{i}", 1, i) for i, g in enumerate(groups)])
    kept = sr.group_top_rows(df, 2024, 5)
    written = sinks.write_group_workbooks(kept, sr.tab_labels(df, 2024), 2024, 5, out_dir).collect()
    assert [r.item_group for r in sorted(written, key=lambda r: r.position)] == sorted(groups)
    content = files.read_file(glob.glob(f"{out_dir}/run=*/workbook_id=1/Check_Top5_AllGroups_2024.xlsx")[0])
    names = xlsx.sheet_names(content)
    assert len({n.lower() for n in names}) == 4 and "a_b" in names and "007" in names


def test_partitioned_sink_keeps_group_names(spark, sf_dir, out_dir):
    back = sinks.partitioned_sink(spark, sf_dir, out_dir=out_dir)
    groups = {r.item_group for r in back.select("item_group").distinct().collect()}
    assert "007" in groups and "a/b" in groups
    assert {r.top_n for r in back.select("top_n").distinct().collect()} == {5, 10}


NULL_CODE = "\0"  # stands for a missing article code when grouping in pandas


def _ranked(frame, keys, n):
    frame = frame.sort_values([*keys, "usages", "src_row"], ascending=[True] * len(keys) + [False, True],
                              na_position="last", kind="stable")
    frame = frame.assign(rank=frame.groupby(keys, dropna=False).cumcount() + 1)
    return frame[frame["rank"] <= n]


def _brute_rows(sheets, kind, year, n, workbook_id):
    """Rows a request yields, worked out workbook by workbook in pandas."""
    rows = sheets[(sheets.year == year) & sheets.month.notna()]
    if workbook_id is not None:
        rows = rows[rows.workbook_id == workbook_id]
    total = 0
    for _, book in rows.groupby("workbook_id"):
        if kind in ("monthly_top", "trend"):
            kept = _ranked(book, ["month"], n)
            if kept.usages.isna().any():
                continue
            codes = kept.item_code.fillna(NULL_CODE)
            if kept.groupby([kept.month, codes]).size().max() > 1:
                continue
            total += len(kept) if kind == "monthly_top" else codes.nunique() * kept.month.nunique()
        else:
            kept = _ranked(book[book.item_group.notna()], ["item_group", "month"], n)
            if kept.usages.isna().any():
                continue
            if kind == "group_top":
                total += len(kept)
                continue
            kept = kept[kept.item_code.notna()]
            for _, group in kept.groupby("item_group"):
                months = set(range(1, 13)) | set(group.month.astype(int))
                total += group.item_code.nunique() * len(months)
    return total
