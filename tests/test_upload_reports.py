"""Reports and checks on uploaded workbooks, with hand-worked results. All workbooks are made up for the tests."""

import datetime as dt
import glob

import pytest

from stockpulse.plans import upload_reports as ur
from stockpulse.sources import files, xlsx

HEADER = ["ArtikelGruppe", "ArtikelCode", "month", "Number of Usages"]
UPLOAD = "file_path string, modified_at timestamp, content binary"


def book(*rows, header=HEADER):
    return xlsx.workbook_bytes([("Sheet1", header, rows)])


def uploads(spark, folder, *rows):
    """``(path, day, content)`` rows as the table of uploads; returns the data folder."""
    spark.createDataFrame([(path, dt.datetime(2024, 1, day), bytearray(content)) for path, day, content in rows], UPLOAD) \
        .write.parquet(f"{folder}/in/workbook_files.parquet")
    return f"{folder}/in"


def test_each_report_of_an_uploaded_workbook_fails_alone(spark, out_dir):
    good = book(("G", "A", 1, 5.0), ("G", "B", 1, 7.0), ("H\x0b" + "x" * 300, "A", 2, 0.0), (None, "C", 1, 9.0), ("G", "D", None, 1.0))
    repeated = book(("G", "A", 1, 5.0), ("H", "A", 1, 4.0))
    blank = book(("G", "A", 1, 5.0), (None, "B", 1, None))
    data = uploads(spark, out_dir, ("s1/u_2024.xlsx", 1, b"broken"), ("s1/u_2024.xlsx", 2, good), ("s2/u_2023.xlsx", 1, repeated),
                   ("s3/u_2024.xlsx", 1, good), ("s3/u_2024.xlsx", 2, b"PK broken"), ("s4/u_2025.xlsx", 1, blank))
    rows = ur.uploaded_workbook_reports(spark, data, month_n=2, group_n=1, out_dir=out_dir).collect()
    found = {(r.report, r.file_path[:2], r.src_row): (r.year, r.item_group and r.item_group[:1], r.item_code, r.month, r.rank, r.usages)
             for r in rows}
    assert len(found) == len(rows) and found == {
        ("monthly_top", "s1", 4): (2024, None, "C", 1, 1, 9.0), ("monthly_top", "s1", 2): (2024, "G", "B", 1, 2, 7.0),
        ("monthly_top", "s1", 3): (2024, "H", "A", 2, 1, 0.0),
        ("group_top", "s1", 2): (2024, "G", "B", 1, 1, 7.0), ("group_top", "s1", 3): (2024, "H", "A", 2, 1, 0.0),
        ("group_top", "s2", 1): (2023, "G", "A", 1, 1, 5.0), ("group_top", "s2", 2): (2023, "H", "A", 1, 1, 4.0),
        ("group_top", "s4", 1): (2025, "G", "A", 1, 1, 5.0)}
    failed = spark.read.parquet(f"{out_dir}/failed_reports").collect()
    assert {(r.report, r.file_path[:2], r.reason) for r in failed} == {
        ("monthly_top", "s2", "repeated_cell"), ("monthly_top", "s4", "null_count_kept")}
    assert [r.file_path[:2] for r in spark.read.parquet(f"{out_dir}/unreadable").collect()] == ["s3"]
    assert spark.read.parquet(f"{out_dir}/trend_series").count() == 2 * 3
    assert spark.read.parquet(f"{out_dir}/heatmap_cells").count() == 12 * 5
    lists = spark.read.parquet(f"{out_dir}/monthly_lists/_manifest").collect()
    assert [(m.file_name, m.data_rows) for m in lists] == [("Top_2_Artikel_pro_Monat_2024.xlsx", 3)]
    assert xlsx.read_sheet(files.read_file(f"{lists[0].folder}/{lists[0].file_name}"))[1] == [None, "C", 1, 9, 1]
    checks = spark.read.parquet(f"{out_dir}/group_checks/_manifest").collect()
    assert sorted((m.file_path[:2], m.position, m.item_group[:1]) for m in checks) == [
        ("s1", 1, "G"), ("s1", 2, "H"), ("s2", 1, "G"), ("s2", 2, "H"), ("s4", 1, "G")]
    tabs = xlsx.sheet_names(files.read_file(next(f"{m.folder}/{m.file_name}" for m in checks if m.file_path[:2] == "s1")))
    assert tabs == ["G", "H_" + "x" * 29]


def test_limits_are_checked_before_uploads_are_read(spark):
    for n in ({"month_n": 1001}, {"group_n": 201}, {"group_n": 0}):
        with pytest.raises(ValueError):
            ur.uploaded_workbook_reports(spark, "/no/such/folder", **n)


def test_archive_opens_the_files_of_one_year_only(spark, out_dir):
    contents = {"a b/u_2024.xlsx": book(("G", "007", 1, 5.0)), "b/2023/u_2024.xlsx": b"broken",
                "b/v2024_2023.xlsx": b"x" * 100_000, "c/u_2024_2.xlsx": book(("G", "A", 2, 1.0)), "c/notes_2024.txt": b"x"}
    for name, content in contents.items():
        files.write_file_atomic(f"{out_dir}/archive/{name}", content)
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 50_000)  # opening a longer file fails
    try:
        rows = ur.archive_year(spark, f"{out_dir}/archive/", 2024, out_dir=out_dir).collect()
        with pytest.raises(Exception, match="exceeds the max length"):
            ur.archive_year(spark, f"{out_dir}/archive", 2023)
    finally:
        spark.conf.unset(limit)
    assert {tuple(r) for r in rows} == {("a b/u_2024.xlsx", 2024, 1, "G", "007", 1, 5.0), ("c/u_2024_2.xlsx", 2024, 1, "G", "A", 2, 1.0)}
    assert [r.file_path for r in spark.read.parquet(f"{out_dir}/unreadable").collect()] == ["b/2023/u_2024.xlsx"]
    with pytest.raises(FileNotFoundError):
        ur.archive_year(spark, f"{out_dir}/archive", 2022)
    with pytest.raises(ValueError):
        ur.archive_year(spark, "/no/such/folder", 1999)
    reports = ur.report_workbooks(ur.archive_year(spark, f"file://{out_dir}/archive", 2024), f"{out_dir}/reports")
    assert reports.count() == 4 and glob.glob(f"{out_dir}/reports/group_checks/run=*/*/Check_Top5_AllGroups_2024.xlsx")


def test_codes_that_lost_their_zeros_are_restored(spark, out_dir):
    codes = ["0042", "42x", "7", "11", "0011", "000", "5", None, "4711 "]
    data = uploads(spark, out_dir, ("u_2024.xlsx", 1, book(*[("G", code, 1, 1.0) for code in codes], ("G", "7", 2, 1.0))),
                   ("v_2024.xlsx", 1, book(("G", 7.0, 1, 1.0))))
    known = ["0042", "007", "007", "011", "00011", "0", "mt-5", "4711"]
    spark.createDataFrame([(code,) for code in known], "article_code string").write.parquet(f"{data}/articles.parquet")
    found = {r.item_code: tuple(r)[1:] for r in ur.uploaded_code_repair(spark, data, out_dir=out_dir).collect()}
    assert found == {"0042": ("known", "0042", 1, 1), "42x": ("unknown", None, 1, 1), "7": ("restored", "007", 3, 2),
                     "11": ("ambiguous", None, 1, 1), "0011": ("ambiguous", None, 1, 1), "000": ("restored", "0", 1, 1),
                     "5": ("unknown", None, 1, 1), "4711 ": ("unknown", None, 1, 1)}
    repaired = [r.item_code for r in spark.read.parquet(f"{out_dir}/repaired_rows").orderBy("file_path", "src_row").collect()]
    assert repaired == ["0042", "42x", "007", "11", "0011", "0", "5", None, "4711 ", "007", "007"]


def test_corrections_are_listed_by_cell(spark, out_dir):
    first = book(("G", "A", 1, 5.0), ("G", "B", 1, 1.0), ("G", "B", 1, 2.0), (None, "C", None, None), ("G", "E", 3, 1.0))
    third = book(("Bemerkung", "E", "G", 3, 1.0), ("x", "B", "G", 1, 3.0), ("x", "A", "G", 1, 6.0), (None, "C", None, None, 0.0),
                 header=["Bemerkung", "ArtikelCode", "ArtikelGruppe", "month", "Number of Usages"])
    data = uploads(spark, out_dir, ("u_2024.xlsx", 1, first), ("u_2024.xlsx", 2, b"broken"), ("u_2024.xlsx", 3, third),
                   ("u_2024.xlsx", 4, book()), ("v_2024.xlsx", 1, first))
    rows = ur.workbook_correction_audit(spark, data, out_dir=out_dir).collect()
    assert {(r.modified_at.day, r.item_group, r.item_code, r.month, r.old_rows, r.new_rows, r.old_usages, r.new_usages) for r in rows} == {
        (3, "G", "A", 1, 1, 1, 5.0, 6.0), (3, "G", "B", 1, 2, 1, 3.0, 3.0), (3, None, "C", None, 1, 1, None, 0.0),
        (4, "G", "A", 1, 1, 0, 6.0, None), (4, "G", "B", 1, 1, 0, 3.0, None), (4, None, "C", None, 1, 0, 0.0, None),
        (4, "G", "E", 3, 1, 0, 1.0, None)}
