"""Reports from a small usage log with hand-worked results. All records are made up for the tests."""

import datetime as dt
import glob
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockpulse.plans import log_checks, record_reports, upload_reports, workbook_export
from stockpulse.sources import files, xlsx

RECORD = ("record_id long, used_at timestamp, ingested_at timestamp, article_code string, site_code string, user_ref string, "
          "channel string, comment string")
ARTICLE = "article_code string, group_code string, is_active boolean, updated_at timestamp"


def at(text):
    return text and dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def log(spark, *rows):
    """Records from ``(id, used, arrived, article, site, user)``."""
    return spark.createDataFrame([(i, at(used), at(arrived), code, site, user, None, None)
                                  for i, used, arrived, code, site, user in rows], RECORD)


def uses(code, n, used="2024-01-10", arrived="2024-01-11", site="S1", first=0, user="u"):
    return [(first + i, used, arrived, code, site, user) for i in range(n)]


@pytest.fixture
def data(spark, out_dir):
    """A data folder with two sites, two groups and every kind of record that does not count."""
    rows = [*uses("A", 3), *uses(" B\t", 2, first=10), *uses("C", 2, first=20), *uses("A", 4, site="S/2", first=30),
            *uses("C", 1, "2024-02-29 23:59:59", first=40), (0, "2024-01-10", "2024-03-01", "A", "S1", "u"),
            (50, None, "2024-01-11", "A", "S1", "u"), (51, "2024-01-10", "2024-01-11", "  ", "S1", "u"),
            (52, "2024-01-10", "2024-01-11", None, "S1", "u"), *uses("x", 5, first=60)]
    log(spark, *rows).write.parquet(f"{out_dir}/in/usage_records.parquet")
    articles = [("A", "G2", True, at("2023-01-01")), ("A", "G1", True, at("2024-01-20")), ("B", "G1", True, at("2023-01-01")),
                ("C", "G2", False, at("2024-02-01")), ("x", "G9", True, at("2023-01-01"))]
    spark.createDataFrame(articles, ARTICLE).write.parquet(f"{out_dir}/in/articles.parquet")
    spark.createDataFrame([("G1", "One"), ("G2", "Two")], "group_code string, group_name string") \
        .write.parquet(f"{out_dir}/in/article_groups.parquet")
    return f"{out_dir}/in"


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_site_lists_from_the_log(spark, data):
    assert rows_of(record_reports.records_monthly_top(spark, data, top_n=2)) == [
        ("S/2", 2024, 1, 1, "One", "A", 4), ("S1", 2024, 1, 1, None, "x", 5), ("S1", 2024, 1, 2, "One", "A", 3),
        ("S1", 2024, 2, 1, "Two", "C", 1)]
    top = [("S/2", 2024, "One", 1, 1, "A", 4), ("S1", 2024, "One", 1, 1, "A", 3), ("S1", 2024, "Two", 1, 1, "C", 2),
           ("S1", 2024, "Two", 2, 1, "C", 1)]
    assert rows_of(record_reports.records_group_top(spark, data, top_n=1)) == top
    cells = record_reports.records_heatmap_cells(spark, data, top_n=1)
    assert cells.count() == 3 * 12
    assert rows_of(cells.where("value > 0").select("site_code", "item_group", "item_code", "month", "value", "label", "intensity")) == [
        ("S/2", "One", "A", 1, 4.0, "4", 1.0), ("S1", "One", "A", 1, 3.0, "3", 1.0), ("S1", "Two", "C", 1, 2.0, "2", 1.0),
        ("S1", "Two", "C", 2, 1.0, "1", 0.5)]
    assert rows_of(record_reports.records_trend_series(spark, data, top_n=1).where("site_code = 'S1'")) == [
        ("S1", 2024, 1, "C", 0), ("S1", 2024, 1, "x", 5), ("S1", 2024, 2, "C", 1), ("S1", 2024, 2, "x", 0)]


def test_company_lists_from_the_log(spark, data):
    assert rows_of(record_reports.company_monthly_top(spark, data, top_n=2)) == [
        (2024, 1, 1, "A", "One", 7), (2024, 1, 2, "x", None, 5), (2024, 2, 1, "C", "Two", 1)]
    assert rows_of(record_reports.company_group_top(spark, data, top_n=5)) == [
        (2024, "One", 1, 1, "A", 7), (2024, "One", 1, 2, "B", 2), (2024, "Two", 1, 1, "C", 2), (2024, "Two", 2, 1, "C", 1)]


def test_exported_workbooks_load_into_the_reports(spark, data, out_dir):
    assert rows_of(workbook_export.yearly_workbook_export(spark, data, out_dir=out_dir)) == [
        ("S/2", 2024, "Anzahl_genutzte_Produkte_2024.xlsx", 1, 4), ("S1", 2024, "Anzahl_genutzte_Produkte_2024.xlsx", 5, 13)]
    written = {r.site_code: r.folder for r in spark.read.parquet(f"{out_dir}/files").collect()}
    sheet = xlsx.read_sheet(files.read_file(f"{written['S1']}/Anzahl_genutzte_Produkte_2024.xlsx"))
    assert sheet == [["ArtikelGruppe", "ArtikelCode", "month", "Number of Usages"], ["One", "A", 1, 3], ["One", "B", 1, 2],
                     ["Two", "C", 1, 2], ["Two", "C", 2, 1], [None, "x", 1, 5]]
    loaded = upload_reports.archive_year(spark, os.path.dirname(written["S1"]), 2024)
    assert loaded.count() == 6 and loaded.where("item_group is null").select("item_code", "usages").collect() == [("x", 5.0)]


def test_only_changed_lists_are_reissued(spark, out_dir):
    records = [*uses("A", 3), *uses("B", 2, first=10), *uses("B", 2, arrived="2024-02-06", first=20),
               *uses("A", 2, site="S2", first=30), *uses("A", 9, site="S2", arrived="2024-03-01", first=40),
               *uses("A", 1, site="S3", arrived="2024-02-05 23:59:59", first=60), *uses("A", 1, site="S4", arrived="2024-02-06", first=70),
               (80, "2024-01-10", "2024-04-01", "A", "S3", "u"), (80, "2024-01-10", "2024-01-11", "A", "S3", "u")]
    log(spark, *records).write.parquet(f"{out_dir}/in/usage_records.parquet")

    def run():
        return rows_of(log_checks.monthly_top_reissue_job(spark, f"{out_dir}/in", top_n=2, out_dir=out_dir))

    changed = [("S1", 2024, 1, "A", 1, 3, 2, 3), ("S1", 2024, 1, "B", 2, 2, 1, 4), ("S4", 2024, 1, "A", None, None, 1, 1)]
    assert run() == changed

    def stored():
        return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{out_dir}/lists/site_code=*/*/*/*.parquet")}

    first = stored()
    assert len(first) == 2 and run() == changed and stored() == first
    log(spark, *uses("A", 1, site="S4", arrived="2024-05-01", first=90)).write.mode("append").parquet(f"{out_dir}/in/usage_records.parquet")
    assert run()[-1] == ("S4", 2024, 1, "A", None, None, 1, 2)
    kept = {path for path in first if "S1" in path}
    assert {path: time for path, time in stored().items() if "S1" in path} == {path: first[path] for path in kept}
    assert not (set(first) - kept) & set(stored())
    lists = spark.read.parquet(f"{out_dir}/lists").where("site_code = 'S1'").orderBy("rank")
    assert [tuple(r)[:3] for r in lists.collect()] == [(1, "B", 4), (2, "A", 3)]


def test_sheets_are_compared_with_the_log_on_both_sides(spark, data):
    sheets = [("S1", 2024, "A", 1, 3.0), ("S1", 2024, "B ", 1, 1.0), ("S1", 2024, "B", 1, 1.5), ("S1", 2024, "C", 13, -2.0),
              ("S1", 2024, "x", 1, float("nan")), ("S1", 2024, "C", None, 2.0), ("S1", 2024, "", 1, 2.0), ("S3", 2020, "A", 1, 0.0),
              ("S1", 2024, "C", 1, 2.0), ("S1", 2024, "C", 2, None), ("S/2", 2024, "A", 1, 4.0)]
    spark.createDataFrame(sheets, "site_code string, year int, item_code string, month int, usages double") \
        .write.parquet(f"{data}/usage_sheets.parquet")
    assert rows_of(log_checks.sheet_vs_log_reconciliation(spark, data)) == [
        ("S1", 2024, "B", 1, 2.5, 2, 2, 0.5), ("S1", 2024, "C", 13, -2.0, 1, 0, -2.0), ("S1", 2024, "C", 2, 0.0, 0, 1, -1.0),
        ("S1", 2024, "x", 1, 0.0, 0, 5, -5.0)]


def test_listing_review_finds_both_kinds(spark, data):
    found = log_checks.article_listing_review(spark, data, since=at("2024-01-15"))
    assert [(r.article_code, r.status, r.usages) for r in found.orderBy("article_code").collect()] == [
        ("A", "unused", 0), ("B", "unused", 0), ("C", "still_used", 1), ("x", "unused", 0)]
    assert [r.article_code for r in log_checks.article_listing_review(spark, data).collect()] == ["C"]


def test_articles_taken_on_the_same_day(spark):
    rows = [*uses("A", 3), *uses("B", 1, first=10), *uses("a", 1, first=20), *uses("A", 1, "2024-01-11", first=30),
            *uses("B", 1, user="v", first=40), *uses("A", 1, user="v", site="S2", first=50), *uses("C", 9, user=None, first=60),
            *uses("C", 9, user="", first=70)]
    assert rows_of(log_checks.used_together(log(spark, *rows))) == [
        ("A", "B", 1, 3, 2, 4 / 6), ("A", "a", 1, 3, 1, 4 / 3), ("B", "a", 1, 2, 1, 4 / 2)]


def test_frequent_articles_stay_within_the_error_bound(spark):
    # Far more articles than the sketch can hold, so counts are estimates.
    rng = random.Random(1)
    codes = [f"A{int(rng.paretovariate(0.7)) % 50_000}" for _ in range(120_000)]
    frame = spark.createDataFrame([(code,) for code in codes], "article_code string").repartition(5).select(
        F.lit(1).alias("record_id"), F.lit(at("2024-01-10")).alias("used_at"), "article_code", F.lit("S").alias("site_code"))
    phi, eps, true = 0.02, 0.005, Counter(codes)
    found = {r.item_code: r.est for r in record_reports.heavy_hitters(frame, phi, eps).collect()}
    total = len(codes)
    assert {code for code, n in true.items() if n >= phi * total} <= set(found)
    assert all(true[code] >= (phi - eps) * total and true[code] <= est <= true[code] + eps * total for code, est in found.items())
