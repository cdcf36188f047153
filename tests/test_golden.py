"""Hand-worked cases: the core example and the edge cases of the reports."""

import pytest

from helpers import group_rows, sheet, tuples
from stockpulse.plans import sheet_reports as sr

CORE = [  # (src_row, item_group, item_code, month, usages)
    (1, "Tools", "T-3", 1, 10), (2, "Tools", "T-2", 1, 7), (3, "Tools", "T-1", 1, 7),
    (4, "Tools", "T-1", 3, 9), (5, "Tools", "T-2", 3, 8), (6, "Tools", "T-3", 3, 4),
    (7, "Parts", "P-1", 1, 12), (8, "Parts", "P-1", 3, 0), (9, None, "X-1", 3, 20),
    (10, "Parts", "P-2", None, 99),
]


@pytest.fixture
def core(spark):
    return sheet(spark, CORE)


def test_group_top_report_core(core):
    got = tuples(sr.group_report_columns(sr.group_top_rows(core, 2024, 2)),
                 ["item_group", "month", "rank", "item_code", "usages"])
    assert got == sorted([("Parts", 1, 1, "P-1", 12.0), ("Parts", 3, 1, "P-1", 0.0),
                          ("Tools", 1, 1, "T-3", 10.0), ("Tools", 1, 2, "T-2", 7.0),
                          ("Tools", 3, 1, "T-1", 9.0), ("Tools", 3, 2, "T-2", 8.0)],
                         key=lambda t: tuple((x is None, str(x)) for x in t))


def test_monthly_top_report_core(core):
    got = tuples(sr.monthly_top_rows(core, 2024, 2), ["src_row", "month", "rank"])
    assert sorted(got) == [(1, 1, 2), (4, 3, 2), (7, 1, 1), (9, 3, 1)]


def test_heatmap_core(core):
    cells = sr.heatmap_rows(core, 2024, 2)
    assert cells.count() == 48
    t2 = cells.where("item_code = 'T-2' AND month = 1").collect()[0]
    assert (t2.value, t2.label, round(t2.intensity, 9)) == (7.0, "7", 0.7)
    t3 = cells.where("item_code = 'T-3' AND month = 3").collect()[0]
    assert t3.value == 0.0  # used in March but outside that month's top 2


def test_pivot_core(core):
    rows = {r.item_code: r for r in sr.pivot_rows(core, 2024, 2).collect()}
    assert set(rows) == {"P-1", "T-1", "T-2", "T-3"}
    assert (rows["P-1"].m01, rows["P-1"].m03) == (12.0, 0.0)
    assert (rows["T-2"].m01, rows["T-2"].m03, rows["T-2"].m02) == (7.0, 8.0, 0.0)
    assert rows["T-3"].extra == {}


def test_trend_core(core):
    got = tuples(sr.trend_rows(core, 2024, 2), ["month", "item_code", "usages"])
    assert got == sorted([(1, "P-1", 12.0), (1, "T-1", 0.0), (1, "T-3", 10.0), (1, "X-1", 0.0),
                          (3, "P-1", 0.0), (3, "T-1", 9.0), (3, "T-3", 0.0), (3, "X-1", 20.0)],
                         key=lambda t: tuple((x is None, str(x)) for x in t))


def test_duplicates_survive(spark):
    df = group_rows(spark, [("A", 1, 3), ("A", 1, 2), ("B", 1, 1), ("A", 1, 0)])
    kept = sr.group_top_rows(df, 2024, 2)
    assert tuples(kept, ["rank", "item_code"]) == [(1, "A"), (2, "A")]
    cell = sr.heatmap_rows(df, 2024, 2).where("month = 1").collect()[0]
    assert (cell.value, cell.label) == (2.5, "2")
    assert sr.trend_rows(df, 2024, 2).count() == 0  # the series is undefined
    assert tuples(sr.duplicate_rows(df, 2024, 2), ["month", "item_code", "copies"]) == [(1, "A", 2)]


def test_duplicates_cut(spark):
    df = group_rows(spark, [("A", 1, 3), ("A", 1, 2), ("B", 1, 1), ("A", 1, 0)])
    assert sr.heatmap_rows(df, 2024, 1).where("month = 1").collect()[0].value == 3.0
    assert tuples(sr.trend_rows(df, 2024, 1), ["month", "item_code", "usages"]) == [(1, "A", 3.0)]


def test_null_count_cut_and_kept(spark):
    df = group_rows(spark, [("A", 1, 5), ("B", 1, None)])
    assert tuples(sr.group_top_rows(df, 2024, 1), ["item_code"]) == [("A",)]
    for rows in (sr.group_top_rows(df, 2024, 2), sr.monthly_top_rows(df, 2024, 2),
                 sr.heatmap_rows(df, 2024, 2), sr.trend_rows(df, 2024, 2)):
        assert rows.count() == 0


def test_nan_is_null(spark):
    df = group_rows(spark, [("A", 1, float("nan")), ("B", 1, 1)])
    assert tuples(sr.monthly_top_rows(df, 2024, 1), ["item_code", "rank"]) == [("B", 1)]


def test_null_article(spark):
    df = group_rows(spark, [(None, 1, 9), ("A", 1, 5), ("B", 1, 1)])
    assert tuples(sr.group_top_rows(df, 2024, 2), ["rank", "item_code"]) == [(1, None), (2, "A")]
    assert {r.item_code for r in sr.heatmap_rows(df, 2024, 2).collect()} == {"A"}
    assert {r.item_code for r in sr.trend_rows(df, 2024, 2).collect()} == {None, "A"}
    matrix = sr.trend_matrix_rows(df, 2024, 2).collect()
    assert [(r.month, list(r["items"]), list(r.usages)) for r in matrix] == [(1, [None, "A"], [9.0, 5.0])]


def test_month_out_of_range(spark):
    df = group_rows(spark, [("A", 13, 5)])
    cells = sr.heatmap_rows(df, 2024, 1)
    assert sorted(r.month for r in cells.collect()) == list(range(1, 14))
    assert sr.trend_rows(df, 2024, 1).count() == 1


def test_flat_heatmap(spark):
    cells = sr.heatmap_rows(group_rows(spark, [("A", 1, 0)]), 2024, 1).collect()
    assert len(cells) == 12 and all(c.intensity == 0.0 for c in cells)


def test_awkward_codes(spark):
    df = group_rows(spark, [("A.1", 1, 3), ("a", 1, 2), ("A", 1, 1)])
    assert {r.item_code for r in sr.trend_rows(df, 2024, 3).collect()} == {"A.1", "a", "A"}


def test_labels_round_half_even(spark):
    df = group_rows(spark, [("A", 1, 2), ("A", 1, 3), ("B", 2, 3), ("B", 2, 4),
                            ("C", 3, -2), ("C", 3, -3), ("D", 4, 0.4)])
    labels = {(r.item_code, r.month): r.label for r in sr.heatmap_rows(df, 2024, 2).collect()}
    assert labels[("A", 1)] == "2" and labels[("B", 2)] == "4"
    assert labels[("C", 3)] == "-2" and labels[("D", 4)] == "0" and labels[("A", 2)] == "0"


@pytest.mark.parametrize("year", [1999, 2101])
def test_year_limits(spark, year):
    with pytest.raises(ValueError):
        sr.monthly_top_rows(group_rows(spark, [("A", 1, 1)]), year, 5)


def test_n_limits(spark):
    df = group_rows(spark, [("A", 1, 1)])
    with pytest.raises(ValueError):
        sr.group_top_rows(df, 2024, 0)
    with pytest.raises(ValueError):
        sr.group_top_rows(df, 2024, 201)
    with pytest.raises(ValueError):
        sr.monthly_top_rows(df, 2024, 1001)
    assert sr.group_top_rows(df, 2024, 200).count() == 1
    assert sr.monthly_top_rows(df, 2024, 1000).count() == 1


def test_missing_year(spark):
    with pytest.raises(FileNotFoundError):
        sr.monthly_top_rows(group_rows(spark, [("A", 1, 1)]), 2030, 5)


def test_empty_input(spark):
    df = spark.createDataFrame([], group_rows(spark, [("A", 1, 1)]).schema)
    with pytest.raises(FileNotFoundError):
        sr.group_top_rows(df, 2024, 5)


def test_sheet_labels_unique(spark):
    long_a = "Verbrauchsmaterial Fertigungshalle Nord – Schicht A"
    long_b = "Verbrauchsmaterial Fertigungshalle Nord – Schicht B"
    groups = [long_a, long_b, "a/b", "007", "Werkzeuge", "werkzeuge", "x?[y]*:z\\"]
    df = sheet(spark, [(i + 1, g, "A", 1, 1) for i, g in enumerate(groups)])
    labels = {r.item_group: r for r in sr.tab_labels(df, 2024).collect()}
    names = [r.label for r in labels.values()]
    assert len({n.lower() for n in names}) == len(names)
    assert all(len(n) <= 31 and not any(ch in n for ch in ":\\/?*[]") for n in names)
    assert labels["a/b"].label == "a_b" and labels["007"].label == "007"
    assert labels["x?[y]*:z\\"].base == "x__y___z_"


def test_split_by_group_order(spark):
    df = sheet(spark, [(1, "b", "A", 1, 1), (2, "B", "A", 1, 1), (3, "a", "A", None, 1), (4, None, "A", 1, 1)])
    got = tuples(sr.group_order(df, 2024), ["item_group", "position", "rows"])
    assert got == [("B", 1, 1), ("a", 2, 0), ("b", 3, 1)]


def test_coverage_small(spark):
    df = group_rows(spark, [("A", 1, 5), ("B", 1, 3), ("C", 1, 2), ("D", 2, 0), ("E", 3, -1), ("F", 3, 4)])
    got = {r.month: (r.rows, r.total, r.n) for r in sr.coverage(df, 2024, 0.8).collect()}
    assert got[1] == (3, 10.0, 2) and got[2] == (1, 0.0, None) and got[3] == (2, 3.0, 1)


def test_month_item_pivot_core(core):
    rows = {r.month: (list(r["items"]), list(r["usages"]))
            for r in sr.trend_matrix_rows(core, 2024, 2).collect()}
    assert rows == {1: (["P-1", "T-1", "T-3", "X-1"], [12.0, 0.0, 10.0, 0.0]),
                    3: (["P-1", "T-1", "T-3", "X-1"], [0.0, 9.0, 0.0, 20.0])}


def test_month_item_pivot_matches_trend_series(spark, sf_dir):
    matrix = sr.month_item_pivot(spark, sf_dir)
    cells = matrix.selectExpr("workbook_id", "month", "inline(arrays_zip(items, usages))")
    long_form = sr.trend_series(spark, sf_dir)
    cols = ["workbook_id", "month", "items", "usages"]
    assert tuples(cells, cols) == tuples(long_form.withColumnRenamed("item_code", "items"), cols)
