"""Tab labels, output names and the wide article grid, against their definitions."""

import os

import pytest

from helpers import sheet
from stockpulse.plans import sheet_reports as sr
from stockpulse.sources.tables import usage_sheets

TAB_ILLEGAL = set(':\\/?*[]')


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tab_labels_on_given_tables(spark, data_root, folder):
    sheets = usage_sheets(spark, os.path.join(data_root, folder))
    year = sr.resolve_year(sheets, None)
    labels = sr.tab_labels(sheets, year).toPandas()
    for _, book in labels.groupby("workbook_id"):
        lowered = book.label.str.lower()
        assert lowered.is_unique
        clashing = book.base.str.lower().duplicated(keep=False)
        assert (book.label[~clashing] == book.base[~clashing]).all()
    assert labels.label.str.len().max() <= 31
    assert not any(set(label) & TAB_ILLEGAL for label in labels.label)
    expected = sheets.where(f"year = {year} AND item_group IS NOT NULL AND month IS NOT NULL") \
        .select("workbook_id", "item_group").distinct().count()
    assert len(labels) == expected


def test_report_names_follow_templates(spark):
    df = sheet(spark, [(1, "a/b", "A", 1, 1), (2, 'x:"y"', "B", 1, 2), (3, "a/b", "C", 2, 3)])
    rows = {(r.kind, r.item_group): (r.name, r.title) for r in sr.output_names(df, 2024, 5).collect()}
    assert rows == {
        ("monthly_folder", None): ("Top_5_articles_of_month_2024", None),
        ("monthly_list", None): ("Top_5_Artikel_pro_Monat_2024.xlsx", None),
        ("trend_chart", None): ("Top 5 Artikel pro Monat im Jahr 2024.png",
                                "Verwendungsverlauf der Top 5 Artikel pro Monat im Jahr 2024"),
        ("group_check", None): ("Check_Top5_AllGroups_2024.xlsx", None),
        ("heatmap_folder", None): ("Plots_top_5_je_Gruppe_2024", None),
        ("heatmap", "a/b"): ("heatmap_top5_a_b.png", "Heatmap – Top 5 Artikel pro Monat – Gruppe: a/b"),
        ("heatmap", 'x:"y"'): ("heatmap_top5_x__y_.png", 'Heatmap – Top 5 Artikel pro Monat – Gruppe: x:"y"'),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_grid_equals_heatmap_cells(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    wide = sr.item_month_pivot(spark, data_dir).toPandas()
    cells = sr.heatmap_cells(spark, data_dir).toPandas()
    from_wide = {}
    for r in wide.itertuples():
        key = (r.workbook_id, r.item_group, r.item_code)
        for m in range(1, 13):
            from_wide[key + (m,)] = getattr(r, f"m{m:02d}")
        for m, v in (r.extra or {}).items() if isinstance(r.extra, dict) else (r.extra or []):
            from_wide[key + (m,)] = v
    from_cells = {(r.workbook_id, r.item_group, r.item_code, r.month): r.value for r in cells.itertuples()}
    assert from_wide == pytest.approx(from_cells)
