"""Physical plans of the reports: limits before the shuffle, no Python in the hot path."""

from stockpulse.plans import part_reports as pr, record_reports as rr, sheet_reports as sr


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_uses_window_group_limit(spark, sf_dir):
    for df in (sr.monthly_top_report(spark, sf_dir), sr.group_top_report(spark, sf_dir),
               rr.records_monthly_top(spark, sf_dir), pr.part_type_top5(spark, sf_dir)):
        assert "WindowGroupLimit" in plan_text(df)


def test_reports_have_no_python_nodes(spark, sf_dir):
    for df in (sr.monthly_top_report(spark, sf_dir), sr.group_top_report(spark, sf_dir),
               sr.heatmap_cells(spark, sf_dir), sr.trend_series(spark, sf_dir)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_year_filter_reaches_scan(spark, sf_dir):
    text = plan_text(sr.monthly_top_report(spark, sf_dir, year=2023))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2023)" in text
    parts = plan_text(pr.part_type_top5(spark, sf_dir))
    assert "GreaterThanOrEqual(l_shipdate" in parts


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(rr.monthly_usage(spark, sf_dir))
    assert "comment" not in text and "channel" not in text


def _entry_points(module):
    import inspect
    for name, fn in vars(module).items():
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                yield name, fn


def test_no_report_funnels_rows_into_one_partition(spark, sf_dir):
    checked = 0
    for module in (sr, rr, pr):
        for name, fn in _entry_points(module):
            text = plan_text(fn(spark, sf_dir))
            assert "SinglePartition" not in text, name
            checked += 1
    assert checked >= 40
