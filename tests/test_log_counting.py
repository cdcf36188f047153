"""Counting the usage log in as many tasks as it needs."""

import pytest

from stockpulse.operators import usage
from stockpulse.plans import forecast, log_checks as lc, record_reports as rr
from test_plans import plan_text

REPORTS = [rr.monthly_usage_as_of_group, rr.approx_usage_quantiles, rr.records_trend_series, rr.records_monthly_top,
           rr.monthly_usage, rr.usage_restatement, rr.orphan_usage, rr.company_monthly_top, lc.sheet_vs_log_reconciliation,
           forecast.article_demand_forecast]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_longer_log_is_counted_in_more_tasks(spark, sf_dir, monkeypatch, report):
    expected = sorted(report(spark, sf_dir).collect(), key=str)
    monkeypatch.setattr(usage, "ROWS_A_TASK", 4_000)
    counted = report(spark, sf_dir)
    assert "REPARTITION_BY_NUM" in plan_text(counted)
    assert sorted(counted.collect(), key=str) == expected
