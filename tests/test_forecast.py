"""The demand forecast against what happened, and against plain guesses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.operators.usage import count_usages
from stockpulse.plans.forecast import article_demand_forecast, forecast_usages
from stockpulse.sources.tables import read_table


@pytest.mark.parametrize("month", [dt.date(2025, 12, 1), dt.date(2025, 6, 1), dt.date(2024, 3, 1)])
def test_forecast_is_no_worse_than_plain_guesses(spark, sf_dir, month):
    records = read_table(spark, sf_dir, "usage_records")
    start = F.lit(f"{month} 00:00:00+00:00").cast("timestamp")
    known = count_usages(records.where((F.col("used_at") < start) & (F.col("ingested_at") < start))).toPandas()
    cell = ["site_code", "item_code"]
    back = (month.year - known["year"]) * 12 + month.month - known["month"]
    last = known[back == 1].set_index(cell)["usages"]
    year = known[back <= 12].groupby(cell)["usages"].sum() / 12
    every = count_usages(records).toPandas()
    actual = every[(every["year"] == month.year) & (every["month"] == month.month)].set_index(cell)["usages"]
    forecast = article_demand_forecast(spark, sf_dir, month).toPandas().set_index(cell)["forecast"]
    assert set(forecast.index) == set(map(tuple, known[cell].values.tolist())) and (forecast >= 0).all()

    def error(guess):
        return ((guess.reindex(forecast.index, fill_value=0) - actual.reindex(forecast.index, fill_value=0)) ** 2).sum()

    assert error(forecast) <= 1.1 * min(error(last), error(year))


def test_later_records_do_not_change_a_forecast(spark, sf_dir):
    month = dt.date(2024, 9, 1)
    records = read_table(spark, sf_dir, "usage_records")
    known = records.where("ingested_at < timestamp'2024-09-01 00:00:00+00:00'")
    assert sorted(forecast_usages(records, month).collect()) == sorted(forecast_usages(known, month).collect())
