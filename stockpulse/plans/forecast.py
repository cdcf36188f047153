"""How often each article will be used in a coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.columns import micros_at_day, utc_month_start
from stockpulse.operators.usage import count_records, tasks_for, usable_records
from stockpulse.sources.tables import read_table

YEAR = 12
#: Past months that decide how much the latest month counts against the year.
TRIED = 3


def monthly_history(records: DataFrame, month: dt.date) -> DataFrame:
    """``counts`` of each site and article: its usages in the months before ``month``, latest first.

    Only records that were used and had arrived before ``month`` count.
    """
    start = micros_at_day(F.lit(month).cast("date"))
    known = usable_records(records).where((F.unix_micros("used_at") < start) & (F.unix_micros("ingested_at") < start))
    back = F.months_between(F.lit(month).cast("date"), utc_month_start("used_at")).cast("int")
    per_month = count_records(known.withColumn("back", back), ["site_code", "item_code", "back"], tasks_for(records))
    return per_month.groupBy("site_code", "item_code").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("back") == i, F.col("usages"))), F.lit(0)) for i in range(1, YEAR + TRIED + 1)]).alias("counts"))


def _guesses(ago: int) -> tuple[Column, Column]:
    """The month before and the mean month of the year before the month ``ago`` months back (0: the one ahead)."""
    year = sum((F.col("counts")[ago + i] for i in range(YEAR)), F.lit(0)) / YEAR
    return F.col("counts")[ago].cast("double"), year


def forecast_usages(records: DataFrame, month: dt.date) -> DataFrame:
    """The expected usages of every known site and article in ``month``.

    The forecast lies between last month's count and the mean month of the last
    year. How near it lies to either is what would have given the smallest
    squared error in the ``TRIED`` months before, over all articles.
    """
    history = monthly_history(records, month)
    above = below = F.lit(0.0)
    for ago in range(1, TRIED + 1):
        last, year = _guesses(ago)
        above = above + (F.col("counts")[ago - 1] - year) * (last - year)
        below = below + (last - year) * (last - year)
    a, b = history.agg(F.sum(above), F.sum(below)).first()
    weight = min(1.0, max(0.0, a / b)) if b else 0.0
    last, year = _guesses(0)
    return history.select("site_code", "item_code", F.lit(month.year).alias("year"), F.lit(month.month).alias("month"),
                          (year + weight * (last - year)).alias("forecast"))


def article_demand_forecast(spark: SparkSession, data_dir: str, month: dt.date | None = None) -> DataFrame:
    """Forecast each article's usages at each site in ``month``, by default the latest month of the log."""
    records = read_table(spark, data_dir, "usage_records")
    month = month or records.agg(F.max(utc_month_start("used_at"))).first()[0]
    if month is None:
        raise ValueError("the usage log is empty, so name the month to forecast")
    return forecast_usages(records, month.replace(day=1))
