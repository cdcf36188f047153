"""Usage reports over order lines: one line item counts as one use of its part.

The usage table counts line items per (year, part type, part, month of the
ship date).  Line items are counted per part before the join with ``part``,
so the join sees one row per part and month instead of every line item; the
year filter is a range on the ship date and reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators.ranking import top_rows
from stockpulse.operators.reshape import series_grid
from stockpulse.params import check_group_n, check_month_n, check_year
from stockpulse.plans.record_reports import twelve_month_cells
from stockpulse.sources.tables import read_table

YEAR = 2000
TOP_N = 5


def by_count():
    """Count descending, then item ascending (code point order for codes)."""
    return [F.col("usages").desc(), F.col("item").asc()]


def part_usage(lineitem: DataFrame, part: DataFrame, year: int | None = None) -> DataFrame:
    """(year, item_group, item, month, usages) with item = part key, group = part type."""
    lines = lineitem.where(F.col("l_shipdate").isNotNull())
    if year is not None:
        check_year(year)
        lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
        lines = lines.where((F.col("l_shipdate") >= lo) & (F.col("l_shipdate") < hi))
    counts = (lines.select(F.col("l_partkey").alias("item"),
                           F.year("l_shipdate").cast("int").alias("year"),
                           F.month("l_shipdate").cast("int").alias("month"))
              .groupBy("item", "year", "month").agg(F.count(F.lit(1)).alias("usages")))
    parts = part.select(F.col("p_partkey").alias("item"), F.col("p_type").alias("item_group"))
    return counts.join(parts, "item", "inner").select("year", "item_group", "item", "month", "usages")


def type_top(usage: DataFrame, top_n: int) -> DataFrame:
    kept = top_rows(usage.where(F.col("item_group").isNotNull()), ["year", "item_group", "month"], top_n,
                    order=by_count())
    return kept.select("item_group", "month", "rank", "item", "usages")


def month_top(usage: DataFrame, top_n: int) -> DataFrame:
    kept = top_rows(usage, ["year", "month"], top_n, order=by_count())
    return kept.select("year", "item_group", "item", "month", "usages", "rank")


def _usage(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return part_usage(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"), year)


def part_type_top5(spark: SparkSession, data_dir: str, year: int = YEAR, top_n: int = TOP_N) -> DataFrame:
    """The five most used parts of each part type and month of the year."""
    check_group_n(top_n)
    return type_top(_usage(spark, data_dir, year), top_n)


def part_monthly_top5(spark: SparkSession, data_dir: str, year: int = YEAR, top_n: int = TOP_N) -> DataFrame:
    """The five most used parts of each month of the year, across part types."""
    check_month_n(top_n)
    return month_top(_usage(spark, data_dir, year), top_n)


def part_heatmap_cells(spark: SparkSession, data_dir: str, year: int = YEAR, top_n: int = TOP_N) -> DataFrame:
    """Twelve-month heatmap cells per part type for the type's top parts."""
    kept = part_type_top5(spark, data_dir, year, top_n)
    return twelve_month_cells(kept, ["item_group"], item_col="item")


def part_trend_series(spark: SparkSession, data_dir: str, year: int = YEAR, top_n: int = TOP_N) -> DataFrame:
    """Monthly series of every part in any month's overall top N, zero where not kept.

    A part holds one row per month in the usage table, so a (month, part)
    pair cannot repeat among the kept rows; should it ever, the query fails.
    """
    kept = part_monthly_top5(spark, data_dir, year, top_n)
    dup = kept.groupBy("month", "item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    grid = series_grid(kept, ["year"], item_col="item")
    guard = dup.select(F.raise_error(F.lit("a (month, part) pair is kept twice")).cast("long").alias("usages"),
                       "month", "item")
    return grid.select("month", "item", "usages").unionByName(guard)


_USAGE = """u AS (
  SELECT CAST(year(l_shipdate) AS INTEGER) AS year, p_type AS item_group, p_partkey AS item,
         CAST(month(l_shipdate) AS INTEGER) AS month, count(*) AS usages
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE l_shipdate IS NOT NULL AND year(l_shipdate) = 2000 GROUP BY 1, 2, 3, 4)"""

PART_TYPE_TOP5_SQL = f"""WITH {_USAGE}
SELECT * FROM (SELECT item_group, month,
  CAST(row_number() OVER (PARTITION BY item_group, month ORDER BY usages DESC, item) AS INTEGER) AS rank,
  item, usages FROM u WHERE item_group IS NOT NULL) WHERE rank <= 5"""

PART_MONTHLY_TOP5_SQL = f"""WITH {_USAGE}
SELECT * FROM (SELECT year, item_group, item, month, usages,
  CAST(row_number() OVER (PARTITION BY month ORDER BY usages DESC, item) AS INTEGER) AS rank FROM u)
WHERE rank <= 5"""

PART_HEATMAP_CELLS_SQL = f"""WITH kept AS ({PART_TYPE_TOP5_SQL}),
grid AS (SELECT i.item_group, i.item, CAST(m AS INTEGER) AS month, CAST(coalesce(k.usages, 0) AS DOUBLE) AS value
         FROM (SELECT DISTINCT item_group, item FROM kept) i CROSS JOIN range(1, 13) t(m)
         LEFT JOIN kept k ON k.item_group = i.item_group AND k.item = i.item AND k.month = m)
SELECT *, CAST(CAST(value AS BIGINT) AS VARCHAR) AS label,
       CASE WHEN max(value) OVER g = min(value) OVER g THEN 0.0
            ELSE (value - min(value) OVER g) / (max(value) OVER g - min(value) OVER g) END AS intensity
FROM grid WINDOW g AS (PARTITION BY item_group)"""

PART_TREND_SERIES_SQL = f"""WITH kept AS ({PART_MONTHLY_TOP5_SQL})
SELECT m.month, i.item, coalesce(k.usages, 0) AS usages
FROM (SELECT DISTINCT month FROM kept) m CROSS JOIN (SELECT DISTINCT item FROM kept) i
LEFT JOIN kept k ON k.month = m.month AND k.item = i.item"""
