"""Loading the input tables of one data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``).  The
folder is always an argument, so the same code runs against a local folder
in tests and against shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.params import check_year

SHEET_COLUMNS = ["row_id", "workbook_id", "site_code", "year", "src_row", "item_group",
                 "item_code", "month", "usages", "remark"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def usage_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_sheets").select(*SHEET_COLUMNS)


def earliest_year(sheets: DataFrame) -> int:
    """The first year that has any usage sheet (a one-row aggregate)."""
    year = sheets.agg(F.min("year")).first()[0]
    if year is None:
        raise FileNotFoundError("no usage sheet in the input")
    return int(year)


def select_year(sheets: DataFrame, year: int) -> DataFrame:
    """All sheet rows of one year; fails when the year is out of range or has no workbook.

    The year check runs before anything is read.  The existence check is a
    ``limit(1)`` probe on a filter that reaches the Parquet scan, so it reads
    at most one row group.
    """
    check_year(year)
    rows = sheets.where(F.col("year") == F.lit(year))
    if not rows.select("workbook_id").limit(1).collect():
        raise FileNotFoundError(f"no usage workbook for year {year}")
    return rows


def resolve_year(sheets: DataFrame, year: int | None) -> int:
    return earliest_year(sheets) if year is None else check_year(year)
