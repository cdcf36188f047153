"""Reshaping ranked rows into the grids the charts draw.

The grids are built per article from a small month -> value map, so no join
and no cross product is needed: each article row is exploded over its
group's month list.  All steps key on the workbook first, which keeps them
on the partitioning the ranking step already produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.labels import cell_label

MONTHS = list(range(1, 13))


def _odd_month(month: Column) -> Column:
    return F.when(~month.between(1, 12), month)


def article_month_values(kept: DataFrame, group_keys: Sequence[str], item_col: str = "item_code",
                         value_col: str = "usages") -> DataFrame:
    """One row per (group_keys, item) with the mean kept value per month.

    Columns: ``group_keys``, item, ``_vals`` (map month -> mean) and
    ``_extra`` (sorted months outside 1-12 that any article of the group has).
    Repeated cells are averaged, which is what a pivot with a mean does.
    """
    keys = list(group_keys)
    cells = kept.groupBy(*keys, item_col, "month").agg(F.avg(value_col).alias("_value"))
    extra = F.array_sort(F.array_distinct(
        F.collect_list(_odd_month(F.col("month"))).over(Window.partitionBy(*keys))))
    return (cells.withColumn("_extra", extra)
            .groupBy(*keys, item_col)
            .agg(F.map_from_entries(F.collect_list(F.struct("month", "_value"))).alias("_vals"),
                 F.first("_extra").alias("_extra")))


def padded_cells(kept: DataFrame, group_keys: Sequence[str], item_col: str = "item_code",
                 value_col: str = "usages") -> DataFrame:
    """Dense (group_keys, item, month, value) cells: months 1-12 plus any other
    month of the group, 0 where the article has no kept row."""
    per_item = article_month_values(kept, group_keys, item_col, value_col)
    months = F.array_union(F.sequence(F.lit(1), F.lit(12)), F.col("_extra"))
    return (per_item.select(*group_keys, item_col, F.explode(months).alias("month"), "_vals")
            .select(*group_keys, item_col, F.col("month").cast("int").alias("month"),
                    F.coalesce(F.col("_vals")[F.col("month")], F.lit(0.0)).cast("double").alias("value")))


def with_intensity(cells: DataFrame, group_keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Adds ``label`` and ``intensity``: the position of each cell on the colour
    scale of its own group, (value - min) / (max - min), 0 for a flat group."""
    w = Window.partitionBy(*group_keys)
    lo, hi = F.min(value_col).over(w), F.max(value_col).over(w)
    v = F.col(value_col)
    return (cells.withColumn("label", cell_label(v))
            .withColumn("intensity", F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))))


def wide_month_matrix(kept: DataFrame, group_keys: Sequence[str], item_col: str = "item_code",
                      value_col: str = "usages") -> DataFrame:
    """The article x month matrix in wide form: m01..m12 plus ``extra``, a map
    for the group's months outside 1-12.  Month columns are named by position,
    so article codes never become column names."""
    per_item = article_month_values(kept, group_keys, item_col, value_col)
    vals = F.col("_vals")
    month_cols = [F.coalesce(vals[F.lit(m)], F.lit(0.0)).cast("double").alias(f"m{m:02d}") for m in MONTHS]
    extra = F.map_from_arrays(F.col("_extra"),
                              F.transform("_extra", lambda m: F.coalesce(vals[m], F.lit(0.0)).cast("double")))
    return per_item.select(*group_keys, item_col, *month_cols, extra.alias("extra"))


def series_grid(kept: DataFrame, owner_keys: Sequence[str], item_col: str = "item_code",
                value_col: str = "usages") -> DataFrame:
    """Zero-filled series: for each owner (e.g. a workbook), every article seen
    among its kept rows gets one row per month the owner has (no padding).

    Owners in which an (item, month) pair repeats get no rows, since such a
    series is undefined.  Items compare null-safe: a null code is one series.
    Output: ``owner_keys``, month, item, value.
    """
    keys = list(owner_keys)
    with_months = kept.withColumn("_months", F.array_sort(F.collect_set("month").over(Window.partitionBy(*keys))))
    per_item = with_months.groupBy(*keys, item_col).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("month").alias("_nm"),
        F.collect_list(F.struct("month", value_col)).alias("_entries"),
        F.first("_months").alias("_months"))
    per_item = per_item.withColumn("_dup", (F.col("_n") != F.col("_nm")).cast("int"))
    per_item = per_item.withColumn("_owner_dup", F.max("_dup").over(Window.partitionBy(*keys)))
    clean = per_item.where(F.col("_owner_dup") == 0).withColumn("_vals", F.map_from_entries("_entries"))
    return (clean.select(*keys, F.explode("_months").alias("month"), item_col, "_vals")
            .select(*keys, "month", item_col,
                    F.coalesce(F.col("_vals")[F.col("month")], F.lit(0).cast(kept.schema[value_col].dataType))
                    .alias(value_col)))


def series_matrix(kept: DataFrame, owner_keys: Sequence[str], item_col: str = "item_code",
                  value_col: str = "usages") -> DataFrame:
    """The month x article form of ``series_grid``: one row per owner and month.

    ``items`` lists the owner's articles in ascending code order, a null code
    first (the matrix columns), and ``value_col`` holds the month's values in
    the same order, so
    the schema never depends on the article codes: codes that differ only in
    case or contain dots stay separate columns.  Owners with a repeated
    (month, item) pair have no rows, as in ``series_grid``.
    """
    keys = list(owner_keys)
    grid = series_grid(kept, keys, item_col, value_col)
    per_month = grid.groupBy(*keys, "month").agg(
        F.array_sort(F.collect_list(F.struct(item_col, value_col))).alias("_cells"))
    return per_month.select(*keys, "month", F.col(f"_cells.{item_col}").alias("items"),
                            F.col(f"_cells.{value_col}").alias(value_col))


def repeated_cells(kept: DataFrame, owner_keys: Sequence[str], item_col: str = "item_code") -> DataFrame:
    """(owner_keys, month, item, copies) for every (month, item) pair kept twice or more."""
    return (kept.groupBy(*owner_keys, "month", item_col).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
