"""Ranking rows within months and groups.

Reports rank *rows*, not articles: a repeated article takes several places and
zero or negative counts rank like any other.  Within a partition the order is
``usages`` descending with nulls last, then a unique tie-break column
ascending, so ranks are distinct and the result is deterministic.

Two strategies are used:

* ``top_rows`` keeps the first N rows of each partition with ``row_number``
  followed directly by a filter on it.  Spark plans this as a
  ``WindowGroupLimit`` that already trims every map partition to N rows per
  key before the shuffle, so a workbook holding a third of all rows costs no
  more than a small one.
* ``number_rows`` numbers *every* row.  A single window over a hot key would
  sort that key in one task, so the rows are sorted over all partitions and
  numbered by their position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import nan_to_null
from stockpulse.session import checkpoint_root


def count_order(value_col: str = "usages", tie_col: str = "src_row") -> list[Column]:
    """The report order: count descending (nulls last), then the tie-break ascending."""
    return [F.col(value_col).desc_nulls_last(), F.col(tie_col).asc()]


def top_rows(df: DataFrame, keys: Sequence[str], top_n: int, rank_col: str = "rank",
             value_col: str = "usages", tie_col: str = "src_row",
             order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``top_n`` rows of every ``keys`` partition, with their 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*(order or count_order(value_col, tie_col)))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= top_n)


def null_kept_flag(workbook_col: str = "workbook_id", value_col: str = "usages") -> Column:
    """1 when any kept row of the same workbook has a null count, else 0."""
    return F.max(F.col(value_col).isNull().cast("int")).over(Window.partitionBy(workbook_col))


def drop_failed_workbooks(kept: DataFrame, workbook_col: str = "workbook_id",
                          value_col: str = "usages") -> DataFrame:
    """Remove every workbook in which a kept row has a null count.

    Such a row has no rank a report could show, so the whole workbook yields
    nothing.  The window only sees kept rows (at most N per month and group),
    so partitioning them by workbook stays cheap even for the largest sheet.
    """
    flag = "_null_kept"
    return (kept.withColumn(flag, null_kept_flag(workbook_col, value_col))
            .where(F.col(flag) == 0).drop(flag))


def number_rows(df: DataFrame, keys: Sequence[str], out_col: str, value_col: str = "usages",
                tie_col: str = "src_row", partitions: int | None = None) -> DataFrame:
    """Number every row of each ``keys`` partition from 1, by value descending
    (nulls last) and then ``tie_col`` ascending; ``tie_col`` must be unique
    within a partition.  See ``ordered_positions``: no partition is sorted in
    one task, whatever its size and however many distinct values it has."""
    value = F.col(value_col)
    ordered = df.withColumn("_missing", value.isNull()).withColumn("_falling", -value)
    numbered = ordered_positions(ordered, keys, ["_missing", "_falling", tie_col], out_col, partitions)
    return numbered.withColumn(out_col, F.col(out_col).cast("int")).drop("_missing", "_falling")


def ordered_positions(df: DataFrame, group_keys: Sequence[str], order_cols: Sequence[str],
                      out_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of each group from 1 in ascending ``order_cols`` order,
    which must be unique within a group, without sorting a group in one task.

    The rows are range-partitioned on (group, order) -- Spark samples the keys,
    so a group holding a third of the rows spans many partitions -- and sorted
    inside each partition.  A reliable checkpoint then fixes every row's
    partition and its index inside the partition.  A row's position is the
    number of its group's rows in earlier partitions (a window over one row
    per partition and group) plus its place within its own partition's block.
    """
    keys, order = list(group_keys), list(order_cols)
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(partitions, *keys, *order) if partitions
              else df.repartitionByRange(*keys, *order))
    tagged = (ranged.sortWithinPartitions(*keys, *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    blocks = tagged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    t, b = tagged.alias("t"), blocks.alias("b")
    cond = [F.col("t._part") == F.col("b._part")] + [F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    position = F.col("b._before") + (F.col("t._idx") - F.col("b._first")) + 1
    return (t.join(b, cond, "inner")
            .select(*[F.col(f"t.{c}") for c in df.columns], position.cast("long").alias(out_col)))


def usable_rows(sheets: DataFrame) -> DataFrame:
    """Sheet rows that can be ranked: month present, NaN counts read as null."""
    return sheets.where(F.col("month").isNotNull()).withColumn("usages", nan_to_null("usages"))
