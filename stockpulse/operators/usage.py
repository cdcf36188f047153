"""Counting usages from the raw usage log and attaching article groups.

A usage is one distinct ``record_id``: the log may deliver a record twice, as
an exact copy.  Distinct record ids are counted per cell in two steps: first
per slice of a cell, the slices being dealt out by record id, then the slices
are added up.  A hot article therefore never lands in one task with its raw
records.  Both steps use as many tasks as the log needs (``tasks_for``), so
the memory of a task stays the same while the log grows.

Group lookups happen after counting, on one row per cell, so the join with
the article master sees far fewer rows than the log holds.  The join strategy
is left to the planner: the article master grows with the data, so it is
broadcast only when its measured size is under the broadcast threshold
(adaptive execution re-checks that at run time) and shuffled otherwise.  The
group list itself is fixed at 40 rows and is always broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import clean_code, micros_at_day, utc_month, utc_month_start, utc_year

CELL = ["site_code", "year", "item_code", "month"]
ROWS_A_TASK = 500_000
SLICES = 256  # parts that a cell's records are counted in
MONTH_SLICES = 16  # parts that an article's records of one month are matched in


def usable_records(records: DataFrame) -> DataFrame:
    """Records that count as usages: a use time and a non-empty trimmed code.

    Adds ``item_code`` (trimmed), ``year`` and ``month`` (UTC calendar).
    """
    return (records.where(F.col("used_at").isNotNull())
            .withColumn("item_code", clean_code("article_code"))
            .where(F.col("item_code").isNotNull())
            .withColumn("year", utc_year("used_at"))
            .withColumn("month", utc_month("used_at")))


def rejected_records(records: DataFrame) -> DataFrame:
    """Counts of log rows left out, per reason (null use time, missing code)."""
    reason = (F.when(F.col("used_at").isNull(), F.lit("used_at_null"))
              .when(clean_code("article_code").isNull(), F.lit("code_missing")))
    return (records.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("record_id").alias("records")))


def tasks_for(records: DataFrame) -> int | None:
    """How many tasks take ``records`` at ``ROWS_A_TASK`` rows each; None when the session's number is enough."""
    tasks = -(-records.count() // ROWS_A_TASK)
    return tasks if tasks > int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over ``tasks`` tasks, or over the session's number."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def record_slice() -> Column:
    return F.pmod(F.xxhash64("record_id"), F.lit(SLICES))


def count_usages(records: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Distinct record ids per ``keys``, which include ``item_code``, over the usable records."""
    return count_records(usable_records(records), keys, tasks_for(records))


def count_records(usable: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    slices = (spread(usable.select(*keys, "record_id", record_slice().alias("_slice")), tasks, *keys, "_slice")
              .groupBy(*keys, "_slice").agg(F.count_distinct("record_id").alias("usages")))
    # by article alone: a join with the article master finds the counts in place
    return spread(slices, tasks, "item_code").groupBy(*keys).agg(F.sum("usages").alias("usages"))


def latest_versions(articles: DataFrame) -> DataFrame:
    """One row per article code: its version with the latest ``updated_at``.

    Rows equal in code and time are copies, so which copy wins is irrelevant;
    ties are still broken on every column to keep the result deterministic.
    """
    order = [F.col("updated_at").desc()] + [F.col(c).asc_nulls_first() for c in articles.columns
                                           if c not in ("article_code", "updated_at")]
    w = Window.partitionBy("article_code").orderBy(*order)
    return articles.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def _group_names(groups: DataFrame) -> DataFrame:
    """(group_code, item_group) of the fixed 40-row group list, marked for broadcast."""
    return F.broadcast(groups.select("group_code", F.col("group_name").alias("item_group")))


def current_codes(articles: DataFrame) -> DataFrame:
    """(item_code, group_code) of each article's latest version."""
    return (latest_versions(articles.select("article_code", "group_code", "updated_at"))
            .select(F.col("article_code").alias("item_code"), "group_code"))


def with_current_group(cells: DataFrame, articles: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``item_group`` to cells keyed by ``item_code`` (null when unknown).

    The article join comes first and the group names after it: the planner
    then sizes the article side from the article table alone (a join's size
    estimate multiplies its inputs) and broadcasts it when it is small.
    """
    return (cells.join(current_codes(articles), "item_code", "left")
            .join(_group_names(groups), "group_code", "left").drop("group_code"))


def version_history(articles: DataFrame) -> DataFrame:
    """Validity intervals of each article's distinct versions."""
    versions = latest_per_time(articles)
    w = Window.partitionBy("article_code").orderBy("updated_at")
    return (versions.withColumn("valid_to", F.lead("updated_at").over(w))
            .select("article_code", F.col("updated_at").alias("valid_from"), "valid_to", "group_code",
                    "is_active", F.col("valid_to").isNull().alias("is_current")))


def latest_per_time(articles: DataFrame) -> DataFrame:
    """One row per distinct (article_code, updated_at); copies collapse."""
    return articles.dropDuplicates(["article_code", "updated_at"])


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def group_intervals(articles: DataFrame) -> DataFrame:
    """(item_code, _from, _to, group_code): each version's validity in epoch
    microseconds (``_to`` null while current)."""
    return (version_history(articles)
            .select(F.col("article_code").alias("item_code"), _micros("valid_from").alias("_from"),
                    _micros("valid_to").alias("_to"), "group_code"))


def split_months(articles: DataFrame) -> DataFrame:
    """(item_code, year, month) of every UTC month in which an article's
    version changes after the month has begun.

    Versions do not overlap, so the group valid at the start of any other
    month holds for that whole month.  There is at most one such month per
    version, so the list has the size of the article history, not of the log.
    """
    t = F.col("updated_at")
    inside = _micros("updated_at") != micros_at_day(utc_month_start(t))
    return (latest_per_time(articles).where(inside)
            .select(F.col("article_code").alias("item_code"), utc_year(t).alias("year"), utc_month(t).alias("month"))
            .distinct())


def as_of_counts(usable: DataFrame, articles: DataFrame, groups: DataFrame) -> DataFrame:
    """Usages per (site, year, month, item_code, item_group), the group being
    the one valid when each usage happened.

    Cells are counted first, in the usual skew-safe way, and a cell in a month
    without a version change takes the group valid at the month's start: a
    join of cells, not records, with the versions of their article.  Only the
    records of the few months in which a version changes are matched one by
    one against the versions valid at their use time, after a map-side filter
    against the short list of such months.  Records outside those months are
    never shuffled by article, so a hot article costs no more than any other.
    """
    cell = ["site_code", "year", "month", "item_code"]
    split = split_months(articles)
    tasks = tasks_for(usable)
    counts = count_records(usable, cell, tasks)
    start = micros_at_day(F.make_date(F.col("year"), F.col("month"), F.lit(1)))
    month = ["item_code", "year", "month"]
    records = usable.select(*cell, "record_id", "used_at")
    if tasks:  # the list of months may be too long to broadcast: both joins then get as many tasks as the log needs
        steady = spread(counts, tasks, *month).join(split, month, "left_anti")
        sliced = split.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(MONTH_SLICES - 1))))
        records = records.withColumn("_slice", F.pmod(F.xxhash64("record_id"), F.lit(MONTH_SLICES)).cast("int"))
        moving = spread(records, tasks, *month, "_slice").join(sliced, [*month, "_slice"], "left_semi").drop("_slice")
    else:
        steady, moving = counts.join(split, month, "left_anti"), records.join(split, month, "left_semi")
    steady = steady.withColumn("_at", start).alias("c")
    moving = moving.withColumn("_at", _micros("used_at")).alias("c")

    def valid_group(rows: DataFrame) -> DataFrame:
        """``rows`` (aliased c) with ``group_code`` of the version valid at ``_at``."""
        rows = spread(rows, tasks, "item_code").alias("c") if tasks else rows
        v = group_intervals(articles).alias("v")
        cond = [F.col("c.item_code") == F.col("v.item_code"), F.col("v._from") <= F.col("c._at"),
                F.col("v._to").isNull() | (F.col("v._to") > F.col("c._at"))]
        return rows.join(v, cond, "left").select("c.*", F.col("v.group_code").alias("group_code"))

    steady = valid_group(steady).select(*cell, "group_code", "usages")
    moving = (valid_group(moving).groupBy(*cell, "group_code")
              .agg(F.count_distinct("record_id").alias("usages")))
    # group names last, on counted rows, so the planner sizes the joins above correctly
    named = steady.unionByName(moving).join(_group_names(groups), "group_code", "left")
    named = spread(named, tasks, *cell) if tasks else named
    # group codes without a name, or with the same one, are one group
    return named.groupBy(*cell, "item_group").agg(F.sum("usages").alias("usages"))


def late_flag(days: int = 0):
    """True when a record arrived at or after its month's close plus ``days``."""
    close = F.date_add(F.add_months(utc_month_start("used_at"), 1), int(days))
    return F.unix_micros(F.col("ingested_at")) >= micros_at_day(close)
