"""Reports straight from the raw usage log and the article master.

The log is counted once per cell (site, UTC year and month, trimmed article
code) with distinct record ids, and every report starts from those cells.
Top-N steps use ``row_number`` followed by a filter, which Spark runs as a
limit on each map partition before the shuffle, so a hot article or site
never reaches one task whole.  Ties are broken by article code in code point
order, so results are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.columns import utc_month, utc_year
from stockpulse.operators.ranking import top_rows
from stockpulse.operators.reshape import series_grid, with_intensity
from stockpulse.operators.usage import (CELL, as_of_counts, count_usages, late_flag, latest_per_time,
                                        latest_versions, record_slice, spread, tasks_for, usable_records, version_history,
                                        with_current_group)
from stockpulse.params import check_group_n, check_month_n
from stockpulse.sources.tables import read_table

DEFAULT_N = 5


def by_count():
    """Count descending, then item_code ascending (code point order for codes)."""
    return [F.col("usages").desc(), F.col("item_code").asc()]


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "usage_records"), read_table(spark, data_dir, "articles"),
            read_table(spark, data_dir, "article_groups"))


# ---------------------------------------------------------------- DataFrame functions

def usage_cells(records: DataFrame, articles: DataFrame, groups: DataFrame) -> DataFrame:
    """Usages per (site, year, article, month) with the article's current group."""
    cells = count_usages(records)
    return with_current_group(cells, articles, groups).select(
        "site_code", "year", "item_group", "item_code", "month", "usages")


def site_month_top(cells: DataFrame, top_n: int) -> DataFrame:
    """The N most used articles of each site and month.

    The ranking ignores groups, so ``cells`` need no ``item_group``: callers
    attach it to the kept rows only, at most N per site and month.
    """
    kept = top_rows(cells, ["site_code", "year", "month"], top_n, order=by_count())
    return kept.select("site_code", "year", "month", F.col("rank").cast("int").alias("rank"),
                       "item_code", "usages")


def site_group_top(cells: DataFrame, top_n: int) -> DataFrame:
    """The N most used articles of each site, group and month (grouped articles only)."""
    kept = top_rows(cells.where(F.col("item_group").isNotNull()),
                    ["site_code", "year", "item_group", "month"], top_n, order=by_count())
    return kept.select("site_code", "year", "item_group", "month", F.col("rank").cast("int").alias("rank"),
                       "item_code", "usages")


def company_cells(records: DataFrame, articles: DataFrame, groups: DataFrame) -> DataFrame:
    cells = count_usages(records, ["year", "month", "item_code"])
    return with_current_group(cells, articles, groups)


def twelve_month_cells(kept: DataFrame, owner_keys: list[str], item_col: str = "item_code") -> DataFrame:
    """Every kept article of an owner gets months 1-12; value is its kept count or 0."""
    per_item = kept.groupBy(*owner_keys, item_col).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "usages"))).alias("_vals"))
    cells = per_item.select(*owner_keys, item_col, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
                            "_vals")
    cells = cells.select(*owner_keys, item_col, F.col("month").cast("int").alias("month"),
                         F.coalesce(F.col("_vals")[F.col("month")], F.lit(0)).cast("double").alias("value"))
    return with_intensity(cells, owner_keys)


def orphan_cells(records: DataFrame, articles: DataFrame) -> DataFrame:
    known = articles.select(F.col("article_code").alias("item_code")).distinct()
    cells = count_usages(records, ["site_code", "year", "month", "item_code"])
    return cells.join(known, "item_code", "left_anti").select("site_code", "year", "month", "item_code", "usages")


def lateness(records: DataFrame) -> DataFrame:
    """Distinct and late records per site and month of use, with the longest delay.

    Records are first reduced to one row per (site, month, record id), spread
    by the record id, so that the counts per month are plain partial sums.
    """
    month = ["site_code", "year", "month"]
    rec = records.where(F.col("used_at").isNotNull())
    late = late_flag(0)
    delay_days = F.floor((F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("used_at")))
                         / F.lit(86_400_000_000)).cast("int")
    rec = rec.select("site_code", "record_id", utc_year("used_at").alias("year"),
                     utc_month("used_at").alias("month"), late.cast("int").alias("_late"),
                     F.when(late, delay_days).alias("_delay"))
    per_record = rec.groupBy(*month, "record_id").agg(F.max("_late").alias("_late"), F.max("_delay").alias("_delay"))
    return per_record.groupBy(*month).agg(
        F.count(F.lit(1)).alias("records"), F.sum("_late").cast("long").alias("late"),
        F.max("_delay").alias("max_delay_days"))


def counts_at_close(records: DataFrame, days: int = 5) -> DataFrame:
    """Each cell's count as known at month close plus ``days``, and its final count.

    One row per (cell, record id) first, so both counts are sums over it,
    taken per slice of a cell and then added up, as in ``count_usages``.
    """
    tasks, part = tasks_for(records), [*CELL, "_slice"]
    rec = usable_records(records).select(*CELL, "record_id", (~late_flag(days)).cast("int").alias("_on_time"),
                                         record_slice().alias("_slice"))
    per_record = spread(rec, tasks, *part).groupBy(*part, "record_id").agg(F.max("_on_time").alias("_on_time"))
    slices = per_record.groupBy(*part).agg(F.sum("_on_time").alias("at_close"), F.count(F.lit(1)).alias("final"))
    return spread(slices, tasks, *CELL).groupBy(*CELL).agg(
        F.sum("at_close").cast("long").alias("at_close"), F.sum("final").alias("final"))


def restated_cells(records: DataFrame, days: int = 5) -> DataFrame:
    """Cells whose count at month close plus ``days`` differs from the final count."""
    counts = counts_at_close(records, days)
    return counts.where(F.col("at_close") != F.col("final")).select(
        "site_code", "year", "item_code", "month", "at_close", "final")


def as_of_cells(records: DataFrame, articles: DataFrame, groups: DataFrame) -> DataFrame:
    return as_of_counts(usable_records(records), articles, groups).select(
        "site_code", "year", "month", "item_code", "item_group", "usages")


def duplicate_records(records: DataFrame) -> DataFrame:
    """Record ids delivered more than once, and whether all copies are equal.

    The ids are counted first; only the rows of repeated ones are compared.
    """
    copies = records.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    variants = records.join(copies.select("record_id"), "record_id", "left_semi").select(*records.columns).distinct() \
        .groupBy("record_id").agg((F.count(F.lit(1)) == 1).alias("identical"))
    return copies.join(variants, "record_id").select("record_id", "copies", "identical")


def current_article_table(articles: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per article code: its latest version, group name and version count."""
    names = F.broadcast(groups.select("group_code", "group_name"))
    versions = latest_per_time(articles).groupBy("article_code").agg(F.count(F.lit(1)).alias("versions"))
    current = latest_versions(articles).join(versions, "article_code").join(names, "group_code", "left")
    return current.select("article_code", "group_code", "group_name", "article_name", "unit", "description",
                          "is_active", "updated_at", "versions")


def heavy_hitters(records: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Articles holding at least ``phi`` of a site's month, with estimated counts.

    A frequent-items sketch per site and month tracks some 3 / ``eps`` articles,
    however many there are, and merges across tasks. It never counts an article
    below its true count, and at most ``eps`` of the month's total above it.
    """
    if not 0 < eps < phi / 2 <= 0.5:
        raise ValueError("need 0 < eps < phi / 2 and phi <= 1")
    month = ["site_code", "year", "month"]
    most, tracked = math.ceil(1 / (phi - eps)), math.ceil(3 / eps)
    found = usable_records(records).groupBy(*month).agg(
        F.count(F.lit(1)).alias("_total"), F.call_function("approx_top_k", "item_code", F.lit(most), F.lit(tracked)).alias("_top"))
    return found.select(*month, "_total", F.inline("_top")).where(F.col("count") >= F.lit(phi) * F.col("_total")).select(
        *month, F.col("item").alias("item_code"), F.col("count").alias("est"))


def distinct_users(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per site, month and article, from HLL sketches.

    Each cell keeps a DataSketches HLL sketch of at most 2^lg_k registers
    (8 KiB at the default), merged across map tasks before the shuffle.
    Small cells stay in the sketch's sparse mode, where the estimate is
    practically exact; dense sketches have a relative standard error of
    about 1.04 / sqrt(2^lg_k), 0.8% at the default.
    """
    rec = usable_records(records).where(F.col("user_ref").isNotNull())
    return rec.groupBy("site_code", "year", "month", "item_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_ref", lg_k)).cast("double").alias("users"))


def usage_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of the per-article monthly counts."""
    q = F.percentile_approx("usages", [0.5, 0.9, 0.99], accuracy)
    out = cells.groupBy("site_code", "year", "month").agg(F.count(F.lit(1)).alias("articles"), q.alias("_q"))
    return out.select("site_code", "year", "month", "articles",
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- entry points

def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage table the reports rank: distinct records per site, year, article and month."""
    return usage_cells(*_inputs(spark, data_dir))


def records_monthly_top(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """The N most used articles of every site and month, from the raw log."""
    check_month_n(top_n)
    records, articles, groups = _inputs(spark, data_dir)
    kept = site_month_top(count_usages(records), top_n)
    return with_current_group(kept, articles, groups).select(
        "site_code", "year", "month", "rank", "item_group", "item_code", "usages")


def records_group_top(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """The N most used articles of every site, group and month, from the raw log."""
    check_group_n(top_n)
    return site_group_top(usage_cells(*_inputs(spark, data_dir)), top_n)


def records_heatmap_cells(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """Twelve-month heatmap cells per site, year and group from the log's group top N."""
    check_group_n(top_n)
    kept = site_group_top(usage_cells(*_inputs(spark, data_dir)), top_n)
    return twelve_month_cells(kept, ["site_code", "year", "item_group"])


def records_trend_series(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """Zero-filled monthly series per site and year for every article in a monthly top N."""
    check_month_n(top_n)
    kept = site_month_top(count_usages(read_table(spark, data_dir, "usage_records")), top_n)
    return series_grid(kept, ["site_code", "year"]).select("site_code", "year", "month", "item_code", "usages")


def company_monthly_top(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """The N most used articles of each month over all sites together."""
    check_month_n(top_n)
    records, articles, groups = _inputs(spark, data_dir)
    cells = count_usages(records, ["year", "month", "item_code"])
    kept = top_rows(cells, ["year", "month"], top_n, order=by_count())
    return with_current_group(kept, articles, groups).select(
        "year", "month", "rank", "item_code", "item_group", "usages")


def company_group_top(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """The N most used articles of each group and month over all sites together."""
    check_group_n(top_n)
    cells = company_cells(*_inputs(spark, data_dir)).where(F.col("item_group").isNotNull())
    kept = top_rows(cells, ["year", "item_group", "month"], top_n, order=by_count())
    return kept.select("year", "item_group", "month", "rank", "item_code", "usages")


def orphan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of article codes the article master does not know."""
    records, articles, _ = _inputs(spark, data_dir)
    return orphan_cells(records, articles)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after their month of use had closed, per site and month."""
    return lateness(read_table(spark, data_dir, "usage_records"))


def usage_restatement(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Counts as known at month close plus ``days`` against the final counts."""
    return restated_cells(read_table(spark, data_dir, "usage_records"), days)


def article_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each article version with its group."""
    return version_history(read_table(spark, data_dir, "articles"))


def monthly_usage_as_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usages under the group valid when each usage happened."""
    return as_of_cells(*_inputs(spark, data_dir))


def record_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage records delivered more than once."""
    return duplicate_records(read_table(spark, data_dir, "usage_records"))


def approx_top_articles(spark: SparkSession, data_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter articles per site and month."""
    return heavy_hitters(read_table(spark, data_dir, "usage_records"), phi, eps)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per site, month and article."""
    return distinct_users(read_table(spark, data_dir, "usage_records"))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of per-article monthly usage counts per site and month."""
    return usage_quantiles(count_usages(read_table(spark, data_dir, "usage_records")))


# ================================================================ SQL statements of the results
# DuckDB dialect, session time zone UTC, N = 5.

_USABLE = """usable AS (
  SELECT record_id, site_code, trim(article_code) AS item_code, used_at, ingested_at, user_ref,
         CAST(year(used_at) AS INTEGER) AS year, CAST(month(used_at) AS INTEGER) AS month
  FROM usage_records WHERE used_at IS NOT NULL AND trim(article_code) <> '')"""
_CURRENT = """cur AS (
  SELECT a.article_code AS item_code, g.group_name AS item_group
  FROM (SELECT article_code, group_code, row_number() OVER (PARTITION BY article_code ORDER BY updated_at DESC) AS v
        FROM articles) a
  LEFT JOIN article_groups g ON g.group_code = a.group_code WHERE a.v = 1)"""
RECORD_CELLS_CTE = f"""{_USABLE}, {_CURRENT},
cells AS (
  SELECT c.site_code, c.year, cur.item_group, c.item_code, c.month, c.usages
  FROM (SELECT site_code, year, item_code, month, count(DISTINCT record_id) AS usages FROM usable GROUP BY ALL) c
  LEFT JOIN cur USING (item_code))"""

MONTHLY_USAGE_SQL = f"WITH {RECORD_CELLS_CTE} SELECT * FROM cells"

RECORDS_MONTHLY_TOP_SQL = f"""WITH {RECORD_CELLS_CTE}
SELECT * FROM (
  SELECT site_code, year, month,
         CAST(row_number() OVER (PARTITION BY site_code, year, month ORDER BY usages DESC, item_code) AS INTEGER) AS rank,
         item_group, item_code, usages FROM cells) WHERE rank <= 5"""

RECORDS_GROUP_TOP_SQL = f"""WITH {RECORD_CELLS_CTE}
SELECT * FROM (
  SELECT site_code, year, item_group, month,
         CAST(row_number() OVER (PARTITION BY site_code, year, item_group, month
                                 ORDER BY usages DESC, item_code) AS INTEGER) AS rank,
         item_code, usages FROM cells WHERE item_group IS NOT NULL) WHERE rank <= 5"""

RECORDS_HEATMAP_CELLS_SQL = f"""WITH {RECORD_CELLS_CTE},
kept AS (
  SELECT * FROM (
    SELECT site_code, year, item_group, month, item_code, usages,
           row_number() OVER (PARTITION BY site_code, year, item_group, month ORDER BY usages DESC, item_code) AS rank
    FROM cells WHERE item_group IS NOT NULL) WHERE rank <= 5),
grid AS (
  SELECT i.site_code, i.year, i.item_group, i.item_code, CAST(m AS INTEGER) AS month,
         CAST(coalesce(k.usages, 0) AS DOUBLE) AS value
  FROM (SELECT DISTINCT site_code, year, item_group, item_code FROM kept) i
  CROSS JOIN range(1, 13) t(m)
  LEFT JOIN kept k ON k.site_code = i.site_code AND k.year = i.year AND k.item_group = i.item_group
                  AND k.item_code = i.item_code AND k.month = m)
SELECT *, CAST(CAST(value AS BIGINT) AS VARCHAR) AS label,
       CASE WHEN max(value) OVER g = min(value) OVER g THEN 0.0
            ELSE (value - min(value) OVER g) / (max(value) OVER g - min(value) OVER g) END AS intensity
FROM grid WINDOW g AS (PARTITION BY site_code, year, item_group)"""

RECORDS_TREND_SERIES_SQL = f"""WITH {RECORD_CELLS_CTE},
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY site_code, year, month ORDER BY usages DESC, item_code) AS rank
  FROM cells) WHERE rank <= 5)
SELECT m.site_code, m.year, m.month, a.item_code, coalesce(k.usages, 0) AS usages
FROM (SELECT DISTINCT site_code, year, month FROM kept) m
JOIN (SELECT DISTINCT site_code, year, item_code FROM kept) a USING (site_code, year)
LEFT JOIN kept k ON k.site_code = m.site_code AND k.year = m.year AND k.month = m.month
                AND k.item_code = a.item_code"""

_COMPANY = f"""{_USABLE}, {_CURRENT},
cc AS (SELECT c.year, c.month, c.item_code, cur.item_group, c.usages
       FROM (SELECT year, month, item_code, count(DISTINCT record_id) AS usages FROM usable GROUP BY ALL) c
       LEFT JOIN cur USING (item_code))"""

COMPANY_MONTHLY_TOP_SQL = f"""WITH {_COMPANY}
SELECT * FROM (
  SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month ORDER BY usages DESC, item_code) AS INTEGER) AS rank,
         item_code, item_group, usages FROM cc) WHERE rank <= 5"""

COMPANY_GROUP_TOP_SQL = f"""WITH {_COMPANY}
SELECT * FROM (
  SELECT year, item_group, month,
         CAST(row_number() OVER (PARTITION BY year, item_group, month ORDER BY usages DESC, item_code) AS INTEGER) AS rank,
         item_code, usages FROM cc WHERE item_group IS NOT NULL) WHERE rank <= 5"""

ORPHAN_USAGE_SQL = f"""WITH {_USABLE}
SELECT site_code, year, month, item_code, count(DISTINCT record_id) AS usages FROM usable
WHERE item_code NOT IN (SELECT article_code FROM articles WHERE article_code IS NOT NULL)
GROUP BY ALL"""

LATE_RECORDS_SQL = """WITH r AS (
  SELECT record_id, site_code, CAST(year(used_at) AS INTEGER) AS year, CAST(month(used_at) AS INTEGER) AS month,
         ingested_at >= date_trunc('month', used_at) + INTERVAL 1 MONTH AS late,
         CAST(floor((epoch_us(ingested_at) - epoch_us(used_at)) / 86400000000.0) AS INTEGER) AS delay
  FROM usage_records WHERE used_at IS NOT NULL)
SELECT site_code, year, month, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (WHERE late) AS late,
       max(delay) FILTER (WHERE late) AS max_delay_days
FROM r GROUP BY ALL"""

USAGE_RESTATEMENT_SQL = f"""WITH {_USABLE},
c AS (SELECT site_code, year, item_code, month,
        count(DISTINCT record_id) FILTER (
          WHERE ingested_at < date_trunc('month', used_at) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS at_close,
        count(DISTINCT record_id) AS final
      FROM usable GROUP BY ALL)
SELECT * FROM c WHERE at_close <> final"""

ARTICLE_GROUP_HISTORY_SQL = """WITH v AS (SELECT DISTINCT * FROM articles)
SELECT article_code, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY article_code ORDER BY updated_at) AS valid_to,
       group_code, is_active,
       lead(updated_at) OVER (PARTITION BY article_code ORDER BY updated_at) IS NULL AS is_current
FROM v"""

MONTHLY_USAGE_AS_OF_GROUP_SQL = f"""WITH {_USABLE},
v AS (SELECT DISTINCT article_code, updated_at, group_code FROM articles),
pick AS (
  SELECT u.record_id, u.site_code, u.year, u.month, u.item_code,
         arg_max({{'g': v.group_code}}, v.updated_at).g AS group_code, count(v.updated_at) AS nv
  FROM usable u LEFT JOIN v ON v.article_code = u.item_code AND v.updated_at <= u.used_at
  GROUP BY u.record_id, u.site_code, u.year, u.month, u.item_code, u.used_at)
SELECT p.site_code, p.year, p.month, p.item_code, g.group_name AS item_group, count(DISTINCT p.record_id) AS usages
FROM pick p LEFT JOIN article_groups g ON g.group_code = p.group_code
GROUP BY ALL"""

RECORD_DUPLICATES_SQL = """SELECT record_id, count(*) AS copies,
  count(DISTINCT (record_id, used_at, ingested_at, article_code, site_code, user_ref, channel, comment)) = 1 AS identical
FROM usage_records GROUP BY record_id HAVING count(*) > 1"""

ARTICLE_MASTER_MERGE_SQL = """WITH v AS (SELECT DISTINCT * FROM articles),
r AS (SELECT *, row_number() OVER (PARTITION BY article_code ORDER BY updated_at DESC) AS k,
             count(*) OVER (PARTITION BY article_code) AS versions FROM v)
SELECT r.article_code, r.group_code, g.group_name, r.article_name, r.unit, r.description, r.is_active,
       r.updated_at, r.versions
FROM r LEFT JOIN article_groups g ON g.group_code = r.group_code WHERE k = 1"""

APPROX_DISTINCT_USERS_SQL = f"""WITH {_USABLE}
SELECT site_code, year, month, item_code, CAST(count(DISTINCT user_ref) AS DOUBLE) AS users
FROM usable WHERE user_ref IS NOT NULL GROUP BY ALL"""

APPROX_TOP_ARTICLES_SQL = f"""WITH {_USABLE},
c AS (SELECT site_code, year, month, item_code, count(*) AS est FROM usable GROUP BY ALL),
t AS (SELECT *, sum(est) OVER (PARTITION BY site_code, year, month) AS total FROM c)
SELECT site_code, year, month, item_code, est FROM t WHERE est >= CAST(0.01 AS DOUBLE) * total"""
