"""What the usage log shows about lists, sheets and the article master that others work with."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import clean_code, nan_to_null, utc_date
from stockpulse.operators.ranking import top_rows
from stockpulse.operators.usage import CELL, count_usages, latest_versions, usable_records
from stockpulse.params import check_month_n
from stockpulse.plans.jobs import job_folder
from stockpulse.plans.record_reports import DEFAULT_N, counts_at_close
from stockpulse.session import checkpoint_root
from stockpulse.sources.tables import read_table

MONTH = ["site_code", "year", "month"]


# ---------------------------------------------------------------- lists that late records changed

def changed_lists(records: DataFrame, top_n: int, days: int) -> DataFrame:
    """The monthly top-N lists that records arriving after month close have changed.

    Both lists of such a site and month, as published ``days`` after its end
    and as of now, with one row per article in either. A list counts as changed
    when a rank holds another article, not when only counts moved.
    """
    counts = counts_at_close(records, days)

    def ranked(count: str, rank: str, usages: str) -> DataFrame:
        order = [F.col(count).desc(), F.col("item_code").asc()]
        return top_rows(counts.where(F.col(count) > 0), MONTH, top_n, rank_col=rank, order=order).select(
            *CELL, F.col(rank).cast("int").alias(rank), F.col(count).alias(usages))

    published = ranked("at_close", "published_rank", "published_usages")
    current = ranked("final", "current_rank", "current_usages")
    both = published.unionByName(current, allowMissingColumns=True).groupBy(*CELL).agg(
        *[F.max(c).alias(c) for c in ("published_rank", "published_usages", "current_rank", "current_usages")])
    moved = ~F.col("published_rank").eqNullSafe(F.col("current_rank"))
    return both.withColumn("_changed", F.max(moved).over(Window.partitionBy(*MONTH))).where("_changed").select(
        *MONTH, "item_code", "published_rank", "published_usages", "current_rank", "current_usages")


def reissue(lists: DataFrame, folder: str) -> DataFrame:
    """Store the current list of each site and month in ``lists`` and return those that were written.

    Every list has a folder of its own below ``folder``. A list that is stored
    as it should be is not written again, so its file stays as it is.
    """
    spark = lists.sparkSession
    current = lists.where("current_rank is not null").select(
        *MONTH, F.col("current_rank").alias("rank"), "item_code", F.col("current_usages").alias("usages"))

    def whole(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*MONTH).agg(F.sort_array(F.collect_list(F.struct("rank", "item_code", "usages"))).alias("list"))

    wanted = whole(current)
    try:
        stored = whole(spark.read.schema(current.schema).parquet(folder))
        wanted = wanted.join(stored, [*MONTH, "list"], "left_anti")
    except AnalysisException:  # no list was reissued yet
        pass
    checkpoint_root(spark)
    wanted = wanted.select(*MONTH, F.inline("list")).checkpoint()  # the folder that it reads is written next
    wanted.repartition(*MONTH).sortWithinPartitions(*MONTH, "rank").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(folder)
    return wanted


def monthly_top_reissue_job(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N, days: int = 5,
                            out_dir: str | None = None) -> DataFrame:
    """Reissue the monthly top-N lists that late records changed, beside the lists first published.

    The lists themselves are stored below ``lists``; see ``reissue``.
    """
    check_month_n(top_n)
    out = job_folder(spark, out_dir, "monthly_top_reissue")
    lists = changed_lists(read_table(spark, data_dir, "usage_records"), top_n, days)
    lists.write.mode("overwrite").parquet(f"{out}/comparison")
    lists = spark.read.schema(lists.schema).parquet(f"{out}/comparison")
    reissue(lists, f"{out}/lists")
    return lists


# ---------------------------------------------------------------- sheets and article master against the log

def cell_differences(sheets: DataFrame, records: DataFrame) -> DataFrame:
    """The cells (site, year, article, month) in which usage sheets and the log disagree.

    Both sides are counted per cell and then added up together, so a cell that
    only one of them has is compared with 0.
    """
    rows = sheets.withColumn("item_code", clean_code("item_code")).withColumn("usages", nan_to_null("usages")) \
        .where("month is not null and item_code is not null and usages is not null")
    in_sheets = rows.groupBy(*CELL).agg(F.sum("usages").alias("sheet_usages"), F.count("*").alias("sheet_rows"))
    in_log = count_usages(records).select(*CELL, F.col("usages").alias("log_usages"))
    names = ["sheet_usages", "sheet_rows", "log_usages"]
    both = in_sheets.unionByName(in_log, allowMissingColumns=True).groupBy(*CELL).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return both.withColumn("difference", F.col("sheet_usages") - F.col("log_usages")).where(F.abs("difference") > 1e-6) \
        .select(*CELL, *names, "difference")


def sheet_vs_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage sheet cells whose count differs from that of the usage log."""
    return cell_differences(read_table(spark, data_dir, "usage_sheets"), read_table(spark, data_dir, "usage_records"))


def listing_conflicts(articles: DataFrame, records: DataFrame, since: Column) -> DataFrame:
    """Active articles without a use from ``since`` on, and inactive ones used since they were delisted.

    Uses are counted per article and second first, so that a popular article
    does not bring each of its records to the join.
    """
    current = latest_versions(articles.select("article_code", "is_active", "updated_at")).select(
        "article_code", "is_active", F.when(F.col("is_active"), since).otherwise(F.col("updated_at")).alias("since"))
    uses = usable_records(records).groupBy(F.col("item_code").alias("article_code"), "used_at").agg(
        F.count_distinct("record_id").alias("n"))
    counted = uses.join(current.select("article_code", "since"), "article_code").groupBy("article_code").agg(
        F.sum(F.when(F.col("used_at") >= F.col("since"), F.col("n"))).alias("usages"), F.max("used_at").alias("last_used_at"))
    found = current.join(counted, "article_code", "left").withColumn("usages", F.coalesce("usages", F.lit(0)))
    status = F.when(F.col("is_active") & (F.col("usages") == 0), "unused") \
        .when(~F.col("is_active") & (F.col("usages") > 0), "still_used")
    return found.withColumn("status", status).where("status is not null").select(
        "article_code", "status", "since", "usages", "last_used_at")


def article_listing_review(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Listed articles that nobody takes any more, and delisted ones that are still taken.

    ``since`` defaults to 365 days before the latest record arrived.
    """
    records = read_table(spark, data_dir, "usage_records")
    if since is None:
        latest = records.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        start = F.timestamp_micros(F.lit(latest).cast("long") - 365 * 86_400_000_000)
    else:
        start = F.lit(since)
    return listing_conflicts(read_table(spark, data_dir, "articles"), records, start)


def used_together(records: DataFrame) -> DataFrame:
    """Pairs of articles that one person took at one site on one day, over all sites.

    ``lift`` compares the days with both to what chance would give. Pairs are
    formed within a person's day only, from its distinct articles.
    """
    basket = ["site_code", "user_ref", "day"]
    taken = usable_records(records).where("user_ref <> ''").withColumn("day", utc_date("used_at")) \
        .groupBy(*basket).agg(F.array_sort(F.collect_set("item_code")).alias("items"))
    single = taken.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("baskets"))
    later = taken.select("items", F.posexplode("items").alias("at", "item_a")).select(
        "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    pairs = later.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    total = F.lit(taken.count())
    a, b = (single.select(F.col("item").alias(f"item_{side}"), F.col("baskets").alias(f"baskets_{side}")) for side in "ab")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b",
        (F.col("together") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def articles_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which articles the same person takes on the same day."""
    return used_together(read_table(spark, data_dir, "usage_records"))


# ================================================================ SQL statements of the results
# DuckDB dialect, session time zone UTC, N = 5, published 5 days after month end.

_USABLE = """usable AS (
  SELECT record_id, site_code, CAST(year(used_at) AS INTEGER) AS year, CAST(month(used_at) AS INTEGER) AS month,
         trim(article_code) AS item_code, used_at, user_ref,
         ingested_at < date_trunc('month', used_at) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS on_time
  FROM usage_records WHERE used_at IS NOT NULL AND trim(article_code) <> '')"""

MONTHLY_TOP_REISSUE_SQL = f"""WITH {_USABLE},
published AS (
  SELECT site_code, year, month, item_code, count(DISTINCT record_id) AS usages,
         row_number() OVER (PARTITION BY site_code, year, month ORDER BY count(DISTINCT record_id) DESC, item_code) AS rank
  FROM usable WHERE on_time GROUP BY site_code, year, month, item_code QUALIFY rank <= 5),
latest AS (
  SELECT site_code, year, month, item_code, count(DISTINCT record_id) AS usages,
         row_number() OVER (PARTITION BY site_code, year, month ORDER BY count(DISTINCT record_id) DESC, item_code) AS rank
  FROM usable GROUP BY site_code, year, month, item_code QUALIFY rank <= 5)
SELECT site_code, year, month, item_code, CAST(p.rank AS INTEGER) AS published_rank, p.usages AS published_usages,
       CAST(l.rank AS INTEGER) AS current_rank, l.usages AS current_usages
FROM published p FULL JOIN latest l USING (site_code, year, month, item_code)
QUALIFY bool_or(p.rank IS DISTINCT FROM l.rank) OVER (PARTITION BY site_code, year, month)"""

SHEET_VS_LOG_SQL = f"""WITH {_USABLE},
sheet AS (
  SELECT site_code, year, trim(item_code) AS item_code, month, sum(usages) AS sheet_usages, count(*) AS sheet_rows
  FROM usage_sheets WHERE month IS NOT NULL AND trim(item_code) <> '' AND usages IS NOT NULL AND NOT isnan(usages) GROUP BY ALL),
log AS (SELECT site_code, year, item_code, month, count(DISTINCT record_id) AS log_usages FROM usable GROUP BY ALL)
SELECT site_code, year, item_code, month, coalesce(sheet_usages, 0.0) AS sheet_usages, coalesce(sheet_rows, 0) AS sheet_rows,
       coalesce(log_usages, 0) AS log_usages, coalesce(sheet_usages, 0.0) - coalesce(log_usages, 0) AS difference
FROM sheet FULL JOIN log USING (site_code, year, item_code, month)
WHERE abs(coalesce(sheet_usages, 0.0) - coalesce(log_usages, 0)) > 0.000001"""

ARTICLE_LISTING_SQL = """WITH s AS (SELECT max(ingested_at) - INTERVAL 365 DAY AS start FROM usage_records),
cur AS (
  SELECT DISTINCT article_code, is_active, CASE WHEN is_active THEN s.start ELSE updated_at END AS since
  FROM articles, s QUALIFY rank() OVER (PARTITION BY article_code ORDER BY updated_at DESC) = 1),
used AS (SELECT DISTINCT record_id, trim(article_code) AS article_code, used_at FROM usage_records WHERE used_at IS NOT NULL),
counted AS (
  SELECT article_code, is_active, since, count(CASE WHEN used_at >= since THEN 1 END) AS usages, max(used_at) AS last_used_at
  FROM cur LEFT JOIN used USING (article_code) GROUP BY ALL)
SELECT article_code, CASE WHEN is_active THEN 'unused' ELSE 'still_used' END AS status, since, usages, last_used_at
FROM counted WHERE is_active = (usages = 0)"""

ARTICLES_USED_TOGETHER_SQL = f"""WITH {_USABLE},
b AS (SELECT DISTINCT site_code, user_ref, CAST(used_at AS DATE) AS day, item_code FROM usable WHERE user_ref <> ''),
one AS (SELECT item_code, count(*) AS n FROM b GROUP BY ALL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT site_code, user_ref, day FROM b)),
two AS (
  SELECT x.item_code AS item_a, y.item_code AS item_b, count(*) AS together
  FROM b x JOIN b y ON x.site_code = y.site_code AND x.user_ref = y.user_ref AND x.day = y.day AND x.item_code < y.item_code
  GROUP BY ALL)
SELECT item_a, item_b, together, p.n AS baskets_a, q.n AS baskets_b,
       CAST(together AS DOUBLE) * total.n / (CAST(p.n AS DOUBLE) * q.n) AS lift
FROM two JOIN one p ON p.item_code = item_a JOIN one q ON q.item_code = item_b, total"""
