"""Reports over prepared usage sheets (one workbook = one site and year).

Each workbook is ranked on its own.  Every report comes in two forms:

* a DataFrame function taking the ``usage_sheets`` rows (``*_rows`` or a
  descriptive name), usable inside larger jobs, and
* an entry point ``name(spark, data_dir, ...)`` that loads the table from a
  data folder.  When ``year`` is omitted the earliest year with workbooks is
  used; N defaults to 5.

The ``*_SQL`` constants state the same results in plain SQL over the input
tables (DuckDB dialect, default parameters) and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import nan_to_null
from stockpulse.functions.labels import TAB_MAX, file_safe, sheet_base
from stockpulse.operators.ranking import drop_failed_workbooks, number_rows, top_rows, usable_rows
from stockpulse.operators.reshape import (padded_cells, repeated_cells, series_grid, series_matrix, wide_month_matrix,
                                          with_intensity)
from stockpulse.operators.usage import tasks_for
from stockpulse.params import check_group_n, check_month_n, check_share, check_year
from stockpulse.sources.tables import SHEET_COLUMNS, resolve_year, select_year, usage_sheets

DEFAULT_N = 5
WB = "workbook_id"


# ---------------------------------------------------------------- selections

def year_rows(sheets: DataFrame, year: int) -> DataFrame:
    """Every sheet row of ``year``, unchanged; fails for a bad or empty year."""
    return select_year(sheets, year)


def rows_with_keys(sheets: DataFrame, year: int) -> DataFrame:
    """Rows of ``year`` whose month is present, plus ``in_groups`` (group present)."""
    return (select_year(sheets, year).where(F.col("month").isNotNull())
            .withColumn("usages", nan_to_null("usages"))
            .withColumn("in_groups", F.col("item_group").isNotNull()))


def group_order(sheets: DataFrame, year: int) -> DataFrame:
    """Each workbook's non-null groups in ascending code point order, with the
    number of their rows that have a month."""
    rows = select_year(sheets, year).where(F.col("item_group").isNotNull())
    groups = rows.groupBy(WB, "item_group").agg(
        F.count(F.when(F.col("month").isNotNull(), F.lit(1))).alias("rows"))
    pos = F.row_number().over(Window.partitionBy(WB).orderBy("item_group"))
    return groups.select(WB, "item_group", pos.cast("int").alias("position"), "rows")


# ---------------------------------------------------------------- ranking

def ranked_in_month(sheets: DataFrame, year: int) -> DataFrame:
    """Every usable row numbered within its month and within its group and month."""
    rows = usable_rows(select_year(sheets, year))
    tasks = tasks_for(rows)
    ranked = number_rows(rows, [WB, "month"], "rank", partitions=tasks)
    ranked = number_rows(ranked, [WB, "item_group", "month"], "group_rank", partitions=tasks)
    return ranked.select("row_id", WB, "item_group", "item_code", "month", "usages", "rank",
                         F.when(F.col("item_group").isNotNull(), F.col("group_rank")).alias("group_rank"))


def first_rows_per_month(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    """The first N rows of each workbook and month across groups (no exclusion)."""
    check_month_n(top_n)
    rows = usable_rows(select_year(sheets, year))
    return top_rows(rows, [WB, "month"], top_n).select(*SHEET_COLUMNS)


def monthly_top_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    """Ranked top N rows per workbook and month, all input columns plus ``rank``.

    A workbook in which a kept row has no count yields nothing.
    """
    check_year(year)
    check_month_n(top_n)
    rows = usable_rows(select_year(sheets, year))
    return drop_failed_workbooks(top_rows(rows, [WB, "month"], top_n))


def group_top_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    """Ranked top N rows per workbook, article group and month, plus ``rank``."""
    check_year(year)
    check_group_n(top_n)
    rows = usable_rows(select_year(sheets, year)).where(F.col("item_group").isNotNull())
    return drop_failed_workbooks(top_rows(rows, [WB, "item_group", "month"], top_n))


def group_report_columns(kept: DataFrame) -> DataFrame:
    """The four report columns per group, keyed by workbook."""
    return kept.select(WB, "item_group", "month", "rank", "item_code", "usages")


def output_positions(kept: DataFrame) -> DataFrame:
    """Position of each monthly top-N row in its workbook's list: by month, then rank."""
    pos = F.row_number().over(Window.partitionBy(WB).orderBy("month", "rank"))
    return kept.select(WB, pos.cast("long").alias("position"), "row_id", "month", "rank")


# ---------------------------------------------------------------- reshaping

def heatmap_from_kept(kept: DataFrame, group_keys=(WB, "item_group")) -> DataFrame:
    cells = padded_cells(kept.where(F.col("item_code").isNotNull()), list(group_keys))
    return with_intensity(cells, list(group_keys))


def heatmap_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    return heatmap_from_kept(group_top_rows(sheets, year, top_n))


def padded_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    kept = group_top_rows(sheets, year, top_n).where(F.col("item_code").isNotNull())
    return padded_cells(kept, [WB, "item_group"])


def pivot_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    kept = group_top_rows(sheets, year, top_n).where(F.col("item_code").isNotNull())
    return wide_month_matrix(kept, [WB, "item_group"])


def trend_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    kept = monthly_top_rows(sheets, year, top_n)
    return series_grid(kept, [WB]).select(WB, "month", "item_code", "usages")


def trend_matrix_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    kept = monthly_top_rows(sheets, year, top_n)
    return series_matrix(kept, [WB]).select(WB, "month", "items", "usages")


def duplicate_rows(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    """Repeated (month, article) pairs among the first N rows of each month."""
    return repeated_cells(first_rows_per_month(sheets, year, top_n), [WB])


# ---------------------------------------------------------------- analysis of the top-N lists

def month_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy(WB, "item_code").agg(
        F.count_distinct("month").alias("months"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"), F.min("rank").alias("best_rank"),
        F.count(F.lit(1)).alias("places"))


def movement(kept: DataFrame) -> DataFrame:
    best = kept.where(F.col("item_code").isNotNull()).groupBy(WB, "month", "item_code") \
        .agg(F.min("rank").alias("rank"))
    w = Window.partitionBy(WB, "item_code").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.col("month") - 1, F.lag("rank").over(w))
    return (best.withColumn("prev_rank", prev.cast("int"))
            .withColumn("change", (F.col("prev_rank") - F.col("rank")).cast("int"))
            .select(WB, "month", "item_code", "rank", "prev_rank", "change"))


def turnover(kept: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Entries and exits of the monthly top-N set against the month before,
    for months 2-12 of all ``workbooks``, also of those without a kept row."""
    sets = (kept.groupBy(WB, "month")
            .agg(F.collect_set("item_code").alias("codes")))  # collect_set skips null codes
    per_wb = sets.groupBy(WB).agg(F.map_from_entries(F.collect_list(F.struct("month", "codes"))).alias("_sets"))
    per_wb = workbooks.select(WB).distinct().join(per_wb, WB, "left")
    empty = F.array().cast("array<string>")
    cur = F.coalesce(F.col("_sets")[F.col("month")], empty)
    prev = F.coalesce(F.col("_sets")[F.col("month") - 1], empty)
    return (per_wb.select(WB, F.explode(F.sequence(F.lit(2), F.lit(12))).alias("month"), "_sets")
            .select(WB, F.col("month").cast("int").alias("month"),
                    F.size(cur).cast("long").alias("kept"),
                    F.size(F.array_except(cur, prev)).cast("long").alias("entered"),
                    F.size(F.array_except(prev, cur)).cast("long").alias("left")))


def share_of_top(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    kept = monthly_top_rows(sheets, year, top_n)
    rows = usable_rows(select_year(sheets, year))
    totals = rows.groupBy(WB, "month").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum("usages").alias("total"))
    tops = kept.groupBy(WB, "month").agg(F.count(F.lit(1)).alias("kept"), F.sum("usages").alias("top"))
    share = F.when(F.col("total") == 0, F.lit(None).cast("double")).otherwise(F.col("top") / F.col("total"))
    return (totals.join(tops, [WB, "month"], "inner")
            .select(WB, "month", "rows", "kept", F.col("top").cast("double").alias("top"),
                    F.col("total").cast("double").alias("total"), share.alias("share")))


def coverage(sheets: DataFrame, year: int, share: float = 0.8) -> DataFrame:
    """Smallest N whose top-N rows reach ``share`` of each month's usages.

    Worked out on a histogram of distinct counts per month rather than on the
    rows themselves: within one count value every row adds the same amount,
    so the crossing row follows from the running sum before that value.
    """
    check_share(share)
    rows = usable_rows(select_year(sheets, year)).where(F.col("usages").isNotNull())
    hist = rows.groupBy(WB, "month", "usages").agg(F.count(F.lit(1)).alias("c"))
    month_w = Window.partitionBy(WB, "month")
    before = month_w.orderBy(F.col("usages").desc()).rowsBetween(Window.unboundedPreceding, -1)
    v, c = F.col("usages"), F.col("c")
    hist = (hist.withColumn("total", F.sum(v * c).over(month_w))
            .withColumn("rows", F.sum(c).over(month_w))
            .withColumn("s0", F.coalesce(F.sum(v * c).over(before), F.lit(0.0)))
            .withColumn("k0", F.coalesce(F.sum(c).over(before), F.lit(0)))
            .withColumn("target", F.col("total") * F.lit(share)))
    # first j in 1..c with s0 + j*v >= target, for a value whose block crosses the target
    s0, target = F.col("s0"), F.col("target")
    j = F.greatest(F.lit(1), F.ceil((target - s0) / v).cast("long"))
    j = F.when(s0 + (j - 1) * v >= target, j - 1).otherwise(j)
    j = F.when((j >= 1) & (s0 + j * v < target), j + 1).otherwise(j)
    crossing = (v > 0) & (s0 < target) & (s0 + c * v >= target)
    hist = hist.withColumn("n_here", F.when(crossing, F.col("k0") + F.greatest(j, F.lit(1))))
    out = hist.groupBy(WB, "month").agg(F.first("rows").alias("rows"), F.first("total").alias("total"),
                                        F.min("n_here").alias("n"))
    return out.select(WB, "month", F.col("rows").cast("long").alias("rows"), F.col("total").cast("double").alias("total"),
                      F.when(F.col("total") > 0, F.col("n")).cast("int").alias("n"))


def overlap_with_previous_year(sheets: DataFrame, top_n: int) -> DataFrame:
    """Per site, year and month: this year's top-N articles against last year's.

    Every workbook of every year is ranked in the same job; each code set is
    shifted one year forward and the two are compared with one aggregation.
    """
    check_month_n(top_n)
    rows = usable_rows(sheets)
    kept = drop_failed_workbooks(top_rows(rows, [WB, "month"], top_n)).where(F.col("item_code").isNotNull())
    sets = kept.select("site_code", "year", "month", "item_code").distinct()
    tagged = sets.select("site_code", "year", "month", "item_code", F.lit(1).alias("cur"), F.lit(0).alias("prev")) \
        .unionByName(sets.select("site_code", (F.col("year") + 1).alias("year"), "month", "item_code",
                                 F.lit(0).alias("cur"), F.lit(1).alias("prev")))
    per_code = tagged.groupBy("site_code", "year", "month", "item_code").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    out = per_code.groupBy("site_code", "year", "month").agg(
        F.sum("cur").alias("current"), F.sum("prev").alias("previous"),
        F.sum(F.col("cur") * F.col("prev")).alias("common"))
    return out.where((F.col("current") > 0) & (F.col("previous") > 0)).select(
        "site_code", F.col("year").cast("int").alias("year"), "month",
        *[F.col(c).cast("long").alias(c) for c in ("current", "previous", "common")])


# ---------------------------------------------------------------- data quality

def quality_counts(sheets: DataFrame) -> DataFrame:
    """Defect counts per workbook, rolled up from (workbook, month, article) cells."""
    u, m = F.col("usages"), F.col("month")

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    cells = sheets.groupBy(WB, "year", "site_code", "month", "item_code").agg(
        F.count(F.lit(1)).alias("rows"),
        cnt(F.col("item_group").isNull()).alias("null_group"),
        cnt(F.col("item_code").isNull()).alias("null_code"),
        cnt(m.isNull()).alias("null_month"),
        cnt(m.isNotNull() & ~m.between(1, 12)).alias("odd_month"),
        cnt(u.isNull() | F.isnan(u)).alias("null_usages"),
        cnt(u < 0).alias("negative"),
        cnt(u == 0).alias("zero"))
    cells = cells.withColumn("repeated", F.when(m.isNotNull(), F.col("rows") - 1).otherwise(0))
    names = ["rows", "null_group", "null_code", "null_month", "odd_month", "null_usages",
             "negative", "zero", "repeated"]
    return cells.groupBy(WB).agg(F.first("year").alias("year"), F.first("site_code").alias("site_code"),
                                 *[F.sum(c).cast("long").alias(c) for c in names])


def quarantine_reasons(sheets: DataFrame) -> DataFrame:
    """The first failing check of every row: month, then count, then article code."""
    u = F.col("usages")
    reason = (F.when(F.col("month").isNull(), F.lit("month_null"))
              .when(u.isNull() | F.isnan(u), F.lit("usages_null"))
              .when(F.col("item_code").isNull(), F.lit("code_null")))
    return sheets.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


# ---------------------------------------------------------------- names and labels

def tab_labels(sheets: DataFrame, year: int) -> DataFrame:
    """A legal tab name per (workbook, group), unique within the workbook ignoring case.

    A group whose cleaned name clashes with no other keeps it.  Clashing groups
    are told apart by a suffix ``~k``, k being the group's position in the
    workbook's ascending group order; the name is shortened to leave room.
    Where some groups' own names end with ``~`` and a number, counting starts
    above the largest of these, so no suffixed name meets one of them.
    """
    rows = select_year(sheets, year).where(F.col("item_group").isNotNull() & F.col("month").isNotNull())
    return group_labels(rows)


def group_labels(rows: DataFrame, book: str = WB) -> DataFrame:
    """Tab names for the (workbook, group) pairs of ``rows``; see ``tab_labels``."""
    groups = rows.select(book, "item_group").distinct().withColumn("base", sheet_base("item_group"))
    own_number = F.max(F.coalesce(F.regexp_extract("base", r"~(\d{1,9})$", 1).try_cast("long"), F.lit(0)))
    groups = groups.withColumn("_pos", F.row_number().over(Window.partitionBy(book).orderBy("item_group"))
                               + own_number.over(Window.partitionBy(book)))
    clash = F.count(F.lit(1)).over(Window.partitionBy(book, F.lower("base"))) > 1
    suffix = F.concat(F.lit("~"), F.col("_pos").cast("string"))
    short = F.expr(f"substring(base, 1, {TAB_MAX} - length(concat('~', cast(_pos as string))))")
    label = F.when(clash, F.concat(short, suffix)).otherwise(F.col("base"))
    return groups.select(book, "item_group", "base", label.alias("label"))


# File and folder names of one report run; they must equal the names users
# already find in their archive folders.
MONTHLY_FOLDER = "Top_{n}_articles_of_month_{y}"
MONTHLY_LIST = "Top_{n}_Artikel_pro_Monat_{y}.xlsx"
TREND_CHART = "Top {n} Artikel pro Monat im Jahr {y}.png"
TREND_TITLE = "Verwendungsverlauf der Top {n} Artikel pro Monat im Jahr {y}"
GROUP_CHECK = "Check_Top{n}_AllGroups_{y}.xlsx"
HEATMAP_FOLDER = "Plots_top_{n}_je_Gruppe_{y}"
HEATMAP_FILE = "heatmap_top{n}_{g}.png"
HEATMAP_TITLE = "Heatmap – Top {n} Artikel pro Monat – Gruppe: {g}"


def output_names(sheets: DataFrame, year: int, top_n: int) -> DataFrame:
    check_year(year)
    if not isinstance(top_n, int) or top_n < 1:
        raise ValueError(f"N must be a positive integer, got {top_n!r}")

    def fmt(template):
        return template.format(n=top_n, y=year)

    workbooks = select_year(sheets, year).select(WB).distinct()
    fixed = [("monthly_folder", fmt(MONTHLY_FOLDER), None), ("monthly_list", fmt(MONTHLY_LIST), None),
             ("trend_chart", fmt(TREND_CHART), fmt(TREND_TITLE)), ("group_check", fmt(GROUP_CHECK), None),
             ("heatmap_folder", fmt(HEATMAP_FOLDER), None)]
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(nm).alias("name"),
                               F.lit(t).cast("string").alias("title")) for k, nm, t in fixed])
    per_wb = (workbooks.select(WB, F.explode(kinds).alias("k"))
              .select(WB, "k.kind", F.lit(None).cast("string").alias("item_group"), "k.name", "k.title"))
    file_tpl, title_tpl = HEATMAP_FILE.split("{g}"), HEATMAP_TITLE.split("{g}")
    per_group = group_order(sheets, year).select(
        WB, F.lit("heatmap").alias("kind"), "item_group",
        F.concat(F.lit(file_tpl[0].format(n=top_n)), file_safe("item_group"), F.lit(file_tpl[1])).alias("name"),
        F.concat(F.lit(title_tpl[0].format(n=top_n)), F.col("item_group"), F.lit(title_tpl[1])).alias("title"))
    return per_wb.unionByName(per_group)


# ================================================================ entry points

def _sheets_and_year(spark: SparkSession, data_dir: str, year):
    sheets = usage_sheets(spark, data_dir)
    return sheets, resolve_year(sheets, year)


def year_select(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Usage sheet rows of one year; fails on a bad year or a year without workbooks."""
    if year is not None:
        check_year(year)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return year_rows(sheets, year)


def drop_null_keys(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Rows that keep their month, flagged for use by the group reports."""
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return rows_with_keys(sheets, year)


def split_by_group(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Each workbook's groups in the order per-group outputs appear."""
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return group_order(sheets, year)


def rank_in_month(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Every row's rank in its month and in its group and month."""
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return ranked_in_month(sheets, year)


def top_n_per_month(spark: SparkSession, data_dir: str, year: int | None = None,
                    top_n: int = DEFAULT_N) -> DataFrame:
    """The first N rows of each workbook and month, with every input column."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return first_rows_per_month(sheets, year, top_n)


def top_n_per_group_month(spark: SparkSession, data_dir: str, year: int | None = None,
                          top_n: int = DEFAULT_N) -> DataFrame:
    """The first N rows of each workbook, group and month, with rank."""
    check_group_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return group_top_rows(sheets, year, top_n)


def monthly_top_report(spark: SparkSession, data_dir: str, year: int | None = None,
                       top_n: int = DEFAULT_N) -> DataFrame:
    """Ranked top N rows per month of each usage sheet, every input column kept."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return monthly_top_rows(sheets, year, top_n)


def group_top_report(spark: SparkSession, data_dir: str, year: int | None = None,
                     top_n: int = DEFAULT_N) -> DataFrame:
    """Ranked top N rows per group and month: group, month, rank, article, count."""
    check_group_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return group_report_columns(group_top_rows(sheets, year, top_n))


def report_projection(spark: SparkSession, data_dir: str, year: int | None = None,
                      top_n: int = DEFAULT_N) -> DataFrame:
    """The group-ranked rows reduced to the report's columns."""
    return group_top_report(spark, data_dir, year, top_n)


def ordered_rows(spark: SparkSession, data_dir: str, year: int | None = None,
                 top_n: int = DEFAULT_N) -> DataFrame:
    """Output position of each monthly top-N row: by month, then rank."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return output_positions(monthly_top_rows(sheets, year, top_n))


def heatmap_cells(spark: SparkSession, data_dir: str, year: int | None = None,
                  top_n: int = DEFAULT_N) -> DataFrame:
    """Zero-filled article x month cells per group with label and colour position."""
    check_group_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return heatmap_rows(sheets, year, top_n)


def cell_label(spark: SparkSession, data_dir: str, year: int | None = None,
               top_n: int = DEFAULT_N) -> DataFrame:
    """The text shown in each heatmap cell."""
    return heatmap_cells(spark, data_dir, year, top_n).select(
        WB, "item_group", "item_code", "month", "value", "label")


def month_padding(spark: SparkSession, data_dir: str, year: int | None = None,
                  top_n: int = DEFAULT_N) -> DataFrame:
    """Group top-N cells padded to months 1-12 plus the group's other months."""
    check_group_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return padded_rows(sheets, year, top_n)


def item_month_pivot(spark: SparkSession, data_dir: str, year: int | None = None,
                     top_n: int = DEFAULT_N) -> DataFrame:
    """Wide article x month matrix per workbook and group."""
    check_group_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return pivot_rows(sheets, year, top_n)


def trend_series(spark: SparkSession, data_dir: str, year: int | None = None,
                 top_n: int = DEFAULT_N) -> DataFrame:
    """One zero-filled monthly series per article that reached a monthly top N."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return trend_rows(sheets, year, top_n)


def month_item_pivot(spark: SparkSession, data_dir: str, year: int | None = None,
                     top_n: int = DEFAULT_N) -> DataFrame:
    """The month x article matrix of the trend series, one row per workbook and month."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return trend_matrix_rows(sheets, year, top_n)


def duplicate_cells(spark: SparkSession, data_dir: str, year: int | None = None,
                    top_n: int = DEFAULT_N) -> DataFrame:
    """Repeated (month, article) cells among each workbook's monthly top-N rows."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return duplicate_rows(sheets, year, top_n)


def top_n_month_counts(spark: SparkSession, data_dir: str, year: int | None = None,
                       top_n: int = DEFAULT_N) -> DataFrame:
    """How often and how high each article made the monthly top N."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return month_counts(monthly_top_rows(sheets, year, top_n))


def rank_movement(spark: SparkSession, data_dir: str, year: int | None = None,
                  top_n: int = DEFAULT_N) -> DataFrame:
    """Each listed article's rank against its rank in the month before."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return movement(monthly_top_rows(sheets, year, top_n))


def top_n_turnover(spark: SparkSession, data_dir: str, year: int | None = None,
                   top_n: int = DEFAULT_N) -> DataFrame:
    """Articles entering and leaving the monthly top N, per workbook and month."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return turnover(monthly_top_rows(sheets, year, top_n), select_year(sheets, year))


def top_n_share(spark: SparkSession, data_dir: str, year: int | None = None,
                top_n: int = DEFAULT_N) -> DataFrame:
    """Share of each month's usages held by its top-N rows."""
    check_month_n(top_n)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return share_of_top(sheets, year, top_n)


def coverage_n(spark: SparkSession, data_dir: str, year: int | None = None,
               share: float = 0.8) -> DataFrame:
    """Smallest N whose top-N rows hold ``share`` of the month's usages."""
    check_share(share)
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return coverage(sheets, year, share)


def year_over_year_overlap(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_N) -> DataFrame:
    """Top-N articles per site and month shared with the same month a year earlier."""
    check_month_n(top_n)
    return overlap_with_previous_year(usage_sheets(spark, data_dir), top_n)


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, counts of the defects that change report results."""
    return quality_counts(usage_sheets(spark, data_dir))


def sheet_label(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Legal, case-insensitively unique tab names for each workbook's groups."""
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return tab_labels(sheets, year)


def report_names(spark: SparkSession, data_dir: str, year: int | None = None,
                 top_n: int = DEFAULT_N) -> DataFrame:
    """File names and titles of every output of one report run."""
    sheets, year = _sheets_and_year(spark, data_dir, year)
    return output_names(sheets, year, top_n)


# ================================================================ SQL statements of the results
# DuckDB dialect over tables registered under their own names; earliest year, N = 5.

EARLIEST_YEAR = "(SELECT min(year) FROM usage_sheets)"
ROWS_CTE = f"""rows AS (
  SELECT row_id, workbook_id, site_code, year, src_row, item_group, item_code, month,
         CASE WHEN isnan(usages) THEN NULL ELSE usages END AS usages, remark
  FROM usage_sheets WHERE year = {EARLIEST_YEAR} AND month IS NOT NULL)"""
MONTHLY_KEPT_CTE = f"""{ROWS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY workbook_id, month
                                    ORDER BY usages DESC NULLS LAST, src_row) AS INTEGER) AS rank
  FROM rows),
kept_all AS (SELECT * FROM ranked WHERE rank <= 5),
kept AS (SELECT * FROM kept_all
         WHERE workbook_id NOT IN (SELECT workbook_id FROM kept_all WHERE usages IS NULL))"""
GROUP_KEPT_CTE = f"""{ROWS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY workbook_id, item_group, month
                                    ORDER BY usages DESC NULLS LAST, src_row) AS INTEGER) AS rank
  FROM rows WHERE item_group IS NOT NULL),
kept_all AS (SELECT * FROM ranked WHERE rank <= 5),
kept AS (SELECT * FROM kept_all
         WHERE workbook_id NOT IN (SELECT workbook_id FROM kept_all WHERE usages IS NULL))"""
CELLS_CTE = f"""{GROUP_KEPT_CTE},
k AS (SELECT * FROM kept WHERE item_code IS NOT NULL),
months AS (SELECT DISTINCT workbook_id, item_group, m AS month
           FROM (SELECT DISTINCT workbook_id, item_group FROM k), range(1, 13) t(m)
           UNION SELECT DISTINCT workbook_id, item_group, month FROM k),
items AS (SELECT DISTINCT workbook_id, item_group, item_code FROM k),
means AS (SELECT workbook_id, item_group, item_code, month, avg(usages) AS v FROM k GROUP BY ALL),
cells AS (
  SELECT i.workbook_id, i.item_group, i.item_code, CAST(m.month AS INTEGER) AS month,
         CAST(coalesce(c.v, 0) AS DOUBLE) AS value
  FROM items i JOIN months m USING (workbook_id, item_group)
  LEFT JOIN means c ON c.workbook_id = i.workbook_id AND c.item_group = i.item_group
                   AND c.item_code = i.item_code AND c.month = m.month)"""

YEAR_SELECT_SQL = f"SELECT * FROM usage_sheets WHERE year = {EARLIEST_YEAR}"

DROP_NULL_KEYS_SQL = f"""WITH {ROWS_CTE}
SELECT *, item_group IS NOT NULL AS in_groups FROM rows"""

SPLIT_BY_GROUP_SQL = f"""
SELECT workbook_id, item_group,
       CAST(row_number() OVER (PARTITION BY workbook_id ORDER BY item_group) AS INTEGER) AS position,
       count(month) AS rows
FROM usage_sheets WHERE year = {EARLIEST_YEAR} AND item_group IS NOT NULL
GROUP BY workbook_id, item_group"""

RANK_IN_MONTH_SQL = f"""WITH {ROWS_CTE}
SELECT row_id, workbook_id, item_group, item_code, month, usages,
  CAST(row_number() OVER (PARTITION BY workbook_id, month ORDER BY usages DESC NULLS LAST, src_row) AS INTEGER) AS rank,
  CASE WHEN item_group IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY workbook_id, item_group, month
       ORDER BY usages DESC NULLS LAST, src_row) AS INTEGER) END AS group_rank
FROM rows"""

TOP_N_PER_MONTH_SQL = f"""WITH {MONTHLY_KEPT_CTE}
SELECT row_id, workbook_id, site_code, year, src_row, item_group, item_code, month, usages, remark
FROM kept_all"""

MONTHLY_TOP_REPORT_SQL = f"WITH {MONTHLY_KEPT_CTE} SELECT * FROM kept"

TOP_N_PER_GROUP_MONTH_SQL = f"WITH {GROUP_KEPT_CTE} SELECT * FROM kept"

GROUP_TOP_REPORT_SQL = f"""WITH {GROUP_KEPT_CTE}
SELECT workbook_id, item_group, month, rank, item_code, usages FROM kept"""

ORDERED_ROWS_SQL = f"""WITH {MONTHLY_KEPT_CTE}
SELECT workbook_id, row_number() OVER (PARTITION BY workbook_id ORDER BY month, rank) AS position,
       row_id, month, rank FROM kept"""

MONTH_PADDING_SQL = f"WITH {CELLS_CTE} SELECT * FROM cells"

HEATMAP_CELLS_SQL = f"""WITH {CELLS_CTE}
SELECT *, CAST(CAST(round_even(value, 0) AS BIGINT) AS VARCHAR) AS label,
       CASE WHEN max(value) OVER g = min(value) OVER g THEN 0.0
            ELSE (value - min(value) OVER g) / (max(value) OVER g - min(value) OVER g) END AS intensity
FROM cells WINDOW g AS (PARTITION BY workbook_id, item_group)"""

CELL_LABEL_SQL = f"""WITH {CELLS_CTE}
SELECT *, CAST(CAST(round_even(value, 0) AS BIGINT) AS VARCHAR) AS label FROM cells"""

TREND_SERIES_SQL = f"""WITH {MONTHLY_KEPT_CTE},
ok AS (SELECT * FROM kept WHERE workbook_id NOT IN (
         SELECT workbook_id FROM kept GROUP BY workbook_id, month, item_code HAVING count(*) > 1))
SELECT m.workbook_id, m.month, a.item_code, coalesce(k.usages, 0) AS usages
FROM (SELECT DISTINCT workbook_id, month FROM ok) m
JOIN (SELECT DISTINCT workbook_id, item_code FROM ok) a USING (workbook_id)
LEFT JOIN ok k ON k.workbook_id = m.workbook_id AND k.month = m.month
              AND k.item_code IS NOT DISTINCT FROM a.item_code"""

DUPLICATE_CELLS_SQL = f"""WITH {MONTHLY_KEPT_CTE}
SELECT workbook_id, month, item_code, count(*) AS copies FROM kept_all
GROUP BY workbook_id, month, item_code HAVING count(*) > 1"""

TOP_N_MONTH_COUNTS_SQL = f"""WITH {MONTHLY_KEPT_CTE}
SELECT workbook_id, item_code, count(DISTINCT month) AS months, min(month) AS first_month,
       max(month) AS last_month, min(rank) AS best_rank, count(*) AS places
FROM kept GROUP BY workbook_id, item_code"""

RANK_MOVEMENT_SQL = f"""WITH {MONTHLY_KEPT_CTE},
best AS (SELECT workbook_id, month, item_code, min(rank) AS rank FROM kept
         WHERE item_code IS NOT NULL GROUP BY ALL)
SELECT b.workbook_id, b.month, b.item_code, b.rank, p.rank AS prev_rank,
       CAST(p.rank - b.rank AS INTEGER) AS change
FROM best b LEFT JOIN best p ON p.workbook_id = b.workbook_id AND p.item_code = b.item_code
                             AND p.month = b.month - 1"""

TOP_N_TURNOVER_SQL = f"""WITH {MONTHLY_KEPT_CTE},
s AS (SELECT DISTINCT workbook_id, month, item_code FROM kept WHERE item_code IS NOT NULL),
wm AS (SELECT w.workbook_id, CAST(m AS INTEGER) AS month
       FROM (SELECT DISTINCT workbook_id FROM usage_sheets WHERE year = (SELECT min(year) FROM usage_sheets)) w,
            range(2, 13) t(m))
SELECT wm.workbook_id, wm.month,
  (SELECT count(*) FROM s WHERE s.workbook_id = wm.workbook_id AND s.month = wm.month) AS kept,
  (SELECT count(*) FROM s WHERE s.workbook_id = wm.workbook_id AND s.month = wm.month
     AND s.item_code NOT IN (SELECT p.item_code FROM s p WHERE p.workbook_id = wm.workbook_id
                             AND p.month = wm.month - 1)) AS entered,
  (SELECT count(*) FROM s p WHERE p.workbook_id = wm.workbook_id AND p.month = wm.month - 1
     AND p.item_code NOT IN (SELECT s.item_code FROM s WHERE s.workbook_id = wm.workbook_id
                             AND s.month = wm.month)) AS "left"
FROM wm"""

TOP_N_SHARE_SQL = f"""WITH {MONTHLY_KEPT_CTE},
t AS (SELECT workbook_id, month, count(*) AS rows, sum(usages) AS total FROM rows GROUP BY ALL),
k AS (SELECT workbook_id, month, count(*) AS kept, sum(usages) AS top FROM kept GROUP BY ALL)
SELECT workbook_id, month, rows, kept, top, total,
       CASE WHEN total = 0 THEN NULL ELSE top / total END AS share
FROM t JOIN k USING (workbook_id, month)"""

COVERAGE_N_SQL = f"""WITH {ROWS_CTE},
r AS (SELECT workbook_id, month, usages,
        sum(usages) OVER (PARTITION BY workbook_id, month ORDER BY usages DESC, src_row
                          ROWS UNBOUNDED PRECEDING) AS run,
        row_number() OVER (PARTITION BY workbook_id, month ORDER BY usages DESC, src_row) AS k,
        sum(usages) OVER (PARTITION BY workbook_id, month) AS total,
        count(*) OVER (PARTITION BY workbook_id, month) AS rows
      FROM rows WHERE usages IS NOT NULL)
SELECT workbook_id, month, any_value(rows) AS rows, any_value(total) AS total,
       CASE WHEN any_value(total) > 0 THEN CAST(min(k) FILTER (WHERE run >= 0.8 * total) AS INTEGER) END AS n
FROM r GROUP BY workbook_id, month"""

YEAR_OVER_YEAR_OVERLAP_SQL = """WITH rows AS (
  SELECT *, CASE WHEN isnan(usages) THEN NULL ELSE usages END AS u FROM usage_sheets
  WHERE month IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY workbook_id, month ORDER BY u DESC NULLS LAST, src_row) AS rank
           FROM rows),
kept_all AS (SELECT * FROM ranked WHERE rank <= 5),
kept AS (SELECT * FROM kept_all WHERE workbook_id NOT IN (SELECT workbook_id FROM kept_all WHERE u IS NULL)),
s AS (SELECT DISTINCT site_code, year, month, item_code FROM kept WHERE item_code IS NOT NULL),
c AS (SELECT site_code, year, month, count(*) AS n FROM s GROUP BY ALL)
SELECT cur.site_code, cur.year, cur.month, cur.n AS current, prev.n AS previous,
       (SELECT count(*) FROM s a JOIN s b ON a.item_code = b.item_code AND a.site_code = b.site_code
          AND a.month = b.month AND b.year = a.year - 1
        WHERE a.site_code = cur.site_code AND a.year = cur.year AND a.month = cur.month) AS common
FROM c cur JOIN c prev ON prev.site_code = cur.site_code AND prev.month = cur.month
                      AND prev.year = cur.year - 1"""

SHEET_QUALITY_REPORT_SQL = """WITH cells AS (
  SELECT workbook_id, month, item_code, count(*) AS c FROM usage_sheets
  WHERE month IS NOT NULL GROUP BY ALL)
SELECT s.workbook_id, any_value(year) AS year, any_value(site_code) AS site_code, count(*) AS rows,
  count(*) FILTER (WHERE item_group IS NULL) AS null_group,
  count(*) FILTER (WHERE item_code IS NULL) AS null_code,
  count(*) FILTER (WHERE month IS NULL) AS null_month,
  count(*) FILTER (WHERE month IS NOT NULL AND month NOT BETWEEN 1 AND 12) AS odd_month,
  count(*) FILTER (WHERE usages IS NULL OR isnan(usages)) AS null_usages,
  count(*) FILTER (WHERE usages < 0) AS negative,
  count(*) FILTER (WHERE usages = 0) AS zero,
  coalesce(any_value(r.repeated), 0) AS repeated
FROM usage_sheets s LEFT JOIN (SELECT workbook_id, CAST(sum(c - 1) AS BIGINT) AS repeated FROM cells GROUP BY ALL) r
  USING (workbook_id)
GROUP BY s.workbook_id"""

SHEET_ROW_QUARANTINE_SQL = """SELECT row_id, workbook_id,
  CASE WHEN month IS NULL THEN 'month_null' WHEN usages IS NULL OR isnan(usages) THEN 'usages_null'
       WHEN item_code IS NULL THEN 'code_null' END IS NULL AS ok,
  CASE WHEN month IS NULL THEN 'month_null' WHEN usages IS NULL OR isnan(usages) THEN 'usages_null'
       WHEN item_code IS NULL THEN 'code_null' END AS reason
FROM usage_sheets"""

REPORT_NAMES_SQL = r"""WITH yr AS (SELECT min(year) AS y FROM usage_sheets),
wb AS (SELECT DISTINCT s.workbook_id, CAST(yr.y AS VARCHAR) AS y FROM usage_sheets s, yr WHERE s.year = yr.y),
grp AS (SELECT DISTINCT s.workbook_id, s.item_group FROM usage_sheets s, yr
        WHERE s.year = yr.y AND s.item_group IS NOT NULL)
SELECT workbook_id, 'monthly_folder' AS kind, CAST(NULL AS VARCHAR) AS item_group,
       'Top_5_articles_of_month_' || y AS name, CAST(NULL AS VARCHAR) AS title FROM wb
UNION ALL SELECT workbook_id, 'monthly_list', NULL, 'Top_5_Artikel_pro_Monat_' || y || '.xlsx', NULL FROM wb
UNION ALL SELECT workbook_id, 'trend_chart', NULL, 'Top 5 Artikel pro Monat im Jahr ' || y || '.png',
       'Verwendungsverlauf der Top 5 Artikel pro Monat im Jahr ' || y FROM wb
UNION ALL SELECT workbook_id, 'group_check', NULL, 'Check_Top5_AllGroups_' || y || '.xlsx', NULL FROM wb
UNION ALL SELECT workbook_id, 'heatmap_folder', NULL, 'Plots_top_5_je_Gruppe_' || y, NULL FROM wb
UNION ALL SELECT workbook_id, 'heatmap', item_group,
       'heatmap_top5_' || regexp_replace(item_group, '[/\\:*?"<>|]', '_', 'g') || '.png',
       'Heatmap – Top 5 Artikel pro Monat – Gruppe: ' || item_group FROM grp"""

SHEET_LABEL_SQL = r"""WITH yr AS (SELECT min(year) AS y FROM usage_sheets),
g AS (SELECT DISTINCT s.workbook_id, s.item_group FROM usage_sheets s, yr
      WHERE s.year = yr.y AND s.item_group IS NOT NULL AND s.month IS NOT NULL),
b AS (SELECT workbook_id, item_group, substring(regexp_replace(item_group, '[:\\/?*\[\]]', '_', 'g'), 1, 31) AS base,
             row_number() OVER (PARTITION BY workbook_id ORDER BY item_group) AS pos FROM g),
c AS (SELECT *, count(*) OVER (PARTITION BY workbook_id, lower(base)) AS n FROM b)
SELECT workbook_id, item_group, base,
       CASE WHEN n > 1 THEN substring(base, 1, 31 - length('~' || pos)) || '~' || pos ELSE base END AS label
FROM c"""
