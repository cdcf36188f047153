"""Reports on workbooks that users upload or keep in an archive folder.

The sheets are ranked as they come, without a prepared table: each file on its
own, per month and per group and month. One of a file's two reports can fail
while the other stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators.ranking import usable_rows
from stockpulse.operators.reshape import series_grid
from stockpulse.params import check_group_n, check_month_n, check_year
from stockpulse.plans import sheet_reports as sr
from stockpulse.plans.jobs import group_marked, job_folder, monthly_marked, persisted, split_marked, stored_decoding
from stockpulse.plans.sinks import save_group_lists, save_monthly_lists, with_target
from stockpulse.sources.tables import read_table
from stockpulse.sources.workbooks import archived_files, latest_uploads, sheet_rows, upload_status, workbook_files

BOOK = "file_path"
UPLOAD_COLUMNS = [BOOK, "year", "src_row", "item_group", "item_code", "month", "usages"]
REPORT_COLUMNS = ["report", BOOK, "year", "src_row", "item_group", "item_code", "month", "rank", "usages"]
LIST_HEADER = ["item_group", "item_code", "month", "usages", "rank"]


def file_name(template: str, top_n: int):
    """The name of an output file with the year of each row's workbook."""
    before, after = template.replace("{n}", str(top_n)).split("{y}")
    return F.concat(F.lit(before), F.col("year").cast("string"), F.lit(after))


def report_workbooks(rows: DataFrame, out: str, month_n: int = sr.DEFAULT_N, group_n: int = sr.DEFAULT_N,
                     save_excel: bool = True) -> DataFrame:
    """Rank the sheet ``rows`` of each file and store every output below ``out``.

    ``ranked`` holds the kept rows of both reports, ``failed_reports`` the
    files that a report had to leave out, ``trend_series`` and
    ``heatmap_cells`` what the charts show, and ``monthly_lists`` and
    ``group_checks`` the spreadsheets with their manifests. Without
    ``save_excel`` there are no group checks. Returns the ranked rows.
    """
    check_month_n(month_n)
    check_group_n(group_n)
    spark, rows = rows.sparkSession, usable_rows(rows.select(*UPLOAD_COLUMNS))
    with (persisted(monthly_marked(rows, month_n, fail_on_repeats=True, book=BOOK)) as monthly,
          persisted(group_marked(rows, group_n, book=BOOK)) as grouped):
        reports = {"monthly_top": split_marked(monthly, BOOK), "group_top": split_marked(grouped, BOOK)}
        ranked, failed = (
            [part[i].withColumn("report", F.lit(name)) for name, part in reports.items()] for i in (0, 1))
        ranked[0].unionByName(ranked[1]).select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{out}/ranked")
        failed[0].unionByName(failed[1]).select("report", BOOK, "year", "reason") \
            .write.mode("overwrite").parquet(f"{out}/failed_reports")

        by_month, by_group = ranked
        series_grid(by_month, [BOOK]).write.mode("overwrite").parquet(f"{out}/trend_series")
        sr.heatmap_from_kept(by_group, (BOOK, "item_group")).write.mode("overwrite").parquet(f"{out}/heatmap_cells")
        lists = with_target(by_month, f"{out}/monthly_lists", file_name(sr.MONTHLY_LIST, month_n), BOOK)
        save_monthly_lists(lists, [BOOK], LIST_HEADER).write.mode("overwrite").parquet(f"{out}/monthly_lists/_manifest")
        if save_excel:
            labelled = by_group.join(sr.group_labels(by_group, BOOK), [BOOK, "item_group"])
            checks = with_target(labelled, f"{out}/group_checks", file_name(sr.GROUP_CHECK, group_n), BOOK)
            save_group_lists(checks, [BOOK]).write.mode("overwrite").parquet(f"{out}/group_checks/_manifest")
        schema = ranked[0].select(*REPORT_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out}/ranked")


def uploaded_workbook_reports(spark: SparkSession, data_dir: str, month_n: int = sr.DEFAULT_N, group_n: int = sr.DEFAULT_N,
                              save_excel: bool = True, out_dir: str | None = None) -> DataFrame:
    """Both top-N reports of the latest upload of every path, straight from the files.

    Uploads that cannot be read are listed in ``unreadable``; see
    ``report_workbooks`` for the other outputs.
    """
    check_month_n(month_n)
    check_group_n(group_n)
    out = job_folder(spark, out_dir, "uploaded_workbook_reports")
    decoded = stored_decoding(latest_uploads(workbook_files(spark, data_dir)), out)
    return report_workbooks(sheet_rows(decoded), out, month_n, group_n, save_excel)


def archive_year(spark: SparkSession, archive: str, year: int, out_dir: str | None = None) -> DataFrame:
    """The sheet rows of one year's workbooks in an archive folder.

    Files are chosen by the year in their names before any is opened; a year
    without a file fails. Those that cannot be read are listed in
    ``unreadable`` below ``out_dir``. The rows suit ``report_workbooks``.
    """
    check_year(year)
    decoded = stored_decoding(archived_files(spark, archive, year), job_folder(spark, out_dir, "archive_year"))
    return sheet_rows(decoded).select(*UPLOAD_COLUMNS)


# ---------------------------------------------------------------- checks of uploaded sheets

DIGITS_ONLY = r"\A[0-9]+\z"


def repaired_codes(codes: DataFrame, articles: DataFrame) -> DataFrame:
    """Each ``item_code`` of ``codes`` with the article it stands for.

    A spreadsheet that reads codes as numbers drops their leading zeros. An
    unknown code of digits is therefore matched to the articles that equal it
    without leading zeros: it is ``restored`` if there is one, ``ambiguous`` if
    there are several. ``article_code`` is null unless known or restored.
    """
    known = articles.select(F.col("article_code").alias("item_code")).distinct()
    number = F.when(F.col("item_code").rlike(DIGITS_ONLY), F.regexp_replace("item_code", "^0+", ""))
    candidates = known.select(number.alias("number"), "item_code").where("number is not null").groupBy("number").agg(
        F.count("*").alias("n"), F.min("item_code").alias("candidate"))
    found = codes.join(known.withColumn("known", F.lit(True)), "item_code", "left").withColumn("number", number) \
        .join(candidates, "number", "left")
    status = F.when(F.col("known"), "known").when(F.col("n") == 1, "restored").when(F.col("n") > 1, "ambiguous").otherwise("unknown")
    return found.withColumn("status", status).withColumn(
        "article_code", F.when(F.col("status") == "known", F.col("item_code"))
        .when(F.col("status") == "restored", F.col("candidate"))).select(*codes.columns, "status", "article_code")


def uploaded_code_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match the article codes of uploaded workbooks to the article master.

    ``repaired_rows`` below the output folder holds all sheet rows with
    restored codes in place of the shortened ones.
    """
    out = job_folder(spark, out_dir, "uploaded_code_repair")
    rows = sheet_rows(stored_decoding(latest_uploads(workbook_files(spark, data_dir)), out)).select(*UPLOAD_COLUMNS)
    per_file = rows.where("item_code is not null").groupBy("item_code", BOOK).agg(F.count("*").alias("n"))
    codes = per_file.groupBy("item_code").agg(F.sum("n").alias("sheet_rows"), F.count("*").alias("files"))
    repairs = repaired_codes(codes, read_table(spark, data_dir, "articles"))
    repairs.write.mode("overwrite").parquet(f"{out}/codes")
    repairs = spark.read.schema(repairs.schema).parquet(f"{out}/codes")
    restored = repairs.where("status = 'restored'").select("item_code", "article_code")
    rows.join(restored, "item_code", "left").withColumn("item_code", F.coalesce("article_code", "item_code")) \
        .select(*UPLOAD_COLUMNS).write.mode("overwrite").parquet(f"{out}/repaired_rows")
    return repairs.select("item_code", "status", "article_code", "sheet_rows", "files")


def corrected_cells(decoded: DataFrame) -> DataFrame:
    """What each readable upload changed against the one before it of the same path.

    Uploads are compared by cell (group, article, month), so the order of rows
    and columns does not matter.
    """
    readable = upload_status(decoded).where(F.col("status").isin("ok", "empty"))
    pairs = readable.select(BOOK, "modified_at", F.lag("modified_at").over(
        Window.partitionBy(BOOK).orderBy("modified_at")).alias("earlier_at")).where("earlier_at is not null")
    upload, cell = [BOOK, "modified_at"], ["item_group", "item_code", "month"]
    cells = sheet_rows(decoded).groupBy(*upload, *cell).agg(F.count("*").alias("rows"), F.sum("usages").alias("usages"))
    new = cells.join(pairs, upload).select(*upload, *cell, F.lit("new").alias("side"), "rows", "usages")
    old = cells.withColumnRenamed("modified_at", "earlier_at").join(pairs, [BOOK, "earlier_at"]).select(
        *upload, *cell, F.lit("old").alias("side"), "rows", "usages")

    def of(side: str, value: str):
        return F.max(F.when(F.col("side") == side, F.col(value)))

    both = new.unionByName(old).groupBy(*upload, *cell).agg(
        F.coalesce(of("old", "rows"), F.lit(0)).alias("old_rows"), F.coalesce(of("new", "rows"), F.lit(0)).alias("new_rows"),
        of("old", "usages").alias("old_usages"), of("new", "usages").alias("new_usages"))
    return both.where((F.col("old_rows") != F.col("new_rows"))
                      | (F.col("old_usages").isNull() != F.col("new_usages").isNull())
                      | (F.abs(F.col("old_usages") - F.col("new_usages")) > 1e-6))


def workbook_correction_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cells that each corrected upload of a workbook added, removed or gave another count."""
    out = job_folder(spark, out_dir, "workbook_correction_audit")
    return corrected_cells(stored_decoding(workbook_files(spark, data_dir), out))
