"""Spark jobs over uploaded workbooks: scanning, status and latest uploads.

The decoding runs in Arrow-batched Python tasks (``mapInArrow``); everything
around it (choosing the latest upload, deriving the year, joining statuses)
stays in Spark SQL.  Only the three columns the decoder needs are passed to
it, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.sources import files as file_io
from stockpulse.sources import xlsx
from stockpulse.sources.tables import read_table

# The decoder module travels with the task closures, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(file_io)

FILE_COLUMNS = ["file_path", "modified_at", "content"]


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def year_from_path(path_col: str = "file_path"):
    """The 4-digit year in the file name (the last one, if several)."""
    year = F.regexp_extract(F.col(path_col), r".*(?<![0-9])([0-9]{4})(?![0-9])[^/]*$", 1)
    return F.when(year != "", year.cast("int"))


def archived_files(spark: SparkSession, archive: str, year: int) -> DataFrame:
    """One year's workbooks in an archive folder, as rows like those of uploaded ones.

    The year is that of the file name. The condition is on file metadata, so
    Spark leaves out the other files when it lists the folder and never opens
    them. ``file_path`` is relative to the archive.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xlsx").load(archive)
    files = files.where(year_from_path("_metadata.file_name") == year)
    if not files.select("path").limit(1).collect():
        raise FileNotFoundError(f"no usage workbook for year {year}")
    root = f"{urlsplit(archive).path.rstrip('/')}/"
    relative = F.substring("path", F.instr("path", root) + len(root), F.length("path"))
    return files.select(relative.alias("file_path"), F.col("modificationTime").alias("modified_at"), "content")


def latest_uploads(files: DataFrame) -> DataFrame:
    """Per file path only the upload with the latest ``modified_at``.

    The latest time per path is found on the two key columns alone, and the
    uploads are then filtered with a semi-join on (path, time), so the file
    contents never move through a shuffle when the key list is small enough
    to broadcast.  An upload is identified by its path and time (no upload
    is listed twice).
    """
    latest = files.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    return files.join(latest, ["file_path", "modified_at"], "left_semi")


def superseded_flag():
    """True when a later upload of the same path exists."""
    return F.col("modified_at") < F.max("modified_at").over(Window.partitionBy("file_path"))


def decoded_uploads(files: DataFrame) -> DataFrame:
    """Every workbook decoded once: its typed first-sheet rows, and one row with its ``status``.

    ``sheet_rows`` and ``upload_status`` tell them apart.
    """
    return files.select(*FILE_COLUMNS).mapInArrow(xlsx.decoded_from_batches, xlsx.DECODED_DDL).withColumn(
        "year", year_from_path())


def sheet_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status").isNull()).select(
        "file_path", "modified_at", "year", "src_row", "item_group", "item_code", "month", "usages")


def upload_status(decoded: DataFrame) -> DataFrame:
    """One row per upload: decode status, reason and number of data rows."""
    return decoded.where(F.col("status").isNotNull()).select(
        "file_path", "modified_at", "year", "status", "reason", "data_rows")


def unreadable(status: DataFrame) -> DataFrame:
    """The uploads that yield no rows because they cannot be read, with the reason."""
    return status.where(F.col("status").isin("unreadable", "missing_column"))


def scan_rows(files: DataFrame) -> DataFrame:
    """Typed first-sheet rows of every workbook, with its year."""
    return sheet_rows(decoded_uploads(files))


def classified_uploads(files: DataFrame) -> DataFrame:
    """Every upload classified: superseded, unreadable, missing_column, empty or ok.

    All uploads are decoded, so a superseded one still reports its data rows;
    its status then names the later upload rather than its content.
    """
    decoded = upload_status(decoded_uploads(files))
    return decoded.withColumn("status", F.when(superseded_flag(), F.lit("superseded")).otherwise(F.col("status")))
