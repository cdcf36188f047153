"""Yearly usage workbooks from the raw log: the files that users load into the reports."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators.usage import spread, tasks_for
from stockpulse.plans.jobs import build_usage_sheets, job_folder
from stockpulse.sources import files as file_io
from stockpulse.sources import xlsx
from stockpulse.sources.tables import read_table

#: What users call the files; the reports find a year's workbook by this name.
YEARLY_WORKBOOK = "Anzahl_genutzte_Produkte_{}.xlsx"
BLOCK_ROWS = 1000  # sheet rows whose text is made and handed on in one piece
BLOCK_DDL = "site_code string, year int, block bigint, data_rows bigint, usages bigint, text binary"
FILE_DDL = "site_code string, year int, file_name string, data_rows bigint, usages bigint, folder string"


def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (row for batch in batches for row in batch.itertuples(index=False, name=None))


def text_blocks(sheets: DataFrame, tasks: int | None) -> DataFrame:
    """The compressed spreadsheet text of every ``BLOCK_ROWS`` rows of each site and year.

    Blocks are dealt out one by one, so many tasks share the largest sheet.
    """

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (site, year, block), rows in groupby(rows_of(batches), itemgetter(0, 1, 2)):
            values = [row[4:] for row in rows]
            text = "".join(xlsx.rows_xml(values, block * BLOCK_ROWS + 2))
            yield pd.DataFrame([(site, year, block, len(values), sum(v[-1] for v in values), zlib.compress(text.encode()))],
                               columns=["site_code", "year", "block", "data_rows", "usages", "text"])

    block = F.floor((F.col("src_row") - 1) / BLOCK_ROWS).alias("block")
    rows = sheets.select("site_code", "year", block, "src_row", "item_group", "item_code", "month",
                         F.col("usages").cast("long"))
    dealt = spread(rows, tasks, "site_code", "year", "block").sortWithinPartitions("site_code", "year", "src_row")
    return dealt.mapInPandas(texts, BLOCK_DDL)


def write_year_workbooks(sheets: DataFrame, out: str, tasks: int | None = None) -> DataFrame:
    """Write one spreadsheet per site and year of the numbered ``sheets`` and list the files.

    A site and year is one file and so the work of one task, but its text
    comes in compressed blocks that ``tasks`` tasks, or the session's number,
    have made: no sheet is held in memory, and its rows are not sorted there.
    A repeated task replaces a file by another complete one. Each run has its
    own folder; ``{out}/files`` lists those of the latest. A site's folder
    bears its code, encoded as in a URL.
    """
    root = f"{out}/run={uuid.uuid4().hex[:12]}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (folder, site, year), blocks in groupby(rows_of(batches), itemgetter(0, 1, 2)):
            name, counted = YEARLY_WORKBOOK.format(year), [0, 0]

            def texts() -> Iterator[str]:
                for *_, data_rows, usages, text in blocks:
                    counted[0] += data_rows
                    counted[1] += usages
                    yield zlib.decompress(text).decode()

            with file_io.atomic_output(f"{folder}/{name}") as stream:
                xlsx.write_workbook(stream, [("Sheet1", list(xlsx.REQUIRED_HEADERS), texts())])
            yield pd.DataFrame([(site, year, name, *counted, folder)],
                               columns=["site_code", "year", "file_name", "data_rows", "usages", "folder"])

    folder = F.concat(F.lit(f"{root}/site_code="), F.url_encode("site_code")).alias("folder")
    blocks = text_blocks(sheets, tasks).repartition("site_code", "year").sortWithinPartitions("site_code", "year", "block")
    files = blocks.select(folder, "site_code", "year", "data_rows", "usages", "text").mapInPandas(write, FILE_DDL)
    files.write.mode("overwrite").parquet(f"{out}/files")
    return sheets.sparkSession.read.schema(FILE_DDL).parquet(f"{out}/files")


def yearly_workbook_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the usage log into one workbook per site and year, as the reports load them."""
    records = read_table(spark, data_dir, "usage_records")
    sheets = build_usage_sheets(records, read_table(spark, data_dir, "articles"),
                                read_table(spark, data_dir, "article_groups"))
    return write_year_workbooks(sheets, job_folder(spark, out_dir, "yearly_workbooks"), tasks_for(records)).drop("folder")


#: One row per site and year with a usage (DuckDB dialect).
YEARLY_WORKBOOK_EXPORT_SQL = """SELECT site_code, CAST(year AS INTEGER) AS year,
       'Anzahl_genutzte_Produkte_' || year || '.xlsx' AS file_name, count(*) AS data_rows, CAST(sum(n) AS BIGINT) AS usages
FROM (SELECT site_code, year(used_at) AS year, month(used_at) AS month, trim(article_code) AS item_code,
             count(DISTINCT record_id) AS n
      FROM usage_records WHERE used_at IS NOT NULL AND trim(article_code) <> '' GROUP BY ALL)
GROUP BY ALL"""
