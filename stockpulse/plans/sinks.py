"""Report outputs: spreadsheet files per workbook and partitioned tables.

Spreadsheets are assembled per workbook inside ``applyInPandas``: the rows of
one workbook's report are at most N per month and group, so a group never
carries more than the report itself.  Each file is written from the executor
with a temporary name and a rename, into a folder of its run, and every sink
records what it wrote in a small manifest table that it returns, so the returned
frame does not re-run the writes when it is read again.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.params import check_group_n, check_month_n
from stockpulse.plans import sheet_reports as sr
from stockpulse.session import run_folder
from stockpulse.sources import files as file_io
from stockpulse.sources import xlsx
from stockpulse.sources.tables import SHEET_COLUMNS, resolve_year, usage_sheets

MONTHLY_HEADER = SHEET_COLUMNS + ["rank"]
GROUP_HEADER = ["month", "rank", "item_code", "usages"]


def _listed(frame: DataFrame, out_dir: str) -> DataFrame:
    """Compute ``frame``, which writes the files, and return its manifest of them.

    The manifest in ``{out_dir}/_manifest`` lists the files of the latest run
    only, each with its ``folder``. Files of earlier runs stay in theirs.
    """
    manifest = f"{out_dir.rstrip('/')}/_manifest"
    frame.write.mode("overwrite").parquet(manifest)
    return frame.sparkSession.read.schema(frame.schema).parquet(manifest)


def with_target(rows: DataFrame, out_dir: str, file_name: str | Column, owner: str = "workbook_id") -> DataFrame:
    """Adds the ``_folder`` and ``_file`` that each owner's spreadsheet is written to, in a folder of this run."""
    name = F.col(owner).cast("string")
    safe = name if rows.schema[owner].dataType.simpleString() != "string" else F.md5(name)
    folder = F.concat(F.lit(f"{out_dir.rstrip('/')}/run={uuid.uuid4().hex[:12]}/{owner}="), safe)
    return rows.withColumn("_folder", folder).withColumn(
        "_file", file_name if isinstance(file_name, Column) else F.lit(file_name))


def _owner_types(rows: DataFrame, owner: list[str]) -> str:
    return ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in owner)


def save_monthly_lists(rows: DataFrame, owner: list[str], header: list[str] = MONTHLY_HEADER) -> DataFrame:
    """One single-sheet spreadsheet of the ``header`` columns per ``owner`` group, rows by month then rank.

    ``rows`` also carry ``_folder`` and ``_file``, the target of their group's
    file.  Returns one manifest row per file, lazily: the files are written
    when the result is computed.
    """

    def write(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["month", "rank"], kind="stable")
        values = [tuple(xlsx.plain_values(r)) for r in pdf[header].astype(object).itertuples(index=False, name=None)]
        first = pdf.iloc[0]
        file_io.write_file_atomic(f"{first['_folder']}/{first['_file']}",
                                  xlsx.workbook_bytes([("Sheet1", header, values)]))
        return pd.DataFrame([(*key, first["_file"], 1, len(values), first["_folder"])],
                            columns=[*owner, "file_name", "sheets", "data_rows", "folder"])

    cols = list(dict.fromkeys([*owner, *header, "_folder", "_file"]))
    return rows.select(*cols).groupBy(*owner).applyInPandas(
        write, f"{_owner_types(rows, owner)}, file_name string, sheets int, data_rows long, folder string")


def save_group_lists(rows: DataFrame, owner: list[str]) -> DataFrame:
    """One spreadsheet per ``owner`` group with a tab per article group, in ascending group order.

    ``rows`` carry the report columns, the tab ``label`` of their group, and
    ``_folder`` and ``_file``.  Returns one manifest row per tab.
    """

    def write(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        sheets, report = [], []
        for position, group in enumerate(sorted(pdf["item_group"].unique()), start=1):
            part = pdf[pdf["item_group"] == group].sort_values(["month", "rank"], kind="stable")
            values = [tuple(xlsx.plain_values(r)) for r in part[GROUP_HEADER].astype(object).itertuples(index=False, name=None)]
            sheets.append((part["label"].iloc[0], GROUP_HEADER, values))
            report.append((*key, first["_file"], position, group, len(values), first["_folder"]))
        file_io.write_file_atomic(f"{first['_folder']}/{first['_file']}", xlsx.workbook_bytes(sheets))
        return pd.DataFrame(report, columns=[*owner, "file_name", "position", "item_group", "data_rows", "folder"])

    cols = list(dict.fromkeys([*owner, "item_group", *GROUP_HEADER, "label", "_folder", "_file"]))
    return rows.select(*cols).groupBy(*owner).applyInPandas(
        write, f"{_owner_types(rows, owner)}, file_name string, position int, item_group string, data_rows long, folder string")


def write_monthly_workbooks(kept: DataFrame, year: int, top_n: int, out_dir: str) -> DataFrame:
    """One single-sheet spreadsheet per workbook, rows by month then rank."""
    rows = with_target(kept, out_dir, sr.MONTHLY_LIST.format(n=top_n, y=year))
    return _listed(save_monthly_lists(rows, ["workbook_id"]), out_dir).drop("folder")


def write_group_workbooks(kept: DataFrame, labels: DataFrame, year: int, top_n: int, out_dir: str) -> DataFrame:
    """One spreadsheet per workbook with a tab per group, groups in ascending order."""
    rows = kept.select("workbook_id", "item_group", *GROUP_HEADER).join(
        labels.select("workbook_id", "item_group", "label"), ["workbook_id", "item_group"], "left")
    rows = with_target(rows, out_dir, sr.GROUP_CHECK.format(n=top_n, y=year))
    return _listed(save_group_lists(rows, ["workbook_id"]), out_dir).drop("folder")


GROUP_FOLDER = "group_folder"


def write_slice(frame: DataFrame, path: str, run: dict[str, int], partition_cols: list[str] | None = None,
                order: tuple = (), tasks: int | None = None) -> None:
    """Replace everything that an earlier run with the same ``run`` values left below ``path``.

    The slice has a folder of its own, ``year=.../top_n=...``, which is
    overwritten whole: a run without rows empties it, and other runs' slices
    stay.  With ``partition_cols`` the rows are spread by these columns first,
    large partitions over several tasks, so no task adds a small file to each.
    With ``tasks`` each of so many tasks writes one even stretch of the rows in
    their order, however large a partition is.
    """
    folder = "/".join([path, *(f"{name}={value}" for name, value in run.items())])
    if partition_cols and tasks:
        frame = frame.repartitionByRange(tasks, *partition_cols, *order)
    elif partition_cols:
        frame = frame.hint("rebalance", *[F.col(c) for c in partition_cols])
    frame = frame.drop(*run)
    if sort_cols := [*(partition_cols or []), *order]:
        frame = frame.sortWithinPartitions(*sort_cols)
    writer = frame.write.mode("overwrite")
    (writer.partitionBy(*partition_cols) if partition_cols else writer).parquet(folder)


def with_group_folder(frame: DataFrame) -> DataFrame:
    """Adds the name of each group's folder, a digest, since a group's own name may be
    empty or longer than a folder's may be.  The group itself stays a data column."""
    return frame.withColumn(GROUP_FOLDER, F.md5("item_group"))


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table with an explicit schema, so partition values
    keep their text ('007' stays '007')."""
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- entry points

def monthly_workbook_sink(spark: SparkSession, data_dir: str, year: int | None = None, top_n: int = sr.DEFAULT_N,
                          out_dir: str | None = None) -> DataFrame:
    """Write each workbook's monthly top-N list as a one-sheet spreadsheet."""
    check_month_n(top_n)
    sheets = usage_sheets(spark, data_dir)
    year = resolve_year(sheets, year)
    kept = sr.monthly_top_rows(sheets, year, top_n)
    return write_monthly_workbooks(kept, year, top_n, out_dir or run_folder(spark, "monthly_workbooks"))


def group_workbook_sink(spark: SparkSession, data_dir: str, year: int | None = None, top_n: int = sr.DEFAULT_N,
                        out_dir: str | None = None) -> DataFrame:
    """Write each workbook's group top-N lists as one spreadsheet with a tab per group."""
    check_group_n(top_n)
    sheets = usage_sheets(spark, data_dir)
    year = resolve_year(sheets, year)
    kept = sr.group_top_rows(sheets, year, top_n)
    labels = sr.tab_labels(sheets, year)
    return write_group_workbooks(kept, labels, year, top_n, out_dir or run_folder(spark, "group_workbooks"))


PARTITIONED_SCHEMA = ("workbook_id bigint, item_group string, month int, rank int, item_code string, "
                      "usages double, year int, top_n int")


def partitioned_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group top-N results for N = 5, 10 and 5 again, stored by year, N and group.

    The third run replaces exactly what the first wrote, so reading the
    location back gives every row of both reports once.
    """
    sheets = usage_sheets(spark, data_dir)
    year = resolve_year(sheets, None)
    path = out_dir or run_folder(spark, "group_top")
    for top_n in (5, 10, 5):
        report = sr.group_report_columns(sr.group_top_rows(sheets, year, top_n))
        write_slice(with_group_folder(report), path, {"year": year, "top_n": top_n}, [GROUP_FOLDER])
    back = read_partitioned(spark, path, PARTITIONED_SCHEMA)
    return back.select("year", "top_n", "workbook_id", "item_group", "month", "rank", "item_code", "usages")


# ================================================================ SQL statements of the results
# DuckDB dialect; earliest year, N = 5.

MONTHLY_WORKBOOK_SINK_SQL = f"""WITH {sr.MONTHLY_KEPT_CTE}
SELECT workbook_id, 'Top_5_Artikel_pro_Monat_' || CAST(any_value(year) AS VARCHAR) || '.xlsx' AS file_name,
       1 AS sheets, count(*) AS data_rows
FROM kept GROUP BY workbook_id"""

GROUP_WORKBOOK_SINK_SQL = f"""WITH {sr.GROUP_KEPT_CTE}
SELECT workbook_id, 'Check_Top5_AllGroups_' || CAST(any_value(year) AS VARCHAR) || '.xlsx' AS file_name,
       CAST(row_number() OVER (PARTITION BY workbook_id ORDER BY item_group) AS INTEGER) AS position,
       item_group, count(*) AS data_rows
FROM kept GROUP BY workbook_id, item_group"""

PARTITIONED_SINK_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH {sr.GROUP_KEPT_CTE.replace('rank <= 5', f'rank <= {n}')}
    SELECT year, {n} AS top_n, workbook_id, item_group, month, rank, item_code, usages FROM kept)"""
    for n in (5, 10))
