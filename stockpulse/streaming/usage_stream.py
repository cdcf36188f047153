"""Monthly usage counts kept up to date from the usage log read as a stream.

Pipeline per micro-batch:

1. records without a use time or article code are dropped and codes trimmed;
2. repeated deliveries of a ``record_id`` are removed, also across batches:
   the ids seen so far live in the query's state store under the
   checkpoint, so a restart neither forgets nor double-counts them;
3. a streaming aggregation keeps the count per (site, year, article, month)
   and, in update mode, emits the full new count of every cell it touched;
4. ``foreachBatch`` writes those cells under the batch's own epoch folder;
   readers take, per cell, the count of the latest epoch.

No watermark is set: a record, however late, still updates the month it
belongs to, and a repeated delivery is recognised however long after the
first it arrives, so the de-duplication state keeps every record id.
State is kept in RocksDB, on local disk and in the checkpoint, rather than on
the JVM heap, unless the session names another state store (``disk_state``).

Step 4 never rewrites stored data: a batch writes only its own epoch folder,
and a batch replayed after a failure overwrites that same folder with the
same complete counts.  A crash at any point therefore loses nothing and
duplicates nothing.  Each epoch holds only the cells its batch touched, so
writes are proportional to the batch; reads resolve the latest epoch per
cell with one aggregation.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators.ranking import top_rows
from stockpulse.operators.usage import CELL, late_flag, usable_records, with_current_group
from stockpulse.params import check_group_n
from stockpulse.plans.record_reports import site_group_top
from stockpulse.sources import files as file_io

COUNT_SCHEMA = "site_code string, item_code string, usages bigint, epoch long, year int, month int"
TOP_SCHEMA = "site_code string, rank int, item_code string, usages bigint, epoch long, year int, month int"
MONTH = ["site_code", "year", "month"]
MONTH_FILES = 4  # files that a batch adds to a month at most


STATE_STORE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",  # a batch saves its changes, not all state
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # counting rows costs a lookup per write
}


@contextmanager
def disk_state(spark: SparkSession):
    """Queries started inside keep their state on disk; the session's settings stay as they were.

    A query takes its settings when it starts, and one that resumes from a
    checkpoint stays with the state store it began with.
    """
    unset = [key for key in DISK_STATE if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, DISK_STATE[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def write_epoch(frame: DataFrame, path: str, epoch_id: int) -> None:
    """Write one batch's rows under ``epoch=<id>``, partitioned by year and month.

    Overwriting replaces only an earlier attempt of the same epoch.  Rows are
    dealt out by month first, each month to at most ``MONTH_FILES`` tasks, so
    that not every task adds a small file to every month.  A rebalance hint
    would not do: Spark ignores it in a streaming batch.
    """
    part = F.pmod(F.xxhash64("item_code"), F.lit(MONTH_FILES))
    (frame.repartition("year", "month", part).write.mode("overwrite").partitionBy("year", "month")
     .parquet(f"{path}/epoch={epoch_id}"))


SNAPSHOT_SCHEMA = "site_code string, item_code string, usages bigint, year int, month int, upto long"


def _snapshots(counts_path: str) -> str:
    return f"{counts_path}_snapshots"


def _newest_snapshot(counts_path: str) -> int | None:
    names = file_io.list_folders(_snapshots(counts_path))
    done = [int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")
            and file_io.exists(f"{_snapshots(counts_path)}/{n}/_SUCCESS")]
    return max(done) if done else None


def latest_counts(spark: SparkSession, counts_path: str, months: DataFrame | None = None,
                  max_epoch: int | None = None) -> DataFrame:
    """The current count of every cell: its value in the latest epoch that touched it.

    Reads the newest complete snapshot (see ``compact_counts``) and only the
    epochs after it; the epoch filter prunes older epoch folders unread.
    With ``months`` (site, year, month rows) only those months are read; with
    ``max_epoch`` the counts as of that epoch are returned.
    """
    stored = spark.read.schema(COUNT_SCHEMA).parquet(counts_path)
    if max_epoch is not None:
        stored = stored.where(F.col("epoch") <= max_epoch)
    upto = _newest_snapshot(counts_path)
    if upto is not None:
        base = (spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{_snapshots(counts_path)}/upto={upto}")
                .withColumn("epoch", F.lit(upto).cast("long")).drop("upto"))
        stored = stored.where(F.col("epoch") > upto).unionByName(base)
    if months is not None:
        # their numbers too: Spark opens no folder of another month for them, which the join alone does not bring about
        number = F.col("year") * 12 + F.col("month")
        numbers = [r[0] for r in months.select(number).distinct().collect()]
        stored = stored.where(number.isin(numbers)).join(months, MONTH, "left_semi")
    return stored.groupBy(*CELL).agg(F.max_by("usages", "epoch").alias("usages"))


def compact_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold all epochs stored so far into one snapshot; returns its last epoch.

    The snapshot is written to its own ``upto=<epoch>`` folder and becomes
    visible only once complete, so compaction may run beside the stream.
    Epoch folders are left in place; those at or below the newest snapshot
    are no longer read and may be removed by the operator.
    """
    counts_path = f"{out_dir}/monthly_counts"
    stored = spark.read.schema(COUNT_SCHEMA).parquet(counts_path)
    upto = stored.agg(F.max("epoch")).first()[0]
    if upto is None:
        return None
    resolved = latest_counts(spark, counts_path, max_epoch=upto)
    (resolved.write.mode("overwrite").partitionBy("year", "month")
     .parquet(f"{_snapshots(counts_path)}/upto={upto}"))
    return int(upto)


def unique_records(stream: DataFrame) -> DataFrame:
    """Streamed records with repeated deliveries of a ``record_id`` removed, whenever they come."""
    return stream.dropDuplicates(["record_id"])


def cell_counts(stream: DataFrame) -> DataFrame:
    """Streaming counts of distinct record ids per cell (update mode)."""
    usable = usable_records(stream).select("record_id", "ingested_at", *CELL)
    return (unique_records(usable).groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("usages")))


def refresh_top(counts_path: str, top_path: str, touched: DataFrame, top_n: int, epoch_id: int) -> None:
    """Recompute the top-N lists of the (site, year, month) a batch touched.

    Only the touched months' counts are read (the months of one batch); the
    ranking is the usual per-partition limited window.  The lists are written
    under the batch's epoch, and readers keep each month's latest list.
    """
    spark = touched.sparkSession
    months = touched.select(*MONTH).distinct()
    order = [F.col("usages").desc(), F.col("item_code").asc()]
    top = top_rows(latest_counts(spark, counts_path, months), MONTH, top_n, order=order)
    write_epoch(top.select("site_code", F.col("rank").cast("int").alias("rank"), "item_code", "usages",
                           "year", "month"), top_path, epoch_id)


def start_usage_counts(stream: DataFrame, out_dir: str, checkpoint: str, top_n: int | None = None,
                       available_now: bool = True):
    """Start the counting query; with ``top_n`` also maintain the top-N lists."""
    counts_path, top_path = f"{out_dir}/monthly_counts", f"{out_dir}/top_n"

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # kept for both uses, so that the stateful counting runs once
        batch = batch.select("site_code", "item_code", "usages", "year", "month").persist()
        try:
            write_epoch(batch, counts_path, epoch_id)
            if top_n is not None:
                refresh_top(counts_path, top_path, batch, top_n, epoch_id)
        finally:
            batch.unpersist()

    writer = (cell_counts(stream).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with disk_state(stream.sparkSession):
        return writer.start()


def stored_counts(spark: SparkSession, out_dir: str, articles: DataFrame, groups: DataFrame) -> DataFrame:
    """The monthly table with each article's current group attached."""
    counts = latest_counts(spark, f"{out_dir}/monthly_counts")
    return with_current_group(counts, articles, groups).select(
        "site_code", "year", "item_code", "month", "item_group", "usages")


def latest_top(spark: SparkSession, top_path: str) -> DataFrame:
    """Each (site, year, month)'s list from the latest epoch that recomputed it."""
    lists = spark.read.schema(TOP_SCHEMA).parquet(top_path)
    latest = lists.withColumn("_last", F.max("epoch").over(Window.partitionBy(*MONTH)))
    return latest.where(F.col("epoch") == F.col("_last")).drop("_last", "epoch")


def stored_top(spark: SparkSession, out_dir: str, articles: DataFrame, groups: DataFrame) -> DataFrame:
    """Each month's latest top-N list with the articles' current groups."""
    top = latest_top(spark, f"{out_dir}/top_n")
    return with_current_group(top, articles, groups).select(
        "site_code", "year", "month", "rank", "item_group", "item_code", "usages")


def stored_group_top(spark: SparkSession, out_dir: str, articles: DataFrame, groups: DataFrame, top_n: int) -> DataFrame:
    """The top-N list of every site, article group and month, from the counts stored so far.

    Lists are ranked when read: an article that changes its group moves to the
    other lists at once, also in months that no new record touches.
    """
    check_group_n(top_n)
    return site_group_top(stored_counts(spark, out_dir, articles, groups), top_n)


# ---------------------------------------------------------------- late records

LATE_SCHEMA = ("site_code string, item_code string, on_time bigint, quarantined bigint, year int, month int")


def start_late_quarantine(stream: DataFrame, out_dir: str, checkpoint: str, days: int = 7,
                          available_now: bool = True):
    """Count streamed records per cell, setting aside those more than ``days``
    after their month closed.

    Too-late records are appended to a quarantine table (each batch under its
    own epoch folder, so a replay rewrites rather than duplicates them); the
    counts table holds on-time and quarantined distinct records per cell.
    Whether a record is too late depends on the record alone, so results do
    not depend on batch boundaries.
    """
    counts_path, quarantine_path = f"{out_dir}/counts", f"{out_dir}/quarantine"
    usable = usable_records(stream).withColumn("_late", late_flag(days))
    unique = unique_records(usable)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(F.col("_late")).drop("_late", "_part")
             .write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch_id}"))
            delta = batch.groupBy(*CELL).agg(
                F.sum(F.when(~F.col("_late"), 1).otherwise(0)).cast("long").alias("on_time"),
                F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("long").alias("quarantined"))
            _add_counts(delta, counts_path, epoch_id)
        finally:
            batch.unpersist()

    writer = (unique.writeStream.outputMode("append").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with disk_state(stream.sparkSession):
        return writer.start()


def _add_counts(delta: DataFrame, path: str, epoch_id: int) -> None:
    """Store one batch's increments under its epoch; totals are summed on read.

    Keeping increments per epoch makes a replayed batch overwrite its own
    folder instead of adding twice.
    """
    delta.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def late_quarantine_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.schema(LATE_SCHEMA + ", epoch long").parquet(f"{out_dir}/counts")
    return parts.groupBy("site_code", "year", "month", "item_code").agg(
        F.sum("on_time").cast("long").alias("on_time"), F.sum("quarantined").cast("long").alias("quarantined"))
