"""Streaming counts: repeats across batches, restarts, late records and the optional horizon."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import types as T

from stockpulse.streaming import usage_stream

RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("used_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("article_code", T.StringType()),
    T.StructField("site_code", T.StringType()), T.StructField("user_ref", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("comment", T.StringType()),
])


def ts(day, month=1, year=2024):
    return dt.datetime(year, month, day, 12, 0, tzinfo=dt.timezone.utc)


# Invented usage records: (record_id, used_at, ingested_at, article_code)
FIRST = [(1, ts(3), ts(3), "A"), (2, ts(4), ts(4), " A "), (3, ts(5), ts(5), "B"),
         (4, None, ts(5), "A"), (5, ts(6), ts(6), "  ")]
SECOND = [(1, ts(3), ts(3), "A"),            # the same record delivered again
          (6, ts(20), ts(2, 2), "A"),        # late, after January closed
          (7, ts(2, 2), ts(2, 2), "B")]


def frame(spark, rows):
    return spark.createDataFrame([(r, u, i, c, "S1", "u", "scan", None) for r, u, i, c in rows], RECORD_SCHEMA)


def run_counts(spark, drops, out, ckpt):
    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(drops)
    query = usage_stream.start_usage_counts(stream, out, ckpt, top_n=1)
    query.awaitTermination()
    assert query.exception() is None


def test_counts_survive_restart_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    drops, out, ckpt = f"{root}/drops", f"{root}/out", f"{root}/ckpt"
    frame(spark, FIRST).coalesce(1).write.mode("append").parquet(drops)
    run_counts(spark, drops, out, ckpt)
    frame(spark, SECOND).coalesce(1).write.mode("append").parquet(drops)
    run_counts(spark, drops, out, ckpt)  # a new query resumes from the checkpoint
    counts = usage_stream.latest_counts(spark, f"{out}/monthly_counts")
    got = sorted((r.item_code, r.month, r.usages) for r in counts.collect())
    assert got == [("A", 1, 3), ("B", 1, 1), ("B", 2, 1)]
    top = usage_stream.latest_top(spark, f"{out}/top_n")
    assert sorted((r.month, r.item_code, r.rank) for r in top.collect()) == [(1, "A", 1), (2, "B", 1)]


def test_replayed_epoch_replaces_its_own_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    path = f"{root}/counts"
    row = ("S1", "A", 2, 2024, 1)
    cols = ["site_code", "item_code", "usages", "year", "month"]
    usage_stream.write_epoch(spark.createDataFrame([row], cols), path, 0)
    usage_stream.write_epoch(spark.createDataFrame([("S1", "A", 5, 2024, 1), ("S1", "B", 1, 2024, 1)], cols), path, 1)
    usage_stream.write_epoch(spark.createDataFrame([("S1", "A", 5, 2024, 1), ("S1", "B", 1, 2024, 1)], cols), path, 1)
    got = sorted((r.item_code, r.usages) for r in usage_stream.latest_counts(spark, path).collect())
    assert got == [("A", 5), ("B", 1)]


def test_compaction_keeps_counts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    path = f"{root}/monthly_counts"
    cols = ["site_code", "item_code", "usages", "year", "month"]
    usage_stream.write_epoch(spark.createDataFrame([("S1", "A", 2, 2024, 1), ("S1", "B", 1, 2024, 2)], cols), path, 0)
    usage_stream.write_epoch(spark.createDataFrame([("S1", "A", 4, 2024, 1)], cols), path, 1)
    assert usage_stream.compact_counts(spark, root) == 1
    usage_stream.write_epoch(spark.createDataFrame([("S1", "B", 3, 2024, 2)], cols), path, 2)
    got = sorted((r.item_code, r.usages) for r in usage_stream.latest_counts(spark, path).collect())
    assert got == [("A", 4), ("B", 3)]
    assert usage_stream.compact_counts(spark, root) == 2
    again = sorted((r.item_code, r.usages) for r in usage_stream.latest_counts(spark, path).collect())
    assert again == got


def test_counting_keeps_its_state_on_disk(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    frame(spark, FIRST).coalesce(1).write.parquet(f"{root}/drops")
    run_counts(spark, f"{root}/drops", f"{root}/out", f"{root}/ckpt")
    with open(f"{root}/ckpt/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(key, None) == before


def test_a_batch_adds_few_files_to_a_month(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    # made up for the test: 400 articles used in one month
    rows = [(i, ts(3), ts(3), f"A{i}") for i in range(400)]
    frame(spark, rows).coalesce(1).write.parquet(f"{root}/drops")
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 12)
    try:
        run_counts(spark, f"{root}/drops", f"{root}/out", f"{root}/ckpt")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    files = glob.glob(f"{root}/out/monthly_counts/epoch=0/year=2024/month=1/*.parquet")
    assert 1 <= len(files) <= usage_stream.MONTH_FILES
    assert usage_stream.latest_counts(spark, f"{root}/out/monthly_counts").count() == 400


def test_counts_of_some_months_leave_the_others_unread(spark):
    path = tempfile.mkdtemp(prefix="stream-test-") + "/counts"
    cols = ["site_code", "item_code", "usages", "year", "month"]
    usage_stream.write_epoch(spark.createDataFrame([("S1", "A", 2, 2024, 1), ("S1", "B", 1, 2024, 2)], cols), path, 0)
    for name in glob.glob(f"{path}/epoch=0/year=2024/month=2/*.parquet"):
        with open(name, "wb") as file:
            file.write(b"made up for the test: no Parquet file")
    months = spark.createDataFrame([("S1", 2024, 1)], "site_code string, year int, month int")
    counts = usage_stream.latest_counts(spark, path, months)
    assert [(r.item_code, r.month, r.usages) for r in counts.collect()] == [("A", 1, 2)]
