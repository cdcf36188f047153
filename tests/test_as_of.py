"""Groups as valid at the time of use: version changes inside and at the start of a month."""

import datetime as dt

from pyspark.sql import types as T

from stockpulse.plans import record_reports as rr

UTC = dt.timezone.utc
RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("used_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("article_code", T.StringType()),
    T.StructField("site_code", T.StringType()), T.StructField("user_ref", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("comment", T.StringType()),
])
ARTICLE_SCHEMA = T.StructType([
    T.StructField("article_code", T.StringType()), T.StructField("group_code", T.StringType()),
    T.StructField("article_name", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("is_active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])
GROUP_SCHEMA = "group_code string, group_name string, category string, created_at timestamp"


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def test_as_of_groups(spark):
    # invented article history: A changes group on 15 Feb at noon; its first version starts
    # exactly at the start of January; B's first version starts on 10 March at noon
    articles = spark.createDataFrame([
        ("A", "G1", "a", None, None, True, dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("A", "G2", "a", None, None, True, at(2, 15)),
        ("A", "G2", "a", None, None, True, at(2, 15)),   # an exact copy
        ("B", "G1", "b", None, None, True, at(3, 10)),
        ("B", "GX", "b", None, None, True, at(4, 1, 0)),  # a group the group list lacks
    ], ARTICLE_SCHEMA)
    groups = spark.createDataFrame([("G1", "One", "c", at(1, 1)), ("G2", "Two", "c", at(1, 1))], GROUP_SCHEMA)
    uses = [(1, at(1, 5), "A"), (2, at(2, 10), "A"), (3, at(2, 15), "A"), (4, at(2, 20), "A"),
            (4, at(2, 20), "A"), (5, at(3, 2), "A"), (6, at(3, 5), "B"), (7, at(3, 12), "B"),
            (8, at(4, 3), "B"), (9, at(3, 3), "C"), (10, dt.datetime(2024, 3, 31, 23, 59, tzinfo=UTC), " B ")]
    records = spark.createDataFrame([(r, u, u, c, "S1", "u", "scan", None) for r, u, c in uses], RECORD_SCHEMA)
    got = sorted(((r.month, r.item_code, r.item_group, r.usages)
                  for r in rr.as_of_cells(records, articles, groups).collect()),
                 key=lambda t: tuple(str(x) for x in t))
    assert got == sorted([
        (1, "A", "One", 1),
        (2, "A", "One", 1), (2, "A", "Two", 2),     # the change at noon on 15 Feb splits February
        (3, "A", "Two", 1),
        (3, "B", None, 1), (3, "B", "One", 2),      # before B's first version there is no group
        (4, "B", None, 1),                          # GX is not in the group list
        (3, "C", None, 1),                          # unknown article
    ], key=lambda t: tuple(str(x) for x in t))
