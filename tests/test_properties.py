"""Laws of the ranking steps, checked on generated sheets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import sheet
from stockpulse.operators.ranking import number_rows, usable_rows
from stockpulse.plans import sheet_reports as sr

ROWS = st.lists(
    st.tuples(st.sampled_from(["G1", "G2", None]), st.sampled_from(["A", "B", "C", "a", None]),
              st.sampled_from([1, 2, 3, 13, None]),
              st.one_of(st.none(), st.integers(min_value=-2, max_value=4).map(float))),
    min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _sheet(spark, rows):
    return sheet(spark, [(i + 1, g, c, m, u) for i, (g, c, m, u) in enumerate(rows)])


@SETTINGS
@given(rows=ROWS, n=st.integers(min_value=1, max_value=4))
def test_top_n_is_prefix_of_top_n_plus_one(spark, rows, n):
    df = _sheet(spark, rows)
    small = {r.row_id for r in sr.first_rows_per_month(df, 2024, n).collect()}
    large = {r.row_id for r in sr.first_rows_per_month(df, 2024, n + 1).collect()}
    assert small <= large


@SETTINGS
@given(rows=ROWS, n=st.integers(min_value=1, max_value=4))
def test_ranks_run_one_to_min_n_rows(spark, rows, n):
    df = _sheet(spark, rows)
    kept = sr.first_rows_per_month(df, 2024, n).groupBy("month").count().collect()
    sizes = usable_rows(df).groupBy("month").count().collect()
    expected = {r.month: min(n, r["count"]) for r in sizes}
    assert {r.month: r["count"] for r in kept} == expected


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_distributed_numbering_equals_window(spark, rows, parts):
    df = usable_rows(_sheet(spark, rows))
    got = number_rows(df, ["workbook_id", "month"], "pos", partitions=parts)
    w = Window.partitionBy("workbook_id", "month").orderBy(F.col("usages").desc_nulls_last(), "src_row")
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("row_id", "pos").collect()) == sorted(want.select("row_id", "pos").collect())


@SETTINGS
@given(rows=ROWS)
def test_repartitioning_changes_nothing(spark, rows):
    df = _sheet(spark, rows)
    a = sorted(sr.monthly_top_rows(df, 2024, 2).collect())
    b = sorted(sr.monthly_top_rows(df.repartition(3, "item_code"), 2024, 2).collect())
    assert a == b


@SETTINGS
@given(rows=ROWS)
def test_intensity_in_unit_interval(spark, rows):
    cells = sr.heatmap_rows(_sheet(spark, rows), 2024, 2).collect()
    assert all(0.0 <= c.intensity <= 1.0 for c in cells)
    per_item = {}
    for c in cells:
        per_item.setdefault(c.item_code, set()).add(c.month)
    assert all(set(range(1, 13)) <= months for months in per_item.values())


def test_every_heatmap_article_has_twelve_months(spark, sf_dir):
    cells = sr.heatmap_cells(spark, sf_dir, top_n=7)
    per_article = cells.groupBy("workbook_id", "item_group", "item_code").agg(
        F.count_distinct(F.when(F.col("month").between(1, 12), F.col("month"))).alias("months"))
    assert per_article.count() > 0
    assert per_article.where(F.col("months") != 12).count() == 0


@SETTINGS
@given(hot=st.integers(min_value=0, max_value=300), others=st.lists(
    st.tuples(st.sampled_from(["S2", "S3"]), st.sampled_from([2023, 2024]), st.text("ab0", max_size=3)),
    max_size=30, unique=True))
def test_ordered_positions_equal_a_window(spark, hot, others):
    from stockpulse.operators.ranking import ordered_positions
    rows = [("S1", 2024, f"{i:04d}") for i in range(hot)] + others  # S1 2024 is the hot group
    df = spark.createDataFrame(rows, "site string, year int, code string")
    got = ordered_positions(df, ["site", "year"], ["code"], "pos", partitions=8)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("site", "year").orderBy("code")))
    assert sorted(got.collect()) == sorted(want.collect())
