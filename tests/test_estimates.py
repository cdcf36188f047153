"""The bounded-memory estimates against exact answers computed by brute force in pandas."""

from stockpulse.functions.columns import clean_code
from stockpulse.plans import record_reports as rr
from stockpulse.sources.tables import read_table

MONTH = ["site_code", "year", "month"]


def usable_pandas(spark, sf_dir):
    """The usable records, with the trimmed code and UTC year and month, as pandas."""
    records = read_table(spark, sf_dir, "usage_records")
    pdf = records.select("record_id", "site_code", "user_ref", "used_at",
                         clean_code("article_code").alias("item_code")).toPandas()
    pdf = pdf[pdf.used_at.notna() & pdf.item_code.notna()].copy()
    pdf["year"] = pdf.used_at.dt.year.astype(int)
    pdf["month"] = pdf.used_at.dt.month.astype(int)
    return pdf


def test_heavy_hitters_meet_error_bounds(spark, sf_dir):
    phi, eps = 0.01, 0.001
    pdf = usable_pandas(spark, sf_dir)
    true = pdf.groupby(MONTH + ["item_code"]).size().rename("true").reset_index()
    true["T"] = true.groupby(MONTH)["true"].transform("sum")
    got = rr.approx_top_articles(spark, sf_dir, phi, eps).toPandas()
    merged = got.merge(true, on=MONTH + ["item_code"], how="left")
    assert merged["true"].notna().all()
    assert (merged["true"] >= (phi - eps) * merged["T"]).all()
    assert ((merged["est"] >= merged["true"]) & (merged["est"] <= merged["true"] + eps * merged["T"])).all()
    must = true[true["true"] >= phi * true["T"]]
    found = set(map(tuple, got[MONTH + ["item_code"]].values.tolist()))
    assert all(tuple(r) in found for r in must[MONTH + ["item_code"]].values.tolist())


def test_distinct_users_within_five_percent(spark, sf_dir):
    pdf = usable_pandas(spark, sf_dir)
    pdf = pdf[pdf.user_ref.notna()]
    exact = pdf.groupby(MONTH + ["item_code"])["user_ref"].nunique().rename("exact").reset_index()
    got = rr.approx_distinct_users(spark, sf_dir).toPandas()
    merged = exact.merge(got, on=MONTH + ["item_code"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged["users"] - merged["exact"]).abs() <= 0.05 * merged["exact"]).all()


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    cells = rr.monthly_usage(spark, sf_dir).toPandas()
    got = rr.approx_usage_quantiles(spark, sf_dir).toPandas().set_index(MONTH)
    assert len(got) == cells.groupby(MONTH).ngroups
    for key, group in cells.groupby(MONTH):
        values = sorted(group["usages"].tolist())
        n = len(values)
        row = got.loc[key]
        assert row["articles"] == n
        tol = max(1.0, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, col)
            assert any(abs(r - q * n) <= tol for r in ranks), (key, col, v, ranks[:3], q * n)
