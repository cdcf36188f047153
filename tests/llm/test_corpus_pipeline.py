"""What the stages of the corpus pipeline keep, and in which order."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d, e = map(prose, range(5))
    rows = [(7, a), (7, a), (3, a + " end"), (None, a), (None, b), (None, b), (None, b + " end"),
            (5, c), (5, d), (None, e), (8, e), (9, ""), (9, ""), (10, None), (None, ""), (None, None)]
    docs = documents(spark, [(i, text, "s") for i, text in rows])
    kept = [(r["doc_id"], r["text"] or "") for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    nameless = [text for i, text in kept if i is None]
    assert sorted(x for x in kept if x[0] is not None) == sorted(
        [(3, a + " end"), (5, c), (5, d), (8, e), (9, ""), (10, "")])
    assert len(nameless) == 2 and "" in nameless and any(text.startswith(b) for text in nameless)


def test_sequences_follow_the_mix_whatever_the_files(spark, out_dir):
    # Each text fills more than half a sequence, so each has one of its own. Late documents lie in the largest files.
    rows = [(i, f"{i} " + "word " * (600 + i), "ab"[i % 4 == 0]) for i in range(200)]
    docs = corpus_pipeline.mix(spark, documents(spark, rows), "").drop("slot").selectExpr("*", "doc_id as slot")
    for n, (low, high) in enumerate([(0, 5), (5, 30), (30, 200)]):
        docs.where(f"slot >= {low} and slot < {high}").coalesce(1).write.parquet(f"{out_dir}/docs/n={n}")
    packed = corpus_pipeline.pack(spark, spark.read.parquet(f"{out_dir}/docs"), "")
    assert [r["doc_id"] for r in packed.orderBy("sequence_id").collect()] == list(range(200))


def test_long_runs_pass_every_stage(spark, out_dir):
    runs = {100 + i: f"a{i}" + run * 1_000_000 + " b" for i, run in enumerate([" ", "\n", "x", "!"])}
    docs = documents(spark, [(i, runs.get(i, prose(i)), "s") for i in [*range(20), *runs]])
    docs.write.parquet(f"{out_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{out_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, out_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*range(20), *runs}
