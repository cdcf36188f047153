"""The text operators against plain Python, on small rows made up for the tests."""

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import jaccard_join, language_model, mixing, packing, quality_rules, secrets, toxicity, warc
from stockpulse.llm.fingerprints import changed_paragraphs, likeness, text_tree, with_fingerprints
from stockpulse.llm.url_filters import filter_urls, rule_table
from test_plans import plan_text

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Ünï 𝄞 cödé! \x0b end", "a b c d e f g h " * 40, "x" * 30_000]
SCHEMA = "doc_id long, text string, source string, score string, rule string, secrets string"


def documents(spark, texts, first_id=0):
    """Rows with the given texts; the last three columns bear names that results use too."""
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "own", "own", "own") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one of them in a row that occurs twice and one in a row without an id."""
    rows = documents(spark, ODD_TEXTS)
    return rows.unionByName(rows.where("doc_id = 3")).unionByName(rows.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))


def test_quality_counts_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c d e a b c d e a b\n\n x \nx\nx $#", "z " * 9, prose(1)]
    docs = documents(spark, texts)
    model = quality_rules.fit_quality(docs, docs.where("doc_id = 10"), buckets=50)
    found = {r["doc_id"]: r for r in quality_rules.with_quality(docs, model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert found[10]["kept"] and found[10]["ratio"] > 0 and found[0]["ratio"] is None and not found[0]["kept"]


def test_quality_ratio_matches_its_definition(spark):
    docs = documents(spark, ["a b", "a a", "c"])
    model = quality_rules.fit_quality(docs, docs.where("doc_id = 0"), buckets=8)
    bags = {r[0]: r[1] for r in docs.select("doc_id", quality_rules.ngram_buckets(F.col("text"), 8)).collect()}
    raw, target = Counter(b for bag in bags.values() for b in bag), Counter(bags[0])
    ratio = [np.log((target[b] + 1) / (len(bags[0]) + 8)) - np.log((raw[b] + 1) / (sum(raw.values()) + 8)) for b in range(8)]
    score = docs.where("doc_id = 1").select(model.score(F.col("text"))).first()[0]
    assert score == pytest.approx(np.mean([ratio[b] for b in bags[1]]))


def test_quality_rejects_what_good_documents_do_not_resemble(spark, out_dir):
    # Made-up damage: in every tenth text, symbols stick to one word in twenty.
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(30)}" + "#$" * (i % 10 == 0 and k % 20 == 0) for k in range(60)) for i in range(600)]
    docs = documents(spark, texts)
    docs.write.parquet(out_dir + "/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality")).write.parquet(out_dir + "/labels.parquet")
    rows = quality_rules.quality_report(spark, out_dir).select("doc_id", "kept", "ratio").collect()
    damaged = [r for r in rows if r["doc_id"] % 10 == 0]
    assert sum(r["kept"] for r in damaged) < len(damaged) / 10, sorted(r["ratio"] for r in damaged)
    good = docs.where("doc_id % 10 <> 0")
    held_out = good.where("doc_id % 3 = 0")
    model = quality_rules.fit_quality(docs, good.where("doc_id % 3 <> 0"))
    least = quality_rules.least_ratio(docs, held_out, model, max_loss=0.05)
    assert quality_rules.with_quality(held_out, model, min_ratio=least).where("not kept").count() == held_out.count() // 20


def test_least_ratio_follows_from_every_good_document(spark):
    rng = random.Random(5)
    docs = documents(spark, [" ".join(f"w{rng.randrange(99)}" for _ in range(12)) for _ in range(4_500)])
    model = quality_rules.fit_quality(docs, docs.where("doc_id % 3 = 0"), buckets=500)
    ratios = sorted(r["ratio"] for r in quality_rules.with_quality(docs, model).where("not base_failed").collect())
    least = quality_rules.least_ratio(docs, docs, model, max_loss=0.1)
    assert least == ratios[len(ratios) // 10] and len(ratios) > 4_000


def test_least_ratio_needs_no_texts_of_scored_documents(spark):
    docs = documents(spark, [prose(i, 30) for i in range(60)])
    model = quality_rules.fit_quality(docs, docs.where("doc_id % 3 = 0"), buckets=500)
    good = docs.where("doc_id % 3 = 1")
    scored = quality_rules.with_quality(docs, model).drop("text")
    assert quality_rules.least_ratio(scored, good, max_loss=0.2) == quality_rules.least_ratio(docs, good, model, max_loss=0.2) != 0


def test_texts_are_dealt_out_by_id_however_few_are_trusted(spark):
    docs = documents(spark, [prose(i, 30) for i in range(9)])
    plan = plan_text(quality_rules.ngram_counts(docs, docs.where("doc_id = 1"), buckets=50))
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_archive_restores_records_and_shares_payloads(spark, out_dir):
    shared, short = "p" * 100, "q" * 99
    pages = spark.createDataFrame([(5, "u5", shared), (2, None, shared), (9, "u9", shared), (1, "u1", short),
                                   (3, "u3", short), (4, "u4", None), (None, "u", shared)],
                                  "page_id long, url string, html string")
    noon = F.lit("2024-02-29 12:00:00+00:00").cast("timestamp")
    records = warc.records_of(pages, "page_id", "url", "html", captured_at=noon)
    warc.write_archive(records, out_dir + "/archive")
    restored = warc.read_archive(spark, out_dir + "/archive")
    assert spark.read.parquet(out_dir + "/archive/payloads").count() == 3
    columns = ["record_id", "record_type", "refers_to", "digest", "header", "payload"]
    assert sorted(map(str, restored.select(columns).collect())) == sorted(map(str, records.select(columns).collect()))
    found = {r["record_id"]: (r["record_type"], r["refers_to"]) for r in restored.collect()}
    assert found == {2: ("response", None), 5: ("revisit", 2), 9: ("revisit", 2), 1: ("response", None),
                     3: ("response", None), 4: ("response", None), None: ("response", None)}
    warc.export_warc(restored, out_dir + "/files")
    exported = {(bytes(r["header"]), bytes(r["payload"])) for r in warc.read_warc(spark, out_dir + "/files/*.gz").collect()}
    assert exported == {(bytes(r["header"]), b"" if r["record_type"] == "revisit" else bytes(r["payload"]))
                        for r in records.collect()}
    for header, payload in exported:
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:-2])
        assert fields.keys() >= {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
        assert fields["WARC-Date"] == "2024-02-29T12:00:00Z" and int(fields["Content-Length"]) == len(payload)
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_warc_files_of_other_writers(spark, out_dir):
    def record(body):  # made up for the test: each record compressed by itself, fields in another case and order
        return b"WARC/1.0\r\ncontent-length: %d\r\nWARC-Type: resource\r\n\r\n%s\r\n\r\n" % (len(body), body)

    bodies = [b"", b"\r\n\r\nWARC/1.0\r\n\r\n", bytes(range(256))]
    os.makedirs(out_dir + "/other")
    with open(out_dir + "/other/a.warc.gz", "wb") as out:
        out.write(b"".join(gzip.compress(record(body)) for body in bodies))
    with open(out_dir + "/other/b.warc", "wb") as out:
        out.write(record(b"plain"))
    found = [bytes(r["payload"]) for r in warc.read_warc(spark, out_dir + "/other").collect()]
    assert sorted(found) == sorted([*bodies, b"plain"])
    with open(out_dir + "/other/cut.warc", "wb") as out:
        out.write(record(b"cut off")[:-6])
    with pytest.raises(Exception, match="incomplete WARC record in .*cut.warc"):
        warc.read_warc(spark, out_dir + "/other").collect()


def test_damaged_payload_fails_the_read(spark, out_dir):
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    warc.write_archive(warc.records_of(pages, "page_id", "url", "html"), out_dir + "/a")
    wrong = spark.read.parquet(out_dir + "/a/payloads").withColumn("payload", F.lit("y").cast("binary")).collect()
    spark.createDataFrame(wrong).write.mode("overwrite").parquet(out_dir + "/a/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, out_dir + "/a").collect()


def test_url_rules_match_a_loop_over_all_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/x"),
             ("block", "net", ""), ("block", "a.net", "/"), ("allow", "a.net", "/"), ("block", "", "/")]
    urls = [None, "", "example.com/en/", "http://EXAMPLE.com/en/1", "http://www.example.com/en/xy?q=/en/", "x://net",
            "http://notexample.com/en/", "http://b.a.net/", "http://a.net?x", "http://com", "http://com/#/", "://net/a//b",
            "http://www.example.com/en/xy?q=/en/"]
    pages = documents(spark, urls).withColumnRenamed("text", "url")
    for row in filter_urls(pages, rule_table(spark, rules)).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for v, h, p in rules
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, 0, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *best[3:]), row["url"]


def linked(texts, words, percent):
    """Component of each text by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    name = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in texts}


@pytest.mark.parametrize("block_docs", [512, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block_docs)
    texts = [*ODD_TEXTS, "ONE"]
    rng = random.Random(5)
    for seed in range(3):  # chains of edits, each of them near the one before
        words = prose(seed, 80).split()
        for _ in range(12):
            words[rng.randrange(80)] = f"new{rng.random()}"
            texts.append(" ".join(words))
    found = jaccard_join.near_duplicates(documents(spark, texts), words=4, percent=80).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == linked(dict(enumerate(texts)), 4, 80)


def test_divide_skip_finds_all_numbers_in_enough_lists():
    rng = random.Random(3)
    for _ in range(200):
        lists = [sorted(rng.sample(range(12), rng.randrange(1, 12))) for _ in range(rng.randrange(1, 9))]
        need = rng.randrange(1, 9)
        counts = Counter(n for numbers in lists for n in numbers)
        found = {n for n, long, count in jaccard_join.divide_skip(lists, need) if count + sum(n in x for x in long) >= need}
        assert found == {n for n, count in counts.items() if count >= need}


def test_secrets_are_found_judged_and_masked(spark):
    # Made-up credentials.
    live, example = "k3yK3yk3yZ", "AKIAEXAMPLE123456"
    texts = [f"é𝄞 my Token = '{live}'", f"use {example} here", f"{example}", f"a {example}", "f" * 32 + " f0 " + "0a" * 20,
             "token=short secret: short2", "password:secret=abcdefgh12", None, "", f"use {example} here",
             "opaque Zz9Yy8Xx7Ww6Vv5Uu4Tt3Ss2 here"]
    found = {r["doc_id"]: r for r in secrets.with_secrets(documents(spark, texts)).withColumn(
        "masked", secrets.masked(F.col("text"), F.col("secrets"))).collect()}
    spans = {i: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["secrets"]] for i, r in found.items()}
    assert spans[0] == [("assign", 6, 25, True)] and found[0]["masked"] == "é𝄞 my Token = '[secret]'"
    assert spans[1] == [("access", 4, 21, False)] and found[1]["masked"] == texts[1]
    assert [s[:3] for s in spans[4]] == [("hex", 0, 32), ("hex", 36, 76)] and found[4]["masked"] == "[secret] f0 [secret]"
    assert spans[5] == [] and spans[7] == [] and found[7]["masked"] is None and spans[9] == spans[1]
    assert [s[:3] for s in spans[6]] == [("assign", 0, 26)] and spans[10] == [("opaque", 7, 31, True)]


def test_secrets_in_many_repositories_of_one_owner_are_examples(spark):
    # Made-up credentials.
    texts = ["text %d with token=Ab1Cd2Ef3Gh4" % i for i in range(6)] + ["secret=Zz9Yy8Xx7Ww6"]
    docs = documents(spark, texts).withColumn("source", F.lit("one"))
    found = {r["doc_id"]: [s["live"] for s in r["secrets"]] for r in secrets.with_secrets(docs, max_repositories=5).collect()}
    assert found == {**{i: [False] for i in range(6)}, 6: [True]}


@pytest.mark.parametrize(("weights", "blocks"), [
    ({"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.5}, {"a": 900, "b": 500, "c": 600, "d": 100}),
    ({"a": 19.0} | {f"s{i}": 1.0 for i in range(19)}, {"a": 9500} | {f"s{i}": 500 for i in range(19)}),
    ({f"s{i}": 1.0 for i in range(19)}, {f"s{i}": 300 + 7 * i for i in range(19)}),
    ({f"s{i}": 0.1 + i % 7 for i in range(1500)}, {f"s{i}": 1 + i % 5 for i in range(1500)}),
])
def test_mix_stays_within_a_block_of_the_targets(weights, blocks):
    plan = mixing.block_slots(blocks, weights)
    total = sum(blocks.values())
    assert {s: len(found) for s, found in plan.items()} == blocks
    assert sorted(slot for found in plan.values() for slot in found) == list(range(total))
    # Ideally all sources advance together by their weights, until they run out.
    ends = sorted({0.0, *(n / weights[s] for s, n in blocks.items())})
    reached = [sum(min(n, weights[s] * t) for s, n in blocks.items()) for t in ends]
    times = np.interp(np.arange(total + 1), reached, ends)
    for s, found in plan.items():
        placed = np.searchsorted(np.array(found), np.arange(total + 1))
        assert np.abs(placed - np.minimum(blocks[s], weights[s] * times)).max() < 1 + 1e-6


def test_mix_keeps_every_row(spark, odd):
    mixed = mixing.mix_sources(odd, {"s0": 2.0, "s1": 1.0}, block_chars=50)
    assert mixed.count() == odd.count() and mixed.where("slot is null").count() == 0
    assert mixed.groupBy("slot").agg(F.count_distinct(F.coalesce("source", F.lit(""))).alias("n")).where("n > 1").count() == 0


def test_mix_takes_many_sources_and_spreads_rows_without_ids(spark):
    many = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.col("id").cast("string").alias("source"))
    assert mixing.mix_sources(many).select("slot").distinct().count() == 1200
    nameless = many.select(F.lit(None).cast("long").alias("doc_id"), F.col("source").alias("text"), F.lit("s").alias("source"))
    assert mixing.mix_sources(nameless, block_chars=400).select("block").distinct().count() > 5


def test_toxicity_learns_insults_and_unseen_spellings(spark):
    insults = ["grumblefrotz", "snarkelwump", "blatherskite"]  # made-up insults
    texts = [prose(i) + (f" {insults[i % 3]}" * 3 if i % 2 else "") for i in range(240)]
    docs = documents(spark, texts)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    scores = model.scores([prose(1000), prose(1001) + " snarkelwump grumblefrotz", prose(1002) + " snarkelwumpp grumblefrotzz"])
    assert scores[0] < 0.5 < min(scores[1:])


def test_packing_restores_every_document_without_gaps(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd.unionByName(documents(spark, ["two  blanks\n\n and 'll \u00a0 x", prose(2, 900),
                                               "a <|endoftext|>  b<|endoftext|> c <|endoftext"], 20))
    pieces = packing.pack_documents(docs, packing.vocabulary(), size=64, open_sequences=4).toPandas()
    for i, text in {r["doc_id"]: r["text"] for r in docs.where("doc_id <> 3").collect()}.items():
        own = pieces[pieces["doc_id"] == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*reader.encode(text or "", add_special_tokens=False).ids, 2]
        assert (own["length"].iloc[1:] == 64).all() and (own["start"] == own["length"].cumsum() - own["length"]).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64


def test_packing_takes_very_long_runs_of_one_kind(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n = 1_000_000
    texts = ["a" + " " * n, "a" + " " * n + "b c", "\n" * n + "b", "\r\n" * n + " b", "x" * n, "!" * n + "\u00a0" * n + "\x1cb"]
    pieces = packing.pack_documents(documents(spark, texts), packing.vocabulary()).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces["doc_id"] == i].sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*reader.encode(text, add_special_tokens=False).ids, 2]


def test_language_model_counts_and_normalisation(spark):
    texts = [*ODD_TEXTS, *(prose(i) for i in range(30)), "never seen words"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in language_model.with_log_probabilities(docs, F.col("doc_id") % 5 != 3).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 3 for w in [*(t or "").encode().lower().split(), 0])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = [*(text or "").encode().lower().split(), 0]
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))


def test_language_model_probabilities_follow_their_definition():
    lm, rng = language_model, np.random.default_rng(3)
    first = np.concatenate([np.arange(lm.FREQUENT), rng.integers(lm.FREQUENT, lm.OUTPUTS, lm.UNITS - lm.FREQUENT)])
    weights = rng.integers(1, 99, lm.UNITS).astype(float)
    weights[500:600] = 0  # places that no word takes
    network = lm.Network.start(first, weights)
    network.output[:, :lm.DIMS] = rng.normal(size=(lm.OUTPUTS, lm.DIMS))
    network.word[:, :lm.DIMS] = rng.normal(size=(lm.UNITS, lm.DIMS)) * (weights > 0)[:, None]
    before = np.array([7, 0, 4000, lm.UNITS - 1])
    every = np.arange(lm.UNITS)
    found = np.exp(network.log_probabilities(np.repeat(before[:, None], lm.UNITS, axis=1), every))
    hidden = sum(network.context[unit] * network.position[k] / lm.CONTEXT for k, unit in enumerate(before))
    of_first = np.exp(network.output[:, :lm.DIMS] @ hidden + network.output[:, lm.DIMS])
    of_word = np.exp(network.word[:, :lm.DIMS] @ hidden + network.word[:, lm.DIMS])
    for unit in (0, 191, 192, 777, lm.UNITS - 1):
        inner = of_word[unit] / of_word[first == first[unit]].sum()
        assert found[unit] == pytest.approx(of_first[first[unit]] / of_first.sum() * inner, rel=1e-3)
    assert found.sum() == pytest.approx(1, abs=1e-4) and found[500:600].sum() < 1e-6


def test_language_model_learns_which_words_follow_each_other(spark):
    rng = random.Random(4)
    starts = [rng.randrange(400) for _ in range(1500)]
    texts = [" ".join(f"w{(start + k) % 400}" for k in range(60)) for start in starts]
    scored = language_model.with_log_probabilities(documents(spark, texts).repartition(3), F.col("doc_id") % 7 != 2)
    gain = scored.where("doc_id % 7 = 2").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.3


def test_frequent_words_are_the_most_frequent_within_the_bound(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 10)
    counts = spark.createDataFrame([(language_model.WORD + i, 1 + i // 3) for i in range(40)] + [(language_model.END, 1)],
                                   "code long, count long")
    known = language_model.frequent_words(counts)
    assert known["code"][0] == language_model.END and len(known) <= 11
    assert known["code"][1:].tolist() == [language_model.WORD + i for i in (39, 36, 37, 38, 33, 34, 35, 30, 31, 32)]
    assert language_model.frequent_words(counts.limit(0)).empty


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    old = "First section. It stays.\n\nSecond one! With a line\nand another line.\n\nLast."
    new = old.replace("another", "a changed")
    rows = documents(spark, [old, old, new, "", None, "Something else entirely."])
    found = {r["doc_id"]: r["fingerprint"] for r in with_fingerprints(rows).collect()}
    assert found[0] == found[1] != found[2] and found[3] == found[4]
    pairs = spark.createDataFrame([(found[0], found[1]), (found[0], found[2]), (found[0], found[5]), (found[3], found[4]),
                                   (found[0], found[3])], "a string, b string")
    same, edited, other, empty, none = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert same == empty == 1 and 0.6 < edited < 1 and other == none == 0
    trees = spark.createDataFrame([(old, new)], "a string, b string").select(
        text_tree(F.col("a")).alias("a"), text_tree(F.col("b")).alias("b"))
    assert [tuple(p)[:2] for p in trees.select(changed_paragraphs(F.col("a"), F.col("b"))).first()[0]] == [(1, 1)]


def test_texts_that_keep_three_quarters_stay_alike(spark):
    texts = [prose(i, n) for i, n in enumerate([16, 20, 60, 400])] + ["x" * 200, "!" * 700, "- " * 90]
    edited = [text[:len(text) - len(text) // 4] + "Z" * (len(text) // 4) for text in texts]
    rows = spark.createDataFrame(list(zip(texts, edited)), "text string, edited string")
    rows = with_fingerprints(with_fingerprints(rows), "edited", "other").select("text", likeness(F.col("fingerprint"), F.col("other")))
    scores = {text: score for text, score in rows.collect()}
    assert all(0.3 < score < 1 for score in scores.values()), scores


def test_likeness_is_the_shared_length_and_runs_in_spark_itself(spark):
    # Three sentences of 6, 9 and 12 characters, the first one twice; the other text has the first and a new one of 7.
    pairs = documents(spark, ["One b.One b.Two bird.Three birds.One b."]).withColumn("other", F.lit("One b.Newest."))
    printed = with_fingerprints(with_fingerprints(pairs), "other", "other_print")
    found = printed.select(likeness(F.col("fingerprint"), F.col("other_print")).alias("share"),
                           likeness(F.col("fingerprint"), F.lit(None).cast("string")).alias("none"))
    assert tuple(found.first()) == (2 * 6 / (6 + 9 + 12 + 6 + 7), None)
    assert "Python" not in plan_text(found) and "Arrow" not in plan_text(found)


def test_toxicity_scores_follow_their_definition(spark):
    # Made-up labels: texts with the word "badword" are toxic.
    texts = [prose(i) + " badword" * (i % 3 == 0) for i in range(90)]
    docs = documents(spark, texts)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    for row in toxicity.with_toxicity(docs, model).collect():
        ids, counts = toxicity.ngram_counts(row["text"])
        weights = model.weights[ids].astype(float)
        margin = model.bias + weights @ counts / (counts[weights != 0].sum() + toxicity.BLANKS)
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-margin))) and (row["score"] >= 0.5) == (row["doc_id"] % 3 == 0)


def test_all_operators_take_odd_and_empty_tables(spark, odd):
    labels = odd.select("doc_id", F.lit(1).alias("toxic"))
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert quality_rules.with_quality(docs, quality_rules.fit_quality(docs, docs, buckets=5)).count() == n
        assert secrets.with_secrets(docs).count() == n
        assert mixing.mix_sources(docs).count() == n
        assert toxicity.with_toxicity(docs, toxicity.train(docs, labels)).where("score between 0 and 1").count() == n
        assert jaccard_join.near_duplicates(docs).count() == n
        assert language_model.with_log_probabilities(docs, F.lit(True)).where("score <= 0").count() == n
        assert with_fingerprints(docs).count() == n
        assert packing.pack_documents(docs, packing.vocabulary()).where("piece = 0").count() == n
        assert filter_urls(docs, rule_table(spark, []), "text").count() == n
        assert warc.records_of(docs, "doc_id", "source", "text").count() == n
    assert hashlib.sha256(b"").hexdigest() == odd.where("doc_id = 0").select(F.sha2(F.coalesce("text", F.lit("")), 256)).first()[0]


def test_a_short_list_of_documents_is_sent_to_the_texts(spark, out_dir):
    spark.range(50_000).selectExpr("id AS doc_id", "CAST(id % 10000 = 0 AS int) AS quality").write.parquet(out_dir + "/labels.parquet")
    docs = spark.range(50_000).withColumnRenamed("id", "doc_id")
    docs.write.parquet(out_dir + "/documents.parquet")
    docs, good = (spark.read.parquet(f"{out_dir}/{name}.parquet") for name in ("documents", "labels"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "20k")
    try:
        found = docs.join(quality_rules.listed(good.where("quality = 1"), "doc_id"), "doc_id", "left_semi")
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 5
    finally:
        spark.conf.set(key, before)
