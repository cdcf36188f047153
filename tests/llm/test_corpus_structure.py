"""Prefix trees, shared lines and filter audits against plain Python. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import filter_audit, line_dedup, prefix_tree

WORD = re.compile("[^\x20\x09-\x0D]+")


def expected_tree(conversations):
    """Each node by the plain definition; ``conversations`` maps ids to tuples of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], digest))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_prefix_tree_counts_every_shared_turn(spark, shard_turns):
    rng = random.Random(shard_turns)
    conversations = {conv: tuple((rng.choice(["user", ""]), "a b " * rng.randrange(3)) for _ in range(rng.choice([0, 1, 1, 3, 5])))
                     for conv in range(-3, 150)}
    conversations |= {conv: (("user", "same question"), ("assistant", "same answer")) for conv in range(1000, 1080)}
    conversations[2000] = conversations[1000] + tuple(("user", f"word {i}") for i in range(60))
    rows = [(conv, i or None, role or None, text or None)
            for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id")], "conv_id long, turn int, role string, text string")
    everyone = spark.createDataFrame([(conv,) for conv in conversations] * 2, "conv_id long")
    tree = prefix_tree.prefix_tree(turns, everyone, shard_turns).select(*prefix_tree.NODE_COLUMNS).collect()
    assert len(tree) == len(set(tree))
    assert {tuple(row) for row in tree} == expected_tree(conversations)


def test_prefix_tree_of_no_conversations_is_empty(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_closing_parentheses():
    rng, parens = random.Random(5), [1]
    while sum(parens):
        parens.append(rng.choice([1, -1]) if len(parens) < 3000 else -1)
    stack, closes = [], {}
    for at, sign in enumerate(parens):
        if sign == 1:
            stack.append(at)
        else:
            closes[stack.pop()] = at
    opens = np.array(sorted(closes))
    assert prefix_tree.find_close(np.cumsum(parens), opens).tolist() == [closes[at] for at in opens]


def lines_without_shared(texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line).strip(" \t\n\x0b\x0c\r")

    holders = defaultdict(list)
    for doc, text in texts.items():
        for line in {key(line) for line in text.split("\n")}:
            holders[line].append(doc)
    kept = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept[doc] = [line for line in lines
                     if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc]
    return {doc: ("\n".join(kept[doc]), text.count("\n") + 1, text.count("\n") + 1 - len(kept[doc])) for doc, text in texts.items()}


def test_shared_lines_stay_in_their_last_document_only(spark):
    rng = random.Random(1)
    shared = ["Éa" * 20, "é" * 39, " \x0bCookies make this page work, please accept\t", "x" * 40, "\x1f" + "y" * 40]
    texts = {doc: "\n".join(rng.choice([*shared, shared[2].upper(), "", "own line " * 5 + str(doc)]) for _ in range(rng.randrange(1, 8)))
             for doc in range(60)}
    texts |= {100: "", 101: "\n" * 1000, 102: "z" * 1_000_000}
    docs = spark.createDataFrame([(doc, text or None, 1) for doc, text in texts.items()], "doc_id long, text string, first int")
    rows = line_dedup.drop_shared_lines(docs.repartition(3)).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows} == lines_without_shared(texts)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
    no_id = line_dedup.drop_shared_lines(docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit("w" * 40).alias("text")))
    assert {r["n_dropped"] for r in no_id.collect()} == {1}


def test_every_indexed_line_has_its_own_place():
    rng = np.random.default_rng(3)
    first, second = rng.integers(0, 2**63, (2, 20_000)).astype("u8")
    first[:100] = first[0]  # equal first hashes are told apart by the second
    order = line_dedup.PerfectHash.build(first, second)
    assert sorted(order.numbers(first, second)) == list(range(20_000))
    assert sum(words.nbytes for words in order.levels) * 8 < 5 * 20_000


def test_audit_equals_running_every_order(spark, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(f"{rng.choice(['w', 'W', '#', 'é'])}{rng.randrange(rng.choice([20, 400]))}" for _ in range(rng.choice([0, 150, 250])))
             for _ in range(40)]
    rows = [(doc, rng.choice(texts) or None, rng.choice(["de", "", None])) for doc in range(120)]
    rows += [(doc, "copied", "en") for doc in range(200, 260)]
    labels = [(doc, rng.choice([0, 1, None]), rng.choice([0, 1])) for doc in range(0, 260, 3)]
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 7)
    judged = filter_audit.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = filter_audit.audit_orders(judged, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    smallest = {}
    for doc, text, _ in rows:
        smallest.setdefault(text or "", doc)
    marks = {doc: (quality, toxic) for doc, quality, toxic in labels}
    failed = {}
    for doc, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed[doc] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                       "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                       "E": smallest[text] < doc}
    expected, removals = [], Counter()
    for part in {lang or "" for *_, lang in rows}:
        docs = [doc for doc, _, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, start=1):
                out = [doc for doc in left if failed[doc][name]]
                gone = set(docs) - set(left)
                left = [doc for doc in left if not failed[doc][name]]
                removals[part, name] += len(out)
                expected.append((part, "".join(order), step, len(left), len(out), sum(failed[doc][name] for doc in gone),
                                 sum(failed[doc][name] and sum(failed[doc].values()) == 1 for doc in docs),
                                 sum(marks.get(doc, (0, 0))[0] == 1 for doc in out), sum(marks.get(doc, (0, 0))[1] == 1 for doc in out)))
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(row[n] for n in names) for row in found) == sorted(
        row + (removals[row[0], row[1][row[2] - 1]],) for row in expected)
