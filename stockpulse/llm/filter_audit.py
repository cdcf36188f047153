"""What a set of quality filters removes, alone and in every order.

Each document is judged by all filters once. What a filter removes at its place
in a chain follows from the combinations of failed filters and how often each
occurs, so no order is ever run over the documents.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import text_of
from stockpulse.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The bytes of UTF-8 that go on with a character.
CONTINUATIONS = bytes(range(0x80, 0xC0))
#: Filters by letter: short, repetitive, loud, symbols, copy of an earlier document.
FILTERS = "ABCDE"
#: Copies of one text that meet in a task; more are dealt over several.
COPIES_PER_TASK = 2000


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text in UTF-8 fails, one bit each from the lowest."""
    words = text.split()  # bytes split at blanks and at tab to carriage return only
    characters = len(text.translate(None, CONTINUATIONS))
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * characters,
              len(text) > len(text.translate(None, SYMBOLS)))
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def text_failures(texts: pa.Array) -> pa.Array:
    return pa.array([failed_filters(text) for text in texts.cast("binary").to_pylist()], "int32")


def earlier_copies(rows: DataFrame) -> DataFrame:
    """The ``rows`` (``doc_id, text, hash`` and others) whose exact text also has a smaller id, without their texts.

    Only texts whose hash occurs under several ids are compared. Of equal texts
    the smallest id alone is offered to the rest, once for every
    ``COPIES_PER_TASK`` of them, so a text copied any number of times neither
    forms pairs nor fills one task.
    """
    repeated = rows.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")) \
        .where("a < b").select("hash", F.ceil(F.col("n") / COPIES_PER_TASK).cast("int").alias("shares"))
    copies = rows.join(repeated, "hash")
    first = copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("shares").alias("shares")) \
        .select(F.col("hash").alias("first_hash"), F.col("text").alias("first_text"), "first_id",
                F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("first_share"))
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")
    return copies.withColumn("share", share).join(
        first, (F.col("hash") == F.col("first_hash")) & (F.col("share") == F.col("first_share"))
        & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("doc_id")), "left_semi") \
        .drop("text", "shares", "share")


def judge(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id, text, lang``) counted by ``doc_id``, ``part`` and the filters they ``failed``.

    A null text is judged as empty and a null language is the part ''. A row
    that occurs twice counts twice; rows without an id have no earlier copy.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_of("text").alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    own = rows.select("doc_id", "part", "hash", F.arrow_udf(text_failures, "int")("text").alias("failed"), F.lit(1).alias("n"))
    copied = earlier_copies(rows).select("doc_id", "part", "hash", F.lit(1 << 4).alias("failed"), F.lit(0).alias("n"))
    return own.unionByName(copied).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash")


def places(filters: str) -> Column:
    """Every place in every order of ``filters``: the order, the step, the filter's bit and those of the filters before."""
    bit = {name: 1 << i for i, name in enumerate(filters)}
    chains = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name], "before": sum(bit[b] for b in order[:i])}
              for order in permutations(filters) for i, name in enumerate(order)]
    return F.explode(F.from_json(F.lit(json.dumps(chains)),
                                 "array<struct<filter_order string, step int, own int, before int>>"))


def audit_orders(judged: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, per ``part`` of the ``judged`` documents.

    ``removed`` documents fail the filter and none before it, ``redundant``
    ones were gone already, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones with that label.
    ``shapley`` sums what the filter removes over all orders: of k filters that
    a document fails, each is first in one k-th of the orders. The number of
    orders is the factorial of the number of filters, so keep these few.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    combinations = judged.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good") == 1, F.col("n"))).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n"))).alias("toxic"))
    at = combinations.select("*", places(filters).alias("at")).select("*", "at.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(condition: Column, count: Column = F.col("n")) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0)).cast("long")

    first_in = F.col("n") * (F.lit(factorial(len(filters))) / F.bit_count("failed"))
    return at.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(fails & ~reached).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(reached & fails, F.col("good")).alias("good_lost"), total(reached & fails, F.col("toxic")).alias("toxic_lost"),
        total(fails, first_in).alias("shapley"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters work together on the documents table, in each language and order."""
    docs = read_table(spark, data_dir, "documents")
    return audit_orders(judge(docs), read_table(spark, data_dir, "labels"))
