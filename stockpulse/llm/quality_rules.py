"""Document quality: fixed rules on repetition, and likeness to trusted text.

Words and word pairs are hashed into buckets.  Two multinomial distributions
over the buckets are counted: one of trusted documents, one of the whole raw
corpus.  The log-likelihood ratio of a document's n-grams between the two,
divided by their number, says which of the two the document resembles.  How
high it must be follows from good documents that were not counted as trusted.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import SEPARATORS, ascii_lower, let, saved, text_of, words_of
from stockpulse.sources.tables import read_table

BUCKETS = 10_000
HELD_OUT = 5  # every fifth good document sets the least ratio instead of being trusted
MAX_LOSS = 0.005  # share of good documents that the least ratio may reject
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of every word and of every pair of neighbouring words, A-Z in lower case."""
    def hashed(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.array(
            F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int"),
            F.pmod(F.xxhash64(word, F.get(words, i + 1)), F.lit(buckets)).cast("int")))

    return F.flatten(let(words_of(ascii_lower(text)), hashed))


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` has, per bucket, the log of its trusted over its raw probability."""

    ratios: list[float]

    def score(self, text: Column) -> Column:
        """The mean log ratio of a text's n-grams; null for a text without words."""
        table = F.split(F.lit(",".join(map(repr, self.ratios))), ",").cast("array<double>")
        return let(ngram_buckets(text, len(self.ratios)), lambda found: F.when(F.size(found) > 0, F.aggregate(
            found, F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)) / F.size(found)))


def listed(rows: DataFrame, id_col: str) -> DataFrame:
    """The distinct ids of ``rows``, written once.

    Spark then knows how short the list is, and sends it to the texts instead
    of dealing out all texts by id, unless it is too long for that.
    """
    return saved(rows.select(id_col).where(F.col(id_col).isNotNull()).distinct(), "listed-documents")


def ngram_counts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 buckets: int = BUCKETS) -> DataFrame:
    """Per bucket, its n-grams in the documents whose ids ``trusted`` lists, and in all ``docs``.

    The list grows with the corpus, so it is never sent whole to every task:
    texts and list are dealt out by id, once, and the texts are not sorted.
    """
    chosen = trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
    found = docs.join(chosen.hint("shuffle_hash"), docs[id_col] == chosen["trusted_id"], "left") \
        .select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                F.explode(ngram_buckets(text_of(docs[text_col]), buckets)).alias("bucket"))
    return found.groupBy("bucket").agg(F.sum("trusted").alias("in_trusted"), F.count(F.lit(1)).alias("in_all"))


def fit_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                buckets: int = BUCKETS) -> QualityModel:
    """Count n-grams of all ``docs``, and of those whose ids ``trusted`` lists.

    Every trusted document counts, and the raw counts cover all documents.  One
    is added to each bucket.  The counts are combined before the shuffle, and
    one pair per bucket reaches the driver.
    """
    target, raw = [1] * buckets, [1] * buckets
    for bucket, in_trusted, in_all in ngram_counts(docs, trusted, id_col, text_col, buckets).collect():
        target[bucket] += in_trusted
        raw[bucket] += in_all
    scale = log(sum(raw) / sum(target))
    return QualityModel([log(t / r) + scale for t, r in zip(target, raw, strict=True)])


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs twice or more in the text.

    Windows are compared by a 64-bit hash.  Most texts repeat no window, which
    a count of the distinct hashes shows; only the others are looked at closely.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)]))

    def repeated_starts(ordered: Column) -> Column:
        """Of windows ordered by hash: the positions of those with an equal neighbour."""
        same = F.filter(ordered, lambda x, i: (F.get(ordered, i + 1)["hash"] == x["hash"])
                        | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"])))
        return F.array_sort(same["at"])

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(starts, state, lambda s, at: F.struct(
            (at + WINDOW_WORDS).alias("end"),
            (s["words"] + at + WINDOW_WORDS - F.greatest(s["end"], at)).alias("words")), lambda s: s["words"])

    def count(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered(let(places, repeated_starts)))

    return F.when(F.size(words) > WINDOW_WORDS, let(windows(words), count)).otherwise(0)


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def verdict(min_ratio: float) -> Column:
    """Whether a document with its ``base_failed`` and ``ratio`` is kept."""
    return ~F.col("base_failed") & (F.coalesce("ratio", F.lit(float("-inf"))) >= min_ratio)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                 min_ratio: float = 0.0) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``ratio`` and ``kept``.

    A document fails the fixed rules with under ten words, or when over a
    fifth of its words lie in repeated windows.  Others are kept when their
    ``ratio`` is at least ``min_ratio``, a fixed number for all documents.  At
    0, a text must be as likely among trusted ones as in the raw corpus;
    ``least_ratio`` finds a number that good documents reach.
    Null and empty texts have no words, a null ratio, and fail.  Columns that
    bear the name of a result are replaced.
    """
    text = text_of(text_col)
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SEPARATORS)) != "")
    words = let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    counted = docs.withColumns({
        "n_words": words, "word_chars": F.length(_without(text, SEPARATORS)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "ratio": model.score(text)})
    counted = counted.withColumn("n_repeat_words", F.col("n_words.repeated").cast("long")) \
        .withColumn("n_words", F.col("n_words.n").cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", verdict(min_ratio))


def least_ratio(docs: DataFrame, good: DataFrame, model: QualityModel | None = None, id_col: str = "doc_id",
                text_col: str = "text", max_loss: float = MAX_LOSS) -> float:
    """The highest ``min_ratio`` that rejects at most a share ``max_loss`` of good documents.

    ``good`` lists their ids, which the model must not have been given as
    trusted.  All of them are scored; those that fail the fixed rules do not
    count.  Without any, it is 0.  Without a ``model``, ``docs`` are rows of
    ``with_quality``, which need no texts any more.
    """
    columns = [id_col, text_col] if model else [id_col, "base_failed", "ratio"]
    found = docs.select(*columns).join(listed(good, id_col), id_col, "left_semi")
    if model:
        found = with_quality(found, model, text_col)
    # Kept first: a filter on the verdict would be applied to all documents, before the join.
    scored = found.select("base_failed", "ratio").persist()
    try:
        ratios = scored.where("not base_failed").select("ratio")
        lost = int(max_loss * ratios.count())
        least = ratios.orderBy("ratio").offset(lost).limit(1).first()
    finally:
        scored.unpersist()
    return least["ratio"] if least else 0.0


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, by the example of those labelled as good.

    Documents are scored once, and their scores written.  The least ratio is
    then found from these short rows, not from the texts.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    model = fit_quality(docs, good.where(~held_out))
    scored = saved(with_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"),
        "document-quality")
    return scored.withColumn("kept", verdict(least_ratio(scored, good.where(held_out))))
