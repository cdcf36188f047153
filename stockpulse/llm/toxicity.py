"""Toxicity scores from bags of character n-grams.

A text is the average of the embeddings of its words' character n-grams, with
word ends marked, and a linear softmax layer turns that average into a score.
Only n-grams that tell the two kinds of document apart have an embedding, so a
few insults are not lost in a long text.
Embeddings and layer are trained together.  A misspelt insult shares most of
its n-grams with the right spelling, so it scores alike without being seen.

The softmax of two classes depends on one direction only.  After training,
each n-gram's embedding is therefore projected on it, and scoring a text takes
one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import saved, text_of
from stockpulse.sources.tables import read_table

NGRAMS = (3, 4, 5)
BUCKET_BITS = 20
MIN_DOCS = 5  # n-grams of fewer labelled documents are left out: they would only mark those documents
MAX_LABELLED = 6000  # labelled documents that the model is fitted on, at most half of them of one kind
MIN_CHI2 = 30.0  # n-grams that occur alike in both kinds of document say nothing and are left out
BLANKS = 30  # zero vectors that join every average, so that a few n-grams alone decide little
MIN_STEPS = 600  # few labelled documents are gone through more often
MULTIPLIER = np.uint32(2654435761)
CHARS_AT_ONCE = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has a number per n-gram bucket, ``bias`` the score of an empty text before squashing."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        found = [self._means(group) for group in grouped(texts)]
        margins = self.bias + (np.concatenate(found) if found else np.zeros(0))
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))

    def _means(self, texts: list[str]) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, valid, starts in ngram_buckets(texts):
            weights = np.where(valid, self.weights[buckets], 0).astype(np.float64)
            total += np.add.reduceat(weights, starts)
            count += np.add.reduceat((weights != 0).astype(np.float64), starts)
        return total / (count + BLANKS)


def grouped(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded total length; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHARS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n: the bucket of the n-gram that starts at each character,
    whether it lies within one word and its ends, and where each text starts."""
    padded = [f" {' '.join(dict.fromkeys(text.lower().split()))} " for text in texts]
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (chars == 32) | (chars - np.uint32(9) < 5)
    chars = np.where(space, np.uint32(32), chars)
    code, inner = chars * MULTIPLIER, np.ones(len(chars), bool)
    for n in range(2, max(NGRAMS) + 1):
        code = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * MULTIPLIER + chars[n - 1:]
        # Blanks may stand at the two ends only; texts are padded with blanks, so no n-gram spans two texts.
        inner = inner[:-1] if n == 2 else inner[:-1] & ~space[n - 2:-1]
        if n in NGRAMS:
            fill = np.zeros(n - 1, np.uint32)
            mixed = (code ^ (code >> np.uint32(16))) * MULTIPLIER >> np.uint32(32 - BUCKET_BITS)
            yield np.concatenate([mixed, fill]), np.concatenate([inner, fill > 0]), starts


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and how often each occurs."""
    return np.unique(np.concatenate([buckets[valid] for buckets, valid, _ in ngram_buckets([text])]), return_counts=True)


def telling(in_toxic: np.ndarray, in_others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """The chi-squared statistic of each n-gram's documents of both kinds."""
    n, found = n_toxic + n_others, in_toxic + in_others
    odds = in_toxic * (n_others - in_others) - in_others * (n_toxic - in_toxic)
    return n * odds.astype(np.float64) ** 2 / np.maximum(found * (n - found) * float(n_toxic) * n_others, 1)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, min_docs: int = MIN_DOCS,
        dims: int = 8, epochs: int = 8, batch: int = 64, rate: float = 0.05, seed: int = 7,
        min_chi2: float = MIN_CHI2) -> ToxicityModel:
    """Train embeddings and softmax layer together on bags of n-grams.

    Both kinds of label weigh the same in all.  Without both kinds there is
    nothing to tell apart, and every text scores the share of toxic labels.
    """
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    toxic = labels == 1
    if not toxic.any() or toxic.all():
        share = np.clip(toxic.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    documents = np.zeros((2, len(weights)), np.int64)
    for (ids, _), label in zip(bags, toxic.astype(int), strict=True):  # an n-gram occurs once in a bag
        documents[label, ids] += 1
    known = (documents.sum(0) >= min_docs) & (telling(documents[1], documents[0], toxic.sum(), (~toxic).sum()) >= min_chi2)
    used, place = np.flatnonzero(known), np.cumsum(known, dtype=np.int32) - 1
    # The last embedding is that of the blanks, so that texts without a known n-gram count too.
    bags = [(np.append(place[ids[known[ids]]], len(used)), np.append(counts[known[ids]], BLANKS)) for ids, counts in bags]
    bags = [(ids, counts / counts.sum()) for ids, counts in bags]
    rng = np.random.default_rng(seed)
    params = [rng.uniform(-0.5, 0.5, (len(used) + 1, dims)).astype(np.float32),
              rng.uniform(-0.5, 0.5, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)]
    params[0][-1] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    cost = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    target = np.stack([~toxic, toxic], 1).astype(np.float32)
    step = 0
    for _ in range(max(epochs, -(-MIN_STEPS * batch // len(bags)))):
        order = rng.permutation(len(bags))
        for chosen in np.split(order, range(batch, len(order), batch)):
            ids = np.concatenate([bags[i][0] for i in chosen])
            share = np.concatenate([bags[i][1] for i in chosen]).astype(np.float32)[:, None]
            sizes = [len(bags[i][0]) for i in chosen]
            hidden = np.add.reduceat(params[0][ids] * share, np.cumsum([0, *sizes])[:-1])
            logits = hidden @ params[1] + params[2]
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - target[chosen]) * cost[chosen, None].astype(np.float32) / len(chosen)
            per_ngram = np.repeat(error @ params[1].T, sizes, axis=0) * share
            grown = np.stack([np.bincount(ids, per_ngram[:, d], len(used) + 1) for d in range(dims)], 1)
            step += 1
            for param, (mean, square), slope in zip(
                    params, moments, (grown.astype(np.float32), hidden.T @ error, error.sum(0)), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                param -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            params[0][-1] = 0
    weights[used] = params[0][:-1] @ (params[1][:, 1] - params[1][:, 0])
    return ToxicityModel(weights, float(params[2][1] - params[2][0]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on ``labels`` (1: toxic, 0: not) and the texts that they mark.

    At most ``max_labelled`` documents are used, half of them of each kind,
    chosen by a hash of their id.  This bounds what reaches the driver; the
    n-grams are counted on the executors.
    """
    chosen = None
    for kind in (0, 1):
        some = labels.where(F.col(label_col) == kind).select(F.col(id_col).alias("key"), F.lit(kind).alias("label")) \
            .orderBy(F.xxhash64("key"), "key").limit(max_labelled // 2)
        chosen = some if chosen is None else chosen.unionByName(some)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_counts(text) for text in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"],
                                "ids": [ids.astype("<i4").tobytes() for ids, _ in found],
                                "counts": [counts.astype("<i4").tobytes() for _, counts in found]})

    texts = docs.select(docs[id_col].alias("key"), text_of(docs[text_col]).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    # The chosen ids are few by construction, so sending them to every executor saves moving any text.
    found = saved(texts.join(F.broadcast(chosen), "key").mapInPandas(
        bags, f"key {kind}, label int, ids binary, counts binary"), "labelled-ngrams")
    # One partition at a time, as packed numbers, so that the driver holds little besides the bags themselves.
    rows = sorted(((r["key"], r["label"], r["ids"], r["counts"]) for r in found.toLocalIterator()), key=lambda r: r[:2])
    return fit([(np.frombuffer(ids, "<i4"), np.frombuffer(counts, "<i4")) for _, _, ids, counts in rows],
               np.array([label for _, label, _, _ in rows], int))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Every row of ``docs`` with the probability that its whole text is toxic.

    Null and empty texts get the model's score of no words.  A column named
    ``out_col`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return docs.withColumn(out_col, score(text_of(text_col)))


def held_out(id_col: str = "doc_id"):
    """Whether a document's labels are kept from training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the labels of every fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
