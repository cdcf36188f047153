"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a token from the four before it: their vectors, weighted by
position, add up to one vector, whose products with the vectors of possible
outputs give the next token's scores.  It predicts in two steps, both from
that vector: first one of the most frequent words or a class of words with
like endings, then the word within its class.  Words too rare for vectors of
their own are one output of their class together, shared out by their counts.
Every probability is normalised over the whole vocabulary.

Training uses noise-contrastive estimation: the model learns to tell the
corpus from words drawn by frequency.  Each task trains on all text that it
reads, starting from the same parameters, and the results are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log10

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import saved, text_of
from stockpulse.sources.tables import read_table

CLASSES = 64
FREQUENT = 192  # the end token and the most frequent words, which the first step tells apart
OUTPUTS = FREQUENT + CLASSES
WORDS = 8192  # most frequent words, with vectors of their own
UNITS = WORDS + CLASSES  # these, and for each class all its other words as one
CONTEXT = 4
DIMS = 16
NOISE = 32  # noise outputs of the first step, shared by a batch
CLASS_NOISE = 2  # noise words of the second step, for each token
RATE = 0.1  # of training
POOL = 1 << 18  # noise words to draw from
KNOWN_WORDS = 200_000  # most frequent words, whose counts every task holds; the rest are looked up by a join
CACHED_WORDS = 400_000
HASH_BITS = 56
WORD = 1 << 62  # set in the code of every word, so that no code is a small number
END = WORD - 1
BATCH = 1024  # tokens of a training step
TOKENS_AT_ONCE = 1024
TINY = 1e-9
SLICES = 16  # parts in which the parameters are averaged


def word_code(word: bytes) -> int:
    """A word as a number: 56 bits of its hash below its class, which its last two bytes decide."""
    return WORD | zlib.crc32(word[-2:]) % CLASSES << HASH_BITS | xxhash.xxh3_64_intdigest(word) >> (64 - HASH_BITS)


class Codes(dict):
    """Codes of words seen before; ``known`` maps some codes to smaller numbers."""

    def __init__(self, known: dict[int, int] | None = None):
        super().__init__()
        self.known = known or {}

    def __missing__(self, word: bytes) -> int:
        code = word_code(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code = self.known.get(code, code)
        return code

    def of(self, text: str) -> np.ndarray:
        """The words of a text, A-Z in lower case, and the end token."""
        words = text.encode("utf-8", "surrogatepass").lower().split()
        found = np.empty(len(words) + 1, np.int64)
        found[:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        found[-1] = self.known.get(END, END)
        return found


@dataclass
class Network:
    """Parameters: context vectors of units, vectors of both steps' outputs (bias last), and position weights.

    ``first`` has the first step's output for each unit.
    """

    first: np.ndarray
    context: np.ndarray
    output: np.ndarray
    word: np.ndarray
    position: np.ndarray

    @classmethod
    def start(cls, first: np.ndarray, weights: np.ndarray) -> Network:
        """Parameters that predict every unit by its weight; units without any are never predicted."""
        rng = np.random.default_rng(11)
        weights = np.maximum(weights, TINY)
        of_outputs = np.maximum(np.bincount(first, weights, OUTPUTS), TINY)
        output, word = np.zeros((OUTPUTS, DIMS + 1), np.float32), np.zeros((UNITS, DIMS + 1), np.float32)
        output[:, DIMS] = np.log(of_outputs / of_outputs.sum())
        word[:, DIMS] = np.log(weights / of_outputs[first])
        return cls(first, rng.normal(0, 0.5, (UNITS, DIMS)).astype(np.float32), output, word,
                   np.ones((CONTEXT, DIMS), np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.output, self.word, self.position]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def filled(self, values: np.ndarray) -> Network:
        ends = np.cumsum([p.size for p in self.parts()])[:-1]
        return Network(self.first, *[v.reshape(p.shape).astype(np.float32)
                                     for v, p in zip(np.split(values, ends), self.parts(), strict=True)])

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """The vector that each column of ``before``, the units of the preceding tokens, predicts, and a one."""
        hidden = np.ones((before.shape[1], DIMS + 1), np.float32)
        hidden[:, :DIMS] = sum(self.context.take(units, axis=0) * weights
                               for units, weights in zip(before, self.position / CONTEXT, strict=True))
        return hidden

    def log_probabilities(self, before: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target unit, normalised over all units."""
        hidden, first = self.predicted(before), self.first[targets]
        found = _log_share(hidden, self.output.T, first)
        by_class, members = np.argsort(first, kind="stable"), np.argsort(self.first, kind="stable")
        steps = np.arange(FREQUENT, OUTPUTS + 1)
        token_ends, member_ends = np.searchsorted(first[by_class], steps), np.searchsorted(self.first[members], steps)
        place = np.empty(UNITS, np.int64)
        place[members] = np.arange(UNITS)
        for k in range(CLASSES):
            tokens, words = by_class[token_ends[k]:token_ends[k + 1]], members[member_ends[k]:member_ends[k + 1]]
            if len(tokens):
                found[tokens] += _log_share(hidden[tokens], self.word[words].T, place[targets[tokens]] - member_ends[k])
        return found


def _log_share(hidden: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each row of ``hidden``: the log of the chosen column's share in the softmax over all columns."""
    found, ones = np.empty(len(chosen)), np.ones(weights.shape[1], np.float32)
    space = np.empty((min(TOKENS_AT_ONCE, len(chosen)), weights.shape[1]), np.float32)
    for at in range(0, len(chosen), TOKENS_AT_ONCE):
        part = slice(at, at + TOKENS_AT_ONCE)
        n = len(chosen[part])
        scores = np.matmul(hidden[part], weights, out=space[:n])
        own = scores[np.arange(n), chosen[part]]
        # Training keeps the scores of all rows near log-probabilities; only far larger ones must be lowered.
        if top := max(scores.max() - 80, 0):
            scores -= top
        found[part] = own - top - np.log(np.exp(scores, out=scores) @ ones)
    return found


class Trainer:
    """Noise-contrastive estimation with step sizes that adapt to each parameter."""

    def __init__(self, network: Network, weights: np.ndarray, seed: int, rate: float = RATE):
        self.net, self.rate = network, rate
        self.rng = np.random.default_rng(seed)
        self.squares = [np.ones_like(p) for p in network.parts()]
        self.cells = [np.arange(p.size).reshape(p.shape) for p in network.parts()]  # places in the flat arrays
        self.spaces = [(np.empty_like(p), np.empty_like(p)) for p in network.parts()]
        # Every unit with a weight stands in the pool by it, at least once, beside the others of its class.
        copies = np.ceil(weights / weights.sum() * POOL).astype(np.int64)
        by_class = np.argsort(network.first, kind="stable")
        self.pool = np.repeat(by_class, copies[by_class])
        self.sizes = np.bincount(network.first, copies, OUTPUTS).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.log_noise = np.log(NOISE * np.maximum(self.sizes, TINY) / len(self.pool)).astype(np.float32)
        self.log_word_noise = np.log(
            CLASS_NOISE * np.maximum(copies, TINY) / np.maximum(self.sizes, 1)[network.first]).astype(np.float32)

    def step(self, before: np.ndarray, targets: np.ndarray) -> None:
        """One step on a batch of tokens, given as units."""
        net, first = self.net, self.net.first[targets]
        drawn = net.first[self.pool[self.rng.integers(len(self.pool), size=NOISE)]]
        hidden, own, others = net.predicted(before), net.output.take(first, axis=0), net.output[drawn]
        real = _logistic(np.einsum("ij,ij->i", hidden, own) - self.log_noise[first]) - 1
        fake = _logistic(hidden @ others.T - self.log_noise[drawn])
        slope = real[:, None] * own + fake @ others

        inner = np.flatnonzero(first >= FREQUENT)
        of_class, inner_hidden = first[inner], hidden[inner]
        places = self.rng.random((CLASS_NOISE, len(inner)), np.float32) * self.sizes[of_class]
        words = np.vstack([targets[inner], self.pool[self.starts[of_class] + places.astype(np.int64)]])
        vectors = net.word.take(words, axis=0)
        wrong = _logistic(np.einsum("kij,ij->ki", vectors, inner_hidden) - self.log_word_noise[words])
        wrong[0] -= 1
        slope[inner] += np.einsum("ki,kij->ij", wrong, vectors)

        slope = slope[:, :DIMS] / CONTEXT
        position = np.stack([np.einsum("ij,ij->j", net.context.take(units, axis=0), slope) for units in before])
        changes = [(before, slope * net.position[:, None]),
                   (np.append(first, drawn), np.vstack([real[:, None] * hidden, fake.T @ hidden])),
                   (words, wrong[:, :, None] * inner_hidden), (np.arange(CONTEXT), position)]
        for param, square, cells, (change, space), (rows, values) in zip(
                net.parts(), self.squares, self.cells, self.spaces, changes, strict=True):
            # All in arrays kept for it: new ones of this size would cost more time than the sums.
            change.fill(0)
            np.add.at(change.ravel(), cells.take(rows.ravel(), axis=0).ravel(), values.ravel())
            square += np.multiply(change, change, out=space)
            change /= np.sqrt(square, out=space)
            change *= self.rate
            param -= change


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def with_context(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of all documents: the units before each, nearest first, and its own.

    Before a document's start stands the end token, unit 0.
    """
    gap = np.zeros(CONTEXT, np.int64)
    line = np.concatenate([part for doc in documents for part in (gap, doc)])
    starts = np.cumsum([0, *[len(doc) + CONTEXT for doc in documents]])[:-1]
    own = np.ones(len(line), bool)
    own[(starts[:, None] + np.arange(CONTEXT)).ravel()] = False
    at = np.flatnonzero(own)
    return np.stack([line[at - k] for k in range(1, CONTEXT + 1)]), line[at]


@dataclass
class LanguageModel:
    """Counts of the training text, the known words by falling count, and the network.

    ``rest_sizes`` has for each class the tokens and distinct words without
    vectors of their own, and one for a word never seen.
    """

    tokens: int
    types: int
    known_codes: np.ndarray
    known_counts: np.ndarray
    rest_sizes: np.ndarray
    network: Network | None = None
    units: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        places = np.arange(len(self.known_codes))
        self.units = np.where(places < WORDS, places, WORDS + class_of(self.known_codes))

    def codes(self) -> Codes:
        return Codes({code: i for i, code in enumerate(self.known_codes.tolist())})

    def unit_of(self, tokens: np.ndarray) -> np.ndarray:
        """The unit of each token, given by its place among the known words or by its code."""
        rare = tokens >= END
        return np.where(rare, WORDS + class_of(tokens), self.units[np.where(rare, 0, tokens)])

    def first_outputs(self) -> np.ndarray:
        """The first step's output for each unit; places that no word takes belong to the first class."""
        first = np.full(UNITS, FREQUENT)
        first[:FREQUENT] = np.arange(FREQUENT)
        inner = self.known_codes[FREQUENT:WORDS]
        first[FREQUENT:FREQUENT + len(inner)] += class_of(inner)
        first[WORDS:] += np.arange(CLASSES)
        return first


def class_of(codes: np.ndarray) -> np.ndarray:
    return (codes >> HASH_BITS) % CLASSES


def count_tokens(texts: DataFrame) -> DataFrame:
    """``code, count`` of every token; words are counted within each batch before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes()
        for batch in batches:
            found, counts = np.unique(np.concatenate([codes.of(text) for text in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"code": found, "count": counts})

    return texts.mapInPandas(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> pd.DataFrame:
    """``code, count`` of the most frequent words, at most ``KNOWN_WORDS`` and the end token, which comes first.

    A short table of how many words have counts of like size gives the least
    count to fetch, so that the driver never receives other words.
    """
    size = F.floor(F.log2("count") * 8)
    words = {r["size"]: r["n"] for r in counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()}
    least, total = max(words, default=0) + 1, 0
    for at in sorted(words, reverse=True):
        total += words[at]
        if total > KNOWN_WORDS:
            break
        least = at
    known = counts.where((size >= least) | (F.col("code") == END)).select("code", "count").toPandas()
    order = np.lexsort((known["code"], -known["count"], known["code"] != END))
    return known.iloc[order].reset_index(drop=True)


def train_language_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit a model on every row of ``texts``; ``counts`` are its token counts.

    The driver receives the counts of at most ``KNOWN_WORDS`` words and the
    parameters of one model, whatever the size of the corpus.
    """
    known = frequent_words(counts)
    codes, known_counts = known["code"].to_numpy(np.int64), known["count"].to_numpy(np.int64)
    n_own, own_class = min(len(codes), WORDS), class_of(codes[:WORDS])
    # Tokens and words of each class, less those with vectors of their own.
    tokens, types = -np.bincount(own_class, known_counts[:WORDS], CLASSES), -np.bincount(own_class, minlength=CLASSES)
    of_class = (F.shiftright("code", HASH_BITS) % CLASSES).alias("class")
    for number, class_tokens, class_types in counts.groupBy(of_class).agg(F.sum("count"), F.count("count")).collect():
        tokens[number] += class_tokens
        types[number] += class_types
    weights = np.zeros(UNITS)
    weights[:n_own], weights[WORDS:] = known_counts[:WORDS] + 1, tokens + 1
    model = LanguageModel(int(tokens.sum() + known_counts[:WORDS].sum()), int(types.sum()) + n_own, codes,
                          known_counts, tokens + types + 1)
    start = Network.start(model.first_outputs(), weights)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned = learned_changes(model, start, weights, (batch["text"] for batch in batches))
        if learned is not None:
            yield pd.DataFrame({"slice": range(SLICES), "values": [
                part.tobytes() for part in np.array_split(learned, SLICES, axis=1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, values in zip(batch["slice"], batch["values"], strict=True):
                sums[number] = sums.get(number, 0) + np.frombuffer(values, np.float32).astype(np.float64)
        for number, values in sums.items():
            changes, evidence = values.reshape(2, -1)
            yield pd.DataFrame({"slice": [number], "values": [(changes / (1 + evidence)).astype(np.float32).tobytes()]})

    # Tasks add up what they receive one by one, so their memory holds one model however many tasks have trained.
    learned = texts.mapInPandas(learn, "slice int, values binary").repartition(SLICES, "slice") \
        .mapInPandas(add, "slice int, values binary").toPandas().sort_values("slice")
    model.network = start
    if len(learned):
        model.network = start.filled(start.flat() + np.frombuffer(b"".join(learned["values"]), np.float32))
    return model


def learned_changes(model: LanguageModel, start: Network, weights: np.ndarray,
                    texts: Iterator[pd.Series]) -> np.ndarray | None:
    """What training on ``texts`` changes in the parameters of ``start``; null without texts.

    The second row is the evidence behind each change, its summed squared
    slopes, and the first the change times one more than that.  Sums of both
    over several tasks give the mean change of parameters that all have learnt
    well, and nearly the sum of the changes where each has seen little.
    """
    codes, trainer = model.codes(), None
    for batch in texts:
        for documents in _portions(batch, codes):
            trainer = trainer or Trainer(start.filled(start.flat()), weights, seed=5)
            before, targets = with_context([model.unit_of(doc) for _, doc in documents])
            n_batches = -(-len(targets) // BATCH)
            for number in range(n_batches):  # each batch takes its tokens from all of the documents
                trainer.step(before[:, number::n_batches].copy(), targets[number::n_batches].copy())
    if trainer is None:
        return None
    squares = np.concatenate([square.ravel() for square in trainer.squares])
    return np.stack([(trainer.net.flat() - start.flat()) * squares, squares - 1])


def _portions(texts: pd.Series, codes: Codes, tokens: int = 200_000) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The texts' numbers and tokens, in lists of bounded total length."""
    portion, size = [], 0
    for i, text in enumerate(texts):
        portion.append((i, codes.of(text)))
        size += len(portion[-1][1])
        if size >= tokens:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def with_log_probabilities(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the log10 probability of its whole text.

    Rows for which ``training`` is true are learnt from.  Added columns:
    ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each token by its count alone, one added)
    and ``score`` (the network's).  Null and empty texts are one end token.
    Repeated rows stay repeated; columns that bear these names are replaced.
    """
    texts = docs.where(training).select(text_of(text_col).alias("text"))
    counts = saved(count_tokens(texts), "token-counts")
    model = train_language_model(texts, counts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = model.codes()
        log_count, log_rest = np.log10(model.known_counts + 1.0), np.log10(model.rest_sizes)
        for batch in batches:
            keys, rows = batch["text_key"].tolist(), []
            for documents in _portions(batch["text"], codes):
                units = [model.unit_of(doc) for _, doc in documents]
                natural = model.network.log_probabilities(*with_context(units))
                starts = np.cumsum([0, *map(len, units)])[:-1]
                sums = np.add.reduceat(natural, starts) / np.log(10)
                for (i, doc), unit, total in zip(documents, units, sums, strict=True):
                    known, in_rest = doc < END, unit >= WORDS
                    total += log_count[doc[in_rest & known]].sum() - log_rest[unit[in_rest] - WORDS].sum()
                    rows.append((keys[i], len(doc), known.sum(), log_count[doc[known]].sum(), total, doc[~known]))
            yield pd.DataFrame(rows, columns=["text_key", "n_tokens", "n_known", "counted", "total", "rare"])

    key = F.md5(text_of(text_col)).alias("text_key")
    scored = saved(docs.select(key, text_of(text_col).alias("text")).mapInPandas(
        score, "text_key string, n_tokens long, n_known long, counted double, total double, rare array<long>"),
        "scored-texts").dropDuplicates(["text_key"])
    # Only words outside the known ones are joined with their counts, so no word is a large group.
    rare = scored.select("text_key", F.explode("rare").alias("code")).join(counts, "code").groupBy("text_key").agg(
        F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_counted"))
    added, n_added = F.coalesce("rare_counted", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    results = scored.drop("rare").join(rare, "text_key", "left").select(
        "text_key", "n_tokens", (F.col("n_known") + n_added).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + added - F.col("n_tokens") * log10(model.tokens + model.types + 1)).alias("base_score"),
        (F.col("total") + added).alias("score"))
    kept = [c for c in docs.columns if c not in results.columns]
    return docs.select(*kept, key).join(results, "text_key").drop("text_key")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document, learnt from all but every seventh."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return with_log_probabilities(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
