"""Removing lines that many documents share.

The lines found in enough documents are indexed by a minimal perfect hash: a few
bits per line give each its own place in plain arrays, which hold a fingerprint,
the number of documents and the last of them. Documents look their lines up
there, so lines never take part in a join.
"""

from __future__ import annotations

import io
from collections import OrderedDict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockpulse.llm.common import saved, text_of
from stockpulse.session import run_folder
from stockpulse.sources.files import read_file, write_file_atomic
from stockpulse.sources.tables import read_table

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
#: Lines in one shard of the index, about 25 bytes each.
SHARD_LINES = 1_000_000
#: Shards that a task keeps in memory; further ones are read again when needed.
SHARDS_IN_MEMORY = 8
#: Stands for the hash of a line that is too short to count.
SHORT = bytes(16)


def slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where lines with these two hashes lie in a bit array of ``size`` bits."""
    mixed = (first + np.uint64(level) * second) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """Numbers n distinct pairs of hashes from 0 to n - 1.

    Each level has a bit array. A line alone on its bit sets it and is placed;
    the others go on to the next level. A line's number is the count of bits
    set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # 64-bit words
        ends = np.cumsum([0, *(int(np.bitwise_count(words).sum()) for words in levels)])
        self.before = [np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words) + start
                       for words, start in zip(levels, ends[:-1], strict=True)]

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        levels = []
        while len(first):
            size = -(-2 * len(first) // 64) * 64
            slot = slots(first, second, len(levels), size).astype(np.int64)
            alone = np.bincount(slot, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = ~alone[slot]
            first, second = first[rest], second[rest]
        return cls(levels)

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each line, -1 or any number for lines that are not indexed."""
        found, todo = np.full(len(first), -1), np.arange(len(first))
        for level, (words, before) in enumerate(zip(self.levels, self.before, strict=True)):
            slot = slots(first[todo], second[todo], level, 64 * len(words))
            word, bit = slot >> np.uint64(6), slot & np.uint64(63)
            bits = words[word] >> bit
            hit = (bits & np.uint64(1)) == 1
            lower = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[todo[hit]] = (before[word] + lower)[hit]
            todo = todo[~hit]
        return found


class Shard:
    """The index of one share of the lines."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.order = PerfectHash([arrays[f"level{i}"] for i in range(len(arrays) - 3)])

    @classmethod
    def build(cls, lines: pd.DataFrame) -> Shard:
        first, second = (lines[c].to_numpy().view("u8") for c in ("first", "second"))
        order = PerfectHash.build(first, second)
        place = order.numbers(first, second)
        arrays = {f"level{i}": words for i, words in enumerate(order.levels)}
        for name, values in (("prints", second), ("counts", lines["n_docs"].to_numpy()), ("last", lines["last_doc"].to_numpy())):
            arrays[name] = np.empty_like(values)
            arrays[name][place] = values
        return cls(arrays)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(dict(arrays))

    def copies(self, first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """In how many documents each line occurs, 0 for lines not indexed and in a line's last document."""
        place = self.order.numbers(first, second)
        known = (place >= 0) & (self.arrays["prints"][place] == second) & (self.arrays["last"][place] != doc)
        return np.where(known, self.arrays["counts"][place], 0)


class LineIndex:
    """The shards in ``folder``, of which the last used ones stay in memory.

    ``filled`` are the shards that hold any line.
    """

    def __init__(self, folder: str, n_shards: int, filled: set[int]):
        self.folder, self.n_shards, self.filled = folder, n_shards, filled
        self.held: OrderedDict[int, Shard] = OrderedDict()

    def shard(self, number: int) -> Shard:
        if number not in self.held:
            if len(self.held) >= SHARDS_IN_MEMORY:
                self.held.popitem(last=False)
            self.held[number] = Shard.from_bytes(read_file(f"{self.folder}/{number}.npz"))
        self.held.move_to_end(number)
        return self.held[number]

    def copies(self, first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(first), np.int64)
        shard = first % self.n_shards
        looked_up = np.flatnonzero(first)
        by_shard = looked_up[np.argsort(shard[looked_up], kind="stable")]
        for rows in np.split(by_shard, np.flatnonzero(np.diff(shard[by_shard])) + 1):
            if len(rows) and (number := int(shard[rows[0]])) in self.filled:
                counts[rows] = self.shard(number).copies(first[rows].view("u8"), second[rows].view("u8"), doc[rows])
        return counts


def line_hashes(lines: list[bytes]) -> bytes:
    """16 bytes for each line, zeros for short ones.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    keys = [line.strip().lower() for line in lines]
    return b"".join([xxh3_128_digest(key) if len(key) >= MIN_LINE_CHARS and len(key.decode()) >= MIN_LINE_CHARS else SHORT
                     for key in keys])


def hash_pairs(hashes: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(hashes, "<i8").reshape(-1, 2)
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each document's different lines that are not short."""
    for batch in batches:
        found = []
        for text in batch["text"].cast("binary").to_pylist():
            hashes = line_hashes(text.split(b"\n"))
            found.append({hashes[at:at + 16] for at in range(0, len(hashes), 16)} - {SHORT})
        first, second = hash_pairs(b"".join(b"".join(hashes) for hashes in found))
        docs = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(hashes) for hashes in found])))
        yield pa.RecordBatch.from_arrays([docs, pa.array(first), pa.array(second)], ["doc_id", "first", "second"])


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes of the lines found in at least ``min_documents`` documents, with that number and the last document."""
    lines = docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).mapInArrow(
        document_lines, "doc_id long, first long, second long")
    counted = lines.groupBy("first", "second").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counted.where(F.col("n_docs") >= min_documents).withColumn("last_doc", F.coalesce("last_doc", F.lit(-1)))


def index_lines(shared: DataFrame) -> LineIndex:
    """Build the index of ``shared`` lines, one file per shard in the shared checkpoint folder."""
    shared = saved(shared, "shared-lines")
    n_shards = -(-shared.count() // SHARD_LINES) or 1
    folder = run_folder(shared.sparkSession, "line-index")

    def write(lines: pd.DataFrame) -> pd.DataFrame:
        write_file_atomic(f"{folder}/{lines['shard'].iloc[0]}.npz", Shard.build(lines).to_bytes())
        return lines[["shard"]].head(1)

    written = shared.withColumn("shard", F.pmod("first", F.lit(n_shards))).groupBy("shard").applyInPandas(write, "shard long")
    return LineIndex(folder, n_shards, {row["shard"] for row in written.collect()})


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` (``doc_id``, whole numbers, and ``text``) without the lines that many of them share.

    A line of at least 40 characters found in ``min_documents`` rows or more
    stays only where ``doc_id`` is the largest of these. Adds ``n_lines``, the
    lines before, and ``n_dropped``; other columns stay. A null text is one
    empty line, a row that occurs twice counts as two documents, and rows
    without an id keep no shared line.
    """
    index = index_lines(shared_lines(docs, min_documents))

    def without_shared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            lines = [text.split(b"\n") for text in texts.cast("binary").to_pylist()]
            sizes = np.array([len(of_text) for of_text in lines])
            ends = np.cumsum(sizes)
            first, second = hash_pairs(b"".join(map(line_hashes, lines)))
            copies = index.copies(first, second, np.repeat(ids.to_numpy(zero_copy_only=False), sizes))
            dropped = np.add.reduceat(copies > 0, ends - sizes, dtype="i8")
            kept = [b"\n".join(compress(of_text, copies[end - len(of_text):end] == 0) if n else of_text)
                    for of_text, n, end in zip(lines, dropped, ends, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(kept, "binary").cast("string"), pa.array(sizes), pa.array(dropped)],
                                             ["text", "n_lines", "n_dropped"])

    done = F.arrow_udf(without_shared, "text string, n_lines long, n_dropped long")
    doc = F.coalesce(docs["doc_id"].cast("long"), F.lit(-2))  # equals no line's last document
    return docs.withColumn("_done", done(doc, text_of(docs["text"]))).withColumns(
        {name: F.col("_done")[name] for name in ("text", "n_lines", "n_dropped")}).drop("_done")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
