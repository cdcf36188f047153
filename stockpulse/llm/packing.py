"""Packing documents into training sequences of fixed length.

Every task packs its own documents online by best fit with a bounded number of
open sequences: a piece goes where it leaves the least room.  A bit set with
one bit per amount of free space finds that place in one step.  When too many
sequences are open, the fullest is closed.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm.common import text_of
from stockpulse.sources.tables import read_table

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 1024
END_ID = 2
#: The vocabulary's pattern for splitting a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS_FILE = "byte_bpe_50k.json"  # the same vocabulary, with its special tokens
CACHED_CHUNKS = 300_000
#: A single blank between two visible characters always starts a new token.
CHUNK_START = re.compile(r"(?<=\S)(?= \S)")
#: White space, as the vocabulary's pattern has it, in runs that are too long for that pattern's look-ahead.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class Vocabulary(NamedTuple):
    """``ranks`` are the ids of byte strings, ``special`` those of tokens that a text may spell out whole."""

    ranks: dict[bytes, int]
    special: dict[str, int]


class TokenCache(dict):
    """Token ids of text chunks, packed as little-endian 32-bit numbers.

    Most of a text is words seen before, so whole chunks are looked up and
    only new ones are encoded.  The cache starts afresh when it is full.
    """

    def __init__(self, vocab: Vocabulary):
        import tiktoken

        super().__init__()
        self.ranks = vocab.ranks
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=vocab.ranks,
                                          special_tokens=vocab.special)

    @cached_property
    def space_encoding(self):
        """Takes a run of white space as one piece."""
        import tiktoken

        return tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, chunk: str) -> Iterator[list[int]]:
        start = 0
        for run in LONG_SPACE.finditer(chunk):
            yield self.encoding.encode(chunk[start:run.start()], allowed_special="all")
            start = run.end() - (run.end() < len(chunk))  # the last blank of a run goes with what follows
            yield self.space_encoding.encode_ordinary(chunk[run.start():start])
        yield self.encoding.encode(chunk[start:], allowed_special="all")

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", chain.from_iterable(self.encode(chunk))).tobytes()
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK_START.split(text)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(path: str) -> dict[str, int]:
    """Special tokens from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class OpenSequences:
    """Sequences that still have room, found by free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free = 0  # bit f is set while a sequence with f free places is open
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and its offset there."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.made
            self.made += 1
        if room > length:
            self.by_free[room - length].append(sequence)
            self.free |= 1 << (room - length)
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        sequence = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free ^= 1 << room
        self.open -= 1
        return sequence


def piece_lengths(n_tokens: int, size: int) -> list[int]:
    """A document's pieces: full ones, and before them what is left over."""
    first = n_tokens % size
    return [first] * (first > 0) + [size] * (n_tokens // size)


def pack_documents(docs: DataFrame, vocab: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; those of a document end with ``end_id``.  Only a document longer
    than ``size`` tokens is cut.  The pieces of a sequence fill it from offset
    0 without a gap.  Null and empty texts are packed as the end token alone,
    and repeated rows are packed again.  Where a text spells out a special
    token, it gets that token's id.

    Nothing is shuffled: each task packs what it reads and leaves at most
    ``open_sequences`` sequences unfilled.  Sequence ids hold the number of the
    partition, so a repeated task yields the same ids again.
    """
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, bins = TokenCache(vocab), OpenSequences(size, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                ids, start = cache.ids(text) + end, 0
                for piece, length in enumerate(piece_lengths(len(ids) // 4, size)):
                    sequence, offset = bins.place(length)
                    rows.append((doc, piece, start, length, ids[4 * start:4 * (start + length)],
                                 first_id + sequence, offset))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    source = docs.select(docs[id_col].alias("doc_id"), text_of(docs[text_col]).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(pack, f"doc_id {kind}, piece int, start long, length long, ids binary, "
                                    "sequence_id long, offset long")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-pair vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary(read_ranks(os.path.join(folder, VOCABULARY_FILE)),
                      read_special_tokens(os.path.join(folder, SPECIAL_TOKENS_FILE)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    from pyspark.sql import functions as F

    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
