"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The search is exact.  Two sets of shingles are similar when they share enough
elements, so a document's partners must occur often enough in the inverted
lists of its shingles.  The search merges the short lists with a heap, skipping
what cannot reach the required number, and looks the survivors up in the long
lists by binary search (DivideSkip).

Around it, Spark brings together the documents that can be similar at all:

1. Documents with equal sets are one from here on.
2. Similar sets share one of their rarest shingles, so a passage that many
   documents quote brings few of them together.  Documents that share one are
   compared by a parity sketch, whose difference never exceeds that of the
   sets, so no partner is lost.
3. Families of such documents are searched in blocks of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from math import log, log2
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import saved, text_of
from stockpulse.llm.components import connected_components
from stockpulse.sources.tables import read_table

BLOCK_DOCS = 512
RESIDUES = 1 << 20  # counters of shingles, by the last bits of their hashes
SLICE = 1 << 12  # counters that are added up together
LIST_COST = 0.0085  # of a binary search in a long list, against a step of the merge
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles_of(text: str, words: int) -> np.ndarray:
    """64-bit hashes of the shingles of ``words`` words, in the order of the text, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    code = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        code = (code ^ (code >> np.uint64(29))) * MULTIPLIER + hashes[i:len(found) - width + 1 + i]
    code = (code ^ (code >> np.uint64(32))) * MULTIPLIER
    return code ^ (code >> np.uint64(29))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct shingles of a text, ascending."""
    return np.unique(shingles_of(text, words))


def frequency_classes(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each hash residue are in all ``texts``: eight times the binary logarithm.

    The table has a fixed size, so every task can hold it, and it only guides
    the search: which shingles share a residue never changes a result.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(RESIDUES, np.int64)
        for batch in batches:
            found = np.concatenate([shingles_of(text, words) for text in batch["text"]])
            counts += np.bincount((found & np.uint64(RESIDUES - 1)).astype(np.int64), minlength=RESIDUES)
        yield from packed(enumerate(counts.reshape(-1, SLICE)))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"], batch["counts"], strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from packed(totals.items())

    def packed(slices: Iterable[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
        rows = [(part, counts.tobytes()) for part, counts in slices if counts.any()]
        yield pd.DataFrame(rows, columns=["slice", "counts"])

    schema, totals = "slice int, counts binary", np.zeros((RESIDUES // SLICE, SLICE))
    counted = texts.select("text").mapInPandas(count, schema)
    for part, counts in counted.repartition("slice").mapInPandas(add, schema).collect():
        totals[part] = np.frombuffer(counts, np.int64)
    return (8 * np.log2(totals.ravel() + 1)).astype(np.uint8)


def rarest(shingles: np.ndarray, classes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` rarest of ascending shingles; among equally common ones, the smallest."""
    return shingles[np.argsort(classes[shingles & np.uint64(RESIDUES - 1)], kind="stable")[:n]]


def required(size: int, other: int, percent: int) -> int:
    """The least overlap at which sets of these sizes are similar."""
    return -(-percent * (size + other) // (100 + percent))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash residue: whether an odd number of elements has it."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def possible_links(documents: list[tuple[int, bytes]], blocks: list[int], own_band: list[bool], percent: int) -> Groups:
    """Groups of documents, given by size and sketch, whose sketches leave room for similarity.

    If they come from two blocks, only pairs across them are compared.  The
    larger document of a pair must be in its own band of sizes.
    """
    groups, across = Groups(len(documents)), len(set(blocks)) > 1
    bits = [8 * len(sketch) for _, sketch in documents]
    sketches = [int.from_bytes(sketch, "little") for _, sketch in documents]

    def alike(i: int, j: int) -> bool:
        """Whether the sketches of a document and a smaller one leave room."""
        if across and blocks[i] == blocks[j] or 100 * documents[j][0] < percent * documents[i][0]:
            return False
        own, width = sketches[i], bits[i]
        while width > bits[j]:  # the sketch of half the width
            width //= 2
            own = (own >> width) ^ (own & ((1 << width) - 1))
        both = documents[i][0] + documents[j][0]
        return (own ^ sketches[j]).bit_count() <= both + 2 * (-percent * both // (100 + percent))

    # By rising size, each document joins the groups in which it finds a partner, and looks no further there.
    open_groups: list[list[int]] = []
    for i in sorted(range(len(documents)), key=lambda i: documents[i][0]):
        apart, joined = [], []
        for members in open_groups:
            if 100 * documents[members[-1]][0] < percent * documents[i][0]:
                continue  # too small for this document and all that follow
            partner = next((j for j in reversed(members) if alike(i, j)), None) if own_band[i] else None
            if partner is None:
                apart.append(members)
            else:
                groups.merge(i, partner)
                joined = sorted(joined + members, key=lambda j: documents[j][0]) if joined else members
        joined.append(i)
        open_groups = [*apart, joined]
    return groups


def size_band(size: str, percent: int) -> Column:
    """Similar sets lie in one band of sizes or in neighbouring ones, which are a little wider than they must be."""
    return F.floor(F.log(F.col(size)) / (1.001 * log(100 / percent))).cast("int")


class Groups:
    """Merged groups of items, each found by its first item."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def merge(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.parent[j] = i

    def links(self, ids: list) -> list[tuple]:
        return [(ids[i], ids[self.root(i)]) for i in range(len(ids)) if self.root(i) != i]


def merge_skip(lists: list[list[int]], need: int) -> Iterator[tuple[int, int]]:
    """Numbers in at least ``need`` of the ascending lists, with how many hold them."""
    at = [0] * len(lists)
    heap = [(numbers[0], i) for i, numbers in enumerate(lists)]
    heapify(heap)
    while len(heap) >= need:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heappop(heap)[1])
        following = top + 1
        if len(popped) >= need:
            yield top, len(popped)
        else:
            # No number before the need-th smallest head can be in enough lists.
            while heap and len(popped) < need - 1:
                popped.append(heappop(heap)[1])
            if not heap:
                return
            following = max(following, heap[0][0])
        for i in popped:
            at[i] = bisect_left(lists[i], following, at[i])
            if at[i] < len(lists[i]):
                heappush(heap, (lists[i][at[i]], i))


def divide_skip(lists: list[list[int]], need: int) -> Iterator[tuple[int, list[list[int]], int]]:
    """Candidates for occurring in ``need`` lists: the number, the long lists still to probe, and its count so far."""
    if len(lists) < need:
        return
    lists.sort(key=len)
    long = min(need - 1, int(need / (LIST_COST * log2(len(lists[-1]) + 1) + 1)))
    split = len(lists) - long
    for number, count in merge_skip(lists[:split], need - long):
        yield number, lists[split:], count


def similar_documents(sets: list[np.ndarray], blocks: list[int], percent: int) -> Groups:
    """Groups of documents linked by similarity, directly or in a chain.

    If the documents come from two blocks, only pairs across them are compared.
    Partners that are in one group already need no look.
    """
    groups, across = Groups(len(sets)), len(set(blocks)) > 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    shingles, first = np.unique(np.concatenate(sets)[order], return_index=True)
    postings, ends = owner[order].tolist(), [*first[1:].tolist(), len(order)]
    first = first.tolist()
    middle = blocks.index(max(blocks)) if across else 0  # documents are ordered by block
    for query in range(middle if across else len(sets)):
        size, lists = len(sets[query]), []
        after = max(query + 1, middle)
        for k in np.searchsorted(shingles, sets[query]).tolist():
            start = bisect_left(postings, after, first[k], ends[k])
            if start < ends[k]:
                lists.append(postings[start:ends[k]])
        for other, long, count in divide_skip(lists, -(-percent * size // 100)):
            need = required(size, len(sets[other]), percent)
            if groups.root(other) == groups.root(query):
                continue
            for left, numbers in zip(range(len(long), 0, -1), long, strict=True):
                if count >= need or count + left < need:
                    break
                i = bisect_right(numbers, other)
                count += i > 0 and numbers[i - 1] == other
            if count >= need:
                groups.merge(query, other)
    return groups


def _in_groups(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[list[tuple]]:
    """Rows of equal first ``keys`` columns, which follow each other, also across batches."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for _, group in groupby(rows, key=itemgetter(*range(keys))):
        yield list(group)


def _link_frames(groups: Iterator[list[tuple]], rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """The links of all groups, in frames of about ``rows`` links."""
    links: list[tuple] = []
    for found in groups:
        links += found
        if len(links) >= rows:
            yield pd.DataFrame(links, columns=["a", "b"])
            links = []
    yield pd.DataFrame(links, columns=["a", "b"])


def _block_pairs(frame: DataFrame, size_col: str) -> DataFrame:
    """Deal each group into blocks of about ``BLOCK_DOCS`` rows and repeat every row for each pair of blocks.

    Adds ``low`` and ``high``, the pair's blocks, and ``block``, the row's own.
    """
    n_blocks = F.ceil(F.col(size_col) / BLOCK_DOCS)
    return frame.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), (n_blocks - 1).cast("int")))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))


def _together(frame: DataFrame, *keys: str) -> DataFrame:
    return frame.repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high", "block", "id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id``.

    Documents are linked when at least ``percent`` percent of the distinct
    shingles in either are in both.  ``component_id`` is the smallest id that a
    chain of links reaches.  Null and empty texts have no shingles and no
    links.  A row without an id gets the component of an equal document, if
    any, and otherwise null.  Repeated rows stay repeated.  Ids are integers.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].array, batch["text"], strict=True):
                found = shingle_set(text, words)
                n = len(found)
                rows.append((key, n, xxhash.xxh3_128_digest(found.tobytes()) if n else None,
                             rarest(found, classes, n + 1 - -(-percent * n // 100)).astype(np.int64) if n else None,
                             parity_sketch(found) if n else None))
            yield pd.DataFrame(rows, columns=["id", "n", "set_key", "prefix", "sketch"])

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(group: list[tuple]) -> list[tuple]:
            found = possible_links([row[7:] for row in group], [row[5] for row in group],
                                   [row[4] == 0 for row in group], percent)
            return found.links([row[6] for row in group])

        return _link_frames(map(links, _in_groups(batches, 4)))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, words).tobytes() for text in batch.pop("text")]
            same = [xxhash.xxh3_128_digest(s) == key for s, key in zip(found, batch.pop("set_key"), strict=True)]
            yield batch.assign(shingles=found)[same]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(group: list[tuple]) -> list[tuple]:
            found = similar_documents([np.frombuffer(row[5], np.uint64) for row in group],
                                      [row[3] for row in group], percent)
            return found.links([row[4] for row in group])

        return _link_frames(map(links, _in_groups(batches, 3)))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    classes = frequency_classes(texts, words)
    every = saved(texts.mapInPandas(
        summarise, "id long, n long, set_key binary, prefix array<long>, sketch binary"), "shingle-summaries")
    # Equal sets are combined before the shuffle, so a third of all rows may be copies of one text.
    unique = saved(every.where("n > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "prefix", "sketch")]), "distinct-sets")

    entries = unique.select("id", F.explode("prefix").alias("token"))
    lists = entries.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("ids"),
                                         F.min("id").alias("first")).where("size > 1")
    # Tokens that the same documents share need one comparison.
    lists = lists.groupBy("size", "ids", "first").agg(F.min("token").alias("token"))
    shared = entries.join(lists.select("token", "size"), "token").join(unique.select("id", "n", "sketch"), "id")
    # Long lists, as of a passage that many documents quote, are first divided by size of document.
    long = shared.where(F.col("size") > BLOCK_DOCS).drop("size") \
        .withColumn("above", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("band", size_band("n", percent) + F.col("above"))
    long = long.join(long.groupBy("token", "band").agg(F.count(F.lit(1)).alias("size")), ["token", "band"])
    shared = shared.where(F.col("size") <= BLOCK_DOCS).withColumns(
        {"band": F.lit(0), "above": F.lit(0)}).unionByName(long)
    shared = _block_pairs(shared, "size").select("token", "low", "high", "band", "above", "block", "id", "n", "sketch")
    links = _together(shared, "token", "band").mapInPandas(candidates, "a long, b long")

    families = saved(connected_components(links), "families")
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = families.join(sizes, "component").select(F.col("node").alias("id"), "component", "size") \
        .join(unique.select("id", "set_key"), "id")
    with_sets = texts.join(members, "id").select("id", "component", "size", "set_key", "text").mapInPandas(
        sets, "id long, component long, size long, shingles binary").dropDuplicates(["id"])
    blocks = _block_pairs(with_sets, "size").select("component", "low", "high", "block", "id", "shingles")
    found = connected_components(_together(blocks, "component").mapInPandas(search, "a long, b long"))

    classes = unique.select("set_key", F.col("id").alias("node")).join(found, "node", "left") \
        .select("set_key", F.coalesce("component", "node").alias("component"))
    return every.select("id", "n", "set_key").join(classes, "set_key", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document when 85 percent of four-word shingles make a link."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85) \
        .withColumnRenamed("id", "doc_id")
