"""Mixing sources to target weights by proportionate-fair scheduling.

A source with weight w should fill a share w of every stretch of the mix.  Its
i-th block may start at slot floor((i-1)/w) and must be placed before slot
ceil(i/w).  Filling each slot with the released block of earliest deadline
keeps every source within one block of its target at all times.

When a source runs out, the others share its part by their weights.  Releases
and deadlines follow from the exact weights and the lengths of all sources, so
no rounding adds up, however long the mix is.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.sources.tables import read_table

BLOCK_CHARS = 1_000_000
SLOTS_PER_ROW = 1000


def block_slots(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, array]:
    """The slots of each source's blocks, in order; ``blocks`` has their numbers.

    Ideally, all sources advance at the same time, each by its weight, until
    they run out.  A block may take the slots that overlap its ideal stretch.
    """
    if any(not weights[s] > 0 for s in blocks):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(str(weights[s])) for s in blocks}
    whole = lcm(*(w.denominator for w in exact.values()))
    names = sorted(blocks)
    rates = [int(exact[s] * whole) for s in names]
    # After the k-th source has run out, at time t, the mix has reached slot used[k] + speed[k] * t.
    ends = sorted((blocks[s] / rate, blocks[s], rate) for s, rate in zip(names, rates, strict=True))
    times, used, speed = [t for t, _, _ in ends], [0], [sum(rates)]
    for _, n, rate in ends:
        used.append(used[-1] + n)
        speed.append(speed[-1] - rate)

    def window(source: int, block: int) -> tuple[int, int, int]:
        rate = rates[source]
        k, after = bisect_right(times, block / rate), bisect_right(times, (block + 1) / rate)
        return (used[k] + speed[k] * block // rate, used[after] - (-speed[after] * (block + 1) // rate), source)

    found = [array("q") for _ in names]
    waiting = [window(source, 0) for source in range(len(names))]
    heapify(waiting)
    released: list[tuple[int, int]] = []
    for slot in range(used[-1]):
        while waiting and (waiting[0][0] <= slot or not released):
            _, deadline, source = heappop(waiting)
            heappush(released, (deadline, source))
        source = heappop(released)[1]
        found[source].append(slot)
        if len(found[source]) < blocks[names[source]]:
            heappush(waiting, window(source, len(found[source])))
    return dict(zip(names, found, strict=True))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every row of ``docs`` with its place in the mix: ``block`` and ``slot``.

    Reading the rows by ``slot`` meets the target weights: at any slot, each
    source that still has blocks is within one block of its share.  All rows
    are kept; when a source runs out, the others go on with their weights.
    Without ``weights`` all sources weigh the same; a source that ``weights``
    does not name weighs as much as the lightest named one.  A null source is
    the source with the empty name.  Columns named ``block`` or ``slot`` are
    replaced.

    A source's rows are dealt into blocks of about ``block_chars`` characters
    by a hash of id and text, so a source with a third of all rows is never
    sorted or numbered in one task.  Repeated rows share a block.

    The driver plans the order of the blocks, and holds one number per source
    and per block.  For very large inputs, choose larger blocks.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("block", "slot")]
    source = F.coalesce(F.col(source_col), F.lit("")).alias("mixed_source")
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1)
    sizes = {r[0]: r[1] for r in docs.groupBy(source).agg(size).collect()}
    blocks = {s: max(1, round(n / block_chars)) for s, n in sizes.items()}
    rest = min(weights.values()) if weights else 1
    plan = block_slots(blocks, {s: (weights or {}).get(s, rest) for s in blocks})

    rows = [(s, at, found[at:at + SLOTS_PER_ROW].tolist())
            for s, found in plan.items() for at in range(0, len(found), SLOTS_PER_ROW)]
    slots = spark.createDataFrame(rows, "mixed_source string, first_block long, slots array<long>") \
        .select("mixed_source", "first_block", F.posexplode("slots").alias("at", "slot")) \
        .select("mixed_source", (F.col("first_block") + F.col("at")).alias("block"), "slot")
    dealt = spark.createDataFrame(list(blocks.items()), "mixed_source string, blocks long")
    counts = F.broadcast(dealt)  # one row per source
    return docs.select(*kept, source).join(counts, "mixed_source") \
        .withColumn("block", F.pmod(F.xxhash64(id_col, text_col), F.col("blocks"))) \
        .join(slots, ["mixed_source", "block"]).select(*kept, "block", "slot")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block and slot of every document when all sources weigh the same."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "block", "slot")
