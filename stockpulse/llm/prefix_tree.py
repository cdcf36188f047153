"""The tree of prefixes that conversations share, and the tokens that sharing saves.

Conversations are sorted by their turns and cut into shards. Each shard is a
tree written as balanced parentheses: a node opens, its subtree follows, it
closes. A node's subtree is the stretch up to its closing parenthesis, so sums
over subtrees are differences of running totals. Only the first and the last
branch of a shard can go on in its neighbours; their nodes are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.common import let, saved, text_of, words_of

#: A turn in a conversation's key: 16 bytes of its digest and 4 for its number of words.
TURN = np.dtype([("a", ">u8"), ("b", ">u8"), ("words", ">u4")])
#: Turns in one shard; a single longer conversation still makes one.
SHARD_TURNS = 100_000
NODE_COLUMNS = {"conv_id": "long", "depth": "int", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
                "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string"}
#: Nodes as a shard knows them. ``node`` and ``parent`` identify those that other shards may hold too,
#: ``ends`` lists the conversations that end there, and ``first_key`` and ``last_key`` are those of a whole task.
PART_COLUMNS = NODE_COLUMNS | {"node": "binary", "parent": "binary", "ends": "string", "first_key": "binary",
                               "last_key": "binary"}


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one, by position.

    ``excess`` counts the parentheses still open after each position; a node
    closes where it first falls below its value at the opening. The search goes
    up through blocks of doubling size, each with its least excess, until one
    falls that low, and then down to the place.
    """
    least = [np.append(excess, np.full((1 << len(excess).bit_length()) - len(excess), -1))]
    while len(least[-1]) > 1:
        least.append(least[-1].reshape(-1, 2).min(axis=1))
    wanted, at = excess[opens] - 1, opens + 1
    level, todo = np.zeros(len(opens), np.int64), np.arange(len(opens))
    for up, blocks in enumerate(least):
        low = blocks[at[todo]] <= wanted[todo]
        right = ~low & (at[todo] % 2 == 0)
        at[todo[right]] += 1  # the sibling lies under the same parent
        low[right] = blocks[at[todo[right]]] <= wanted[todo[right]]
        level[todo[low]] = up
        todo = todo[~low]
        at[todo] = at[todo] // 2 + 1
        if not len(todo):
            break
    for down in range(int(level.max(initial=0)), 0, -1):
        inside = np.flatnonzero(level >= down)
        left = 2 * at[inside]
        at[inside] = left + (least[down - 1][left] > wanted[inside])
    return at


def branch(key: bytes) -> list[bytes]:
    """Identifies the nodes on the way from the root to the end of a conversation."""
    state, nodes = hashlib.blake2b(digest_size=16), []
    nodes.append(state.digest())
    for start in range(0, len(key), TURN.itemsize):
        state.update(key[start:start + TURN.itemsize])
        nodes.append(state.digest())
    return nodes


def shared_branch(left: bytes, right: bytes) -> pd.DataFrame:
    """Corrections for the nodes that two neighbouring shards both count.

    ``left`` is the last conversation of one shard and ``right`` the first of
    the next. What they have in common was counted as new in both.
    """
    a, b = np.frombuffer(left, TURN), np.frombuffer(right, TURN)
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    common = int(differ[0]) if len(differ) else n
    words = b["words"][:common].astype("i8")
    depth = np.arange(common + 1)
    below = np.append(np.cumsum(words[::-1])[::-1], 0)  # words of the shared turns after each depth
    return pd.DataFrame({"depth": depth, "n_convs": 0, "n_children": -(depth < common).astype("i8"),
                         "n_leaves": -int(common == len(a)), "saved_tokens": below + np.append(0, words),
                         "node": branch(right[:common * TURN.itemsize])})


def shard_nodes(keys: list[bytes], ids: np.ndarray) -> pd.DataFrame:
    """All nodes of the tree of some conversations, sorted by key and id."""
    turns = np.frombuffer(b"".join(keys), TURN)
    length = np.array([len(key) for key in keys]) // TURN.itemsize
    start = np.cumsum(length) - length

    # How many first turns a conversation shares with the one before it.
    depth = np.arange(len(turns)) - np.repeat(start, length)
    before = np.repeat(np.append(0, length[:-1]), length)
    other = np.where(depth < before, np.arange(len(turns)) - before, 0)
    differs = (depth >= before) | (turns["a"] != turns["a"][other]) | (turns["b"] != turns["b"][other])
    run = np.append(np.where(differs, depth, np.iinfo("i8").max), np.iinfo("i8").max)
    common = np.minimum(np.minimum.reduceat(run, start), length)
    common[length == 0] = 0

    # The tree as +1 and -1: between two conversations, branches close and new ones open.
    opened = length - common
    opened[0] += 1  # the root
    closed = np.append(0, length[:-1]) - common
    counts = np.append(np.column_stack([closed, opened]).ravel(), length[-1] + 1)
    signs = np.tile([-1, 1], len(keys))
    parens = np.repeat(np.append(signs, -1), counts)
    excess = np.cumsum(parens)
    opens = np.flatnonzero(parens == 1)
    closes = find_close(excess, opens)

    # Nodes are numbered in the order in which they open; a subtree is a run of numbers.
    n_nodes = len(opens)
    number = np.arange(n_nodes)
    after = number + (closes - opens + 1) // 2
    node_depth = excess[opens] - 1
    leaf_rank = np.append(0, np.cumsum((parens[:-1] == 1) & (parens[1:] == -1)))
    leaves = leaf_rank[closes] - leaf_rank[opens]
    owner = np.repeat(np.arange(len(keys)), opened)  # the conversation that opens a node
    end_node = np.cumsum(opened) - 1
    last = np.searchsorted(end_node, after)
    members = last - owner
    bounds = np.column_stack([owner, last]).ravel()
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo("i8").max), bounds)[::2]
    words = np.where(node_depth > 0, turns["words"][np.maximum(start[owner] + node_depth - 1, 0)], 0) if len(turns) \
        else np.zeros(n_nodes, "i8")
    saving = np.append(0, np.cumsum((members - 1) * words.astype("i8")))

    by_depth = np.argsort(node_depth, kind="stable")
    place = node_depth * n_nodes + number
    parent = by_depth[np.searchsorted(place[by_depth], place - n_nodes) - 1]
    parent[0] = 0

    nodes = pd.DataFrame({
        "conv_id": smallest, "depth": node_depth, "parent_conv_id": pd.array(smallest[parent], "Int64"), "n_convs": members,
        "n_children": np.bincount(parent[1:], minlength=n_nodes), "n_leaves": leaves,
        "saved_tokens": saving[after] - saving[number]})
    nodes.loc[0, "parent_conv_id"] = pd.NA

    # The conversations that end at a node follow each other.
    ending, first = np.unique(end_node, return_index=True)
    texts = ids.astype("U20")
    ends = np.full(n_nodes, None, object)
    ends[ending] = [",".join(part) for part in np.split(texts, first[1:])]

    # The first and the last branch may go on in the neighbouring shards.
    shared = np.full(n_nodes, None, object)
    for row in {0, len(keys) - 1}:
        way, at = branch(keys[row]), int(end_node[row])
        while True:
            shared[at] = way[node_depth[at]]
            if at == 0:
                break
            at = int(parent[at])
    nodes["node"], nodes["parent"] = shared, shared[parent]
    nodes.loc[0, "parent"] = None
    inner = pd.isna(shared)
    nodes["ends"] = np.where(inner, None, ends)
    nodes["ends_sha256"] = [hashlib.sha256(ids.encode()).hexdigest() if ids and closed_off else None
                            for ids, closed_off in zip(ends, inner, strict=True)]
    return nodes


def filled(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.assign(**{name: None for name in PART_COLUMNS if name not in rows})


def tree_parts(batches: Iterator[pd.DataFrame], shard_turns: int) -> Iterator[pd.DataFrame]:
    """Nodes of the conversations of one task, and the task's first and last key."""
    first = last = None
    for batch in batches:
        keys, ids = batch["key"].tolist(), batch["conv_id"].to_numpy()
        turns = np.cumsum([len(key) // TURN.itemsize for key in keys])
        cuts = np.flatnonzero(np.diff(turns // shard_turns)) + 1
        for rows in np.split(np.arange(len(keys)), cuts):
            if not len(rows):
                continue
            part = keys[rows[0]:rows[-1] + 1]
            yield filled(shard_nodes(part, ids[rows]))
            if last is not None:
                yield filled(shared_branch(last, part[0]))
            first, last = part[0] if first is None else first, part[-1]
    if first is not None:
        yield filled(pd.DataFrame({"first_key": [first], "last_key": [last]}))


def end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's list of ids, whose pieces arrive sorted by node and place."""
    node, state = None, None
    for batch in batches:
        done = []
        for piece in batch.itertuples(index=False):
            if piece.node != node:
                done.append((node, state))
                node, state = piece.node, hashlib.sha256(piece.ends.encode())
            else:
                state.update(b"," + piece.ends.encode())
        yield pd.DataFrame([(n, s.hexdigest()) for n, s in done if s], columns=["node", "ends_sha256"])
    if state:
        yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``key``, its turns in order as ``TURN`` records, empty without turns."""
    content = F.to_json(F.struct(text_of("role").alias("role"), text_of("text").alias("text")))
    words = F.lpad(F.hex(F.size(words_of(text_of("text")))), 8, "0")
    coded = turns.select("conv_id", F.struct("turn", F.concat(F.left(F.sha2(content, 256), F.lit(32)), words).alias("code")).alias("turn"))
    all_ids = conversations.select("conv_id", F.lit(None).cast(coded.schema["turn"].dataType).alias("turn"))
    codes = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["code"])
    return coded.unionByName(all_ids).where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(codes, "")).alias("key"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the tree of all conversations' prefixes.

    ``turns`` has ``conv_id`` (whole numbers), ``turn`` (its order, null first),
    ``role`` and ``text``; turns of equal order follow their contents' digests,
    and a null role or text equals an empty one. ``conversations`` may name
    further ones that have no turn. Rows without a ``conv_id`` are left out.
    The turns of one conversation must fit a row, as 20 bytes each.

    A node is named by its smallest member ``conv_id`` and its ``depth``, the
    number of turns; the root has depth 0. ``saved_tokens`` are the words that
    need not be repeated when each node of the subtree is stored once.
    """
    keys = conversation_keys(turns, turns.select("conv_id") if conversations is None else conversations)
    parts = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(
        partial(tree_parts, shard_turns=shard_turns), ", ".join(f"{name} {kind}" for name, kind in PART_COLUMNS.items()))
    parts = saved(parts, "prefix-tree-parts")
    nodes = parts.where("first_key is null")

    # One row per task: where one task's conversations end, those of the next go on.
    tasks = parts.where("first_key is not null").select(
        F.lag("last_key").over(Window.orderBy("first_key", "last_key")).alias("left"), F.col("first_key").alias("right"))

    def corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                yield shared_branch(left, right)

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    between = tasks.where("left is not null").mapInPandas(
        corrections, "depth int, n_convs long, n_children long, n_leaves long, saved_tokens long, node binary")
    merged = nodes.where("node is not null").unionByName(between, allowMissingColumns=True).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in sums],
        F.max("parent").alias("parent"))
    pieces = nodes.where("ends is not null").select("node", "ends", F.substring_index("ends", ",", 1).cast("long").alias("at"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "at").select("node", "ends").mapInPandas(
        end_digests, "node binary, ends_sha256 string")
    merged = saved(merged.join(digests, "node", "left"), "prefix-tree-shared")

    inner = nodes.where("node is null")
    below = inner.where("parent is not null").select("conv_id", "depth", *sums, "ends_sha256", "parent") \
        .unionByName(merged.drop("node"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = inner.where("parent is null").select(*NODE_COLUMNS).unionByName(
        below.join(parents, "parent", "left").select(*NODE_COLUMNS))
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
