"""What conversations have in common: the trie of their turns, with totals for every node.

Conversations that begin with the same turns share the nodes of these turns.  They are sorted by their
turns and cut into shards of equal size, however many of them begin alike or are copies.  A task packs each
of its shards into a double-array trie (``DoubleArray``) and walks all conversations through it to add up
the totals of each node.  The nodes that a shard shares with its neighbours lie on the way to its first or its last
conversation; only these upper nodes are merged between shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Bytes that stand for a turn in a conversation's path, and turns in a shard.
WIDTH = 16
SHARD_TURNS = 1 << 18
NONE = -1

NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.binary()), ("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int64()),
])
_NODES_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
              "ends binary, key binary, parent_key binary, shard long")


class DoubleArray:
    """A trie in two arrays: the child ``c`` of node ``s`` is at ``base[s] + c`` if ``check`` says ``s`` there.

    Nodes are places in the arrays; the root is 0.  Children are told by numbers from 0 on.
    """

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, NONE, np.int64)
        self.check[0] = 0

    def _grow(self, size: int) -> None:
        more = max(size - len(self.base), len(self.base))
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, NONE, np.int64)])

    def add(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Give all their children to nodes without any; equal parents stand together, with ascending children."""
        first = np.flatnonzero(np.diff(parents, prepend=NONE))
        count = np.diff(first, append=len(parents))
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            self._place(parents[at], children[at : at + n])
        # An only child fits anywhere.
        single = first[count == 1]
        free = np.flatnonzero(self.check == NONE)
        if len(free) < len(single):
            self._grow(len(self.base) + len(single))
            free = np.flatnonzero(self.check == NONE)
        free = free[: len(single)]
        self.check[free] = parents[single]
        self.base[parents[single]] = free - children[single]

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Put siblings where all their places are free."""
        offsets, start = children - children[0], 0
        while True:
            if start + offsets[-1] + 1024 > len(self.check):
                self._grow(start + int(offsets[-1]) + 1024)
            tried = start + np.flatnonzero(self.check[start : start + 1024] == NONE)
            for offset in offsets[1:]:
                tried = tried[self.check[tried + offset] == NONE]
                if not len(tried):
                    break
            if len(tried):
                self.base[parent] = tried[0] - children[0]
                self.check[tried[0] + offsets] = parent
                return
            start += 1024

    def child(self, nodes: np.ndarray, children: np.ndarray) -> np.ndarray:
        """The node that each child number leads to, or ``NONE``."""
        at = self.base[nodes] + children
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == nodes), at, NONE)


class Shard(NamedTuple):
    """Conversations in order of their paths; ``before`` and ``after`` count the first and last one's common turns with their neighbours."""

    number: int
    ids: list[int]
    paths: list[bytes]
    sizes: list[list[int]]
    before: int
    after: int


def common_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // WIDTH
    same = np.frombuffer(a, f"V{WIDTH}", n) == np.frombuffer(b, f"V{WIDTH}", n)
    return n if same.all() else int(np.argmin(same))


def shard_nodes(shard: Shard) -> pa.RecordBatch:
    """The nodes of a shard, with totals over its own conversations."""
    ids, length = np.array(shard.ids), np.array([len(p) // WIDTH for p in shard.paths])
    start = np.cumsum(length) - length
    # Dense numbers for turns, in the order of their bytes.
    turn = np.unique(np.frombuffer(b"".join(shard.paths), f"S{WIDTH}"), return_inverse=True)[1]
    tokens = np.concatenate([[0], np.cumsum([size for sizes in shard.sizes for size in sizes], dtype=np.int64)])

    trie = DoubleArray(2 * len(turn) + 1024)
    node, common = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for depth in range(1, length.max() + 1):
        rows = np.flatnonzero(length >= depth)
        parents, children = node[rows], turn[start[rows] + depth - 1]
        new = np.concatenate([[True], (np.diff(parents) != 0) | (np.diff(children) != 0)])
        trie.add(parents[new], children[new])
        node[rows] = trie.child(parents, children)
        common[rows[~new]] = depth
    common[0] = shard.before
    next_common = np.append(common[1:], shard.after)

    leaf, node = next_common < length, np.zeros(len(ids), np.int64)
    least, shared, keys = np.zeros(len(trie.base), np.int64), np.zeros(len(trie.base), bool), {}
    columns: list[list] = [[] for _ in NODES]
    for depth in range(length.max() + 1):
        rows = np.flatnonzero(length >= depth)
        if depth:
            node[rows] = trie.child(node[rows], turn[start[rows] + depth - 1])
        first = np.flatnonzero(np.diff(node[rows], prepend=NONE))
        here, total = node[rows[first]], lambda values: np.add.reduceat(values.astype(np.int64), first)
        least[here] = np.minimum.reduceat(ids[rows], first)
        shared[here[0]] |= rows[0] == 0 and depth <= shard.before
        shared[here[-1]] |= rows[-1] == len(ids) - 1 and depth <= shard.after
        # Turns from here on that the conversation before has too needn't be computed again.
        saved = tokens[start[rows] + np.maximum(common[rows], max(depth - 1, 0))] - tokens[start[rows] + max(depth - 1, 0)]
        n_ends = total(length[rows] == depth)
        ends = []
        for row, n, of_many in zip(rows[first].tolist(), n_ends.tolist(), shared[here].tolist()):
            text = ",".join(map(str, shard.ids[row : row + n])).encode()
            ends.append(text if of_many else hashlib.sha256(text).digest())
        parents = trie.check[here]
        for at in np.flatnonzero(shared[here]).tolist():
            keys[int(here[at])] = hashlib.md5(shard.paths[rows[first[at]]][: depth * WIDTH]).digest()
        found = [
            least[here], np.full(len(here), depth), least[parents] if depth else [None], total(np.ones(len(rows))), total((common[rows] <= depth) & (length[rows] > depth)),
            total(leaf[rows]), total(saved), ends, [keys.get(s) for s in here.tolist()], [keys.get(s) if depth else None for s in parents.tolist()], np.full(len(here), shard.number),
        ]
        for column, values in zip(columns, found):
            column.extend(values)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (a digest for each turn) and ``sizes`` (the characters of each)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.length(text).alias("size"))).alias("turn"))
    ordered = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def _neighbours(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition: how many turns its first and last path have in common with the paths beside them."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, after = None, None, []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        before = NONE
        for following, first, following_last in rows:
            common = NONE if part is None else common_turns(last, first)
            if part is not None:
                after.append((part, before, common))
            part, last, before = following, following_last, common
        if part is not None:
            after.append((part, before, NONE))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*after)], ["part", "before", "after"])

    # A row for each partition, so one task can compare them in order.
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).coalesce(1).sortWithinPartitions("part")
    return {r.part: (r.before, r.after) for r in edges.mapInArrow(compared, "part long, before long, after long").collect()}


def _all_shard_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    ordered = paths.orderBy("path", "conv_id").withColumn("part", F.spark_partition_id().cast("long")).select("part", "conv_id", "path", "sizes").checkpoint()
    neighbours = _neighbours(ordered)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, turns, number, part = [], NONE, 0, 0, None
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if not held and not number:
                    before = neighbours[part][0]
                if turns > shard_turns:
                    after = common_turns(held[-1][1], row[1])
                    yield shard_nodes(Shard((part << 32) + number, *map(list, zip(*held)), before, after))
                    held, before, turns, number = [], after, 0, number + 1
                held.append(row)
                turns += 1 + len(row[2])
        if held:
            yield shard_nodes(Shard((part << 32) + number, *map(list, zip(*held)), before, neighbours[part][1]))

    return ordered.mapInArrow(built, _NODES_DDL)


def _merged_ends(shared: DataFrame) -> DataFrame:
    """``key`` and ``ends``: one digest over the ids that each shard lists for a node."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for key, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if key == at:
                    digest.update(b",")
                else:
                    if at is not None:
                        done.append((at, digest.digest()))
                    at, digest = key, hashlib.sha256()
                digest.update(ends)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*done)], ["key", "ends"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([digest.digest()])], ["key", "ends"])

    listed = shared.where("octet_length(ends) > 0").repartition("key").sortWithinPartitions("key", "shard").select("key", "ends")
    return listed.mapInArrow(digested, "key binary, ends binary")


def prefix_nodes(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``; a conversation without turns has one row
    with a null position.  Turns are equal if role and text are; nulls count as empty.  Turns of equal position
    are put in order by their digests.  Rows without ``conv_id`` are left out.  No rows give no nodes.
    A conversation's turns, 20 bytes each, must fit into a task; the copies of one needn't.

    * ``conv_id``, ``depth``: the smallest conversation that begins so, and the number of turns; together they tell a node
    * ``parent_conv_id``: that of the beginning one turn shorter; null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, different next turns, and nodes below (or this one) without any
    * ``saved_tokens``: characters that needn't be computed again, at this node and below, if equal beginnings are computed once
    * ``ends_sha256``: SHA-256 of the ids of conversations that end here, ascending, joined by commas
    """
    ensure_checkpoint_dir(turns.sparkSession)
    nodes = _all_shard_nodes(_paths(turns), shard_turns).checkpoint()
    shared = nodes.where("key is not null")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shared.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *totals).join(_merged_ends(shared), "key", "left")
    merged = merged.withColumn("ends", F.coalesce("ends", F.unhex(F.sha2(F.lit(b""), 256)))).checkpoint()
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    columns = ["conv_id", "depth", "parent_key", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    whole = nodes.where("key is null").select(columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.lower(F.hex("ends")).alias("ends_sha256"))
