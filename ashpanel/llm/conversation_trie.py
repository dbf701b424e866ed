"""The trie of conversations that begin alike, with totals over each subtree.

Training on a trie instead of on single conversations computes every shared opening once;
the totals say how much that saves, and where.

Conversations are sorted by their turns, so consecutive ones share their openings, and each
partition (a shard) holds the nodes of neighbouring conversations.  Within a shard the
nodes are sorted from the deepest level up, and each sends its totals forward to its parent
through a priority queue; so nothing but that queue is held in memory, and it spills.
Only nodes on a shard's first and last conversation can also lie in other shards.  These
few are summed over all shards, and pass their totals up in a last step.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashpanel.storage import write_run_table

KEY_BYTES = 16
"""Bytes that identify a turn together with all turns before it."""
PIECE = 500
"""Ids of equal conversations in a row at most."""
QUEUE_LIMIT = 200_000
"""Messages that the priority queue holds in memory."""
OUTPUT_ROWS = 10_000

NODE = {
    "key": pa.binary(),
    "parent_key": pa.binary(),
    "depth": pa.int64(),
    "chars": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
    "shared": pa.bool_(),
}
"""A node's columns: what identifies it, the length of its last text, and its totals.

``shared`` marks nodes that may lie in other shards too; their totals leave out their
shared children.
"""
NODE_SCHEMA = ", ".join(f"{name} {dict(binary='binary', int64='long', string='string', bool='boolean')[str(kind)]}" for name, kind in NODE.items())


class SpillingQueue:
    """A priority queue of tuples; beyond ``limit`` the larger half goes to a sorted temporary file.

    The files have no name and vanish with the task; like Spark's own spills they are never
    read by another one.
    """

    def __init__(self, limit: int = QUEUE_LIMIT):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.heap.sort()
            file = tempfile.TemporaryFile()
            for late in self.heap[self.limit // 2 :]:
                pickle.dump(late, file)
            del self.heap[self.limit // 2 :]
            file.seek(0)
            self._next_of(file, len(self.runs))

    def _next_of(self, file, number: int) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def first(self) -> tuple | None:
        """The least item, which stays in the queue."""
        heads = [items[0] for items in (self.heap, [run[0] for run in self.runs[:1]]) if items]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] <= self.runs[0][0]:
            return heapq.heappop(self.heap)
        item, number, file = heapq.heappop(self.runs)
        self._next_of(file, number)
        return item


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterable[tuple], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    def batch(some: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types.values(), strict=True)], names=list(types))

    held = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """conv_id, path (the keys of all turns), chars (of each text)."""

    def rows() -> Iterator[tuple]:
        for conv_id, turns in _rows(batches):
            path, key, chars = [], b"", []
            for turn in turns or ():
                role, text = ((turn or {}).get(name) or "" for name in ("role", "text"))
                said = role.encode("utf-8", "replace"), text.encode("utf-8", "replace")
                key = hashlib.blake2b(b"%b%d %b%b" % (key, len(said[0]), *said), digest_size=KEY_BYTES).digest()
                path.append(key)
                chars.append(len(text))
            yield conv_id, b"".join(path), chars

    return _batches(rows(), {"conv_id": pa.int64(), "path": pa.binary(), "chars": pa.list_(pa.int64())})


def _with_ids_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted conversations, one row for up to PIECE equal ones: path, chars, conv_id (the first), n_ends, ids."""

    def rows() -> Iterator[tuple]:
        for path, same in groupby(_rows(batches), key=lambda row: row[1]):
            ids = []
            for conv_id, _, chars in same:
                ids.append(conv_id)
                if len(ids) == PIECE:
                    yield path, chars, ids[0], len(ids), ",".join(map(str, ids))
                    ids = []
            if ids:
                yield path, chars, ids[0], len(ids), ",".join(map(str, ids))

    types = {"path": pa.binary(), "chars": pa.list_(pa.int64()), "conv_id": pa.int64(), "n_ends": pa.int64(), "ids": pa.string()}
    return _batches(rows(), types)


def _to_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's sorted conversations, each when it first occurs; totals count only what ends there."""

    def ended() -> Iterator[tuple]:
        for path, pieces in groupby(_rows(batches), key=lambda row: row[0]):
            digest, first, n_ends = hashlib.sha256(), None, 0
            for _, chars, conv_id, n, ids in pieces:
                digest.update(f",{ids}".encode() if n_ends else ids.encode())
                first, n_ends = conv_id if first is None else first, n_ends + n
            yield path, chars, first, n_ends, digest.hexdigest()

    def rows() -> Iterator[tuple]:
        before, conversations = None, ended()
        after = next(conversations, None)
        while after:
            (path, chars, first, n_ends, digest), after = after, next(conversations, None)
            edge = before is None or after is None
            known = 0
            if before is None:
                known = -1
            else:
                while before[known * KEY_BYTES :][:KEY_BYTES] == path[known * KEY_BYTES :][:KEY_BYTES] != b"":
                    known += 1
            for depth in range(known + 1, len(chars) + 1):
                key = path[(depth - 1) * KEY_BYTES : depth * KEY_BYTES] if depth else b""
                parent = path[(depth - 2) * KEY_BYTES : (depth - 1) * KEY_BYTES] if depth > 1 else b"" if depth else None
                here = (first, None, n_ends, 0, 0, 0, digest) if depth == len(chars) else (None, None, 0, 0, 0, 0, None)
                yield key, parent, depth, chars[depth - 1] if depth else 0, *here, edge
            before = path

    return _batches(rows(), NODE)


def _pass_totals_up(batches: Iterator[pa.RecordBatch], queue_limit: int = QUEUE_LIMIT) -> Iterator[pa.RecordBatch]:
    """Nodes with their subtrees' totals, from nodes sorted by depth (deepest first) and key.

    A parent's children leave the queue in the order of ``conv_id``, so the first one tells
    the parent's smallest member, and each can be given out with it at once.
    """

    def rows() -> Iterator[tuple]:
        queue = SpillingQueue(queue_limit)
        for key, parent_key, depth, chars, conv_id, _, n_convs, n_children, n_leaves, saved, ends, shared in _rows(batches):
            while (child := queue.first()) and child[:2] == (-depth, key):
                _, _, child_id, child_key, child_chars, *totals, child_ends, child_shared = queue.pop()
                conv_id = child_id if conv_id is None else min(conv_id, child_id)
                if child_shared:
                    shared = True
                else:
                    n_convs, n_leaves, saved = n_convs + totals[0], n_leaves + totals[2], saved + totals[3]
                    n_children += 1
                yield child_key, key, depth + 1, child_chars, child_id, conv_id, *totals, child_ends, child_shared
            if not shared:
                n_leaves = n_leaves if n_children else 1
                saved += (n_convs - 1) * chars
            if depth:
                queue.push((1 - depth, parent_key, conv_id, key, chars, n_convs, n_children, n_leaves, saved, ends, shared))
            else:
                yield key, None, 0, 0, conv_id, None, n_convs, n_children, n_leaves, saved, ends, shared

    return _batches(rows(), NODE)


def conversation_trie(conversations: DataFrame, location: str) -> DataFrame:
    """The nodes of the trie of all ``conversations``: every distinct sequence of first turns.

    ``conversations`` has conv_id (a whole number) and turns, an array of structs with role
    and text.  Null turns, roles and texts are empty; a conversation without turns ends at
    the root; rows without a conv_id are left out; a repeated row counts as often as it
    occurs; other columns are ignored; no rows give no nodes.  Tables of intermediate
    results go to new folders under ``location``.

    Columns: conv_id, the smallest member; depth; parent_conv_id, the parent's conv_id;
    n_convs, conversations that begin so; n_children; n_leaves, nodes without children in
    the subtree; saved_tokens, over the subtree, the characters of each node's last text
    times the conversations that need not repeat it; ends_sha256, the hash of the ids,
    ascending and comma-joined, of conversations that end here.
    """
    named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = named.mapInArrow(_with_paths, "conv_id long, path binary, chars array<long>")
    # equal conversations are many rows of one path: sorted by id too, they are spread over tasks
    alike = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = alike.mapInArrow(_with_ids_joined, "path binary, chars array<long>, conv_id long, n_ends long, ids string")
    nodes = pieces.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(_to_nodes, NODE_SCHEMA)
    from_below = [F.desc("depth"), F.asc("key")]
    sharded = write_run_table(nodes.sortWithinPartitions(*from_below).mapInArrow(_pass_totals_up, NODE_SCHEMA), f"{location}/shards")

    summed = {"n_convs", "n_children", "n_leaves", "saved_tokens"}
    totals = [F.sum(c).alias(c) if c in summed else F.min(c).alias(c) for c in NODE if c not in ("key", "shared")]
    shared = sharded.where("shared").groupBy("key").agg(*totals).withColumn("shared", F.lit(False)).select(*NODE)
    # a few nodes per shard: the only rows that meet in one task
    tops = shared.repartition(1).sortWithinPartitions(*from_below).mapInArrow(_pass_totals_up, NODE_SCHEMA)
    tops = write_run_table(tops, f"{location}/across_shards")

    parents = tops.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top_conv_id"))
    inner = sharded.where("NOT shared").join(parents, "parent_key", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("top_conv_id", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    return inner.select(*columns, ends).unionByName(tops.select(*columns, ends))
