"""The trie of conversation beginnings, with counts for every node: what conversations share, and what storing it once would save.

A node is a distinct sequence of first turns (role and text). Conversations become paths of turn digests, which are range-partitioned
and sorted, copies by conversation id. A node then lies in one shard, unless it is a common beginning of the paths on both sides of a
border between shards. The trie of these common beginnings, the skeleton, is sent to all shards. Each shard finishes all other nodes
in one pass over its sorted paths, and gives partial sums for its skeleton nodes, which are then added up and completed. So a
beginning that a third of all conversations share is never in one task. Only the ids of whole copies of one conversation pass through
one, as a sorted stream that their digest is taken of.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.joins import bounded_broadcast
from cinedex.session import materialize

# Bytes of a turn's digest in a path, and conversation ids in one row on their way to a skeleton node's digest.
DIGEST = 16
IDS_PER_ROW = 10_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
# What a shard gives. `node` and `parent` name skeleton nodes by the digest of their path; a node of the shard alone has no `node`.
# Rows with `ends` hold ids of conversations that end at a skeleton node, in the order of `part`.
_PARTIAL = NODE + ", node binary, parent binary, chars long, part long, ends string"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations' turns.

    `turns` has conv_id, position (any numbers in the turns' order), role and text; null roles and texts count as empty. Turns of equal
    position are taken in a fixed order. `conversations` (conv_id) names further conversations, which may have no turns and end at the
    root. Rows without conv_id belong to no conversation and are left out. Without any conversation there is no node, not even a root.

    `conv_id` is the smallest member, `saved_tokens` the characters of all repeated turns in the subtree, `ends_sha256` the digest of the
    comma-joined ids of the members that end at the node.
    """
    paths = _sorted_paths(turns, conversations)
    partial = materialize(paths.mapInArrow(_trie_of_shard(_borders(paths)), _PARTIAL))
    columns = [field.split()[0] for field in NODE.split(", ")]
    skeleton = materialize(_skeleton(partial))
    parents = bounded_broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent")))
    local = partial.where("node is null").join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return local.select(*columns).unionByName(skeleton.select(*columns))


# ------------------------------------------------------------------ paths and borders

def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(path, chars, conv_id, shard): each conversation's turn digests in a row and text lengths, range-partitioned and sorted.

    Turns are digested before the exchange: a conversation takes about 20 bytes for each of its turns, whatever their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("position", F.unhex(digest).alias("digest"),
                                            F.char_length(text).cast("long").alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    paths = rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.concat_ws("", F.transform("turns", lambda t: F.hex(t["digest"]))))
    paths = paths.select(path.alias("path"), F.col("turns.chars").alias("chars"), "conv_id")
    # Stored, so that every later step sees the same shards.
    ordered = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    return ordered.withColumn("shard", F.spark_partition_id())


def _borders(paths: DataFrame) -> dict[int, tuple[bytes | None, bytes | None]]:
    """For each shard, the path that it shares with the shard before it, and with the next. There is one entry per shard."""
    ends = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.select("shard", "first", F.lag("last").over(Window.orderBy("shard")).alias("previous"))  # one row per shard

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("previous").to_pylist(), batch.column("first").to_pylist())
            paths = [None if a is None else b[:_shared_turns(a, b) * DIGEST] for a, b in both]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(paths, pa.binary())], ["shard", "path"])

    before = {r["shard"]: None if r["path"] is None else bytes(r["path"]) for r in ends.mapInArrow(shared, "shard int, path binary").collect()}
    shards = sorted(before)
    return {shard: (before[shard], before.get(after)) for shard, after in zip(shards, [*shards[1:], None])}


def _shared_turns(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix([a, b])) // DIGEST


# ------------------------------------------------------------------ one shard

class _Node:
    __slots__ = ("conv_id", "members", "children", "leaves", "saved", "chars", "key", "digest", "ends", "waiting")

    def __init__(self, conv_id: int, chars: int, key: bytes | None):
        self.conv_id, self.chars, self.key = conv_id, chars, key
        self.members = self.children = self.leaves = self.saved = 0
        self.digest = None
        self.ends: list[int] = []
        self.waiting: list[tuple] = []  # finished children, which lack only the smallest member of this node


class _Shard:
    """One pass over the sorted paths of a shard; `stack` holds the nodes of the path at hand, from the root."""

    def __init__(self, shard: int, borders: tuple[bytes | None, bytes | None]):
        self.borders = [path for path in borders if path is not None]
        self.stack: list[_Node] = []
        self.out: list[tuple] = []
        self.part = shard << 32
        self.last = b""

    def add(self, path: bytes, chars: list[int], conv_id: int) -> None:
        if self.stack:
            self.close(_shared_turns(self.last, path) + 1)
        for depth in range(len(self.stack), len(chars) + 1):
            start, key = path[:depth * DIGEST], None
            if (not depth or self.stack[-1].key) and any(border.startswith(start) for border in self.borders):
                key = hashlib.md5(start).digest()
            self.stack.append(_Node(conv_id, chars[depth - 1] if depth else 0, key))
        self.last, end = path, self.stack[-1]
        end.members += 1
        if end.key:
            end.ends.append(conv_id)
            if len(end.ends) == IDS_PER_ROW:
                self._send_ends(end)
        elif end.digest is None:
            end.digest = hashlib.sha256(str(conv_id).encode())
        else:
            end.digest.update(f",{conv_id}".encode())

    def close(self, depth: int) -> None:
        """Finish the nodes from this depth on."""
        while len(self.stack) > depth:
            node = self.stack.pop()
            parent = self.stack[-1] if self.stack else None
            parent_key = parent and parent.key
            if node.key:
                self._send_ends(node)
                # Its own place among leaves and savings follows once all shards are added up.
                self.out.append((node.conv_id, len(self.stack), None, node.members, node.children, node.leaves, node.saved, None,
                                 node.key, parent_key, node.chars, None, None))
            else:
                node.leaves += not node.children
                node.saved += (node.members - 1) * node.chars
                done = (node.members, node.children, node.leaves, node.saved, (node.digest or hashlib.sha256()).hexdigest())
                (self.out if parent is None or parent_key else parent.waiting).append(
                    (node.conv_id, len(self.stack), None, *done, None, parent_key, None, None, None))
                self.out += [(*child[:2], node.conv_id, *child[3:]) for child in node.waiting]
            if parent is not None:
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.members += node.members
                if not node.key:
                    parent.children += 1
                    parent.leaves += node.leaves
                    parent.saved += node.saved

    def _send_ends(self, node: _Node) -> None:
        if node.ends:
            self.part += 1
            self.out.append((*[None] * 8, node.key, None, None, self.part, ",".join(map(str, node.ends))))
            node.ends = []

    def results(self) -> Iterator[pa.RecordBatch]:
        if self.out:
            yield _batch(self.out, _PARTIAL)
            self.out = []


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], names)


def _trie_of_shard(borders: dict[int, tuple[bytes | None, bytes | None]]):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for path, chars, conv_id, number in zip(*(column.to_pylist() for column in batch.columns)):
                shard = shard or _Shard(number, borders[number])
                shard.add(path, chars, conv_id)
            if shard:
                yield from shard.results()
        if shard:
            shard.close(0)
            yield from shard.results()
    return build


# ------------------------------------------------------------------ skeleton

def _skeleton(partial: DataFrame) -> DataFrame:
    """The skeleton nodes of all shards, added up and completed, with their `node`."""
    counts = partial.where("node is not null and ends is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.first("chars").alias("chars"))
    ends = partial.where("ends is not null").select("node", "part", "ends").repartition("node").sortWithinPartitions("node", "part")
    counts = counts.join(ends.mapInArrow(_digest_ends, "node binary, ends_sha256 string"), "node", "left")
    # One task completes the nodes, deepest first: their number is bounded by the borders between shards, not by the table.
    return counts.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_complete, NODE + ", node binary")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        out = []
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key == node:
                digest.update(f",{ends}".encode())
                continue
            if node is not None:
                out.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ends.encode())
        if out:
            yield _batch(out, "node binary, ends_sha256 string")
    if node is not None:
        yield _batch([(node, digest.hexdigest())], "node binary, ends_sha256 string")


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for node in nodes.values():
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        parent = nodes.get(node["parent"])
        node["parent_conv_id"] = parent and parent["conv_id"]
        node["ends_sha256"] = node["ends_sha256"] or hashlib.sha256().hexdigest()
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    if nodes:
        schema = NODE + ", node binary"
        yield _batch([tuple(node[field.split()[0]] for field in schema.split(", ")) for node in nodes.values()], schema)
