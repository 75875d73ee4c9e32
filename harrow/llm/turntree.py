"""Beginnings that conversations share, as a tree of turns.

A conversation is the sequence of its turns (role and text). Every distinct beginning is a
node; the conversations that begin so are its members. Training on the tree instead of the
conversations reads every shared beginning once.

Turns become 16-byte codes before anything is shuffled, so texts never move. The sequences
of codes are sorted over the whole cluster. Each Arrow batch of sorted rows is a shard: it
numbers its codes and puts its sequences, median first, into a ternary search tree. A node
that is on neither the first nor the last path of its shard has all its members there. The
figures of the others are added up over the shards, with a correction for every seam
between neighbours. No task ever holds more than a batch, whatever the members of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.llm.common import stored

#: Bytes of a turn's code and of a node's name.
WIDE = 16
ROOT = bytes(WIDE)

#: How far a row of a shard can be trusted: the node is whole, whole but for its parent's figures, or one part of several.
WHOLE, UNDER_PART, PART = 0, 1, 2
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
SEAM_SCHEMA = "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint"
SHARD_SCHEMA = SEAM_SCHEMA + (
    ", shard bigint, state bigint, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "ends array<bigint>, first binary, first_sizes array<bigint>, last binary"
)
DIGEST_SCHEMA = "node binary, ends_sha256 string"
ARROW = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64())}


class SearchTree:
    """A ternary search tree over sequences of numbers.

    Each node stands for one number at the end of one beginning. Its siblings with smaller
    and larger numbers hang below ``lo`` and ``hi``, and what follows it below ``eq``. Node 0
    is the empty beginning, and 0 also says that there is no node.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lo, self.eq, self.hi = [0], [0], [0]

    def insert(self, sequence: Iterable[int]) -> int:
        """The node at which ``sequence`` ends, with any nodes that it lacked."""
        at = 0
        for turn in sequence:
            links, link = self.eq, at
            while (node := links[link]) and self.turn[node] != turn:
                links, link = (self.lo if turn < self.turn[node] else self.hi), node
            if not node:
                node = links[link] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for side in (self.lo, self.eq, self.hi):
                    side.append(0)
            at = node
        return at


def medians(n: int) -> Iterator[int]:
    """0..n-1, each stretch's middle before the rest of it, so that a search tree of sorted entries is balanced."""
    stretches = [(0, n)]
    while stretches:
        a, b = stretches.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            stretches += [(middle + 1, b), (a, middle)]


def batch_of(rows: list[dict], schema: str) -> pa.RecordBatch:
    """An Arrow batch of ``rows``, which may lack columns of ``schema``."""
    fields = (column.split() for column in schema.split(", "))
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, ARROW[kind]) for name, kind in fields]))


def codes(path: bytes) -> list[bytes]:
    return [path[i : i + WIDE] for i in range(0, len(path), WIDE)]


def named(parent: bytes, code: bytes) -> bytes:
    """The name of the node that a turn leads to from ``parent``; the same in every shard."""
    return hashlib.blake2b(parent + code, digest_size=WIDE).digest()


def seam(before: bytes, after: bytes, sizes: Iterable[int]) -> list[dict]:
    """What to add to the figures of some nodes where two neighbouring shards were counted apart.

    ``before`` is the last path of one shard, ``after`` the first of the next, ``sizes`` that
    one's bytes per turn. Of the nodes that both paths have, each was counted as a child and
    as a first member twice, and so was the leaf at the end of ``before`` if ``after`` goes there.
    """
    shared, node = [(ROOT, 0)], ROOT
    for a, b, size in zip(codes(before), codes(after), sizes):
        if a != b:
            break
        node = named(node, a)
        shared.append((node, int(size)))
    leaf = -1 if (len(shared) - 1) * WIDE == len(before) else 0
    rows, saved = [], 0
    for i, (node, size) in reversed(list(enumerate(shared))):
        saved += size
        rows.append({"node": node, "n_children": -1 if i + 1 < len(shared) else 0, "n_leaves": leaf, "saved_tokens": saved})
    return rows


def shard_nodes(ids: list[int], paths: list[bytes], sizes: list[list[int]]) -> list[dict]:
    """The tree of one shard's conversations, which are in order of path and then of id."""
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    stops = [*starts[1:], len(paths)]
    flat = [codes(paths[i]) for i in starts]
    numbers = {code: n for n, code in enumerate(sorted({c for path in flat for c in path}))}
    names = list(numbers)

    tree, ends = SearchTree(), {}
    size = [0]
    for i in medians(len(starts)):
        known = len(tree.turn)
        node = tree.insert(map(numbers.__getitem__, flat[i]))
        ends[node] = ids[starts[i] : stops[i]]
        size += [sizes[starts[i]][d - 1] for d in tree.depth[known:]]

    nodes = len(tree.turn)
    name = [ROOT] * nodes
    for v in range(1, nodes):
        name[v] = named(name[tree.parent[v]], names[tree.turn[v]])
    # A node is always younger than its parent: from the youngest on, every figure is whole when it is passed on.
    members, children, leaves, saved = [0] * nodes, [0] * nodes, [0] * nodes, [0] * nodes
    least = [min(ends[v], default=None) if v in ends else None for v in range(nodes)]
    for v in range(nodes - 1, -1, -1):
        members[v] += len(ends.get(v, ()))
        leaves[v] = leaves[v] or 1
        saved[v] += (members[v] - 1) * size[v]
        if v:
            up = tree.parent[v]
            members[up] += members[v]
            children[up] += 1
            leaves[up] += leaves[v]
            saved[up] += saved[v]
            least[up] = least[v] if least[up] is None else min(least[up], least[v])

    parts = {0}
    for path in (flat[0], flat[-1]):
        at = tree.insert(map(numbers.__getitem__, path))
        while at:
            parts.add(at)
            at = tree.parent[at]
    rows = []
    for v, up in enumerate(tree.parent):
        above = {"parent": name[up], "parent_conv_id": least[up]} if v else {}
        state = PART if v in parts else UNDER_PART if up in parts else WHOLE
        figures = {"n_convs": members[v], "n_children": children[v], "n_leaves": leaves[v], "saved_tokens": saved[v]}
        rows.append({"state": state, "node": name[v], "depth": tree.depth[v], "conv_id": least[v], "ends": ends.get(v, [])} | above | figures)
    return rows


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every batch, what the seams between batches add, and at last the first and last path of all."""
    number, first, last = TaskContext.get().partitionId() << 32, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, paths, sizes = (batch[c].to_pylist() for c in ("id", "path", "sizes"))
        rows = shard_nodes(ids, paths, sizes)
        if last is None:
            first = {"first": paths[0], "first_sizes": sizes[0]}
        else:
            rows += [row | {"state": PART, "n_convs": 0} for row in seam(last, paths[0], sizes[0])]
        last = paths[-1]
        yield batch_of([row | {"shard": number} for row in rows], SHARD_SCHEMA)
        number += 1
    if last is not None:
        yield batch_of([first | {"shard": number, "last": last}], SHARD_SCHEMA)


def seams(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for pair in batch.to_pylist():
            yield batch_of(seam(pair["before"], pair["first"], pair["first_sizes"]), SEAM_SCHEMA)


class PrefixTree(NamedTuple):
    """The nodes, and which conversations end at each: (node, part, conv_ids), in ascending order over the parts."""

    nodes: DataFrame
    ends: DataFrame


def coded_paths(turns: DataFrame, conversations: DataFrame | None, key: str, order: str, role: str, text: str) -> DataFrame:
    """(id, path, sizes) of every conversation: the codes of its turns in order, and the bytes of their texts."""
    part = lambda c: F.coalesce(F.col(c), F.lit(""))
    code = F.sha2(F.concat(F.char_length(part(role)).cast("string"), F.lit(":"), part(role), part(text)).cast("binary"), 256)
    turn = F.struct(F.col(order).alias("at"), F.substring(code, 1, 2 * WIDE).alias("code"), F.octet_length(part(text)).cast("bigint").alias("size"))
    rows = turns.select(F.col(key).cast("bigint").alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(key).cast("bigint"), F.lit(None).cast(rows.schema["turn"].dataType)))
    sequence = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return sequence.select("id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.size").alias("sizes"))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
    role: str = "role", text: str = "text",
) -> PrefixTree:
    """The tree of all beginnings of the conversations in ``turns``, one row per turn.

    Nodes have ``node`` and ``parent`` (names), ``depth`` (turns from the root), ``conv_id``
    and ``parent_conv_id`` (smallest members), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without a child in the subtree, itself included) and ``saved_tokens``: UTF-8 bytes of text
    that reading each node of the subtree once saves.

    A NULL ``order`` comes first, and turns with the same one are in a fixed order of their own.
    A NULL role or text counts as empty, repeated rows are turns of their own, and rows
    without a key belong to no conversation. ``conversations`` adds keys that may have no turn;
    those end at the root. Without any conversation there is no node. The codes of one
    conversation's turns (about 60 bytes each) must fit in a task.
    """
    paths = stored(coded_paths(turns, conversations, key, order, role, text), "turn-paths")
    ordered = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    found = stored(ordered.mapInArrow(shards, SHARD_SCHEMA), "turn-shards")

    # One row for each task of the sort: the seams between them.
    runs = found.where("last IS NOT NULL")
    pairs = runs.select(F.lag("last").over(Window.orderBy("shard")).alias("before"), "first", "first_sizes").where("before IS NOT NULL")
    between = pairs.mapInArrow(seams, SEAM_SCHEMA)
    parts = found.where(F.col("state") == PART).select("shard", "node", "parent", "depth", "conv_id", *FIGURES)
    both = parts.unionByName(between.withColumn("n_convs", F.lit(0)), allowMissingColumns=True)
    merged = both.groupBy("node").agg(*(F.max(c).alias(c) for c in ("parent", "depth")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in FIGURES))
    merged = stored(merged, "turn-nodes")

    parent = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Children are looked up within their own shard, so that a node with very many is no single join key.
    nearby = parts.where("shard IS NOT NULL AND conv_id IS NOT NULL").select("shard", F.col("node").alias("parent")).join(parent, "parent")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *FIGURES]
    whole = found.where(F.col("state") == WHOLE).select(*columns)
    under = found.where(F.col("state") == UNDER_PART).drop("parent_conv_id").join(nearby, ["shard", "parent"]).select(*columns)
    nodes = whole.union(under).union(merged.join(parent, "parent", "left").select(*columns))
    ends = found.where(F.size("ends") > 0).select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids"))
    return PrefixTree(nodes, ends)


def digests(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) of pieces of text that come in order of node and part; only one batch is held."""
    node, digest = None, None
    for batch in pieces:
        done = []
        for row in batch.to_pylist():
            if row["node"] == node:
                digest.update(b"," + row["piece"].encode())
                continue
            if node is not None:
                done.append({"node": node, "ends_sha256": digest.hexdigest()})
            node, digest = row["node"], hashlib.sha256(row["piece"].encode())
        yield batch_of(done, DIGEST_SCHEMA)
    if node is not None:
        yield batch_of([{"node": node, "ends_sha256": digest.hexdigest()}], DIGEST_SCHEMA)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The figures of every node of the conversations' tree, with a checksum of the conversations that end there.

    ``ends_sha256`` is the SHA-256 of their ids in ascending order with commas between them.
    A checksum has to be taken in order; it reads the ids in pieces of up to one batch.
    """
    tree = prefix_tree(turns, conversations)
    pieces = tree.ends.select("node", "part", F.array_join("conv_ids", ",").alias("piece"))
    sums = pieces.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digests, DIGEST_SCHEMA)
    figures = [F.col(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    return tree.nodes.join(sums, "node", "left").select(*figures, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
