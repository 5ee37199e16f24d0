"""Prefix trie of conversations: what they share from their first turn on, and what a prefix cache would save.

Distinct turn sequences are sorted, and each task works on its stretches of the
order. Neighbours are linked by the length of their common prefix, and
union-find takes the links in descending length: each merge makes a branching
node, and all nodes between two branching nodes follow from them. Nodes that
reach a stretch's first or last sequence may go on outside it. They are
contracted, with the sums of everything below them, and all stretches' contracted
nodes are merged the same way.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, join_measured, map_batches, read_table

#: Bytes of a turn's digest in a path.
DIGEST = 16
#: Turns of a stretch of sorted sequences that a task holds at once.
STRETCH_TURNS = 500_000
#: Turns that a conversation takes at most from the one it is based on.
MOST_SHARED = 5
NO_ENDS = hashlib.sha256().hexdigest()

#: Parts of the trie have a path and the code points of its turns. Finished nodes have a depth and a parent instead;
#: ``mark`` is the digest of a path, by which a node finds a parent that wasn't finished yet.
SCHEMA = ("path binary, chars array<bigint>, n_convs bigint, conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
          "ends_sha256 string, depth bigint, parent_conv_id bigint, mark binary")
KINDS = {"binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "bigint": pa.int64(), "string": pa.string()}
COLUMNS = {name: KINDS[kind] for name, kind in (column.split() for column in SCHEMA.split(", "))}


class Part(NamedTuple):
    """A path, and what is known of the node at its end and of finished nodes below that."""

    path: bytes
    chars: list[int]
    n: int
    first: int | None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None


class Node:
    """A node with its sums, without those of children that are still open."""

    __slots__ = ("depth", "example", "parts", "children", "parent", "open", "n", "first", "n_children", "leaves", "saved", "ends")

    def __init__(self, depth: int, example: int):
        self.depth, self.example = depth, example
        self.parts: list[Part] = []
        self.children: list[Node] = []
        self.parent: Node | None = None
        self.open = False


def shared_turns(one: bytes, other: bytes) -> int:
    """Leading turns that two paths have in common."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // DIGEST
    a, b = np.frombuffer(one, np.uint8, size), np.frombuffer(other, np.uint8, size)
    return int(np.argmax(a != b)) // DIGEST


def merge_neighbours(parts: list[Part]) -> Node:
    """The root of the branching nodes over sorted ``parts``."""
    nodes = [Node(len(part.path) // DIGEST, at) for at, part in enumerate(parts)]
    for node, part in zip(nodes, parts):
        node.parts.append(part)
    group = list(range(len(parts)))

    def find(at: int) -> int:
        while group[at] != at:
            group[at] = group[group[at]]
            at = group[at]
        return at

    common = np.array([shared_turns(one.path, other.path) for one, other in zip(parts, parts[1:])], np.int64)
    for at in np.argsort(-common, kind="stable").tolist():
        depth, left, right = int(common[at]), find(at), find(at + 1)
        low, high = sorted((nodes[left], nodes[right]), key=lambda node: node.depth)
        if low.depth > depth:
            top = Node(depth, low.example)
            top.children = [low, high]
        elif high.depth > depth:
            top = low
            top.children.append(high)
        else:
            # Both are the same node: the smaller one moves into the other.
            top, gone = (low, high) if len(low.children) + len(low.parts) >= len(high.children) + len(high.parts) else (high, low)
            top.parts += gone.parts
            top.children += gone.children
        group[right], nodes[left] = left, top
    top = nodes[find(0)]
    if top.depth:
        root = Node(0, top.example)
        root.children = [top]
        return root
    return top


def settle(root: Node, parts: list[Part], closed: bool) -> list[Node]:
    """Fill in the sums of all nodes, parents first in the result; without ``closed``, mark those that may go on elsewhere."""
    order = [root]
    for node in order:
        for child in node.children:
            child.parent = node
        order += node.children
    if not closed:
        edges = parts[0].path, parts[-1].path
        for node in order:
            path = parts[node.example].path[: node.depth * DIGEST]
            node.open = (node.parent is None or node.parent.open) and any(edge.startswith(path) for edge in edges)
    for node in reversed(order):
        below = [child for child in node.children if not child.open]
        node.n = sum(part.n for part in node.parts) + sum(child.n for child in below)
        node.first = min([part.first for part in node.parts if part.first is not None] + [child.first for child in below], default=None)
        node.n_children = sum(part.children for part in node.parts) + len(below)
        node.leaves = sum(part.leaves for part in node.parts)
        node.saved = sum(part.saved for part in node.parts)
        node.ends = next((part.ends for part in node.parts if part.ends), None)
        for child in below:
            # The turns between two branching nodes have the members of the lower one.
            node.leaves += child.leaves or 1
            node.saved += child.saved + (child.n - 1) * sum(parts[child.example].chars[node.depth : child.depth])
    return order


def path_digest(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[: depth * DIGEST]).digest()


def grow(parts: list[Part], closed: bool) -> Iterator[tuple]:
    """The contracted open nodes and the finished nodes over sorted ``parts``, as rows of ``SCHEMA``."""
    for node in settle(merge_neighbours(parts), parts, closed):
        path, chars, up = parts[node.example].path, parts[node.example].chars, node.parent
        if node.open:
            yield (path[: node.depth * DIGEST], chars[: node.depth], node.n, node.first, node.n_children, node.leaves, node.saved, node.ends, None, None, None)
            continue
        saved = node.saved
        for depth in range(node.depth, up.depth if up else -1, -1):
            tip, top = depth == node.depth, up is not None and depth == up.depth + 1
            saved += (node.n - 1) * chars[depth - 1] if depth else 0
            parent = None if not depth or top and up.open else up.first if top else node.first
            mark = path_digest(path, depth) if tip and closed else path_digest(path, up.depth) if top and up.open else None
            yield (None, None, node.n, node.first, node.n_children if tip else 1, node.leaves or 1, saved, tip and node.ends or NO_ENDS, depth, parent, mark)


def grown(parts: DataFrame, closed: bool) -> DataFrame:
    """Grow the trie over sorted parts, one stretch after the other; with ``closed`` all parts are one stretch."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(stretch: list[Part]) -> Iterator[pa.RecordBatch]:
            found = grow(stretch, closed)
            while some := list(itertools.islice(found, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), COLUMNS.values())], list(COLUMNS))

        stretch, turns = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                stretch.append(Part(*row))
                turns += 1 + len(row[1])
                if turns >= STRETCH_TURNS and not closed:
                    yield from rows(stretch)
                    stretch, turns = [], 0
        if stretch:
            yield from rows(stretch)

    return map_batches(parts, build, SCHEMA)


def turn_paths(turns: DataFrame, base: Column, shared: Column) -> DataFrame:
    """One row for each conversation: conv_id, path (digests of role and text) and chars (code points of each text).

    ``turns`` has conv_id, turn, role and text; a null role or text is empty, a
    null turn comes first, and a row without conv_id is left out. A conversation
    begins with the first ``shared`` turns of its ``base``, if there is such a
    conversation, and goes on with its own turns after as many. One conversation
    is held in one row, of some 24 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("code"), F.length(text).cast("bigint").alias("chars"))
    own = (coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "code", "chars"))).alias("turns"))
           .select("conv_id", "turns", base.alias("base"), shared.alias("shared")))
    heads = own.where("conv_id = base").select("base", F.slice("turns", 1, F.lit(MOST_SHARED)).alias("head"))
    rest = F.slice("turns", F.col("shared") + 1, F.greatest(F.size("turns"), F.lit(1)))
    rebuilt = own.join(heads, "base", "left").select("conv_id", F.when(F.col("conv_id") == F.col("base"), F.col("turns")).otherwise(
        F.concat(F.coalesce(F.slice("head", 1, F.col("shared")), F.slice("turns", 1, 0)), rest)).alias("turns"))
    return rebuilt.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["code"])), "")).alias("path"),
                          F.transform("turns", lambda t: t["chars"]).alias("chars"))


def end_digests(paths: DataFrame) -> DataFrame:
    """The digest of the ascending conversation ids of each path, from a stream of narrow rows."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark, state = None, None
        for batch in batches:
            marks, digests = [], []
            for path, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if path == mark:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    marks.append(mark)
                    digests.append(state.hexdigest())
                mark, state = path, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.binary()), pa.array(digests, pa.string())], ["mark", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([mark], pa.binary()), pa.array([state.hexdigest()])], ["mark", "ends"])

    return map_batches(paths.repartition("mark").sortWithinPartitions("mark", "conv_id"), digest, "mark binary, ends string")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """All nodes of the trie over ``paths`` (conv_id, path, chars).

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256. No conversations, no nodes.
    """
    scratch = Scratch(paths.sparkSession, "prefix-trie")
    marked = scratch.save(paths.withColumn("mark", F.unhex(F.md5("path"))), "paths")
    # Equal sequences become one row before anything is sorted, however many there are.
    classes = marked.groupBy("mark", "path", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    none = F.lit(0).cast("bigint")
    parts = classes.join(end_digests(marked.select("mark", "conv_id")), "mark").select(
        "path", "chars", "n_convs", "conv_id", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"), "ends")
    local = scratch.save(grown(parts.repartitionByRange("path").sortWithinPartitions("path"), closed=False), "stretches")
    # A few contracted nodes for each stretch, whatever it holds, become the top of the trie.
    contracted = local.where("path is not null").drop("depth", "parent_conv_id", "mark").repartition(1).sortWithinPartitions("path")
    top = scratch.save(grown(contracted, closed=True), "top")
    owners = top.where("mark is not null").select("mark", F.col("conv_id").alias("owner"))
    below = join_measured(local.where("depth is not null"), owners, "mark", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "owner"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below.select(columns).union(top.select(columns))


def conversation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each begun like the first of its hundred for as many turns as its id's checksum says."""
    conv = F.col("conv_id")
    shared = (F.crc32(conv.cast("string").cast("binary")) % (MOST_SHARED + 1)).cast("int")
    return prefix_nodes(turn_paths(read_table(spark, folder, "conversations"), conv - conv % 100, shared))
