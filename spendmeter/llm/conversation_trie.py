"""The prefix tree of a set of conversations: which beginnings they share, and how much text sharing them saves.

Conversations are dealt into shards by the order of their turns, so a shard holds neighbouring branches. Within a shard
turns become small numbers, and a ternary search tree takes the distinct conversations, the middle one first, so that
the siblings below each node form a balanced tree. A pass from the last node to the first adds up members, leaves and
savings.

Only nodes on the way to a shard's first or last conversation can continue in another shard. There are at most two such
ways per shard; their figures are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmeter.llm.flat_text import giving_back

SHARD_CONVERSATIONS = 20_000
_FIGURES = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_COLUMNS = [column.split()[0] for column in _FIGURES.split(", ")]


class TernaryTree:
    """Sequences of numbers. Below each node, the numbers that may follow form a binary search tree."""

    def __init__(self):
        self.turn, self.low, self.high, self.following, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]

    def _add(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.following, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node at the end of a sequence; missing nodes are made. A node's number is higher than its parent's."""
        node = 0
        for turn in turns:
            side, at = self.following, node
            while side[at] and self.turn[side[at]] != turn:
                at = side[at]
                side = self.low if turn < self.turn[at] else self.high
            if not side[at]:
                side[at] = self._add(turn, node)
            node = side[at]
        return node


def _middle_first(n: int) -> Iterator[int]:
    spans = [(0, n)]
    while spans:
        start, end = spans.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def _read_paths(rows: pa.Table) -> tuple[list[list[int]], np.ndarray, list[bytes]]:
    """Each conversation as numbers of turns, and by number the turn's length and digest. Numbers follow the digests."""
    path = rows["path"].combine_chunks()
    turns = path.flatten().dictionary_encode()
    order = pc.sort_indices(turns.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[np.asarray(order)] = np.arange(len(order))
    codes = rank[np.asarray(turns.indices)]
    sizes = np.zeros(len(order), np.int64)
    sizes[codes] = np.asarray(rows["sizes"].combine_chunks().flatten())
    offsets, codes = (np.asarray(path.offsets) - path.offsets[0].as_py()).tolist(), codes.tolist()
    return [codes[a:b] for a, b in zip(offsets, offsets[1:])], sizes, turns.dictionary.take(order).to_pylist()


def _edge_keys(tree: TernaryTree, ends: list[int], digests: list[bytes]) -> dict[int, bytes]:
    """Keys, equal in all shards, of the nodes on the way to the ``ends``."""
    keys = {0: b""}
    for node in ends:
        way = []
        while node not in keys:
            way.append(node)
            node = tree.parent[node]
        for node in reversed(way):
            keys[node] = hashlib.sha256(keys[tree.parent[node]] + digests[tree.turn[node]]).digest()
    return keys


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard, whose rows are sorted by path and id. Those that other shards may have too get a ``key``,
    and figures that leave out the others below them."""
    paths, sizes, digests = _read_paths(rows)
    ids = rows["conv_id"].to_pylist()
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    bounds = [*starts, len(paths)]
    tree, members = TernaryTree(), {}
    for i in _middle_first(len(starts)):
        members[tree.insert(paths[starts[i]])] = ids[bounds[i] : bounds[i + 1]]
    keys = _edge_keys(tree, [tree.insert(paths[0]), tree.insert(paths[-1])], digests)

    n, above = len(tree.turn), tree.parent
    size = np.append(sizes, 0)[tree.turn].tolist()  # the root has no text
    conv_id = [members[i][0] if i in members else 2**63 - 1 for i in range(n)]
    n_convs = [len(members.get(i, ())) for i in range(n)]
    n_children, n_leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        parent = above[node]
        conv_id[parent] = min(conv_id[parent], conv_id[node])
        n_convs[parent] += n_convs[node]
        if node not in keys:
            n_leaves[node] += not n_children[node]
            saved[node] += (n_convs[node] - 1) * size[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved[parent] += saved[node]

    ends = (",".join(map(str, members.get(i, ()))).encode() for i in range(n))
    figures = (conv_id, tree.depth, [None if p in keys or p < 0 else conv_id[p] for p in above], n_convs, n_children, n_leaves, saved)
    return pa.table({c: pa.array(x, pa.int32() if c == "depth" else pa.int64()) for c, x in zip(_COLUMNS, figures)} | {
        "size": pa.array(size, pa.int64()),
        "key": pa.array([keys.get(i) for i in range(n)], pa.binary()),
        "parent_key": pa.array([keys.get(p) for p in above], pa.binary()),
        "ends": pa.array([text if i in keys else hashlib.sha256(text).hexdigest().encode() for i, text in enumerate(ends)], pa.binary()),
    })


@giving_back
def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filled = [b for b in batches if len(b)]
    if filled:
        yield from _shard_nodes(pa.Table.from_batches(filled)).to_batches(10_000)


def _merge_edges(parts: pa.Table) -> pa.Table:
    """Add up the figures of nodes that several shards have, the deepest first."""
    nodes: dict[bytes, dict] = {}
    for part in parts.to_pylist():
        node = nodes.setdefault(part["key"], part)
        if node is not part:
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[column] += part[column]
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            parent = nodes[node["parent_key"]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    names = ["key", *_COLUMNS]
    return pa.Table.from_pylist([{c: node[c] for c in names} for node in nodes.values()], parts.select(names).schema)


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over the ``ends`` of its rows, which follow each other in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if own == key:
                digest.update(b"," + ends)
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(ends)
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def conversation_trie(conversations: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (the root, depth 0) on.

    ``conversations`` has a unique ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``; other columns
    are ignored. A null role or text counts as empty, null turns as none; rows without an id are left out. Without any
    conversation there is no node.

    A node is named by ``conv_id``, the smallest of the ``n_convs`` conversations that begin this way, and its ``depth``.
    ``parent_conv_id`` names the node above, ``n_children`` counts those right below, ``n_leaves`` the ends of branches in
    its subtree. ``saved_tokens`` is what its subtree saves if every text is kept once instead of once per conversation, in
    characters. ``ends_sha256`` is a digest of the ids of the conversations that end here, in order and joined by commas.
    """
    def said(turn):
        return F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))

    def digest(turn):
        role, text = said(turn)
        return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))

    turns = F.coalesce("turns", F.array())
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, digest).alias("path"),
        F.transform(turns, lambda t: F.length(said(t)[1])).alias("sizes")).checkpoint()
    shards = max(1, -(-paths.count() // shard_conversations))
    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = ordered.mapInArrow(_build_shards, f"{_FIGURES}, size long, key binary, parent_key binary, ends binary").checkpoint()

    edges, inner = nodes.where("key is not null"), nodes.where("key is null").withColumn("ends_sha256", F.col("ends").cast("string"))
    merged = edges.drop("ends").groupBy().applyInArrow(_merge_edges, f"key binary, {_FIGURES}").checkpoint()
    first_end = F.substring_index(F.col("ends").cast("string"), ",", 1).cast("long")
    ends = edges.where(F.length("ends") > 0).select("key", "ends", first_end.alias("first")).repartition("key").sortWithinPartitions("key", "first")
    ends = ends.mapInArrow(_join_ends, "key binary, ends_sha256 string")
    columns = [*_COLUMNS, "ends_sha256"]
    shared = merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = inner.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return shared.select(columns).union(below.select(columns)).union(inner.where("parent_key is null").select(columns))
