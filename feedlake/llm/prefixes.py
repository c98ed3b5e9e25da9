"""The tree of conversation beginnings that conversations share.

A node stands for a distinct sequence of first turns; its members are the conversations that
begin with it. Its figures tell what a cache of common prompts, or training on a shared
beginning once, would save.

Conversations are sorted by the hashes of their turns, so the members of every node stand next
to each other. In a sorted block, the number of turns that neighbours share goes into a sparse
table of range minima. Every prefix then finds the first and the last of its members by binary
search in that table, on its own, so all are searched at once.

Only nodes at the edge of a block can have members in another one. There are as many of them as
turns in two conversations of each block; their parts are added up, and the tree that they
form is summed in one task. Texts are hashed where they are read and never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.store import written

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK_TURNS, BLOCK_ROWS = 500_000, 1000
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class RangeMinimum:
    """Smallest values of ranges: row k holds the minima of ``2 ** k`` values from each place on."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            half, last = 2 ** (len(self.rows) - 1), self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - 2 ** k + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on (``step`` 1) or back (-1) are all ``least`` or more."""
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.rows) - 1, -1, -1):
            first = start + count if step > 0 else start - count - 2 ** k + 1
            inside = (first >= 0) & (first < len(self.rows[k]))
            count[inside] += np.where(self.rows[k][first[inside]] >= least[inside], 2 ** k, 0)
        return count


def shared_turns(turns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each conversation, the number of first turns that it shares with the one before it (-1 for the first)."""
    sizes = np.diff(bounds)
    common = np.minimum(sizes[1:], sizes[:-1])
    ends = np.cumsum(common)
    place = np.arange(int(common.sum())) - np.repeat(ends - common, common)
    differs = (turns[np.repeat(bounds[1:-1], common) + place] != turns[np.repeat(bounds[:-2], common) + place]).any(axis=1)
    at = np.flatnonzero(differs)
    first = np.searchsorted(at, ends - common)
    found = np.append(at, len(differs))[first]
    return np.append(-1, np.minimum(found - (ends - common), common))


def _names(turns: np.ndarray) -> np.ndarray:
    """A name for each prefix of a conversation, the empty one included."""
    name = hashlib.blake2b(digest_size=16)
    out = [name.digest()]
    for turn in turns:
        name.update(turn.tobytes())
        out.append(name.digest())
    return np.array(out, object)


def block_nodes(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """The nodes of a block of conversations sorted by ``turns`` and ``ids``.

    ``name`` is set for nodes at an edge of the block, which may have members in other blocks.
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of these count only what hangs on them
    through nodes inside the block. ``parent`` is the name of a parent at an edge.
    """
    sizes, shared, last_row = np.diff(bounds), shared_turns(turns, bounds), len(ids) - 1
    # A conversation begins the nodes of those of its prefixes that the one before it does not have.
    new = sizes - shared
    offsets = np.cumsum(np.append(0, new))
    row = np.repeat(np.arange(len(ids)), new)
    depth = np.arange(offsets[-1]) - offsets[row] + shared[row] + 1
    minimum = RangeMinimum(shared)

    def node(conversation: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """The node of a conversation's prefix: it stands with the first conversation that has the prefix."""
        first = conversation - minimum.reach(conversation, prefix, -1)
        return offsets[first] + prefix - 1 - shared[first]

    last = row + minimum.reach(row + 1, depth, 1)
    n, smallest = last - row + 1, RangeMinimum(ids).of(row, last)
    below_root = np.arange(1, len(row))
    parent = np.append(0, node(row[below_root], depth[below_root] - 1))
    weight = np.append(0, words[bounds[row[below_root]] + depth[below_root] - 1])
    leaf = sizes[last] == depth  # longer conversations sort last
    edge = (row == 0) | (last == last_row)
    inner = ~edge

    def under(values: np.ndarray) -> np.ndarray:
        """Sums over a node and all nodes below it, which stand next to each other."""
        sums = np.cumsum(np.append(0, np.where(inner, values, 0)))
        whole = sums[offsets[last + 1]] - sums[:-1]
        hanging = np.zeros(len(n), np.int64)
        top = inner & edge[parent]
        np.add.at(hanging, parent[top], whole[top])
        return np.where(edge, hanging, whole)

    names = np.full(len(n), None, object)
    for conversation in {0, last_row}:
        path = _names(turns[bounds[conversation]:bounds[conversation + 1]])
        names[node(np.full(len(path), conversation), np.arange(len(path)))] = path

    # Equal conversations stand together, and end at the last node that the first of them begins.
    first = np.flatnonzero(new > 0)
    ends = np.full(len(n), "", object)
    ends[offsets[first + 1] - 1] = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(first, np.append(first[1:], len(ids)), strict=True)]
    ends[inner] = [hashlib.sha256(text.encode()).hexdigest() for text in ends[inner]]
    return pd.DataFrame({
        "conv_id": smallest, "depth": depth, "parent_conv_id": smallest[parent], "n_convs": n, "n_children": np.bincount(parent[1:][inner[1:]], minlength=len(n)),
        "n_leaves": under(leaf), "saved_tokens": under((n - 1) * weight), "ends": ends, "weight": weight, "leaf": leaf, "name": names, "parent": np.append(None, names[parent[1:]])})


NODES = {**dict.fromkeys(FIGURES, "long"), "ends": "string", "weight": "long", "leaf": "boolean", "name": "binary", "parent": "binary"}
ARROW = pa.schema([(column, {"long": "int64", "boolean": "bool"}.get(kind, kind)) for column, kind in NODES.items()])


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of blocks of ``BLOCK_TURNS`` turns or one longer conversation."""
    held: list[pa.RecordBatch] = []
    size = 0

    def nodes() -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(held).combine_chunks()
        lists = block["turns"].chunk(0)
        bounds = np.asarray(lists.offsets, np.int64)
        first, second, words = (np.asarray(lists.values.field(i))[bounds[0]:bounds[-1]] for i in range(3))
        found = block_nodes(np.asarray(block["conv_id"]), np.stack([first, second], 1), words, bounds - bounds[0])
        yield from pa.Table.from_pandas(found, ARROW, preserve_index=False).to_batches()

    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            held.append(part)
            size += len(part) + len(part["turns"].flatten())
            if size >= BLOCK_TURNS:
                yield from nodes()
                held, size = [], 0
    if held:
        yield from nodes()


def _hashed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each node's ends, whose parts come in order, one node after another."""
    name, digest = None, hashlib.sha256()
    for frame in batches:
        done = []
        for node, part in zip(frame["name"], frame["ends"], strict=True):
            if node != name:
                done.append((name, digest.hexdigest()))
                name, digest = node, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pd.DataFrame([d for d in done if d[0] is not None], columns=["name", "ends_sha256"])
    if name is not None:
        yield pd.DataFrame([(name, digest.hexdigest())], columns=["name", "ends_sha256"])


def _summed_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Figures of the nodes at edges of blocks, each with what its children at edges add."""
    parts = [frame for frame in frames if len(frame)]
    if not parts:
        return
    nodes = pd.concat(parts).sort_values("depth", ignore_index=True)
    parent = pd.Index(nodes["name"]).get_indexer(nodes["parent"])
    figures = nodes[["n_children", "n_leaves", "saved_tokens"]].to_numpy(np.int64, copy=True)
    figures[:, 1] += nodes["leaf"].to_numpy(np.int64)
    figures[:, 2] += ((nodes["n_convs"] - 1) * nodes["weight"]).to_numpy(np.int64)
    levels = np.searchsorted(nodes["depth"].to_numpy(np.int64), np.arange(int(nodes["depth"].iloc[-1]) + 2))
    for a, b in zip(levels[-2:0:-1], levels[:1:-1], strict=True):  # deepest first, without the root
        np.add.at(figures, parent[a:b], figures[a:b] * [0, 1, 1] + [1, 0, 0])
    nodes[["n_children", "n_leaves", "saved_tokens"]] = figures
    nodes["parent_conv_id"] = nodes["conv_id"].astype("Int64").take(parent).array
    nodes.loc[nodes["depth"] == 0, "parent_conv_id"] = pd.NA
    yield nodes[["name", *FIGURES]]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree over ``turns`` (``conv_id, turn, role, text``), a row per node.

    ``conv_id`` is the smallest member, whose first ``depth`` turns are the node's; then follow
    ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``, ``n_leaves`` below,
    ``saved_tokens``: the words that need not be read again below this node if equal beginnings are read
    once, and ``ends_sha256``: of the ids of members with no further turn, rising and joined by commas.

    A conversation's turns are ordered by ``turn``, nulls first, equal ones by a hash of their content;
    repeated rows are turns of their own. Null roles and texts are empty. ``conversations`` (``conv_id``)
    adds those that have no turns, which are members of the root. Rows without ``conv_id`` belong to no
    conversation and are left out; an empty table has no nodes; other columns are ignored. A task holds
    32 bytes for each turn of a block or of its longest conversation, and the nodes in it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    hashed = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = hashed.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    rows = whole.select("conv_id", F.transform("t", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))
    ordered = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = written(ordered.mapInArrow(_sorted_blocks, ", ".join(map(" ".join, NODES.items()))), "prefix-nodes")

    parts = nodes.filter("name is not null")
    ends = parts.filter("ends <> ''").select("name", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
    hashes = ends.repartition("name").sortWithinPartitions("name", "first").select("name", "ends").mapInPandas(_hashed_ends, "name binary, ends_sha256 string")
    merged = parts.groupBy("name").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("weight").alias("weight"), F.min("leaf").alias("leaf"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    summed = merged.repartition(1).mapInPandas(_summed_edges, "name binary, " + ", ".join(f"{c} long" for c in FIGURES))
    edges = written(summed.join(hashes, "name", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "prefix-edges")

    inner = nodes.filter("name is null").withColumnRenamed("ends", "ends_sha256")
    above = edges.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = [*FIGURES, "ends_sha256"]
    return inner.filter("parent is null").select(columns).unionByName(
        inner.filter("parent is not null").drop("parent_conv_id").join(above, "parent").select(columns)).unionByName(edges.select(columns))
