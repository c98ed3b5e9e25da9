"""Approximate nearest neighbours by inner product from a forest of random-projection trees.

Each tree halves the space at the median between two sampled vectors until a leaf is
small. A search keeps one priority queue over all trees and opens first the leaves whose
cells are nearest, whichever tree they are in; every vector found there is then ranked by its
exact inner product. Vectors get one more coordinate that makes their lengths equal, so
that the largest inner product is also the smallest angle.

Trees are fitted on a bounded sample (``SAMPLE`` distinct vectors), but every vector is
indexed. Equal vectors are indexed once, with as many of their ids as a result can hold.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.store import shared, table, written

SAMPLE = 50_000
TREES, LEAF = 4, 512
#: Share of all leaves that a search opens. Vectors without any clusters need this much for
#: a recall of 0.9; embeddings of real texts need far less.
OPENED = 0.3
#: Sampled vectors; those in the leaves a query opens show which scores are too low for its result.
BOUNDING = 10_000


class Tree:
    """Split planes in arrays; node ``i`` has the children ``left[i]`` and ``right[i]``, leaves have none (-1)."""

    def __init__(self, points: np.ndarray, leaf: int, rng: np.random.Generator):
        normals, offsets, self.left, self.right = [], [], [], []
        waiting = [(np.arange(len(points)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(normals)
            if parent >= 0:
                (self.left, self.right)[side][parent] = node
            self.left.append(-1), self.right.append(-1)
            normal, offset, above = np.zeros(points.shape[1], np.float32), 0.0, None
            if len(rows) > leaf:
                a, b = points[rng.choice(rows, 2, replace=False)]
                normal = (a - b) / max(float(np.linalg.norm(a - b)), 1e-12)
                along = points[rows] @ normal
                offset = float(np.median(along))
                above = along > offset
            normals.append(normal), offsets.append(offset)
            if above is not None and above.any():
                waiting += [(rows[~above], node, 0), (rows[above], node, 1)]
        self.normals, self.offsets = np.array(normals), np.array(offsets, np.float32)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        at, left, right = np.zeros(len(points), np.int64), np.array(self.left), np.array(self.right)
        moving = np.flatnonzero(left[at] >= 0)
        while len(moving):
            node = at[moving]
            above = np.einsum("ij,ij->i", points[moving], self.normals[node]) > self.offsets[node]
            at[moving] = np.where(above, right[node], left[node])
            moving = moving[left[at[moving]] >= 0]
        return at


def search(trees: list[Tree], point: np.ndarray, opened: int) -> list[tuple[int, int]]:
    """The ``opened`` most promising ``(tree, leaf)`` for ``point``."""
    queue, found = [(0.0, t, 0) for t in range(len(trees))], []
    while queue and len(found) < opened:
        beyond, t, node = heapq.heappop(queue)
        tree = trees[t]
        while tree.left[node] >= 0:
            margin = float(tree.normals[node] @ point - tree.offsets[node])
            near, far = (tree.right, tree.left) if margin > 0 else (tree.left, tree.right)
            heapq.heappush(queue, (beyond + margin * margin, t, far[node]))
            node = near[node]
        found.append((t, node))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, opened: float = OPENED, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries``, both ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``, by falling inner product, ties by smaller
    ``vec_id``; a row is never its own neighbour. Null, empty and zero vectors and those with
    null or non-finite components take no part; the others must have one length. Other
    columns are ignored, repeated rows count once.
    """
    spark = vectors.sparkSession
    v = F.col("embedding").cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)

    def keyed(df: DataFrame) -> DataFrame:
        return df.filter(usable).select("vec_id", v.alias("v"), F.md5(v.cast("string")).alias("key"))

    first = Window.partitionBy("key").orderBy("vec_id")
    members = keyed(vectors).distinct().withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    classes = written(members.groupBy("key").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    size = classes.agg(F.count("v").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).first()
    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.array([r.v for r in classes.orderBy("key").select("v").limit(sample).collect()], np.float32)  # keys are digests, so this is a random sample
    longest = size.longest

    def level(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", points, points), 0))
        return np.column_stack([points, rest]).astype(np.float32)

    rng = np.random.default_rng(11)
    forest = shared(spark, [Tree(level(fitted), LEAF, rng) for _ in range(TREES)])
    some = shared(spark, fitted[:BOUNDING].astype(np.float64))
    slots = math.ceil(size.n / sample / 8)  # leaves that outgrow eight times their fitted size are dealt over several groups

    def indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = forest()
        for frame in frames:
            points = level(np.array(frame["v"].tolist()))
            for t, tree in enumerate(trees):
                yield frame.assign(tree=t, leaf=tree.leaves(points), slot=[int(key[:8], 16) % slots for key in frame["key"]])[["tree", "leaf", "slot", "v", "ids"]]

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, known = forest(), some()
        most = math.ceil(opened * sum((len(tree.left) + 1) // 2 for tree in trees))
        cells = [tree.leaves(level(known)) for tree in trees]
        for frame in frames:
            for key, vector in zip(frame["key"], frame["v"], strict=True):
                found = search(trees, np.append(vector, 0).astype(np.float32), most)
                met = np.zeros(len(known), bool)
                for t, tree in enumerate(trees):
                    own = np.zeros(len(tree.left), bool)
                    own[[leaf for at, leaf in found if at == t]] = True
                    met |= own[cells[t]]
                scores = (known @ vector)[met]
                least = np.partition(scores, -k - 1)[-k - 1] - 1e-9 if len(scores) > k else -np.inf
                rows = [(t, leaf, slot, key, vector, least) for t, leaf in found for slot in range(slots)]
                yield pd.DataFrame(rows, columns=["tree", "leaf", "slot", "key", "v", "least"])

    def ranked(items: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(items) and len(wanted):
            points, ids = np.stack(items["v"]), items["ids"].tolist()
            for key, vector, least in zip(wanted["key"], wanted["v"], wanted["least"], strict=True):
                near = np.flatnonzero(points @ vector >= least)
                scores = (points[near] * vector).sum(axis=1)
                best = sorted((-score, x) for i, score in zip(near, scores, strict=True) for x in ids[i])
                rows += [(key, x, -s) for s, x in best[:k + 1]]
        return pd.DataFrame(rows, columns=["key", "vec_id", "score"])

    where = ["tree", "leaf", "slot"]
    index = classes.mapInPandas(indexed, "tree int, leaf int, slot int, v array<double>, ids array<long>")
    asking = keyed(queries).select("key", F.col("vec_id").alias("query_id")).distinct()
    probes = keyed(queries).groupBy("key").agg(F.first("v").alias("v")).repartition(spark.sparkContext.defaultParallelism, "key").mapInPandas(
        asked, "tree int, leaf int, slot int, key string, v array<double>, least double")
    found = index.groupBy(where).cogroup(probes.groupBy(where)).applyInPandas(ranked, "key string, vec_id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    of_key = found.groupBy("key", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    lists = of_key.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    own = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return asking.join(lists, "key").select("query_id", F.posexplode(own).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
