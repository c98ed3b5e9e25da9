"""Connected components of graphs given as tables of edges.

Items (e.g. urls) may also be linked through shared keys (e.g. an exact title and
description): each is then linked to the smallest item of its keys, one edge per item and
key, so a key that very many items share never becomes pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.workspace import run_dir


def components(edges: DataFrame, item: str, key: str) -> DataFrame:
    """``item, group_id, group_size`` where ``group_id`` is the smallest item of its component."""
    e = edges.select(F.col(item).alias("i"), F.col(key).alias("k")).distinct().checkpoint(eager=True)
    first = e.groupBy("k").agg(F.min("i").alias("first"))
    roots = connected(e.join(first, "k").select("i", "first"), "i", "first")
    labels = e.select("i").distinct().join(roots, F.col("i") == F.col("node"), "left").select("i", F.coalesce("root", "i").alias("l"))
    sizes = labels.groupBy("l").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "l").select(F.col("i").alias(item), F.col("l").alias("group_id"), "group_size")


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node of ``edges``, where ``root`` is the smallest node of its component.

    Each round links every node to its smallest neighbour, follows those links to their ends
    by repeated doubling and merges what they join, so rounds, and turns within one, grow with
    the logarithm of a chain's length. What a round finds is written as narrow tables, whose
    known sizes let Spark broadcast what is small.
    """
    spark, path = edges.sparkSession, run_dir(edges.sparkSession, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def followed(up: DataFrame) -> DataFrame:
        return up.join(up.select(F.col("x").alias("up"), F.col("up").alias("top")), "up").select("x", F.col("top").alias("up"))

    left = kept(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "edges")
    roots = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().select("node", F.col("node").alias("root"))
    step = 0
    while not left.isEmpty():
        step += 1
        both = left.union(left.select("b", "a"))
        up = kept(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("x"), F.least("a", "b").alias("up")), f"up-{step}")
        turn, more = 0, True
        while more:  # each turn makes every link eight times as long, until all end at a root
            turn += 1
            up = kept(followed(followed(followed(up))), f"top-{step}-{turn}")
            more = not up.join(up.select(F.col("x").alias("up"), F.col("up").alias("top")), "up").filter("top < up").isEmpty()
        roots = kept(roots.join(up, F.col("root") == F.col("x"), "left").select("node", F.coalesce("up", "root").alias("root")), f"roots-{step}")
        left = kept(left.join(up.select(F.col("x").alias("a"), F.col("up").alias("c")), "a").join(up.select(F.col("x").alias("b"), F.col("up").alias("d")), "b")
                    .filter("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), f"edges-{step}")
    return roots
