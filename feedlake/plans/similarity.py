"""Jobs that relate articles to each other: syndicated copies and near-duplicate titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.graph import components
from feedlake.operators.similarity import similar_pairs
from feedlake.plans.feeds import feed_articles


def group_syndicated_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group urls linked through an equal (title, description), transitively.

    Each distinct (title, description) is first named by the smallest url carrying
    it, so the graph's keys are short exact strings rather than whole texts.
    """
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("url", "title", "description"),
                         dedupe=False)
    # read twice below (content names, then edges): materialize once so bodies are parsed once
    pairs = arts.select("url", "title", "description").distinct().checkpoint(eager=True)
    content_id = pairs.groupBy("title", "description").agg(F.min("url").alias("content"))
    edges = pairs.join(content_id, ["title", "description"]).select("url", "content")
    return components(edges, "url", "content")


def near_duplicate_titles(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct titles whose word sets have Jaccard >= ``threshold`` (3+ words each)."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title",), dedupe=False)
    return similar_pairs(arts, "title", threshold, min_words=3).select(
        F.col("a").alias("title_a"), F.col("b").alias("title_b"), "jaccard")
