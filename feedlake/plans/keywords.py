"""Words that go with a filter keyword, so a filter can also catch stories that don't name it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import mentions, words
from feedlake.plans.analytics import top_k_per_group
from feedlake.sources.tables import read_table


def suggest_keywords(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = ("health", "court", "storm"), k: int = 10) -> DataFrame:
    """For each keyword, the ``k`` words that most set its articles apart: ``keyword, rank, word, hits, articles, score``.

    A word scores by how many of the keyword's articles hold it, times the log of how much more
    often they do than all articles. Equal articles count once; words that contain the keyword are left out.
    """
    hits = F.array(*[mentions(kw).cast("long") for kw in keywords])
    text = F.concat_ws(" ", "title", "description")
    arts = read_table(spark, tables_dir, "subject_articles", spread=True).select("title", "description").distinct().select(
        hits.alias("hits"), words(text).alias("words")).checkpoint(eager=True)
    # One count of the words serves all keywords.
    held = [F.sum(F.col("hits")[i]).alias(f"a{i}") for i in range(len(keywords))]
    n_all, *n_hit = arts.agg(F.count(F.lit(1)), *held).first()
    counted = arts.select("hits", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("articles"), *held)
    per_keyword = F.array(*[F.struct(F.lit(kw).alias("keyword"), F.col(f"a{i}").alias("hits"), F.lit(n_hit[i] or 0).alias("of")) for i, kw in enumerate(keywords)])
    rows = counted.select("word", "articles", F.inline(per_keyword)).filter((F.col("hits") > 0) & ~F.col("word").contains(F.lower("keyword")))
    score = F.round(F.col("hits") * F.log(F.col("hits") * F.lit(n_all) / (F.col("of") * F.col("articles"))), 6)
    scored = rows.withColumn("score", score).filter("score > 0")
    return top_k_per_group(scored, "keyword", [F.desc("score"), F.asc("word")], k).select("keyword", "rank", "word", "hits", "articles", "score")
