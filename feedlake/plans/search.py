"""Ranked search over the keyed article store.

The store becomes an inverted index: a posting per record and distinct word. Search phrases only
join the postings of their own words, and scores follow from counts that the index holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import all_words
from feedlake.plans.analytics import top_k_per_group
from feedlake.sources.tables import read_table
from feedlake.workspace import run_dir

# Free parameters of the BM25 score: how soon repeated words stop counting, and how much long texts lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def write_index(records: DataFrame, path: str) -> None:
    """Write the index of ``records`` (``id, title, description``) to ``path``: ``word, id, count, length``.

    A posting tells how often the record holds the word, and its word count. Each record also has
    one for the empty word, so figures over all records come from the index too. Files are sorted
    by word, so a search reads little more than the postings it needs.
    """
    words = all_words(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit(""))))
    rows = records.select("id", words.alias("words")).select("id", F.size("words").alias("length"), F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counted = rows.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("count"))
    counted.sortWithinPartitions("word").write.parquet(path)


def ranked(index: DataFrame, phrases: Sequence[str], k: int) -> DataFrame:
    """For each phrase, the ``k`` records with the best scores: ``phrase, rank, id, score``.

    A record scores by the words of the phrase that it holds, rare ones counting more. Ties go to the
    smaller id; records without any of the words are left out.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(all_words(F.col("phrase")))).alias("word")).checkpoint(eager=True)
    found = index.filter(F.col("word").isin([r.word for r in asked.select("word").distinct().collect()]))  # as many as the phrases have
    records, mean = index.filter("word = ''").agg(F.count(F.lit(1)), F.avg("length")).first()
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (records - F.col("n") + 0.5) / (F.col("n") + 0.5))
    penalty = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    part = F.col("rarity") * F.col("count") * (SATURATION + 1) / (F.col("count") + penalty)
    # The words of a phrase are added in one order, so equal records get equal scores.
    parts = asked.join(holding.select("word", rarity.alias("rarity")), "word").join(found, "word").groupBy("phrase", "id").agg(
        F.array_sort(F.collect_list(part)).alias("parts"))
    scores = parts.select("phrase", "id", F.round(F.aggregate("parts", F.lit(0.0), lambda a, b: a + b), 6).alias("score"))
    return top_k_per_group(scores, "phrase", [F.desc("score"), F.asc("id")], k).select("phrase", "rank", "id", "score")


def search_stored_articles(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = ("health budget", "storm river bridge", "Café"),
                           k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` most relevant stored records for each search phrase, with their titles.

    ``index`` is the folder of an index that :func:`write_index` made of the store; by default a new one is made.
    """
    records = read_table(spark, tables_dir, "stored_articles", spread=True)
    if index is None:
        index = run_dir(spark, "search_index")
        write_index(records, index)
    best = ranked(spark.read.parquet(index), phrases, k)
    return records.select("id", "title").join(best, "id").select("phrase", "rank", "id", "score", "title")
