"""Exact set-similarity self-join of texts by word-set Jaccard, with prefix filtering.

Two word sets with Jaccard >= t share at least ``ceil(t |x|)`` words, seen from either. So
when every set lists its words in one global order, they share two words among the first
``|x| - ceil(t |x|) + 2`` of each. Ordering words from rarest to most common keeps those
prefixes selective, and texts are joined on pairs of words in them: in a growing table, far
fewer texts share two rare words than one. Long texts would have too many such pairs, and
very short ones need not share two words; these are joined on single words, one fewer each.
Candidates are then checked with the exact Jaccard value, so the answer is exact: no pair
above the threshold is missed and none below it is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import words


#: Texts of more distinct words are joined on single words.
LONG = 60


def shared_keys(ordered: Column, threshold: float) -> Column:
    """Keys of a text with its distinct words in global order; similar texts have one in common."""
    n = F.size(ordered)
    spare = (n - F.ceil(n * F.lit(threshold) - F.lit(1e-9))).cast("int")
    prefix = F.slice(ordered, F.lit(1), spare + 2)
    pairs = F.flatten(F.transform(prefix, lambda x, i: F.transform(F.slice(prefix, i + 2, F.size(prefix)), lambda y: F.array(x, y))))
    singles = F.transform(F.slice(ordered, F.lit(1), spare + 1), lambda x: F.array(x))
    none = F.array().cast("array<array<string>>")
    # Partners of a long text may be shorter by the threshold.
    return F.concat(F.when(n <= LONG, pairs).otherwise(none),
                    F.when((n >= F.lit(LONG * threshold)) | (n * F.lit(threshold) <= F.lit(1 + 1e-9)), singles).otherwise(none))


def similar_pairs(texts: DataFrame, column: str, threshold: float, min_words: int = 1) -> DataFrame:
    """Pairs ``a < b`` of distinct texts with word-set Jaccard >= ``threshold``: ``a, b, jaccard``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    docs = texts.select(F.col(column).alias("t")).distinct().withColumn("w", words(F.col("t"))).filter(
        F.size("w") >= min_words).withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    freq = docs.select(F.explode("w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = docs.select("id", F.explode("w").alias("word")).join(freq, "word")
    ordered = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("o"))
    keyed = ordered.select("id", F.size("o").alias("n"), F.explode(shared_keys(F.col("o.word"), threshold)).alias("key")).select(
        "id", "n", F.xxhash64("key").alias("key")).checkpoint(eager=True)
    a, b = keyed.alias("a"), keyed.alias("b")
    cand = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                  & (F.col("b.n") >= F.col("a.n") * threshold - 1e-9)
                  & (F.col("a.n") >= F.col("b.n") * threshold - 1e-9)).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    wa, wb = docs.alias("wa"), docs.alias("wb")
    scored = cand.join(wa, F.col("a") == F.col("wa.id")).join(wb, F.col("b") == F.col("wb.id")).select(
        F.least("wa.t", "wb.t").alias("a"), F.greatest("wa.t", "wb.t").alias("b"),
        (F.size(F.array_intersect("wa.w", "wb.w")) / F.size(F.array_union("wa.w", "wb.w"))).alias("jaccard"))
    return scored.filter(F.col("jaccard") >= F.lit(threshold))
