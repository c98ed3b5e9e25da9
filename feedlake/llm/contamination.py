"""Finding benchmark text in training documents with suffix arrays.

Each task indexes its shard of documents by a suffix array over word numbers and
binary-searches every suffix of every benchmark item in it. What matches is extended to
the longest verbatim match, reported with its place in the document and in the item.
Positions that cannot start a match, because a word soon after them occurs in no item,
are left out of the array; in ordinary text that leaves little to sort.

Benchmark items go to the tasks in blocks of bounded size, one pass over the documents
per block, so neither the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.store import checkpointed, joined_documents, table

LETTERS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
find_words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
MATCHES = "array<struct<item_id:string,doc_start:long,item_start:long,length:long>>"


class Items:
    """The words of a block of items, numbered from 1, and their windows as searchable keys."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[str, int] = {}
        self.names, self.windows = [], {}
        found: dict[int, list] = {}
        for name, text in items:
            words = find_words((text or "").translate(LETTERS))
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
            size = min(window, len(ids))
            grams = np.lib.stride_tricks.sliding_window_view(ids, size)
            found.setdefault(size, []).append((grams, np.full(len(grams), len(self.names)), np.arange(len(grams))))
            self.names.append(name)
        for size, parts in found.items():
            self.windows[size] = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
        self.shortest = min(self.windows, default=0)


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``ids`` in the order of their first ``depth`` words (at least), by prefix doubling."""
    rank, known = ids.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]] - 1) != 0)
        known *= 2
    return order


def shard_matches(ids: np.ndarray, items: Items) -> np.ndarray:
    """``(start in ids, item, start in item, length)`` of every longest match; 0 in ``ids`` matches nothing."""
    known = np.concatenate([[0], (ids > 0).astype(np.int8), [0]])
    edges = np.flatnonzero(np.diff(known)).reshape(-1, 2)
    runs = edges[np.diff(edges)[:, 0] >= items.shortest]
    if not len(runs) or not items.shortest:
        return np.empty((0, 4), np.int64)
    sizes = np.diff(runs)[:, 0] + 1  # with the unknown word that ends the run
    text_at = np.repeat(runs[:, 0] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    text = np.append(ids, 0)[text_at]
    deepest = max(items.windows)
    order = suffix_array(text, deepest)
    padded = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(deepest, np.int64)), deepest)
    hits = []
    for size, (grams, item, start) in items.windows.items():
        keys, wanted = (x.astype(">u4", order="C").view(f"S{4 * size}")[:, 0] for x in (padded[order, :size], grams))
        first, last = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        count = last - first
        at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        hits.append(np.stack([text_at[order[at]], np.repeat(item, count), np.repeat(start, count), np.full(count.sum(), size)], 1))
    found = np.concatenate(hits)
    # windows that follow each other in both texts are one longer match
    found = found[np.lexsort((found[:, 0], found[:, 0] - found[:, 2], found[:, 1]))]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found[:, 0]) != 1) | (np.diff(found[:, 2]) != 1) | (np.diff(found[:, 1]) != 0)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(found)) - 1 if len(begin) else begin
    out = found[begin]
    out[:, 3] += found[end, 0] - found[begin, 0]
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """Where the words of ``benchmark`` (``item_id``, ``text``) stand in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, matches``: each match with its item, its first word in the
    document and in the item, and its length of ``window`` words or more (an item of fewer
    words matches as a whole). A null or empty text has no words and no matches. Equal
    rows of ``docs`` give one row; other columns are ignored. ``block_chars`` bounds the
    benchmark text held at once.
    """
    spark, passes, block, size = docs.sparkSession, [], [], 0

    def search(items: list[tuple[str, str]]) -> DataFrame:
        sent, first = spark.sparkContext.broadcast(items), not passes

        def matches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = Items(sent.value, window)
            number = known.numbers.get
            for frame in frames:
                words = [find_words(t.translate(LETTERS)) if t else () for t in frame["text"]]
                counts = np.fromiter(map(len, words), np.int64, len(words))
                starts = np.cumsum(counts + 1) - counts - 1
                ids = np.fromiter((i for w in words for i in (*[number(x, 0) for x in w], 0)), np.int64, int(counts.sum()) + len(words))
                per_doc: dict[int, list] = {}
                found = shard_matches(ids, known)
                for at, item, begin, length in found.tolist():
                    doc = int(np.searchsorted(starts, at, "right")) - 1
                    per_doc.setdefault(doc, []).append((known.names[item], at - int(starts[doc]), begin, length))
                keep = list(range(len(words))) if first else sorted(per_doc)
                if keep:
                    yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[keep], "digest": frame["digest"].iloc[keep],
                                        "n_words": counts[keep], "matches": [per_doc.get(k, []) for k in keep]})

        text = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
        return text.mapInPandas(matches, f"doc_id long, digest long, n_words long, matches {MATCHES}")

    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= block_chars:
            passes.append(search(block))
            block, size = [], 0
    if block or not passes:
        passes.append(search(block))
    every = passes[0]
    for more in passes[1:]:
        every = every.unionAll(more)
    return every.groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("matches"))).alias("matches")).drop("digest")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold ``window`` consecutive words of a benchmark item; columns unchanged."""
    hit = checkpointed(benchmark_matches(docs, benchmark, window).filter(F.size("matches") > 0).select("doc_id").distinct())
    return joined_documents(docs, hit, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in a benchmark passage, and a digest of the items found there."""
    found = benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_start.alias("a"), (m.doc_start + m.length).alias("b"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda s, m: F.struct(
        (s.n + F.greatest(m.b - F.greatest(m.a, s.end), F.lit(0))).alias("n"), F.greatest(s.end, m.b).alias("end")), lambda s: s.n)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"), "matches")
