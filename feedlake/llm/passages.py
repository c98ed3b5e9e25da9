"""Removing passages that already occur in an earlier document.

A window is a run of 50 words. Which windows repeat is found in steps that keep data small:

1. Each window has an anchor, the run of half its length with the smallest hash in it.
   Consecutive windows that share their anchor form a stretch, of which there is one for
   about a dozen words. Only these are written, grouped and joined.
2. Windows can only repeat where their anchor occurs in several documents. Where the whole
   stretch also stands in an earlier document, all of its windows repeat.
3. Only the first of several equal stretches is left, and only if others differ around the same
   anchor. Its windows are hashed one by one and compared with those of the others.

Copies of a passage thus never meet each other, only the first one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.shingles import STEP, flat, hashed_words, mixed, run_hashes
from feedlake.llm.store import joined_documents, passing_tables, table, written

WINDOW = 50


def windows(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows that lie within one row, the hash of each one's anchor and that of all its words."""
    size = (window + 1) // 2
    last = np.repeat(bounds[1:], np.diff(bounds)) - window
    starts = np.flatnonzero(np.arange(len(words)) <= last)
    if not len(starts):
        return starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    runs = run_hashes(words, size)
    whole = mixed(runs[starts] * STEP + runs[starts + window - size])
    least, span = runs, 1  # the smallest of ``span`` runs from each place on
    while span * 2 <= window - size + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return starts, np.minimum(least[starts], least[starts + window - size + 1 - span]), whole


def stretches(docs: DataFrame, window: int) -> DataFrame:
    """``anchor, stretch, doc_id, start, n``: the consecutive windows with one anchor, and a hash of all their words."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hashed_words(batch["text"])
            starts, anchor, whole = windows(words, bounds, window)
            row = np.searchsorted(bounds, starts, "right") - 1
            first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))[:len(anchor)])
            n = np.diff(np.append(first, len(anchor)))
            place = (np.arange(len(anchor)) - np.repeat(first, n)).astype(np.uint64)
            sums = np.append(np.uint64(0), np.cumsum(mixed(whole + place * STEP)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first].view(np.int64)), pa.array(mixed(sums[first + n] - sums[first]).view(np.int64)), batch["doc_id"].take(pa.array(row[first])),
                 pa.array((starts[first] - bounds[row[first]]).astype(np.int32)), pa.array(n.astype(np.int32))], ["anchor", "stretch", "doc_id", "start", "n"])

    return docs.select("doc_id", "text").mapInArrow(each, "anchor long, stretch long, doc_id long, start int, n int")


def joined_runs(runs: DataFrame) -> DataFrame:
    """``doc_id, begins, ends``: the runs of each document (``doc_id, begin, end``), in order and with those that touch made one."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for own in batch["runs"]:
                a, b = (own.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order])
                new = np.flatnonzero(np.append(True, a[1:] > b[:-1]))
                begins.append(a[new])
                ends.append(b[np.append(new[1:], len(a)) - 1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], ["doc_id", "begins", "ends"])

    of_doc = runs.groupBy("doc_id").agg(F.collect_set(F.struct(F.col("begin").cast("long"), F.col("end").cast("long"))).alias("runs"))
    return of_doc.mapInArrow(each, "doc_id long, begins array<long>, ends array<long>")


def single_windows(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """``window, doc_id, start`` for the windows that start in the runs ``wanted`` (``doc_id, begins, ends``)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hashed_words(batch["text"])
            starts, _, whole = windows(words, bounds, window)
            (begins, of_row), (ends, _) = flat(batch["begins"]), flat(batch["ends"])
            begins, sizes = begins.astype(np.int64), (ends - begins).astype(np.int64)
            row = np.repeat(np.repeat(np.arange(len(batch)), np.diff(of_row)), sizes)
            at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
            found = np.searchsorted(starts, at + bounds[row])
            real = at + window <= np.diff(bounds)[row]  # rows that share a doc_id may differ in length
            yield pa.RecordBatch.from_arrays([pa.array(whole[found[real]].view(np.int64)), batch["doc_id"].take(pa.array(row[real])), pa.array(at[real].astype(np.int32))],
                                             ["window", "doc_id", "start"])

    return joined_documents(docs.select("doc_id", "text"), wanted).mapInArrow(each, "window long, doc_id long, start int")


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, begins, ends``: where the runs of words begin and end that repeated windows cover."""
    with passing_tables(docs.sparkSession, "repeated-passages") as kept:
        held = kept(stretches(docs, window), "stretches")
        shared = kept(held.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.min("stretch") != F.max("stretch")).alias("varied"))
                      .filter("a < b").select("anchor", "varied"), "shared-anchors")
        # Written before they are joined, so that Spark can broadcast small ones and split the rows of very frequent ones.
        held = kept(held.join(shared, "anchor").drop("anchor"), "shared-stretches")
        first = kept(held.groupBy("stretch").agg(F.min("doc_id").alias("first")), "first-stretches")
        known = kept(held.join(first, "stretch").select("doc_id", "start", "n", "varied", (F.col("doc_id") > F.col("first")).alias("again")), "known-stretches")
        left = known.filter("not again and varied").select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("n")).alias("end"))
        left = kept(joined_runs(left), "starts-to-compare")
        single = kept(single_windows(docs, left, window), "windows")
        earlier = kept(single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"), "first-windows")
        runs = known.filter("again").select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("n") - 1 + window).alias("end")).union(
            single.join(earlier, "window").filter("doc_id > first").select("doc_id", "start", F.col("start") + window))
        return written(joined_runs(runs), "repeated-words")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: the words of ``docs`` that no repeated window covers, joined by spaces.

    A window counts as repeated if a document with a smaller ``doc_id`` holds it too. A null
    text has no words. Rows that share a ``doc_id`` count as one document, and each is returned;
    other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, begins, ends in zip(batch["text"], batch["begins"], batch["ends"], strict=True):
                words = (text.as_py() or "").encode().split()  # of bytes, so only at the white space of ASCII
                sizes.append(len(words))
                if begins.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.minimum(begins.values.to_numpy(), len(words)), 1)
                    np.add.at(edges, np.minimum(ends.values.to_numpy(), len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return joined_documents(docs.select("doc_id", "text"), repeated_words(docs, window), "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    kept = without_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
