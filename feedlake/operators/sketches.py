"""Bounded-memory frequent-item sketches (Misra-Gries), merged by aggregation.

Each partition keeps at most ``k`` counters while it streams its Arrow batches;
the per-partition summaries are then summed by key with an ordinary grouped
aggregation. A summary undercounts an item by at most ``n_i / (k + 1)`` for a
partition of ``n_i`` rows, so the summed estimate undercounts by at most
``N / (k + 1)`` and never overcounts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOTAL = "__total__"


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        total = 0
        for pdf in batches:
            vc = pdf[column].value_counts(dropna=True)
            total += int(len(pdf))
            for item, c in vc.items():
                counters[item] = counters.get(item, 0) + int(c)
            if len(counters) > k:
                # subtract the (k+1)-th largest count from all: at most k counters survive
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        rows = [(i, c, False) for i, c in counters.items()] + [(None, total, True)]
        yield pd.DataFrame(rows, columns=["item", "count", "is_total"])

    return summarize


def frequent_items(df: DataFrame, column: str, support: float) -> DataFrame:
    """Items holding at least ``support`` of the rows, with estimated counts.

    Every item with ``>= support * N`` rows is returned; none with fewer than
    ``support * N / 2`` is; estimates are within ``support * N / 2`` of the truth.
    NULL values count towards N but are never reported.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be in (0, 1]")
    k = int(2 / support) + 1
    partial = df.select(F.col(column).alias("_item")).mapInPandas(
        _misra_gries("_item", k), "item string, count long, is_total boolean")
    # the merged summary holds at most k items per input partition: materialize it once,
    # so the data is read in a single pass and the total comes from the summary itself
    merged = partial.groupBy("item", "is_total").agg(F.sum("count").alias("est")).checkpoint(eager=True)
    total = merged.filter(F.col("is_total")).agg(F.sum("est")).first()[0] or 0
    return merged.filter(~F.col("is_total") & (F.col("est") >= F.lit(total * support / 2))).select(
        F.col("item").alias(column), F.col("est").cast("double").alias("approx_count"))
