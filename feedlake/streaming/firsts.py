"""Keeping the first row of every url over the whole life of a stream.

The urls seen so far lie in Spark's keyed state store, so a micro-batch touches only its own
urls and never scans the table that it appends to. With many urls, let the state live on disk:
``spark.sql.streaming.stateStore.providerClass`` names Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import tables as T


def first_per_url(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first row of each url in stream ``rows``: by micro-batch, then by ``order``.

    Run it in update mode: a micro-batch then gives every url it holds, with those of earlier
    micro-batches. :func:`new_urls` keeps the ones that are new. Within a micro-batch, Spark's current
    timestamp is fixed, also when the batch runs again, so it tells which batch a url came with.
    """
    others = [c for c in rows.columns if c not in order and c != "url"]
    return rows.withColumn("_seen", F.current_timestamp()).groupBy("url").agg(
        F.min(F.struct("_seen", *order, *others)).alias("_first"), F.max("_seen").alias("_now"))


def new_urls(firsts: DataFrame) -> DataFrame:
    """Rows of :func:`first_per_url` whose url came with this micro-batch, their fields as columns."""
    return firsts.filter(F.col("_first._seen") == F.col("_now")).select("url", "_first.*").drop("_seen")


def append_once(spark: SparkSession, table: str) -> Callable[[DataFrame], DataFrame]:
    """A function that appends rows with new urls to ``table`` and returns those it added.

    The first micro-batch after a start may be one that was appended already but not committed,
    so its rows are compared with the table's urls; later ones need not be.
    """
    started = False

    def append(rows: DataFrame) -> DataFrame:
        nonlocal started
        added = rows.checkpoint(eager=True)
        if not started:
            added = T.anti_join_stored(added, spark.table(table), "url").checkpoint(eager=True)
        T.append_by_name(added, table)
        spark.sql(f"REFRESH TABLE {table}")  # in the caller's session, as a micro-batch has its own
        started = True
        return added

    return append
