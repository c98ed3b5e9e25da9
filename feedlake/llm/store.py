"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import workspace

#: Ids are marked by one of so many bits, 8 MB in all.
ID_BITS = 1 << 26


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and stored as Parquet under the session's checkpoint folder."""
    path = workspace.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores tables as :func:`written` does, in a new folder that is deleted at the end of the block.

    What leaves the block must not read them.
    """
    folder = workspace.run_dir(spark, name)

    def kept(df: DataFrame, part: str) -> DataFrame:
        df.write.parquet(f"{folder}/{part}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{part}")

    try:
        yield kept
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def joined_documents(docs: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """``docs.join(rows, "doc_id", how)`` for an inner, left, semi or anti join, where few of ``docs`` have a match.

    Whole texts are costly to shuffle. A bitmap of bounded size tells which documents may have
    a match, and only these take part in the join.
    """
    bit = lambda doc_id: F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(ID_BITS))
    maps = rows.select(bit("doc_id").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    at = F.bitmap_bit_position(bit("d.doc_id"))
    byte = F.conv(F.hex(F.substring("m.bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.alias("d").join(F.broadcast(maps).alias("m"), F.bitmap_bucket_number(bit("d.doc_id")) == F.col("m.part"), "left")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    matched = marked.filter(found).select("d.*").join(rows, "doc_id", how)
    if how in ("inner", "left_semi"):
        return matched
    return matched.unionByName(marked.filter(~found).select("d.*"), allowMissingColumns=True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, its partitions and their row order kept in the checkpoint folder."""
    workspace.shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that returns ``value`` in tasks. Executors need not have this package, as its classes go along."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
