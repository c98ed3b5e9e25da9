"""Readers of the raw Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema.

    ``spread=True`` is for CPU-heavy consumers (JSON parsing, tokenizing): when the
    scan yields fewer splits than the cluster has cores, as with a single-row-group
    file, the rows are spread round-robin so every core works. A large table already
    has many splits and is left alone, so no shuffle is added at scale.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
