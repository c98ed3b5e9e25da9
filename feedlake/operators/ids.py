"""Consecutive ids in a fixed order, without moving all rows to one partition.

A global ``row_number()`` sorts every row in a single task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are range
partitioned on the order key and sorted inside each partition, the result is
checkpointed so partition contents stay fixed, each partition is counted, and a
row's id is the start id plus the rows of all earlier partitions plus its place
in its own partition. The counts collected to the driver are one number per
partition, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_consecutively(rows: DataFrame, order_by: Sequence[str], first_id: int, id_col: str = "id",
                         partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``first_id``, ``first_id + 1``, ... following ``order_by``.

    ``order_by`` must be unique per row for the numbering to be deterministic; the
    ids then do not depend on how ``rows`` was partitioned.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    counts = dict(
        (r["pid"], r["n"])
        for r in ranged.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    pids = range(ranged.rdd.getNumPartitions())
    starts = [0, *accumulate(counts.get(p, 0) for p in pids)]
    offset = F.element_at(F.array(*[F.lit(starts[p]) for p in pids]), F.spark_partition_id() + 1)
    in_partition = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return ranged.withColumn(id_col, F.lit(first_id).cast("long") + offset + in_partition)


def next_id(table: DataFrame, id_col: str = "id") -> int:
    """One past the largest id (1 for an empty table); ids are never reserved."""
    top = table.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
