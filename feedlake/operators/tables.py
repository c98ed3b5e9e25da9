"""Catalog tables: save, append by name, and replace by staged rewrite.

Tables are Parquet folders registered in the session catalog. Plain Parquet has
no UPDATE or DELETE and cannot overwrite a table it is reading, so a change to a
table is a *staged rewrite*: the new content goes to a fresh version folder and
the catalog entry is then pointed at it. Readers of the old version are never
disturbed, and a failed job leaves the table as it was. One writer per table.

Version folders are numbered, and Spark marks those it wrote completely. A session
whose catalog does not know a table opens the highest complete version, so tables
outlive the process even with a catalog in memory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlake.workspace import lasting_dir, run_dir

_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def check_name(name: str) -> str:
    """Catalog names are case-insensitive; only letters, digits and '_' are allowed."""
    if not _NAME.match(name or ""):
        raise ValueError(f"invalid table or database name: {name!r}")
    return name.lower()


def qualified(database: str | None, table: str) -> str:
    return f"{check_name(database)}.{check_name(table)}" if database else check_name(table)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    db = check_name(database)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{loc}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def register(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet folder ``path`` as table ``name`` (no data is moved)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")


def latest_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest completely written version of table ``name``, if it has one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{lasting_dir(spark, name)}/v-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((mark.getPath().getParent().toString() for mark in found), default=None)


def open_table(spark: SparkSession, name: str, first: Callable[[], DataFrame]) -> str:
    """Make table ``name`` usable in this session and return its name.

    A table that the catalog does not know is taken from its latest version in shared
    storage; where there is none either, it is created with the rows of ``first()``.
    """
    if not table_exists(spark, name):
        path = latest_version(spark, name)
        if path is None:
            path = _version(lasting_dir(spark, name), 1)
            first().write.mode("errorifexists").parquet(path)
        register(spark, name, path)
    return name


def open_empty(spark: SparkSession, name: str, schema: str) -> str:
    """:func:`open_table`, created without rows."""
    return open_table(spark, name, lambda: spark.createDataFrame([], schema))


def _version(folder: str, number: int) -> str:
    return f"{folder}/v-{number:08d}-{uuid.uuid4().hex[:12]}"


def append_by_name(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, placing every value under the column of its name.

    ``insertInto`` is positional, so the target's column order is selected first.
    """
    target_cols = df.sparkSession.table(name).columns
    df.select(*target_cols).write.insertInto(name)


def staged_rewrite(spark: SparkSession, name: str, new_content: DataFrame) -> str:
    """Replace table ``name`` with ``new_content`` via a new version folder.

    ``new_content`` may read the table itself; it is fully written before the
    catalog switches, so the switch is the only moment the table changes.
    """
    old = table_location(spark, name).rstrip("/")
    version = re.fullmatch(r"(.*)/v-(\d{8})-[0-9a-f]{12}", old)
    new = _version(version[1], int(version[2]) + 1) if version else _version(old, 1)
    new_content.write.mode("errorifexists").parquet(new)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    spark.sql(f"REFRESH TABLE {name}")
    return new


def replace_content(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Make ``rows`` the content of table ``name``, new or not, and return the table."""
    if not table_exists(spark, name) and latest_version(spark, name) is None:
        return spark.table(open_table(spark, name, lambda: rows))
    staged_rewrite(spark, open_table(spark, name, lambda: rows), rows)
    return spark.table(name)


def write_quarantine(spark: SparkSession, rows: DataFrame, path: str | None, name: str) -> str:
    """Write rejected rows (with their reason) to ``path`` or a fresh shared folder."""
    target = path or run_dir(spark, name)
    rows.write.mode("append").parquet(target)
    return target


def anti_join_stored(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not in ``stored``.

    The stored keys are first narrowed to those the batch holds, with a semi-join
    whose small side (the batch keys) adaptive execution can broadcast; a small
    batch against a large table then never shuffles the table.
    """
    present = stored.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(present, key, "left_anti")
