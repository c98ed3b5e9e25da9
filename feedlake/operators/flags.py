"""The settings table (``key, value, set_at``): lookups, seeding and replacement.

Keys compare exactly: case and blanks count, so ``FilterString`` and
``filterString `` are keys of their own. A key may hold several rows; a lookup
takes the smallest non-NULL value, which is deterministic whatever the row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.values import utc_hour
from feedlake.schemas import FEED_FLAGS

FILTER_KEY = "filterString"
DEFAULT_KEYWORD = "health"


def smallest_value(flags: DataFrame, key: str) -> DataFrame:
    """Exactly one row ``key, value``: the smallest non-NULL value of ``key`` or NULL."""
    return flags.filter(F.col("key") == F.lit(key)).agg(F.min("value").alias("value")).select(
        F.lit(key).alias("key"), "value")


def lookup_value(flags: DataFrame, key: str) -> str | None:
    """The setting as a Python value: one scalar read through the driver."""
    return smallest_value(flags, key).first()["value"]


def default_flags(spark: SparkSession) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(FILTER_KEY, DEFAULT_KEYWORD, now)], FEED_FLAGS)


def apply_updates(flags: DataFrame, updates: DataFrame) -> DataFrame:
    """Settings after a batch of changes: per changed key, one row with the last change.

    Changes are ordered by ``updated_at`` then ``change_id``. Keys without changes
    keep all their rows, repeats included.
    """
    last = updates.groupBy("key").agg(F.max(F.struct("updated_at", "change_id", "value")).alias("_c"))
    changed = last.select("key", F.col("_c.value").alias("value"), F.col("_c.updated_at").alias("set_at"))
    untouched = flags.join(changed.select("key"), "key", "left_anti")
    return untouched.select("key", "value", "set_at").unionByName(changed)


def in_force(rows: DataFrame, flags: DataFrame, updates: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the setting of ``key`` that was in force at ``fetched_at``.

    Before the first change the smallest stored value holds; a NULL change means no value. The
    history becomes intervals that begin at a change or at the start of an hour in which rows were
    fetched, so each row finds its interval among those of its hour, by an equi-join. There are
    as many intervals as changes and hours.
    """
    hour = utc_hour(F.col("fetched_at"))
    changes = updates.filter(F.col("key") == F.lit(key)).select(F.col("updated_at").alias("since"), "change_id", F.struct("value").alias("setting"))
    stored = smallest_value(flags, key).select(F.timestamp_micros(F.lit(-(2**62))).alias("since"), F.lit(None).cast("long").alias("change_id"), F.struct("value").alias("setting"))
    hours = rows.select(hour.alias("since")).distinct()
    in_order = Window.orderBy("since", F.col("change_id").asc_nulls_first())
    intervals = changes.unionByName(stored).unionByName(hours, allowMissingColumns=True).select(
        "since", F.lead("since").over(in_order).alias("until"), F.last("setting", ignorenulls=True).over(in_order).alias("setting"))
    found = intervals.select(utc_hour(F.col("since")).alias("_hour"), "since", "until", F.col("setting.value").alias(name))
    t = F.col("fetched_at")
    return rows.withColumn("_hour", hour).join(found, "_hour").filter((F.col("since") <= t) & (F.col("until").isNull() | (t < F.col("until")))).drop("_hour", "since", "until")
