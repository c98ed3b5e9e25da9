"""Landing the raw fetch log: each fetch once, valid bodies kept, the rest quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.feeds import responses
from feedlake.operators.landing import land_batch, landed_report, landed_rows, open_landing
from feedlake.streaming.jobs import STREAM_LAND_RESPONSES_SQL
from feedlake.workspace import unique_name


def land_feed_responses(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Land ``feed_responses`` into ``{prefix}_landed`` (valid bodies) and ``{prefix}_quarantine``.

    Redelivered copies land once; running again on the same input adds nothing,
    because fetches already landed in either table are skipped by an anti-join.
    The batch job shares its landing step with the streaming job.
    """
    landed, quarantine = open_landing(spark, prefix or unique_name("responses"))
    land_batch(spark, landed_rows(responses(spark, tables_dir)), landed, quarantine)
    return landed_report(spark, landed, quarantine)


LAND_FEED_RESPONSES_SQL = STREAM_LAND_RESPONSES_SQL
