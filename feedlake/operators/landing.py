"""Landing the raw fetch log: each fetch once, valid bodies kept apart from the rest.

Shared by the batch landing job and its streaming form. Landed rows keep the
raw body and record which micro-batch landed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import responses as R
from feedlake.operators import tables as T
from feedlake.operators.tables import anti_join_stored


def landed_rows(batch: DataFrame) -> DataFrame:
    """One row per fetch with its landing outcome (``valid``, ``invalid_body``, ``fetch_failed``)."""
    c = R.classify_bodies(batch)
    outcome = (F.when(F.col("reason") == "fetch_failed", F.lit("fetch_failed"))
               .when(F.col("valid"), F.lit("valid")).otherwise(F.lit("invalid_body")))
    return c.select("response_id", "source_id", "fetched_at", "received_at", "http_status",
                    outcome.alias("outcome"), "n_articles", "body").dropDuplicates(["response_id"])


LANDED_COLUMNS = ["response_id", "source_id", "fetched_at", "received_at", "http_status", "outcome", "n_articles"]


def land_batch(spark: SparkSession, rows: DataFrame, landed: str, quarantine: str, batch_id: int = -1) -> None:
    """Append fetches not landed yet: valid ones (with body) to ``landed``, the rest to ``quarantine``.

    Each landed row records the ``batch_id`` that landed it, so later steps of the
    same micro-batch can find exactly this batch's new fetches, also on a retry.
    """
    seen = spark.table(landed).select("response_id").unionByName(spark.table(quarantine).select("response_id"))
    # the parsed rows are materialized once; the anti-join is cheap to evaluate for each of
    # the two appends, and the quarantine half cannot be changed by the landed append
    fresh = anti_join_stored(rows.checkpoint(eager=True), seen, "response_id").withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    T.append_by_name(fresh.filter(F.col("outcome") == "valid"), landed)
    T.append_by_name(fresh.filter(F.col("outcome") != "valid"), quarantine)
    spark.sql(f"REFRESH TABLE {landed}")
    spark.sql(f"REFRESH TABLE {quarantine}")


def open_landing(spark: SparkSession, prefix: str) -> tuple[str, str]:
    landed, quarantine = f"{prefix}_landed", f"{prefix}_quarantine"
    schema = ("response_id bigint, source_id bigint, fetched_at timestamp, received_at timestamp, "
              "http_status int, outcome string, n_articles int, body string, batch_id bigint")
    return T.open_empty(spark, landed, schema), T.open_empty(spark, quarantine, schema)


def landed_report(spark: SparkSession, landed: str, quarantine: str) -> DataFrame:
    return spark.table(landed).select(*LANDED_COLUMNS).unionByName(spark.table(quarantine).select(*LANDED_COLUMNS))
