"""Fetching feeds into the fetch log, which every job on fetched bodies reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.ids import next_id, number_consecutively
from feedlake.schemas import FEED_RESPONSES
from feedlake.sources.http import Fetcher
from feedlake.workspace import run_dir

BLANKS = "".join(map(chr, range(0x21)))


def log_rows(answers: DataFrame, response_id: Column, *more: str) -> DataFrame:
    """Answers of a fetcher in the layout of the fetch log, followed by the columns ``more``.

    ``error`` is kept for requests that had no answer at all; for others the status tells.
    """
    return answers.select(
        response_id.cast("long").alias("response_id"), "source_id", F.col("url").alias("request_url"), "fetched_at",
        F.greatest("fetched_at", F.current_timestamp()).alias("received_at"), F.col("http_status").cast("int").alias("http_status"),
        F.when(F.col("http_status").isNull(), F.col("error")).alias("error"), F.btrim("body", F.lit(BLANKS)).alias("body"), *more)


LOG_COLUMNS = FEED_RESPONSES.fieldNames()


def worth_retrying(status: Column) -> Column:
    """No answer, too many requests, or a fault of the server: the same request may succeed later."""
    return status.isNull() | (status == 429) | (status >= 500)


def fetched_in_rounds(requests: DataFrame, fetcher: Fetcher, attempts: int) -> DataFrame:
    """All attempts at ``requests`` (``source_id, url``): answers with ``attempt``, from 1.

    Each round's answers are written before anything reads them, so no request is sent again to
    compute a later result; the next round only asks for what failed and may succeed.
    """
    spark, rounds = requests.sparkSession, []
    waiting = requests.select("source_id", "url")
    for attempt in range(1, attempts + 1):
        path = run_dir(spark, f"attempt-{attempt}")
        fetcher(waiting.withColumn("attempt", F.lit(attempt))).write.parquet(path)
        rounds.append(path)
        waiting = spark.read.parquet(path).filter(worth_retrying(F.col("http_status"))).select("source_id", "url")
        if waiting.isEmpty():
            break
    return spark.read.parquet(*rounds)


def open_log(spark: SparkSession, path: str) -> DataFrame:
    """The fetch log in folder ``path``, created empty when nothing lies there."""
    spark.createDataFrame([], FEED_RESPONSES).write.mode("ignore").parquet(path)
    return spark.read.schema(FEED_RESPONSES).parquet(path)


def fetch_into(log: str, requests: DataFrame, fetcher: Fetcher, attempts: int) -> DataFrame:
    """Fetch ``requests``, append every attempt to the fetch log in folder ``log``, and return them with ``attempt``.

    They are numbered after the log's largest ``response_id``.
    """
    answers = fetched_in_rounds(requests, fetcher, attempts)
    first = next_id(open_log(requests.sparkSession, log), "response_id")
    numbered = number_consecutively(answers, ["source_id", "attempt"], first, "response_id")
    rows = log_rows(numbered, F.col("response_id"), "attempt").checkpoint(eager=True)
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(log)
    return rows
