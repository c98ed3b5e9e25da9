"""Polling feeds until stopped: request URLs alone, or fetched, logged and stored articles.

A tick is one poll of all active sources. Ticks come from Spark's rate source, which gives a
fixed number of them with every trigger and whose checkpoint carries their count across
restarts. Every job here returns the running query.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from feedlake.operators import responses as R
from feedlake.operators import tables as T
from feedlake.operators.fetching import LOG_COLUMNS, log_rows, open_log
from feedlake.plans.sources import build_requests
from feedlake.schemas import FEED_ARTICLE_FIELDS
from feedlake.sources.http import Fetcher, http_fetcher
from feedlake.sources.tables import table_path
from feedlake.streaming.firsts import append_once, first_per_url, new_urls
from feedlake.streaming.sources import read_stream
from feedlake.workspace import lasting_dir, run_dir, unique_name

POLL_INTERVAL = "10 seconds"


class Ticking:
    """A running query that calls ``act`` with the first and last tick of every trigger."""

    def __init__(self, spark: SparkSession, act: Callable[[int, int], None], checkpoint: str, trigger: dict, ticks_per_batch: int = 1):
        self.done, self.stopping = 0, False

        def each(batch: DataFrame, _: int) -> None:
            if self.stopping:
                raise InterruptedError("stopped; this tick is left to the next start")
            act(*batch.agg(F.min("value"), F.max("value")).first())
            self.done += 1

        ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", ticks_per_batch).load()
        self.query: StreamingQuery = ticks.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger).start()

    def stop(self) -> None:
        """Stop after the tick that is running now."""
        self.stopping = True
        while self.query.isActive and self.query.status["isTriggerActive"]:
            time.sleep(0.05)
        self.query.stop()

    def run(self, triggers: int | None = None) -> None:
        """Wait until the query ends by itself or, if given, that many triggers are done, and stop it."""
        while self.query.isActive and (triggers is None or self.done < triggers):
            time.sleep(0.05)
        if failure := self.query.exception():
            raise failure
        self.stop()


def start_polls(spark: SparkSession, tables_dir: str, sink: str, checkpoint: str, interval: str = POLL_INTERVAL,
                trigger: dict | None = None) -> Ticking:
    """Write every active source's request URL to ``sink`` at once and then once per ``interval``, until stopped.

    Each tick has its own folder, so one that runs again after a failure replaces its rows.
    """
    def emit(first: int, last: int) -> None:
        for tick in range(first, last + 1):
            build_requests(spark, tables_dir).write.mode("overwrite").parquet(f"{sink}/tick={tick}")

    return Ticking(spark, emit, checkpoint, trigger or {"processingTime": interval})


def poll_stream(spark: SparkSession, tables_dir: str, interval: str = POLL_INTERVAL, ticks: int = 2,
                sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run :func:`start_polls` for ``ticks`` ticks; returns all ticks of ``sink``: ``tick, source_id, url``.

    A further call with the same ``sink`` goes on with the next tick.
    """
    out = sink or run_dir(spark, "polls")
    start_polls(spark, tables_dir, out, checkpoint or f"{out}_checkpoint", interval).run(ticks)
    return spark.read.schema("source_id long, url string, tick long").parquet(out).select("tick", "source_id", "url")


# A polled answer's number tells its tick: it stands above the source's id.
SOURCE_BITS = 32


def polled_id(tick: Column) -> Column:
    return F.shiftleft(tick.cast("long") + 1, SOURCE_BITS) + F.col("source_id")


class Polling(NamedTuple):
    """A running poll, the table it fills, and the folder that holds its fetch log."""

    ticking: Ticking
    articles: str
    folder: str


def store_logged(spark: SparkSession, folder: str, table: str, checkpoint: str) -> None:
    """Store the articles of answers that have been logged in ``folder`` since the last call, each url once."""
    answers = read_stream(spark, folder, "feed_responses").filter("http_status < 300")
    tick = (F.shiftright("response_id", SOURCE_BITS) - 1).alias("tick")
    rows = R.explode_articles(R.classify_bodies(answers), ("response_id", "source_id")).select(tick, "source_id", "position", *FEED_ARTICLE_FIELDS)
    append = append_once(spark, table)
    stream = first_per_url(rows, ["tick", "source_id", "position"]).writeStream.outputMode("update")
    query = stream.foreachBatch(lambda batch, _: append(new_urls(batch)) and None).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()  # also where the poll itself was interrupted


def start_polling(spark: SparkSession, tables_dir: str, table: str | None = None, fetcher: Fetcher | None = None,
                  interval: str = POLL_INTERVAL, ticks_per_batch: int = 1, trigger: dict | None = None) -> Polling:
    """Poll every active source at once and then once per ``interval``, log each answer, and store each new article once.

    Answers are logged in the layout of ``feed_responses``, failed requests too, so every job on
    fetched bodies can read ``folder``. The stored article of a url is that of the lowest tick, then
    source, then position. A start with the same ``table`` resumes at the next tick. A tick that was
    interrupted goes on with the sources that have no answer yet, and articles are only stored
    from ticks that are logged whole, so neither stops nor ``ticks_per_batch`` change the table.
    """
    types = {"tick": "bigint", "source_id": "bigint", "position": "int"}
    columns = ["url", "tick", "source_id", "position", "author", "title", "description", "urlToImage", "publishedAt"]
    name = T.open_empty(spark, table or unique_name("polled_articles"), ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))
    folder = lasting_dir(spark, f"{name}/polled")
    log = table_path(folder, "feed_responses")
    open_log(spark, log)
    fetch, started = fetcher or http_fetcher(), False

    def poll(first: int, last: int) -> None:
        nonlocal started
        requests = build_requests(spark, tables_dir).withColumn("tick", F.explode(F.sequence(F.lit(first), F.lit(last))))
        if not started:  # only the first trigger after a start can have been interrupted before
            logged = open_log(spark, log).filter(F.col("response_id") >= F.shiftleft(F.lit(first + 1).cast("long"), SOURCE_BITS))
            requests = requests.withColumn("response_id", polled_id(F.col("tick"))).join(logged, "response_id", "left_anti").drop("response_id")
        answers = fetch(requests.select("source_id", "url", "tick"))
        log_rows(answers, polled_id(F.col("tick"))).select(*LOG_COLUMNS).write.mode("append").parquet(log)
        started = True
        store_logged(spark, folder, name, f"{folder}/checkpoint-articles")

    ticking = Ticking(spark, poll, f"{folder}/checkpoint-ticks", trigger or {"processingTime": interval}, ticks_per_batch)
    return Polling(ticking, name, folder)
