"""Polls that run until stopped, against a made-up remote end that gives each source a new article per tick."""

import json
import time

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for, rows_of_spark
from feedlake.plans import feeds, sources
from feedlake.plans.sources import BUILD_REQUESTS_SQL
from feedlake.streaming import polling
from feedlake.workspace import unique_name


def made_up_feeds(calls):
    """Each tick repeats the last article and adds one; source 2 answers odd ticks with an error. Every request leaves a file in ``calls``."""
    def answer(frames):
        import os
        import uuid

        for frame in frames:
            rows = []
            for source, tick in zip(frame["source_id"], frame["tick"]):
                open(os.path.join(calls, f"{source}-{tick}-{uuid.uuid4().hex}"), "w").close()
                arts = [{k: f"{k}{tick}" for k in ("author", "title", "description", "urlToImage", "publishedAt")} | {"url": f"u{source // 2}-{n}"} for n in (tick - 1, tick)]
                failed = source == 2 and tick % 2
                rows.append((503 if failed else 200, json.dumps({"status": "ok", "source": "s", "sortBy": "top", "articles": arts})))
            yield frame.assign(http_status=[r[0] for r in rows], body=[r[1] for r in rows])

    def fetch(requests):
        kinds = ", ".join(f"{n} {t}" for n, t in requests.dtypes)
        return requests.mapInPandas(answer, f"{kinds}, http_status int, body string").withColumn("error", F.lit(None).cast("string")).withColumn("fetched_at", F.current_timestamp())

    return fetch


@pytest.fixture
def few_sources(spark, tmp_path):
    folder = f"{tmp_path}/tables"
    rows = [(i, f"s{i}", f"http://feeds.example.org/{i}", i != 4) for i in range(1, 5)]
    frame = spark.createDataFrame(rows, "source_id long, source string, endpoint string, active boolean")
    frame.write.parquet(f"{folder}/feed_sources.parquet")
    (tmp_path / "calls").mkdir()
    return folder


def stored(spark, few_sources, tmp_path, name, **options):
    """The table after one more trigger."""
    polling.start_polling(spark, few_sources, name, made_up_feeds(str(tmp_path / "calls")), trigger={"availableNow": True}, **options).ticking.run()
    return rows_of_spark(spark.table(name))


def test_table_does_not_depend_on_batches_and_restarts(spark, few_sources, tmp_path):
    ones, threes = unique_name("poll_by_ones"), unique_name("poll_in_threes")
    for _ in range(4):
        one_by_one = stored(spark, few_sources, tmp_path, ones)
    for size in (3, 1):
        in_threes = stored(spark, few_sources, tmp_path, threes, ticks_per_batch=size)
    assert one_by_one == in_threes
    first = {r[0]: r[1:4] for r in one_by_one}
    # sources 2 and 3 share their urls: source 2 comes first, but its odd ticks fail
    assert first["u1-0"] == (0, 2, 1) and first["u1-1"] == (1, 3, 1) and first["u1--1"] == (0, 2, 0)


def test_interrupted_tick_asks_only_for_what_is_missing(spark, few_sources, tmp_path):
    fetch, calls = made_up_feeds(str(tmp_path / "calls")), tmp_path / "calls"

    def dies_half_way(requests):
        return fetch(requests).filter(F.col("source_id") < 3)

    name, now = unique_name("interrupted_poll"), {"availableNow": True}
    real = polling.store_logged
    polling.store_logged = lambda *a: 1 / 0  # the process ends between logging and storing
    try:
        with pytest.raises(Exception):
            polling.start_polling(spark, few_sources, name, dies_half_way, trigger=now).ticking.run()
    finally:
        polling.store_logged = real
    before = {f.name for f in calls.iterdir()}
    polling.start_polling(spark, few_sources, name, fetch, trigger=now).ticking.run()  # the first tick again, then the next one
    assert sorted(f.name.rsplit("-", 1)[0] for f in calls.iterdir() if f.name not in before) == ["1-1", "2-1", "3-0", "3-1"]
    assert rows_of_spark(spark.table(name)) == stored(spark, few_sources, tmp_path, unique_name("whole_poll"), ticks_per_batch=2)


def test_request_urls_once_per_interval_across_restarts(spark, sf01, tmp_path):
    sink = str(tmp_path / "sink")
    begun = time.monotonic()
    polling.poll_stream(spark, sf01, "2 seconds", ticks=3, sink=sink)
    assert time.monotonic() - begun > 2  # the third tick waits for a whole interval
    out = polling.poll_stream(spark, sf01, "1 second", ticks=1, sink=sink)
    assert_same_rows(out, duck_for(sf01), f"SELECT t.range AS tick, r.* FROM range(4) t, ({BUILD_REQUESTS_SQL}) r")


def test_only_failed_requests_are_sent_again(spark, tmp_path):
    """Made-up answers: source 1 succeeds at once, 2 at the third attempt, 3 never, 4 is refused for good."""
    tables = f"{tmp_path}/tables"
    spark.createDataFrame([(i, "s", "http://e", True) for i in (1, 2, 3, 4)], "source_id long, source string, endpoint string, active boolean").write.parquet(f"{tables}/feed_sources.parquet")
    old = [(7, 1, "http://e", 200, None, '{"status":"ok","source":"s","sortBy":"top","articles":[]}')]
    spark.createDataFrame(old, "response_id long, source_id long, request_url string, http_status int, error string, body string").write.parquet(f"{tables}/feed_responses.parquet")
    body = json.dumps({"status": "ok", "source": "s", "sortBy": "top", "articles": [dict.fromkeys(("author", "title", "description", "url", "urlToImage", "publishedAt"), "x")]})
    status = F.expr("CASE source_id WHEN 1 THEN 200 WHEN 2 THEN IF(attempt = 3, 200, 429) WHEN 3 THEN IF(attempt = 2, NULL, 500) ELSE 404 END")
    rounds = []

    def fetch(requests):
        rounds.append(requests)
        return requests.select("*", status.alias("http_status"), F.lit(f" \r\n{body}\x00").alias("body"), F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("fetched_at"))

    got = sources.fetch_into_log(spark, tables, fetch)
    assert got.columns == ["response_id", "source_id", "attempt", "request_url", "fetched_at", "received_at", "http_status", "body"]
    rows = got.orderBy("source_id", "attempt").collect()
    assert [(r.source_id, r.attempt) for r in rows] == [(1, 1), (2, 1), (2, 2), (2, 3), *[(3, n) for n in range(1, 6)], (4, 1)]
    assert sorted(r.response_id for r in rows) == list(range(8, 18)) and len(rounds) == 5
    assert rows[0].body == body and all(r.received_at >= r.fetched_at for r in rows)
    assert feeds.responses(spark, tables).count() == 11
    assert feeds.collect_feed_articles(spark, tables).count() == 10  # bodies count whatever their status
