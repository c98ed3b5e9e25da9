"""Salvaged articles, missed articles, link pages, ranked search and settings as of a time."""

import datetime as dt
import json
import math
import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from feedlake.operators import flags
from feedlake.plans import feeds, gaps, pages, search, settings, tables

FIELDS = ("author", "title", "description", "url", "urlToImage", "publishedAt")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(gaps.salvage_rejected_articles, gaps.SALVAGE_REJECTED_ARTICLES_SQL),
                                     (gaps.possible_missed_articles, gaps.POSSIBLE_MISSED_ARTICLES_SQL),
                                     (pages.publish_link_pages, pages.PUBLISH_LINK_PAGES_SQL),
                                     (settings.filter_by_flag_as_of, settings.FILTER_BY_FLAG_AS_OF_SQL)])
def test_jobs_match_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def body(urls, **changes):
    arts = [dict.fromkeys(FIELDS, "x") | {"url": u} for u in urls]
    return json.dumps({"status": "ok", "source": "s", "sortBy": "top", "articles": arts + ([changes] if changes else [])})


@pytest.fixture
def log(spark, tmp_path):
    """Made-up fetches: ``(response_id, source_id, second, body)``."""
    def write(rows):
        at = dt.datetime(2026, 3, 1, 23, 59, 50, tzinfo=dt.timezone.utc)
        spark.createDataFrame([(i, s, at + dt.timedelta(seconds=t), b) for i, s, t, b in rows], "response_id long, source_id long, fetched_at timestamp, body string").write.parquet(
            f"{tmp_path}/feed_responses.parquet")
        return str(tmp_path)
    return write


def test_salvaged_and_stored_urls_cover_every_complete_article(spark, log, tmp_path):
    folder = log([(1, 1, 0, body(["a", "b"])), (2, 1, 1, body(["b", "c", "c"], url="d", title=5)), (3, 2, 0, body(["c", "e"], url="e")),
                  (3, 2, 0, body(["c", "e"], url="e")), (4, 2, 3, body(["f"])[:-1]), (5, 2, 3, f"[{body(['g'])}]")])
    got = gaps.salvage_rejected_articles(spark, folder, f"{tmp_path}/incomplete").collect()
    assert {(r.url, r.response_id, r.position) for r in got} == {("c", 3, 0), ("e", 3, 1)}
    stored = {r.url for r in tables.append_new(spark, folder).collect()}
    assert stored == {"a", "b"}  # no url is both salvaged and stored, and together they are all
    lacking = {(r.response_id, r.position): set(r.lacks) for r in spark.read.parquet(f"{tmp_path}/incomplete").collect()}
    assert lacking == {(2, 3): {"author", "title", "description", "urlToImage", "publishedAt"}, (3, 2): set(FIELDS) - {"url"}}


def test_gaps_pass_over_failed_and_empty_fetches_and_midnight(spark, log):
    folder = log([(1, 1, 0, body(["a", "b"])), (2, 1, 5, None), (3, 1, 6, body([])), (4, 1, 15, body(["b", "c"])), (5, 1, 16, "{"), (6, 1, 17, body(["d"])),
                  (7, 2, 1, body(["a"])), (8, 2, 2, body(["z"])), (9, 1, 17, body(["d", "e"]))])
    assert {(r.response_id, r.previous_id) for r in gaps.possible_missed_articles(spark, folder).collect()} == {(6, 4), (8, 7)}


def test_every_page_is_a_file(spark, sf01, tmp_path):
    rows = pages.publish_link_pages(spark, sf01, size=3, folder=f"{tmp_path}/out").collect()
    assert len(rows) > 10
    for r in rows:
        folder = f"{tmp_path}/out/day={r.day}/page={r.page}"
        files = [f for f in os.listdir(folder) if f.endswith(".txt")]
        assert len(files) == 1
        with open(f"{folder}/{files[0]}", encoding="utf-8", newline="") as file:
            assert file.read() == r.html


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_scores(spark, data_root, scale):
    def words(text):
        return re.findall(r"[^\W_]+", "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFKC", text).lower()))

    folder, phrases = f"{data_root}/{scale}", ["health budget", "the of health the", "Café", "nothingholdsthis", ""]
    records = {r["id"]: (r["title"], Counter(words(f"{r['title'] or ''} {r['description'] or ''}"))) for r in pq.read_table(f"{folder}/stored_articles.parquet").to_pylist()}
    mean = sum(c.total() for _, c in records.values()) / len(records)
    want = []
    for phrase in phrases:
        scores = {}
        for word in sorted(set(words(phrase))):
            n = sum(word in c for _, c in records.values())
            for i, (_, c) in records.items():
                if c[word]:
                    scores[i] = scores.get(i, 0) + math.log(1 + (len(records) - n + 0.5) / (n + 0.5)) * c[word] * 2.2 / (c[word] + 0.3 + 0.9 * c.total() / mean)
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:10]
        want += [(phrase, k, i, records[i][0], pytest.approx(-s, abs=1.5e-6)) for k, (s, i) in enumerate(best, 1)]
    got = search.search_stored_articles(spark, folder, phrases)
    assert [(r.phrase, r.rank, r.id, r.title, r.score) for r in sorted(got.collect(), key=lambda r: (phrases.index(r.phrase), r.rank))] == want


def test_long_settings_history(spark):
    """10,001 changes, some at the same moment; the value in force is that of the last one."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    changes = [(i, "k", None if i % 10 == 3 else str(i), start + dt.timedelta(minutes=i // 2)) for i in range(10_001)]
    updates = spark.createDataFrame(changes, "change_id long, key string, value string, updated_at timestamp")
    stored = spark.createDataFrame([("k", "b", start), ("k", "a", start), ("K", "0", start)], "key string, value string, set_at timestamp")
    asked = [(n, start + dt.timedelta(seconds=s)) for n, s in enumerate([-90_000, -1, 0, 59, 60, 119, 3600, 7230, 10**6])]
    rows = flags.in_force(spark.createDataFrame(asked, "n int, fetched_at timestamp"), stored, updates, "k", "value").collect()
    want = {n: next((v for _, _, v, at in reversed(changes) if at <= t), "a") for n, t in asked}
    assert len(rows) == len(asked) and {r.n: r.value for r in rows} == want
