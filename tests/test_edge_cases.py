"""Edge cases on small rows built here (all made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.functions.values import parse_instant
from feedlake.operators import flags as FL
from feedlake.operators import responses as R
from feedlake.plans import settings as ST
from feedlake.plans import store as S

ARTICLE = {"author": "Desk", "title": "Clinic opens", "description": "A health centre opens.",
           "url": "https://example.com/a/1", "urlToImage": "https://example.com/i/1",
           "publishedAt": "2024-01-02T03:04:05Z"}


def body(**changes):
    b = {"status": "ok", "source": "src0", "sortBy": "top", "articles": [dict(ARTICLE)]}
    b.update(changes)
    return json.dumps(b)


CASES = [  # (body, reason, article rows)
    (body(), "ok", 1),
    (body(articles=[]), "ok", 0),
    (body(status="error"), "ok", 1),
    (body(totalResults=5), "ok", 1),
    (body(articles=[dict(ARTICLE), {**ARTICLE, "author": None}]), "bad_article", 0),
    (body(articles=[dict(ARTICLE), {k: v for k, v in ARTICLE.items() if k != "author"}]), "bad_article", 0),
    (body(articles=[{**ARTICLE, "title": 5}]), "bad_article", 0),
    (body(articles=[None]), "bad_article", 0),
    (body(articles=[{**ARTICLE, "source": {"id": "x"}, "content": "more"}]), "ok", 1),
    (json.dumps({"status": "ok", "source": "s", "sortBy": "top"}), "bad_envelope", 0),
    (body(articles={"a": 1}), "bad_envelope", 0),
    (body(source=None), "bad_envelope", 0),
    ("[" + body() + "]", "not_object", 0),
    ('"just text"', "not_object", 0),
    (body()[:-5], "not_json", 0),
    (body() + " trailing", "not_json", 0),
    (body() + body(), "not_json", 0),
    ("", "not_json", 0),
    ("<html><body>busy</body></html>", "not_json", 0),
    ("  \r\n" + body() + "\r\n  ", "ok", 1),
    (None, "fetch_failed", 0),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, 1, b) for i, (b, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "response_id long, source_id long, body string")
    reasons = {r.response_id: r.reason for r in R.response_reasons(df).collect()}
    counts = {}
    for r in R.article_rows(df).collect():
        counts[r.response_id] = counts.get(r.response_id, 0) + 1
    return reasons, counts, df


@pytest.mark.parametrize("i", range(len(CASES)))
def test_strict_parse(classified, i):
    reasons, counts, _ = classified
    _, reason, n = CASES[i]
    assert reasons[i] == reason
    assert counts.get(i, 0) == n


def test_sentinel_and_decoded_values(spark, classified):
    _, _, df = classified
    parsed = {r.response_id: r for r in R.parse_responses(df).collect()}
    bad = parsed[4]
    assert (bad.status, bad.source, bad.sortBy, bad.n_articles, bad.valid) == ("Deserialization failure", "", "", 0, False)
    assert parsed[2].status == "error" and parsed[2].valid
    art = R.article_rows(df.filter("response_id = 0")).first()
    assert art.title == "Clinic opens" and art.position == 0


KEYWORD_ROWS = [  # title, description, filter_title keeps, filter_keyword keeps
    ("A bear naps", "Quiet day", True, True),
    ("Heat wave", "It is unbearable", False, True),
    ("Bears win", "Final score", False, False),
    (None, "One bear seen", False, True),
    (None, None, False, False),
]


def test_keyword_rules(spark):
    df = spark.createDataFrame([(i, t, d) for i, (t, d, _, _) in enumerate(KEYWORD_ROWS)],
                               "i int, title string, description string")
    by_title = {r.i for r in df.filter(X.contains(F.col("title"), "bear")).collect()}
    by_either = {r.i for r in df.filter(X.mentions("bear")).collect()}
    assert by_title == {i for i, row in enumerate(KEYWORD_ROWS) if row[2]}
    assert by_either == {i for i, row in enumerate(KEYWORD_ROWS) if row[3]}
    assert df.filter(X.mentions_any([])).count() == 0
    assert df.filter(X.mentions("")).count() == 4  # the empty keyword matches any non-null text


def test_instants(spark):
    vals = ["2024-01-02T03:04:05Z", "2024-01-02T03:04:05.123456Z", "2024-01-02T03:04:05+02:00",
            "2024-01-02 03:04:05Z", "2024-01-02T03:04:05", "", "unknown", " 2024-01-02T03:04:05Z",
            "2024-02-30T00:00:00Z", "2024-01-02T03:04:05.1234567Z"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "p string")
           .select(parse_instant(F.col("p")).cast("string")).collect()]
    assert got[:3] == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.123456", "2024-01-02 01:04:05"]
    assert got[3:] == [None] * 7


def test_missing_settings_are_seeded(spark, tmp_path):
    path = str(tmp_path / "flags")
    first = ST.open_settings(spark, path).collect()
    assert [(r.key, r.value) for r in first] == [("filterString", "health")]
    assert [(r.key, r.value) for r in ST.open_settings(spark, path).collect()] == [("filterString", "health")]


def test_setting_without_keyword_passes_everything(spark):
    flags = spark.createDataFrame([("FilterString", "bear", None), ("filterString ", "x", None),
                                   ("filterString", None, None)], "key string, value string, set_at timestamp")
    assert FL.lookup_value(flags, "filterString") is None


def test_new_by_url_sequence(spark):
    # keys a, b, a then b, c then b, c: 2, 3 and 3 stored rows
    stored = spark.createDataFrame([], "url string, n long")
    stored_rows = []
    for batch_no, keys in enumerate([["a", "b", "a"], ["b", "c"], ["b", "c"]]):
        rows = spark.createDataFrame([(k, batch_no, i) for i, k in enumerate(keys)], "url string, n long, i long")
        fresh = S.new_by_url(rows, stored, ["n", "i"]).collect()
        stored_rows += [(r.url, r.n) for r in fresh]
        stored = spark.createDataFrame(stored_rows, "url string, n long")
        assert len(stored_rows) == [2, 3, 3][batch_no]
    assert sorted(stored_rows) == [("a", 0), ("b", 0), ("c", 1)]


def test_html_escaping(spark):
    df = spark.createDataFrame([("<b>&'\"</b>", "https://x/?a=1&b=2")], "title string, url string")
    r = df.select(X.link(F.col("url"), F.col("title")).alias("l"), X.safe_link(F.col("url"), F.col("title")).alias("s")).first()
    assert r.l == "<a href=https://x/?a=1&b=2><b>&'\"</b></a>"
    assert r.s == '<a href="https://x/?a=1&amp;b=2">&lt;b&gt;&amp;&#39;&quot;&lt;/b&gt;</a>'


def test_form_encoding(spark):
    df = spark.createDataFrame([("Tonfenmere Herald ", "a~b*c/é")], "s string, t string")
    r = df.select(X.form_encode(F.col("s")).alias("s"), X.form_encode(F.col("t")).alias("t")).first()
    assert r.s == "Tonfenmere+Herald+" and r.t == "a%7Eb*c%2F%C3%A9"
