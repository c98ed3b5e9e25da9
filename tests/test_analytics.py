import math
import re
import unicodedata

import pytest

from feedlake.plans import analytics as A
from feedlake.plans import settings as ST
from feedlake.plans import sources as SO
from feedlake.plans.feeds import COLLECT_FEED_ARTICLES_SQL, NORMALIZE_PUBLISHED_TIMES_SQL
from conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("keyword_hits_by_source", A.keyword_hits_by_source, A.KEYWORD_HITS_BY_SOURCE_SQL),
    ("publish_delay_by_source", A.publish_delay_by_source, A.PUBLISH_DELAY_BY_SOURCE_SQL),
    ("daily_published_by_source", A.daily_published_by_source, A.DAILY_PUBLISHED_BY_SOURCE_SQL),
    ("top_authors_by_source", A.top_authors_by_source, A.TOP_AUTHORS_BY_SOURCE_SQL),
    ("fetch_freshness", A.fetch_freshness, A.FETCH_FRESHNESS_SQL),
    ("source_url_overlap", A.source_url_overlap, A.SOURCE_URL_OVERLAP_SQL),
    ("late_arrivals", A.late_arrivals, A.LATE_ARRIVALS_SQL),
    ("source_fetch_gaps", A.source_fetch_gaps, A.SOURCE_FETCH_GAPS_SQL),
    ("article_lifetime_in_feed", A.article_lifetime_in_feed, A.ARTICLE_LIFETIME_IN_FEED_SQL),
    ("title_revisions", A.title_revisions, A.TITLE_REVISIONS_SQL),
    ("build_requests", SO.build_requests, SO.BUILD_REQUESTS_SQL),
    ("build_requests_from_flags", SO.build_requests_from_flags, SO.BUILD_REQUESTS_FROM_FLAGS_SQL),
    ("refetch_failed_sources", SO.refetch_failed_sources, SO.REFETCH_FAILED_SOURCES_SQL),
    ("ingest_stats_by_source", SO.ingest_stats_by_source, SO.INGEST_STATS_BY_SOURCE_SQL),
    ("silent_sources", SO.silent_sources, SO.SILENT_SOURCES_SQL),
    ("source_daily_health", SO.source_daily_health, SO.SOURCE_DAILY_HEALTH_SQL),
    ("seed_flags", ST.seed_flags, ST.SEED_FLAGS_SQL),
    ("get_flag", ST.get_flag, ST.GET_FLAG_SQL),
    ("set_flag", ST.set_flag, ST.SET_FLAG_SQL),
    ("filter_by_flag", ST.filter_by_flag, ST.FILTER_BY_FLAG_SQL),
    ("filter_by_flag_as_of", ST.filter_by_flag_as_of, ST.FILTER_BY_FLAG_AS_OF_SQL),
    ("store_filtered_articles", ST.store_filtered_articles, ST.STORE_FILTERED_ARTICLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, scale, name, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck_for(tables), sql)


def _articles(tables):
    con = duck_for(tables)
    cols = ["response_id", "source_id", "position", "author", "title", "description", "url", "urlToImage",
            "publishedAt"]
    return [dict(zip(cols, r)) for r in con.execute(COLLECT_FEED_ARTICLES_SQL).fetchall()], con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_error(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows, _ = _articles(tables)
    exact = {}
    for r in rows:
        exact.setdefault(r["source_id"], set()).add(r["url"])
    got = {r.source_id: r.approx_urls for r in A.approx_distinct_urls_by_source(spark, tables).collect()}
    assert set(got) == set(exact)
    for s, urls in exact.items():
        assert 0 <= got[s] and abs(got[s] - len(urls)) <= 0.05 * len(urls)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_error(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duck_for(tables)
    ages = {}
    sql = "WITH x AS (" + NORMALIZE_PUBLISHED_TIMES_SQL + ") SELECT r.source_id, (epoch_us(r.fetched_at) - " \
          "epoch_us(x.published_ts)) / 1e6 FROM x JOIN (SELECT DISTINCT response_id, source_id, fetched_at " \
          "FROM feed_responses) r USING (response_id) WHERE x.published_ts IS NOT NULL"
    for s, a in con.execute(sql).fetchall():
        ages.setdefault(s, []).append(a)
    got = {r.source_id: r for r in A.approx_article_age_quantiles(spark, tables).collect()}
    assert set(got) == set(ages)
    for s, vals in ages.items():
        vals.sort()
        n = len(vals)
        assert got[s].n == n
        for q, est in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - est) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_guarantee(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows, _ = _articles(tables)
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r["author"]] = counts.get(r["author"], 0) + 1
    s = 0.01
    got = {r.author: r.approx_count for r in A.heavy_hitter_authors(spark, tables, s).collect()}
    for a, c in counts.items():
        if c >= s * n:
            assert a in got
        if c < s * n / 2:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= s * n / 2


def _words(title, min_length):
    t = unicodedata.normalize("NFKC", title).lower()
    ws = set(re.findall(r"[^\W_]+", t))
    out = set()
    for w in ws:  # keep runs of letters and decimal digits only
        for part in re.split(r"[^\w]|_", w):
            run = "".join(ch if (unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd")
                          else " " for ch in part)
            out.update(x for x in run.split() if len(x) >= min_length)
    return out


def test_top_title_terms_brute_force(spark, sf01):
    con = duck_for(sf01)
    from feedlake.plans.feeds import ARTICLE_ROWS_SQL
    firsts = con.execute("WITH " + ARTICLE_ROWS_SQL + """
      SELECT CAST(fetched_at AS DATE), title FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY
      fetched_at, response_id, position) AS k FROM articles) WHERE k = 1""").fetchall()
    counts = {}
    for day, title in firsts:
        for w in _words(title, 4):
            counts[(day, w)] = counts.get((day, w), 0) + 1
    want = []
    for day in {d for d, _ in counts}:
        ranked = sorted(((-c, w) for (d, w), c in counts.items() if d == day))[:10]
        want += [(day, i + 1, w, -c) for i, (c, w) in enumerate(ranked)]
    got = [tuple(r) for r in A.top_title_terms_daily(spark, sf01).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in (
    "daily_published_by_source", "source_fetch_gaps", "source_daily_health")], ids=lambda c: str(c)[:30])
def test_utc_days_do_not_follow_session_time_zone(spark, sf01, name, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = rows_of_spark(job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == rows_of_duck(duck_for(sf01), sql)
