import pytest

from feedlake.plans import feeds
from conftest import assert_same_rows, duck_for

CASES = [
    ("collect_feed_articles", feeds.collect_feed_articles, feeds.COLLECT_FEED_ARTICLES_SQL),
    ("parse_responses", feeds.parse_responses, feeds.PARSE_RESPONSES_SQL),
    ("validate_responses", feeds.validate_responses, feeds.VALIDATE_RESPONSES_SQL),
    ("normalize_published_times", feeds.normalize_published_times, feeds.NORMALIZE_PUBLISHED_TIMES_SQL),
    ("summarize_responses", feeds.summarize_responses, feeds.SUMMARIZE_RESPONSES_SQL),
    ("render_links", feeds.render_links, feeds.RENDER_LINKS_SQL),
    ("render_articles", feeds.render_articles, feeds.RENDER_ARTICLES_SQL),
    ("filter_feed_titles", feeds.filter_feed_titles, feeds.FILTER_FEED_TITLES_SQL),
    ("filter_keyword", feeds.filter_keyword, feeds.FILTER_KEYWORD_SQL),
    ("filter_time_range", feeds.filter_time_range, feeds.FILTER_TIME_RANGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_sql(spark, data_root, scale, name, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck_for(tables), sql)
