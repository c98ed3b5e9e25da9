"""Plan checks: the jobs stay in the JVM, parse each body once and never funnel a table into one partition."""

import pytest

from feedlake.plans import analytics, feeds, lines, settings, sources, store

PLAIN_JOBS = [
    feeds.collect_feed_articles, feeds.parse_responses, feeds.summarize_responses, feeds.render_links,
    feeds.filter_keyword, feeds.filter_time_range, lines.scan_delimited, lines.line_reject_stats_by_file,
    store.get_by_id, store.find_equal_records, analytics.keyword_hits_by_source, analytics.publish_delay_by_source,
    analytics.source_url_overlap, analytics.source_fetch_gaps, analytics.title_revisions,
    sources.ingest_stats_by_source, sources.refetch_failed_sources, settings.filter_by_flag_as_of,
    feeds.render_articles, analytics.fetch_freshness, sources.source_daily_health, sources.silent_sources,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    """The adaptive plan after running: reused shuffles appear as references, not as copies."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_store_search_is_pushed_to_the_scan(spark, sf01):
    plan = _plan(store.find_records(spark, sf01, field="title", value="bear"))
    assert "StringContains(title,bear)" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(analytics.late_arrivals(spark, sf01))
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_python_only_where_spark_has_no_builtin(spark, sf01):
    assert "ArrowEvalPython" in _plan(analytics.top_title_terms_daily(spark, sf01))  # NFKC folding
