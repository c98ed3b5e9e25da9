"""Jobs over the fetch log: parse, validate, flatten, filter and render feed articles.

Each job reads ``feed_responses`` from ``tables_dir`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.functions.values import parse_instant
from feedlake.operators import responses as R
from feedlake.sources.tables import read_table


def responses(spark: SparkSession, tables_dir: str, parse: bool = True) -> DataFrame:
    """The fetch log; ``parse=True`` spreads a small single-split table over all cores for parsing."""
    return read_table(spark, tables_dir, "feed_responses", spread=parse)


def feed_articles(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("response_id", "source_id"),
                  fields: Sequence[str] = ("author", "title", "description", "url", "urlToImage", "publishedAt"),
                  where=None, dedupe: bool = True):
    """Article rows of every distinct valid fetch, with only the columns asked for.

    See :func:`feedlake.operators.responses.article_rows` for ``where`` and ``dedupe``.
    """
    return R.article_rows(responses(spark, tables_dir), keep, fields, where, dedupe)


# ---------------------------------------------------------------------------
# SQL building blocks: distinct fetches, their reason code, and article rows.

FETCH_REASONS_SQL = """
fetches AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY response_id) AS copy_no
    FROM feed_responses) WHERE copy_no = 1
),
checked AS (
  SELECT *,
    CASE
      WHEN body IS NULL THEN 'fetch_failed'
      WHEN NOT json_valid(body) THEN 'not_json'
      WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(body, '$.status'), '') <> 'VARCHAR'
        OR coalesce(json_type(body, '$.source'), '') <> 'VARCHAR'
        OR coalesce(json_type(body, '$.sortBy'), '') <> 'VARCHAR'
        OR coalesce(json_type(body, '$.articles'), '') <> 'ARRAY' THEN 'bad_envelope'
      WHEN len(list_filter(json_extract(body, '$.articles[*]'), lambda a: NOT (
             coalesce(json_type(a, '$.author') = 'VARCHAR', false)
         AND coalesce(json_type(a, '$.title') = 'VARCHAR', false)
         AND coalesce(json_type(a, '$.description') = 'VARCHAR', false)
         AND coalesce(json_type(a, '$.url') = 'VARCHAR', false)
         AND coalesce(json_type(a, '$.urlToImage') = 'VARCHAR', false)
         AND coalesce(json_type(a, '$.publishedAt') = 'VARCHAR', false)))) > 0 THEN 'bad_article'
      ELSE 'ok'
    END AS reason
  FROM fetches
)"""

ARTICLE_ROWS_SQL = FETCH_REASONS_SQL + """,
exploded AS (
  SELECT response_id, source_id, fetched_at, arr, unnest(range(len(arr))) AS pos
  FROM (SELECT *, json_extract(body, '$.articles[*]') AS arr FROM checked WHERE reason = 'ok')
),
articles AS (
  SELECT response_id, source_id, fetched_at, CAST(pos AS INTEGER) AS position,
    json_extract_string(arr[pos + 1], '$.author') AS author,
    json_extract_string(arr[pos + 1], '$.title') AS title,
    json_extract_string(arr[pos + 1], '$.description') AS description,
    json_extract_string(arr[pos + 1], '$.url') AS url,
    json_extract_string(arr[pos + 1], '$.urlToImage') AS urlToImage,
    json_extract_string(arr[pos + 1], '$.publishedAt') AS publishedAt
  FROM exploded
)"""

# The strict-ISO rule of normalize_published_times, in DuckDB.
PUBLISHED_TS_SQL_EXPR = """CASE WHEN regexp_full_match(publishedAt,
  '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})')
  THEN CAST(try_cast(publishedAt AS TIMESTAMPTZ) AS TIMESTAMPTZ) END"""


# ---------------------------------------------------------------------------

def collect_feed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parse each distinct fetch and flatten valid bodies into article rows."""
    return feed_articles(spark, tables_dir)


COLLECT_FEED_ARTICLES_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT response_id, source_id, position, author, title, description, url, urlToImage, publishedAt
FROM articles"""


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed response per fetch, with the fixed sentinel for bodies that fail."""
    return R.parse_responses(responses(spark, tables_dir))


PARSE_RESPONSES_SQL = "WITH " + FETCH_REASONS_SQL + """
SELECT response_id,
  CASE WHEN reason = 'ok' THEN json_extract_string(body, '$.status') ELSE 'Deserialization failure' END,
  CASE WHEN reason = 'ok' THEN json_extract_string(body, '$.source') ELSE '' END,
  CASE WHEN reason = 'ok' THEN json_extract_string(body, '$.sortBy') ELSE '' END,
  CASE WHEN reason = 'ok' THEN CAST(json_array_length(body, '$.articles') AS INTEGER) ELSE 0 END,
  reason = 'ok'
FROM checked"""


def validate_responses(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One reason code per fetch; non-``ok`` fetches are written to a quarantine folder.

    The quarantine keeps the whole raw row (body included) next to its reason so the
    bad bodies can be inspected or replayed; pass ``quarantine_path`` to choose where.
    """
    from feedlake.operators.tables import write_quarantine

    raw = responses(spark, tables_dir)
    # parse once into the narrow report; the quarantine then re-reads only the bad rows' raw columns
    report = R.classify_bodies(raw).select("response_id", "source_id", "reason").dropDuplicates(
        ["response_id"]).checkpoint(eager=True)
    bad = report.filter(F.col("reason") != "ok").select("response_id", "reason")
    raw_cols = ["response_id", "source_id", "request_url", "fetched_at", "received_at", "http_status", "error", "body"]
    # join first (the bad ids are a small, measured set that adaptive execution can broadcast), then drop copies
    rows = raw.select(*raw_cols).join(bad, "response_id").dropDuplicates(["response_id"])
    write_quarantine(spark, rows, quarantine_path, "response_quarantine")
    return report


VALIDATE_RESPONSES_SQL = "WITH " + FETCH_REASONS_SQL + "\nSELECT response_id, source_id, reason FROM checked"


def normalize_published_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's publication text as a UTC timestamp (NULL unless strict ISO-8601)."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("publishedAt",))
    return arts.select("response_id", "position", "publishedAt",
                       parse_instant(F.col("publishedAt")).alias("published_ts"))


NORMALIZE_PUBLISHED_TIMES_SQL = "WITH " + ARTICLE_ROWS_SQL + f"""
SELECT response_id, position, publishedAt, {PUBLISHED_TS_SQL_EXPR} AS published_ts FROM articles"""


def summarize_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short text block per fetch: status, source and the titles of its articles."""
    c = R.classify_bodies(responses(spark, tables_dir))
    valid = F.col("valid")
    titles = F.when(valid, F.transform(F.col("_arts"), lambda a: F.variant_get(a, "$.title", "string")))
    status = F.when(valid, F.variant_get(F.col("_v"), "$.status", "string")).otherwise(F.lit(R.SENTINEL_STATUS))
    source = F.when(valid, F.variant_get(F.col("_v"), "$.source", "string")).otherwise(F.lit(""))
    return c.select("response_id", X.response_block(status, source, titles).alias("summary")).dropDuplicates(
        ["response_id"])


SUMMARIZE_RESPONSES_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT c.response_id,
  'Response:' || chr(10) || '  Status: ' ||
  CASE WHEN c.reason = 'ok' THEN json_extract_string(c.body, '$.status') ELSE 'Deserialization failure' END
  || chr(10) || '  Source: ' || CASE WHEN c.reason = 'ok' THEN json_extract_string(c.body, '$.source') ELSE '' END
  || chr(10) || '  Articles: ' || coalesce((SELECT string_agg(a.title, ', ' ORDER BY a.position)
                                        FROM articles a WHERE a.response_id = c.response_id), '')
FROM checked c"""


def render_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article as an HTML link, verbatim and HTML-escaped."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title", "url"))
    return arts.select("response_id", "position", X.link(F.col("url"), F.col("title")).alias("link"),
                       X.safe_link(F.col("url"), F.col("title")).alias("safe_link"))


def html_sql(c: str) -> str:
    return (f"replace(replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#39;')")


RENDER_LINKS_SQL = "WITH " + ARTICLE_ROWS_SQL + f"""
SELECT response_id, position, '<a href=' || url || '>' || title || '</a>',
  '<a href="' || {html_sql('url')} || '">' || {html_sql('title')} || '</a>'
FROM articles"""


def render_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article as the labelled text block of the feed printer."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",),
                         fields=("title", "author", "publishedAt", "url", "description"))
    return arts.select("response_id", "position", X.article_block(
        F.col("title"), F.col("author"), F.col("publishedAt"), F.col("url"), F.col("description")).alias("rendered"))


ARTICLE_BLOCK_SQL_EXPR = """'Article:' || chr(10) || '  Title: ' || title || chr(10) || '  Author: ' || author
  || chr(10) || '  Date: ' || publishedAt || chr(10) || '  URL: ' || url || chr(10) || '  Description: ' || description"""

RENDER_ARTICLES_SQL = "WITH " + ARTICLE_ROWS_SQL + f"""
SELECT response_id, position, {ARTICLE_BLOCK_SQL_EXPR} FROM articles"""


def filter_feed_titles(spark: SparkSession, tables_dir: str, keyword: str = "health") -> DataFrame:
    """Title and description of articles whose title contains ``keyword``."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title", "description"),
                         where=X.contains(F.col("title"), keyword))
    return arts.select("response_id", "position", "title", "description")


FILTER_FEED_TITLES_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT response_id, position, title, description FROM articles WHERE contains(title, 'health')"""


def filter_keyword(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = ("health", "bear")) -> DataFrame:
    """Articles whose title or description contains any of ``keywords``."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title", "description"),
                         where=X.mentions_any(list(keywords)))
    return arts.select("response_id", "position", "title", "description")


FILTER_KEYWORD_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT response_id, position, title, description FROM articles
WHERE coalesce(contains(title, 'health'), false) OR coalesce(contains(description, 'health'), false)
   OR coalesce(contains(title, 'bear'), false) OR coalesce(contains(description, 'bear'), false)"""


def filter_time_range(spark: SparkSession, tables_dir: str, start: str = "2026-03-01T00:00:00Z",
                      end: str = "2026-03-08T00:00:00Z") -> DataFrame:
    """Articles published in ``[start, end)``; unreadable publication times never pass."""
    ts = parse_instant(F.col("publishedAt"))
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title", "publishedAt"),
                         where=(ts >= lo) & (ts < hi))
    return arts.select("response_id", "position", ts.alias("published_ts"), "title")


FILTER_TIME_RANGE_SQL = "WITH " + ARTICLE_ROWS_SQL + f""",
t AS (SELECT response_id, position, {PUBLISHED_TS_SQL_EXPR} AS published_ts, title FROM articles)
SELECT * FROM t WHERE published_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
                  AND published_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'"""


def keyword_links(bodies: DataFrame, keyword: str, id_field: str = "id") -> DataFrame:
    """Which articles in these feed bodies mention ``keyword``, as HTML links.

    ``bodies`` holds ``response_id`` and ``body``. Bodies are parsed strictly and
    flattened; each article's own ``id_field`` (an extra field the strict parse
    otherwise ignores) identifies it in the result ``id, link``.
    """
    c = R.classify_bodies(bodies.select("response_id", "body"))
    exploded = c.filter(F.col("valid")).select(F.explode(F.col("_arts")).alias("_a"))
    arts = exploded.select(
        F.try_variant_get(F.col("_a"), f"$.{id_field}", "bigint").alias("id"),
        *[F.variant_get(F.col("_a"), f"$.{f}", "string").alias(f) for f in ("title", "description", "url")],
    )
    return arts.filter(X.mentions(keyword)).select("id", X.link(F.col("url"), F.col("title")).alias("link"))
