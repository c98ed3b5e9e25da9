"""Jobs about feed sources: request URLs, retries, silent sources and ingest health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.functions.values import utc_date
from feedlake.operators import responses as R
from feedlake.operators.fetching import fetch_into
from feedlake.operators.flags import smallest_value
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, FETCH_REASONS_SQL, responses
from feedlake.schemas import FEED_RESPONSES
from feedlake.sources.http import Fetcher, http_fetcher
from feedlake.sources.tables import read_table, table_path
from feedlake.workspace import run_dir


def request_url(endpoint: Column, source: Column, sort_by: Column) -> Column:
    """``endpoint?source=S&sortBy=B`` with S and B form-encoded; B defaults to ``top``.

    The API key is never part of the URL: the fetcher adds it on the executor.
    """
    return F.concat(endpoint, F.lit("?source="), X.form_encode(source), F.lit("&sortBy="),
                    X.form_encode(F.coalesce(sort_by, F.lit("top"))))


def requests_of(sources: DataFrame) -> DataFrame:
    return sources.select("source_id", request_url(F.col("endpoint"), F.col("source"), F.col("sort_by")).alias("url"))


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request URL per active feed source."""
    return requests_of(read_table(spark, tables_dir, "feed_sources").filter(F.col("active")))


def _form_sql(c: str) -> str:
    return f"replace(replace(replace(url_encode({c}), '%20', '+'), '~', '%7E'), '%2A', '*')"


_SORT_BY_SQL = "coalesce(sort_by, 'top')"
REQUEST_URL_SQL_EXPR = f"endpoint || '?source=' || {_form_sql('source')} || '&sortBy=' || {_form_sql(_SORT_BY_SQL)}"

BUILD_REQUESTS_SQL = f"SELECT source_id, {REQUEST_URL_SQL_EXPR} FROM feed_sources WHERE active"


def build_requests_from_flags(spark: SparkSession, tables_dir: str, key: str = "source") -> DataFrame:
    """The request URL of the source named by the ``source`` setting (no row if unknown)."""
    flags = read_table(spark, tables_dir, "feed_flags")
    chosen = smallest_value(flags, key).select(F.col("value").alias("source"))
    sources = read_table(spark, tables_dir, "feed_sources")
    return requests_of(sources.join(chosen, "source", "left_semi"))


BUILD_REQUESTS_FROM_FLAGS_SQL = f"""
SELECT source_id, {REQUEST_URL_SQL_EXPR} FROM feed_sources
WHERE source = (SELECT min(value) FROM feed_flags WHERE key = 'source')"""


def refetch_failed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry requests for active sources whose latest fetch was unusable or that were never fetched."""
    raw = responses(spark, tables_dir, parse=False)
    # the latest fetch per source comes from narrow columns; only those few bodies are parsed
    newest = raw.groupBy("source_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("_n")).select(
        "source_id", F.col("_n.response_id").alias("response_id"))
    bodies = raw.join(newest.select("response_id"), "response_id", "left_semi").dropDuplicates(["response_id"])
    fetches = R.classify_bodies(bodies).select("source_id", "response_id", "fetched_at", "http_status", "valid")
    latest = fetches.groupBy("source_id").agg(
        F.max(F.struct("fetched_at", "response_id", "http_status", "valid")).alias("_l"))
    active = read_table(spark, tables_dir, "feed_sources").filter(F.col("active"))
    j = requests_of(active).join(latest, "source_id", "left")
    reason = (F.when(F.col("_l").isNull(), F.lit("never"))
              .when(F.col("_l.http_status").isNull(), F.lit("failed"))
              .when(F.col("_l.http_status") != 200, F.lit("http"))
              .when(~F.col("_l.valid"), F.lit("invalid")))
    return j.select("source_id", "url", F.col("_l.fetched_at").alias("last_fetched"),
                    reason.alias("reason")).filter(F.col("reason").isNotNull())


REFETCH_FAILED_SOURCES_SQL = "WITH " + FETCH_REASONS_SQL + f""",
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id
                          ORDER BY fetched_at DESC, response_id DESC) AS k FROM checked) WHERE k = 1),
r AS (
  SELECT s.source_id, {REQUEST_URL_SQL_EXPR} AS url, l.fetched_at AS last_fetched,
    CASE WHEN l.response_id IS NULL THEN 'never' WHEN l.http_status IS NULL THEN 'failed'
         WHEN l.http_status <> 200 THEN 'http' WHEN l.reason <> 'ok' THEN 'invalid' END AS reason
  FROM feed_sources s LEFT JOIN latest l ON s.source_id = l.source_id WHERE s.active)
SELECT * FROM r WHERE reason IS NOT NULL"""


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: fetches, failed, invalid, valid, article rows and distinct urls.

    Each body is parsed once into one row per fetch carrying its outcome and the
    array of its article urls; copies are removed on that narrow row, and a
    single aggregation over the exploded urls yields every count. It combines
    map-side, so a busy source is summed in parallel.
    """
    classified = R.classify_bodies(responses(spark, tables_dir))
    urls = F.when(F.col("valid"), F.transform(F.col("_arts"), lambda a: F.variant_get(a, "$.url", "string")))
    per_fetch = classified.select("source_id", "response_id", "reason", urls.alias("urls")).dropDuplicates(
        ["response_id"])
    # one row per article url, or one row with NULL position for a fetch without articles
    rows = per_fetch.select("source_id", "reason", F.posexplode_outer("urls").alias("pos", "url"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("source_id").agg(
        F.count(F.when(first, 1)).alias("fetches"),
        F.count(F.when(first & (F.col("reason") == "fetch_failed"), 1)).alias("failed"),
        F.count(F.when(first & ~F.col("reason").isin("fetch_failed", "ok"), 1)).alias("invalid"),
        F.count(F.when(first & (F.col("reason") == "ok"), 1)).alias("valid"),
        F.count(F.col("pos")).alias("articles"),
        F.count_distinct("url").alias("distinct_urls"),
    )


def ingest_stats_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes and article yield for every feed source, zeros for sources never fetched."""
    sources = read_table(spark, tables_dir, "feed_sources").select("source_id", "source")
    h = fetch_health(spark, tables_dir)
    j = sources.join(h, "source_id", "left")
    counts = ("fetches", "failed", "invalid", "valid", "articles", "distinct_urls")
    return j.select("source_id", "source", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


INGEST_STATS_BY_SOURCE_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
fc AS (SELECT source_id, count(*) AS fetches, count(*) FILTER (WHERE reason = 'fetch_failed') AS failed,
              count(*) FILTER (WHERE reason NOT IN ('fetch_failed', 'ok')) AS invalid,
              count(*) FILTER (WHERE reason = 'ok') AS valid FROM checked GROUP BY source_id),
ac AS (SELECT source_id, count(*) AS articles, count(DISTINCT url) AS distinct_urls FROM articles GROUP BY source_id)
SELECT s.source_id, s.source, coalesce(fetches, 0), coalesce(failed, 0), coalesce(invalid, 0), coalesce(valid, 0),
       coalesce(articles, 0), coalesce(distinct_urls, 0)
FROM feed_sources s LEFT JOIN fc USING (source_id) LEFT JOIN ac USING (source_id)"""


def silent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sources that never delivered an article row, with their fetch count."""
    sources = read_table(spark, tables_dir, "feed_sources").filter(F.col("active")).select("source_id", "source")
    h = fetch_health(spark, tables_dir)
    j = sources.join(h, "source_id", "left")
    return j.filter(F.coalesce(F.col("articles"), F.lit(0)) == 0).select(
        "source_id", "source", F.coalesce(F.col("fetches"), F.lit(0)).cast("long").alias("fetches"))


SILENT_SOURCES_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT s.source_id, s.source, (SELECT count(*) FROM checked c WHERE c.source_id = s.source_id)
FROM feed_sources s
WHERE s.active AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.source_id = s.source_id)"""


def fetch_feeds(spark: SparkSession, tables_dir: str, fetcher: Fetcher | None = None) -> DataFrame:
    """GET every active source's request URL on the executors: status, trimmed body or error."""
    requests = build_requests(spark, tables_dir).repartition(spark.sparkContext.defaultParallelism)
    return (fetcher or http_fetcher())(requests)


def fetch_feed_bodies(spark: SparkSession, tables_dir: str, folder: str | None = None, fetcher: Fetcher | None = None) -> DataFrame:
    """Fetch every active source once and store the answers as a fetch log of its own.

    It lies in ``folder`` (a fresh shared one by default) under the name that all jobs on
    fetched bodies look for, so any of them can be given that folder.
    """
    path = table_path(folder or run_dir(spark, "fetched_bodies"), "feed_responses")
    fetch_into(path, build_requests(spark, tables_dir), fetcher or http_fetcher(), attempts=1)
    return spark.read.schema(FEED_RESPONSES).parquet(path)


def fetch_into_log(spark: SparkSession, tables_dir: str, fetcher: Fetcher | None = None, attempts: int = 5,
                   log: str | None = None) -> DataFrame:
    """Fetch every active source, retry what failed, and append all attempts to the fetch log.

    A request is sent again, up to ``attempts`` times in all, when it had no answer, too many were
    sent, or the server failed. ``log`` is the folder of the log, by default the one in
    ``tables_dir``. Returns a row per attempt.
    """
    rows = fetch_into(log or table_path(tables_dir, "feed_responses"), build_requests(spark, tables_dir), fetcher or http_fetcher(), attempts)
    return rows.select("response_id", "source_id", "attempt", "request_url", "fetched_at", "received_at", "http_status", "body")


def source_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC day of fetch: fetch outcomes, article rows and urls new to the source.

    A feed that starts failing, returning invalid bodies or repeating itself shows
    up as a day with a high ``failed``/``invalid`` count or few ``new_urls``. Each
    body is parsed once into narrow copy-free per-fetch rows (outcome and url
    array), checkpointed, and both aggregations read those rows.
    """
    classified = R.classify_bodies(responses(spark, tables_dir))
    urls = F.when(F.col("valid"), F.transform(F.col("_arts"), lambda a: F.variant_get(a, "$.url", "string")))
    per_fetch = classified.select("source_id", "response_id", "fetched_at", "reason", urls.alias("urls")) \
        .dropDuplicates(["response_id"]).withColumn("day", utc_date(F.col("fetched_at"))).checkpoint(eager=True)
    counts = per_fetch.groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("reason") == "fetch_failed", 1)).alias("failed"),
        F.count(F.when(~F.col("reason").isin("fetch_failed", "ok"), 1)).alias("invalid"),
        F.count(F.when(F.col("reason") == "ok", 1)).alias("valid"),
        F.sum(F.coalesce(F.size("urls"), F.lit(0))).cast("long").alias("articles"),
    )
    firsts = per_fetch.select("source_id", "day", F.explode("urls").alias("url")).groupBy("source_id", "url").agg(
        F.min("day").alias("day"))
    new = firsts.groupBy("source_id", "day").agg(F.count(F.lit(1)).alias("new_urls"))
    return counts.join(new, ["source_id", "day"], "left").select(
        "source_id", "day", "fetches", "failed", "invalid", "valid", "articles",
        F.coalesce(F.col("new_urls"), F.lit(0)).cast("long").alias("new_urls"))


SOURCE_DAILY_HEALTH_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
c AS (SELECT source_id, CAST(fetched_at AS DATE) AS day, count(*) AS fetches,
             count(*) FILTER (WHERE reason = 'fetch_failed') AS failed,
             count(*) FILTER (WHERE reason NOT IN ('fetch_failed', 'ok')) AS invalid,
             count(*) FILTER (WHERE reason = 'ok') AS valid FROM checked GROUP BY ALL),
a AS (SELECT source_id, CAST(fetched_at AS DATE) AS day, count(*) AS articles FROM articles GROUP BY ALL),
f AS (SELECT source_id, url, min(CAST(fetched_at AS DATE)) AS day FROM articles GROUP BY ALL),
n AS (SELECT source_id, day, count(*) AS new_urls FROM f GROUP BY ALL)
SELECT c.source_id, c.day, fetches, failed, invalid, valid, coalesce(articles, 0), coalesce(new_urls, 0)
FROM c LEFT JOIN a USING (source_id, day) LEFT JOIN n USING (source_id, day)"""
