"""What strict parsing and slow polling lose: articles in rejected bodies, and gaps between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.functions.values import utc_date
from feedlake.operators import responses as R
from feedlake.operators.tables import write_quarantine
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, responses
from feedlake.schemas import FEED_ARTICLE_FIELDS


def salvage_rejected_articles(spark: SparkSession, tables_dir: str, incomplete_path: str | None = None) -> DataFrame:
    """Complete articles of bodies that are rejected only because of other articles in them.

    An article is taken when no accepted body holds its url; per url, the first in fetch order.
    Incomplete ones are written to ``incomplete_path`` (a fresh shared folder by default) with the
    fields they lack.
    """
    parsed = R.classify_bodies(responses(spark, tables_dir)).filter(F.col("reason").isin("ok", "bad_article"))
    # Every element is checked on its own. Accepted bodies only give their urls, so one written table can hold both.
    elements = parsed.select("response_id", "source_id", "fetched_at", "valid", F.posexplode("_arts").alias("position", "a"))
    lacking = F.filter(F.array(*[F.when(~J.is_json_string(F.col("a"), f"$.{f}"), F.lit(f)) for f in FEED_ARTICLE_FIELDS]), lambda f: f.isNotNull())
    fields = [F.when((~F.col("valid") if f != "url" else F.lit(True)) & J.is_json_string(F.col("a"), f"$.{f}"), F.try_variant_get("a", f"$.{f}", "string")).alias(f)
              for f in FEED_ARTICLE_FIELDS]
    whole = F.when(F.col("valid"), F.array().cast("array<string>")).otherwise(lacking)
    rows = elements.select("response_id", "source_id", "fetched_at", "valid", "position", *fields, whole.alias("lacks")).checkpoint(eager=True)
    damaged = rows.filter(~F.col("valid"))
    write_quarantine(spark, damaged.filter(F.size("lacks") > 0).dropDuplicates(["response_id", "position"]).drop("valid"), incomplete_path, "incomplete_articles")
    others = [f for f in FEED_ARTICLE_FIELDS if f != "url"]
    first = damaged.filter(F.size("lacks") == 0).groupBy("url").agg(
        F.min(F.struct("fetched_at", "response_id", "position", "source_id", *others)).alias("r"))
    # The accepted urls are narrowed to the few that could be salvaged before any of them is shuffled.
    known = rows.filter("valid").select("url").join(first.select("url"), "url", "left_semi")
    return first.join(known, "url", "left_anti").select("url", "r.response_id", "r.source_id", "r.position", *[f"r.{f}" for f in others]).select(
        "url", "response_id", "source_id", "position", "author", "title", "description", "urlToImage", "publishedAt")


SALVAGE_REJECTED_ARTICLES_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
parts AS (SELECT response_id, source_id, fetched_at, arr, unnest(range(len(arr))) AS pos
          FROM (SELECT *, json_extract(body, '$.articles[*]') AS arr FROM checked WHERE reason = 'bad_article')),
elements AS (SELECT response_id, source_id, fetched_at, CAST(pos AS INTEGER) AS position, arr[pos + 1] AS a FROM parts),
complete AS (
  SELECT json_extract_string(a, '$.url') AS url, response_id, source_id, position, json_extract_string(a, '$.author') AS author,
    json_extract_string(a, '$.title') AS title, json_extract_string(a, '$.description') AS description,
    json_extract_string(a, '$.urlToImage') AS urlToImage, json_extract_string(a, '$.publishedAt') AS publishedAt, fetched_at
  FROM elements WHERE json_type(a, '$.author') = 'VARCHAR' AND json_type(a, '$.title') = 'VARCHAR' AND json_type(a, '$.description') = 'VARCHAR'
    AND json_type(a, '$.url') = 'VARCHAR' AND json_type(a, '$.urlToImage') = 'VARCHAR' AND json_type(a, '$.publishedAt') = 'VARCHAR')
SELECT * EXCLUDE (fetched_at, k) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id, position) AS k FROM complete)
WHERE k = 1 AND url NOT IN (SELECT url FROM articles)"""


def possible_missed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fetches of a source that share no url, so articles between them may be lost.

    Only fetches with articles count. They are put in order within days of a source; the last one
    of the day before closes the gap between days, so a busy source is never sorted whole.
    """
    parsed = R.classify_bodies(responses(spark, tables_dir)).filter(F.col("n_articles") > 0)
    urls = F.transform("_arts", lambda a: F.variant_get(a, "$.url", "string"))
    fetches = parsed.select("source_id", "response_id", "fetched_at", urls.alias("urls")).dropDuplicates(["response_id"]).withColumn(
        "day", utc_date(F.col("fetched_at"))).checkpoint(eager=True)
    order = ["fetched_at", "response_id"]
    last = fetches.groupBy("source_id", "day").agg(F.max(F.struct(*order, "urls")).alias("last"))
    before = last.select("source_id", "day", F.lag("last").over(Window.partitionBy("source_id").orderBy("day")).alias("day_before"))
    previous = F.lag(F.struct(*order, "urls")).over(Window.partitionBy("source_id", "day").orderBy(*order))
    pairs = fetches.withColumn("p", previous).join(before, ["source_id", "day"]).withColumn("p", F.coalesce("p", "day_before"))
    return pairs.filter(~F.arrays_overlap("urls", "p.urls")).select(
        "source_id", "response_id", F.col("p.response_id").alias("previous_id"), F.col("p.fetched_at").alias("gap_start"), F.col("fetched_at").alias("gap_end"))


POSSIBLE_MISSED_ARTICLES_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
f AS (SELECT source_id, response_id, fetched_at, list(url) AS urls FROM articles GROUP BY ALL),
p AS (SELECT *, lag(response_id) OVER w AS previous_id, lag(fetched_at) OVER w AS gap_start, lag(urls) OVER w AS before
      FROM f WINDOW w AS (PARTITION BY source_id ORDER BY fetched_at, response_id))
SELECT source_id, response_id, previous_id, gap_start, fetched_at FROM p WHERE previous_id IS NOT NULL AND NOT list_has_any(urls, before)"""
