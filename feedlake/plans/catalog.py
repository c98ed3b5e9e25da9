"""One catalog over fetched feeds, delivered lines and the keyed store, and the counts behind a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.values import parse_instant, utc_date
from feedlake.operators import delimited as D
from feedlake.operators import tables as T
from feedlake.plans.analytics import WINNERS_SQL
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, PUBLISHED_TS_SQL_EXPR, feed_articles
from feedlake.plans.lines import PARSED_LINES_SQL, lines
from feedlake.sources.tables import read_table
from feedlake.workspace import unique_name

RECORD = ["title", "author", "publishedAt", "description"]


def build_article_catalog(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One record per url out of all three origins, with how many rows each origin has of it.

    The record is that of the smallest id in the store, else of the first fetch, else of the first
    delivered line. Origins are put under common names and an order that spans them, so one grouped
    minimum finds it. The catalog is written as table ``target``.
    """
    none = F.lit(0).cast("long")

    def origin(rows: DataFrame, name: str, *place) -> DataFrame:
        order = [p.alias(f"k{i}") for i, p in enumerate([*place, none, none, none][:3])]
        file = F.col("file_name") if name == "line" else F.lit("")
        return rows.select("url", F.struct(F.lit(["store", "feed", "line"].index(name)).alias("nth"), file.alias("file"), *order, *RECORD).alias("r"))

    stored = origin(read_table(spark, tables_dir, "stored_articles"), "store", F.col("id"))
    fetched = origin(feed_articles(spark, tables_dir, keep=("response_id", "fetched_at"), fields=("url", *RECORD)), "feed",
                     F.unix_micros("fetched_at"), F.col("response_id"), F.col("position").cast("long"))
    delivered = origin(D.accepted(lines(spark, tables_dir).dropDuplicates(["file_name", "line_no"])), "line", F.col("line_no"))
    nth = F.col("r.nth")
    counts = [F.count(F.when(nth == i, 1)).alias(f"in_{name}") for i, name in enumerate(("store", "feed", "line"))]
    urls = stored.unionByName(fetched).unionByName(delivered).groupBy("url").agg(F.min("r").alias("r"), *counts)
    catalog = urls.select("url", F.element_at(F.array(*map(F.lit, ("store", "feed", "line"))), nth + 1).alias("origin"), *[f"r.{c}" for c in RECORD],
                          parse_instant(F.col("r.publishedAt")).alias("published_ts"), "in_store", "in_feed", "in_line")
    return T.replace_content(spark, target or unique_name("article_catalog"), catalog)


BUILD_ARTICLE_CATALOG_SQL = "WITH " + WINNERS_SQL + "," + PARSED_LINES_SQL + f""",
once AS (SELECT DISTINCT * FROM accepted),
rows AS (
  SELECT url, 0 AS nth, row_number() OVER (ORDER BY id) AS k, title, author, publishedAt, description FROM stored_articles
  UNION ALL SELECT url, 1, row_number() OVER (ORDER BY fetched_at, response_id, position), title, author, publishedAt, description FROM articles
  UNION ALL SELECT url, 2, row_number() OVER (ORDER BY file_name, line_no), title, author, publishedAt, description FROM once),
n AS (SELECT url, count(*) FILTER (nth = 0) AS in_store, count(*) FILTER (nth = 1) AS in_feed, count(*) FILTER (nth = 2) AS in_line FROM rows GROUP BY url)
SELECT url, ['store', 'feed', 'line'][nth + 1], title, author, publishedAt, description, {PUBLISHED_TS_SQL_EXPR}, in_store, in_feed, in_line
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY nth, k) AS first FROM rows) JOIN n USING (url) WHERE first = 1"""


def publish_dashboard_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct urls and sources for every choice of category, language and day, each of which may be "all".

    Repeats within a day and source are removed before rows are multiplied for the choices. The
    counts are written as table ``target``.
    """
    sources = read_table(spark, tables_dir, "feed_sources").select("source_id", "category", "language")
    arts = feed_articles(spark, tables_dir, keep=("source_id", "fetched_at"), fields=("url",), dedupe=False)
    rows = arts.select("source_id", "url", utc_date(F.col("fetched_at")).alias("day")).distinct().join(sources, "source_id", "left")
    counts = rows.cube("category", "language", "day").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in (("category", "all_categories"), ("language", "all_languages"), ("day", "all_days"))],
        F.count_distinct("url").alias("urls"), F.count_distinct("source_id").alias("sources"))
    # Without any article, the choice of "all" would still have a row.
    return T.replace_content(spark, target or unique_name("dashboard_counts"), counts.filter("sources > 0").select(
        "all_categories", "category", "all_languages", "language", "all_days", "day", "urls", "sources"))


PUBLISH_DASHBOARD_COUNTS_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT grouping(category) = 1, category, grouping(language) = 1, language, grouping(day) = 1, day, count(DISTINCT url), count(DISTINCT source_id)
FROM (SELECT a.url, a.source_id, s.category, s.language, CAST(a.fetched_at AS DATE) AS day FROM articles a LEFT JOIN feed_sources s USING (source_id))
GROUP BY CUBE (category, language, day) HAVING count(*) > 0"""
