"""A browsable archive: numbered HTML pages of article links for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.functions.values import utc_date
from feedlake.operators import flags as FL
from feedlake.operators.ids import number_consecutively
from feedlake.plans.analytics import FETCH_ORDER, WINNERS_SQL, first_per_url
from feedlake.plans.feeds import feed_articles, html_sql
from feedlake.plans.settings import seed_flags
from feedlake.workspace import run_dir


def link_pages(articles: DataFrame, size: int) -> DataFrame:
    """Cut ``articles`` (fetch order, ``url, title``) into pages of ``size`` links per UTC day: ``day, page, links, html``.

    Articles are numbered over all days at once, from the sizes of sorted partitions; less the
    number of its day's first article, that gives an article's place in its day. So no day is gathered.
    """
    numbered = number_consecutively(articles, FETCH_ORDER, 0, "number").withColumn("day", utc_date(F.col("fetched_at")))
    starts = numbered.groupBy("day").agg(F.min("number").alias("start"))
    placed = numbered.join(starts, "day").withColumn("page", (F.floor((F.col("number") - F.col("start")) / size) + 1).cast("int"))
    line = F.concat(X.safe_link(F.col("url"), F.col("title")), F.lit("\n"))
    pages = placed.groupBy("day", "page").agg(F.sort_array(F.collect_list(F.struct("number", line.alias("line")))).alias("lines"))
    return pages.select("day", "page", F.size("lines").alias("links"), F.array_join("lines.line", "").alias("html"))


def publish_link_pages(spark: SparkSession, tables_dir: str, size: int = 20, folder: str | None = None) -> DataFrame:
    """Publish the articles that match the stored keyword as pages of links, each also as a file of its own.

    An article stands on the day when its url was first fetched. Files lie in ``folder`` (a fresh
    shared one by default) under ``day=.../page=...``. Without a keyword, all articles are published.
    """
    keyword = FL.lookup_value(seed_flags(spark, tables_dir), FL.FILTER_KEY)
    arts = first_per_url(feed_articles(spark, tables_dir, keep=("response_id", "fetched_at"), fields=("url", "title", "description"), dedupe=False))
    pages = link_pages(arts if keyword is None else arts.filter(X.mentions(keyword)), size).checkpoint(eager=True)
    # The text writer ends the file's one row with the last line feed.
    pages.select("day", "page", F.expr("left(html, length(html) - 1)").alias("html")).write.partitionBy("day", "page").text(folder or run_dir(spark, "link_pages"))
    return pages


PUBLISH_LINK_PAGES_SQL = "WITH " + WINNERS_SQL + f""",
kw AS (SELECT min(value) AS k FROM feed_flags WHERE key = 'filterString'),
m AS (SELECT w.*, CAST(fetched_at AS DATE) AS day FROM winners w, kw WHERE kw.k IS NULL OR contains(title, kw.k) OR contains(description, kw.k)),
n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fetched_at, response_id, position) - 1 AS place FROM m)
SELECT day, CAST(place // 20 + 1 AS INTEGER), CAST(count(*) AS INTEGER),
  string_agg('<a href="' || {html_sql('url')} || '">' || {html_sql('title')} || '</a>' || chr(10), '' ORDER BY place)
FROM n GROUP BY day, place // 20"""
