"""Jobs driven by the settings table: seeding, reading and changing settings, and
filtering feed articles by the stored keyword (now, or as it was at fetch time)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.operators import flags as FL
from feedlake.operators import responses as R
from feedlake.operators import tables as T
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, feed_articles, responses
from feedlake.plans.store import new_by_url
from feedlake.schemas import FEED_ARTICLE_FIELDS, FEED_FLAGS
from feedlake.sources.tables import read_table, table_path
from feedlake.workspace import unique_name


def open_settings(spark: SparkSession, path: str) -> DataFrame:
    """The settings stored at ``path``; when none exist there, create them with the default row."""
    try:
        return spark.read.schema(FEED_FLAGS).parquet(path)
    except AnalysisException:
        FL.default_flags(spark).write.mode("errorifexists").parquet(path)
        return spark.read.schema(FEED_FLAGS).parquet(path)


def seed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open ``feed_flags`` (creating it with ``filterString = health`` when missing) and return its rows."""
    return open_settings(spark, table_path(tables_dir, "feed_flags"))


SEED_FLAGS_SQL = "SELECT key, value, set_at FROM feed_flags"


def get_flag(spark: SparkSession, tables_dir: str, key: str = FL.FILTER_KEY) -> DataFrame:
    """Exactly one row: the key and its smallest non-NULL value (NULL when unset)."""
    return FL.smallest_value(seed_flags(spark, tables_dir), key)


GET_FLAG_SQL = "SELECT 'filterString', min(value) FROM feed_flags WHERE key = 'filterString'"


def set_flag(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Apply ``flag_updates`` to a settings table and return the table afterwards.

    The table (by default a writable copy of ``feed_flags``) is rewritten as a new
    version, so readers never see a half-applied batch.
    """
    name = T.open_table(spark, table or unique_name("settings"), lambda: seed_flags(spark, tables_dir))
    updates = spark.read.parquet(table_path(tables_dir, "flag_updates"))
    T.staged_rewrite(spark, name, FL.apply_updates(spark.table(name), updates))
    return spark.table(name)


SET_FLAG_SQL = """
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated_at DESC, change_id DESC)
                             AS k FROM flag_updates) WHERE k = 1)
SELECT key, value, set_at FROM feed_flags WHERE key NOT IN (SELECT key FROM last)
UNION ALL SELECT key, value, updated_at FROM last"""


def filter_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles mentioning the stored keyword; all articles (all fields) when none is set."""
    keyword = FL.lookup_value(seed_flags(spark, tables_dir), FL.FILTER_KEY)
    if keyword is None:
        return feed_articles(spark, tables_dir)
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title", "description"),
                         where=X.mentions(keyword))
    return arts.select("response_id", "position", "title", "description")


FILTER_BY_FLAG_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
kw AS (SELECT min(value) AS k FROM feed_flags WHERE key = 'filterString')
SELECT response_id, position, title, description FROM articles, kw
WHERE coalesce(contains(title, kw.k), false) OR coalesce(contains(description, kw.k), false)"""


def filter_by_flag_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles filtered by the keyword that was in force when their fetch ran."""
    flags = seed_flags(spark, tables_dir)
    updates = spark.read.parquet(table_path(tables_dir, "flag_updates"))
    # The log's fetch times are narrow, so the hours they fall in are found without parsing bodies.
    fetches = FL.in_force(R.distinct_fetches(responses(spark, tables_dir, parse=False), ["fetched_at"]), flags, updates, FL.FILTER_KEY, "keyword")
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("title", "description"))
    keyword = F.col("keyword")
    return arts.join(fetches, "response_id").filter(keyword.isNull() | X.mentions(keyword)).select("response_id", "position", "keyword", "title", "description")


FILTER_BY_FLAG_AS_OF_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
ch AS (SELECT * FROM flag_updates WHERE key = 'filterString'),
tagged AS (
  SELECT a.*, CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.updated_at <= a.fetched_at)
    THEN (SELECT value FROM ch WHERE ch.updated_at <= a.fetched_at ORDER BY updated_at DESC, change_id DESC LIMIT 1)
    ELSE (SELECT min(value) FROM feed_flags WHERE key = 'filterString') END AS keyword
  FROM articles a)
SELECT response_id, position, keyword, title, description FROM tagged
WHERE keyword IS NULL OR contains(title, keyword) OR contains(description, keyword)"""


def store_filtered_articles(spark: SparkSession, tables_dir: str, target: str | None = None,
                            settings_path: str | None = None) -> DataFrame:
    """Add articles matching the stored keyword to ``filtered_articles`` without repeats.

    The settings are read from ``settings_path`` (default: the given ``feed_flags``)
    and created with the default keyword when missing. A new table holds title and
    description, or all article fields when there is no keyword and every article
    passes. Only distinct rows not stored yet are appended, so running again adds nothing.
    """
    flags = open_settings(spark, settings_path or table_path(tables_dir, "feed_flags"))
    keyword = FL.lookup_value(flags, FL.FILTER_KEY)
    shown = FEED_ARTICLE_FIELDS if keyword is None else ("title", "description")
    name = T.open_empty(spark, target or unique_name("filtered_articles"), ", ".join(f"{c} string" for c in shown))
    stored = spark.table(name)
    matched = feed_articles(spark, tables_dir, keep=("response_id",), fields=tuple(stored.columns),
                            where=None if keyword is None else X.mentions(keyword), dedupe=False)
    rows = matched.select(*stored.columns).distinct()
    # compared null-safely: a NULL description equals a stored NULL description
    fresh = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in stored.columns], "left_anti")
    T.append_by_name(fresh, name)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


STORE_FILTERED_ARTICLES_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
kw AS (SELECT min(value) AS k FROM feed_flags WHERE key = 'filterString')
SELECT DISTINCT title, description FROM articles, kw
WHERE coalesce(contains(title, kw.k), false) OR coalesce(contains(description, kw.k), false)"""


def collect_by_settings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the matching articles of the fetches that the settings asked for, each url once.

    A fetch counts when its source was the one named by the ``source`` setting in force at the time;
    its articles match the keyword in force then. Only bodies of such fetches are parsed. Running
    again with the same ``target`` adds nothing.
    """
    flags, updates = seed_flags(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "flag_updates"))
    log = responses(spark, tables_dir, parse=False)
    fetches = FL.in_force(R.distinct_fetches(log, ["source_id", "fetched_at"]), flags, updates, "source", "source")
    named = fetches.join(read_table(spark, tables_dir, "feed_sources").select("source_id", "source"), ["source_id", "source"])
    asked = FL.in_force(named, flags, updates, FL.FILTER_KEY, "keyword").select("response_id", "keyword").checkpoint(eager=True)
    bodies = log.join(asked, "response_id", "left_semi")
    arts = R.article_rows(bodies, ("response_id", "source_id", "fetched_at"), ("url", "title", "description"), dedupe=False).join(asked, "response_id")
    matching = arts.filter(F.col("keyword").isNull() | X.mentions(F.col("keyword")))
    name = T.open_empty(spark, target or unique_name("collected_articles"), "url string, response_id bigint, position int, source_id bigint, keyword string, title string, description string")
    T.append_by_name(new_by_url(matching, spark.table(name), ["fetched_at", "response_id", "position"]), name)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def _in_force_sql(key: str) -> str:
    changes = f"flag_updates u WHERE u.key = '{key}' AND u.updated_at <= a.fetched_at"
    return f"""CASE WHEN EXISTS (SELECT 1 FROM {changes}) THEN (SELECT value FROM {changes} ORDER BY updated_at DESC, change_id DESC LIMIT 1)
    ELSE (SELECT min(value) FROM feed_flags WHERE key = '{key}') END"""


COLLECT_BY_SETTINGS_SQL = "WITH " + ARTICLE_ROWS_SQL + f""",
tagged AS (SELECT a.*, {_in_force_sql("filterString")} AS keyword, {_in_force_sql("source")} AS chosen FROM articles a),
m AS (SELECT t.* FROM tagged t JOIN feed_sources s ON t.source_id = s.source_id AND s.source = t.chosen
      WHERE keyword IS NULL OR contains(title, keyword) OR contains(description, keyword))
SELECT url, response_id, position, source_id, keyword, title, description
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id, position) AS k FROM m) WHERE k = 1"""
