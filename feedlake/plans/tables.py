"""Jobs that keep feed articles in catalog tables: save, append by name, store
each url once, keep the latest version per url, keep a version history, and
replay the fetch log day by day.

Merges are expressed with joins and grouped ``min``/``max`` over structs led by
the fetch order ``(fetched_at, response_id, position)``, which Spark combines
map-side; tables change by append or by staged rewrite only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.values import utc_date
from feedlake.operators import tables as T
from feedlake.plans.analytics import FETCH_ORDER, WINNERS_SQL
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, feed_articles
from feedlake.operators.tables import anti_join_stored
from feedlake.plans.store import new_by_url
from feedlake.schemas import FEED_ARTICLE_FIELDS
from feedlake.workspace import lasting_dir, run_dir, unique_name

ARTICLE_COLUMNS = ["response_id", "source_id", "position", *FEED_ARTICLE_FIELDS]
URL_TABLE_COLUMNS = ["url", "response_id", "position", "author", "title", "description", "urlToImage", "publishedAt"]
CONTENT = ["title", "description", "author", "publishedAt"]


def save_articles_table(spark: SparkSession, tables_dir: str, database: str = "news",
                        table: str = "feed_articles", mode: str = "error",
                        location: str | None = None) -> DataFrame:
    """Save the article rows as ``database.table``, creating the database when absent.

    ``mode='error'`` refuses to touch an existing table; ``mode='overwrite'``
    replaces its content and schema. Names are lower-cased and must hold only
    letters, digits and underscores. The database is placed at ``location`` (or a
    fresh shared folder) when it has to be created.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    name = T.qualified(database, table)
    if not spark.catalog.databaseExists(T.check_name(database)):
        T.create_database(spark, database, location or run_dir(spark, f"db_{T.check_name(database)}"))
    if mode == "error" and T.table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    feed_articles(spark, tables_dir).select(*ARTICLE_COLUMNS).write.mode(mode).saveAsTable(name)
    return spark.table(name)


def replace_articles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`save_articles_table` into ``news.feed_articles``, replacing earlier content."""
    return save_articles_table(spark, tables_dir, mode="overwrite")


SAVE_ARTICLES_TABLE_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT response_id, source_id, position, author, title, description, url, urlToImage, publishedAt FROM articles"""


def append_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append article rows to a table whose columns lie in another order, by name."""
    order = ["title", "description", "author", "url", "urlToImage", "publishedAt"]
    name = T.open_empty(spark, target or unique_name("articles_by_title"), ", ".join(f"{c} string" for c in order))
    T.append_by_name(feed_articles(spark, tables_dir, keep=("response_id",)), name)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


APPEND_TABLE_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT title, description, author, url, urlToImage, publishedAt FROM articles"""


def _ordered_articles(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    return feed_articles(spark, tables_dir, keep=("response_id", "fetched_at"), dedupe=dedupe)


def open_url_table(spark: SparkSession, name: str, columns=URL_TABLE_COLUMNS, with_time: bool = False) -> str:
    """Create the url-keyed table ``name`` empty when it does not exist."""
    cols = [*columns, *(["fetched_at"] if with_time else [])]
    types = {"response_id": "bigint", "position": "int", "fetched_at": "timestamp", "loaded_day": "date"}
    return T.open_empty(spark, name, ", ".join(f"{c} {types.get(c, 'string')}" for c in cols))


def append_new_rows(spark: SparkSession, name: str, rows: DataFrame) -> int:
    """Append rows whose url is not in table ``name`` yet (first in fetch order wins); returns rows added."""
    fresh = new_by_url(rows, spark.table(name), FETCH_ORDER).checkpoint(eager=True)
    added = fresh.count()
    T.append_by_name(fresh, name)
    spark.sql(f"REFRESH TABLE {name}")
    return added


def append_new(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store each feed article once, keyed by url; re-running adds nothing."""
    name = open_url_table(spark, target or unique_name("articles_by_url"))
    append_new_rows(spark, name, _ordered_articles(spark, tables_dir, dedupe=False).drop("source_id"))
    return spark.table(name)


APPEND_NEW_SQL = "WITH " + WINNERS_SQL + """
SELECT url, response_id, position, author, title, description, urlToImage, publishedAt FROM winners"""


def upsert_latest_articles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge articles into a url-keyed table so each url holds its latest fetched version.

    The incoming rows and the stored rows are reduced together to the last row per
    url in fetch order, so an older version never replaces a newer one and
    merging the same input twice, or in batches in any order, gives one table.
    """
    cols = ["url", "response_id", "position", "fetched_at", "author", "title", "description", "urlToImage",
            "publishedAt"]
    name = open_url_table(spark, target or unique_name("latest_articles"), cols)
    incoming = _ordered_articles(spark, tables_dir, dedupe=False).select(*cols)
    both = spark.table(name).select(*cols).unionByName(incoming)
    rest = [c for c in cols if c not in FETCH_ORDER and c != "url"]
    latest = both.groupBy("url").agg(F.max(F.struct(*FETCH_ORDER, *rest)).alias("_r")).select("url", "_r.*")
    T.staged_rewrite(spark, name, latest.select(*cols))
    return spark.table(name)


UPSERT_LATEST_ARTICLES_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT url, response_id, position, fetched_at, author, title, description, urlToImage, publishedAt
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC, position DESC) AS k
      FROM articles) WHERE k = 1"""


def version_history(arts: DataFrame) -> DataFrame:
    """Runs of equal content per url in fetch order, as versions with validity intervals.

    No window spans a whole url: rows are ordered inside (url, UTC day) buckets,
    and buckets are stitched through one small summary row each (first and last
    content, count of version starts). A row opens a version when its content
    differs, null-safely, from the row before it; version numbers are the bucket's
    offset plus a running count inside the bucket. Consecutive versions are then
    linked by an equi-join on ``(url, version)``, whose keys are unique.
    """
    content = F.struct(*CONTENT)
    rows = arts.withColumn("_b", utc_date(F.col("fetched_at"))).withColumn("_c", content)
    in_bucket = Window.partitionBy("url", "_b").orderBy(*FETCH_ORDER)
    rows = rows.withColumn("_prev", F.lag("_c").over(in_bucket))
    edges = rows.groupBy("url", "_b").agg(F.min(F.struct(*FETCH_ORDER, "_c")).alias("_first"),
                                          F.max(F.struct(*FETCH_ORDER, "_c")).alias("_last"))
    by_bucket = Window.partitionBy("url").orderBy("_b")
    edges = edges.select("url", "_b", F.lag("_last._c").over(by_bucket).alias("_before"))
    rows = rows.join(edges, ["url", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    rows = rows.withColumn("_new", F.when(prev.isNull() | ~prev.eqNullSafe(F.col("_c")), 1).otherwise(0))
    rows = rows.withColumn("_local", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    starts = rows.groupBy("url", "_b").agg(F.sum("_new").alias("_n"))
    starts = starts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = rows.join(starts.select("url", "_b", "_offset"), ["url", "_b"]).withColumn(
        "version", (F.col("_offset") + F.col("_local")).cast("int"))
    runs = numbered.groupBy("url", "version").agg(
        F.min(F.struct(*FETCH_ORDER, *CONTENT)).alias("_f"), F.count(F.lit(1)).alias("rows"))
    runs = runs.select("url", "version", *[F.col(f"_f.{c}").alias(c) for c in CONTENT],
                       F.col("_f.fetched_at").alias("valid_from"), "rows")
    nxt = runs.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return runs.join(nxt, ["url", "version"], "left").select(
        "url", "version", *CONTENT, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "rows")


def article_version_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each url's content versions with validity intervals in fetch time, and return them."""
    path = out_path or run_dir(spark, "article_versions")
    # the history reads its rows in several branches (rows, bucket edges, version starts):
    # materialize the parsed rows once so no branch parses the bodies again
    rows = feed_articles(spark, tables_dir, keep=("response_id", "fetched_at"),
                         fields=("url", *CONTENT)).checkpoint(eager=True)
    version_history(rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


ARTICLE_VERSION_HISTORY_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
m AS (SELECT *, CASE WHEN lag(ROW(title, description, author, publishedAt)) OVER w IS NULL
                       OR lag(ROW(title, description, author, publishedAt)) OVER w
                          IS DISTINCT FROM ROW(title, description, author, publishedAt) THEN 1 ELSE 0 END AS nw
      FROM articles WINDOW w AS (PARTITION BY url ORDER BY fetched_at, response_id, position)),
v AS (SELECT *, sum(nw) OVER (PARTITION BY url ORDER BY fetched_at, response_id, position) AS version FROM m),
r AS (SELECT url, version, arg_min(title, (fetched_at, response_id, position)) AS title,
             arg_min(description, (fetched_at, response_id, position)) AS description,
             arg_min(author, (fetched_at, response_id, position)) AS author,
             arg_min(publishedAt, (fetched_at, response_id, position)) AS publishedAt,
             min(fetched_at) AS valid_from, count(*) AS rows FROM v GROUP BY url, version)
SELECT url, CAST(version AS INTEGER), title, description, author, publishedAt, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version),
       lead(version) OVER (PARTITION BY url ORDER BY version) IS NULL, rows FROM r"""


def load_batches_in_order(spark: SparkSession, tables_dir: str, target: str | None = None,
                          progress_path: str | None = None) -> DataFrame:
    """Replay the fetch log one UTC day at a time into a url-keyed table.

    Each day's batch is appended (new urls only) and then committed by adding a
    row to the progress log at ``progress_path``; a rerun after a stop skips the
    days already in the log and resumes at the first uncommitted day. Stored rows
    carry the day that loaded them (``loaded_day``), so a day whose rows were
    appended but whose log row was not is recognised on resume: it is logged with
    its true count and not appended twice. Returns the progress log:
    ``day, articles, added, stored``.
    """
    name = open_url_table(spark, target or unique_name("daily_articles"), [*URL_TABLE_COLUMNS, "loaded_day"])
    log = progress_path or lasting_dir(spark, f"{name}/daily_batches")
    arts = _ordered_articles(spark, tables_dir).drop("source_id").withColumn("day", utc_date(F.col("fetched_at")))
    # each day's rows reduced once to the first row per url of that day
    rest = [c for c in arts.columns if c not in FETCH_ORDER and c not in ("url", "day")]
    per_day = arts.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*FETCH_ORDER, *rest)).alias("_r")).checkpoint(eager=True)
    # small per-day figures (bounded by the number of days): articles per day, rows already stored per day
    day_articles = {r["day"]: r["n"] for r in per_day.groupBy("day").agg(F.sum("_n").alias("n")).collect()}
    in_table = {r["loaded_day"]: r["n"] for r in
                spark.table(name).groupBy("loaded_day").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = in_table.pop(None, 0)
    try:
        done = {r["day"] for r in spark.read.parquet(log).select("day").collect()}
    except AnalysisException:  # no progress log yet: nothing committed
        done = set()
    # Appending day by day with "new urls only" stores each url on its first day
    # (stored urls never again), so the rows each batch adds are known up front:
    # one anti-join against the table as it is now, then the first day per url.
    candidates = anti_join_stored(per_day.select("day", "url", "_r"), spark.table(name), "url")
    adds = candidates.groupBy("url").agg(F.min(F.struct("day", "_r")).alias("_d")).select(
        "url", F.col("_d.day").alias("day"), "_d._r").checkpoint(eager=True)
    pending = {r["day"]: r["n"] for r in adds.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    stored = base
    for day in sorted(day_articles):
        added = in_table.get(day, 0) + (0 if day in in_table else pending.get(day, 0))
        stored += added
        if day in done:
            continue
        if day not in in_table:
            T.append_by_name(adds.filter(F.col("day") == F.lit(day)).select(
                "url", "_r.*", F.col("day").alias("loaded_day")), name)
            spark.sql(f"REFRESH TABLE {name}")
        spark.createDataFrame([(day, day_articles[day], added, stored)],
                              "day date, articles long, added long, stored long").write.mode("append").parquet(log)
    return spark.read.parquet(log)


LOAD_BATCHES_IN_ORDER_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
d AS (SELECT CAST(fetched_at AS DATE) AS day, url FROM articles),
firsts AS (SELECT url, min(day) AS day FROM d GROUP BY url),
per AS (SELECT day, count(*) AS articles FROM d GROUP BY day),
add AS (SELECT day, count(*) AS added FROM firsts GROUP BY day)
SELECT per.day, articles, coalesce(added, 0), sum(coalesce(added, 0)) OVER (ORDER BY per.day)
FROM per LEFT JOIN add USING (day)"""
