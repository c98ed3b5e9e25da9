"""Reports over the fetch log: per-source statistics, delays, gaps, freshness,
overlaps between sources and frequent terms.

Aggregations are written so Spark can combine them map-side: "first row per url"
is a grouped ``min`` over a struct led by the order key rather than a window, and
per-source gaps are computed inside hourly buckets and stitched across them, so
a source holding a large share of the rows never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.functions.values import parse_instant, utc_date, utc_hour
from feedlake.operators.sketches import frequent_items
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, PUBLISHED_TS_SQL_EXPR, feed_articles, responses
from feedlake.operators import responses as R

FETCH_ORDER = ["fetched_at", "response_id", "position"]


def first_per_url(arts: DataFrame, order: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """The first row per url in ``order``; a map-side-combinable grouped min."""
    rest = [c for c in arts.columns if c not in order and c != "url"]
    return arts.groupBy("url").agg(F.min(F.struct(*order, *rest)).alias("_r")).select("url", "_r.*")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference in seconds as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


WINNERS_SQL = ARTICLE_ROWS_SQL + """,
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id, position)
                           AS k FROM articles) WHERE k = 1)"""


def keyword_hits_by_source(spark: SparkSession, tables_dir: str,
                           keywords: Sequence[str] = ("health", "bear", "clinic")) -> DataFrame:
    """Per source and keyword: article rows mentioning it and distinct urls among them."""
    arts = feed_articles(spark, tables_dir, fields=("title", "description", "url"),
                         where=X.mentions_any(list(keywords)))
    kws = F.array(*[F.lit(k) for k in keywords])
    hit = F.filter(kws, lambda k: X.contains(F.col("title"), k) | X.contains(F.col("description"), k))
    return arts.select("source_id", "url", F.explode(hit).alias("keyword")).groupBy("source_id", "keyword").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("url").alias("urls"))


KEYWORD_HITS_BY_SOURCE_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT source_id, k, count(*), count(DISTINCT url)
FROM articles, (SELECT unnest(['health', 'bear', 'clinic']) AS k) kw
WHERE contains(title, k) OR contains(description, k) GROUP BY source_id, k"""


def _winners_with_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    arts = feed_articles(spark, tables_dir, keep=("response_id", "source_id", "fetched_at"),
                         fields=("url", "publishedAt"), dedupe=False)
    return first_per_url(arts).withColumn("published_ts", parse_instant(F.col("publishedAt")))


def publish_delay_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after publication each source's articles were first fetched."""
    w = _winners_with_ts(spark, tables_dir).filter(F.col("published_ts").isNotNull())
    d = w.select("source_id", (F.unix_micros("fetched_at") - F.unix_micros("published_ts")).alias("us"))
    # the mean is an exact integer sum (38 digits: no overflow for a busy source) divided once,
    # so it does not depend on the order in which partial sums are combined
    total = F.sum(F.col("us").cast("decimal(38,0)")).cast("double")
    return d.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"), F.floor(F.min("us") / F.lit(1e6)).cast("long").alias("min_delay_s"),
        F.floor(F.max("us") / F.lit(1e6)).cast("long").alias("max_delay_s"),
        (total / F.count(F.lit(1)) / F.lit(1e6)).alias("avg_delay_s"))


PUBLISH_DELAY_BY_SOURCE_SQL = "WITH " + WINNERS_SQL + f""",
d AS (SELECT source_id, epoch_us(fetched_at) - epoch_us({PUBLISHED_TS_SQL_EXPR}) AS us FROM winners)
SELECT source_id, count(*), CAST(floor(min(us) / 1e6) AS BIGINT), CAST(floor(max(us) / 1e6) AS BIGINT),
       CAST(sum(CAST(us AS HUGEINT)) AS DOUBLE) / count(*) / 1e6
FROM d WHERE us IS NOT NULL GROUP BY source_id"""


def daily_published_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles per source and UTC publication day (NULL day when unreadable)."""
    w = _winners_with_ts(spark, tables_dir)
    return w.groupBy("source_id", utc_date(F.col("published_ts")).alias("day")).agg(F.count(F.lit(1)).alias("urls"))


DAILY_PUBLISHED_BY_SOURCE_SQL = "WITH " + WINNERS_SQL + f"""
SELECT source_id, CAST(({PUBLISHED_TS_SQL_EXPR}) AS DATE) AS day, count(*) FROM winners GROUP BY ALL"""


def approx_distinct_urls_by_source(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct urls per source (relative std. error ``rsd``)."""
    arts = feed_articles(spark, tables_dir, fields=("url",), dedupe=False)
    return arts.groupBy("source_id").agg(F.approx_count_distinct("url", rsd).cast("double").alias("approx_urls"))


def approx_article_age_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and upper quantiles of article age at fetch time per source (rank error 1/accuracy)."""
    arts = feed_articles(spark, tables_dir, keep=("response_id", "source_id", "fetched_at"), fields=("publishedAt",),
                         where=parse_instant(F.col("publishedAt")).isNotNull())
    ages = arts.select("source_id", seconds_between(F.col("fetched_at"), parse_instant(F.col("publishedAt")))
                       .alias("age_s")).filter(F.col("age_s").isNotNull())
    q = F.percentile_approx("age_s", [0.5, 0.9, 0.99], accuracy)
    return ages.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "source_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_authors(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Authors behind at least ``support`` of all article rows, by a Misra-Gries sketch."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=("author",))
    return frequent_items(arts, "author", support)


def top_authors_by_source(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per source, the ``k`` authors with the most distinct urls (ties by author)."""
    arts = feed_articles(spark, tables_dir, fields=("author", "url"), dedupe=False)
    per = arts.groupBy("source_id", "author").agg(F.count_distinct("url").alias("urls"))
    return top_k_per_group(per, "source_id", [F.desc("urls"), F.asc("author")], k).select(
        "source_id", F.col("rank").cast("int"), "author", "urls")


TOP_AUTHORS_BY_SOURCE_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
per AS (SELECT source_id, author, count(DISTINCT url) AS urls FROM articles GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY urls DESC, author) AS rank FROM per)
SELECT source_id, CAST(rank AS INTEGER), author, urls FROM r WHERE rank <= 3"""


def fetch_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid fetch: article rows, distinct urls, and how many urls were new to its source.

    Each body is parsed once into one copy-free row per fetch holding its url
    array; counts come from the array, and "new" urls from a grouped ``min`` of
    (fetched_at, response_id) per (source, url) over the same rows.
    """
    classified = R.classify_bodies(responses(spark, tables_dir))
    urls = F.transform(F.col("_arts"), lambda a: F.variant_get(a, "$.url", "string"))
    per_fetch = classified.filter(F.col("valid")).select(
        "response_id", "source_id", "fetched_at", urls.alias("urls")).dropDuplicates(["response_id"])
    firsts = per_fetch.select("source_id", "fetched_at", "response_id", F.explode("urls").alias("url")).groupBy(
        "source_id", "url").agg(F.min(F.struct("fetched_at", "response_id")).alias("_f"))
    new = firsts.groupBy(F.col("_f.response_id").alias("response_id")).agg(F.count(F.lit(1)).alias("new_urls"))
    out = per_fetch.join(new, "response_id", "left").select(
        "response_id", "source_id", "fetched_at", F.size("urls").cast("long").alias("articles"),
        F.size(F.array_distinct("urls")).cast("long").alias("urls"),
        F.coalesce(F.col("new_urls"), F.lit(0)).cast("long").alias("new_urls"))
    return out.withColumn("repeated_urls", F.col("urls") - F.col("new_urls"))


FETCH_FRESHNESS_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
pf AS (SELECT response_id, count(*) AS articles, count(DISTINCT url) AS urls FROM articles GROUP BY response_id),
firsts AS (SELECT * FROM (SELECT source_id, url, response_id, row_number() OVER
            (PARTITION BY source_id, url ORDER BY fetched_at, response_id) AS k FROM articles) WHERE k = 1),
nw AS (SELECT response_id, count(*) AS new_urls FROM firsts GROUP BY response_id)
SELECT c.response_id, c.source_id, c.fetched_at, coalesce(articles, 0), coalesce(urls, 0), coalesce(new_urls, 0),
       coalesce(urls, 0) - coalesce(new_urls, 0)
FROM checked c LEFT JOIN pf USING (response_id) LEFT JOIN nw USING (response_id) WHERE c.reason = 'ok'"""


def source_url_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of sources sharing urls: shared urls, union size and Jaccard index.

    Urls are first reduced to the *set of sources* that delivered them, and urls
    with the same source set are counted together. Pairs are then formed per
    distinct source set (weighted by its url count), never per url, so the work
    grows with the number of distinct syndication patterns, not with the urls.
    """
    arts = feed_articles(spark, tables_dir, fields=("url",), dedupe=False)
    sets = arts.groupBy("url").agg(F.array_sort(F.collect_set("source_id")).alias("s"))
    # one row per distinct source set: bounded by the syndication patterns, not the urls
    patterns = sets.groupBy("s").agg(F.count(F.lit(1)).alias("urls")).checkpoint(eager=True)
    sizes = patterns.select(F.explode("s").alias("source_id"), "urls").groupBy("source_id").agg(
        F.sum("urls").alias("n"))
    multi = patterns.filter(F.size("s") >= 2)
    idx = F.sequence(F.lit(0), F.size("s") - 1)
    expanded = multi.select("urls", "s", F.explode(idx).alias("i")).select(
        "urls", F.col("s")[F.col("i")].alias("source_a"), F.slice("s", F.col("i") + 2, F.size("s")).alias("rest"))
    shared = expanded.select("urls", "source_a", F.explode("rest").alias("source_b")).groupBy(
        "source_a", "source_b").agg(F.sum("urls").alias("shared"))
    a, b = sizes.alias("a"), sizes.alias("b")
    j = shared.join(a, F.col("source_a") == F.col("a.source_id")).join(b, F.col("source_b") == F.col("b.source_id"))
    union = F.col("a.n") + F.col("b.n") - F.col("shared")
    return j.select("source_a", "source_b", F.col("shared").cast("long").alias("shared"),
                    union.cast("long").alias("union_urls"), (F.col("shared") / union).cast("double").alias("jaccard"))


SOURCE_URL_OVERLAP_SQL = "WITH " + ARTICLE_ROWS_SQL + """,
p AS (SELECT DISTINCT source_id, url FROM articles),
n AS (SELECT source_id, count(*) AS n FROM p GROUP BY source_id),
sh AS (SELECT x.source_id AS a, y.source_id AS b, count(*) AS shared FROM p x JOIN p y
       ON x.url = y.url AND x.source_id < y.source_id GROUP BY ALL)
SELECT a, b, shared, na.n + nb.n - shared, shared / (na.n + nb.n - shared)
FROM sh JOIN n na ON na.source_id = a JOIN n nb ON nb.source_id = b"""


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Fetches that landed more than ``threshold_s`` seconds after they ran."""
    lag = seconds_between(F.col("received_at"), F.col("fetched_at"))
    # copies are identical, so filtering before removing them is exact and shrinks the shuffle
    late = responses(spark, tables_dir, parse=False).filter(lag > threshold_s)
    return R.distinct_fetches(late, ["source_id", "fetched_at", "received_at"]).select(
        "response_id", "source_id", "fetched_at", "received_at", F.floor(lag).cast("long").alias("lag_s"))


LATE_ARRIVALS_SQL = """
SELECT DISTINCT response_id, source_id, fetched_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(fetched_at)) / 1e6) AS BIGINT)
FROM feed_responses WHERE epoch_us(received_at) - epoch_us(fetched_at) > 3600 * 1e6"""


def consecutive_gaps(events: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Every gap between consecutive events of a key: ``key, gap_start, gap_us``.

    Events are ordered by ``(ts, tiebreak)`` within UTC hour buckets, where a
    window finds each event's successor; the last event of a bucket is linked to
    the first event of the key's next non-empty bucket through a small per-bucket
    summary. No window ever spans a whole key.
    """
    b = events.withColumn("_b", utc_hour(F.col(ts)))
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    inner = b.withColumn("_next", F.lead(ts).over(w)).filter(F.col("_next").isNotNull()).select(
        key, F.col(ts).alias("gap_start"), (F.unix_micros("_next") - F.unix_micros(ts)).alias("gap_us"))
    summary = b.groupBy(key, "_b").agg(F.min(F.struct(ts, tiebreak)).alias("_first"),
                                       F.max(F.struct(ts, tiebreak)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    across = summary.withColumn("_nf", F.lead("_first").over(wb)).filter(F.col("_nf").isNotNull()).select(
        key, F.col(f"_last.{ts}").alias("gap_start"),
        (F.unix_micros(F.col(f"_nf.{ts}")) - F.unix_micros(F.col(f"_last.{ts}"))).alias("gap_us"))
    return inner.unionByName(across)


def source_fetch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source with two or more fetches: the longest pause between consecutive fetches."""
    f = R.distinct_fetches(responses(spark, tables_dir, parse=False), ["source_id", "fetched_at"])
    gaps = consecutive_gaps(f, "source_id", "fetched_at", "response_id")
    longest = gaps.groupBy("source_id").agg(F.min(F.struct((-F.col("gap_us")).alias("g"), "gap_start")).alias("_m"))
    counts = f.groupBy("source_id").agg(F.count(F.lit(1)).alias("fetches"))
    return counts.join(longest, "source_id").select(
        "source_id", "fetches", F.floor(-F.col("_m.g") / F.lit(1_000_000)).cast("long").alias("max_gap_s"),
        F.col("_m.gap_start").alias("gap_start"))


SOURCE_FETCH_GAPS_SQL = """
WITH f AS (SELECT DISTINCT response_id, source_id, fetched_at FROM feed_responses),
g AS (SELECT source_id, fetched_at AS gap_start,
        epoch_us(lead(fetched_at) OVER (PARTITION BY source_id ORDER BY fetched_at, response_id))
        - epoch_us(fetched_at) AS gap FROM f),
m AS (SELECT source_id, max(gap) AS mg FROM g GROUP BY source_id)
SELECT m.source_id, (SELECT count(*) FROM f WHERE f.source_id = m.source_id), CAST(floor(mg / 1e6) AS BIGINT),
       (SELECT min(gap_start) FROM g WHERE g.source_id = m.source_id AND g.gap = m.mg)
FROM m WHERE mg IS NOT NULL"""


def article_lifetime_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per url: first and last fetch time, fetches containing it and sources delivering it."""
    arts = feed_articles(spark, tables_dir, keep=("response_id", "source_id", "fetched_at"), fields=("url",),
                         dedupe=False)
    return arts.groupBy("url").agg(
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"),
        F.count_distinct("response_id").alias("fetches"), F.count_distinct("source_id").alias("sources"))


ARTICLE_LIFETIME_IN_FEED_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT url, min(fetched_at), max(fetched_at), count(DISTINCT response_id), count(DISTINCT source_id)
FROM articles GROUP BY url"""


def title_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls whose title changed between fetches: distinct titles, first and last title."""
    arts = feed_articles(spark, tables_dir, keep=("response_id", "fetched_at"), fields=("url", "title"), dedupe=False)
    g = arts.groupBy("url").agg(
        F.count_distinct("title").alias("n_titles"),
        F.min(F.struct(*FETCH_ORDER, "title")).alias("_f"), F.max(F.struct(*FETCH_ORDER, "title")).alias("_l"))
    return g.filter(F.col("n_titles") >= 2).select("url", "n_titles", F.col("_f.title").alias("first_title"),
                                                   F.col("_l.title").alias("last_title"))


TITLE_REVISIONS_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT url, count(DISTINCT title), arg_min(title, (fetched_at, response_id, position)),
       arg_max(title, (fetched_at, response_id, position))
FROM articles GROUP BY url HAVING count(DISTINCT title) >= 2"""


def top_title_terms_daily(spark: SparkSession, tables_dir: str, k: int = 10, min_length: int = 4) -> DataFrame:
    """Per UTC day, the ``k`` most frequent title words among urls first fetched that day."""
    arts = feed_articles(spark, tables_dir, keep=("response_id", "fetched_at"), fields=("url", "title"), dedupe=False)
    firsts = first_per_url(arts).select(utc_date(F.col("fetched_at")).alias("day"), "title")
    ws = firsts.select("day", F.explode(X.words(F.col("title"))).alias("word")).filter(
        F.length("word") >= min_length)
    counts = ws.groupBy("day", "word").agg(F.count(F.lit(1)).alias("urls"))
    return top_k_per_group(counts, "day", [F.desc("urls"), F.asc("word")], k).select(
        "day", F.col("rank").cast("int"), "word", "urls")


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per ``group`` (ranked 1..k by ``order``) without ranking a whole group in one task.

    Rows are first ranked inside ``(group, hash bucket)`` slices and cut to ``k``;
    the top ``k`` of a group is always among those survivors, so the final ranking
    per group sees at most ``k * buckets`` rows however large the group is.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(buckets)))
    first = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    survivors = first.filter(F.col("_r") <= k).drop("_r", "_slice")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)
