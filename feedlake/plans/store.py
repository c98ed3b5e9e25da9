"""Jobs on the keyed article store: bulk loads with consecutive ids, lookups,
updates and deletes, searches and duplicate reports.

The store is a Parquet table ``id, title, author, publishedAt, description, url``
registered in the catalog. Loads append; updates and deletes rewrite it as a new
version folder (see :mod:`feedlake.operators.tables`). Jobs that change a store
open a writable store seeded from the given ``stored_articles`` table, so the
input tables themselves are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.functions.values import parse_record_id
from feedlake.operators import delimited as D
from feedlake.operators import tables as T
from feedlake.operators.ids import next_id, number_consecutively
from feedlake.operators.tables import anti_join_stored
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, feed_articles
from feedlake.plans.lines import PARSED_LINES_SQL, lines
from feedlake.schemas import LINE_ARTICLE_FIELDS, STORE_COLUMNS
from feedlake.sources.tables import read_table
from feedlake.workspace import run_dir, unique_name


# ---------------------------------------------------------------------------
# Store handling

def open_store(spark: SparkSession, tables_dir: str, name: str | None = None) -> str:
    """Register a writable store table seeded from ``stored_articles``; returns its name."""
    return T.open_table(spark, name or unique_name("article_store"),
                        lambda: read_table(spark, tables_dir, "stored_articles").select(*STORE_COLUMNS))


def append_numbered(spark: SparkSession, store: str, rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Append ``rows`` to ``store`` with ids after its current maximum, in ``order_by`` order."""
    first = next_id(spark.table(store))
    numbered = number_consecutively(rows, order_by, first)
    T.append_by_name(numbered.select(*STORE_COLUMNS), store)
    spark.sql(f"REFRESH TABLE {store}")
    return spark.table(store)


def accepted_lines_once(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Accepted TAB lines, one per ``(file_name, line_no)``.

    Rejected lines, with the field count the parser saw, are written to
    ``rejects_path`` (a fresh shared folder by default) for inspection.
    """
    once = lines(spark, tables_dir).dropDuplicates(["file_name", "line_no"])
    T.write_quarantine(spark, D.rejected(once), rejects_path, "rejected_lines")
    return D.accepted(once)


# ---------------------------------------------------------------------------
# Loads

def append_with_ids(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bulk-load every feed article row into the store, numbered by (response_id, position)."""
    name = open_store(spark, tables_dir, store)
    rows = feed_articles(spark, tables_dir, keep=("response_id",), fields=LINE_ARTICLE_FIELDS)
    return append_numbered(spark, name, rows, ["response_id", "position"])


APPEND_WITH_IDS_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT id, title, author, publishedAt, description, url FROM stored_articles
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_articles) + row_number() OVER (ORDER BY response_id, position),
       title, author, publishedAt, description, url FROM articles"""


def load_lines_into_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Insert every accepted delivered line into the store, numbered by (file_name, line_no)."""
    name = open_store(spark, tables_dir, store)
    return append_numbered(spark, name, accepted_lines_once(spark, tables_dir), ["file_name", "line_no"])


LOAD_LINES_INTO_STORE_SQL = "WITH " + PARSED_LINES_SQL + """,
once AS (SELECT DISTINCT * FROM accepted)
SELECT id, title, author, publishedAt, description, url FROM stored_articles
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_articles) + row_number() OVER (ORDER BY file_name, line_no),
       title, author, publishedAt, description, url FROM once"""


def new_by_url(rows: DataFrame, stored: DataFrame, order_by: list[str]) -> DataFrame:
    """Rows whose url is neither stored nor held by an earlier row in ``order_by`` order.

    The first row per url is found with a grouped ``min`` over a struct led by the
    order key, which combines map-side, so a url repeated many times never gathers
    its rows in one task; the stored urls are then removed with an anti-join.
    """
    others = [c for c in rows.columns if c not in order_by and c != "url"]
    first = rows.groupBy("url").agg(F.min(F.struct(*order_by, *others)).alias("_r")).select("url", "_r.*")
    return anti_join_stored(first.checkpoint(eager=True), stored, "url")


def load_new_lines_into_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Insert accepted lines whose url is new to the store, first line per url winning."""
    name = open_store(spark, tables_dir, store)
    rows = accepted_lines_once(spark, tables_dir)
    fresh = new_by_url(rows, spark.table(name), ["file_name", "line_no"])
    return append_numbered(spark, name, fresh, ["file_name", "line_no"])


LOAD_NEW_LINES_INTO_STORE_SQL = "WITH " + PARSED_LINES_SQL + """,
once AS (SELECT DISTINCT * FROM accepted),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY file_name, line_no) AS k
                          FROM once) WHERE k = 1),
fresh AS (SELECT * FROM firsts WHERE url NOT IN (SELECT url FROM stored_articles))
SELECT id, title, author, publishedAt, description, url FROM stored_articles
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_articles) + row_number() OVER (ORDER BY file_name, line_no),
       title, author, publishedAt, description, url FROM fresh"""


# ---------------------------------------------------------------------------
# Lookups and changes

def _requests(spark: SparkSession, tables_dir: str, ops: list[str]) -> DataFrame:
    req = read_table(spark, tables_dir, "record_requests").filter(F.col("op").isin(ops))
    return req.withColumn("id", parse_record_id(F.col("raw_id")))


def lookup(requests: DataFrame, store: DataFrame) -> DataFrame:
    """``request_id, id, status`` and the stored fields for found ids."""
    # narrow the store to the requested ids first (the id list is the small, broadcastable side)
    wanted = requests.select("id").filter(F.col("id").isNotNull())
    found = store.select("id", *LINE_ARTICLE_FIELDS).join(wanted, "id", "left_semi").withColumn("_hit", F.lit(True))
    j = requests.select("request_id", "id").join(found, "id", "left")
    status = (F.when(F.col("id").isNull(), F.lit("invalid_id"))
              .when(F.col("_hit"), F.lit("found")).otherwise(F.lit("not_found")))
    return j.select("request_id", "id", status.alias("status"), *LINE_ARTICLE_FIELDS)


def get_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the ``get`` requests: found records, misses and non-integer ids told apart."""
    return lookup(_requests(spark, tables_dir, ["get"]), read_table(spark, tables_dir, "stored_articles"))


_REQ_IDS_SQL = """req AS (
  SELECT *, CASE WHEN regexp_full_match(trim(raw_id), '[+-]?[0-9]+') THEN try_cast(trim(raw_id) AS BIGINT) END AS id
  FROM record_requests)"""

GET_BY_ID_SQL = "WITH " + _REQ_IDS_SQL + """
SELECT r.request_id, r.id,
  CASE WHEN r.id IS NULL THEN 'invalid_id' WHEN s.id IS NULL THEN 'not_found' ELSE 'found' END,
  s.title, s.author, s.publishedAt, s.description, s.url
FROM req r LEFT JOIN stored_articles s ON r.id = s.id WHERE r.op = 'get'"""


def change_outcomes(changes: DataFrame, store: DataFrame) -> DataFrame:
    """Outcome per change request against the store as it was before the batch.

    An id named by two or more changes is ambiguous: all of them get
    ``duplicate_id`` and none applies. Known ids apply; unknown ids never insert.
    """
    counts = changes.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    ids = changes.select("id").filter(F.col("id").isNotNull())
    known = store.select("id").join(ids, "id", "left_semi").withColumn("_known", F.lit(True))
    j = changes.join(counts, "id", "left").join(known, "id", "left")
    outcome = (F.when(F.col("id").isNull(), F.lit("invalid_id"))
               .when(F.col("_n") > 1, F.lit("duplicate_id"))
               .when(F.col("_known"), F.lit("applied")).otherwise(F.lit("not_applied")))
    return j.withColumn("outcome", outcome).drop("_n", "_known")


def rewritten_store(store: DataFrame, applied: DataFrame) -> DataFrame:
    """The store after applied changes: deletes removed, updates replaced whole."""
    deletes = applied.filter(F.col("op") == "delete").select("id")
    updates = applied.filter(F.col("op") == "update").select(
        "id", *[F.col(f).alias(f"_new_{f}") for f in LINE_ARTICLE_FIELDS]).withColumn("_upd", F.lit(True))
    kept = store.join(deletes, "id", "left_anti").join(updates, "id", "left")
    return kept.select("id", *[F.when(F.col("_upd"), F.col(f"_new_{f}")).otherwise(F.col(f)).alias(f)
                               for f in LINE_ARTICLE_FIELDS])


def apply_changes(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Serve a batch of get/update/delete requests and rewrite the store; returns outcomes.

    Outcomes are checkpointed before the store switches to its new version, so
    they always describe the batch against the store as it was.
    """
    current = spark.table(store)
    changes = change_outcomes(requests.filter(F.col("op").isin("update", "delete")), current)
    gets = lookup(requests.filter(F.col("op") == "get"), current)
    outcomes = changes.select(
        "request_id", "op", "id", "outcome", *[F.lit(None).cast("string").alias(f) for f in LINE_ARTICLE_FIELDS]
    ).unionByName(
        gets.join(requests.select("request_id", "op"), "request_id").select(
            "request_id", "op", "id", F.col("status").alias("outcome"), *LINE_ARTICLE_FIELDS)
    ).checkpoint(eager=True)
    applied = changes.filter(F.col("outcome") == "applied")
    T.staged_rewrite(spark, store, rewritten_store(current, applied))
    return outcomes


def apply_record_requests(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Serve the whole request batch against a store seeded from ``stored_articles``."""
    name = open_store(spark, tables_dir, store)
    return apply_changes(spark, name, _requests(spark, tables_dir, ["get", "update", "delete"]))


_CHANGES_SQL = _REQ_IDS_SQL + """,
ch AS (SELECT * FROM req WHERE op IN ('update', 'delete')),
cnt AS (SELECT id, count(*) AS n FROM ch WHERE id IS NOT NULL GROUP BY id),
outc AS (
  SELECT ch.request_id, ch.op, ch.id,
    CASE WHEN ch.id IS NULL THEN 'invalid_id' WHEN cnt.n > 1 THEN 'duplicate_id'
         WHEN ch.id IN (SELECT id FROM stored_articles) THEN 'applied' ELSE 'not_applied' END AS outcome
  FROM ch LEFT JOIN cnt ON ch.id = cnt.id)"""

APPLY_RECORD_REQUESTS_SQL = "WITH " + _CHANGES_SQL + """
SELECT request_id, op, id, outcome, NULL, NULL, NULL, NULL, NULL FROM outc
UNION ALL
SELECT r.request_id, r.op, r.id,
  CASE WHEN r.id IS NULL THEN 'invalid_id' WHEN s.id IS NULL THEN 'not_found' ELSE 'found' END,
  s.title, s.author, s.publishedAt, s.description, s.url
FROM req r LEFT JOIN stored_articles s ON r.id = s.id WHERE r.op = 'get'"""


def _change_one_kind(spark: SparkSession, tables_dir: str, op: str, store: str | None) -> DataFrame:
    name = open_store(spark, tables_dir, store)
    out = apply_changes(spark, name, _requests(spark, tables_dir, [op]))
    return out.select("request_id", "id", "outcome")


def update_by_id(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Replace whole records by id from the ``update`` requests; never inserts."""
    return _change_one_kind(spark, tables_dir, "update", store)


def delete_by_id(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Remove records by id from the ``delete`` requests."""
    return _change_one_kind(spark, tables_dir, "delete", store)


def _one_kind_sql(op: str) -> str:
    return "WITH " + _CHANGES_SQL.replace("op IN ('update', 'delete')", f"op = '{op}'") + \
        "\nSELECT request_id, id, outcome FROM outc"


UPDATE_BY_ID_SQL = _one_kind_sql("update")
DELETE_BY_ID_SQL = _one_kind_sql("delete")


# ---------------------------------------------------------------------------
# Searches

def find_records(spark: SparkSession, tables_dir: str, field: str = "title", value: str = "bear",
                 mode: str = "contains") -> DataFrame:
    """Records whose ``field`` equals ``value`` (``exact``) or contains it (``contains``)."""
    if field not in LINE_ARTICLE_FIELDS:
        raise ValueError(f"unknown field {field!r}")
    store = read_table(spark, tables_dir, "stored_articles")
    if mode == "exact":
        cond = F.col(field) == F.lit(value)
    elif mode == "contains":
        cond = X.contains(F.col(field), value)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return store.filter(cond).select(*STORE_COLUMNS)


FIND_RECORDS_SQL = "SELECT * FROM stored_articles WHERE contains(title, 'bear')"


def find_equal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more records with all five fields equal, under different ids."""
    store = read_table(spark, tables_dir, "stored_articles")
    groups = store.groupBy(*LINE_ARTICLE_FIELDS).agg(
        F.min("id").alias("first_id"), F.sort_array(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("n"))
    return groups.filter(F.col("n") >= 2).select("first_id", "ids", "n", "url")


FIND_EQUAL_RECORDS_SQL = """
SELECT min(id), list_sort(list(id)), count(*), url FROM stored_articles
GROUP BY title, author, publishedAt, description, url HAVING count(*) >= 2"""
