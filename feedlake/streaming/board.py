"""A live board: the newest articles of every source, refreshed as fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from feedlake.functions.values import parse_instant
from feedlake.operators import responses as R
from feedlake.operators import tables as T
from feedlake.plans.analytics import FETCH_ORDER, top_k_per_group
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, PUBLISHED_TS_SQL_EXPR
from feedlake.streaming.sources import read_stream
from feedlake.workspace import lasting_dir, unique_name

BOARD = "source_id bigint, rank int, url string, title string, author string, published_ts timestamp"


def start_board(spark: SparkSession, tables_dir: str, table: str, k: int, trigger: dict) -> StreamingQuery:
    """Keep ``table`` at the ``k`` latest published urls of every source; returns the running query.

    The newest version of each url lies in the state store, whatever order versions arrive in. A
    newer version may take a url off the board, so each refresh ranks the state, not the old board.
    """
    arts = R.explode_articles(R.classify_bodies(read_stream(spark, tables_dir, "feed_responses")), ("response_id", "source_id", "fetched_at"),
                              ("url", "title", "author", "publishedAt"))
    newest = arts.groupBy("source_id", "url").agg(F.max(F.struct(*FETCH_ORDER, "title", "author", "publishedAt")).alias("v"))

    def refresh(versions: DataFrame, _: int) -> None:
        listed = versions.select("source_id", "url", "v.title", "v.author", parse_instant(F.col("v.publishedAt")).alias("published_ts")).filter("published_ts IS NOT NULL")
        board = top_k_per_group(listed, "source_id", [F.desc("published_ts"), F.asc("url")], k)
        T.staged_rewrite(spark, table, board.select("source_id", F.col("rank").cast("int").alias("rank"), "url", "title", "author", "published_ts"))

    return newest.writeStream.outputMode("complete").foreachBatch(refresh).option("checkpointLocation", lasting_dir(spark, f"{table}/checkpoint")).trigger(
        **trigger).start()


def stream_live_board(spark: SparkSession, tables_dir: str, target: str | None = None, k: int = 10) -> DataFrame:
    """The board after everything that has arrived; a further call with the same ``target`` goes on from there."""
    name = T.open_empty(spark, target or unique_name("live_board"), BOARD)
    start_board(spark, tables_dir, name, k, {"availableNow": True}).awaitTermination()
    return spark.table(name)


STREAM_LIVE_BOARD_SQL = "WITH " + ARTICLE_ROWS_SQL + f""",
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, url ORDER BY fetched_at DESC, response_id DESC, position DESC) AS k
                          FROM articles) WHERE k = 1),
t AS (SELECT source_id, url, title, author, {PUBLISHED_TS_SQL_EXPR} AS published_ts FROM newest)
SELECT source_id, CAST(rank AS INTEGER), url, title, author, published_ts
FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY published_ts DESC, url) AS rank FROM t WHERE published_ts IS NOT NULL) WHERE rank <= 10"""
