"""Jobs over delivered delimited article files (``article_lines``) and line export.

``article_lines`` holds one row per delivered line (``file_name, line_no, line``);
a file delivered twice repeats its rows exactly. Jobs that count deliveries keep
those repeats; jobs that count lines reduce them to one row per
``(file_name, line_no)`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text as X
from feedlake.operators import delimited as D
from feedlake.operators.tables import write_quarantine
from feedlake.plans.feeds import ARTICLE_ROWS_SQL, feed_articles
from feedlake.schemas import LINE_ARTICLE_FIELDS
from feedlake.sources.tables import read_table
from feedlake.workspace import run_dir


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_lines", spread=True)


# DuckDB statement of the line parser: kept fields and their count per stored line.
PARSED_LINES_SQL = """
parsed AS (
  SELECT *, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS parts FROM article_lines
),
counted AS (
  SELECT *, coalesce(list_max(list_transform(parts, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)
         AS field_count
  FROM parsed
),
accepted AS (
  SELECT file_name, line_no, parts[1] AS title, parts[2] AS author, parts[3] AS publishedAt,
         parts[4] AS description, parts[5] AS url
  FROM counted WHERE field_count = 5
)"""


def scan_delimited(spark: SparkSession, tables_dir: str, delimiter: str = D.TAB) -> DataFrame:
    """Every stored line that parses, as five named fields (repeated deliveries kept)."""
    return D.accepted(lines(spark, tables_dir), delimiter)


SCAN_DELIMITED_SQL = "WITH " + PARSED_LINES_SQL + "\nSELECT * FROM accepted"


def scan_rejects(spark: SparkSession, tables_dir: str, delimiter: str = D.TAB) -> DataFrame:
    """Every stored line that does not parse, verbatim, with the field count seen."""
    return D.rejected(lines(spark, tables_dir), delimiter)


SCAN_REJECTS_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) FROM counted WHERE field_count <> 5"""


def link_keyword_lines(spark: SparkSession, tables_dir: str, keyword: str = "bear",
                       delimiter: str = D.TAB) -> DataFrame:
    """Accepted lines whose title or description mentions ``keyword``, as HTML links."""
    acc = D.accepted(lines(spark, tables_dir), delimiter)
    return acc.filter(X.mentions(keyword)).select("file_name", "line_no",
                                                  X.link(F.col("url"), F.col("title")).alias("link"))


LINK_KEYWORD_LINES_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT file_name, line_no, '<a href=' || url || '>' || title || '</a>' FROM accepted
WHERE contains(title, 'bear') OR contains(description, 'bear')"""


def line_reject_stats_by_file(spark: SparkSession, tables_dir: str, delimiter: str = D.TAB) -> DataFrame:
    """Per delivered file: distinct lines, and how many the reader accepted and rejected."""
    f = D.with_fields(lines(spark, tables_dir).dropDuplicates(["file_name", "line_no"]), delimiter)
    ok = (F.col("field_count") == 5).cast("long")
    return f.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(ok).alias("accepted"), F.sum(1 - ok).alias("rejected"))


LINE_REJECT_STATS_BY_FILE_SQL = "WITH " + PARSED_LINES_SQL + """,
once AS (SELECT DISTINCT file_name, line_no, field_count FROM counted)
SELECT file_name, count(*), count(*) FILTER (WHERE field_count = 5), count(*) FILTER (WHERE field_count <> 5)
FROM once GROUP BY file_name"""


def repeated_line_articles(spark: SparkSession, tables_dir: str, delimiter: str = D.TAB) -> DataFrame:
    """Articles (all five fields equal) delivered in two or more distinct files."""
    acc = D.accepted(lines(spark, tables_dir).dropDuplicates(["file_name", "line_no"]), delimiter)
    per_file = acc.groupBy(*LINE_ARTICLE_FIELDS, "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*LINE_ARTICLE_FIELDS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("lines")).filter(F.col("files") >= 2)


REPEATED_LINE_ARTICLES_SQL = "WITH " + PARSED_LINES_SQL + """,
once AS (SELECT DISTINCT * FROM accepted)
SELECT title, author, publishedAt, description, url, count(DISTINCT file_name), count(*)
FROM once GROUP BY ALL HAVING count(DISTINCT file_name) >= 2"""


def _export(spark: SparkSession, rows: DataFrame, keys: list[str], delimiter: str, out_dir: str | None,
            name: str) -> DataFrame:
    """Write exportable lines as text files and the rest to a reject folder; report both."""
    # computed once and reused by both outputs and the report
    rendered = rows.select(*keys, *LINE_ARTICLE_FIELDS, D.line_of(delimiter).alias("line")).checkpoint(eager=True)
    report = rendered.select(*keys, "line", F.col("line").isNotNull().alias("exported"))
    target = out_dir or run_dir(spark, name)
    rendered.filter(F.col("line").isNotNull()).select("line").write.mode("errorifexists").text(f"{target}/lines")
    write_quarantine(spark, rendered.filter(F.col("line").isNull()).drop("line"), f"{target}/rejects", name)
    return report


def export_store_delimited(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the keyed store as TAB lines the parser reads back unchanged; report per id."""
    store = read_table(spark, tables_dir, "stored_articles")
    return _export(spark, store, ["id"], D.TAB, out_dir, "store_export")


EXPORT_STORE_DELIMITED_SQL = """
SELECT id, CASE WHEN ok THEN concat_ws(chr(9), title, author, publishedAt, description, url) END, ok
FROM (SELECT *, NOT (regexp_matches(title || author || publishedAt || description || url, '[\\t\\n\\r]'))
                AND url <> '' AS ok FROM stored_articles)"""


def write_delimited(spark: SparkSession, tables_dir: str, delimiter: str = D.TAB,
                    out_dir: str | None = None) -> DataFrame:
    """Write feed articles as delimited lines in the basic field order; report per article."""
    arts = feed_articles(spark, tables_dir, keep=("response_id",), fields=LINE_ARTICLE_FIELDS)
    return _export(spark, arts, ["response_id", "position"], delimiter, out_dir, "feed_lines")


WRITE_DELIMITED_SQL = "WITH " + ARTICLE_ROWS_SQL + """
SELECT response_id, position,
  CASE WHEN ok THEN concat_ws(chr(9), title, author, publishedAt, description, url) END, ok
FROM (SELECT *, NOT (regexp_matches(title || author || publishedAt || description || url, '[\\t\\n\\r]'))
                AND url <> '' AS ok FROM articles)"""
