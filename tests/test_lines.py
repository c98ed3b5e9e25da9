import pytest
from pyspark.sql import functions as F

from feedlake.operators import delimited as D
from feedlake.plans import lines
from feedlake.schemas import LINE_ARTICLE_FIELDS
from conftest import assert_same_rows, duck_for

CASES = [
    ("scan_delimited", lines.scan_delimited, lines.SCAN_DELIMITED_SQL),
    ("scan_rejects", lines.scan_rejects, lines.SCAN_REJECTS_SQL),
    ("link_keyword_lines", lines.link_keyword_lines, lines.LINK_KEYWORD_LINES_SQL),
    ("line_reject_stats_by_file", lines.line_reject_stats_by_file, lines.LINE_REJECT_STATS_BY_FILE_SQL),
    ("repeated_line_articles", lines.repeated_line_articles, lines.REPEATED_LINE_ARTICLES_SQL),
    ("export_store_delimited", lines.export_store_delimited, lines.EXPORT_STORE_DELIMITED_SQL),
    ("write_delimited", lines.write_delimited, lines.WRITE_DELIMITED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_jobs_match_sql(spark, data_root, scale, name, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck_for(tables), sql)


EDGE_LINES = [  # (line with → as the delimiter, accepted?, field count)
    ("a→b→c→d→e", True, 5),
    ("a→b→c→d", False, 4),
    ("a→b→c→d→", False, 4),
    ("a→b→c→d→e→→", True, 5),
    ("→→→→e", True, 5),
    ("a→b→c→d→e→f", False, 6),
    ('"a→b"→c→d→e', True, 5),
    ("→→→→", False, 0),
    ("", False, 0),
    ("a→b→c→d→e\r", True, 5),
]


@pytest.mark.parametrize("delim", ["\t", ";", ";;", "\\t"])
def test_parser_edge_cases(spark, delim):
    rows = [("f", i, line.replace("→", delim)) for i, (line, _, _) in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    acc = {r.line_no for r in D.accepted(df, delim).collect()}
    rej = {r.line_no: r.field_count for r in D.rejected(df, delim).collect()}
    for i, (_, ok, n) in enumerate(EDGE_LINES):
        assert (i in acc) == ok, EDGE_LINES[i]
        if not ok:
            assert rej[i] == n, EDGE_LINES[i]
    assert len(acc) + len(rej) == len(EDGE_LINES)


def test_regex_characters_are_literal(spark):
    df = spark.createDataFrame([("f", 1, "a.b.c.d.e"), ("f", 2, "a|b|c|d|e")], "file_name string, line_no long, line string")
    assert [r.title for r in D.accepted(df, ".").collect()] == ["a"]
    assert [r.url for r in D.accepted(df, "|").collect()] == ["e"]


def test_written_lines_read_back(spark, sf01, tmp_path):
    out = str(tmp_path / "export")
    report = lines.export_store_delimited(spark, sf01, out_dir=out)
    n_exported = report.filter("exported").count()
    text = spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")
    back = D.accepted(text.select(F.lit("x").alias("file_name"), F.lit(0).alias("line_no"), "line"), keep=())
    store = spark.read.parquet(f"{sf01}/stored_articles.parquet").select("title", "author", "publishedAt",
                                                                         "description", "url")
    assert back.count() == n_exported
    assert back.exceptAll(store).count() == 0
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() + n_exported == store.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_and_rejected_partition_the_input(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    total = spark.read.parquet(f"{tables}/article_lines.parquet").count()
    assert lines.scan_delimited(spark, tables).count() + lines.scan_rejects(spark, tables).count() == total


def test_lines_with_a_long_delimiter_read_back(spark):
    rows = [("a;", "b", "t", "d", "u"), ("a", ";b", "t", "d", "u"), ("a;b", "", "t", ";", "u"), ("a;b", "", "t", "d", "u;")]
    written = spark.createDataFrame(rows, list(LINE_ARTICLE_FIELDS)).select(*LINE_ARTICLE_FIELDS, D.line_of(";;").alias("line"))
    lines_of = {tuple(r)[:5]: r.line for r in written.collect()}
    # "a" + ";;" + ";b" splits after the first two semicolons, so it does read back
    assert [lines_of[r] for r in rows] == [None, "a;;;b;;t;;d;;u", None, "a;b;;;;t;;d;;u;"]
    back = D.accepted(written.filter("line is not null"), ";;", keep=("line",))
    assert {tuple(r)[1:] for r in back.collect()} == {rows[1], rows[3]}
