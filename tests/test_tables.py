import pytest

from feedlake.plans import tables as TB
from conftest import assert_same_rows, duck_for

CASES = [
    ("save_articles_table", TB.replace_articles_table, TB.SAVE_ARTICLES_TABLE_SQL),
    ("append_table", TB.append_table, TB.APPEND_TABLE_SQL),
    ("append_new", TB.append_new, TB.APPEND_NEW_SQL),
    ("upsert_latest_articles", TB.upsert_latest_articles, TB.UPSERT_LATEST_ARTICLES_SQL),
    ("article_version_history", TB.article_version_history, TB.ARTICLE_VERSION_HISTORY_SQL),
    ("load_batches_in_order", TB.load_batches_in_order, TB.LOAD_BATCHES_IN_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_jobs_match_sql(spark, data_root, scale, name, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck_for(tables), sql)


def test_save_refuses_existing_table_in_error_mode(spark, sf01):
    TB.save_articles_table(spark, sf01, database="news_err", table="t1")
    n = spark.table("news_err.t1").count()
    with pytest.raises(ValueError):
        TB.save_articles_table(spark, sf01, database="news_err", table="t1")
    assert spark.table("news_err.t1").count() == n
    with pytest.raises(ValueError):
        TB.save_articles_table(spark, sf01, database="bad-name", table="t1")


def test_reruns_change_nothing(spark, sf01):
    a = TB.append_new(spark, sf01, target="an_rerun")
    n = a.count()
    assert TB.append_new(spark, sf01, target="an_rerun").count() == n
    u = sorted(TB.upsert_latest_articles(spark, sf01, target="up_rerun").collect())
    assert sorted(TB.upsert_latest_articles(spark, sf01, target="up_rerun").collect()) == u


def test_append_table_doubles_on_second_append(spark, sf01):
    n = TB.append_table(spark, sf01, target="twice").count()
    assert TB.append_table(spark, sf01, target="twice").count() == 2 * n


def test_batch_replay_resumes(spark, sf01, tmp_path):
    log = str(tmp_path / "log")
    first = TB.load_batches_in_order(spark, sf01, target="resume_t", progress_path=log).collect()
    again = TB.load_batches_in_order(spark, sf01, target="resume_t", progress_path=log).collect()
    assert sorted(first) == sorted(again)
    assert first[-1]["stored"] == spark.table("resume_t").count() or max(r["stored"] for r in first) == \
        spark.table("resume_t").count()


def test_versions_stitch_across_days(spark):
    import datetime as dt
    # made-up fetches of one url: content A, A, B on day 1; B, A on day 2; A on day 3; a second url once
    t = [dt.datetime(2026, 3, d, h) for d, h in ((1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 5))]
    titles = ["A", "A", "B", "B", "A", "A"]
    rows = [("u", t[i], i, 0, titles[i], "d", "au", "p") for i in range(6)]
    rows.append(("v", t[0], 99, 1, "X", None, "au", "p"))
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp, response_id long, position int, "
                                     "title string, description string, author string, publishedAt string")
    got = sorted((r.url, r.version, r.title, r.valid_from, r.valid_to, r.is_current, r.rows)
                 for r in TB.version_history(df).collect())
    assert got == [
        ("u", 1, "A", t[0], t[2], False, 2),
        ("u", 2, "B", t[2], t[4], False, 2),
        ("u", 3, "A", t[4], None, True, 2),
        ("v", 1, "X", t[0], None, True, 1),
    ]


def test_batch_replay_recovers_a_day_appended_but_not_logged(spark, sf01, tmp_path):
    full = TB.load_batches_in_order(spark, sf01, target="partial_t", progress_path=str(tmp_path / "log1"))
    rows = sorted(full.collect())
    # a stop after the third day's append but before its log row: the log holds two days only
    spark.createDataFrame(rows[:2]).write.parquet(str(tmp_path / "log2"))
    first_three = [r.day for r in rows[:3]]
    kept = spark.table("partial_t").filter(spark.table("partial_t").loaded_day.isin(first_three))
    kept.write.saveAsTable("partial_u", path=str(tmp_path / "partial_u"))
    resumed = TB.load_batches_in_order(spark, sf01, target="partial_u", progress_path=str(tmp_path / "log2"))
    assert sorted(resumed.collect()) == rows
    assert spark.table("partial_u").count() == spark.table("partial_t").count()
