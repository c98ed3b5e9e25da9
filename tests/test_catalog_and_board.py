import math
import re
import shutil
import unicodedata

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_for, rows_of_spark
from feedlake.plans import catalog, keywords, settings
from feedlake.streaming import board
from feedlake.workspace import unique_name

JOBS = [(catalog.build_article_catalog, catalog.BUILD_ARTICLE_CATALOG_SQL), (catalog.publish_dashboard_counts, catalog.PUBLISH_DASHBOARD_COUNTS_SQL),
        (settings.collect_by_settings, settings.COLLECT_BY_SETTINGS_SQL), (board.stream_live_board, board.STREAM_LIVE_BOARD_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("job", [catalog.build_article_catalog, catalog.publish_dashboard_counts, settings.collect_by_settings])
def test_second_run_changes_nothing(spark, sf01, job):
    name = unique_name("twice")
    assert rows_of_spark(job(spark, sf01, name)) == rows_of_spark(job(spark, sf01, name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggested_keywords(spark, data_root, scale):
    def words(text):
        text = unicodedata.normalize("NFKC", text or "").lower()
        return set(re.findall(r"[^\W_]+", "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)))

    arts = {(r["title"], r["description"]) for r in pq.read_table(f"{data_root}/{scale}/subject_articles.parquet").to_pylist()}
    held = [(t, d, words(t) | words(d)) for t, d in arts]
    want = []
    for keyword in ("health", "court", "storm"):
        hit = [w for t, d, w in held if keyword in (t or "") or keyword in (d or "")]
        scores = []
        for word in set().union(*hit):
            a, n = sum(word in w for w in hit), sum(word in w for *_, w in held)
            score = round(a * math.log(a * len(held) / (len(hit) * n)), 6)
            if keyword not in word and score > 0:
                scores.append((-score, word, a, n))
        want += [(keyword, k, word, a, n, pytest.approx(-s, abs=1.5e-6)) for k, (s, word, a, n) in enumerate(sorted(scores)[:10], 1)]
    got = keywords.suggest_keywords(spark, f"{data_root}/{scale}")
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda r: r[:2])
