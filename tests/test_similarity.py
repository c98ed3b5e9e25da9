import itertools
import random

from pyspark.sql import functions as F

from feedlake.operators.similarity import shared_keys, similar_pairs
from feedlake.plans import similarity as SIM
from feedlake.plans.feeds import COLLECT_FEED_ARTICLES_SQL
from conftest import duck_for
from test_analytics import _words


def _article_rows(tables):
    return duck_for(tables).execute(
        "SELECT url, title, description FROM (" + COLLECT_FEED_ARTICLES_SQL + ")").fetchall()


def test_components_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        rows = _article_rows(tables)
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        by_content = {}
        for url, t, d in rows:
            find(url)
            by_content.setdefault((t, d), []).append(url)
        for urls in by_content.values():
            for u in urls[1:]:
                ra, rb = find(urls[0]), find(u)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        groups = {}
        for u in parent:
            groups.setdefault(find(u), []).append(u)
        want = {u: (min(g), len(g)) for g in groups.values() for u in g}
        got = {r.url: (r.group_id, r.group_size) for r in SIM.group_syndicated_copies(spark, tables).collect()}
        assert got == want


def test_near_duplicates_brute_force(spark, sf01):
    titles = sorted({t for _, t, _ in _article_rows(sf01)})
    ws = {t: _words(t, 1) for t in titles}
    ws = {t: w for t, w in ws.items() if len(w) >= 3}
    want = set()
    for a, b in itertools.combinations(sorted(ws), 2):
        j = len(ws[a] & ws[b]) / len(ws[a] | ws[b])
        if j >= 0.8:
            want.add((a, b, round(j, 9)))
    got = {(r.title_a, r.title_b, round(r.jaccard, 9)) for r in SIM.near_duplicate_titles(spark, sf01).collect()}
    assert got == want
    assert want


def test_texts_that_share_one_word_are_not_compared(spark):
    rows = [(i, [f"rare{i % 2}", *[f"w{i}-{j}" for j in range(7)]]) for i in range(40)]
    keys = spark.createDataFrame(rows, "id int, o array<string>").select("id", F.explode(shared_keys(F.col("o"), 0.8)).alias("key"))
    assert keys.groupBy("key").count().filter("count > 1").isEmpty()


def test_similar_pairs_of_all_lengths(spark):
    rng = random.Random(5)
    texts = set()
    for size in [1, 2, 3, 4, 5, 8, 12, 45, 58, 60, 61, 66, 75, 90]:
        for _ in range(3):
            own = [f"w{rng.randrange(200)}" for _ in range(size)]
            texts |= {" ".join(own), " ".join(own[:-1] + ["new"]), " ".join(own + ["more"] * (size > 1) + [f"x{i}" for i in range(size // 5)])}
    texts.discard("")
    for threshold in (0.4, 0.8, 1.0):
        want = set()
        for a, b in itertools.combinations(sorted(texts), 2):
            x, y = set(a.split()), set(b.split())
            if len(x & y) / len(x | y) >= threshold:
                want.add((a, b))
        got = similar_pairs(spark.createDataFrame([(t,) for t in texts], "t string"), "t", threshold).collect()
        assert len(got) == len(want) and {(r.a, r.b) for r in got} == want
