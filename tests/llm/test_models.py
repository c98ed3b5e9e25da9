"""Trained and approximate operators against held-out accuracy and brute force."""

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm import neighbours, pages, secrets, toxicity
from feedlake.llm.store import table


def test_toxicity_on_held_out_texts(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = toxicity.toxic_documents(spark, tables).join(table(spark, tables, "labels"), "doc_id").filter("held_out and toxic is not null")
    rows = scored.select("predicted", "toxic").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right / len(rows) > 0.97
    assert sum(r.predicted and r.toxic for r in rows) > 0.8 * sum(r.toxic for r in rows)


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 16))
    points[40:60] = points[40]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
    hits = 0
    for q in range(0, 3000, 50):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert set(got) == set(range(0, 3000, 50)) and hits / 600 >= 0.9


def test_pages_of_unseen_layout(spark):
    """Made-up pages; the host's slogan has no telling tag and is known as template only by comparison."""
    body = ["First &amp; best\n story", "Second tale", "Third one", "Fourth thing", "Fifth"]
    html = [f"<html><head><title>t</title></head><body><nav>Home</nav><div class=slogan>We write</div><main><h1>{b}</h1><p>More on {b}<p>End {i}</main>"
            f"<script>var a = '<p>no</p>';</script><div class='comments'>nice</div><form><input>Go</form></body></html>" for i, b in enumerate(body)]
    rows = [(i, "http://a.example.org/x", h) for i, h in enumerate(html)] + [(9, None, None), (10, "http://b.example.org", "")]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[0] == "First & best story\nMore on First & best story\nEnd 0" and got[4] == "Fifth\nMore on Fifth\nEnd 4"
    assert got[9] == "" and got[10] == ""


def test_secret_findings_and_forest(spark):
    """Made-up credentials and checksums."""
    rows = [(i, f'{"secret = " if i % 2 else "commit "}"{(i * 7919 + 11) ** 9:030x}" end') for i in range(1, 200)] + [(900, None), (901, "")]
    found = secrets.findings(spark.createDataFrame(rows, "doc_id long, text string"))
    first = found.filter("doc_id = 1").first()
    assert first.start == rows[0][1].index('"') + 1 and rows[0][1][first.start:].startswith(first.value)
    model = secrets.fit(found.filter("doc_id < 100").withColumn("secret", (F.col("doc_id") % 2).cast("int")))
    scored = secrets.scan(spark.createDataFrame(rows[99:], "doc_id long, text string"), model).collect()
    assert len(scored) == 100 and all(r.secret == bool(r.doc_id % 2) for r in scored)
