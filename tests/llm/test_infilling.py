"""Rearranged texts against a plain Python version, on made-up texts with odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedlake.llm import infilling

TEXTS = [None, "", "a", "é€😀\x00\n", "holds <M> itself", "< P> <P", "word " * 50_000, *[f"text number {i}, with ümlaut 😀 and\nlines {i * i}" for i in range(300)]]


def plain_version(doc, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()
    a, b, order, first = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or order % 100 >= 90:
        return len(text), "plain", None, None, text
    if first % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, form string, draws string").repartition(3)


@pytest.mark.parametrize("block", [infilling.BLOCK_BYTES, 100])
def test_parts_and_round_trip(docs, monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block)
    made = infilling.with_movable_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in made} == {i: plain_version(i, t) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.back for r in made} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_repeated_rows_and_rows_without_id(spark):
    made = infilling.with_movable_middle(spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id")], "doc_id long, text string"))
    rows = sorted(map(tuple, made.collect()), key=str)
    assert len(rows) == 3 and rows[0] == rows[1] and rows[2][0] is None


def test_empty_table(docs):
    assert infilling.with_movable_middle(docs.limit(0)).count() == 0


def test_query_over_a_folder(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = infilling.infilling_documents(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
                          ("output_sha256", "string"), ("restored_sha256", "string")]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: (r.output_sha256, r.restored_sha256) for r in got.collect()} == {
        i: (sha(plain_version(i, t)[4]), sha(t or "")) for i, t in enumerate(TEXTS)}
