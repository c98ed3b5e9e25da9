"""Every corpus job over empty tables, and over columns whose names the operators use inside."""

import pytest
from pyspark.sql import functions as F
from feedlake.llm import infilling, licenses, packing, pages, passages, secrets, token_files


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "token = 'aB3dE5gH7jK9mN1pQ3s'")], "doc_id long, text string")  # made up for the test
    assert secrets.fit(secrets.findings(docs).withColumn("secret", F.lit(1))) is None
    assert all(r.secret for r in secrets.scan(docs, None).collect())


CLASHES = ["root", "anchors", "_drop", "_doc", "lines", "words", "block", "n_lines", "spans", "a", "b", "h", "n", "d", "r"]


@pytest.mark.parametrize("operator", [passages.without_repeated_passages, licenses.detect,
                                      infilling.with_movable_middle, lambda d: packing.pack(d, packing.read_vocabulary())])
def test_clashing_names(spark, operator):
    text = " ".join(f"word{i}" for i in range(60))
    plain = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    named = plain.select("*", *[F.lit("x").alias(c) for c in CLASHES])
    want = operator(plain)
    assert sorted(map(tuple, operator(named).select(want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
