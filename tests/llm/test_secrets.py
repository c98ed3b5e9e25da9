"""Which values a scan takes as candidates. All credentials here are made up."""

from feedlake.llm import secrets


def test_short_long_and_odd_values(spark):
    long = "Zm9vYmFy" * 40
    rows = {"password=hunter22": ["hunter22"], 'the secret: "p@ss.w0rd!$" here': ["p@ss.w0rd!$"], "(token = a.b!c), then": ["a.b!c"], f"key {long} end": [long],
            f"token {long}.{long}": [f"{long}.{long}"], "no such thing here": [], "password": [], "{'api_key': 'x1'}": ["x1"]}
    found = secrets.findings(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    texts = list(rows)
    assert {t: [r.value for r in found if r.doc_id == i] for i, t in enumerate(texts)} == rows
    assert all(texts[r.doc_id][r.start:].startswith(r.value) for r in found)
