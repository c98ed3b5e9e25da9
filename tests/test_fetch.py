import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from feedlake.operators import responses as R
from feedlake.sources import http

# Bodies below are made up for the test; the key is a made-up secret, not a real credential.
FAKE_KEY = "test-key-not-real-123"

# the fake transports below live in this test module, which executors cannot import: ship them by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_key():
    return FAKE_KEY


class FileTransport:
    """Serves bodies from local files named after the request's source parameter."""

    def __init__(self, folder, fail_status=None):
        self.folder, self.fail_status = folder, fail_status

    def __call__(self, url, timeout):
        from urllib.parse import parse_qs, urlsplit
        q = parse_qs(urlsplit(url).query)
        assert q.get("apiKey") == [FAKE_KEY]
        if self.fail_status:
            return self.fail_status, "<html>down</html>"
        with open(os.path.join(self.folder, q["source"][0] + ".json"), encoding="utf-8") as f:
            return 200, f.read()


def _requests(spark):
    return spark.createDataFrame([(1, "https://feeds.example.org/v1?source=a"),
                                  (2, "https://feeds.example.org/v1?source=b")], "source_id long, url string")


def test_fetch_then_parse(spark, tmp_path):
    (tmp_path / "a.json").write_text(' \r\n{"status":"ok","source":"a","sortBy":"top","articles":[{"author":"x",'
                                     '"title":"t","description":"d","url":"u","urlToImage":"i",'
                                     '"publishedAt":"2024-01-02T03:04:05Z"}]}\r\n')
    (tmp_path / "b.json").write_text('{"status":"ok","source":"b","sortBy":"top","articles":[{"author":null}]}')
    out = http.fetch(_requests(spark), FileTransport(str(tmp_path)), key_provider=fake_key).collect()
    by = {r.source_id: r for r in out}
    assert by[1].http_status == 200 and by[1].body.startswith("{") and by[1].body.endswith("}")
    for r in out:
        assert all(FAKE_KEY not in str(v) for v in r)
    bodies = spark.createDataFrame([(r.source_id, r.source_id, r.body) for r in out],
                                   "response_id long, source_id long, body string")
    arts = R.article_rows(bodies).collect()
    assert [(a.response_id, a.title) for a in arts] == [(1, "t")]


def test_errors_fail_or_are_recorded(spark, tmp_path):
    failing = FileTransport(str(tmp_path), fail_status=500)
    with pytest.raises(Exception):
        http.fetch(_requests(spark), failing, key_provider=fake_key).collect()
    rec = http.fetch(_requests(spark), failing, key_provider=fake_key, on_error="record").collect()
    assert {r.error for r in rec} == {"HTTP 500"} and {r.http_status for r in rec} == {500}


def test_key_never_in_errors(spark):

    def leaky(url, timeout):
        raise OSError(f"cannot open {url}")

    rec = http.fetch(_requests(spark), leaky, key_provider=fake_key, on_error="record")
    rows = rec.collect()
    assert all(FAKE_KEY not in (r.error or "") for r in rows) and all(r.error for r in rows)
    assert FAKE_KEY not in rec._jdf.queryExecution().toString()


def test_java_trim():
    assert http.java_trim("\x00\t {a} \r\n\x1f") == "{a}"
    assert http.java_trim(None) is None
