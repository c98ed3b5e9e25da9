"""Fetching feed bodies over HTTP on the executors.

One GET per request row runs inside ``mapInPandas`` tasks, so fetch concurrency
is the number of partitions of the request table. The API key is obtained on the
executor (by default from an environment variable) and added to the URL there: it never
appears in a column, a query plan, a checkpoint or an error message.

The transport is injectable: any picklable callable ``(url, timeout) ->
(status, body)`` can replace the default ``urllib`` one (tests use local files).
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Transport = Callable[[str, float], tuple[int | None, str]]

# What asks for ``source_id, url`` and further columns that number the request, and returns each row with its
# answer: ``http_status, body, error, fetched_at``. Jobs that fetch take one, so tests and replays need no network.
Fetcher = Callable[[DataFrame], DataFrame]

ANSWER = "http_status int, body string, error string, fetched_at timestamp"


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str]:
    """GET ``url`` and return ``(status, text)``; HTTP errors return their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return getattr(resp, "status", None) or 200, resp.read().decode(charset, errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def java_trim(text: str | None) -> str | None:
    """Strip every leading and trailing character up to U+0020, as the JVM's String.trim does."""
    if text is None:
        return None
    i, j = 0, len(text)
    while i < j and text[i] <= " ":
        i += 1
    while j > i and text[j - 1] <= " ":
        j -= 1
    return text[i:j]


def _with_key(url: str, key: str | None, param: str) -> str:
    if not key:
        return url
    sep = "&" if urllib.parse.urlsplit(url).query else "?"
    return f"{url}{sep}{param}={urllib.parse.quote_plus(key)}"


def env_key(name: str) -> Callable[[], str | None]:
    """A key provider that reads environment variable ``name`` where it runs (on the executor)."""

    def provide() -> str | None:
        return os.environ.get(name)

    return provide


def _fetcher(transport: Transport, key_provider: Callable[[], str | None] | None, key_param: str,
             timeout: float, on_error: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = key_provider() if key_provider else None
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                now = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body = transport(_with_key(url, key, key_param), timeout)
                    error = None if status is None or status < 300 else f"HTTP {status}"
                except Exception as e:  # every transport failure becomes a recorded error
                    status, body, error = None, None, type(e).__name__ + ": " + str(e)
                if error and key:
                    error = error.replace(key, "***").replace(urllib.parse.quote_plus(key), "***")
                if error and on_error == "fail":
                    raise RuntimeError(f"fetch of {url} failed: {error}")
                out.append((status, java_trim(body), error, now))
            answers = pd.DataFrame(out, columns=["http_status", "body", "error", "fetched_at"], index=pdf.index)
            yield pd.concat([pdf, answers.astype({"http_status": "Int32"})], axis=1)

    return fetch


def fetch(requests: DataFrame, transport: Transport = urllib_transport,
          key_provider: Callable[[], str | None] | None = None, key_param: str = "apiKey", timeout: float = 30.0, on_error: str = "fail",
          concurrency: int | None = None) -> DataFrame:
    """Fetch the ``url`` of each row; returns the rows with status, trimmed body, error and fetch time.

    ``on_error='fail'`` fails the task on an error or a status of 300 and above;
    ``on_error='record'`` keeps going and puts the reason in ``error``.
    ``concurrency`` spreads the requests over that many tasks. ``key_provider`` is
    called on the executor (see :func:`env_key`), so the key is never shipped in
    the plan.
    """
    if on_error not in ("fail", "record"):
        raise ValueError("on_error must be 'fail' or 'record'")
    reqs = requests.repartition(concurrency) if concurrency else requests
    asked = ", ".join(f"`{name}` {kind}" for name, kind in requests.dtypes)
    return reqs.mapInPandas(_fetcher(transport, key_provider, key_param, timeout, on_error), f"{asked}, {ANSWER}")


def http_fetcher(key_env: str | None = "FEED_API_KEY", **options) -> Fetcher:
    """A fetcher over HTTP that records failures; the key is in environment variable ``key_env`` of the executors.

    ``options`` are those of :func:`fetch`.
    """
    return functools.partial(fetch, key_provider=env_key(key_env) if key_env else None, on_error="record", **options)
