"""Declared schemas of the raw tables and of the records built from them.

Every reader uses these instead of schema inference, so a changed upstream file
fails loudly rather than silently re-typing a column.
"""

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SOURCES = _struct(
    ("source_id", L), ("source", S), ("name", S), ("category", S), ("language", S),
    ("sort_by", S), ("endpoint", S), ("api_version", S), ("active", B), ("added_at", TS),
)

FEED_RESPONSES = _struct(
    ("response_id", L), ("source_id", L), ("request_url", S), ("fetched_at", TS),
    ("received_at", TS), ("http_status", I), ("error", S), ("body", S),
)

ARTICLE_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

STORED_ARTICLES = _struct(
    ("id", L), ("title", S), ("author", S), ("publishedAt", S), ("description", S), ("url", S),
)

RECORD_REQUESTS = _struct(
    ("request_id", L), ("op", S), ("raw_id", S), ("title", S), ("author", S),
    ("publishedAt", S), ("description", S), ("url", S), ("requested_at", TS),
)

FEED_FLAGS = _struct(("key", S), ("value", S), ("set_at", TS))

FLAG_UPDATES = _struct(("change_id", L), ("key", S), ("value", S), ("updated_at", TS))

SUBJECT_ARTICLES = _struct(("article_id", L), ("fetched_at", TS), ("title", S), ("description", S))

DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

TABLES = {
    "feed_sources": FEED_SOURCES,
    "feed_responses": FEED_RESPONSES,
    "article_lines": ARTICLE_LINES,
    "stored_articles": STORED_ARTICLES,
    "record_requests": RECORD_REQUESTS,
    "feed_flags": FEED_FLAGS,
    "flag_updates": FLAG_UPDATES,
    "subject_articles": SUBJECT_ARTICLES,
    "documents": DOCUMENTS,
}

# Field names of a feed article, in the order the feed delivers them.
FEED_ARTICLE_FIELDS = ["author", "title", "description", "url", "urlToImage", "publishedAt"]

# Field names of a delimited (basic) article, in line order.
LINE_ARTICLE_FIELDS = ["title", "author", "publishedAt", "description", "url"]

FEED_ARTICLE = _struct(*[(f, S) for f in FEED_ARTICLE_FIELDS])

# One row per article of a valid feed body.
ARTICLE_ROWS = _struct(
    ("response_id", L), ("source_id", L), ("position", I),
    *[(f, S) for f in FEED_ARTICLE_FIELDS],
)

# The keyed article store.
STORE = STORED_ARTICLES
STORE_COLUMNS = ["id"] + LINE_ARTICLE_FIELDS
