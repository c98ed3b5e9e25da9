"""Text predicates and renderers as Column expressions; all JVM-side except NFKC folding."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters replaced by safe_link's HTML escaping, with their entities.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]

ARTICLE_TEMPLATE = "Article:\n  Title: %s\n  Author: %s\n  Date: %s\n  URL: %s\n  Description: %s"
RESPONSE_TEMPLATE = "Response:\n  Status: %s\n  Source: %s\n  Articles: %s"


def contains(text: Column, keyword) -> Column:
    """Case-sensitive literal substring test; NULL text gives NULL, which filters treat as false.

    Left bare (no ``coalesce``) so that a filter on a stored column reaches the
    Parquet scan as a pushed ``StringContains`` predicate.
    """
    kw = keyword if isinstance(keyword, Column) else F.lit(keyword)
    return text.contains(kw)


def mentions(keyword, columns: Sequence[str] = ("title", "description")) -> Column:
    """True when any of ``columns`` contains ``keyword`` (a NULL field hides nothing).

    Never NULL: safe to store or negate, not only to filter on.
    """
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(contains(F.col(c), keyword), F.lit(False))
    return cond


def mentions_any(keywords: Sequence[str], columns: Sequence[str] = ("title", "description")) -> Column:
    """True when some keyword occurs in some column; an empty list matches nothing."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | mentions(kw, columns)
    return cond


def html_escape(c: Column) -> Column:
    out = c
    for ch, ent in HTML_ESCAPES:  # '&' first so entities are not escaped twice
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def link(url: Column, title: Column) -> Column:
    """``<a href=URL>TITLE</a>`` verbatim: no quotes and no escaping."""
    return F.concat(F.lit("<a href="), url, F.lit(">"), title, F.lit("</a>"))


def safe_link(url: Column, title: Column) -> Column:
    """The same link with a quoted href and HTML-escaped url and title."""
    return F.concat(F.lit('<a href="'), html_escape(url), F.lit('">'), html_escape(title), F.lit("</a>"))


def _verbatim(c: Column) -> Column:
    # format_string prints NULL as "null"; a missing value renders as empty text instead
    return F.coalesce(c, F.lit(""))


def article_block(title: Column, author: Column, published: Column, url: Column, description: Column) -> Column:
    """The labelled text block of one article, values inserted verbatim."""
    return F.format_string(
        ARTICLE_TEMPLATE, *[_verbatim(c) for c in (title, author, published, url, description)]
    )


def response_block(status: Column, source: Column, titles: Column) -> Column:
    """The summary block of one response; ``titles`` is an array joined with ', '."""
    return F.format_string(
        RESPONSE_TEMPLATE, _verbatim(status), _verbatim(source), F.coalesce(F.array_join(titles, ", "), F.lit(""))
    )


def form_encode(c: Column) -> Column:
    """application/x-www-form-urlencoded UTF-8 text (space as '+', other bytes as %XX)."""
    return F.url_encode(c)


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalization (Spark has no built-in for it); Arrow-batched."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x))


def all_words(c: Column) -> Column:
    """Words of a text in order: NFKC, lower case, maximal runs of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(nfkc(c)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def words(c: Column) -> Column:
    """Distinct words of a text, as :func:`all_words` finds them."""
    return F.array_distinct(all_words(c))
