"""Strict validation of feed response bodies, as Column expressions.

A usable body is exactly one JSON object (surrounding whitespace allowed) whose
``status``, ``source`` and ``sortBy`` are strings and whose ``articles`` is an
array of objects, each carrying ``author``, ``title``, ``description``, ``url``,
``urlToImage`` and ``publishedAt`` as strings. Unknown fields are ignored.

Everything runs in the JVM on Spark's VARIANT type: the body is parsed once into a
variant, and types are checked with ``schema_of_variant`` rather than casts,
because a cast would quietly turn the number ``5`` into the string ``"5"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.schemas import FEED_ARTICLE_FIELDS

# The JSON parser stops after the first complete value and ignores what follows,
# so a body is parsed as the first element of an array closed by this marker:
# trailing text then either breaks the array or shows up as an extra element.
_END_MARKER = "~feedlake:end-of-body~"

ENVELOPE_FIELDS = ["status", "source", "sortBy"]

REASONS = ["fetch_failed", "not_json", "not_object", "bad_envelope", "bad_article", "ok"]


def wrapped_body(body: Column) -> Column:
    """Variant of ``[body, marker]``; NULL when that is not well-formed JSON."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARKER}"]')))


def single_value(wrapped: Column) -> Column:
    """The body's one JSON value, or NULL when it held anything else after it."""
    ends_right = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ends_right, F.variant_get(wrapped, "$[0]", "variant"))


def starts_object(body: Column) -> Column:
    """True when the first non-blank character is ``{`` (an object, if the JSON is valid)."""
    return F.regexp_like(body, F.lit(r"^[ \t\r\n]*\{"))


def is_json_string(v: Column, path: str) -> Column:
    """True when ``path`` of variant ``v`` holds a JSON string (not null, not a number)."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == F.lit("STRING"), F.lit(False))


def article_array(v: Column) -> Column:
    """``articles`` as an array of variants; NULL when missing or not an array."""
    return F.try_variant_get(v, "$.articles", "array<variant>")


def articles_all_valid(arts: Column) -> Column:
    """True when every element is an object carrying the six article fields as strings."""

    def ok(a: Column) -> Column:
        cond = None
        for f in FEED_ARTICLE_FIELDS:
            c = is_json_string(a, f"$.{f}")
            cond = c if cond is None else cond & c
        return cond

    return F.coalesce(F.forall(arts, ok), F.lit(False))


def envelope_valid(v: Column, arts: Column) -> Column:
    cond = arts.isNotNull()
    for f in ENVELOPE_FIELDS:
        cond = cond & is_json_string(v, f"$.{f}")
    return cond


def typed_articles(arts: Column) -> Column:
    """The article variants as ``array<struct<six strings>>`` (for validated arrays)."""
    return F.transform(
        arts,
        lambda a: F.struct(*[F.variant_get(a, f"$.{f}", "string").alias(f) for f in FEED_ARTICLE_FIELDS]),
    )
