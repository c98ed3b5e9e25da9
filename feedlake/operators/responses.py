"""Feed responses: strict parse, classification and flattening into article rows.

All functions are narrow per-row transforms, except that each result is reduced
to one row per fetch (``response_id``) or per article (``response_id, position``).
Redelivered fetches are exact copies, so that reduction is a ``dropDuplicates``,
and it runs *after* parsing and projecting, on the narrow columns a caller asks
for, never on the raw bodies, which are by far the widest column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.schemas import FEED_ARTICLE_FIELDS

SENTINEL_STATUS = "Deserialization failure"


def classify_bodies(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing check, or ``ok``), ``valid`` and ``n_articles``.

    Also adds the internal columns ``_v`` (the body as a variant) and ``_arts``
    (its article array) that :func:`explode_articles` reuses, so each body is
    parsed exactly once.
    """
    body = F.col("body")
    # The parse is produced by a one-element explode (a Generate): the optimizer cannot
    # push filters on the results below it, so it never copies the parse into a filter
    # condition or below the repartition that spreads the bodies, and each body is
    # parsed exactly once, in parallel.
    staged = (
        responses.select("*", F.explode(F.array(J.wrapped_body(body))).alias("_w"))
        .withColumn("_json", F.coalesce(J.single_value(F.col("_w")).isNotNull(), F.lit(False)))
        .withColumn("_v", F.variant_get(F.col("_w"), "$[0]", "variant"))
        .drop("_w")
        .withColumn("_arts", J.article_array(F.col("_v")))
    )
    v, arts = F.col("_v"), F.col("_arts")
    reason = (
        F.when(body.isNull(), F.lit("fetch_failed"))
        .when(~F.col("_json"), F.lit("not_json"))
        .when(~J.starts_object(body), F.lit("not_object"))
        .when(~J.envelope_valid(v, arts), F.lit("bad_envelope"))
        .when(~J.articles_all_valid(arts), F.lit("bad_article"))
        .otherwise(F.lit("ok"))
    )
    return (
        staged.withColumn("reason", reason)
        .drop("_json")
        .withColumn("valid", F.col("reason") == F.lit("ok"))
        .withColumn("n_articles", F.when(F.col("valid"), F.size(arts).cast("int")))
    )


def response_reasons(responses: DataFrame) -> DataFrame:
    """One row per fetch: ``response_id, source_id, reason``."""
    return (
        classify_bodies(responses)
        .select("response_id", "source_id", "reason")
        .dropDuplicates(["response_id"])
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """One typed response per fetch; invalid bodies become the fixed sentinel."""
    c = classify_bodies(responses)
    valid = F.col("valid")

    def field(name: str, fallback: str):
        return F.when(valid, F.variant_get(F.col("_v"), f"$.{name}", "string")).otherwise(F.lit(fallback))

    return c.select(
        "response_id",
        field("status", SENTINEL_STATUS).alias("status"),
        field("source", "").alias("source"),
        field("sortBy", "").alias("sortBy"),
        F.coalesce(F.col("n_articles"), F.lit(0)).alias("n_articles"),
        valid.alias("valid"),
    ).dropDuplicates(["response_id"])


def explode_articles(classified: DataFrame, keep: Sequence[str] = ("response_id", "source_id"),
                     fields: Sequence[str] = FEED_ARTICLE_FIELDS) -> DataFrame:
    """One row per article of each valid body: ``keep`` columns, ``position`` and ``fields``.

    An empty article list yields no row (this is ``posexplode``, not the outer form).
    """
    typed = J.typed_articles(F.col("_arts"))
    exploded = classified.filter(F.col("valid")).select(*keep, F.posexplode(typed).alias("_pos", "_a"))
    return exploded.select(
        *keep, F.col("_pos").cast("int").alias("position"), *[F.col(f"_a.{f}").alias(f) for f in fields]
    )


def article_rows(responses: DataFrame, keep: Sequence[str] = ("response_id", "source_id"),
                 fields: Sequence[str] = FEED_ARTICLE_FIELDS, where: Column | None = None,
                 dedupe: bool = True) -> DataFrame:
    """Article rows of every distinct fetch, with the requested fetch and article columns.

    ``where`` filters articles *before* redelivered copies are removed (exact,
    because copies are identical), so the copy-removing shuffle only carries rows
    that survive. ``dedupe=False`` skips copy removal for callers whose result
    cannot change under repeated rows (distinct counts, min/max per key).
    """
    keep = list(dict.fromkeys(["response_id", *keep]))
    rows = explode_articles(classify_bodies(responses), keep, fields)
    if where is not None:
        rows = rows.filter(where)
    return rows.dropDuplicates(["response_id", "position"]) if dedupe else rows


def distinct_fetches(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``response_id`` holding only ``columns`` (copies are identical)."""
    cols = list(dict.fromkeys(["response_id", *columns]))
    return responses.select(*cols).dropDuplicates(["response_id"])
