"""Delimited article lines: parse, reject and write, as Column expressions.

A line holds ``title, author, publishedAt, description, url`` joined by a literal
delimiter, with no header, quoting or escaping. Parsing removes one trailing CR,
splits on every delimiter, drops trailing empty fields and accepts the line only
when exactly five fields remain. Writing is the inverse and refuses any record the
parser would not read back intact.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.schemas import LINE_ARTICLE_FIELDS

TAB = "\t"


def _fields(line: Column, delimiter: str) -> Column:
    """Fields of ``line`` after dropping one trailing CR and all trailing empty fields."""
    if not delimiter:
        raise ValueError("the delimiter must be a non-empty string")
    body = F.regexp_replace(line, F.lit(r"\r\z"), F.lit(""))
    # the delimiter is literal text: escape it for the regex-based split
    parts = F.split(body, F.lit(re.escape(delimiter)), -1)
    # 1-based index of the last non-empty field; 0 when every field is empty
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0))))
    return F.slice(parts, 1, keep)


def with_fields(lines: DataFrame, delimiter: str = TAB, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the kept fields) and ``field_count`` to each line."""
    return lines.withColumn("_fields", _fields(F.col(line_col), delimiter)).withColumn(
        "field_count", F.size(F.col("_fields")).cast("int"))


def accepted(lines: DataFrame, delimiter: str = TAB, keep=("file_name", "line_no")) -> DataFrame:
    """Accepted lines as five named fields, with the ``keep`` columns in front."""
    f = with_fields(lines, delimiter)
    return f.filter(F.col("field_count") == 5).select(
        *keep, *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(LINE_ARTICLE_FIELDS)])


def rejected(lines: DataFrame, delimiter: str = TAB, keep=("file_name", "line_no", "line")) -> DataFrame:
    """Rejected lines exactly as stored, with the number of fields the parser saw."""
    f = with_fields(lines, delimiter)
    return f.filter(F.col("field_count") != 5).select(*keep, "field_count")


def line_of(delimiter: str = TAB, fields=LINE_ARTICLE_FIELDS) -> Column:
    """The delimited line of a record, or NULL when it would not read back intact.

    A field holding the delimiter, LF or CR, or an empty or NULL url, makes the
    record unwritable; NULL fields elsewhere are also refused because they cannot
    be told apart from empty text once written. So are fields whose ends form a
    longer delimiter with the one beside them (``a;`` before ``;;``).
    """
    ok = F.lit(True)
    for name in fields:
        c = F.col(name)
        ok = ok & c.isNotNull() & ~c.contains(F.lit("\n")) & ~c.contains(F.lit("\r"))
        if delimiter:
            ok = ok & ~c.contains(F.lit(delimiter))
    ok = ok & (F.col(fields[-1]) != F.lit(""))
    line = F.concat_ws(delimiter, *[F.col(n) for n in fields])
    if len(delimiter) > 1:
        ok = ok & (F.split(line, re.escape(delimiter), -1) == F.array(*[F.col(n) for n in fields]))
    return F.when(ok, line)
