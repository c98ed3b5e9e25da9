"""Parsing of typed values held as text: record ids and publication instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole ISO-8601 instant: date, 'T', time, optional 1-6 fraction digits, 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# A base-10 integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_instant(text: Column) -> Column:
    """UTC timestamp of a strict ISO-8601 instant, NULL for anything else.

    The pattern rejects loose forms (a space for 'T', no zone, blanks); the cast
    then rejects impossible calendar values such as February 30.
    """
    return F.when(F.regexp_like(text, F.lit(ISO_INSTANT)), text.try_cast("timestamp"))


def parse_record_id(raw: Column) -> Column:
    """A 64-bit id typed as text, blanks around it removed; NULL when not an integer.

    ``7.0``, ``1e3``, empty text and values beyond 64 bits all give NULL.
    """
    t = F.trim(raw)
    return F.when(F.regexp_like(t, F.lit(INTEGER_TEXT)), t.try_cast("bigint"))


_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant's UTC hour start (``[h, h + 1h)`` windows), whatever the session time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US)).cast("long"))
