"""Column functions on document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billsift.functions import patterns


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, newlines included (``trim`` keeps them)."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def is_blank(c: Column) -> Column:
    """True when the text has no character other than Unicode white space; NULL counts as blank."""
    return F.coalesce(~c.rlike(patterns.NON_BLANK), F.lit(True))


def flatten_newlines(c: Column) -> Column:
    """Each line feed becomes one space, so character offsets into the text do not move."""
    return F.translate(c, "\n", " ")


def preview(c: Column, n: int = 1000) -> Column:
    """The first ``n`` code points of the text, ``''`` for NULL."""
    return F.coalesce(F.substring(c, 1, n), F.lit(""))


def text_or_empty(c: Column) -> Column:
    """NULL text is treated as the empty document."""
    return F.coalesce(c, F.lit(""))


def sender_key(c: Column) -> Column:
    """Sending address normalised for grouping: trimmed of white space and lower-cased."""
    return F.lower(strip(c))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
