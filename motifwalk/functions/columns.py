"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Characters an edge-list line is trimmed of: space, tab, carriage return, line feed.
LINE_TRIM_REGEX = r"^[ \t\r\n]+|[ \t\r\n]+\z"
# Unicode white space around handles and names.
UNICODE_TRIM_REGEX = r"(?U)^\s+|\s+$"


def falling(d: Column, m: int) -> Column:
    """``d * (d-1) * ... * (d-m+1)`` as a double; 1 when ``m`` is 0."""
    out = F.lit(1.0)
    for s in range(m):
        out = out * (d - F.lit(s)).cast("double")
    return out


def falling_exact(d: Column, m: int) -> Column:
    """``d * (d-1) * ... * (d-m+1)`` as an exact decimal(38,0)."""
    out = F.lit(1).cast("decimal(38,0)")
    for s in range(m):
        out = (out * (d - F.lit(s)).cast("decimal(38,0)")).cast("decimal(38,0)")
    return out


def utc_day(ts: Column) -> Column:
    """Calendar day in UTC of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def unicode_trim(c: Column) -> Column:
    return F.regexp_replace(c, UNICODE_TRIM_REGEX, "")


def normalise_handle(c: Column) -> Column:
    """Handles compare without case and without surrounding white space."""
    return F.lower(unicode_trim(c))


def exact_count(c: Column) -> Column:
    return c.cast("decimal(38,0)")
