"""Value cleaning and UTC calendar parts.

All month arithmetic in the reports uses UTC calendar months, whatever the
session time zone is: the UTC date of a timestamp is derived from its epoch
microseconds, and year, month and month starts are taken from that date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of an article code: the ASCII white space set.
CODE_BLANKS = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that it sorts last and is skipped by aggregates."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_code(c) -> Column:
    """An article code trimmed of surrounding white space; empty codes become NULL."""
    trimmed = F.btrim(_col(c), F.lit(CODE_BLANKS))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


MICROS_PER_DAY = 86_400_000_000


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp.

    Computed from the instant itself (microseconds since the epoch, floored
    to whole days), so it needs no time-zone rules and does not depend on the
    session time zone.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(c) -> Column:
    return F.year(utc_date(c)).cast("int")


def utc_month(c) -> Column:
    return F.month(utc_date(c)).cast("int")


def utc_month_start(c) -> Column:
    """First day (UTC) of the calendar month of ``c``, as a date."""
    return F.trunc(utc_date(c), "month")


def micros_at_day(day: Column) -> Column:
    """Microseconds since the epoch at the start (UTC) of a date."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
