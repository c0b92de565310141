"""Column functions for times, numbers and positions of accidents."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Local date-time as the feed writes it: yyyy-MM-dd HH:mm:ss, or without seconds.
_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::([0-5]\d))?\z"

# A plain decimal number, optionally signed, as longitude text must be.
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# A plain integer as integer text must be.
_INTEGER = r"^\s*[+-]?\d+\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def accident_time(col: Column | str) -> Column:
    """Parse feed date-time text to ``timestamp_ntz``; NULL when invalid.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd HH:mm`` (seconds 0).
    Impossible dates such as February 30 give NULL.  No time zone is
    applied: the feed gives local wall-clock time.
    """
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _DATETIME, i)

    seconds = F.when(part(6) == "", F.lit("0")).otherwise(part(6))
    parsed = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds.cast("int"),
    )
    return F.when(c.rlike(_DATETIME), parsed)


def month_text(ts: Column) -> Column:
    """yyyy-MM of a local timestamp."""
    return F.date_format(ts, "yyyy-MM")


def utc_month_index(ts: Column | str) -> Column:
    """year * 12 + month of an instant, read in UTC whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day)


def local_month_index(ts: Column) -> Column:
    """year * 12 + month of a local timestamp."""
    return F.year(ts) * 12 + F.month(ts)


def strict_double(col: Column | str, what: str) -> Column:
    """Number text to double; text that is not a decimal number fails the query."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        c.rlike(_DECIMAL), F.trim(c).cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c)).cast("double"))


def is_decimal_text(col: Column | str) -> Column:
    return _c(col).rlike(_DECIMAL)


def strict_long(col: Column | str, what: str) -> Column:
    """Integer text to bigint; text that is not a plain integer fails the query."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("long")).when(c.rlike(_INTEGER), F.trim(c).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast("long")
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    # Products, since Spark's pow takes longer than all the rest.
    a = F.sin(dp / 2) * F.sin(dp / 2) + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) * F.sin(dl / 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_m_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance in plain Python, for checks."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def fatal(dead_count: Column) -> Column:
    """An accident is fatal when its dead count is above 0."""
    return F.coalesce(dead_count > 0, F.lit(False))


def sum_or_zero(col: Column) -> Column:
    """Sum skipping nulls, 0 when all are null."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")
