"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, replace, substring_index, when

_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_INVALID_DATE_PATTERN = rf"(?:0?[2469]|11)/31|0?2/30|0?2/29/(?!{_LEAP_YEAR})"
_VALID_DATE_PATTERN = rf"\A(?!{_INVALID_DATE_PATTERN})(?:1[0-2]|0?[1-9])/(?:[12]\d|3[01]|0?[1-9])/(?!0000)\d{{4}}\z"


def as_utc(dt: datetime) -> datetime:
    """``moment`` in the form that the warehouse stores: UTC, without a zone."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(' ')}'")


def date_literal(day: date) -> Column:
    """Return a ``date`` literal. Any year is supported."""
    return expr(f"DATE '{day.isoformat()}'")


def is_valid_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict M/D/YYYY format, with optional zero padding.

    The regex validates month lengths and leap years, so filtering on it avoids parsing each date twice.
    """
    return text.rlike(_VALID_DATE_PATTERN)


def parse_real_date(text: Column) -> Column:
    """Parse ``text`` as a date. It must already have passed ``is_valid_date``."""
    year = substring_index(text, "/", -1)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return concat_ws("-", year, month_day).try_cast("date")


def try_to_date(text: Column) -> Column:
    """Parse ``text`` as a date, or return null if it fails ``is_valid_date``."""
    return when(is_valid_date(text), parse_real_date(text))


def interval_since_year_one(ts: Column) -> Column:
    """Return the interval from the start of year 1 to ``ts``. Unlike a timestamp, it can be negated."""
    return ts - timestamp(datetime.min)


def seconds_since_year_one(ts: Column) -> Column:
    """Convert ``ts`` to seconds since the start of year 1, truncating fractional seconds."""
    return interval_since_year_one(ts).cast("bigint")


def microseconds_since_year_one(ts: Column) -> Column:
    """Convert ``ts`` to microseconds since the start of year 1."""
    return (interval_since_year_one(ts).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``: 0.9 s to 1.1 s gives 1."""
    return seconds_since_year_one(end) - seconds_since_year_one(start)
