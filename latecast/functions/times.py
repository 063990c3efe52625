"""Timestamp and duration expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    substring_index,
    unix_seconds,
    when,
)

from latecast.functions.numbers import finite_or_null

SECONDS_PER_HOUR = 3600


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp formatted exactly as `yyyy-MM-dd HH:mm:ss`; return null otherwise."""
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def parse_duration_hours(text: Column) -> Column:
    """Parse a duration in hours that the source system exported as a timestamp.

    `1970-01-01 00:00:00.000000008` is 8 hours: the digits after the last dot, which a cast to a
    timestamp would lose. Without them, return the hours since the Unix epoch. Anything else is null.
    """
    digits = substring_index(text, ".", -1)
    # Parsing an integer is several times faster than parsing a double, and nearly always sufficient.
    encoded_hours = coalesce(
        digits.try_cast("bigint"), finite_or_null(digits.try_cast("double"))
    )
    hours_since_epoch = unix_seconds(parse_utc_timestamp(text)) / SECONDS_PER_HOUR
    return when(text.contains(".") & digits.rlike(r"\A\d+\z"), encoded_hours).otherwise(
        hours_since_epoch
    )
