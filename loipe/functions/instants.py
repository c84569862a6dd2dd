"""Timestamp parsing, formatting and UTC conversion, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from loipe.functions import ColumnOrName
from loipe.functions.text import whole

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Group 1 captures the date and optional time, up to millisecond precision; further fractional
# digits are ignored. Group 2 captures the optional UTC offset.
_ISO_TIMESTAMP_PATTERN = whole(
    r"(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,3})?)?)?)"
    r"(?:(?<=\.\d{3})\d+)?"
    r"(?:Z|([+-]\d{2}(?::?\d{2})?))?"
)
# Supplies defaults for omitted time fields; the template itself is not a valid date.
_TIMESTAMP_TEMPLATE = "0000-00-00T00:00:00.000"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date with optional time and offset (default UTC); null if malformed.

    The result is truncated to milliseconds.
    """
    local_datetime = F.overlay(
        F.lit(_TIMESTAMP_TEMPLATE), F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), 1
    )
    offset = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    return F.concat(local_datetime, F.lit("UTC"), offset).try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def floor_timestamp(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * MICROS_PER_SECOND))
    )


def format_load_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for the stored `updated_at` column: UTC with microsecond precision."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%s %s.%06d",
        utc_date(timestamp).cast("string"),
        format_time_of_day(F.floor(micros / MICROS_PER_SECOND)),
        micros % MICROS_PER_SECOND,
    )


def format_time_of_day(seconds_of_day: Column) -> Column:
    """Format whole seconds since midnight as HH:MM:SS."""
    hours, minutes = (
        F.call_function("div", seconds_of_day, F.lit(unit)) for unit in (3600, 60)
    )
    fields = (hours, minutes % 60, seconds_of_day % 60)
    hh, mm, ss = (F.lpad(field.cast("string"), 2, "0") for field in fields)
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, assuming that naive datetimes are already in UTC."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)
