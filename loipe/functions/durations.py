"""Parse race times and gaps from feed strings and format them for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loipe.codes import ARCHIVE_NULL_TOKEN
from loipe.functions import ColumnOrName, as_column
from loipe.functions.instants import MICROS_PER_SECOND, format_time_of_day
from loipe.functions.text import whole

_FRACTION_PATTERN = r"(?:\.[0-9]+)?"
# Clock formats: minutes and seconds must be below 60.
_MINUTES_CLOCK_PATTERN = rf"[0-5]?[0-9]:[0-5][0-9]{_FRACTION_PATTERN}"
_HOURS_CLOCK_PATTERN = rf"[0-9]+:[0-5][0-9]:[0-5][0-9]{_FRACTION_PATTERN}"
# Duration formats: one, two or three unbounded fields.
_SECONDS_PATTERN = rf"[0-9]+{_FRACTION_PATTERN}"
_MINUTES_PATTERN = f"[0-9]+:{_SECONDS_PATTERN}"
_HOURS_PATTERN = f"[0-9]+:{_MINUTES_PATTERN}"


def parse_finish_seconds(text: ColumnOrName, hours: bool = False) -> Column:
    """Parse M:SS, MM:SS or (if `hours`) H:MM:SS into seconds truncated to tenths, else null."""
    text = as_column(text)
    minutes = F.when(text.rlike(whole(_MINUTES_CLOCK_PATTERN)), _first_field(text))
    if hours:
        minutes = minutes.when(
            text.rlike(whole(_HOURS_CLOCK_PATTERN)), _total_minutes(text)
        )
    truncated_seconds = F.substring(_last_field(text), 1, len("SS.t")).try_cast(
        "double"
    )
    return (minutes * 600 + F.rint(truncated_seconds * 10)) / 10


def gap_seconds(
    text: ColumnOrName, hours: bool = False, missing_as_null: bool = False
) -> Column:
    """Parse a gap to the leader, such as '+12.3' or '+1:02.5', into seconds; null if malformed.

    Set `hours` to also accept '+1:02:03.4'. The published marts treat a null gap as 0 and 'nan'
    as NaN; set `missing_as_null` to return null for both.
    """
    text = as_column(text)

    def matches_format(pattern: str) -> Column:
        return text.rlike(whole(rf"\+?{pattern}"))

    minutes = F.when(matches_format(_MINUTES_PATTERN), _first_field(text)).when(
        matches_format(_SECONDS_PATTERN), 0.0
    )
    if hours:
        minutes = minutes.when(
            matches_format(_HOURS_CLOCK_PATTERN), _total_minutes(text)
        )
    gap = minutes * 60 + _last_field(text).try_cast("double")
    if missing_as_null:
        return gap
    is_nan = text.isin(ARCHIVE_NULL_TOKEN, f"+{ARCHIVE_NULL_TOKEN}")
    return F.when(text.isNull(), 0.0).when(is_nan, float("nan")).otherwise(gap)


def format_duration(seconds: ColumnOrName) -> Column:
    """Format seconds as HH:MM:SS.t, returning null for null and NaN.

    Hours wrap at 24, and tenths round half to even without a carry: 59.96 is '00:00:59.10'.
    """
    seconds = as_column(seconds)
    tenths = F.rint(seconds % 1 * 10).try_cast("int").cast("string")
    return F.concat(
        format_time_of_day((seconds % 86_400).try_cast("int")), F.lit("."), tenths
    )


def parse_duration_micros(text: ColumnOrName) -> Column:
    """Parse an S, M:S or H:M:S duration into whole microseconds; null if malformed or zero.

    The result is an integer-valued double. Sums, differences and halves are exact, so equal times
    compare equal, and long digit strings cannot cause an integer overflow.
    """
    text = as_column(text)

    def matches_format(pattern: str) -> Column:
        return text.rlike(whole(f"(?=[0:.]*+[1-9]){pattern}"))

    minutes = (
        F.when(matches_format(_MINUTES_PATTERN), _first_field(text))
        .when(matches_format(_SECONDS_PATTERN), 0.0)
        .when(matches_format(_HOURS_PATTERN), _total_minutes(text))
    )
    seconds_as_micros = F.rint(_last_field(text).try_cast("double") * MICROS_PER_SECOND)
    return minutes * (60 * MICROS_PER_SECOND) + seconds_as_micros


def micros_to_seconds(micros: ColumnOrName) -> Column:
    """Convert microseconds to seconds for output."""
    return as_column(micros) / MICROS_PER_SECOND


def _first_field(duration: Column) -> Column:
    return F.substring_index(duration, ":", 1).cast("double")


def _last_field(duration: Column) -> Column:
    return F.substring_index(duration, ":", -1)


def _total_minutes(duration: Column) -> Column:
    """Convert the hour and minute fields of an H:M:S duration to total minutes."""
    return _first_field(duration) * 60 + _last_field(
        F.substring_index(duration, ":", 2)
    ).cast("double")
