"""Bronze layer: clean and cast feed and archive rows into one table per entity, keeping all rows.

The rules for each entity are declarative, so feed and archive share one code path and differ only
in source-specific rules. Columns without a rule pass through unchanged, including null tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.codes import ARCHIVE_NULL_TOKEN, FEED_NULL_TOKEN
from loipe.functions.durations import format_duration, parse_finish_seconds, gap_seconds
from loipe.functions.instants import parse_timestamp, utc_date
from loipe.functions.text import (
    parse_digit_flag,
    parse_int,
    parse_boolean,
    parse_feed_flag,
    null_if_token,
)
from loipe.sources import schemas


@dataclass(frozen=True)
class DataSource:
    """A source system, with its table name prefix and null token."""

    name: str
    table_prefix: str
    missing: str


FEED = DataSource("feed", "raw", FEED_NULL_TOKEN)
ARCHIVE = DataSource("archive", "archive", ARCHIVE_NULL_TOKEN)
DATA_SOURCES = (FEED, ARCHIVE)


@dataclass(frozen=True, eq=False)
class CastSpec:
    """Casting rules for one entity's source tables.

    In `optional` string columns, the source's null token is replaced with null. `required` columns
    should always parse; an unparseable value becomes null and counts as a violation.
    """

    kind: str
    integers: Mapping[str, tuple[str, ...]]
    instants: tuple[str, ...]
    optional: tuple[str, ...]
    required: tuple[str, ...]
    special: Callable[[DataSource], dict[str, Column]]

    def table(self, origin: DataSource) -> str:
        """Return this entity's table name for the given source."""
        return f"{origin.table_prefix}_{self.kind}"


def _event_rules(origin: DataSource) -> dict[str, Column]:
    rules = {name: parse_boolean(name) for name in ("is_actual", "is_current")}
    if origin is ARCHIVE:
        rules["trimester"] = F.quarter(utc_date(parse_timestamp("start_date"))).cast(
            "tinyint"
        )
        rules["organizer_color"] = null_if_token("organizer_color", origin.missing)
    return rules


def _competition_rules(origin: DataSource) -> dict[str, Column]:
    flag_columns = ("has_live_data", "is_live", "has_analysis", "has_spare_rounds")
    return {name: parse_feed_flag(name) for name in flag_columns} | {
        "km": null_if_token("km", ""),
        "result_status": null_if_token(
            "result_status", "NONE" if origin is FEED else origin.missing
        ),
    }


def _result_rules(origin: DataSource) -> dict[str, Column]:
    rules = {
        "irm": null_if_token("irm", FEED_NULL_TOKEN),
        "is_team": parse_feed_flag("is_team"),
    }
    if origin is ARCHIVE:
        rules["is_team"] = parse_digit_flag("is_team")
        rules["pursuit_start_distance"] = null_if_token(
            "pursuit_start_distance", origin.missing
        )
    return rules


_EVENT_TIMESTAMP_COLUMNS = (
    "start_date",
    "end_date",
    "first_competition_date",
    "updated_at",
)
EVENTS = CastSpec(
    "events",
    integers={
        "tinyint": (
            "trimester",
            "event_series_nr",
            "level",
            "utc_offset",
            "event_status_id",
        ),
        "int": ("altitude",),
    },
    instants=_EVENT_TIMESTAMP_COLUMNS,
    optional=("medal_set_id", "event_status", "notes"),
    required=_EVENT_TIMESTAMP_COLUMNS,
    special=_event_rules,
)
COMPETITIONS = CastSpec(
    "competitions",
    integers={
        "tinyint": ("nr_shootings", "nr_spare_rounds", "nr_legs"),
        "int": ("penalty_seconds", "local_utc_offset"),
        "bigint": ("status_id",),
    },
    instants=("start_time", "updated_at"),
    optional=("results_credit", "timing_credit", "gender_order"),
    required=(
        "status_id",
        "nr_shootings",
        "nr_spare_rounds",
        "penalty_seconds",
        "nr_legs",
        "local_utc_offset",
        "start_time",
        "updated_at",
    ),
    special=_competition_rules,
)
RESULTS = CastSpec(
    "results",
    integers={
        "int": (
            "start_order",
            "result_order",
            "bib",
            "rank",
            "shooting_total",
            "wc",
            "nc",
            "noc",
            "start_row",
            "start_lane",
        )
    },
    instants=(),
    optional=("leg", "run_time", "start_time", "bib_color", "start_group"),
    required=("start_order", "result_order"),
    special=_result_rules,
)
CAST_SPECS = (EVENTS, COMPETITIONS, RESULTS)


@cache
def column_rules(typing: CastSpec, origin: DataSource) -> dict[str, Column]:
    """Return the expression for each column that needs casting or cleaning.

    Cached because building hundreds of expressions in Python takes longer than a small load.
    """
    return {
        **{
            name: parse_int(name, dtype)
            for dtype, names in typing.integers.items()
            for name in names
        },
        **{name: parse_timestamp(name) for name in typing.instants},
        **{name: null_if_token(name, origin.missing) for name in typing.optional},
        **typing.special(origin),
    }


def typed_events(stored: DataFrame, origin: DataSource) -> DataFrame:
    """Cast the date, numeric and boolean columns of source events."""
    return stored.withColumns(column_rules(EVENTS, origin)).select(
        *schemas.EVENTS.names
    )


def typed_competitions(stored: DataFrame, origin: DataSource) -> DataFrame:
    """Cast the timestamp, numeric and boolean columns of source races."""
    columns = [name for name in schemas.COMPETITIONS.names if name != "updated_at"]
    return stored.withColumns(column_rules(COMPETITIONS, origin)).select(
        *columns, "updated_at"
    )


def typed_results(
    stored: DataFrame,
    origin: DataSource,
    hours: bool = False,
    missing_gap_as_null: bool = False,
) -> DataFrame:
    """Cast source results, returning finish time and gap as both seconds and formatted strings.

    See `parse_finish_seconds` and `gap_seconds` for `hours` and `missing_gap_as_null`. A missing
    finish time is formatted as zero for archive rows.
    """
    seconds_exprs, display_exprs = _time_rules(origin, hours, missing_gap_as_null)
    column_map = {name: (f"{name}_seconds", name) for name in display_exprs} | {
        "nat": ("nationality",)
    }
    return (
        stored.withColumns(column_rules(RESULTS, origin) | seconds_exprs)
        .withColumns(display_exprs)
        .withColumnRenamed("nat", "nationality")
        .select(
            *(
                col
                for name in schemas.RESULTS.names
                for col in column_map.get(name, (name,))
            )
        )
    )


@cache
def _time_rules(
    origin: DataSource, hours: bool, missing_gap_as_null: bool
) -> tuple[dict[str, Column], dict[str, Column]]:
    seconds_exprs = {
        "total_time_seconds": parse_finish_seconds("total_time", hours),
        "behind_seconds": gap_seconds("behind", hours, missing_gap_as_null),
    }
    total_seconds = F.col("total_time_seconds")
    if origin is ARCHIVE:
        total_seconds = F.ifnull(total_seconds, F.lit(0.0))
    display_exprs = {
        "total_time": format_duration(total_seconds),
        "behind": format_duration("behind_seconds"),
    }
    return seconds_exprs, display_exprs
