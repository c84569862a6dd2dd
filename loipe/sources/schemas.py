"""Schemas for feed records, landed responses and stored tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record_schema(fields: str, flags: str = "") -> StructType:
    """Build a schema from JSON field names. Fields in `flags` are booleans; others are strings."""
    return StructType(
        [
            StructField(name, BooleanType() if name in flags.split() else StringType())
            for name in fields.split()
        ]
    )


def column_name(field: str) -> str:
    """Convert a JSON field name to snake_case: 'IBUId' -> 'ibu_id', 'catId' -> 'cat_id'."""
    return re.sub(
        r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", field
    ).lower()


def _string_schema(fields: Iterable[str]) -> StructType:
    return StructType(
        [StructField(column_name(field), StringType()) for field in fields]
    )


def _response_schema(*request_keys: str) -> StructType:
    return StructType(
        [
            StructField("payload_id", LongType()),
            *(StructField(key, StringType()) for key in request_keys),
            StructField("fetched_at", TimestampType()),
            StructField("body", StringType()),
        ]
    )


# The feed's JSON field names, in the order of the stored columns.
EVENT_RECORD = record_schema(
    """SeasonId Trimester EventId StartDate EndDate FirstCompetitionDate Description EventSeriesNr
    ShortDescription Altitude OrganizerId Organizer OrganizerColor Nat NatLong MedalSetId
    EventClassificationId Level UTCOffset IsActual IsCurrent EventStatusId EventStatus Notes""",
    flags="IsActual IsCurrent",
)
COMPETITION_RECORD = record_schema(
    """RaceId km catId DisciplineId StatusId StatusText ScheduleStatus ResultStatus HasLiveData
    IsLive StartTime Description ShortDescription Location ResultsCredit TimingCredit HasAnalysis
    StartMode NrShootings NrSpareRounds HasSpareRounds PenaltySeconds NrLegs ShootingPositions
    LocalUTCOffset RSC GenderOrder""",
    flags="HasLiveData IsLive HasAnalysis HasSpareRounds",
)
RESULT_RECORD = record_schema(
    """StartOrder ResultOrder IRM IBUId IsTeam Name ShortName FamilyName GivenName Nat Bib Leg Rank
    Shootings ShootingTotal RunTime TotalTime Behind WC NC NOC StartTime StartInfo StartRow
    StartLane BibColor StartGroup PursuitStartDistance""",
    flags="IsTeam",
)
RESULT_HEADER = record_schema("DisciplineId catId NrLegs NrShootings")
SPLIT_RECORD = record_schema("IBUId Nat Leg Rank TotalTime Behind")

EVENTS = _string_schema([*EVENT_RECORD.names, "updated_at"])
COMPETITIONS = _string_schema(
    [*COMPETITION_RECORD.names, "updated_at", "season_id", "event_id"]
)
RESULTS = _string_schema([*RESULT_RECORD.names, "race_id"])
SPLITS = _string_schema(["race_id", "type_id", "type_name", *SPLIT_RECORD.names])

# Optional last column of the feed tables: a map of undeclared record fields, keyed by name.
EXTRA_FIELDS = "extra_fields"

FEED_TABLES = {
    "raw_events": EVENTS,
    "raw_competitions": COMPETITIONS,
    "raw_results": RESULTS,
    "raw_splits": SPLITS,
}
ARCHIVE_TABLES = {
    "archive_events": EVENTS,
    "archive_competitions": COMPETITIONS,
    "archive_results": RESULTS,
}
LANDED_TABLES = {
    "event_payloads": _response_schema("season_id"),
    "competition_payloads": _response_schema("event_id"),
    "result_payloads": _response_schema("race_id"),
    "split_payloads": _response_schema("race_id", "type_id"),
    "archive_lines": StructType(
        [
            StructField("file_name", StringType()),
            StructField("kind", StringType()),
            StructField("line_no", IntegerType()),
            StructField("line", StringType()),
        ]
    ),
}
STORED_TABLES = FEED_TABLES | ARCHIVE_TABLES
TABLES = STORED_TABLES | LANDED_TABLES
