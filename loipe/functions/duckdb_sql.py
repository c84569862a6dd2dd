"""The column rules restated as DuckDB expressions, from which the queries' SQL is put together.

The SQL beside each query says the same thing a second, plainer way; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Iterable

INDIVIDUAL_DISCIPLINES_SQL = "('IN', 'SP', 'PU', 'MS', 'SI')"
_FRACTION_PATTERN = r"(\.[0-9]+)?"


def comma_join(items: Iterable[str]) -> str:
    """Comma-separated."""
    return ", ".join(items)


def union_all(selects: Iterable[str]) -> str:
    """The selects one below the other."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def null_if_missing(text: str) -> str:
    """Null for a missing-value token."""
    return f"(CASE WHEN {text} NOT IN ('', 'None', 'nan') THEN {text} END)"


def integer(text: str, data_type: str = "INTEGER") -> str:
    """Optionally signed digits that fit."""
    return f"(CASE WHEN {text} SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST({text} AS {data_type}) END)"


def parse_unsigned_int(text: str) -> str:
    """Digits alone that fit."""
    return (
        f"(CASE WHEN {text} SIMILAR TO '[0-9]+' THEN TRY_CAST({text} AS INTEGER) END)"
    )


def to_naive_utc(moment: str) -> str:
    """A timestamp with a zone as a plain UTC one."""
    return f"make_timestamp(epoch_us({moment}))"


def instant(text: str) -> str:
    """An ISO date or date-time as a plain UTC timestamp, to the millisecond."""
    zone = r"([+-])(\d\d):?(\d\d)?"
    shape = rf"\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?(Z|{zone})?"
    clock = rf"regexp_extract({text}, '^.{{10}}([T ][0-9:]+(\.\d{{1,3}})?)?')"
    sign, hours, minutes = (
        f"regexp_extract({text}[11:], '{zone}$', {n})" for n in (1, 2, 3)
    )
    offset = f"('0' || {hours})::INTEGER * 60 + ('0' || {minutes})::INTEGER"
    moment = f"TRY_CAST({clock} AS TIMESTAMP) - to_minutes(({sign} || '1')::INTEGER * ({offset}))"
    return f"(CASE WHEN {text} SIMILAR TO '{shape}' THEN {moment} END)"


def season_year(moment: str) -> str:
    """The year in which a timestamp's season started."""
    return f"(year({moment}) - (month({moment}) < 7)::INTEGER)::INTEGER"


def season_of_year(year: str) -> str:
    """The id of the season that starts in a year."""
    return f"(right(({year})::VARCHAR, 2) || right(({year} + 1)::VARCHAR, 2))"


def _clock_to_seconds(text: str, last_field_type: str) -> str:
    fields = f"string_split({text}, ':')"
    minutes = (
        f"coalesce({fields}[-3]::BIGINT, 0) * 60 + coalesce({fields}[-2]::BIGINT, 0)"
    )
    return f"(({minutes}) * 60 + {fields}[-1]::{last_field_type})"


def parse_duration_seconds(text: str) -> str:
    """Any time shaped S, M:S or H:M:S as a decimal; zero is null."""
    seconds = f"nullif({_clock_to_seconds(text, 'DECIMAL(24, 8)')}, 0)::DECIMAL(24, 8)"
    return f"(CASE WHEN {text} SIMILAR TO '([0-9]+:){{0,2}}[0-9]+{_FRACTION_PATTERN}' THEN {seconds} END)"


def parse_finish_seconds(text: str, hours: bool = False) -> str:
    """A finish time cut to tenths."""
    minutes = "([0-9]+:[0-5][0-9]|[0-5]?[0-9])" if hours else "[0-5]?[0-9]"
    seconds = f"floor({_clock_to_seconds(text, 'DECIMAL(18, 12)')} * 10)::DOUBLE / 10"
    return f"(CASE WHEN {text} SIMILAR TO '{minutes}:[0-5][0-9]{_FRACTION_PATTERN}' THEN {seconds} END)"


def gap_seconds(text: str, hours: bool = False, missing_as_null: bool = False) -> str:
    """A gap to the leader."""
    shapes = "([0-9]+:)?[0-9]+" + ("|[0-9]+:[0-5][0-9]:[0-5][0-9]" if hours else "")
    seconds = _clock_to_seconds(f"ltrim({text}, '+')", "DOUBLE")
    missing = (
        f"WHEN {text} IS NULL THEN 0 WHEN {text} IN ('nan', '+nan') THEN 'NaN'::DOUBLE"
    )
    return f"""(CASE WHEN {text} SIMILAR TO '\\+?({shapes}){_FRACTION_PATTERN}' THEN {seconds}
        {"" if missing_as_null else missing} END)"""


def format_duration(seconds: str) -> str:
    """Seconds as HH:MM:SS.t."""
    clock = f"strftime(make_timestamp(floor({seconds})::BIGINT * 1000000), '%H:%M:%S')"
    tenths = f"round_even(({seconds} - floor({seconds})) * 10, 0)::INTEGER"
    return f"(CASE WHEN isfinite({seconds}) THEN {clock} || '.' || {tenths} END)"


WORLD_CUP_POINTS = """(CASE
    WHEN rank < 1 OR coalesce(discipline_id, '') NOT IN ('IN','SP','PU','MS','SI','TM','RL','SR')
        THEN 0
    WHEN rank <= 9 THEN [90, 75, 60, 50, 45, 40, 36, 34, 32][rank]
    WHEN discipline_id = 'MS' AND rank > 21 THEN if(rank <= 30, 58 - 2 * rank, 0)
    ELSE greatest(41 - rank, 0) END)::INTEGER"""

_TEAM_POINTS = (
    "[420, 390, 360, 330, 310, 290, 270, 250, 230, 220, 210, 200, 190, 180, 170]"
)
NATIONS_CUP_POINTS = f"""coalesce(CASE
    WHEN rank < 1 THEN 0
    WHEN discipline_id IN ('IN', 'SP') THEN CASE
        WHEN rank <= 3 THEN 166 - 6 * rank
        WHEN rank <= 10 THEN 155 - 3 * rank
        WHEN rank <= 80 THEN 146 - 2 * rank
        ELSE greatest(161 - rank, 0) END
    WHEN is_team AND discipline_id IN ('RL', 'TM') THEN {_TEAM_POINTS}[rank]
    WHEN is_team AND discipline_id = 'SR' AND rank <= 10 THEN {_TEAM_POINTS}[rank] // 2
    END, 0)::INTEGER"""
