"""DuckDB SQL reference implementations of the model queries."""

from __future__ import annotations

from collections.abc import Callable

from loipe.functions import duckdb_sql as sql
from loipe.functions.duckdb_sql import (
    INDIVIDUAL_DISCIPLINES_SQL,
    instant,
    integer,
    comma_join,
    null_if_missing,
    parse_unsigned_int,
)
from loipe.functions.labels import GENDERS, MIXED_RELAY, RACE_TYPES, RELAY
from loipe.sources import schemas


def stored(entity: str) -> str:
    """Build SQL that unions an entity's feed and archive rows, adding `source` and `missing`.

    `missing` holds the source's missing-value token.
    """
    return f"""
    SELECT *, 'feed' AS source, 'None' AS missing FROM raw_{entity}
    UNION ALL
    SELECT *, 'archive', 'nan' FROM archive_{entity}"""


def _apply_to_columns(rule: Callable[[str], str], column_names: str) -> dict[str, str]:
    return {name: rule(name) for name in column_names.split()}


def _cast_tinyint(name: str) -> str:
    return integer(name, "TINYINT")


def _null_if_missing(name: str) -> str:
    return f"nullif({name}, missing)"


def _null_if_missing_in_archive(name: str) -> str:
    return f"if(source = 'feed', {name}, {_null_if_missing(name)})"


# Cast expressions by entity and column. Unlisted columns pass through unchanged.
CAST_RULES = {
    "events": {
        **_apply_to_columns(
            instant, "start_date end_date first_competition_date updated_at"
        ),
        **_apply_to_columns(
            _cast_tinyint, "event_series_nr level utc_offset event_status_id"
        ),
        **_apply_to_columns(integer, "altitude"),
        **_apply_to_columns(
            "MAP {{'true': true, 'false': false}}[lower({})]".format,
            "is_actual is_current",
        ),
        **_apply_to_columns(_null_if_missing, "medal_set_id event_status notes"),
        **_apply_to_columns(_null_if_missing_in_archive, "organizer_color"),
        "trimester": f"""if(source = 'feed', {_cast_tinyint("trimester")},
                            quarter({instant("start_date")}))::TINYINT""",
    },
    "competitions": {
        **_apply_to_columns(instant, "start_time updated_at"),
        **_apply_to_columns(_cast_tinyint, "nr_shootings nr_spare_rounds nr_legs"),
        **_apply_to_columns(integer, "penalty_seconds local_utc_offset"),
        **_apply_to_columns(
            "({} <> 'False')".format,
            "has_live_data is_live has_analysis has_spare_rounds",
        ),
        **_apply_to_columns(
            _null_if_missing, "results_credit timing_credit gender_order"
        ),
        "status_id": integer("status_id", "BIGINT"),
        "km": "nullif(km, '')",
        "result_status": "nullif(result_status, if(source = 'feed', 'NONE', missing))",
    },
    "results": {
        **_apply_to_columns(
            integer, "start_order result_order bib rank shooting_total wc nc noc"
        ),
        **_apply_to_columns(integer, "start_row start_lane"),
        **_apply_to_columns(
            _null_if_missing, "leg run_time start_time bib_color start_group"
        ),
        **_apply_to_columns(_null_if_missing_in_archive, "pursuit_start_distance"),
        "irm": "nullif(irm, 'None')",
        "is_team": "if(source = 'feed', is_team <> 'False', MAP {'1': true, '0': false}[is_team])",
    },
}


def typed(entity: str) -> str:
    """Build SQL that applies an entity's cast rules to its source rows, keeping `source`."""
    replacements = comma_join(
        f"{expr} AS {name}" for name, expr in CAST_RULES[entity].items()
    )
    return (
        f"SELECT * EXCLUDE (missing) REPLACE ({replacements}) FROM ({stored(entity)})"
    )


def typed_results(corrected: bool = False) -> str:
    """Build SQL for the typed results, including parsed times and `source`."""
    default_total_time = "if(source = 'feed', NULL, '00:00:00.0')"
    total_time_expr = (
        f"coalesce({sql.format_duration('total_time_seconds')}, {default_total_time})"
    )
    select_overrides = {
        "total_time": f"total_time_seconds, {total_time_expr} AS total_time",
        "behind": f"behind_seconds, {sql.format_duration('behind_seconds')} AS behind",
        "nat": "nat AS nationality",
    }
    return f"""
    SELECT {comma_join(select_overrides.get(name, name) for name in schemas.RESULTS.names)}, source
    FROM (SELECT *, {sql.parse_finish_seconds("total_time", corrected)} AS total_time_seconds,
                 {sql.gap_seconds("behind", corrected, corrected)} AS behind_seconds
          FROM ({typed("results")}))"""


GENDER = f"MAP {GENDERS}[cat_id]"
RACE_TYPE = f"""coalesce(MAP {RACE_TYPES}[discipline_id],
    if(discipline_id = 'RL' AND cat_id = 'MX', '{MIXED_RELAY}', '{RELAY}'))"""

BRONZE_EVENTS = f"SELECT * EXCLUDE (source) FROM ({typed('events')})"

BRONZE_COMPETITIONS = f"""
SELECT * EXCLUDE (source, updated_at), updated_at FROM ({typed("competitions")})"""

BRONZE_RESULTS = f"SELECT * EXCLUDE (source) FROM ({typed_results()})"

PARSE_RACE_TIMES = f"""
SELECT source, race_id, ibu_id, total_time_seconds, total_time, behind_seconds, behind
FROM ({typed_results()})"""

MART_SEASONS = f"""
SELECT *, year(start_season)::INTEGER AS start_year_season,
       year(end_season)::INTEGER AS end_year_season
FROM (
    SELECT season_id, min(start_date) AS start_season, max(end_date) AS end_season,
           count(*) AS count_events, count(DISTINCT nat) AS count_countries,
           bool_or(contains(lower(description), 'olympic')) AS is_olympic_season,
           bool_or(contains(lower(description), 'shampionship')) AS is_championship_season
    FROM ({BRONZE_EVENTS}) GROUP BY ALL)"""

MART_STAGES = f"""
WITH grouped AS (
    SELECT race.season_id, event_id, meeting.description AS event_name, nat, nat_long, location,
           min(start_time) AS start_stage, max(start_time) AS end_stage, count(*) AS count_races,
           min(status_id) AS lowest, max(status_id) AS highest
    FROM ({BRONZE_COMPETITIONS}) AS race JOIN ({BRONZE_EVENTS}) AS meeting USING (event_id)
    GROUP BY ALL)
SELECT season_id,
       row_number() OVER (PARTITION BY season_id
           ORDER BY start_stage, event_id, location, event_name, nat,
           nat_long)::INTEGER AS stage_num,
       * EXCLUDE (season_id, lowest, highest),
       contains(lower(event_name), 'olympic') AS is_olympic_games,
       contains(lower(event_name), 'championships') AS is_world_championship,
       if(lowest > 1 AND highest = 11, 'finished',
          if(lowest = 1 AND highest = 1, 'planned', 'current')) AS stage_status
FROM grouped"""

MART_RACES = f"""
SELECT race_id, status_text, cat_id, discipline_id, start_time, description, short_description,
       start_mode, nr_shootings, shooting_positions, stage_num, race.location, is_olympic_games,
       is_world_championship, season_id, {GENDER} AS gender, {RACE_TYPE} AS race_type
FROM ({BRONZE_COMPETITIONS}) AS race JOIN ({MART_STAGES}) USING (season_id, event_id)"""

RESULTS_WITH_POINTS = f"""
WITH races AS (SELECT * RENAME (start_time AS race_start_time) FROM ({MART_RACES}))
SELECT *,
       if(rank IS NOT NULL AND discipline_id IN {INDIVIDUAL_DISCIPLINES_SQL}, row_number() OVER compatriots, 1)
           ::INTEGER AS athlete_team_num,
       {sql.WORLD_CUP_POINTS} AS new_wc, {sql.NATIONS_CUP_POINTS} AS new_nc
FROM ({BRONZE_RESULTS}) JOIN races USING (race_id)
WINDOW compatriots AS (
    PARTITION BY race_id, nationality
    ORDER BY rank, result_order, ibu_id, discipline_id, stage_num, race_start_time)"""

ATHLETE_TEAM_NUMBERS = f"""
SELECT race_id, nationality, ibu_id, discipline_id, rank, athlete_team_num
FROM ({RESULTS_WITH_POINTS})"""

CORRECTED_RESULTS = f"""
SELECT race_id, ibu_id, rank, stage_num, stage.location, total_time_seconds, behind_seconds,
       greatest({sql.WORLD_CUP_POINTS}, 0) AS new_wc,
       greatest({sql.NATIONS_CUP_POINTS}, 0) AS new_nc
FROM ({typed_results(corrected=True)})
JOIN ({BRONZE_COMPETITIONS}) AS race USING (race_id)
JOIN ({MART_STAGES}) AS stage USING (season_id, event_id)
WHERE stage.location IS NOT DISTINCT FROM race.location"""

PARAMETERISED_QUERY = f"""
SELECT season_id, race_type, count(*) AS result_rows, count(DISTINCT ibu_id) AS entrants,
       min(rank) AS best_rank, sum(new_wc)::BIGINT AS points
FROM ({RESULTS_WITH_POINTS})
WHERE nationality = 'VRK' AND gender = 'Мужская' AND rank BETWEEN 1 AND 10
GROUP BY ALL"""

_FEED_RESULTS = f"""
SELECT race_id, ibu_id, discipline_id, is_team <> 'False' AS is_team, {integer("rank")} AS rank
FROM raw_results JOIN (SELECT DISTINCT race_id, discipline_id FROM raw_competitions)
    USING (race_id)"""

WORLD_CUP_POINTS = f"""
SELECT * EXCLUDE (is_team), {sql.WORLD_CUP_POINTS} AS new_wc FROM ({_FEED_RESULTS})"""

NATIONS_CUP_POINTS = (
    f"SELECT *, {sql.NATIONS_CUP_POINTS} AS new_nc FROM ({_FEED_RESULTS})"
)

POINTS_ELIGIBILITY = f"""
SELECT * EXCLUDE (rank), {sql.WORLD_CUP_POINTS} > 0 AS is_wc_race,
       {sql.NATIONS_CUP_POINTS} > 0 AS is_nc_race
FROM (SELECT * REPLACE (1 AS rank) FROM ({_FEED_RESULTS}))"""

# Athlete starts with `seconds` kept as an exact decimal.
EXACT_STARTS = f"""
SELECT race_id, ibu_id, min({null_if_missing("name")}) AS name, min({null_if_missing("nat")}) AS nationality,
       min({null_if_missing("season_id")}) AS season_id, min({null_if_missing("event_id")}) AS event_id,
       min({null_if_missing("cat_id")}) AS cat_id, min(discipline_id) AS discipline_id,
       min(began) AS race_start, min(nullif({parse_unsigned_int("rank")}, 0)) AS rank,
       min({null_if_missing("irm")}) AS irm, min({parse_unsigned_int("shooting_total")}) AS misses,
       min({sql.parse_duration_seconds("total_time")}) AS seconds, min({parse_unsigned_int("wc")}) AS awarded_points
FROM ({stored("results")})
JOIN (SELECT *, {instant("start_time")} AS began FROM ({stored("competitions")})) USING (race_id)
WHERE is_team IN ('False', '0') AND {null_if_missing("ibu_id")} IS NOT NULL
  AND {null_if_missing("race_id")} IS NOT NULL AND discipline_id IN {INDIVIDUAL_DISCIPLINES_SQL} AND began IS NOT NULL
GROUP BY race_id, ibu_id"""

ATHLETE_STARTS = f"SELECT * REPLACE (seconds::DOUBLE AS seconds) FROM ({EXACT_STARTS})"
