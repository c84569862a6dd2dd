"""DuckDB SQL equivalents of the previews, run against the same tables."""

from __future__ import annotations

from loipe.functions import duckdb_sql as sql
from loipe.functions.duckdb_sql import instant, season_of_year, season_year, union_all
from loipe.models import queries_sql as models
from loipe.models.queries_sql import stored, typed, typed_results


def _evaluate_distinct_values(query: str, input_exprs: str, output_exprs: str) -> str:
    counts_query = (
        f"SELECT {input_exprs}, count(*) AS row_count FROM ({query}) GROUP BY ALL"
    )
    return f"SELECT *, {output_exprs} FROM ({counts_query})"


def _preview_casts(**columns_by_entity: str) -> str:
    unpivot_query = union_all(
        f"""SELECT if(source = 'feed', 'raw', source) || '_{entity}' AS table_name,
                   '{name}' AS column_name, {name} AS stored, {models.CAST_RULES[entity][name]} AS typed
            FROM ({stored(entity)})
            WHERE source = 'archive'
              OR '{name}' NOT IN ('organizer_color', 'pursuit_start_distance')"""
        for entity, names in columns_by_entity.items()
        for name in names.split()
    )
    return f"SELECT *, count(*) AS row_count FROM ({unpivot_query}) GROUP BY ALL"


_EVENTS = f"SELECT * EXCLUDE (source) FROM ({typed('events')})"
_COMPETITIONS = (
    f"SELECT * EXCLUDE (source, updated_at), updated_at FROM ({typed('competitions')})"
)
_RESULTS = f"SELECT * EXCLUDE (source) FROM ({typed_results()})"

TYPED_FEED_EVENTS = f"{_EVENTS} WHERE source = 'feed'"
TYPED_ARCHIVE_EVENTS = f"{_EVENTS} WHERE source = 'archive'"
TYPED_FEED_COMPETITIONS = f"{_COMPETITIONS} WHERE source = 'feed'"
TYPED_ARCHIVE_COMPETITIONS = f"{_COMPETITIONS} WHERE source = 'archive'"
TYPED_FEED_RESULTS = f"{_RESULTS} WHERE source = 'feed'"
TYPED_ARCHIVE_RESULTS = f"{_RESULTS} WHERE source = 'archive'"

CLEANED_TEXTS = _preview_casts(
    events="organizer_color medal_set_id event_status notes",
    competitions="km result_status results_credit timing_credit gender_order",
    results="irm leg run_time start_time bib_color start_group pursuit_start_distance",
)
REQUIRED_INTEGERS = _preview_casts(
    competitions="status_id nr_shootings nr_spare_rounds penalty_seconds nr_legs local_utc_offset",
    results="start_order result_order",
)
SETTING_INTEGERS = _preview_casts(
    events="altitude level utc_offset", results="start_row start_lane"
)
OPTIONAL_INTEGERS = _preview_casts(
    events="trimester event_series_nr event_status_id",
    results="bib rank shooting_total wc nc noc",
)
DECODED_FLAGS = _preview_casts(
    events="is_actual is_current",
    competitions="has_live_data is_live has_analysis has_spare_rounds",
    results="is_team",
)
PARSED_TIMESTAMPS = _preview_casts(
    events="start_date end_date first_competition_date updated_at",
    competitions="start_time updated_at",
)

FINISH_TIME_SECONDS = _evaluate_distinct_values(
    stored("results"),
    "total_time",
    f"""{sql.parse_finish_seconds("total_time")} AS seconds,
    {sql.parse_finish_seconds("total_time", hours=True)} AS seconds_with_hours""",
)
GAP_SECONDS = _evaluate_distinct_values(
    stored("results"),
    "behind",
    f"""{sql.gap_seconds("behind")} AS seconds,
    {sql.gap_seconds("behind", hours=True)} AS seconds_with_hours""",
)
DISPLAYED_GAPS = f"""
SELECT behind, row_count, {sql.format_duration("seconds")} AS shown FROM ({GAP_SECONDS})"""

ARCHIVE_TRIMESTERS = (
    f"SELECT event_id, start_date, trimester FROM ({TYPED_ARCHIVE_EVENTS})"
)

RACE_DAYS = _evaluate_distinct_values(
    stored("competitions"),
    "start_time",
    f"{instant('start_time')}::DATE AS day, year({instant('start_time')})::INTEGER AS year",
)
SEASONS_OF_START_TIMES = _evaluate_distinct_values(
    stored("competitions"),
    "start_time, season_id",
    f"{season_of_year(season_year(instant('start_time')))} AS derived_season",
)
SEASONS_OF_YEARS = _evaluate_distinct_values(
    models.BRONZE_EVENTS,
    "year(start_date)::INTEGER AS start_year",
    f"{season_of_year('start_year')} AS derived_season",
)
SEASONS_OF_EVENT_IDS = _evaluate_distinct_values(
    stored("events"), "event_id, season_id", "event_id[3:6] AS derived_season"
)

MAJOR_EVENT_FLAGS = _evaluate_distinct_values(
    stored("events"),
    "description",
    """contains(lower(description), 'olympic') AS is_olympic_games,
    contains(lower(description), 'championships') AS is_world_championship""",
)
GENDER_LABELS = _evaluate_distinct_values(
    stored("competitions"), "cat_id", f"{models.GENDER} AS gender"
)
RACE_TYPE_LABELS = _evaluate_distinct_values(
    stored("competitions"), "discipline_id, cat_id", f"{models.RACE_TYPE} AS race_type"
)

COMPETITIONS_WITH_EVENTS = f"""
SELECT race_id, season_id, event_id, location, event_name, nat, nat_long, event_rows
FROM ({stored("competitions")})
JOIN (SELECT event_id, description AS event_name, nat, nat_long, count(*) AS event_rows
      FROM ({stored("events")}) GROUP BY ALL) USING (event_id)"""

STAGE_NUMBERS = f"""
SELECT season_id, stage_num, event_id, location, start_stage FROM ({models.MART_STAGES})"""

STAGE_STATUSES = (
    f"SELECT season_id, event_id, location, stage_status FROM ({models.MART_STAGES})"
)

SEASON_HOST_COUNTRIES = (
    f"SELECT season_id, count_countries FROM ({models.MART_SEASONS})"
)

SEASON_FLAGS = f"""
SELECT season_id, is_olympic_season, is_championship_season FROM ({models.MART_SEASONS})"""
