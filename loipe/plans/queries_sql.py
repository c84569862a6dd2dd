"""DuckDB SQL equivalents of the job dry runs, over the same input tables."""

from __future__ import annotations

from loipe.functions.duckdb_sql import (
    instant,
    integer,
    season_of_year,
    season_year,
    union_all,
)
from loipe.models import queries_sql as models
from loipe.sources import queries_sql as sources
from loipe.sources import feed, schemas

_NOW = "TIMESTAMP '2026-01-17 14:00:00'"
_MIDNIGHT = "TIMESTAMP '2026-01-17 00:00:00'"
_SEASONS = f"""
SELECT {season_of_year("y")} AS season_id, y::INTEGER AS start_year FROM range(1957, 2027) t(y)"""
_SEASON_IDS = f"SELECT season_id FROM ({_SEASONS})"

# Per kind: (replace key, landed table that determines the replaced keys, query for the new rows).
_KINDS = {
    "events": (
        "season_id",
        "event_payloads",
        f"SELECT * RENAME (requested_season AS asked) FROM ({sources.TOP_TIER_EVENTS})",
    ),
    "competitions": (
        "event_id",
        "competition_payloads",
        f"SELECT *, event_id AS asked FROM ({sources.INGEST_COMPETITIONS})",
    ),
    "results": (
        "race_id",
        "result_payloads",
        f"SELECT *, race_id AS asked FROM ({sources.INGEST_RESULTS})",
    ),
    "splits": (
        "race_id",
        "result_payloads",
        f"SELECT *, race_id AS asked FROM ({sources.INGEST_SPLITS})",
    ),
}


def _refresh_ctes(
    kind: str, keys_sql: str | None = None, keep_stored: bool = True
) -> str:
    """Build the CTEs `used_KIND` (replaced keys) and `new_KIND` (the table after the refresh)."""
    key, landed_table, batch_sql = _KINDS[kind]
    return f"""
    used_{kind} AS MATERIALIZED (
        SELECT DISTINCT {key}, fetched_at FROM ({sources.newest(landed_table)})
        WHERE {f"{key} IN ({keys_sql})" if keys_sql else "true"}),
    new_{kind} AS MATERIALIZED (
        SELECT * FROM raw_{kind} ANTI JOIN used_{kind} USING ({key}) WHERE {keep_stored}
        UNION ALL
        SELECT * EXCLUDE (asked) FROM ({batch_sql}) WHERE asked IN (SELECT {key} FROM used_{kind}))"""


def _race_refresh_ctes(races_sql: str, keep_stored: bool = True) -> str:
    return f"{_refresh_ctes('results', races_sql, keep_stored)}, {_refresh_ctes('splits', races_sql, keep_stored)}"


def _season_refresh_ctes(seasons_sql: str, keep_stored: bool = True) -> str:
    events_sql = f"SELECT event_id FROM new_events WHERE season_id IN ({seasons_sql})"
    races_sql = f"""SELECT race_id FROM new_competitions
    WHERE status_id = '11' AND season_id IN ({seasons_sql})"""
    return f"""{_refresh_ctes("events", seasons_sql, keep_stored)},
    {_refresh_ctes("competitions", events_sql, keep_stored)}, {_race_refresh_ctes(races_sql, keep_stored)}"""


def _refresh_report(*kinds: str) -> str:
    return union_all(
        f"""
        SELECT 'raw_{kind}' AS table_name, k AS replace_key,
               (SELECT count(*) FROM raw_{kind} WHERE {key} IS NOT DISTINCT FROM k) AS rows_before,
               (SELECT count(*) FROM new_{kind} WHERE {key} IS NOT DISTINCT FROM k) AS rows_after,
               (SELECT fetched_at FROM used_{kind} WHERE {key} = k) AS fetched_at
        FROM (SELECT {key} AS k FROM raw_{kind} UNION SELECT {key} FROM new_{kind}
              UNION SELECT {key} FROM used_{kind})"""
        for kind, (key, _, _) in _KINDS.items()
        if kind in kinds
    )


def _active_event_ids(events_table: str) -> str:
    return f"""SELECT DISTINCT event_id FROM {events_table}
    WHERE {instant("start_date")} <= {_MIDNIGHT} AND {instant("end_date")} >= {_MIDNIGHT}"""


def _backlog(competitions_table: str) -> str:
    return f"""
    SELECT race_id, max(start_time) AS start_time FROM {competitions_table}
    WHERE status_id = '11' AND race_id IS NOT NULL
      AND race_id NOT IN (SELECT race_id FROM raw_results)
    GROUP BY ALL"""


def _refreshed_main_mart(*kinds: str) -> str:
    """Return the main mart query, rewritten to read the refreshed tables for the given kinds."""
    mart_sql = models.RESULTS_WITH_POINTS
    for kind in kinds:
        mart_sql = mart_sql.replace(f"raw_{kind}", f"new_{kind}")
    return mart_sql


_POINT_TOTALS = """count(*) AS result_rows, sum(new_wc)::BIGINT AS wc_points,
    sum(new_nc)::BIGINT AS nc_points"""

ACTIVE_EVENTS = _active_event_ids("raw_events")

STARTED_UNFINISHED_RACES = f"""
SELECT event_id, race_id FROM raw_competitions SEMI JOIN ({ACTIVE_EVENTS}) USING (event_id)
WHERE {instant("start_time")} BETWEEN {_MIDNIGHT} AND {_NOW} AND status_id <> '11'"""

SEASON_EVENTS = (
    f"SELECT DISTINCT event_id FROM raw_events WHERE season_id IN ({_SEASON_IDS})"
)

SEASON_FINISHED_RACES = f"""
SELECT DISTINCT race_id FROM raw_competitions
WHERE season_id IN ({_SEASON_IDS}) AND status_id = '11' AND race_id IS NOT NULL"""

LOADED_RACES = "SELECT DISTINCT race_id FROM raw_results"

RACES_MISSING_RESULTS = f"""
SELECT *, row_number() OVER (ORDER BY start_time DESC NULLS LAST, race_id) AS load_order
FROM ({_backlog("raw_competitions")})"""

NEWEST_MISSING_RACE = f"""
SELECT race_id, start_time FROM ({RACES_MISSING_RESULTS}) WHERE load_order = 1"""

SEASON_FRESHNESS = """
SELECT season_id, count(*) AS stored_races, min(updated_at) AS oldest_update
FROM raw_competitions GROUP BY ALL"""

STALEST_SEASON = f"{SEASON_FRESHNESS} ORDER BY oldest_update, season_id LIMIT 1"

SEASON_CALENDAR = f"""
SELECT season_id, start_year, coalesce(stored_races, 0) AS stored_races,
       (SELECT count(*) FROM raw_competitions
        WHERE {season_year(instant("start_time"))} = start_year) AS dated_races,
       oldest_update,
       if(oldest_update IS NULL, NULL, row_number() OVER (ORDER BY oldest_update, season_id))
           ::INTEGER AS refresh_order
FROM ({_SEASONS}) LEFT JOIN ({SEASON_FRESHNESS}) USING (season_id)"""

REFRESH_EVENTS = f"WITH {_refresh_ctes('events')} FROM new_events"

REFRESH_COMPETITIONS = f"WITH {_refresh_ctes('competitions')} FROM new_competitions"

REFRESH_RACE_RESULTS = f"WITH {_refresh_ctes('results')} FROM new_results"

REFRESH_RACE_SPLITS = f"WITH {_refresh_ctes('splits')} FROM new_splits"

REFRESH_LIVE_STATUS = f"""
WITH {_refresh_ctes("competitions", f"SELECT event_id FROM ({STARTED_UNFINISHED_RACES})")}
FROM new_competitions"""

_CURRENT_SEASON = "'2526'"
REFRESH_SEASON = (
    f"WITH {_season_refresh_ctes(_CURRENT_SEASON)} {_refresh_report(*_KINDS)}"
)

REFRESH_STALEST_SEASON = f"""
WITH {_season_refresh_ctes(f"SELECT season_id FROM ({STALEST_SEASON})")} {_refresh_report(*_KINDS)}"""

_CALENDAR_REFRESH_CTES = f"""
{_refresh_ctes("events", _CURRENT_SEASON)}, {_refresh_ctes("competitions", _active_event_ids("new_events"))}"""
REFRESH_CALENDAR = (
    f"WITH {_CALENDAR_REFRESH_CTES} {_refresh_report('events', 'competitions')}"
)

FILL_MISSING_RESULTS = f"""
WITH {_race_refresh_ctes(f"SELECT race_id FROM ({NEWEST_MISSING_RACE})")} {_refresh_report("results", "splits")}"""

BACKFILL_HISTORY = f"""
WITH {_season_refresh_ctes(_SEASON_IDS, keep_stored=False)}
SELECT * EXCLUDE (rows_before) FROM ({_refresh_report(*_KINDS)}) WHERE fetched_at IS NOT NULL"""

# The status refresh is omitted: it only reloads events that the calendar refresh just loaded.
RACE_DAY_CYCLE = f"""
WITH {_CALENDAR_REFRESH_CTES},
     {_refresh_ctes("results", f"SELECT race_id FROM ({_backlog('new_competitions')})")}
SELECT race_id, {_POINT_TOTALS},
       NOT EXISTS (FROM ({models.stored("results")}) AS old WHERE old.race_id = mart.race_id)
           AS is_new
FROM ({_refreshed_main_mart("events", "competitions", "results")}) AS mart
GROUP BY race_id"""

INCREMENTAL_MART_REFRESH = f"""
WITH {_refresh_ctes("results")}
SELECT race_id, nationality, {_POINT_TOTALS},
       race_id IN (SELECT race_id FROM used_results) AS was_replaced
FROM ({_refreshed_main_mart("results")})
GROUP BY race_id, nationality"""

REBUILD_MARTS = union_all(
    f"SELECT '{name}' AS model, season_id, count(*) AS row_count FROM ({model_sql}) GROUP BY season_id"
    for name, model_sql in {
        "bronze_events": models.BRONZE_EVENTS,
        "bronze_competitions": models.BRONZE_COMPETITIONS,
        "bronze_results": f"SELECT race_id[3:6] AS season_id FROM ({models.BRONZE_RESULTS})",
        "mart_seasons": models.MART_SEASONS,
        "mart_stages": models.MART_STAGES,
        "mart_races": models.MART_RACES,
        "results_with_points": models.RESULTS_WITH_POINTS,
    }.items()
)

RELOAD_ARCHIVE = """
WITH cut AS (
    SELECT file_name, line_no, kind,
           MAP {'events': 25, 'competitions': 30, 'results': 29}[kind] AS width,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM archive_lines WHERE line_no <> 1 AND line <> ''),
unquoted AS (
    SELECT *, [if(cell SIMILAR TO '".*"', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN list_resize(written, width)] AS texts
    FROM cut WHERE width IS NOT NULL)
SELECT file_name, line_no, kind,
       [CASE WHEN coalesce(cell, '') IN ('', 'null') THEN 'nan'
             WHEN lower(cell) = 'true' THEN 'True'
             WHEN lower(cell) = 'false' THEN 'False'
             ELSE cell END FOR cell IN texts] AS cells
FROM unquoted"""


def _extra_fields(
    endpoint: feed.Endpoint, id_field: str, key_expr: str | None = None
) -> str:
    landed_table = endpoint.landed_table
    records_sql = f"({sources.records(landed_table, sources.newest(landed_table))})"
    if endpoint is feed.EVENTS:
        records_sql += """ WHERE (r ->> 'Level') = '1'
            AND starts_with(r ->> 'EventId', 'BT' || season_id || 'SWRL')"""
    if endpoint is feed.SPLITS:
        records_sql += (
            f" SEMI JOIN ({sources.EXPECTED_SPLIT_TYPES}) USING (race_id, type_id)"
        )
    return f"""
    SELECT * EXCLUDE (sent), CASE sent::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
        ELSE coalesce(sent ->> '$', 'None') END AS value
    FROM (SELECT '{endpoint.stored_table}' AS table_name, {key_expr or endpoint.keys[0]} AS replace_key,
                 coalesce(r ->> '{id_field}', 'None') AS record_id,
                 {"type_id" if endpoint is feed.SPLITS else "NULL::VARCHAR"} AS type_id,
                 unnest(json_keys(r)) AS field, unnest(json_extract(r, '$.*')) AS sent
          FROM {records_sql})
    WHERE field NOT IN {tuple(endpoint.record.names)}"""


LOSSLESS_FEED_LOAD = union_all(
    [
        _extra_fields(feed.EVENTS, "EventId", "coalesce(r ->> 'SeasonId', 'None')"),
        _extra_fields(feed.COMPETITIONS, "RaceId"),
        _extra_fields(feed.RESULTS, "IBUId"),
        _extra_fields(feed.SPLITS, "IBUId"),
    ]
)

RETIRE_OLD_RESPONSES = union_all(
    f"""SELECT DISTINCT '{table}' AS source, payload_id, fetched_at,
        CASE WHEN payload_id IN (SELECT payload_id FROM ({sources.newest(table)})) THEN 'current'
             WHEN fetched_at >= TIMESTAMP '2025-12-18 14:00' THEN 'recent'
             ELSE 'retired' END AS state,
        coalesce(strlen(body), 0) AS body_bytes
    FROM ({sources.validated_responses(table)})"""
    for table in sources.LANDED_TABLE_SPECS
)


def _orphan_sweep_counts(
    table: str, child_table: str, key: str, parent_table: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(parent) AS rows_kept,
           count(*) - count(parent) AS rows_swept
    FROM {child_table} LEFT JOIN {parent_table} ON parent = {key} GROUP BY {key}"""


SWEEP_WITHDRAWN_RACES = f"""
WITH {_refresh_ctes("events")}, {_refresh_ctes("competitions")},
known_events(parent) AS (SELECT event_id FROM new_events UNION SELECT event_id FROM archive_events),
known_races(parent) AS (
    SELECT race_id FROM new_competitions WHERE event_id IN (FROM known_events)
    UNION SELECT race_id FROM archive_competitions)
{_orphan_sweep_counts("raw_competitions", "new_competitions", "event_id", "known_events")}
UNION ALL {_orphan_sweep_counts("raw_results", "raw_results", "race_id", "known_races")}
UNION ALL {_orphan_sweep_counts("raw_splits", "raw_splits", "race_id", "known_races")}"""

APPEND_RESULT_HISTORY = f"""
SELECT payload_id, record_no, fetched_at, {sources.stored_fields(schemas.RESULT_RECORD)}, race_id
FROM ({sources.records("result_payloads", sources.valid_responses("result_payloads"))})"""

COMPACT_RAW_RESULTS = """
SELECT race_id[3:6] AS season_id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT race_id) AS races
FROM (SELECT *, count(*) AS copies FROM raw_results GROUP BY ALL)
GROUP BY ALL"""

_TIMED_RACES = f"""
SELECT race_id, greatest(max({integer("nr_legs", "TINYINT")}), 0)::INTEGER AS legs,
       greatest(max({integer("nr_shootings", "TINYINT")}), 0)::INTEGER AS shootings
FROM raw_competitions WHERE status_id = '11' AND has_analysis = 'True' AND race_id IS NOT NULL
GROUP BY race_id"""

EXPECTED_SPLITS = sources.split_types(_TIMED_RACES)

PENDING_REQUESTS = union_all(
    f"""
    SELECT '{table}' AS source, {sources.LANDED_TABLE_SPECS[table][0]} AS request_key,
           {"type_id" if "type_id" in keys else "NULL::VARCHAR"} AS type_id,
           count(DISTINCT payload_id) AS failures, max(fetched_at) AS last_failure
    FROM (SELECT {keys} FROM ({expected_sql}) EXCEPT SELECT {keys} FROM {stored_table})
    LEFT JOIN ({sources.validated_responses(table)}) USING ({keys})
    GROUP BY {keys} HAVING count(reason) = count(payload_id)"""
    for table, keys, expected_sql, stored_table in (
        ("competition_payloads", "event_id", "FROM raw_events", "raw_competitions"),
        ("result_payloads", "race_id", _backlog("raw_competitions"), "raw_results"),
        ("split_payloads", "race_id, type_id", EXPECTED_SPLITS, "raw_splits"),
    )
)
