"""DuckDB SQL equivalents of the data quality checks, over the same tables."""

from __future__ import annotations

from loipe.functions.duckdb_sql import (
    INDIVIDUAL_DISCIPLINES_SQL,
    parse_duration_seconds,
    integer,
    comma_join,
    null_if_missing,
    union_all,
    parse_unsigned_int,
)
from loipe.models.previews_sql import PARSED_TIMESTAMPS, REQUIRED_INTEGERS
from loipe.models.queries_sql import stored
from loipe.plans.queries_sql import EXPECTED_SPLITS, RELOAD_ARCHIVE
from loipe.sources import queries_sql as sources
from loipe.sources import schemas

PAYLOAD_QUARANTINE = union_all(
    f"""SELECT DISTINCT '{table}' AS source, payload_id, {key} AS request_key, fetched_at, reason
        FROM ({sources.validated_responses(table)}) WHERE reason IS NOT NULL"""
    for table, (key, _) in sources.LANDED_TABLE_SPECS.items()
)

PAYLOAD_SCHEMA_DRIFT = union_all(
    f"""
    WITH sent AS MATERIALIZED ({sources.records(table, sources.valid_responses(table))})
    SELECT '{table}' AS source, field,
           lower(replace(field, '_', '')) IN {[name.replace("_", "") for name in schema.names]}
               AS is_known,
           count(*) AS records_with,
           count(*) FILTER (json_type(r, '/' || field) = 'NULL') AS records_null,
           (SELECT count(*) FROM sent) - count(*) AS records_without,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (SELECT r, fetched_at, unnest(json_keys(r)) AS field FROM sent)
    GROUP BY field"""
    for table, schema in zip(sources.LANDED_TABLE_SPECS, schemas.FEED_TABLES.values())
)

RACE_OBSERVATIONS = f"""
SELECT * FROM (
    SELECT r ->> 'RaceId' AS race_id, fetched_at, payload_id, record_no,
           {integer("(r ->> 'StatusId')", "BIGINT")} AS status_id, r ->> 'StartTime' AS start_time
    FROM ({sources.records("competition_payloads", sources.valid_responses("competition_payloads"))}))
WHERE race_id IS NOT NULL"""

RACE_STATUS_HISTORY = f"""
WITH seen AS (
    SELECT * FROM ({RACE_OBSERVATIONS})
    QUALIFY row_number() OVER (
        PARTITION BY race_id, fetched_at ORDER BY payload_id DESC, record_no DESC) = 1),
changes AS (
    SELECT * FROM seen WINDOW w AS (PARTITION BY race_id ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR status_id IS DISTINCT FROM lag(status_id) OVER w
         OR start_time IS DISTINCT FROM lag(start_time) OVER w)
SELECT race_id, (row_number() OVER w)::INTEGER AS version, status_id, start_time,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY race_id ORDER BY fetched_at)"""


def _entrant_values(source_sql: str) -> str:
    aggregates = comma_join(
        f"min({null_if_missing(name)}) AS {name}"
        for name in ("rank", "irm", "total_time")
    )
    return f"""SELECT race_id, ibu_id, {aggregates} FROM ({source_sql}) SEMI JOIN covered USING (race_id)
    WHERE {null_if_missing("ibu_id")} IS NOT NULL GROUP BY race_id, ibu_id"""


RESULT_CORRECTIONS = f"""
WITH covered AS (
    SELECT race_id FROM ({sources.newest("result_payloads")}) INTERSECT SELECT race_id
    FROM raw_results)
SELECT race_id, ibu_id,
       if(was.ibu_id IS NULL, 'added', if(will.ibu_id IS NULL, 'removed', 'changed')) AS change,
       was.rank AS old_rank, will.rank AS new_rank, was.irm AS old_irm, will.irm AS new_irm,
       was.total_time AS old_total_time, will.total_time AS new_total_time
FROM ({_entrant_values("FROM raw_results")}) AS was
FULL JOIN ({_entrant_values(sources.INGEST_RESULTS)}) AS will USING (race_id, ibu_id)
WHERE [was.ibu_id, was.rank, was.irm, was.total_time]
      IS DISTINCT FROM [will.ibu_id, will.rank, will.irm, will.total_time]"""

CAST_VIOLATIONS = union_all(
    f"""SELECT table_name, column_name, stored AS bad_value, row_count FROM ({conversions})
        WHERE stored IS NOT NULL AND typed IS NULL"""
    for conversions in (REQUIRED_INTEGERS, PARSED_TIMESTAMPS)
)

RAW_COLUMN_PROFILE = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows,
           count(*) FILTER ({name} IN ('', 'None', 'NONE', 'nan')) AS token_rows,
           count(*) FILTER ({name} SIMILAR TO '[+-]?[0-9]+') AS integer_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INTEGER AS max_length
    FROM {table}"""
    for table, schema in schemas.STORED_TABLES.items()
    for name in schema.names
)


def _duplicate_key_check(entity: str, key: str, *extra_keys: str) -> str:
    row_filter = f"{null_if_missing('ibu_id')} IS NOT NULL" if extra_keys else "true"
    return f"""
    SELECT '{entity}' AS entity, 'repeated' AS problem, {key} AS key_value,
           count(*) - count(DISTINCT [{comma_join([key, *extra_keys])}]) AS row_count
    FROM {entity} WHERE {row_filter} GROUP BY {key} HAVING row_count > 0"""


def _orphan_key_check(entity: str, parent_table: str, key: str) -> str:
    return f"""SELECT '{entity}', 'orphan', {key}, count(*)
    FROM {entity} ANTI JOIN {parent_table} USING ({key}) GROUP BY {key}"""


_FINDINGS = [
    _duplicate_key_check("events", "event_id"),
    _duplicate_key_check("competitions", "race_id"),
    _duplicate_key_check("results", "race_id", "ibu_id", "leg"),
    _duplicate_key_check("splits", "race_id", "type_id", "ibu_id"),
    _orphan_key_check("competitions", "events", "event_id"),
    _orphan_key_check("results", "competitions", "race_id"),
    _orphan_key_check("splits", "competitions", "race_id"),
]
KEY_INTEGRITY_AUDIT = f"""
WITH events AS ({stored("events")}), competitions AS ({stored("competitions")}),
     results AS ({stored("results")}), splits AS (FROM raw_splits)
{union_all(_FINDINGS)}"""

SPLIT_COVERAGE = f"""
SELECT race_id, type_id, coalesce(n, 0) AS stored_rows,
       if(type_name IS NULL, 'unexpected', if(n IS NULL, 'missing', 'loaded')) AS state
FROM ({EXPECTED_SPLITS})
FULL JOIN (SELECT race_id, type_id, count(*) AS n FROM raw_splits GROUP BY ALL)
    USING (race_id, type_id)"""

RESULT_CONSISTENCY = rf"""
WITH entries AS MATERIALIZED (
    SELECT race_id, is_team, nullif({parse_unsigned_int("rank")}, 0) AS place,
           {parse_duration_seconds("total_time")} AS seconds,
           CASE WHEN shootings SIMILAR TO '[0-9](\+[0-9])*' AND shooting_total SIMILAR TO '[0-9]+'
                THEN list_sum(string_split(shootings, '+')::INTEGER[]) <> shooting_total::DOUBLE
           END AS miscounted
    FROM ({stored("results")}) WHERE race_id IS NOT NULL)
SELECT race_id, count(*) AS result_rows, count(*) FILTER (miscounted) AS shooting_mismatches,
       count(place) FILTER (seconds IS NULL) AS ranked_without_time,
       count(*) FILTER (is_overtaken) AS order_violations
FROM (
    SELECT *, EXISTS (FROM entries AS ahead WHERE ahead.race_id = own.race_id
                      AND ahead.place < own.place AND ahead.seconds > own.seconds) AS is_overtaken
    FROM entries AS own)
GROUP BY race_id HAVING count(*) FILTER (is_team IN ('True', '1')) = 0"""

SPLIT_TOTAL_MISMATCHES = f"""
WITH readings AS (
    SELECT race_id, ibu_id, type_id, min({parse_duration_seconds("total_time")}) AS t FROM raw_splits
    WHERE {null_if_missing("ibu_id")} IS NOT NULL GROUP BY ALL),
races AS (
    SELECT race_id, max({integer("nr_shootings", "TINYINT")})::INTEGER AS shootings
    FROM raw_competitions WHERE discipline_id IN {INDIVIDUAL_DISCIPLINES_SQL} GROUP BY ALL)
SELECT race_id, ibu_id, total.type_id, total.t::DOUBLE AS total_seconds,
       sum(part.t)::DOUBLE AS summed_seconds
FROM readings AS total JOIN readings AS part USING (race_id, ibu_id) JOIN races USING (race_id)
WHERE total.type_id || ' ' || regexp_replace(part.type_id, '[0-9]+', '9')
      IN ('CRST CRS9', 'RNGT RNG9', 'STTM S9TM')
GROUP BY race_id, ibu_id, total.type_id, total.t, shootings
HAVING count(part.t) = shootings + (total.type_id = 'CRST')::INTEGER
   AND abs(sum(part.t) - total.t) > 1"""

ARCHIVE_CHANGES = union_all(
    f"""
    WITH old AS (SELECT {key} AS k, [{comma_join(schema.names)}] AS cells FROM archive_{kind}),
    new AS (SELECT cells[{schema.names.index(key) + 1}] AS k, cells FROM ({RELOAD_ARCHIVE})
            WHERE kind = '{kind}')
    SELECT '{kind}' AS kind, k AS key_value,
           CASE WHEN NOT EXISTS (FROM old WHERE old.k IS NOT DISTINCT FROM moved.k) THEN 'added'
                WHEN NOT EXISTS (FROM new WHERE new.k = moved.k) THEN 'removed'
                ELSE 'corrected' END AS change,
           count(*) FILTER (came) AS rows_added, count(*) FILTER (NOT came) AS rows_removed
    FROM (SELECT k, true AS came FROM (FROM new EXCEPT ALL FROM old)
          UNION ALL SELECT k, false FROM (FROM old EXCEPT ALL FROM new)) AS moved
    GROUP BY k"""
    for kind, key, schema in (
        ("events", "event_id", schemas.EVENTS),
        ("competitions", "race_id", schemas.COMPETITIONS),
        ("results", "race_id", schemas.RESULTS),
    )
)
