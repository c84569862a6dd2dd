"""DuckDB SQL equivalents of the source queries, run against the same tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

from loipe.functions.duckdb_sql import integer, comma_join, union_all, to_naive_utc
from loipe.sources import schemas

# Maps each landed table to its first request key and the JSON path of its records.
LANDED_TABLE_SPECS = {
    "event_payloads": ("season_id", "$"),
    "competition_payloads": ("event_id", "$"),
    "result_payloads": ("race_id", "$.Results"),
    "split_payloads": ("race_id", "$.Results"),
}
_LOAD_TIMESTAMP = "strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f')"


def validated_responses(table: str) -> str:
    """Build a query that adds a rejection `reason` (null if valid) to each landed row."""
    records_path = LANDED_TABLE_SPECS[table][1]
    header_check = (
        "json_type(body, '$.Competition') = 'OBJECT'"
        if table == "result_payloads"
        else "true"
    )
    return rf"""
    SELECT * REPLACE ({to_naive_utc("fetched_at")} AS fetched_at), CASE
        WHEN coalesce(body, '') SIMILAR TO '\s*' THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN {header_check} AND json_type(body, '{records_path}') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(body, '{records_path}[*]')) THEN NULL
        ELSE 'wrong_shape' END AS reason
    FROM {table}"""


def valid_responses(table: str) -> str:
    """Build a query for the deduplicated valid responses."""
    return f"SELECT DISTINCT * EXCLUDE (reason) FROM ({validated_responses(table)}) WHERE reason IS NULL"


def newest(table: str) -> str:
    """Build a query for the latest valid responses per key, as used by a full refresh."""
    if table == "event_payloads":
        return rf"""SELECT * FROM ({valid_responses(table)}) WHERE NOT body SIMILAR TO '\s*\[\s*\]\s*'
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY season_id)"""
    keys = (
        "race_id, type_id"
        if table == "split_payloads"
        else LANDED_TABLE_SPECS[table][0]
    )
    return f"""SELECT * FROM ({valid_responses(table)})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC, payload_id DESC) = 1"""


def records(table: str, responses_sql: str) -> str:
    """Build a query that unnests responses into one row per record `r`, indexed by `record_no`."""
    return f"""
    SELECT * EXCLUDE (items), unnest(items) AS r,
           generate_subscripts(items, 1)::INTEGER AS record_no
    FROM (SELECT * EXCLUDE (body), json_extract(body, '{LANDED_TABLE_SPECS[table][1]}[*]') AS items
          FROM ({responses_sql}))"""


def stored_fields(record_schema: StructType) -> str:
    """Build a select list that converts the fields of record `r` to the stored string format."""
    return comma_join(
        f"""CASE (r -> '{name}')::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
        ELSE coalesce(r ->> '{name}', 'None') END AS {schemas.column_name(name)}"""
        for name in record_schema.names
    )


INGEST_EVENTS = f"""
SELECT {stored_fields(schemas.EVENT_RECORD)}, {_LOAD_TIMESTAMP} AS updated_at,
       listing.season_id AS requested_season
FROM ({records("event_payloads", newest("event_payloads"))}) AS listing"""

TOP_TIER_EVENTS = f"""
SELECT * FROM ({INGEST_EVENTS})
WHERE starts_with(event_id, 'BT' || requested_season || 'SWRL') AND level = '1'"""

INGEST_COMPETITIONS = f"""
SELECT {stored_fields(schemas.COMPETITION_RECORD)}, {_LOAD_TIMESTAMP} AS updated_at,
       event_id[3:6] AS season_id, event_id
FROM ({records("competition_payloads", newest("competition_payloads"))})"""

INGEST_RESULTS = f"""
SELECT {stored_fields(schemas.RESULT_RECORD)}, race_id
FROM ({records("result_payloads", newest("result_payloads"))})"""

RACE_HEADERS = f"""
SELECT race_id,
       greatest({integer("(body ->> '$.Competition.NrLegs')")}, 0) AS legs,
       greatest({integer("(body ->> '$.Competition.NrShootings')")}, 0) AS shootings
FROM ({newest("result_payloads")})"""


def split_types(headers_sql: str) -> str:
    """Build a query for each race's expected split types, given its `legs` and `shootings`."""
    return f"""
    SELECT race_id, pair[1] AS type_id, pair[2] AS type_name
    FROM (
        SELECT race_id, unnest(
            [['CRST', 'Total Course Time'], ['RNGT', 'Total Range Time'],
             ['STTM', 'Total Shooting Time'], ['SKIT', 'Ski Time']]
            || flatten([[['FI' || i || 'L', 'Results Les ' || i],
                         ['CRST' || i, 'Course Time Leg ' || i],
                         ['RNGT' || i || 'T', 'Range Time Leg ' || i]]
                        FOR i IN generate_series(1, legs)])
            || [['CRS' || i, 'Course Time Lap ' || i]
                FOR i IN generate_series(1, (shootings + 1) * greatest(legs, 1))]
            || flatten([[['RNG' || i, 'Range Time ' || i],
            ['S' || i || 'TM', 'Shooting Time ' || i]]
                        FOR i IN generate_series(1, shootings * greatest(legs, 1))])
        ) AS pair
        FROM ({headers_sql}))"""


EXPECTED_SPLIT_TYPES = split_types(RACE_HEADERS)

INGEST_SPLITS = f"""
SELECT race_id, type_id, type_name, {stored_fields(schemas.SPLIT_RECORD)}
FROM ({records("split_payloads", newest("split_payloads"))})
JOIN ({EXPECTED_SPLIT_TYPES}) USING (race_id, type_id)"""

RESPONSE_LOG_AS_TEXT = f"""
SELECT payload_id::VARCHAR AS payload_id, coalesce(season_id, 'None') AS season_id,
       {_LOAD_TIMESTAMP} AS fetched_at, coalesce(reason, 'None') AS reason,
       coalesce(event_id, 'None') AS event_id, coalesce(race_id, 'None') AS race_id,
       coalesce(type_id, 'None') AS type_id, if(reason IS NULL, 'True', 'False') AS is_usable
FROM ({" UNION ALL BY NAME ".join(validated_responses(table) for table in LANDED_TABLE_SPECS)})"""

APPEND_RESULTS = union_all(["SELECT * FROM raw_results", INGEST_RESULTS])

OVERWRITE_RESULTS = f"""
WITH landed AS ({INGEST_RESULTS})
SELECT * FROM landed
UNION ALL
SELECT * FROM raw_results WHERE NOT EXISTS (FROM landed)"""

DELETE_RESULTS_WHERE = (
    "SELECT * FROM raw_results WHERE (irm = 'DNS' OR rank = '0') IS NOT TRUE"
)

REPLACE_RESULTS = f"""
FROM raw_results ANTI JOIN ({newest("result_payloads")}) USING (race_id)
UNION ALL {INGEST_RESULTS}"""
