"""DuckDB reference SQL for each streaming job's output once all input has been processed."""

from __future__ import annotations

from loipe.functions.duckdb_sql import (
    INDIVIDUAL_DISCIPLINES_SQL,
    WORLD_CUP_POINTS,
    union_all,
    parse_unsigned_int,
    to_naive_utc,
)
from loipe.quality.queries_sql import RACE_OBSERVATIONS
from loipe.sources import queries_sql as sources
from loipe.sources import schemas

_LATEST_RESULT_LISTS = sources.newest("result_payloads")

STREAM_RESULTS_UPSERT = f"""
SELECT {sources.stored_fields(schemas.RESULT_RECORD)}, race_id, payload_id
FROM ({sources.records("result_payloads", _LATEST_RESULT_LISTS)})"""

_WITH_HEADER = f"""
SELECT *, body ->> '$.Competition.catId' AS cat_id,
       body ->> '$.Competition.DisciplineId' AS discipline_id
FROM ({_LATEST_RESULT_LISTS})"""

STREAM_LIVE_STANDINGS = f"""
WITH placed AS (
    SELECT race_id, cat_id, discipline_id, r ->> 'IBUId' AS ibu_id,
           min(nullif({parse_unsigned_int("(r ->> 'Rank')")}, 0)) AS rank
    FROM ({sources.records("result_payloads", _WITH_HEADER)})
    WHERE (r ->> 'IsTeam') = 'false' AND discipline_id IN {INDIVIDUAL_DISCIPLINES_SQL} GROUP BY ALL)
SELECT race_id[3:6] AS season_id, cat_id, ibu_id, count(*) AS starts,
       sum({WORLD_CUP_POINTS})::BIGINT AS points
FROM placed WHERE ibu_id IS NOT NULL GROUP BY ALL"""

STREAM_RACE_STATUS = f"""
SELECT race_id, last(status_id ORDER BY fetched_at, payload_id, record_no) AS status_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       min(fetched_at) FILTER (seen.status_id = 11) AS first_finished
FROM ({RACE_OBSERVATIONS}) AS seen GROUP BY race_id"""

STREAM_FEED_HEALTH = union_all(
    f"""
    SELECT '{table}' AS source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
           count(reason) AS bad_responses, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM (SELECT DISTINCT * FROM ({sources.validated_responses(table)})) GROUP BY hour_start"""
    for table in sources.LANDED_TABLE_SPECS
)

STREAM_RESULT_LATENCY = f"""
WITH lists AS ({sources.records("result_payloads", sources.valid_responses("result_payloads"))})
SELECT *, (epoch_us(results_at) - epoch_us(finished_at)) // 1000000 AS delay_seconds
FROM (
    SELECT race_id, first_finished AS finished_at,
           (SELECT min(fetched_at) FROM lists WHERE lists.race_id = board.race_id
            AND fetched_at BETWEEN first_finished
                AND first_finished + INTERVAL 24 HOURS) AS results_at
    FROM ({STREAM_RACE_STATUS}) AS board WHERE first_finished IS NOT NULL)"""

STREAM_SPLIT_LOADS = f"""
WITH paused AS (
    SELECT *, fetched > lag(fetched) OVER w + INTERVAL 10 MINUTES AS opens_run
    FROM (SELECT DISTINCT payload_id, race_id, type_id, {to_naive_utc("fetched_at")} AS fetched
        FROM split_payloads)
    WINDOW w AS (PARTITION BY race_id ORDER BY fetched))
SELECT race_id, min(fetched) AS run_start, max(fetched) AS run_end, count(*) AS responses,
       count(DISTINCT type_id) AS split_types
FROM (SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY race_id ORDER BY fetched) AS run
      FROM paused)
GROUP BY race_id, run"""

RACE_LOAD_TRACE = f"""
WITH rejects AS (
    SELECT race_id, count(DISTINCT payload_id) AS rejected
    FROM ({sources.validated_responses("result_payloads")}) WHERE reason IS NOT NULL GROUP BY race_id),
history AS (
    SELECT race_id, count(*) AS versions, max(fetched_at) AS last_version_at
    FROM ({sources.records("result_payloads", sources.valid_responses("result_payloads"))})
    WHERE record_no = 1 GROUP BY race_id),
stored AS (SELECT race_id, count(*) AS stored_rows FROM raw_results GROUP BY race_id)
SELECT race_id, status_id, first_finished, coalesce(rejected, 0) AS rejected,
       coalesce(versions, 0) AS versions, last_version_at, coalesce(stored_rows, 0) AS stored_rows
FROM ({STREAM_RACE_STATUS}) FULL JOIN rejects USING (race_id) FULL JOIN history USING (race_id)
FULL JOIN stored USING (race_id)"""
