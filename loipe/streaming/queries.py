"""Queries that run each streaming job over all responses currently available in a directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loipe.models.catalog import Models
from loipe.plans import maintenance
from loipe.quality import responses
from loipe.session import run_concurrently
from loipe.sources.warehouse import Dataset, Warehouse
from loipe.streaming import monitors, results
from loipe.streaming.runner import Streams

_LOAD_TRACE = """
WITH facts(race_id, status_id, first_finished, rejected, version, version_at, stored_row) AS (
    SELECT race_id, status_id, first_finished, NULL, NULL, NULL, NULL FROM race_status
    UNION ALL
    SELECT request_key, NULL, NULL, payload_id, NULL, NULL, NULL
    FROM quarantined_responses WHERE source = :source
    UNION ALL
    SELECT race_id, NULL, NULL, NULL, payload_id, fetched_at, NULL
    FROM result_history WHERE record_no = 1
    UNION ALL
    SELECT race_id, NULL, NULL, NULL, NULL, NULL, true FROM raw_results)
SELECT race_id, max(status_id) AS status_id, max(first_finished) AS first_finished,
       count(rejected) AS rejected, count(version) AS versions, max(version_at) AS last_version_at,
       count(stored_row) AS stored_rows
FROM facts GROUP BY race_id"""


def stream_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result list for each race."""
    return _run_stream_and_read(
        spark, data_dir, results.upsert_results, results.LIVE_RESULTS
    )


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cup totals computed from the latest result lists."""
    return _run_stream_and_read(
        spark, data_dir, results.live_standings, results.LIVE_STANDINGS
    )


def stream_race_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each race."""
    return _run_stream_and_read(
        spark, data_dir, monitors.race_status, monitors.RACE_STATUS
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total responses, invalid responses and bytes per endpoint and hour."""
    return _run_stream_and_read(
        spark, data_dir, monitors.feed_health, monitors.FEED_HEALTH
    )


def stream_result_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay from each race's observed finish to its first results."""
    return _run_stream_and_read(
        spark, data_dir, monitors.result_latency, monitors.RESULT_LATENCY
    )


def stream_split_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which each race's split responses were fetched."""
    return _run_stream_and_read(
        spark, data_dir, monitors.split_loads, monitors.SPLIT_LOADS
    )


def race_load_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each race's live status and counts of rejected and published lists and stored rows."""
    landing = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, base=landing)
    run_concurrently(
        spark,
        partial(
            maintenance.append_result_history,
            landing.read("result_payloads"),
            warehouse,
        ),
        partial(responses.quarantine, landing, warehouse.path),
        lambda: monitors.race_status(Streams(landing, warehouse)).awaitTermination(),
    )
    return Models(warehouse).sql(_LOAD_TRACE, {"source": "result_payloads"})


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Streams], StreamingQuery],
    table: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    job(Streams(Dataset(spark, data_dir), warehouse)).awaitTermination()
    return warehouse.read(table)
