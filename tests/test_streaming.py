"""Tests for streaming jobs with late responses, duplicate responses and crash recovery."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from loipe.files import JsonStateFile
from loipe.registry import STREAMS
from loipe.session import SHARDS_PER_SEASON
from loipe.sources.keyed import KeyedTable
from loipe.sources.warehouse import Dataset, Warehouse
from loipe.streaming import queries_sql
from loipe.streaming.runner import Streams
from tests.builders import (
    EVENT,
    RACE,
    write_dataset,
    append_to_tables,
    response,
    result_list,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.stopping import SimulatedCrash, stopped_at

EMPTIED, SETTLED = f"{EVENT}SWSP", f"{EVENT}SMIN"
SQL = {
    "live_results": queries_sql.STREAM_RESULTS_UPSERT,
    "live_standings": queries_sql.STREAM_LIVE_STANDINGS,
    "race_status": queries_sql.STREAM_RACE_STATUS,
    "feed_health": queries_sql.STREAM_FEED_HEALTH,
    "result_latency": queries_sql.STREAM_RESULT_LATENCY,
    "split_loads": queries_sql.STREAM_SPLIT_LOADS,
}


def status_response(minute, status_id, race_id=RACE):
    return response(
        [{"RaceId": race_id, "StatusId": status_id}], minute, event_id=EVENT
    )


def split(minute, type_id):
    return response(None, minute, race_id=RACE, type_id=type_id)


FIRST_BATCH = {
    "competition_payloads": [
        status_response(0, 5),
        status_response(30, 11),
        status_response(90, 11, SETTLED),
    ],
    "result_payloads": [
        result_list("ABC", 20),
        result_list("X", 20, EMPTIED),
        result_list("BA", 50, SETTLED),
    ],
    "split_payloads": [split(0, "CRST"), split(20, "RNGT"), split(30.5, "SKIT")],
}
# Corrections, out-of-order responses and one malformed payload.
SECOND_BATCH = {
    "competition_payloads": [status_response(10, 11), status_response(25, 12)],
    "result_payloads": [
        result_list("BA", 40),
        result_list([], 40, EMPTIED),
        result_list("Z", 5, SETTLED),
        response("<html>", 99, race_id=SETTLED),
    ],
    "split_payloads": [split(10, "CRST")],
}


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory):
    """Return the landing path and warehouse after two loads, the second retried after a crash."""
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse_dir = tmp_path_factory.mktemp("live")

    def run_all_streams():
        def run_stream(job):
            session = spark.newSession()
            job(
                Streams(
                    Dataset(session, landing_dir), Warehouse(session, warehouse_dir)
                )
            ).awaitTermination()

        with ThreadPoolExecutor(len(STREAMS)) as pool:
            futures = [pool.submit(run_stream, job) for job in STREAMS.values()]
        return [future.exception() for future in futures]

    def simulate_crash(state_file):
        raise SimulatedCrash

    write_dataset(landing_dir, **FIRST_BATCH)
    assert not any(run_all_streams())
    append_to_tables(landing_dir, **SECOND_BATCH)
    append_to_tables(landing_dir, **FIRST_BATCH)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(JsonStateFile, "clear", simulate_crash)
        assert all(
            isinstance(error, StreamingQueryException) for error in run_all_streams()
        )
    assert not any(run_all_streams())
    return str(landing_dir), Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_output_matches_batch_sql(caught_up, name):
    landing_dir, warehouse = caught_up
    assert assert_matches_sql(warehouse.read(name), SQL[name], landing_dir) > 0


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "live_standings",
            ["ibu_id", "starts", "points"],
            [("A", 2, 150), ("B", 2, 180)],
        ),
        ("race_status", ["race_id", "status_id"], [(SETTLED, 11), (RACE, 11)]),
        (
            "result_latency",
            ["race_id", "delay_seconds"],
            [(SETTLED, None), (RACE, 600)],
        ),
        ("split_loads", ["responses", "split_types"], [(1, 1), (3, 2)]),
        ("live_results_rejected", ["request_key", "reason"], [(SETTLED, "not_json")]),
    ],
)
def test_late_and_corrected_responses_are_applied(caught_up, name, columns, expected):
    assert collect_sorted_rows(caught_up[1].read(name).select(columns)) == expected


def test_micro_batches_compact_files_without_rewriting_other_partitions(
    spark, tmp_path
):
    other_season_response = response(None, race_id="BT2425R", type_id="CRST")
    landing = Dataset(
        spark,
        write_dataset(tmp_path / "landing", split_payloads=[other_season_response]),
    )
    runner = Streams(landing, Warehouse(spark, tmp_path / "live"), files_per_batch=1)

    def list_log_files(season):
        return set(
            tmp_path.glob(f"live/split_loads_log.parquet/part_season={season}/*/part-*")
        )

    STREAMS["split_loads"](runner).awaitTermination()
    other_season_files = list_log_files("2425")
    for minute in range(10):
        append_to_tables(tmp_path / "landing", split_payloads=[split(minute, "CRST")])
    STREAMS["split_loads"](runner).awaitTermination()
    assert (
        list_log_files("2425") == other_season_files
        and len(list_log_files("2526")) <= 3
    )
    assert collect_sorted_rows(
        runner.warehouse.read("split_loads").select("responses")
    ) == [(1,), (10,)]


def standings_after(spark, base_dir, *result_lists):
    """Ingest more result lists and return the standings as (ibu_id, starts, points) rows."""
    append_to_tables(base_dir / "landing", result_payloads=list(result_lists))
    runner = Streams(
        Dataset(spark, base_dir / "landing"), Warehouse(spark, base_dir / "live")
    )
    STREAMS["live_standings"](runner).awaitTermination()
    return collect_sorted_rows(
        runner.warehouse.read("live_standings").select("ibu_id", "starts", "points")
    )


def test_correction_does_not_read_scores_of_other_races_in_season(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SHARDS_PER_SEASON, "64")
    standings_after(session, tmp_path, result_list("BA", 50, SETTLED))
    (other_race_file,) = tmp_path.glob("live/live_standings_scores.parquet/*/*/part-*")
    # Deliberately corrupt the file so that any attempt to read it fails.
    other_race_file.write_bytes(b"no longer Parquet")
    initial = standings_after(session, tmp_path, result_list("ABC", 20))
    assert initial == [("A", 2, 165), ("B", 2, 165), ("C", 1, 60)]
    corrected = standings_after(session, tmp_path, result_list("BA", 40))
    assert corrected == [("A", 2, 150), ("B", 2, 180)]


@pytest.mark.parametrize(
    "unwritten", ["live_standings_scores", "live_standings_versions"]
)
def test_batch_retry_after_totals_are_written_is_idempotent(spark, tmp_path, unwritten):
    standings_after(
        spark, tmp_path, result_list("ABC", 20), result_list("BA", 50, SETTLED)
    )
    correction = result_list("BA", 40)
    with stopped_at(KeyedTable, "replace", lambda table, *_: table.name == unwritten):
        standings_after(spark, tmp_path, correction)
    assert standings_after(spark, tmp_path, correction) == [
        ("A", 2, 150),
        ("B", 2, 180),
    ]


def test_race_status_stream_is_stateless(spark, tmp_path):
    landing = Dataset(spark, write_dataset(tmp_path / "landing", **FIRST_BATCH))
    query = STREAMS["race_status"](
        Streams(landing, Warehouse(spark, tmp_path / "live"))
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators
