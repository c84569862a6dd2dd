"""Tests for the refresh jobs' write scope and crash recovery on a synthetic two-season feed."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from loipe.files import JsonStateFile
from loipe.plans import maintenance, publish, retention, worklists
from loipe.plans import refresh as refresh_module
from loipe.plans.refresh import REJECTED_TABLE, Refresh
from loipe.sources import schemas
from loipe.sources.keyed import KeyedTable
from loipe.sources.warehouse import Dataset, Warehouse
from tests.builders import (
    EVENT,
    NOW,
    RACE,
    competition,
    write_dataset,
    event,
    response,
    result,
    result_list,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_at

OLD_EVENT = "BT0001SWRLCP01"
OLD_RACE = f"{OLD_EVENT}SWSP"


def events_response(season, *events, minute=0):
    records = [{"SeasonId": season, "Level": 1, **fields} for fields in events]
    return response(records, minute, season_id=season)


def chain(*races):
    """Build linked event, competition, result and split payloads for each race."""
    splits = {"Results": [{"IBUId": "A", "TotalTime": "20:00.0"}]}
    return {
        "event_payloads": [
            events_response(race[2:6], {"EventId": race[:-4]}) for race in races
        ],
        "competition_payloads": [
            response([{"RaceId": race, "StatusId": 11}], event_id=race[:-4])
            for race in races
        ],
        "result_payloads": [result_list("AB", race_id=race) for race in races],
        "split_payloads": [
            response(splits, race_id=race, type_id=type_id)
            for race in races
            for type_id in ("CRST", "UNEXPECTED")
        ],
    }


@pytest.fixture
def jobs(spark, tmp_path_factory):
    def make_jobs(**tables):
        snapshot = Dataset(
            spark, write_dataset(tmp_path_factory.mktemp("snapshot"), **tables)
        )
        return Refresh(
            snapshot, Warehouse(spark, tmp_path_factory.mktemp("warehouse"), snapshot)
        )

    return make_jobs


def stored(refresh, table, *columns):
    return collect_sorted_rows(refresh.warehouse.read(table).select(*columns or "*"))


def crash_before_write(table_name):
    return stopped_at(
        KeyedTable, "replace", lambda table, *args: table.name == table_name
    )


def test_empty_response_keeps_events_but_response_without_top_tier_deletes_them(jobs):
    lower_tier_events = [
        {"EventId": OLD_EVENT, "Level": 2},
        {"EventId": "BT0001SJUNCP01"},
        {"EventId": EVENT},
    ]
    refresh = jobs(
        raw_events=[event(), event(OLD_EVENT)],
        event_payloads=[
            events_response("2526"),
            events_response("0001", *lower_tier_events),
        ],
    )
    refresh.events()
    assert stored(refresh, "raw_events", "event_id") == [(EVENT,)]


def test_event_with_mismatched_season_is_not_duplicated(jobs):
    refresh = jobs(
        event_payloads=[events_response("2526", {"EventId": EVENT, "SeasonId": None})]
    )
    refresh.events()
    refresh.events()
    assert stored(refresh, "raw_events", "season_id", "event_id") == [("None", EVENT)]


def test_malformed_response_is_rejected_once_and_only_empty_response_deletes_results(
    jobs,
):
    refresh = jobs(
        raw_results=[result("A"), result("A", OLD_RACE)],
        result_payloads=[
            response("<html>", race_id=RACE),
            result_list([], race_id=OLD_RACE),
        ],
    )
    refresh.results()
    refresh.results()
    assert stored(refresh, "raw_results", "race_id") == [(RACE,)]
    assert stored(refresh, REJECTED_TABLE, "request_key", "reason") == [
        (RACE, "not_json")
    ]


def test_backfill_overwrites_existing_rows_and_matches_per_season_refresh(
    jobs, monkeypatch
):
    incremental = jobs(**chain(RACE, OLD_RACE))
    incremental.season(NOW)
    assert stored(incremental, "raw_splits", "race_id", "type_id") == [(RACE, "CRST")]
    incremental.season(NOW, "0001")

    # Force the fallback response lookup used when a work list exceeds the key limit.
    monkeypatch.setattr(refresh_module, "_MOST_LISTED_KEYS", 1)
    existing_tables = {
        "raw_results": [result("Z", "BT1011X")],
        "archive_results": [result("Y")],
    }
    full_load = jobs(**chain(RACE, OLD_RACE), **existing_tables)
    full_load.backfill(NOW)
    for table in schemas.FEED_TABLES:
        assert stored(full_load, table) == stored(incremental, table) != []
    assert stored(full_load, "archive_results", "ibu_id") == [("Y",)]


def test_jobs_without_work_write_nothing(jobs):
    refresh = jobs(**chain(RACE))
    assert (
        refresh.live_status(NOW)
        == refresh.missing_results()
        == refresh.stalest_season()
        == {}
    )
    assert not list(Path(refresh.warehouse.path).iterdir())


def test_latest_missing_race_is_fully_loaded_after_crash_between_writes(jobs):
    races = [competition(), competition(OLD_RACE, start_time="2001-01-01")]
    refresh = jobs(**chain(RACE, OLD_RACE), raw_competitions=races)
    with crash_before_write("raw_results"):
        refresh.missing_results()
    refresh.missing_results()
    assert stored(refresh, "raw_results", "race_id", "ibu_id") == [
        (RACE, "A"),
        (RACE, "B"),
    ]
    assert stored(refresh, "raw_splits", "race_id") == [(RACE,)]


def test_restart_with_nothing_to_load_commits_pending_write(jobs):
    refresh = jobs(**chain(RACE, OLD_RACE), raw_competitions=[competition()])
    refresh.results([OLD_RACE])
    with stopped_at(
        JsonStateFile,
        "clear",
        lambda state_file: "raw_results.pending" in state_file.path,
    ):
        refresh.missing_results()
    assert refresh.missing_results() == {}
    results_df = refresh.warehouse.read("raw_results")
    assert results_df.count() == 4 and not any(
        "_staging" in path for path in results_df.inputFiles()
    )


def test_restart_resumes_originally_selected_stalest_season(jobs):
    races = [competition(), competition(OLD_RACE, updated_at="2020-01-01")]
    refresh = jobs(**chain(RACE, OLD_RACE), raw_competitions=races)
    with crash_before_write("raw_splits"):
        refresh.stalest_season()
    current_stalest_df = worklists.stalest_seasons(
        refresh.warehouse.read("raw_competitions")
    )
    assert current_stalest_df.first().season_id == "2526"
    refresh.stalest_season()
    assert set(stored(refresh, "raw_results", "race_id")) == {(OLD_RACE,)}
    assert refresh.warehouse.note("stalest_season").read() is None


def test_backfill_matches_per_season_refresh_with_mismatched_event_seasons(jobs):
    # Keyed by declared season: older with an events response, older without one, and newer.
    mismatched_ids = {"0001": f"{EVENT}A", "2425": f"{EVENT}B", "2627": f"{EVENT}C"}
    tables = chain(
        OLD_RACE, RACE, *(f"{event_id}SMSP" for event_id in mismatched_ids.values())
    )
    mismatched_events = (
        {"SeasonId": season, "EventId": event_id}
        for season, event_id in mismatched_ids.items()
    )
    tables["event_payloads"][1:] = [
        events_response("2526", {"EventId": EVENT}, *mismatched_events)
    ]
    full_load = jobs(**tables)
    incremental = jobs(**tables)
    full_load.backfill(NOW)
    for season in ("2627", "2526", "2425", "0001"):
        incremental.season(NOW, season)
    for table, n_rows in zip(schemas.FEED_TABLES, (4, 3, 4, 2)):
        assert stored(full_load, table) == stored(incremental, table)
        assert len(stored(full_load, table)) == n_rows


def test_extreme_header_counts_do_not_block_race_loads(jobs):
    tables = chain(RACE, OLD_RACE)
    tables["result_payloads"][0] = result_list("A", NrLegs=50_000, NrShootings=50_000)
    type_ids = ("CRS2500050000", "CRS2500050001", "CRS01", "CRS0")
    body = {"Results": [{}]}
    tables["split_payloads"] += [
        response(body, race_id=RACE, type_id=type_id) for type_id in type_ids
    ]
    refresh = jobs(**tables)
    refresh.races()
    assert stored(refresh, "raw_splits", "race_id", "type_name") == [
        (OLD_RACE, "Total Course Time"),
        (RACE, "Course Time Lap 2500050000"),
        (RACE, "Total Course Time"),
    ]


def test_extra_fields_can_be_enabled_later_and_survive_compaction(jobs):
    tables = chain(RACE, OLD_RACE)
    body_with_lane = {"Results": [{"Lane": 3}]}
    tables["split_payloads"] += [
        response(body_with_lane, 1, race_id=RACE, type_id="CRST")
    ]
    body_with_duplicates = {"Competition": {}, "Results": [{"Трасса": "ж"}] * 2}
    tables["result_payloads"] += [response(body_with_duplicates, 1, race_id=RACE)]
    refresh = jobs(**tables)
    refresh.races([OLD_RACE])
    replace(refresh, extra_fields=True).races([RACE])
    maintenance.compact_results(refresh.warehouse)
    assert stored(refresh, "raw_splits", "extra_fields") == [
        (None,),
        ([("Lane", "3")],),
    ]
    compacted_rows = stored(refresh, "raw_results", "extra_fields")
    assert compacted_rows == [(None,), (None,), ([("Трасса", "ж")],)]


def test_interrupted_compaction_loses_no_rows(jobs):
    refresh = jobs(raw_results=[result("A"), result("A"), result("B", OLD_RACE)])
    refresh.warehouse.table("raw_results").rewrite(lambda df: df)
    with stopped_at(
        JsonStateFile, "write", lambda state_file, **values: "staged" in values
    ):
        maintenance.compact_results(refresh.warehouse)
    assert stored(refresh, "raw_results", "ibu_id") == [("A",), ("A",), ("B",)]
    with stopped_at(JsonStateFile, "clear", lambda state_file: True):
        maintenance.compact_results(refresh.warehouse)
    assert stored(refresh, "raw_results", "ibu_id") == [("A",), ("B",)]


def test_race_day_recovers_from_crash_between_splits_and_results(jobs):
    refresh = jobs(raw_competitions=[competition()], **chain(RACE))
    datasets = refresh.landing, refresh.warehouse, refresh.warehouse
    with crash_before_write("raw_results"):
        publish.race_day(*datasets, NOW)
    mart_df = publish.race_day(*datasets, NOW).results_with_points
    assert collect_sorted_rows(mart_df.select("ibu_id", "new_wc", "new_nc")) == [
        ("A", 90, 160),
        ("B", 75, 154),
    ]
    assert len(stored(refresh, "raw_splits")) == 1


def test_resumed_orphan_cleanup_does_not_lose_or_duplicate_rows(jobs):
    archived_race = "BT5960SWRLOG__SMIN"
    refresh = jobs(
        raw_events=[event()],
        raw_competitions=[competition(), competition(OLD_RACE)],
        archive_competitions=[competition(archived_race)],
        raw_results=[
            result("A", race) for race in (RACE, OLD_RACE, OLD_RACE, archived_race)
        ],
    )
    with crash_before_write("raw_results"):
        retention.sweep_withdrawn(refresh.warehouse)
    assert collect_sorted_rows(retention.sweep_withdrawn(refresh.warehouse)) == [
        ("raw_competitions", OLD_EVENT, 0, 1),
        ("raw_competitions", EVENT, 1, 0),
        ("raw_results", OLD_RACE, 0, 2),
        ("raw_results", RACE, 1, 0),
        ("raw_results", archived_race, 1, 0),
    ]
    assert (
        retention.sweep_withdrawn(refresh.warehouse).filter("rows_swept > 0").isEmpty()
    )
    assert stored(refresh, "swept_raw_results", "race_id") == [(OLD_RACE,)] * 2


def test_resumed_retention_keeps_each_response_once_and_preserves_refresh_output(jobs):
    minutes_per_day = 24 * 60
    superseded = result_list("X", 0)
    current = result_list("A", minutes_per_day)
    malformed = [
        response("<html>", minute, race_id=RACE)
        for minute in (2 * minutes_per_day, 6 * minutes_per_day + 14 * 60)
    ]
    warehouse = jobs(
        result_payloads=[superseded, superseded, current, current, *malformed]
    ).warehouse
    with stopped_at(
        KeyedTable, "rewrite", lambda table, transform: table.name == "result_payloads"
    ):
        retention.retire_responses(warehouse, warehouse, NOW, keep_days=10)
    responses_df = retention.retire_responses(warehouse, warehouse, NOW, keep_days=10)
    states = [row.state for row in responses_df.orderBy("fetched_at").collect()]
    assert states == ["retired", "current", "retired", "recent"]
    refresh = Refresh(warehouse, warehouse)
    refresh.results()
    assert stored(refresh, "raw_results", "ibu_id") == [("A",)]


def test_worklists_select_active_events_and_running_races(jobs):
    date_ranges = {
        "from midnight": ("2026-01-17", "2026-01-18"),
        "until midnight": ("2026-01-10", "2026-01-17T01:00:00+01:00"),
        "from this morning": ("2026-01-17T09:00:00Z", "2026-01-18"),
        "open ended": ("2026-01-10", "TBD"),
    }
    races = {
        "just started": ("from midnight", "2026-01-17T14:00:00Z", "5"),
        "at midnight": ("until midnight", "2026-01-17", "None"),
        "still to come": ("from midnight", "2026-01-17T14:00:01Z", "3"),
        "yesterday's": ("from midnight", "2026-01-16T23:59:59Z", "10"),
        "finished": ("from midnight", "2026-01-17T10:00:00Z", "11"),
        "without status": ("from midnight", "2026-01-17T10:00:00Z", None),
        "of an inactive event": ("from this morning", "2026-01-17T10:00:00Z", "5"),
    }
    read_table = jobs(
        raw_events=[
            event(name, start_date=start, end_date=end)
            for name, (start, end) in date_ranges.items()
        ],
        raw_competitions=[
            competition(name, event_id=event_id, start_time=start, status_id=status)
            for name, (event_id, start, status) in races.items()
        ],
    ).landing.read
    active_df = worklists.active_events(read_table("raw_events"), NOW)
    running_df = worklists.started_unfinished_races(
        read_table("raw_competitions"), read_table("raw_events"), NOW
    )
    assert collect_sorted_rows(active_df) == [("from midnight",), ("until midnight",)]
    assert collect_sorted_rows(running_df.select("race_id")) == [
        ("at midnight",),
        ("just started",),
    ]
