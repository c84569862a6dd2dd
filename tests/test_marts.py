"""Tests for the typed tables and marts: hand-computed results, query plans and publishing."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import AnalysisException

from loipe.models.catalog import (
    CORRECTED,
    MAIN_MART,
    PUBLISHED_MODELS,
    MartOptions,
    Models,
)
from loipe.plans import publish
from loipe.plans.refresh import Refresh
from loipe.quality import values
from loipe.sources.keyed import KeyedTable
from loipe.sources.warehouse import Dataset, Warehouse
from tests.builders import (
    EVENT,
    RACE,
    competition,
    write_dataset,
    event,
    make_df,
    append_to_tables,
    result,
    result_list,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.stopping import stopped_at

RELAY = f"{EVENT}SMRL"
CALENDAR = {
    "raw_events": [event()],
    "raw_competitions": [competition(), competition(RELAY)],
}


def test_null_sentinels_are_normalized_per_source(spark, tmp_path):
    rows = [
        result(
            sentinel,
            irm=sentinel,
            leg=sentinel,
            pursuit_start_distance=sentinel,
            is_team="0",
        )
        for sentinel in ("None", "nan")
    ]
    dataset_dir = write_dataset(tmp_path, raw_results=rows, archive_results=rows)
    bronze_df = Models.at(spark, dataset_dir).bronze_results
    columns = (
        "is_team",
        "ibu_id",
        "irm",
        "leg",
        "pursuit_start_distance",
        "total_time",
    )
    assert collect_sorted_rows(bronze_df.select(*columns)) == [
        (False, "None", None, "None", "None", "00:00:00.0"),
        (False, "nan", "nan", None, None, "00:00:00.0"),
        (True, "None", None, None, "None", None),
        (True, "nan", "nan", "nan", "nan", None),
    ]


def test_stage_status(spark, tmp_path):
    cases = {"11": "finished", "5 11": "finished", "1": "planned", "1 None": "planned"}
    cases |= dict.fromkeys(["1 11", "5", "11 12", "None"], "current")
    races = [
        competition(event_id=key, status_id=status)
        for key in cases
        for status in key.split()
    ]
    models = Models.at(
        spark,
        write_dataset(tmp_path, raw_events=map(event, cases), raw_competitions=races),
    )
    assert (
        dict(collect_sorted_rows(models.mart_stages.select("event_id", "stage_status")))
        == cases
    )


def test_known_bugs_are_preserved_unless_fixes_are_enabled(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        raw_events=[event(description="World Championships")],
        raw_competitions=[
            competition(location="North"),
            competition(RELAY, location=None),
        ],
        raw_results=[result("A", rank="80", total_time="1:13:45.6", behind=None)],
    )

    def collect_mart_values(options):
        models = Models.at(spark, dataset_dir, options)
        results_df = models.results_with_points.select(
            "total_time_seconds", "behind_seconds", "new_nc"
        )
        return models.mart_seasons.first().is_championship_season, collect_sorted_rows(
            results_df
        )

    assert collect_mart_values(MartOptions()) == (False, [(None, 0.0, -14)] * 2)
    assert collect_mart_values(MartOptions(match_location=True)) == (
        False,
        [(None, 0.0, -14)],
    )
    assert collect_mart_values(CORRECTED) == (True, [(4425.6, None, 0)])


def test_athlete_team_num_ranks_within_nationality(any_spark, tmp_path):
    ranks = ["None", "8", "0", *["3"] * 12]
    results = [result("A", race, rank=rank) for race in (RACE, RELAY) for rank in ranks]
    results += [
        result("B", rank="9", nat=None),
        result("C", rank="10", nat=None),
        result("D", "orphan"),
    ]
    models = Models.at(
        any_spark, write_dataset(tmp_path, raw_results=results, **CALENDAR)
    )
    actual = collect_sorted_rows(
        models.results_with_points.select("discipline_id", "rank", "athlete_team_num")
    )
    assert len(actual) == len(results) - 1
    assert {team_num for discipline, _, team_num in actual if discipline == "RL"} == {1}
    assert {row[1:] for row in actual if row[0] == "SP"} == {
        *[(0, 1), *((3, team_num) for team_num in range(2, 14)), (8, 14), (None, 1)],
        *[(9, 1), (10, 2)],
    }


def test_main_mart_shuffles_results_once_without_broadcast(sliced_spark, tmp_path):
    models = Models.at(
        sliced_spark, write_dataset(tmp_path, raw_results=[result("A")], **CALENDAR)
    )
    plan = get_physical_plan(models.results_with_points)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == len(
        ["results", "races"]
    )


def test_main_mart_supports_predicate_pushdown_and_column_pruning(spark, tmp_path):
    models = Models.at(
        spark, write_dataset(tmp_path, raw_results=[result("A")], **CALENDAR)
    )
    query = "SELECT new_wc FROM results_with_points WHERE nationality = :nat"
    plan = get_physical_plan(models.sql(query, {"nat": "VRK"}))
    assert "EqualTo(nat,VRK)" in plan and "Window" not in plan
    assert "ReadSchema: struct<nat:string,rank:string,race_id:string>" in plan


def test_main_mart_sql_scans_results_lazily(spark, tmp_path):
    models = Models.at(
        spark, write_dataset(tmp_path, raw_results=[result("A")], **CALENDAR)
    )
    # Corrupt the file so that any scan fails.
    next((tmp_path / "raw_results.parquet").iterdir()).write_text("not Parquet")
    df = models.sql("SELECT * FROM results_with_points")
    with pytest.raises(Exception, match="raw_results"):
        df.collect()


def test_main_mart_sql_matches_job_output(sliced_spark, tmp_path):
    results = [
        result(f"A{n}", rank=str(n // 2), nat=("VRK", None)[n % 3 == 0])
        for n in range(30)
    ]
    models = Models.at(
        sliced_spark, write_dataset(tmp_path, raw_results=results, **CALENDAR)
    )
    assert collect_sorted_rows(
        models.sql("FROM results_with_points")
    ) == collect_sorted_rows(models.results_with_points)


def test_sql_resolves_table_references_and_preserves_existing_temp_views(
    spark, tmp_path
):
    session = spark.newSession()
    for view_name in ("events", "mine"):
        session.range(7).createOrReplaceTempView(view_name)
    dataset_dir = append_to_tables(
        tmp_path, raw_results=[result("A", RELAY)], **CALENDAR
    )
    history_df = make_df(session, "race_id string", [(RACE,)])
    Warehouse(session, dataset_dir).table("result_history").append(history_df)
    models = Models.at(session, dataset_dir)
    for query, expected in {
        "SELECT count(*) FROM result r, Races c WHERE r.race_id = c.race_id": 1,
        "SELECT ibu_id FROM IDENTIFIER(:t)": "A",
        "SELECT race_id FROM result_history": RACE,
        "SELECT 'raw_splits' AS x FROM raw_results": "raw_splits",
        "SELECT count(event_id) FROM events, mine WHERE id = 6": len(
            CALENDAR["raw_events"]
        ),
    }.items():
        assert collect_sorted_rows(models.sql(query, {"t": "raw_results"})) == [
            (expected,)
        ]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        models.sql("FROM raw_splits")
    assert session.table("events").count() == 7 and not session.catalog.tableExists(
        "result"
    )


def test_sql_parameters_are_bound_as_literals(spark, tmp_path):
    # Simulate a SQL injection attempt.
    injection = "x' OR '1'='1"
    models = Models.at(
        spark,
        write_dataset(tmp_path, raw_results=map(result, [injection, "0001", "1"])),
    )
    query = "SELECT ibu_id FROM raw_results WHERE ibu_id = :id"
    for value in (injection, "0001"):
        assert collect_sorted_rows(models.sql(query, {"id": value})) == [(value,)]
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        models.sql(query)


def test_sql_resolves_model_aliases(spark, tmp_path):
    models = Models.at(
        spark, write_dataset(tmp_path, raw_results=[result("A", RELAY)], **CALENDAR)
    )
    query = "SELECT ibu_id, race_type FROM result JOIN races USING (race_id)"
    assert collect_sorted_rows(models.sql(query)) == [("A", "Эстафета")]


def test_rebuild_without_archive_overwrites_models_and_registers_views(spark, tmp_path):
    target = Warehouse(
        spark,
        append_to_tables(tmp_path / "marts", raw_splits=[{"race_id": "not a model"}]),
    )
    for race in (RACE, "BT0001SWRLCP01SWIN"):
        tables = {
            "raw_events": [event(race[:-4])],
            "raw_competitions": [competition(race)],
        }
        source_dir = append_to_tables(
            tmp_path / race, raw_results=[result("A", race, rank="1")], **tables
        )
        published = publish.rebuild_marts(Dataset(spark, source_dir), target)
    assert collect_sorted_rows(publish.row_counts(published)) == sorted(
        (name, "0001", 1) for name in PUBLISHED_MODELS
    )
    assert target.read("raw_splits").count() == 1

    publish.register_views(target, "racing")
    other_session_df = spark.newSession().table(f"racing.{MAIN_MART}")
    assert (
        collect_sorted_rows(other_session_df)
        == collect_sorted_rows(spark.table(MAIN_MART))
        == collect_sorted_rows(target.read(MAIN_MART))
    )


def test_incremental_mart_update_matches_full_rebuild_after_crash(spark, tmp_path):
    snapshot_dir = write_dataset(
        tmp_path / "snapshot",
        raw_events=[event()],
        raw_competitions=[competition(race) for race in (RACE, RELAY, f"{EVENT}SWIN")],
        raw_results=[
            result("old", race, rank="1") for race in (RACE, RELAY, f"{EVENT}SWIN")
        ],
        archive_results=[result("archived", rank="5", is_team="0")],
        result_payloads=[result_list("AB"), result_list([], race_id=RELAY)],
    )
    warehouse = Warehouse(
        spark, tmp_path / "warehouse", base=Dataset(spark, snapshot_dir)
    )
    refresh = Refresh(warehouse.base, warehouse)
    publish.refresh_results_and_mart(refresh, warehouse, races=[])
    with stopped_at(
        KeyedTable, "replace", lambda table, *args: table.name == MAIN_MART
    ):
        publish.refresh_results_and_mart(refresh, warehouse)
    publish.refresh_results_and_mart(refresh, warehouse)
    mart_df = warehouse.read(MAIN_MART)
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(
        Models(warehouse).results_with_points
    )
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(spark.table(MAIN_MART))
    assert collect_sorted_rows(mart_df.select("ibu_id")) == [
        ("A",),
        ("B",),
        ("archived",),
        ("old",),
    ]


def test_strict_mode_quarantines_rows_before_raising(spark, tmp_path):
    rows = [result("A", start_order="3.0", result_order=None)]
    dataset = Dataset(spark, write_dataset(tmp_path, raw_results=rows))
    with pytest.raises(values.CastViolationError):
        values.quarantine_violations(dataset, str(tmp_path), strict=True)
    [(table, column, value, row_json)] = collect_sorted_rows(
        dataset.read(values.QUARANTINE_TABLE)
    )
    assert (table, column, value) == (
        "raw_results",
        "start_order",
        "3.0",
    ) and '"ibu_id":"A"' in row_json


def test_reports_use_materialized_starts_until_republished(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_dataset(tmp_path, raw_results=[result("A")], **CALENDAR)
    )
    publish.publish_starts(warehouse, warehouse)
    append_to_tables(tmp_path, raw_results=[result("B")])
    assert collect_sorted_rows(Models(warehouse).athlete_starts.select("ibu_id")) == [
        ("A",)
    ]
    publish.publish_starts(warehouse, warehouse)
    assert collect_sorted_rows(Models(warehouse).athlete_starts.select("ibu_id")) == [
        ("A",),
        ("B",),
    ]
