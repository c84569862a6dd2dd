"""End-to-end CLI tests, from ingesting landed responses to querying published marts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from loipe import cli
from loipe.registry import QUERIES
from loipe.sources.archive import KINDS
from tests.builders import EVENT, RACE, write_dataset, response, result_list


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark.newSession())


def test_backfill_delete_rebuild_and_query_end_to_end(tmp_path):
    events = [{"SeasonId": "2526", "EventId": EVENT, "Level": 1}]
    landing = write_dataset(
        tmp_path / "landing",
        event_payloads=[response(events, season_id="2526")],
        competition_payloads=[
            response(
                [{"RaceId": RACE, "StatusId": 11, "DisciplineId": "SP"}], event_id=EVENT
            )
        ],
        result_payloads=[result_list("ABC")],
    )
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "output")
    query = "SELECT ibu_id, new_wc FROM results_with_points WHERE season_id = :season AND rank <= :n"

    cli.main(
        [
            "backfill",
            "--landing",
            landing,
            "--warehouse",
            warehouse,
            "--as-of",
            "2026-01-17",
        ]
    )
    cli.main(["delete", "raw_results", "ibu_id = 'A'", "--warehouse", warehouse])
    cli.main(["rebuild-marts", "--warehouse", warehouse])
    cli.main(
        [
            "sql",
            query,
            "--data",
            warehouse,
            "--bind",
            "season=2526",
            "n:=2",
            "--output",
            output,
        ]
    )
    assert pq.read_table(output).to_pylist() == [{"ibu_id": "B", "new_wc": 75}]


@pytest.mark.parametrize(
    "command",
    [
        "refresh-events --as-of 2026-01-17 --extra-fields {feed}",
        "sweep-withdrawn {stored}",
        "publish-starts {stored}",
        "retire-responses --landing {data}-kept --base {data} --cold {data}-cold",
        "refresh-competitions {feed}",
        "refresh-races --keys A B {feed}",
        "refresh-season --season 0001 {feed}",
        "refresh-calendar {feed}",
        "refresh-live-status {feed}",
        "fill-missing-results --races 0 {feed}",
        "refresh-stalest-season {feed}",
        "update-main-mart --corrected {feed}",
        "race-day {feed}",
        "append-history {feed}",
        "quarantine --strict {feed}",
        "pending-requests {feed}",
        "stream race_status --files-per-batch 5 {feed}",
        "rebuild-marts --database empty_marts {stored}",
        "compact-results {stored}",
        "reload-archive --files {data} {stored}",
        "query mart_seasons --data {data}",
    ],
)
def test_commands_succeed_on_empty_input(tmp_path, command):
    data_dir = write_dataset(tmp_path / "data")
    for kind in KINDS:
        (tmp_path / "data" / f"{kind}.csv").write_text("header\n")
    warehouse_args = f"--warehouse {tmp_path / 'warehouse'} --base {data_dir}"
    cli.main(
        command.format(
            data=data_dir,
            stored=warehouse_args,
            feed=f"--landing {data_dir} {warehouse_args}",
        ).split()
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()


@pytest.mark.parametrize(
    "argv", [[], ["backfill"], ["sql", "SELECT 1", "--data", ".", "--bind", "n"]]
)
def test_invalid_arguments_exit_with_usage_message(argv, capsys):
    with pytest.raises(SystemExit):
        cli.main(argv)
    assert "usage:" in capsys.readouterr().err
