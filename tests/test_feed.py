"""Tests for parsing landed responses and archive files. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest

from loipe.plans import maintenance
from loipe.sources import archive, feed, ingest, schemas
from loipe.sources.warehouse import Dataset, Warehouse
from tests.builders import RACE, make_df, append_to_tables, response, result_list
from tests.comparing import assert_same_rows, collect_sorted_rows

COMMON_BODY_CASES = {
    **dict.fromkeys([None, "", " \t\r\n"], feed.NO_BODY),
    **dict.fromkeys(
        ["<html>", '[{"a": 1}', "[] []", "[],[]", "[]]", "[{'a': 1}]"], feed.NOT_JSON
    ),
    **dict.fromkeys(["[{},]", '[{"a": NaN}]', '{"Results": []} tail'], feed.NOT_JSON),
    **dict.fromkeys(
        ["null", "7", '"text"', "{}", "[1]", "[{}, null]", "[[]]"], feed.WRONG_SHAPE
    ),
}
BODY_CASES_BY_ENDPOINT = {
    "competition_payloads": {
        **dict.fromkeys(
            ["[]", " [ {} ]\n", '[{"New": {"deep": [1]}, "StatusId": "x"}]']
        ),
        '{"RaceId": "stray"}': feed.WRONG_SHAPE,
    },
    "result_payloads": {
        '{"Results": [], "Competition": {}}': None,
        '{"Competition": {"NrLegs": [4]}, "\\u0052esults": [{}]}': None,
        '{"Results": [{}]}': feed.WRONG_SHAPE,
        '{"Competition": [], "Results": []}': feed.WRONG_SHAPE,
        '{"Competition": {}, "results": []}': feed.WRONG_SHAPE,
        '{"Competition": {}, "Results": {}}': feed.WRONG_SHAPE,
        '{"Competition": {}, "Results": [{}, "x"]}': feed.WRONG_SHAPE,
        '[{"Competition": {}, "Results": []}]': feed.WRONG_SHAPE,
    },
    "split_payloads": {
        '{"Results": [{}]}': None,
        '{"Results": null}': feed.WRONG_SHAPE,
    },
}


@pytest.fixture
def landed(spark, tmp_path):
    def write_and_read(endpoint, responses):
        data_dir = append_to_tables(tmp_path, **{endpoint.landed_table: responses})
        return Dataset(spark, data_dir).read(endpoint.landed_table)

    return write_and_read


@pytest.mark.parametrize(
    "endpoint", feed.ENDPOINTS[1:], ids=lambda endpoint: endpoint.landed_table
)
def test_validation_distinguishes_malformed_from_empty_bodies(landed, endpoint):
    expected = COMMON_BODY_CASES | BODY_CASES_BY_ENDPOINT[endpoint.landed_table]
    validated_df = feed.validate_responses(
        landed(endpoint, map(response, expected)), endpoint
    )
    assert dict(collect_sorted_rows(validated_df.select("body", "reason"))) == expected


def test_selects_latest_valid_response_and_deduplicates(landed):
    tied = result_list("A", 5)
    latest = result_list("B", 5)
    stale = result_list("C", 4)
    malformed = response("<html>", 9, race_id=RACE)
    responses_df = landed(
        feed.RESULTS, [latest, malformed, tied, stale, latest, malformed]
    )
    selection = feed.select_latest_responses(responses_df, feed.RESULTS)
    assert collect_sorted_rows(
        ingest.result_rows(selection.chosen).select("ibu_id")
    ) == [("B",)]
    assert collect_sorted_rows(selection.rejected.select("request_key", "reason")) == [
        (RACE, feed.NOT_JSON)
    ]


def test_selects_all_pages_of_latest_non_empty_listing(landed):
    def make_page(minute, *event_ids):
        return response(
            [{"EventId": event_id} for event_id in event_ids], minute, season_id="2526"
        )

    duplicate = make_page(2, "C")
    pages_df = landed(
        feed.EVENTS,
        [
            make_page(1, "old"),
            make_page(2, "A", "A"),
            duplicate,
            duplicate,
            make_page(3),
        ],
    )
    events_df = ingest.event_rows(
        feed.select_latest_responses(pages_df, feed.EVENTS).chosen
    )
    assert collect_sorted_rows(events_df.select("event_id")) == [("A",), ("A",), ("C",)]


def test_preserves_raw_values_and_fills_missing_fields_with_none_string(landed):
    records = [
        {
            "IBUId": " Ж ",
            "IsTeam": True,
            "Leg": 0,
            "Bib": "007",
            "Wax": {"kind": "cold"},
        },
        {"IBUId": "", "IsTeam": "false", "Leg": None, "bib": "wrong case"},
    ]
    responses_df = landed(
        feed.RESULTS, [response({"Competition": {}, "Results": records})]
    )
    records_df = feed.records(responses_df, feed.RESULTS).select(
        "record_no", "ibu_id", "is_team", "leg", "bib"
    )
    assert collect_sorted_rows(records_df) == [
        (1, " Ж ", "True", "0", "007"),
        (2, "", "false", "None", "None"),
    ]


def test_extra_fields_captures_undeclared_fields_regardless_of_name_or_count(landed):
    wide_fields = {f"F{i}": str(i) for i in range(600)}
    edge_case_fields = {
        "wind_speed": 3,
        "Трасса": " ж ",
        "Lap-Time": None,
        "a.b`": True,
        "ibuid": "true",
    }
    nested_fields = {"Gate": {"z": [1, False], "a": "é"}}
    records = [
        {"IBUId": "A", **wide_fields},
        {"IBUId": "B", **edge_case_fields, **nested_fields},
        {"IBUId": "C"},
    ]
    responses_df = landed(feed.SPLITS, [response({"Results": records}, race_id=RACE)])
    input_df = responses_df.selectExpr("*", "'Ski Time' AS type_name")
    splits_df = ingest.split_rows(input_df, extra_fields=True)
    assert splits_df.columns == [*schemas.SPLITS.names, "extra_fields"]
    stringified = {"wind_speed": "3", "Lap-Time": "None", "a.b`": "True"}
    assert dict(splits_df.select("ibu_id", "extra_fields").collect()) == {
        "A": wide_fields,
        "B": edge_case_fields | stringified | {"Gate": '{"z":[1,false],"a":"é"}'},
        "C": {},
    }


def test_split_types_depend_on_leg_and_shooting_counts(spark):
    expected_counts = {(0, 0): 5, (0, 2): 11, (0, 4): 17, (4, 0): 20, (4, 2): 44}
    headers_df = make_df(
        spark,
        "race_id string, legs int, shootings int",
        [(str(k), *k) for k in expected_counts],
    )
    types = collect_sorted_rows(ingest.split_types(headers_df))
    assert {
        key: len({row for row in types if row[0] == str(key)})
        for key in expected_counts
    } == expected_counts
    relay_types = {row[1]: row[2] for row in types if row[0] == "(4, 2)"}
    assert relay_types.items() >= {
        ("CRS12", "Course Time Lap 12"),
        ("FI4L", "Results Les 4"),
    }


def test_archive_parser_handles_csv_edge_cases(spark):
    cases = {
        "header,line,skipped": None,
        '007,"a, ""b""", Ж ': ("007", 'a, "b"', " Ж "),
        'null,"",TRUE': ("nan", "nan", "True"),
        '"null",NULL,"false"': ("nan", "NULL", "False"),
        "": None,
        "short": ("short", "nan", "nan"),
        " ": (" ", "nan", "nan"),
        ",,": ("nan", "nan", "nan"),
        '#1,back\\,6" ski': ("#1", "back\\", '6" ski'),
        "a,b,c" + ",surplus" * 40: ("a", "b", "c"),
    }
    rows = [("f.csv", "events", line_no, line) for line_no, line in enumerate(cases, 1)]
    rows.append(("g.csv", "unknown", 2, "x"))
    schema = "file_name string, kind string, line_no int, line string"
    parsed_df = archive.parse_lines(make_df(spark, schema, rows), "events")
    assert_same_rows(
        [row[:3] for row in collect_sorted_rows(parsed_df)],
        list(filter(None, cases.values())),
    )


def test_archive_files_load_independently_and_missing_file_leaves_table_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def write_and_reload(version, kinds):
        (tmp_path / version).mkdir()
        for kind in kinds:
            lines = ["Nat,km", *(f"{version}{i}" for i in range(10))]
            (tmp_path / version / f"games_{kind}.csv").write_text("\r\n".join(lines))
        maintenance.reload_archive_files(str(tmp_path / version), warehouse)

    write_and_reload("first", archive.KINDS)
    with pytest.raises(FileNotFoundError, match="events"):
        write_and_reload("second", ["competitions", "results"])
    for kind, version in (("events", "first"), ("results", "second")):
        loaded = collect_sorted_rows(warehouse.read(f"archive_{kind}").select("nat"))
        assert loaded == [(f"{version}{i}",) for i in range(10)]


def test_archive_lines_are_padded_to_schema_and_missing_kind_leaves_table_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    rows = [(f"{kind}.csv", kind, 2, "x") for kind in archive.KINDS]
    lines_df = make_df(
        spark, "file_name string, kind string, line_no int, line string", rows
    )
    maintenance.reload_archive_lines(lines_df, warehouse)
    with pytest.raises(FileNotFoundError, match="results"):
        maintenance.reload_archive_lines(
            lines_df.filter("kind <> 'results'"), warehouse
        )
    for kind, num_columns in zip(archive.KINDS, (25, 30, 29)):
        assert collect_sorted_rows(warehouse.read(f"archive_{kind}")) == [
            ("x", *["nan"] * (num_columns - 1))
        ]


def test_read_files_uses_per_file_headers_and_preserves_quoted_newlines(
    spark, tmp_path, caplog
):
    (tmp_path / "events_a.csv").write_text(
        'SeasonId,Notes,Nat\n5960,"one\n""two""", \\Ж \n\n'
    )
    unknown_columns = ",".join(f"X{i}" for i in range(60))
    (tmp_path / "events_b.csv").write_text(
        f"\ufeffNat,{unknown_columns},season_id\nTRUE{',' * 61}6364"
    )
    events_df = archive.read_files(spark, str(tmp_path), "events")
    assert events_df.columns == schemas.EVENTS.names
    assert collect_sorted_rows(events_df.select("season_id", "notes", "nat")) == [
        ("5960", 'one\n"two"', " \\Ж "),
        ("6364", "nan", "True"),
    ]
    assert "events_b.csv lacks" in caplog.text and "'x59'" in caplog.text
