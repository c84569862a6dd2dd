"""Tests for column functions against hand-computed values. The edge-case strings are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loipe.functions import durations, instants, labels, names, points, seasons, text
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Assert that an expression over string column `x` maps each input to its expected value."""

    def check_cases(expression, cases):
        input_df = make_df(spark, "x string", [(value,) for value in cases])
        assert_same_rows(
            collect_sorted_rows(input_df.select("x", expression)), list(cases.items())
        )

    return check_cases


def test_parse_int_rejects_malformed_and_out_of_range_values(check):
    invalid = dict.fromkeys(["3.0", " 3", "3\n", "=5", "", "None", "128", "٣", None])
    check(
        text.parse_int("x", "tinyint"), {"127": 127, "-128": -128, "+07": 7, **invalid}
    )


def test_place_requires_positive_unsigned_integer(check):
    check(
        text.place("x"),
        {"1": 1, "012": 12, **dict.fromkeys(["0", "00", "+1", "2147483648"])},
    )


def test_parses_feed_boolean_and_digit_flags(check):
    check(
        text.parse_feed_flag("x"),
        {"False": False, "false": True, "None": True, None: None},
    )
    check(
        text.parse_boolean("x"), {"TRUE": True, "false": False, "1": None, "None": None}
    )
    check(text.parse_digit_flag("x"), {"1": True, "0": False, "True": None})


def test_null_tokens_require_exact_match(check):
    check(
        text.null_if_missing("x"),
        {"": None, "None": None, "nan": None, "NONE": "NONE", " ": " "},
    )


def test_parse_timestamp(check):
    check(
        instants.parse_timestamp("x"),
        {
            "2026-01-17": datetime(2026, 1, 17),
            "2026-01-17 14:05": datetime(2026, 1, 17, 14, 5),
            "2026-01-17T14:05:06Z": datetime(2026, 1, 17, 14, 5, 6),
            "2026-01-17T00:30:00+01:00": datetime(2026, 1, 16, 23, 30),
            "2026-01-17T10:00:00.5-0330": datetime(2026, 1, 17, 13, 30, 0, 500_000),
            "1960-02-21 08:00:00.999999": datetime(1960, 2, 21, 8, 0, 0, 999_000),
            **dict.fromkeys(
                ["TBD", "2026", "2026-02-30", "2026-01-17T25:00", " 2026-01-17", None]
            ),
        },
    )


def test_load_timestamps_are_formatted_in_utc(check):
    cases = {"1969-12-31T23:59:59.25Z": "1969-12-31 23:59:59.250000"}
    cases["2026-01-17T03:04:05+05:00"] = "2026-01-16 22:04:05.000000"
    check(instants.format_load_timestamp(instants.parse_timestamp("x")), cases)


def test_finish_times_are_truncated_to_tenths(check):
    valid = {"23:45.6": 1425.6, "3:05": 185.0, "23:45.69": 1425.6, "0:00.0": 0.0}
    invalid = dict.fromkeys(
        ["45.6", "60:00.0", "23:60.0", "23:5.0", "23:45.", "Lapped", None]
    )
    check(durations.parse_finish_seconds("x"), valid | invalid | {"1:13:45.6": None})
    check(
        durations.parse_finish_seconds("x", hours=True),
        valid | invalid | {"1:13:45.6": 4425.6},
    )


def test_gap_seconds_in_published_and_corrected_modes(check):
    cases = {"0.0": 0.0, "+12.3": 12.3, "+1:02.5": 62.5, "75:99": 4599.0}
    cases |= dict.fromkeys(["None", "", "-3.0", "++3.0", "+1 lap", "1e3", "+1:0x.5"])
    published = {None: 0.0, "nan": math.nan, "+1:02:03.4": None}
    corrected = {None: None, "nan": None, "+1:02:03.4": 3723.4}
    check(durations.gap_seconds("x"), cases | published)
    check(
        durations.gap_seconds("x", hours=True, missing_as_null=True), cases | corrected
    )


def test_format_duration_wraps_at_24_hours_and_does_not_carry_tenths(check):
    cases = {"1425.6": "00:23:45.6", "59.96": "00:00:59.10", "0.25": "00:00:00.2"}
    cases |= {"90061.75": "01:01:01.8", "NaN": None, None: None}
    check(durations.format_duration(F.col("x").cast("double")), cases)


def test_parse_duration_accepts_oversized_fields_and_rejects_zero(check):
    cases = {
        "28.4": 28.4,
        "5:14.25": 314.25,
        "1:02:11": 3731.0,
        "90:75": 5475.0,
        "0:00.1": 0.1,
    }
    cases |= dict.fromkeys(["0", "0:00.0", "+28.4", "1:1:1:1", ":5", None])
    check(durations.micros_to_seconds(durations.parse_duration_micros("x")), cases)


def test_seasons_start_on_the_first_of_july(check):
    cases = {"2026-06-30T23:59:59Z": "2526", "2026-07-01": "2627", "2009-07-01": "0910"}
    cases |= {"2000-01-01": "9900", "2000-12-31": "0001", "1960-02-21": "5960"}
    check(
        seasons.season_of_instant(instants.parse_timestamp("x")), cases | {"TBD": None}
    )
    assert {
        day: seasons.current_season(datetime.fromisoformat(day)) for day in cases
    } == cases


def test_current_season_uses_utc():
    utc_plus_3 = timezone(timedelta(hours=3))
    assert seasons.current_season(datetime(2026, 7, 1, 2, tzinfo=utc_plus_3)) == "2526"


def test_all_seasons_includes_upcoming_season():
    season_ids = seasons.all_seasons(datetime(2026, 1, 17))
    assert (season_ids[0], season_ids[-1], len(set(season_ids))) == ("2627", "5758", 70)


def test_gender_and_race_type_labels(check):
    check(
        labels.gender("x"), {"SM": "Мужская", "MX": "Смешанная", "sm": None, None: None}
    )
    race_types = {"SI": "Индивидуальная", "XX": "Эстафета", None: "Эстафета"}
    check(labels.race_type("x", F.lit("SW")), race_types | {"RL": "Эстафета"})
    check(labels.race_type("x", F.lit("MX")), race_types | {"RL": "Смешанная эстафета"})


def test_name_normalization_and_transliteration(check):
    check(names.normalize_name("x"), {" Løv  bach-é ": "LøVBACH-é"})
    spellings = ["ORMÁŘ Østi", "Ormář  Osti", "Ормар Ости"]
    check(names.transliterate_name("x"), dict.fromkeys(spellings, "ORMAROSTI"))


@pytest.mark.parametrize(
    ("cup", "discipline", "is_team", "boundaries", "total"),
    [
        (
            points.WORLD_CUP,
            "SP",
            False,
            {1: 90, 6: 40, 7: 36, 9: 32, 10: 31, 22: 19, 40: 1},
            958,
        ),
        (
            points.WORLD_CUP,
            "MS",
            False,
            {21: 20, 22: 14, 28: 2, 29: 0, 30: -2, 31: 0},
            822,
        ),
        (points.WORLD_CUP, "RL", False, {1: 90, 41: 0}, 958),
        (points.WORLD_CUP, "XX", False, {}, 0),
        (points.WORLD_CUP, None, False, {}, 0),
        (
            points.NATIONS_CUP,
            "TM",
            True,
            {1: 420, 10: 220, 11: 210, 15: 170, 16: 0},
            4020,
        ),
        (points.NATIONS_CUP, "SR", True, {1: 210, 10: 110, 11: 0}, 1535),
        (
            points.NATIONS_CUP,
            "IN",
            None,
            {3: 148, 4: 143, 11: 124, 80: -14, 81: 80, 161: 0},
            8490,
        ),
        (points.NATIONS_CUP, "RL", False, {}, 0),
        (points.NATIONS_CUP, "RL", None, {}, 0),
        (points.NATIONS_CUP, "PU", False, {}, 0),
    ],
)
def test_points_scales(spark, cup, discipline, is_team, boundaries, total):
    rows = [(rank, discipline, is_team) for rank in (None, *range(-1, 201))]
    ranks_df = make_df(spark, "rank int, discipline_id string, is_team boolean", rows)
    points_by_rank = dict(
        collect_sorted_rows(ranks_df.select("rank", points.cup_points(cup)))
    )
    assert points_by_rank.items() >= (boundaries | {None: 0, -1: 0, 0: 0}).items()
    assert sum(points_by_rank.values()) == total
