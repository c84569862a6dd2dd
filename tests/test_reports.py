"""Tests for report edge cases that sample data rarely covers, with hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from loipe.learning.miss_cost import seconds_per_miss
from loipe.models.catalog import Models
from loipe.reporting import athletes, races, shooting, splits, standings
from tests.builders import (
    NOW,
    STARTS_SCHEMA,
    competition,
    write_dataset,
    make_df,
    result,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

SPLITS_SCHEMA = (
    "race_id string, type_id string, ibu_id string, total_time string, leg string"
)
RESULTS_SCHEMA = """race_id string, ibu_id string, is_team string, nat string, leg string, rank string,
    total_time string, shootings string, shooting_total string"""


def start(athlete, day=0, rank=None, **overrides):
    """Build an athlete start row for a race held ``day`` days after ``NOW`` (a Saturday)."""
    race = {
        "race_id": f"day {day}",
        "race_start": NOW + timedelta(days=day),
        "discipline_id": "SP",
    }
    return (
        race
        | {"ibu_id": athlete, "rank": rank, "event_id": "E", "cat_id": "SM"}
        | overrides
    )


@pytest.fixture
def starts(spark):
    return lambda *rows: make_df(spark, STARTS_SCHEMA, rows)


def test_athlete_starts_deduplicates_using_column_minimums(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        raw_competitions=[competition(), competition(cat_id="JM", start_time="TBD")],
        raw_results=[
            result("A", rank="0", total_time="1:13:45.67", name="b"),
            result("A", rank="10", total_time="0:00.0", name="None"),
            result("A", rank="9", name="Z"),
            result("None", rank="1"),
            result("team", rank="1", is_team="false"),
        ],
    )
    starts_df = Models.at(spark, dataset_dir).athlete_starts.select(
        "cat_id", "name", "rank", "seconds"
    )
    assert collect_sorted_rows(starts_df) == [("SM", "Z", 9, 4425.67)]


def test_weekly_standings_forward_fill_absent_scorers_and_include_prior_negative_points(
    starts,
):
    starts_df = starts(
        start("A", 0, 2),
        start("B", 1, 30, discipline_id="MS"),
        start("B", 2, 1),
        start("never scores", 16, 41),
    )
    assert collect_sorted_rows(
        standings.weekly(starts_df).drop("season_id", "cat_id")
    ) == [
        (date(2026, 1, 12), "A", 75, 1, 0, None),
        (date(2026, 1, 19), "A", 75, 2, 13, -1),
        (date(2026, 1, 19), "B", 88, 1, 0, None),
        (date(2026, 2, 2), "A", 75, 2, 13, 0),
        (date(2026, 2, 2), "B", 88, 1, 0, 0),
    ]


def test_unranked_start_ends_streak(starts):
    ranks = [1, 10, 1, None, 2, 3, 11, 4, 5, 6]
    streaks_df = athletes.find_streaks(
        starts(*(start("A", day, rank) for day, rank in enumerate(ranks)))
    )
    actual_df = streaks_df.select("first_race_id", "last_race_id", "wins", "is_open")
    assert collect_sorted_rows(actual_df) == [
        ("day 0", "day 2", 2, False),
        ("day 7", "day 9", 0, True),
    ]


def test_recent_form_uses_exact_30_day_lookback_and_excludes_simultaneous_races(starts):
    starts_df = starts(
        start("A", -0.001, 10, misses=3),
        start("A", 0, 20),
        start("A", 29.3, None, misses=9),
        start("A", 30, 1),
        start("A", 30, 2, race_id="twin"),
    )
    form_by_race = {
        race: tuple(metrics)
        for race, _, *metrics in collect_sorted_rows(
            athletes.compute_recent_form(starts_df)
        )
    }
    assert form_by_race["day 30"] == form_by_race["twin"] == (3, 2, 1, 15.0, 3.0)
    assert form_by_race["day -0.001"] == (0, 0, None, None, None)


def test_margins_compare_times_exactly(starts):
    # In floating point, 1060.4 - 1000.4 is slightly greater than 60.
    times = {0: [1000.4, 1060.4, 1060.5, 1100.0], 1: [900.0, 900.0], 2: [800.0]}
    rows = [
        start(f"A{n}", day, 1, seconds=t)
        for day in times
        for n, t in enumerate(times[day])
    ]
    assert collect_sorted_rows(
        races.compute_margins(
            starts(*rows, start("unranked", 2, seconds=1.0), start("X", 3))
        )
    ) == [
        ("day 0", 4, 4, 1000.4, 60.0, 1060.45, 2),
        ("day 1", 2, 2, 900.0, 0.0, 900.0, 2),
        ("day 2", 2, 1, 800.0, None, 800.0, 1),
    ]


def test_pursuit_joins_latest_strictly_earlier_sprint_in_same_event(starts):
    starts_df = starts(
        start("A", 0, 30),
        start("A", 1, 9),
        start("A", 2, 1, event_id="elsewhere"),
        start("A", 3, 2),
        start("A", 3, 4, race_id="pursuit", discipline_id="PU"),
        start("B", 3, 5, race_id="pursuit", discipline_id="PU"),
    )
    assert collect_sorted_rows(races.pursuit_gains(starts_df)) == [
        ("pursuit", "A", "day 1", 9, 4, 5, 1)
    ]


def test_relay_leg_time_is_null_when_previous_leg_is_missing(spark):
    cumulative_times = {
        ("VRK", "1"): "20:00.1",
        ("VRK", "2"): "40:00.3",
        ("VRK", "4"): "1:20:00.0",
    }
    cumulative_times |= {("BRM", "1"): "19:00.0", ("BRM", "2"): "41:00.0"}
    rows = [
        result("A", nat=nat, leg=leg, total_time=time)
        for (nat, leg), time in cumulative_times.items()
    ]
    legs_df = races.relay_legs(make_df(spark, RESULTS_SCHEMA, rows)).filter(
        "nat = 'VRK'"
    )
    actual = collect_sorted_rows(
        legs_df.select("leg", "leg_seconds", "position", "places_gained")
    )
    assert actual == [(1, 1200.1, 2, None), (2, 1200.2, 1, 1), (4, None, 1, None)]


def test_lap_positions_tie_on_equal_cumulative_time_and_stop_at_first_missing_lap(
    spark,
):
    laps = {"A": ["0.1", "0.2"], "B": ["0.15", "0.15"], "C": ["0.2", "0.0", "0.1"]}
    rows = [
        ("R", f"CRS{n}", athlete, time)
        for athlete in laps
        for n, time in enumerate(laps[athlete], 1)
    ]
    positions_df = splits.lap_positions(make_df(spark, SPLITS_SCHEMA, rows)).filter(
        "lap > 1"
    )
    assert collect_sorted_rows(
        positions_df.select("ibu_id", "position", "gap_seconds")
    ) == [
        ("A", 1, 0),
        ("B", 1, 0),
    ]


def test_outliers_exceed_eight_median_absolute_deviations(spark):
    times = ["29.9"] * 3 + ["30.0"] * 3 + ["30.1"] * 3 + ["30.8", "29.19"]
    rows = [("R", "S1TM", f"A{n}", time) for n, time in enumerate(times)]
    undersized_group = [("R", "S2TM", *row[2:]) for row in rows[2:]] * 2
    outliers_df = splits.outliers(
        make_df(spark, SPLITS_SCHEMA, rows + undersized_group)
    )
    assert collect_sorted_rows(outliers_df) == [("R", "S1TM", "A10", 29.19, 30.0, 0.1)]


def test_shooting_counts_completed_bouts_of_unfinished_race(spark):
    scorecards = ["0+1", "5", "0+0+0", "6+0", "0+2 1+3"]
    results = [
        result(f"A{n}", race, shootings=card)
        for n, card in enumerate(scorecards)
        for race in "IT"
    ]
    schema = "race_id string, season_id string, discipline_id string, shooting_positions string"
    races_df = make_df(
        spark, schema, [("I", "0001", "SP", "PS"), ("T", "0001", "RL", "PS")] * 2
    )
    input_dfs = make_df(spark, RESULTS_SCHEMA, results * 2), races_df
    hit_rates = collect_sorted_rows(
        shooting.accuracy(*input_dfs).select("ibu_id", "position", "bouts", "hit_rate")
    )
    assert hit_rates == [("A0", "P", 1, 1.0), ("A0", "S", 1, 0.8), ("A1", "P", 1, 0.0)]
    team_stats = collect_sorted_rows(
        shooting.team_shooting(*input_dfs).select("position", "spares", "penalty_loops")
    )
    # In a team race, '0+1' is a single bout with one spare round.
    assert team_stats == [("P", 3, 0), ("S", 3, 1)]


def test_seconds_per_miss_controls_for_race_fixed_effects(starts):
    rows = [
        start(
            f"A{misses}",
            day,
            1,
            misses=misses + 3 * day,
            seconds=1400.0 + 900 * day + 25 * misses,
        )
        for day in (0, 1)
        for misses in range(3)
    ]
    rows += [
        start(f"A{n}", 2, 1, misses=1, seconds=1400.0 + n, cat_id="SW")
        for n in range(3)
    ]
    expected = [("SM", "SP", 6, 2, 25.0, 1.0), ("SW", "SP", 3, 1, None, None)]
    assert_same_rows(collect_sorted_rows(seconds_per_miss(starts(*rows))), expected)
