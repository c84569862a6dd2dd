"""Compare Monte Carlo title odds with a plain Python reference. All race data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from loipe.learning.titles import title_odds
from tests.builders import STARTS_SCHEMA, make_df
from tests.watching import capture_scratch_writes

CALENDAR_SCHEMA = "race_id string, season_id string, cat_id string, discipline_id string, status_id string"
CUP = {"season_id": "2526", "cat_id": "SM", "discipline_id": "MS"}
POINTS = {1: 90, 2: 75, 3: 60, 30: -2, None: 0}
OPEN_CUP = [
    {
        f"A{(3 * race + n) % 18:02}": rank
        for n, rank in enumerate((1, 2, 2, 3, 30, None))
    }
    for race in range(6)
]
LED_WITHOUT_POINTS = [{"A": 30, "B": None}, {"C": None}]


def run_title_odds(spark, completed_races, num_remaining, num_trials):
    starts = [
        CUP | {"race_id": f"R{race_index}", "ibu_id": athlete, "rank": rank}
        for race_index, race in enumerate(completed_races)
        for athlete, rank in race.items()
    ]
    calendar = [
        CUP | {"race_id": f"R{race_index}"}
        for race_index in range(len(completed_races) + num_remaining)
    ]
    input_dfs = make_df(spark, STARTS_SCHEMA, starts), make_df(
        spark, CALENDAR_SCHEMA, calendar
    )
    return title_odds(*input_dfs, CUP["season_id"], num_trials)


@pytest.mark.parametrize("held", [OPEN_CUP, LED_WITHOUT_POINTS])
def test_title_odds_match_reference_simulation(sliced_spark, held):
    num_trials, num_remaining = 70, 3
    sample_expr = f"pmod(xxhash64('SM', int(id), draw), {len(held)})"
    samples_df = sliced_spark.range(1, num_trials + 1).selectExpr(
        f"transform(sequence(1L, {num_remaining}L), draw -> {sample_expr})"
    )
    expected = {athlete: 0.0 for race in held for athlete in race}
    for (sampled_indices,) in samples_df.collect():
        totals = Counter()
        for race in held + [held[race_index] for race_index in sampled_indices]:
            totals.update({athlete: POINTS[rank] for athlete, rank in race.items()})
        leaders = [
            athlete for athlete in totals if totals[athlete] == max(totals.values())
        ]
        for athlete in leaders:
            expected[athlete] += 1 / len(leaders) / num_trials
    actual_df = run_title_odds(sliced_spark, held, num_remaining, num_trials).select(
        "ibu_id", "title_chance"
    )
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_simulation_does_not_materialise_a_row_per_athlete_and_trial(spark):
    num_trials = 500
    writes = capture_scratch_writes(
        lambda: run_title_odds(spark, OPEN_CUP, 3, num_trials)
    )
    assert max(write.rows for write in writes) < 3 * num_trials
