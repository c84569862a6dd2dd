"""Tests for the ratings against brute-force, all-pairs reference implementations in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from loipe.ratings import effects, elo, graph
from loipe.reporting.rivals import head_to_head
from tests.builders import STARTS_SCHEMA, make_df, random_starts
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.watching import capture_scratch_writes

ROWS = random_starts(seed=4)
# Add two athletes who only raced each other, and a race in which most athletes tie for first.
ROWS += [
    ROWS[0] | {"race_id": "apart", "ibu_id": athlete, "rank": 7}
    for athlete in ("Z1", "Z2")
]
ROWS += [
    ROWS[0] | {"race_id": "tied", "ibu_id": f"A{n:02}", "rank": 1 + n % 9 // 7}
    for n in range(20)
]
RANKED = [row for row in ROWS if row["rank"]]


def group_by_key(key, rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row[key]].append(row)
    return grouped


RANKED_BY_RACE = group_by_key("race_id", RANKED)


@pytest.mark.parametrize(
    ("session", "iterations"), [("spark", 20), ("sliced_spark", 2)]
)
def test_strengths(request, session, iterations):
    by_athlete = group_by_key("ibu_id", RANKED)
    strength = dict.fromkeys(by_athlete, 1.0)

    def risk_set_strength(start):
        race_rows = RANKED_BY_RACE[start["race_id"]]
        return sum(
            strength[other["ibu_id"]]
            for other in race_rows
            if other["rank"] >= start["rank"]
        )

    def denominator_term(start):
        race_rows = RANKED_BY_RACE[start["race_id"]]
        return sum(
            1 / risk_set_strength(other)
            for other in race_rows
            if other["rank"] <= start["rank"]
        )

    for _ in range(iterations):
        strength = {
            a: (1 + len(rows)) / (1 + sum(map(denominator_term, rows)))
            for a, rows in by_athlete.items()
        }

    strengths_df = effects.strengths(
        make_df(request.getfixturevalue(session), STARTS_SCHEMA, ROWS), iterations
    )
    assert_same_rows(
        collect_sorted_rows(strengths_df),
        [(a, len(by_athlete[a]), strength[a]) for a in by_athlete],
    )


def broadcasts(spark, rating_fn, iterations):
    writes = capture_scratch_writes(
        lambda: rating_fn(make_df(spark, STARTS_SCHEMA, ROWS), iterations=iterations)
    )
    return sum(write.broadcasts for write in writes)


def test_strengths_broadcasts_do_not_grow_with_iterations(spark):
    assert broadcasts(spark, effects.strengths, 5) == broadcasts(
        spark, effects.strengths, 1
    )


def test_adjusted_pace(spark):
    timed_rows = [
        row for row in RANKED if row["seconds"] and row["discipline_id"] != "PU"
    ]
    by_race = group_by_key("race_id", timed_rows)
    by_athlete = group_by_key("ibu_id", timed_rows)
    effect = dict.fromkeys(by_athlete, 0.0)
    for _ in range(15):
        for race, rows in by_race.items():
            effect[race] = mean(
                math.log(row["seconds"]) - effect[row["ibu_id"]] for row in rows
            )
        for athlete, rows in by_athlete.items():
            residual_sum = sum(
                math.log(row["seconds"]) - effect[row["race_id"]] for row in rows
            )
            effect[athlete] = residual_sum / (len(rows) + 1)
    expected = [
        (kind, key, len(rows), math.exp(effect[key]))
        for kind, grouped in (("race", by_race), ("athlete", by_athlete))
        for key, rows in grouped.items()
    ]
    assert_same_rows(
        collect_sorted_rows(effects.adjusted_pace(make_df(spark, STARTS_SCHEMA, ROWS))),
        expected,
    )


def test_elo_ratings(any_spark):
    def season_year(start):
        return start["race_start"].year - (start["race_start"].month < 7)

    def score_residual(start):
        opponents = [
            other for other in RANKED_BY_RACE[start["race_id"]] if other is not start
        ]
        score = mean(
            (o["rank"] > start["rank"]) + (o["rank"] == start["rank"]) / 2
            for o in opponents
        )
        mean_opponent_rating = mean(rating[other["ibu_id"]] for other in opponents)
        return score - 1 / (
            1 + 10 ** ((mean_opponent_rating - rating[start["ibu_id"]]) / 400)
        )

    rated_starts = [row for row in RANKED if len(RANKED_BY_RACE[row["race_id"]]) > 1]
    rating, expected = defaultdict(lambda: 1500.0), []
    for year in sorted(set(map(season_year, rated_starts))):
        by_athlete = group_by_key(
            "ibu_id", (row for row in rated_starts if season_year(row) == year)
        )
        rating |= {
            a: rating[a] + 200 * mean(map(score_residual, rows))
            for a, rows in by_athlete.items()
        }
        expected += [(a, year, len(rows), rating[a]) for a, rows in by_athlete.items()]
    assert_same_rows(
        collect_sorted_rows(elo.elo_ratings(make_df(any_spark, STARTS_SCHEMA, ROWS))),
        expected,
    )


def test_win_graph_rank(spark):
    edges = {athlete: Counter() for athlete in group_by_key("ibu_id", RANKED)}
    for start in RANKED:
        podium_ahead = [
            o
            for o in RANKED_BY_RACE[start["race_id"]]
            if o["rank"] < min(start["rank"], 4)
        ]
        edges[start["ibu_id"]].update(other["ibu_id"] for other in podium_ahead)
    score = dict.fromkeys(edges, 1.0)
    for _ in range(20):
        contributions = Counter()
        for source, targets in edges.items():
            targets = targets or Counter(list(edges))
            for target, weight in targets.items():
                contributions[target] += score[source] * weight / targets.total()
        score = {athlete: 0.15 + 0.85 * contributions[athlete] for athlete in edges}
    assert_same_rows(
        collect_sorted_rows(graph.win_graph_rank(make_df(spark, STARTS_SCHEMA, ROWS))),
        list(score.items()),
    )


def test_win_graph_rank_broadcasts_do_not_grow_with_iterations(spark):
    assert broadcasts(spark, graph.win_graph_rank, 3) == broadcasts(
        spark, graph.win_graph_rank, 1
    )


def test_pools_match_connected_components(spark):
    components = []
    for race_rows in RANKED_BY_RACE.values():
        athlete_ids = {start["ibu_id"] for start in race_rows}
        overlapping = [comp for comp in components if comp & athlete_ids]
        components = [comp for comp in components if comp not in overlapping] + [
            athlete_ids.union(*overlapping)
        ]
    expected = [
        (athlete, min(comp), len(comp)) for comp in components for athlete in comp
    ]
    assert len(components) > 1
    assert_same_rows(
        collect_sorted_rows(graph.pools(make_df(spark, STARTS_SCHEMA, ROWS))), expected
    )


@pytest.mark.parametrize("block_size", [256, 3])
def test_head_to_head_counts_races_skipped_by_pair_generation(spark, block_size):
    races_by_pair = defaultdict(list)
    for race_rows in RANKED_BY_RACE.values():
        for a, b in combinations(
            sorted(race_rows, key=lambda start: start["ibu_id"]), 2
        ):
            races_by_pair[a["ibu_id"], b["ibu_id"]].append(
                (a["race_start"], a["rank"] - b["rank"])
            )
    expected = [
        (
            *pair,
            len(races),
            sum(rank_diff < 0 for _, rank_diff in races),
            sum(rank_diff > 0 for _, rank_diff in races),
            sum(rank_diff == 0 for _, rank_diff in races),
            max(races)[0].replace(tzinfo=None),
        )
        for pair, races in races_by_pair.items()
        if len(races) >= 3
    ]
    assert expected
    actual_df = head_to_head(make_df(spark, STARTS_SCHEMA, ROWS), block_size=block_size)
    assert_same_rows(collect_sorted_rows(actual_df), expected)
