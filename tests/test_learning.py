"""Tests for forecasts on a held-out season, style clustering, and sketch accuracy."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timezone
from itertools import product
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from loipe.learning import forecasts, queries, styles
from loipe.learning.queries import HELD_OUT_FROM
from loipe.models.catalog import Models
from loipe.reporting import dashboards, splits
from loipe.reporting.queries import athlete_skill_profiles
from loipe.scratch import materialise
from loipe.sources import schemas
from tests.builders import (
    EVENT,
    STARTS_SCHEMA,
    competition,
    write_dataset,
    make_df,
    append_to_tables,
    random_starts,
    result,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

PROFILES_SCHEMA = (
    "ibu_id string, ski_ratio double, shooting_ratio double, extra_misses double"
)


@pytest.fixture(scope="module")
def models(spark, samples, tmp_path_factory):
    """Build a catalog of the sample tables with null race fields and conflicting race duplicates."""
    rng = random.Random(8)
    tables = {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet").to_pylist()
        for name in schemas.STORED_TABLES
    }
    races = tables["raw_competitions"]
    for race in rng.sample(races, len(races) // 3):
        race[rng.choice(["cat_id", "km"])] = None
    races += [rng.choice(races) | {"race_id": race["race_id"]} for race in races[::12]]
    return Models.at(
        spark, append_to_tables(tmp_path_factory.mktemp("patchy"), **tables)
    )


def test_top_ten_model_auc_and_calibration_on_held_out_season(models, tmp_path):
    starts_df = models.athlete_starts
    forecast = forecasts.predict_top_ten(starts_df, HELD_OUT_FROM, str(tmp_path))
    rows = collect_sorted_rows(forecast.predictions)
    positives, negatives = (
        [p for _, _, label, p in rows if label is target] for target in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)

    assert len(rows) == starts_df.filter(starts_df.race_start >= HELD_OUT_FROM).count()
    assert auc > 0.7 and forecast.quality == pytest.approx(auc, abs=0.01)
    assert mean(positives + negatives) == pytest.approx(
        len(positives) / len(rows), abs=0.05
    )
    assert (tmp_path / forecasts.TOP_TEN_MODEL / "metadata").is_dir()


def test_finish_time_model_mape_on_held_out_season(models, tmp_path):
    tables = (models.athlete_starts, models.bronze_competitions, models.bronze_events)
    forecast = forecasts.predict_finish_times(*tables, HELD_OUT_FROM, str(tmp_path))
    mape = mean(
        abs(predicted - actual) / actual
        for _, _, actual, predicted in collect_sorted_rows(forecast.predictions)
    )
    assert mape < 0.07 and forecast.quality == pytest.approx(mape)


def test_features_do_not_leak_concurrent_or_future_outcomes(spark):
    cutoff = datetime(2023, 12, 31, tzinfo=timezone.utc)
    rows = random_starts(seed=5)
    rows += [row | {"race_id": "twin"} for row in rows if row["race_start"] == cutoff]
    altered_outcome = {"rank": 17, "seconds": 999.0}
    altered_rows = [
        row | altered_outcome if row["race_start"] >= cutoff else row for row in rows
    ]
    races_schema = "race_id string, event_id string, cat_id string, discipline_id string, km string"
    races_df = make_df(spark, races_schema, rows)
    events_df = make_df(spark, "event_id string, altitude int", [])

    def collect_features(rows):
        starts_df = make_df(spark, STARTS_SCHEMA, rows)
        feature_dfs = [
            forecasts.build_top_ten_features(starts_df),
            forecasts.build_finish_time_features(starts_df, races_df, events_df),
        ]
        return [
            collect_sorted_rows(
                df.filter(df.race_start <= cutoff).drop("label", *altered_outcome)
            )
            for df in feature_dfs
        ]

    for before, after in zip(collect_features(rows), collect_features(altered_rows)):
        assert before
        assert_same_rows(before, after)


def test_forecasts_fall_back_to_priors_without_training_data(spark, tmp_path):
    results = [result(f"A{n}", rank=str(n), total_time="25:00.0") for n in range(1, 41)]
    data_dir = write_dataset(
        tmp_path, raw_competitions=[competition(km="10")], raw_results=results
    )
    probabilities_df = queries.top_ten_model(spark, data_dir).select("probability")
    times_df = queries.finish_time_model(spark, data_dir).select("predicted_seconds")
    assert (
        collect_sorted_rows(probabilities_df) == [(0.25,)] * 40
        and collect_sorted_rows(times_df) == [(1700.0,)] * 40
    )


def test_title_odds_approximate_exhaustive_enumeration(spark, tmp_path):
    completed_races = {"SMSP": "ABC", "SMIN": "BAC", "SMPU": "CAB"}
    results = [
        result(athlete, EVENT + code, rank=str(rank))
        for code, order in completed_races.items()
        for rank, athlete in enumerate(order, 1)
    ]
    results += [result("D"), result("X", f"{EVENT}SWSP"), result("Y", f"{EVENT}SWSP")]
    statuses = {"SMMS": "1", "SMSI": None, "2SMSP": "12", "SMRL": "1", "SWSP": "11"}
    races = [
        competition(EVENT + c, status_id=statuses.get(c, "11"))
        for c in completed_races | statuses
    ]
    odds_df = queries.title_odds(
        spark, write_dataset(tmp_path, raw_competitions=races, raw_results=results)
    )

    expected = {"A": 0, "B": 0, "C": 0, "D": 0, "X": 0.5, "Y": 0.5}
    for remaining_orders in product(completed_races.values(), repeat=2):
        orders = [*completed_races.values(), *remaining_orders]
        totals = {
            a: sum((90, 75, 60)[order.index(a)] for order in orders) for a in "ABC"
        }
        leaders = [
            athlete for athlete in totals if totals[athlete] == max(totals.values())
        ]
        expected |= {
            athlete: expected[athlete] + 1 / 9 / len(leaders) for athlete in leaders
        }
    actual = {row.ibu_id: row for row in odds_df.collect()}
    assert (
        actual["A"][2:6] == pytest.approx((240, 3, 2, 400.0))
        and actual.keys() == expected.keys()
    )
    for athlete, probability in expected.items():
        assert (
            abs(actual[athlete].title_chance - probability)
            <= 0.005 + 0.05 * probability**0.5
        )
    assert sum(row.title_chance for row in actual.values()) == pytest.approx(2)


def test_style_clusters_are_compact_ordered_and_saved(spark, samples, tmp_path):
    profiles_df = materialise(
        athlete_skill_profiles(spark, samples / "sf0.01").drop("races")
    )
    points = np.array([row[1:] for row in collect_sorted_rows(profiles_df)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    _, clusters, distances = zip(
        *collect_sorted_rows(styles.cluster_styles(profiles_df, str(tmp_path)))
    )
    centroids = np.array(
        [points[np.equal(clusters, cluster_id)].mean(axis=0) for cluster_id in range(4)]
    )

    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[list(clusters)], axis=1)
    )
    assert np.square(distances).sum() < 0.55 * np.square(points).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert json.loads((tmp_path / "styles.json").read_text())[
        "centres"
    ] == pytest.approx(centroids)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, distinct):
    speeds = [0] * 60 + list(range(distinct))
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        [(f"A{n:02}", 1 + s / 9, 1.1, 0.0) for n, s in enumerate(speeds)],
    )
    actual = collect_sorted_rows(styles.cluster_styles(profiles_df, str(tmp_path)))
    assert_same_rows(
        actual, [(f"A{n:02}", speed, 0.0) for n, speed in enumerate(speeds)]
    )


def test_distinct_athlete_estimates_are_within_tolerance_and_row_counts_exact(
    spark, tmp_path
):
    rng = random.Random(6)
    rows = [
        (f"BT{season}X", f"A{rng.randrange(size)}", nation, rng.choice(["False", "0"]))
        for season, nation, size in (
            ("2425", "VRK", 60_000),
            ("0001", "VRK", 900),
            ("0001", "BRM", 3),
        )
        for _ in range(size)
    ]
    excluded_rows = [
        ("BT0001X", "A", "VRK", "True"),
        ("BT0001X", "nan", "VRK", "0"),
        (None, "A", "", "0"),
    ]
    ids_by_group = defaultdict(list)
    for race, athlete, nation, _ in rows:
        for key in (
            (race[2:6], nation),
            (race[2:6], "ALL"),
            ("ALL", nation),
            ("ALL", "ALL"),
        ):
            ids_by_group[key].append(athlete)

    results_df = make_df(
        spark,
        "race_id string, ibu_id string, nat string, is_team string",
        rows + excluded_rows,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            dashboards.estimate_active_athletes(results_df, str(tmp_path))
        )
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in ids_by_group.items()
    }


def test_benchmark_times_are_observed_values_within_quantile_tolerance(spark):
    rng = random.Random(7)
    times_by_type = {
        "CRST": sorted(rng.randrange(1, 90_000) / 10 for _ in range(30_000)),
        "RNG1": [5.0],
    }
    rows = [
        ("BT0001X", type_id, str(time))
        for type_id, times in times_by_type.items()
        for time in times
    ]
    rows += [("BT0001X", "SKIT", "0.0"), ("BT0001X", "RNG1", "None")]
    rng.shuffle(rows)
    splits_df = make_df(
        spark, "race_id string, type_id string, total_time string", rows
    )
    actual = collect_sorted_rows(splits.benchmark_times(splits_df))

    assert [row[:3] for row in actual] == [
        ("0001", "CRST", 30_000),
        ("0001", "RNG1", 1),
    ]
    for _, type_id, n, *values in actual:
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), values):
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n)
            assert value in times_by_type[type_id][max(min_rank - 1, 0) : max_rank]
