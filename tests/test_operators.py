"""Tests for the generic operators against pure Python references on small edge-case inputs."""

from __future__ import annotations

import math
import random
import statistics
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from loipe.operators import groups, scans
from loipe.operators.components import with_connected_component
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join, one_of, anti_join
from loipe.operators.neighbours import nearest_neighbours
from loipe.operators.spelling import find_fuzzy_matches
from loipe.operators.versions import versions
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, at int, value int"
_rng = random.Random(1)
ROWS = [
    (
        key,
        idx,
        None if key == "blank" or 20 <= idx < 30 else _rng.choice([None, *range(6)]),
    )
    for key, size in {"hot": 61, None: 30, "blank": 14, "small": 4, "lone": 1}.items()
    for idx in range(size)
]


def non_null_values(key, start=0, stop=None):
    """Return the non-null values in the ``[start:stop]`` slice of a group's rows."""
    values = [value for row_key, _, value in ROWS if row_key == key]
    return [value for value in values[start:stop] if value is not None]


def test_isolates_only_oversized_groups(spark, sliced_spark):
    assert SkewAwareGroups.of(make_df(spark, SCHEMA, ROWS), "key").oversized is None
    grouped = SkewAwareGroups.of(make_df(sliced_spark, SCHEMA, ROWS), "key")
    assert {row[0] for row in collect_sorted_rows(grouped.oversized)} == {
        "hot",
        None,
        "blank",
    }
    assert {row[0] for row in collect_sorted_rows(grouped.ordinary)} == {
        "small",
        "lone",
    }


def test_slices_all_groups_when_skewed_key_count_exceeds_limit(
    sliced_spark, monkeypatch
):
    monkeypatch.setattr(groups, "_MOST_LISTED_GROUPS", 2)
    grouped = SkewAwareGroups.of(make_df(sliced_spark, SCHEMA, ROWS), "key")
    assert grouped.ordinary is None
    assert_same_rows(collect_sorted_rows(grouped.rows()), ROWS)


def test_duplicates_get_consecutive_row_numbers(any_spark):
    duplicates_df = make_df(any_spark, SCHEMA, ROWS).select(
        "key", F.lit(0).alias("same")
    )
    numbered_df = (
        SkewAwareGroups.of(duplicates_df, "key").row_number("n", "same").rows()
    )
    assert_same_rows(
        collect_sorted_rows(numbered_df), [(key, 0, idx + 1) for key, idx, _ in ROWS]
    )


def test_row_numbers_are_consecutive_across_partitions(sliced_spark):
    sliced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = (
        SkewAwareGroups.of(make_df(sliced_spark, SCHEMA, ROWS), "key")
        .row_number("n", "at")
        .rows()
    )
    assert_same_rows(
        collect_sorted_rows(numbered_df), [(*row, row[1] + 1) for row in ROWS]
    )


def test_positions_medians_and_aggregates(any_spark):
    def expected_row(key, idx, value):
        values = non_null_values(key)
        n_ahead = sum(value is None or other > value for other in values)
        median = float(statistics.median(values)) if values else None
        return key, idx, value, n_ahead + 1, median, len(values)

    aggregated = (
        SkewAwareGroups.of(make_df(any_spark, SCHEMA, ROWS), "key")
        .position("position", "value", descending=True)
        .median(median="value")
        .aggregate(known=F.count("value"))
    )
    assert_same_rows(
        collect_sorted_rows(aggregated.rows()), [expected_row(*row) for row in ROWS]
    )


def test_running_aggregates(any_spark):
    def expected_row(key, idx, value):
        preceding = non_null_values(key, 0, idx)[::-1]
        following = non_null_values(key, idx + 1)
        nearest = [values[0] if values else None for values in (preceding, following)]
        return (
            key,
            idx,
            value,
            sum(preceding),
            idx,
            max(preceding, default=None),
            *nearest,
            preceding[:3],
        )

    scan_specs = {
        "sum": scans.sum_before("value"),
        "count": scans.count_before(),
        "max": scans.max_before("value"),
        "last": scans.last_non_null_before("value"),
        "next": scans.first_non_null_after("value"),
        "latest": scans.last_n_before("value", 3),
    }
    scanned = SkewAwareGroups.of(make_df(any_spark, SCHEMA, ROWS), "key").scan(
        ["at"], scan_specs
    )
    assert_same_rows(
        collect_sorted_rows(scanned.rows()), [expected_row(*row) for row in ROWS]
    )


def test_every_change_starts_new_version_including_null_transitions(any_spark):
    states = [1] * 7 + [None] * 5 + [1] + [2] * 3
    observations_df = make_df(
        any_spark, SCHEMA, [("k", idx, state) for idx, state in enumerate(states)]
    )
    assert collect_sorted_rows(
        versions(observations_df, "key", ["at"], ["value"], ["value"])
    ) == [
        ("k", 1, 1, 0, 7, 7),
        ("k", 2, None, 7, 12, 5),
        ("k", 3, 1, 12, 13, 1),
        ("k", 4, 2, 13, None, 3),
    ]


def test_joins_and_key_filters_are_null_safe(spark):
    df = make_df(spark, "key string", [("a",), ("",), (None,)])
    labels_df = make_df(spark, "key string, label string", [(None, "unknown")])
    assert collect_sorted_rows(null_safe_join(df, labels_df, ["key"])) == [
        (None, "unknown")
    ]
    assert collect_sorted_rows(anti_join(df, labels_df.select("key"))) == [
        ("",),
        ("a",),
    ]
    assert collect_sorted_rows(df.filter(one_of("key", ["a", None]))) == [
        ("a",),
        (None,),
    ]
    assert collect_sorted_rows(df.filter(~one_of("key", ["a"]))) == [("",), (None,)]
    assert collect_sorted_rows(df.filter(one_of("key", []))) == []


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((59, leaf) for leaf in range(50, 59)),
        (50, 59),
        (70, 70),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 50) for node in range(50, 60)),
        (70, 70),
    ]
    nodes_df = make_df(spark, "node int", [row[:1] for row in expected])
    components_df = with_connected_component(
        nodes_df, "node", make_df(spark, "a int, b int", edges), "component"
    )
    assert_same_rows(collect_sorted_rows(components_df), expected)


def scattered_points():
    """Generate a dense cluster, a sparse cluster, duplicate points and one distant outlier."""
    rng = random.Random(3)
    cluster_points = [
        tuple(rng.gauss(0, stddev) for _ in "xyz") for stddev in [0.01, 2.0] * 80
    ]
    return [*cluster_points, *[(0.5, 0.5, 0.5)] * 60, (900.0, -900.0, 0.0)]


@pytest.mark.parametrize(
    "points", [scattered_points(), scattered_points()[:3], [(0.0, 0.0, 0.0)]]
)
def test_nearest_neighbours_are_exact(spark, points):
    points_df = make_df(
        spark,
        "id int, x double, y double, z double",
        [(n, *p) for n, p in enumerate(points)],
    )
    actual = collect_sorted_rows(
        nearest_neighbours(points_df, "id", ["x", "y", "z"], k=5)
    )
    expected = [
        (point_id, rank, distance)
        for point_id, point in enumerate(points)
        for rank, distance in enumerate(
            sorted(math.dist(point, p) for p in points)[1:6], 1
        )
    ]
    assert_same_rows(
        [(point_id, rank, distance) for point_id, rank, _, distance in actual], expected
    )
    assert len({(src, dst) for src, _, dst, _ in actual if src != dst}) == len(actual)
    assert all(
        math.isclose(d, math.dist(points[src], points[dst]))
        for src, _, dst, d in actual
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance_one(spark):
    words = [
        "".join(letters)
        for size in range(4)
        for letters in product("aя😀", repeat=size)
    ]
    left_df = make_df(
        spark, "nat string, word string", [("VRK", word) for word in words * 2]
    )
    right_df = left_df.union(make_df(spark, "nat string, word string", [("BRM", "a")]))
    matches_df = find_fuzzy_matches(left_df, right_df, "word", within=["nat"]).filter(
        "edits <= 1"
    )

    def is_within_one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(
            longer[:idx] + longer[idx + 1 :] == shorter for idx in range(len(longer))
        )

    expected = [
        ("VRK", a, b, int(a != b))
        for a, b in product(words, words)
        if is_within_one_edit(a, b)
    ]
    assert_same_rows(collect_sorted_rows(matches_df), expected)
