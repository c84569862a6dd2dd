"""Test near-duplicate vector detection against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from loipe.llm.cross_polytope import CrossPolytopeIndex, hadamard_transform
from loipe.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import (
    row_multiset,
    reference_components,
    min_non_null,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each input unit vector, return a random unit vector with the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def is_near_duplicate(left, right):
    if (
        left[2] is None
        or left[2] != right[2]
        or not left[1]
        or len(left[1]) != len(right[1] or ())
    ):
        return False
    pair = np.array([left[1], right[1]], float)
    if not np.isfinite(pair).all() or not pair.any(axis=1).all():
        return False
    return np.dot(*l2_normalise(pair / np.abs(pair).max(axis=1, keepdims=True))) >= 0.93


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = l2_normalise(rng.normal(size=(40, 24)))
    vectors = [*centres, centres[0], centres[0], 3 * centres[0], 1e300 * centres[1]]
    vectors += [
        random_vectors_at_cosine(rng, centres[0], c)
        for c in [0.997] * 30 + [0.96] * 20 + [0.92] * 5
    ]
    vectors += [
        random_vectors_at_cosine(rng, centres[2 + n], c)
        for n, c in enumerate((0.9299, 0.9301, 0.99))
    ]
    for _ in range(12):
        vectors.append(random_vectors_at_cosine(rng, vectors[-1], 0.96))
    duplicate = centres[0].tolist()
    tail = centres[0].tolist()[1:]
    labelled = [(vector.tolist(), 1) for vector in rng.permutation(vectors)]
    labelled += [
        (duplicate, 2),
        (duplicate, None),
        (duplicate, None),
        (tail, 1),
        ([1.0], 1),
        ([2.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None, *tail],
        [math.nan, *tail],
        [math.inf, *tail],
    ]
    labelled += [(vector, 1) for vector in invalid_vectors * 2]
    return [
        *((n, *row) for n, row in enumerate(labelled)),
        (500, duplicate, 2),
        (500, duplicate, 2),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_degrees_and_components_match_brute_force(request, session, rows):
    df = with_clashing_columns(
        request.getfixturevalue(session).createDataFrame(rows, SCHEMA)
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(rows[a], rows[b])
    ]
    degrees = Counter(chain(*edges))
    component_ids = [
        min_non_null(rows[n][0] for n in component)
        for component in reference_components(len(rows), edges)
    ]
    assert row_multiset(find_near_duplicate_vectors(df)) == row_multiset(
        (row[0], degrees[n], component_ids[n], row[0] == component_ids[n])
        for n, row in enumerate(rows)
    )


@pytest.mark.parametrize("kind", ["float", "tinyint", "decimal(5, 1)"])
def test_results_are_consistent_across_numeric_types(spark, kind):
    vectors = [[-128, 3, 5], [-120, 30, 5], [-100, 65, 5], [127, 3, 5]]
    df = spark.createDataFrame(
        [(n, [*map(float, v)], 1) for n, v in enumerate(vectors)], SCHEMA
    )
    df = df.withColumn("embedding", df["embedding"].cast(f"array<{kind}>"))
    assert row_multiset(find_near_duplicate_vectors(df)) == row_multiset(
        [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False), (3, 0, 3, True)]
    )


def test_batching_hash_tables_does_not_change_buckets():
    vectors = np.random.default_rng(4).normal(size=(20, 16))
    blocks = np.arange(20)
    index = CrossPolytopeIndex(tables=5)
    bucket_batches = [
        index.buckets(vectors, blocks, tables) for tables in (slice(0, 4), slice(4, 8))
    ]
    assert (
        np.concatenate(bucket_batches, axis=1) == index.buckets(vectors, blocks)
    ).all()


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize(("length", "least_recall"), [(64, 0.99), (384, 0.9)])
def test_recall_at_similarity_threshold(length, least_recall):
    rng = np.random.default_rng(3)
    vectors = l2_normalise(rng.normal(size=(1000, length)))
    blocks = np.zeros(len(vectors), np.int64)
    buckets = CrossPolytopeIndex().buckets(vectors, blocks)

    def compute_collision_rate(query_vectors):
        query_buckets = CrossPolytopeIndex().buckets(query_vectors, blocks)
        return (
            (
                (buckets[:, :, :1] == query_buckets)
                | (buckets == query_buckets[:, :, :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(random_vectors_at_cosine(rng, vectors, 0.93))
        >= least_recall
    )
    assert compute_collision_rate(random_vectors_at_cosine(rng, vectors, 0.2)) <= 0.01


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron([[1, 1], [1, -1]], matrix)
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)
