"""Test the parity-sketch similarity join against brute-force comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from loipe.llm import jaccard, tiles
from loipe.llm.parity import SimilarityRule, build_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    row_multiset,
    documents,
    reference_components,
    random_text,
    min_non_null,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(rows):
    sets = [shingles(text) for _, text in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in sizes
        if overlap and 5 * overlap >= 4 * union
    }


def numbered_words(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for n_words, n_variants in ((9, 4), (40, 8), (68, 30), (130, 12), (600, 5)):
        original = random_text(rng, n_words).split()
        for _ in range(n_variants):
            variant = original[: n_words - rng.randint(0, n_words // 10)]
            for _ in range(rng.randint(0, n_words // 50)):
                variant[rng.randrange(len(variant))] = random_text(rng, 1)
            texts.append(" ".join(variant))
    shared_prefix = random_text(rng, 60)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(2, 40))}" for _ in range(30)
    ]
    texts += [numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(15)]
    # One pair exactly at the threshold across a band boundary, and one just below the threshold.
    texts += [
        numbered_words(0, 64),
        numbered_words(0, 79),
        numbered_words(200, 263),
        numbered_words(200, 279),
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "two one",
        "É é",
        "é é",
        "",
        VERY_LONG_TEXT + " more",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (3, "another text under an id that is taken"),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_components_match_brute_force(request, session, rows):
    df = with_clashing_columns(documents(request.getfixturevalue(session), rows))
    components = reference_components(len(rows), brute_force_similar_pairs(rows))
    assert max(map(len, components)) > 15
    assert row_multiset(jaccard.find_similar_groups(df)) == row_multiset(
        (
            doc_id,
            len(shingles(text)),
            min_non_null(rows[member][0] for member in component),
        )
        for (doc_id, text), component in zip(rows, components)
    )


def test_pairs_and_membership_match_brute_force(cramped_spark, rows):
    rows = rows[: -len(EDGE_CASE_ROWS) - 1]
    pairs_df, membership_df = jaccard.find_similar_pairs(documents(cramped_spark, rows))
    set_id_by_doc = dict(membership_df.collect())
    edges = brute_force_similar_pairs(rows).items()
    assert all(
        (set_id_by_doc[a] == set_id_by_doc[b]) == (similarity == 1)
        for (a, b), similarity in edges
    )
    assert row_multiset(pairs_df) == row_multiset(
        {
            (*sorted((set_id_by_doc[a], set_id_by_doc[b])), similarity)
            for (a, b), similarity in edges
            if similarity < 1
        }
    )


def test_texts_sharing_only_a_long_prefix_are_not_paired(spark, monkeypatch):
    # Each near-duplicate pair has a unique suffix, so it does not match any other pair.
    suffixes = (
        numbered_words(1000 + n // 2 * 20, 1015 + n // 2 * 20 + n % 2)
        for n in range(2000)
    )
    rows = [
        (n, f"{numbered_words(0, 100)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    member_counts = []
    original_compare = tiles.compare

    def compare_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(tiles, "compare", compare_spy)
    result_df = jaccard.find_similar_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert row_multiset(result_df) == row_multiset((n, n - n % 2) for n, _ in rows)
    first_pass_count, second_pass_count = member_counts
    assert first_pass_count <= 10 * len(rows) and second_pass_count <= 1.1 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    near_duplicates = [
        (5, numbered_words(0, 50)),
        (2, numbered_words(0, 51)),
        (7, numbered_words(0, 50)),
    ]
    df = with_clashing_columns(
        documents(spark, [*near_duplicates, *EDGE_CASE_ROWS[:-1]])
    )
    expected_df = df.where("doc_id IS NULL OR doc_id NOT IN (5, 7)").distinct()
    assert row_multiset(jaccard.drop_near_duplicates(df)) == row_multiset(expected_df)


def test_empty_input_returns_empty_result(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [70, 80, 95])
def test_sketches_have_no_false_negatives_at_threshold(percent):
    rule = SimilarityRule(percent=percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 300), 1023, 1280, 5000]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        # For odd union sizes, skew the shingle hashes into a few blocks.
        hashes >>= np.uint64(5 * (union_size % 2))
        diff_size = union_size * (100 - percent) // 100
        split = rng.choice([0, rng.integers(0, diff_size + 1)])
        left = np.sort(hashes[split:])
        right = np.sort(np.delete(hashes, range(split, diff_size)))
        assert (
            np.bitwise_count(np.bitwise_xor(*build_bitmaps([left, right]))).sum()
            <= diff_size
        )
        band = rule.bands(max(len(left), len(right)))[0]
        for query, candidate in ((left, right), (right, left)):
            assert band in rule.bands(len(query))
            for get_keys in (rule.block_keys, rule.leading_keys):
                n_missing = len(
                    np.setdiff1d(get_keys(query, band), get_keys(candidate, band))
                )
                assert n_missing <= min(
                    rule.slack(len(query)), len(get_keys(query, band)) - 1
                )


def test_largest_part_of_hot_group_is_not_self_joined(cramped_spark):
    members = [(1, node, 0 if node > 1 else -1 - node, 10) for node in range(1000)]
    df = cramped_spark.createDataFrame(
        members, "group long, node long, part long, size long"
    )
    tile_sizes = (
        tiles.build_covering_tiles(df)
        .groupBy("row", "column")
        .count()
        .toPandas()["count"]
    )
    assert tile_sizes.sum() < 1500 and tile_sizes.max() < 25
