"""Test maximal segments against a brute-force reference, and toxicity scoring on held-out texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loipe.llm.segments import find_maximal_segments
from loipe.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    row_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic insults used as toxic terms in these tests.
INSULTS = ("grobnik", "grobnax", "zzorf", "wurxel", "fnarg")


def best_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    ranges = combinations(range(len(scores) + 1), 2)
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in ranges), default=[0] * 4
    )
    if total <= 0:
        return []
    left = best_segments(scores[:start], offset)
    right = best_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end - 1, total), *right]


def generate_labelled_rows(seed, n_rows):
    rng = random.Random(seed)
    for doc_id in range(n_rows):
        words = random_text(rng, rng.randint(20, 200)).split()
        is_toxic = doc_id % 6 == 0
        for _ in range(is_toxic * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield doc_id, " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_rows = [
        (n, "a harmless quokka sat next to one zzorf", 1) for n in range(100)
    ]
    rows = [
        *generate_labelled_rows(11, 400),
        *duplicate_rows,
        *((*row, None) for row in EDGE_CASE_ROWS),
        (1, None, 0),
    ]
    return ToxicityModel.fit(documents(spark, rows, "label int"))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == best_segments(scores)


def test_held_out_accuracy_and_calibration(spark, model):
    scored_pdf = model.score(
        documents(spark, generate_labelled_rows(12, 600), "label int")
    ).toPandas()
    assert ((scored_pdf["score"] >= 0.3) == scored_pdf["label"]).mean() >= 0.99
    assert ((scored_pdf["score"] - scored_pdf["label"]) ** 2).mean() <= 0.01


def test_locates_passages_in_full_text_and_scores_longer_texts_lower(spark, model):
    first_passage = "Grobnik and ZZORF, a wurxel"
    second_passage = "fnarg grobnoo fnarg zzorf"
    rows = [
        (1, f"𝒳é {first_passage}. {'so ' * 3000} {second_passage}!"),
        (2, second_passage),
    ]
    rows += [(3, f"{VERY_LONG_TEXT} {second_passage}")]
    two_passage_doc, short_doc, long_doc = (
        model.score(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [
        two_passage_doc.text[p.start : p.end] for p in two_passage_doc.passages
    ] == [first_passage, second_passage]
    assert (
        short_doc.passages[0].p_value < long_doc.passages[0].p_value
        and short_doc.score > long_doc.score
    )


def test_edge_case_rows_and_benign_words_from_duplicated_text_are_not_flagged(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (1, "harmless quokka sat next to harmless quokka")]
    scored_rows = model.score(with_clashing_columns(documents(spark, rows))).collect()
    assert row_multiset(row[:2] for row in scored_rows) == row_multiset(rows)
    assert all(
        0 <= row.score < 0.05 and not row.passages and row.scan == "mine"
        for row in scored_rows
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_empty_training_set_gives_neutral_scores(spark):
    untrained = ToxicityModel.fit(documents(spark, [], "label int"))
    assert set(
        row_multiset(
            untrained.score(documents(spark, EDGE_CASE_ROWS[:5])).select("score")
        )
    ) == {(0.5,)}
