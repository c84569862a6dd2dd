"""Test cross-parsing against substring search, and language ID accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loipe.llm.language_id import UNDETERMINED, LanguageModel
from loipe.llm.suffix_automaton import PADDING_BYTE, build_transitions, count_phrases
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic languages. The first two share an alphabet.
SYLLABLES = {"aa": "ka lo mi ren sut", "bb": "ak ol im ner tus", "cc": "жо на ри 水 火"}


def brute_force_parse(sample, text):
    n_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in sample)
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.lists(st.text("abcd", max_size=30), min_size=1))
def test_automaton_finds_longest_matches(sample, texts):
    padded_bytes = np.array(
        [list(text.encode().ljust(30, bytes([PADDING_BYTE]))) for text in texts]
    ).T
    phrase_counts = count_phrases(build_transitions(sample.encode()), padded_bytes)
    assert phrase_counts.tolist() == [brute_force_parse(sample, text) for text in texts]


def test_identifies_held_out_texts_with_imbalanced_training_data(spark):
    rng = random.Random(6)
    class_sizes = {"aa": 300, "bb": 12, "cc": 30}
    train_rows = [
        (0, random_text(rng, 60, SYLLABLES[lang]), lang)
        for lang, n in class_sizes.items()
        for _ in range(n)
    ]
    train_rows += [(0, "no language", None), (0, None, "dd"), (0, "123", "dd")]
    model = LanguageModel.fit(documents(spark, train_rows, "lang string"))
    assert model.languages == list(SYLLABLES) and max(model.sample_bytes) <= 100_000

    test_rows = [
        (n, random_text(rng, 12, SYLLABLES[lang]).upper(), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    test_rows += [
        (
            1,
            f"{random_text(rng, 900)} {random_text(rng, 200_000, SYLLABLES['bb'])}",
            "bb",
        )
    ]
    test_rows += [(2, text, UNDETERMINED) for text in (None, "", "12 - 3 € ①")]
    df = documents(
        spark,
        [*test_rows, *((*row, None) for row in EDGE_CASE_ROWS[3:])],
        "truth string",
    )
    predictions = model.identify(with_clashing_columns(df)).drop("text").collect()
    assert len(predictions) == df.count()
    assert all(row.lang_pred == row.truth for row in predictions if row.truth)
    assert all(row.lang_pred in SYLLABLES for row in predictions if not row.truth)
    for row in predictions:
        assert row.score == 0 if row.truth == UNDETERMINED else 0.3 < row.score <= 1


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    tied_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], "lang string")
    for train_df, expected in (
        (tied_df, ("yy", 0.5)),
        (tied_df.limit(0), (UNDETERMINED, 0)),
    ):
        model = LanguageModel.fit(train_df)
        assert row_multiset(
            model.identify(tied_df).select("lang_pred", "score")
        ) == row_multiset([expected] * 2)
    assert model.identify(tied_df.limit(0)).isEmpty()
