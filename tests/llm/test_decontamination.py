"""Test Wu-Manber search and decontamination against brute-force n-gram matching."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from loipe.llm import decontamination
from loipe.llm.wu_manber import WuManber
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    row_multiset,
    documents,
    random_text,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


def brute_force_matches(text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = split_words(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    words = rng.integers(-1, 3, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    patterns = np.unique(windows[[0, 250, 255, 256, 1000, -1]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).search(words))) == sorted(
        map(tuple, expected)
    )
    assert not len(WuManber(patterns).search(words[: length - 1])[0])


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force_in_single_and_multiple_passes(
    spark, part_bytes
):
    rng = random.Random(5)
    texts = [random_text(rng, 25) for _ in range(4)]
    items = [
        *zip((2, 10, 30, None), texts),
        (4, texts[0]),
        (2, texts[0]),
        (5, "Ünïque, pair"),
    ]
    items += [(6, None), (7, "?!"), (8, VERY_LONG_TEXT[-80:]), (9, "la " * 11)]
    first_words, second_words = (text.split() for text in texts[:2])
    rows = [
        (1, f"𝒳 é {texts[0].upper()} and {' -- '.join(second_words[3:13])} {texts[1]}"),
        (2, " ".join(first_words[:9])),
        (3, " ".join(first_words[9:18])),
        (4, f"Ünïque_PAIR ünïque pair {texts[3]}"),
        (5, "la " * 600),
        *EDGE_CASE_ROWS,
    ]
    df = with_clashing_columns(documents(spark, rows)).coalesce(1)
    result = decontamination.find_contamination(
        df, benchmark(spark, items), 10, part_bytes
    )
    result = result.collect()
    assert row_multiset(row[:2] for row in result) == row_multiset(rows)
    for row in result:
        n_words, matched_positions, matched_ids = brute_force_matches(row.text, items)
        assert (row.n_words, row.n_hit, row["items"]) == (
            n_words,
            len(matched_positions),
            matched_ids,
        )
        assert [
            p.first_word + n for p in row.passages for n in range(p.n_words)
        ] == matched_positions
        passage_words = [
            word
            for p in row.passages
            for word in split_words(row.text[p.start : p.end])
        ]
        assert passage_words == list(
            map(split_words(row.text).__getitem__, matched_positions)
        )


def test_drops_only_contaminated_rows(spark):
    df = with_clashing_columns(documents(spark, [(1, "So: a LEAK!"), *EDGE_CASE_ROWS]))
    clean_df = decontamination.drop_contaminated(df, benchmark(spark, [(1, "a leak")]))
    assert row_multiset(clean_df) == row_multiset(df.filter("NOT doc_id <=> 1"))
    assert row_multiset(
        decontamination.drop_contaminated(df, benchmark(spark, []))
    ) == row_multiset(df)
    assert decontamination.drop_contaminated(
        df.limit(0), benchmark(spark, [])
    ).isEmpty()
