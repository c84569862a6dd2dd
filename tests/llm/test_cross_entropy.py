"""Test cross-entropy difference scores against two dictionary-based reference bigram models."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from loipe.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

EDGE, UNKNOWN = "edge", "unknown"


def bigrams(text):
    tokens = re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", (text or "").encode().lower()
    )
    return list(pairwise([EDGE, *tokens, EDGE]))


class ReferenceBigramModel:
    def __init__(self, rows):
        self.pairs = Counter(bigram for _, text in rows for bigram in bigrams(text))
        self.words = Counter(word for _, word in self.pairs.elements())
        self.followers = Counter(context for context, _ in self.pairs)

    def restrict(self, vocabulary):
        self.vocabulary = vocabulary
        self.words = Counter(
            w if w in vocabulary else UNKNOWN for w in self.words.elements()
        )
        self.mass = self.words.total() + len(vocabulary) + 1

    def chance(self, context, word):
        unigram_prob = (
            self.words[word if word in self.vocabulary else UNKNOWN] + 1
        ) / self.mass
        if not self.words[context]:
            return unigram_prob
        discounted_count = max(self.pairs[context, word] - 1, 0)
        return (discounted_count + self.followers[context] * unigram_prob) / self.words[
            context
        ]


def models(target_rows, rows):
    reference_models = ReferenceBigramModel(target_rows), ReferenceBigramModel(rows)
    vocabulary = {
        word
        for model in reference_models
        for word, count in model.words.items()
        if count > 1
    }
    for model in reference_models:
        model.restrict(vocabulary)
    return reference_models


@pytest.mark.parametrize("broadcast_ngrams", [0, 60, 10**6])
def test_entropies_match_reference_for_any_broadcast_limit(spark, broadcast_ngrams):
    rng = random.Random(4)
    target_rows = [(n, random_text(rng, 80, "ba do ki")) for n in range(30)] + [
        (0, "só só")
    ]
    rows = [
        (n, random_text(rng, 50, "ba do ki" if n < 10 else "ba um ter"))
        for n in range(60)
    ]
    rows += EDGE_CASE_ROWS
    df = with_clashing_columns(documents(spark, rows))
    scored = cross_entropy_difference(
        df, documents(spark, target_rows), broadcast_ngrams
    )
    scored = {row.doc_id: row for row in scored.collect()}

    bigrams_by_id = defaultdict(list)
    reference_models = models(target_rows, rows)
    for doc_id, text in rows:
        bigrams_by_id[doc_id] += bigrams(text)
    assert scored.keys() == bigrams_by_id.keys()
    for doc_id, pairs in bigrams_by_id.items():
        target_entropy, corpus_entropy = (
            -sum(math.log2(m.chance(*p)) for p in pairs) / len(pairs)
            for m in reference_models
        )
        expected = (
            len(pairs),
            target_entropy,
            corpus_entropy,
            target_entropy - corpus_entropy,
        )
        assert scored[doc_id][1:] == pytest.approx(expected, abs=1e-8)
    assert max(scored[n].score for n in range(10)) < min(
        scored[n].score for n in range(10, 60)
    )


def test_smoothed_probabilities_sum_to_one_over_shared_vocabulary():
    for model in models([(0, "a b a b c")], [(0, "b b b d d e"), (1, "a f")]):
        for context in (EDGE, b"a", b"b", b"d", b"e"):
            probabilities = (
                model.chance(context, word) for word in {*model.vocabulary, UNKNOWN}
            )
            assert sum(probabilities) == pytest.approx(1)


def test_handles_empty_inputs(spark):
    df = documents(spark, [(1, "a a"), (2, "a")])
    empty_df = documents(spark, [])
    assert cross_entropy_difference(empty_df, df).isEmpty()
    entropies = cross_entropy_difference(df, empty_df).toPandas()["target_entropy"]
    assert entropies.tolist() == pytest.approx([math.log2(3)] * 2)
