"""Test the quality classifier on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from loipe.llm.quality_classifier import (
    QualityClassifier,
    TrainingConfig,
    subword_buckets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
)


def generate_labelled_rows(seed, n_rows):
    rng = random.Random(seed)
    for doc_id in range(n_rows):
        text = random_text(rng, rng.randint(15, 80))
        is_high_quality = doc_id % 4 > 0
        yield doc_id, (
            text if is_high_quality else TEXT_CORRUPTIONS[doc_id % 3](text.split())
        ), int(is_high_quality)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_rows(7, 200),
        *((*row, None) for row in EDGE_CASE_ROWS),
        (1, None, 0),
        (2, "odd", 5),
    ]
    return QualityClassifier.fit(
        documents(spark, rows, "label int"), TrainingConfig(min_steps=1500)
    )


def test_held_out_accuracy(spark, classifier):
    scored_pdf = classifier.classify(
        documents(spark, generate_labelled_rows(8, 400), "label int")
    ).toPandas()
    assert (scored_pdf["predicted"] == scored_pdf["label"]).mean() >= 0.98


def test_score_is_softmax_of_full_text_mean_embedding(spark, classifier):
    rows = [*EDGE_CASE_ROWS, *(row[:2] for row in generate_labelled_rows(9, 8))]
    df = with_clashing_columns(documents(spark, rows)).coalesce(1)
    scored_rows = classifier.classify(df).collect()
    assert row_multiset(row[:2] for row in scored_rows) == row_multiset(rows)
    for row in scored_rows:
        bucket_batches = subword_buckets(pa.array([row.text or ""]))
        buckets = np.concatenate([batch for batch, _ in bucket_batches])
        embedding_sum = (
            np.bincount(buckets, minlength=len(classifier.embeddings))
            @ classifier.embeddings
        )
        exp_negative, exp_positive = np.exp(
            embedding_sum / len(buckets) @ classifier.output
        )
        assert row.score == pytest.approx(
            exp_positive / (exp_negative + exp_positive), abs=1e-5
        )
        assert row.predicted == (row.score >= 0.5)


def test_drops_text_with_low_quality_suffix_and_preserves_accepted_rows(
    spark, classifier
):
    clean_text = random_text(random.Random(10), 400)
    rows = [
        (1, clean_text),
        (2, f"{clean_text} {TEXT_CORRUPTIONS[0](clean_text.split() * 20)}"),
    ]
    df = with_clashing_columns(documents(spark, rows))
    assert row_multiset(classifier.drop_rejected(df)) == row_multiset(
        df.where("doc_id = 1")
    )
    assert classifier.drop_rejected(df.limit(0)).isEmpty()


def test_empty_training_set_gives_neutral_scores(spark):
    untrained = QualityClassifier.fit(documents(spark, [], "label int"))
    scored_df = untrained.classify(documents(spark, EDGE_CASE_ROWS[:5]))
    assert set(row_multiset(scored_df.select("score", "predicted"))) == {(0.5, 1)}
