"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into one embedding table. A document is
represented by the mean of its embeddings, from which a softmax layer predicts its label. Both
layers are trained jointly by stochastic gradient descent (SGD) on a bounded sample. Scoring takes
a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.llm.batches import Columns, add_batch_columns, sanitized_text
from loipe.llm.steps import bounded_sample, freeing_shuffles
from loipe.llm.words import (
    GOLDEN_RATIO_64,
    NON_WHITESPACE,
    TokenizedTexts,
    concat_texts,
    mix,
)

BUCKET_BITS = 19
CHARACTER_ORDERS = (1, 2, 3, 4)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_END_OF_TEXT = 0x110000
_REPETITION_FEATURE = 0
_TRAIN_BATCH_SIZE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and SGD hyperparameters.

    Training runs for as many epochs as needed to reach at least `min_steps` steps.
    """

    max_texts: int = 10_000
    max_bytes: int = 40 << 20
    dimensions: int = 8
    min_steps: int = 4_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier with an embedding per hash bucket and a two-logit linear output layer."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> QualityClassifier:
        """Fit the model on a sample of the distinct (text, label) rows whose label is 0 or 1.

        Null texts are treated as empty. With no training examples, every text scores 0.5.
        """
        valid_examples = examples.filter(F.col("label").isin(0, 1))
        valid_examples = valid_examples.select(
            sanitized_text(), F.col("label").cast("int")
        )
        with freeing_shuffles(examples.sparkSession):
            sample = bounded_sample(
                valid_examples, [], config.max_texts, config.max_bytes
            ).toArrow()
        sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
        return cls.descend(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), config
        )

    @classmethod
    def descend(
        cls, texts: pa.Array, labels: np.ndarray, config: TrainingConfig
    ) -> QualityClassifier:
        """Run SGD on shuffled texts, one per step, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
        output_weights = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
        epochs = -(-config.min_steps // max(len(texts), 1))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        lr_schedule = np.linspace(
            config.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
        )
        for (buckets, freqs), label, lr in zip(
            _iter_feature_bags(texts, order), labels[order], lr_schedule
        ):
            vectors = embeddings.take(buckets, axis=0)
            doc_vector = freqs @ vectors
            error = _softmax(doc_vector @ output_weights)
            error[label] -= 1
            # Divide by the squared norm so the mean embedding's update is independent of text length.
            vectors -= np.outer(freqs, output_weights @ error * (lr / (freqs @ freqs)))
            embeddings[buckets] = vectors
            output_weights -= (
                lr * np.outer(doc_vector, error) / (1 + doc_vector @ doc_vector)
            )
        return cls(embeddings, output_weights)

    def classify(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score` (the probability of label 1 given the full text) and `predicted` (0 or 1).

        Every text's n-grams include an end-of-text marker, so null and empty texts are scored too.
        """
        # The output layer is linear, so it can be applied to each embedding before mean pooling.
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        broadcast_logits = documents.sparkSession.sparkContext.broadcast(logits)

        def score_batch(texts: pa.Array) -> Columns:
            scores = _scores(broadcast_logits.value, texts)
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return add_batch_columns(documents, score_batch, "score double, predicted int")

    def drop_rejected(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, with their columns unchanged."""
        rows = documents.select("text", F.struct("*").alias("row"))
        return self.classify(rows, threshold).filter("predicted = 1").select("row.*")


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hash buckets and per-text offsets for each feature type."""
    words = TokenizedTexts(texts, NON_WHITESPACE)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.firsts[:-1][words.counts > 0]] = 0
    for feature_hashes in (hashes, mix(prev_hashes * GOLDEN_RATIO_64 + hashes)):
        yield (feature_hashes >> (64 - BUCKET_BITS)).astype(np.uint32), words.firsts
    # Emit one feature per byte of a word that repeats the previous word. All words share this
    # bucket, so repetition is detected regardless of which word is repeated.
    repeat_offsets = np.concatenate(
        [[0], np.cumsum((words.ends - words.starts) * (prev_hashes == hashes))]
    )
    yield np.full(repeat_offsets[-1], _REPETITION_FEATURE, np.uint32), repeat_offsets[
        words.firsts
    ]

    joined_text = concat_texts(texts)[0].decode()
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy() + 1)])
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32).copy()
    code_points[offsets[1:] - 1] = _END_OF_TEXT
    ngrams = np.zeros_like(code_points)
    for order in range(1, max(CHARACTER_ORDERS) + 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[offsets[:-1]] = order
        ngrams = (prefix_hashes + code_points) * _HASH_MULTIPLIER
        if order in CHARACTER_ORDERS:
            yield ngrams >> (32 - BUCKET_BITS), offsets


def _iter_feature_bags(
    texts: pa.Array, order: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct buckets and their relative frequencies for each text in `order`."""
    for start in range(0, len(order), _TRAIN_BATCH_SIZE):
        batch = texts.take(order[start : start + _TRAIN_BATCH_SIZE])
        features = list(subword_buckets(batch))
        for row in range(len(batch)):
            row_buckets = np.concatenate(
                [
                    values[offsets[row] : offsets[row + 1]]
                    for values, offsets in features
                ]
            )
            buckets, counts = np.unique(row_buckets, return_counts=True)
            yield buckets, counts.astype(np.float32) / len(row_buckets)


def _scores(bucket_logits: np.ndarray, texts: pa.Array) -> np.ndarray:
    logit_sums = np.zeros((len(texts), 2))
    feature_counts = np.zeros((len(texts), 1))
    for buckets, offsets in subword_buckets(texts):
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        feature_counts[:, 0] += np.diff(offsets)
        for label, logits in enumerate(bucket_logits):
            feature_logits = logits.take(buckets)
            logit_sums[non_empty_rows, label] += np.add.reduceat(
                feature_logits, offsets[non_empty_rows], dtype=float
            )
    return _softmax(logit_sums / feature_counts)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
