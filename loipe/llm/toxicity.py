"""Toxicity detection using maximal-scoring log-odds segments and extreme value calibration.

1. Lexicon. Compute the toxic-versus-clean log-odds of every word and stem under a Dirichlet prior
   centred on its overall frequency (Monroe et al., 2008). Significantly toxic features keep their
   log-odds, and all other words get a slightly negative default.
2. Passages. One linear scan finds all maximal-scoring segments of a text.
3. Significance. A clean text of `n` words has about K * n * exp(-lambda * s) passages that score
   over `s` (Karlin and Altschul, 1990), so longer texts need higher scores. K and lambda are fitted
   to the clean examples.
4. Score. Passage surprisals under that distribution are summed and mapped to a probability by
   logistic regression. Both fits use leave-one-out lexicon scores for the training examples.

Spark aggregates counts over all examples; only the lexicon and two histograms reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.llm.batches import (
    Columns,
    add_batch_columns,
    flat_map_batches,
    sanitized_text,
)
from loipe.llm.parity import SimilarityRule
from loipe.llm.segments import find_maximal_segments
from loipe.llm.steps import freeing_shuffles, stored
from loipe.llm.words import ALPHANUMERIC, TokenizedTexts
from loipe.scratch import released

STEM_BYTES = (4, 5, 6, 7)
PRIOR_TEXTS = 1.0
MIN_Z = 4.0

# Log-odds column for unseen texts. Training examples use the leave-one-out column for their label.
_FULL_DATA_COLUMN = 2
_SIGNATURE_SHINGLES = 2


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems with their log-odds; `drift` is the out-of-vocabulary log-odds.

    `log_odds` has three columns: one clean text left out, one toxic text left out, and full data.
    """

    features: np.ndarray
    log_odds: np.ndarray
    drift: float

    def segments(
        self, words: TokenizedTexts, column_indices: np.ndarray
    ) -> list[list[tuple[int, int, float]]]:
        """Return each text's maximal segments as (first word, last word, log-odds).

        Word indices are batch-relative. `column_indices` selects each text's `log_odds` column.
        """
        scores = np.full(len(words.starts), self.drift)
        for hashes in _hash_features(words):
            lexicon_rows = self._index.get_indexer(hashes)
            matched = np.flatnonzero(lexicon_rows >= 0)
            log_odds = self.log_odds[
                lexicon_rows[matched], column_indices[words.owners[matched]]
            ]
            scores[matched] = np.fmax(scores[matched], log_odds)
        segments_by_text = [[] for _ in words.counts]
        for text_index in np.unique(words.owners[scores > 0]):
            start, end = words.firsts[text_index : text_index + 2]
            segments = find_maximal_segments(scores[start:end])
            segments_by_text[text_index] = [
                (start + first, start + last, score) for first, last, score in segments
            ]
        return segments_by_text

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Per-word rate of passages above a given score in clean text: exp(log_k - decay * score)."""

    log_k: float
    decay: float

    def surprisal(self, log_odds: Column, n_words: Column) -> Column:
        """Return -log P(a clean text of `n_words` has a passage scoring at least `log_odds`)."""
        log_expected = self.log_k + F.log(n_words) - self.decay * log_odds
        exact = -F.log(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, segments: Column, n_words: Column) -> Column:
        """Return log(1 + total surprisal) for a text's segments."""
        surprisals = F.transform(
            segments, lambda seg: self.surprisal(seg["log_odds"], n_words)
        )
        return F.log1p(F.aggregate(surprisals, F.lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier combining a lexicon, an extreme value null model and logistic calibration."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_features: int = 500_000,
        min_toxic_fraction: float = 0.01,
    ) -> ToxicityModel:
        """Train on all (text, label) rows labelled 0 or 1, treating null text as empty.

        Duplicates and near-duplicates count once. The lexicon keeps the `max_features` most
        significant entries. `min_toxic_fraction` is the minimum fraction of lexicon words in a
        toxic passage, and sets the out-of-vocabulary log-odds. Without toxic examples all scores
        are low, and without any examples they are 0.5.
        """
        with released(), freeing_shuffles(examples.sparkSession):
            examples = _deduplicate_examples(examples)
            lexicon = Lexicon(
                *_select_toxic_features(examples, max_features),
                math.log1p(-min_toxic_fraction),
            )
            scanned = _with_segments(examples, lexicon, F.col("label"))
            scanned = stored(scanned.select("label", "scan.*"))
            law = _fit_extreme_value_law(scanned.where("label = 0"))
            evidence = F.round(law.evidence(F.col("segments"), F.col("n_words")), 2)
            histogram = scanned.groupBy(evidence, "label").count().collect()
        return cls(lexicon, law, *_fit_platt_scaling(histogram))

    def score(self, documents: DataFrame, max_p_value: float = 0.01) -> DataFrame:
        """Add `score`, the document's toxicity probability, and its significant `passages`.

        A passage is (start, end, log_odds, p_value), in code points with the end exclusive. Text
        that is null, empty or free of lexicon matches gets no passages and the minimum score.
        """
        input_df = documents.drop("score", "passages")
        packed = input_df.select("text", F.struct("*").alias("row"))
        n_words = F.col("scan.n_words")
        segments = F.col("scan.segments")

        def with_p_value(segment: Column) -> Column:
            p_value = F.exp(-self.law.surprisal(segment["log_odds"], n_words))
            return segment.withField("p_value", p_value)

        logit = self.intercept + self.slope * self.law.evidence(segments, n_words)
        passages = F.filter(
            F.transform(segments, with_p_value),
            lambda seg: seg["p_value"] <= max_p_value,
        )
        scanned = _with_segments(packed, self.lexicon, F.lit(_FULL_DATA_COLUMN))
        scored = scanned.withColumns(
            {"score": 1 / (1 + F.exp(-logit)), "passages": passages}
        )
        return scored.select("row.*", "score", "passages")


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return a hash matrix with one row for whole words and one row per stem length."""
    return np.stack([words.hashes(length) for length in (None, *STEM_BYTES)]).view(
        np.int64
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash signature so duplicates don't inflate word toxicity."""

    def compute_signatures(texts: pa.Array) -> Columns:
        shingle_sets = SimilarityRule().shingle_sets(texts)
        return {
            "family": [
                shingles[:_SIGNATURE_SHINGLES].tobytes() for shingles in shingle_sets
            ]
        }

    labelled = examples.where(F.col("label").isin(0, 1))
    labelled = labelled.select(sanitized_text(), F.col("label").cast("int"))
    labelled = add_batch_columns(labelled, compute_signatures, "family binary")
    return stored(
        labelled.groupBy("label", "family")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _select_toxic_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-odds of the most significantly toxic words and stems.

    Each word counts once per text, for itself and its stems, since repetition adds no evidence.
    """

    def count_features(texts: pa.Array, labels: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        hashes = _hash_features(words)
        first_indices = np.unique(hashes[0] + words.owners, return_index=True)[1]
        hashes = hashes[:, first_indices]
        in_toxic_text = labels.to_numpy()[words.owners[first_indices]] == 1
        is_counted = hashes != hashes[0]
        is_counted[0] = True
        features, inverse = np.unique(hashes[is_counted], return_inverse=True)
        is_toxic = np.broadcast_to(in_toxic_text, hashes.shape)[is_counted]
        toxic = np.bincount(inverse[is_toxic], minlength=len(features))
        return {
            "feature": features,
            "clean": np.bincount(inverse) - toxic,
            "toxic": toxic,
        }

    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = flat_map_batches(
        examples, count_features, "feature long, clean long, toxic long", "label"
    )
    counts = stored(counts.groupBy("feature").agg(*sums))
    n_clean, n_toxic = (1 + (total or 0) for total in counts.agg(*sums).first())
    toxic_rate = n_toxic / (n_clean + n_toxic)

    def z_score(clean: Column, toxic: Column) -> Column:
        """Return the signed root deviance, which unlike a Wald z-score holds for rare words."""
        deviance = sum(
            F.when(
                observed > 0,
                2 * observed * F.log(observed / (expected_rate * (clean + toxic))),
            ).otherwise(0.0)
            for observed, expected_rate in (
                (clean, 1 - toxic_rate),
                (toxic, toxic_rate),
            )
        )
        return F.signum(toxic - toxic_rate * (clean + toxic)) * F.sqrt(F.abs(deviance))

    def log_odds(clean: Column, toxic: Column) -> Column:
        odds = (toxic / toxic_rate + PRIOR_TEXTS) / (
            clean / (1 - toxic_rate) + PRIOR_TEXTS
        )
        return F.when(z_score(clean, toxic) >= MIN_Z, F.log(odds)).otherwise(math.nan)

    clean, toxic = F.col("clean"), F.col("toxic")
    clean_minus_one, toxic_minus_one = (
        F.greatest(count - 1, F.lit(0)) for count in (clean, toxic)
    )
    count_pairs = (clean_minus_one, toxic), (clean, toxic_minus_one), (clean, toxic)
    entries = (
        counts.withColumn("z", z_score(clean_minus_one, toxic))
        .where(F.col("z") >= MIN_Z)
        .orderBy(F.desc("z"), "feature")
        .limit(max_features)
        .select(
            "feature",
            F.array(*(log_odds(*pair) for pair in count_pairs)).alias("log_odds"),
        )
        .toArrow()
    )
    log_odds_matrix = (
        entries["log_odds"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(count_pairs))
    )
    return entries["feature"].to_numpy(), log_odds_matrix


def _with_segments(df: DataFrame, lexicon: Lexicon, column_index: Column) -> DataFrame:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)

    def scan_batch(texts: pa.Array, column_indices: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        segments = (
            [(*words.span(first, last), score) for first, last, score in text_segments]
            for text_segments in broadcast_lexicon.value.segments(
                words, column_indices.to_numpy()
            )
        )
        return {"scan": list(zip(words.counts, segments))}

    segment_schema = "struct<start: long, end: long, log_odds: double>"
    return add_batch_columns(
        df,
        scan_batch,
        f"scan struct<n_words: long, segments: array<{segment_schema}>>",
        column_index,
    )


def _fit_extreme_value_law(clean_examples: DataFrame) -> ExtremeValueLaw:
    """Fit the segment score distribution by maximum likelihood.

    A pseudo-segment with score 1 represents the theoretical lambda of 1, which holds for exact
    log-odds and is the fallback when clean texts have no segments.
    """
    total_score = F.aggregate(
        "segments", F.lit(0.0), lambda acc, seg: acc + seg["log_odds"]
    )
    sums = clean_examples.agg(
        F.sum("n_words"), F.sum(F.size("segments")), F.sum(total_score)
    ).first()
    n_words, n_segments, log_odds = (1 + (value or 0) for value in sums)
    return ExtremeValueLaw(math.log(n_segments / n_words), n_segments / log_odds)


def _fit_platt_scaling(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence using Newton's method and Platt's targets."""
    evidence, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    ridge = np.diag([1e-6, 1e-2])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        gradient = inputs.T @ (counts * (probs - targets)) + ridge @ weights
        hessian = (inputs.T * counts * probs * (1 - probs)) @ inputs + ridge
        weights -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(weights[0]), max(float(weights[1]), 0.0)
