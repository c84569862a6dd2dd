"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a sample of each language. Encoding a
pointer to a phrase costs log(sample length), so the phrase count times that cost estimates the
cross-entropy regardless of sample size. The language with the lowest estimate is predicted.

Texts are lowercased, and runs of ASCII non-letters are collapsed to single spaces. Phrases also end
every `CHUNK_BYTES` bytes, for every language, so that parsing can be vectorized across all chunks
in a batch.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.llm.batches import Columns, add_batch_columns, ship_package, sanitized_text
from loipe.llm.steps import bounded_sample
from loipe.llm.suffix_automaton import PADDING_BYTE, build_transitions, count_phrases
from loipe.llm.words import concat_texts, spread

UNDETERMINED = "und"
CHUNK_BYTES = 256

_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_letters else ord(" ") for b in range(256)
)
_PARSE_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding the suffix automaton and length of each language's sample."""

    languages: list[str]
    automata: list[np.ndarray]
    sample_bytes: list[int]

    @classmethod
    def fit(
        cls, examples: DataFrame, max_texts: int = 250, sample_bytes: int = 100_000
    ) -> LanguageModel:
        """Fit the model on (text, lang) rows, skipping those with a null lang or no letters.

        For each language, sample up to `max_texts` distinct texts, then select chunks totalling at
        most `sample_bytes`. Each automaton is about 30 times the size of its sample.
        """
        valid_examples = examples.select(
            F.col("lang").cast("string"), sanitized_text()
        ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        sample = bounded_sample(valid_examples, ["lang"], max_texts, max_bytes=64 << 20)
        ship_package(examples.sparkSession)
        build_automaton = partial(_automaton, sample_bytes)
        automata = sample.groupBy("lang").applyInArrow(
            lambda texts: build_automaton(texts),
            "lang string, edges binary, n_bytes long",
        )
        rows = sorted(automata.collect())
        return cls(
            [row.lang for row in rows],
            [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows],
            [row.n_bytes for row in rows],
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred` and its confidence `score`, using the full text.

        Texts that are null or have no letters get `UNDETERMINED` and a score of 0, as do all texts
        if the model has no languages. Ties resolve to the language that sorts first.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return add_batch_columns(
            documents,
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, score double",
            slice_bytes=_PARSE_BATCH_BYTES,
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Compute the `identify` columns for a batch. Each extra phrase halves a language's odds."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        chunks, chunk_counts = _split_into_chunks(texts)
        transposed_chunks = np.ascontiguousarray(chunks.T)
        text_indices = spread(chunk_counts)[0]
        pointer_bits = np.log2(1 + np.array(self.sample_bytes))
        phrases_per_chunk = (
            count_phrases(transitions, transposed_chunks)
            for transitions in self.automata
        )
        phrase_counts = np.column_stack(
            [
                np.bincount(text_indices, counts, len(texts))
                for counts in phrases_per_chunk
            ]
        )
        costs = phrase_counts * pointer_bits / pointer_bits.max()
        odds = np.exp2(costs.min(axis=1, keepdims=True) - costs)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[costs.argmin(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": has_letter / odds.sum(axis=1),
        }


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized texts as padded rows of `CHUNK_BYTES` bytes, and each text's chunk count."""
    data, offsets = concat_texts(pc.utf8_lower(texts))
    codes = np.frombuffer(data.translate(_LETTER_TRANSLATION_TABLE), np.uint8)
    is_letter = codes != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    chunk_counts = -(-lengths // CHUNK_BYTES)
    text_indices, chunk_positions = spread(chunk_counts)
    chunks = np.full((len(text_indices), CHUNK_BYTES), PADDING_BYTE, np.uint8)
    remaining_bytes = lengths[text_indices] - chunk_positions * CHUNK_BYTES
    chunks[np.arange(CHUNK_BYTES) < remaining_bytes[:, None]] = codes[keep_mask]
    return chunks, chunk_counts


def _automaton(sample_bytes: int, examples: pa.Table) -> pa.Table:
    """Build one language's suffix automaton and return it as a single-row table.

    Random chunks are sampled round-robin across texts so that long texts don't dominate.
    """
    chunks, chunk_counts = _split_into_chunks(examples["text"].combine_chunks().sort())
    text_indices, chunk_positions = spread(chunk_counts)
    shuffled_order = np.lexsort(
        (np.random.default_rng(0).random(len(text_indices)), text_indices)
    )
    round_robin_order = shuffled_order[np.argsort(chunk_positions, kind="stable")]
    within_budget = (
        np.cumsum((chunks[round_robin_order] != PADDING_BYTE).sum(axis=1))
        <= sample_bytes
    )
    sample = (
        chunks[np.sort(round_robin_order[within_budget])]
        .tobytes()
        .replace(bytes([PADDING_BYTE]), b"")
    )
    transitions = build_transitions(sample).tobytes()
    return pa.table(
        {"lang": examples["lang"][:1], "edges": [transitions], "n_bytes": [len(sample)]}
    )
