"""Parity sketches of shingle sets.

A set's sketch is a very long bit string in which each shingle flips the bit indexed by its hash.
Shingles that two sets share cancel out, so the Hamming distance of their sketches, and of any XOR
folding of them, is at most the size of their symmetric difference. Two foldings are used:

- Blocks. The string is split into ranges, each folded into one 64-bit key. By the pigeonhole
  principle, sets that differ in `k` shingles differ in at most `k` keys, so the remaining keys can
  be used as join keys.
- Bitmaps. The whole string is folded into a few bits per shingle. The Hamming distance between
  bitmaps prunes most remaining candidates before their sets are intersected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from loipe.llm.words import (
    GOLDEN_RATIO_64,
    NON_WHITESPACE,
    TokenizedTexts,
    mix,
    run_starts,
    spread,
)

Numbers = TypeVar("Numbers", np.ndarray, Column)

_MIN_BAND = 6
_MIN_BLOCKS = 64
_BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityRule:
    """Minimum Jaccard similarity, in `percent`, between two texts' sets of `width`-word shingles.

    Below 70 percent, similar sets can differ in too many blocks for pigeonhole filtering to work.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 70 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent must be 70 to 100."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
        words = TokenizedTexts(texts, NON_WHITESPACE)
        hashes = np.append(words.hashes(), np.zeros(self.width, np.uint64))
        shingle_counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        text_indices, positions = spread(shingle_counts)
        starts = words.firsts[text_indices] + positions
        word_counts = words.counts[text_indices]
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.width):
            shingles = shingles * GOLDEN_RATIO_64 + hashes[starts + offset] * (
                offset < word_counts
            )
        sorted_shingles = map(
            np.sort, np.split(mix(shingles), np.cumsum(shingle_counts))[:-1]
        )
        return [
            text_shingles[run_starts(text_shingles)]
            for text_shingles in sorted_shingles
        ]

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def allows(self, difference: Numbers, total_size: Numbers) -> Numbers:
        """Return whether sets with this symmetric difference and sum of sizes meet the threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def bands(self, size: int) -> range:
        """Return the one or two size bands in which a set can match, or none for an empty set.

        Band `b` covers sizes up to 2 ** b, and a pair is compared in the band of its larger set.
        """
        if size == 0:
            return range(0)
        return range(_size_band(size), _size_band(size * 100 // self.percent) + 1)

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the keys of non-empty blocks, largest first, ordered consistently across sets.

        A similar set shares at least one key and lacks at most `slack`. A set with at most `slack`
        non-empty blocks also gets the band's fallback key. A key's lowest bit is its band's parity.
        """
        n_blocks = max(_MIN_BLOCKS, 2 * self.slack(1 << band))
        block_ids = (shingles >> 32) * n_blocks >> 32
        starts = run_starts(block_ids)
        keys = (
            np.bitwise_xor.reduceat(shingles, starts)
            + block_ids[starts] * GOLDEN_RATIO_64
        )
        keys = keys[
            np.argsort(starts - np.append(starts[1:], len(shingles)), kind="stable")
        ]
        if len(keys) <= self.slack(len(shingles)):
            keys = np.append(keys, np.uint64(0))
        return (2 * (keys + band) + band % 2).view(np.int64)

    def leading_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a prefix of the block keys. A similar set's prefix lacks at most `slack` of them."""
        margin = 1 + self.slack(1 << band) // 3
        return self.block_keys(shingles, band)[: self.slack(len(shingles)) + margin]


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, sized for the largest set."""
    n_words = 1 + _BITMAP_BITS_PER_SHINGLE * max(map(len, sets)) // 64
    bitmaps = np.zeros((len(sets), n_words), np.uint64)
    for bitmap, shingles in zip(bitmaps, sets):
        np.bitwise_xor.at(
            bitmap, (shingles >> 6) % n_words, np.uint64(1) << (shingles & 63)
        )
    return bitmaps


def _size_band(size: int) -> int:
    return max(_MIN_BAND, (size - 1).bit_length())
