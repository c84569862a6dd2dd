"""Wu-Manber multi-pattern search (1994) over sequences of word IDs.

A window the length of the shortest pattern slides over the text. The hash of its suffix block
indexes a shift table. When the shift is 0, that hash selects a bucket of candidate patterns, the
prefix hash filters the bucket, and the remaining candidates are verified word by word.
"""

from __future__ import annotations

import numpy as np

from loipe.llm.words import GOLDEN_RATIO_64, spread

_BLOCK_WORDS = 3
_FEWEST_BITS, _MOST_BITS = 16, 24
_LANE_WORDS = 256


class WuManber:
    """Wu-Manber matcher for equal-length patterns, given as the rows of `patterns`."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self._bits = min(
            max((16 * patterns.size).bit_length(), _FEWEST_BITS), _MOST_BITS
        )

        words = patterns.ravel()
        ends = np.arange(self.length - 1, patterns.size, self.length)
        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix(words, ends - shift)] = shift
        keys = self._bucket_keys(words, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and pattern index of every match, including overlapping ones."""
        ends = self._stops(words)
        keys = self._bucket_keys(words, ends)
        lo, hi = (np.searchsorted(self._keys, keys, side) for side in ("left", "right"))
        windows, offsets = spread(hi - lo)
        starts = ends[windows] - self.length + 1
        candidates = self._by_bucket[lo[windows] + offsets]
        for position in range(self.length):
            is_match = words[starts + position] == self.patterns[candidates, position]
            starts = starts[is_match]
            candidates = candidates[is_match]
        return starts, candidates

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end indices of zero-shift windows. The scan is vectorized across chunks."""
        ends = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(words))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._suffix(words, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)

    def _suffix(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_blocks(words, ends, self._block) >> (64 - self._bits)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_blocks(
            words, ends - self._block, self.length - self._block
        )
        return self._suffix(words, ends) << 32 | prefix_hashes >> 32


def _hash_blocks(words: np.ndarray, ends: np.ndarray, block_size: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size):
        hashes = (hashes + words[ends - offset].astype(np.uint64)) * GOLDEN_RATIO_64
    return hashes
