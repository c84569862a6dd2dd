"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_WHITESPACE = set(string.whitespace.encode())
_ALPHANUMERIC = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}

# Lookup tables from byte to character class. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte in _ALPHANUMERIC for byte in range(256))
ALPHANUMERIC_OR_SYMBOLS = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent index and position in its list."""
    parent_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_ids,
        np.arange(len(parent_ids)) - (np.cumsum(lengths) - lengths)[parent_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each, returning the UTF-8 bytes and boundary offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(padded).to_numpy())])
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def substrings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges from `data`. The ranges must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


class TokenizedTexts:
    """A batch of non-null texts tokenized into words, with ASCII letters lowercased.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `firsts[t]:firsts[t + 1]`.
    """

    def __init__(self, texts: pa.Array, class_table: bytes) -> None:
        data, self._offsets = concat_texts(texts)
        self.data = data.lower()
        byte_classes = np.frombuffer(b"\0" + data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        is_word_start = byte_classes[boundaries[:-1] + 1] != 0
        self.starts = boundaries[:-1][is_word_start]
        self.ends = boundaries[1:][is_word_start]
        self.firsts = np.searchsorted(self.starts, self._offsets)
        self.counts = np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return substrings(self.data, self.starts, self.ends)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_indices = np.flatnonzero(lengths > 8)
        parent_ids, positions = spread((lengths[long_word_indices] - 1) // 8)
        word_indices = long_word_indices[parent_ids]
        offsets = 8 * (positions + 1)
        chunks = uint64_view[self.starts[word_indices] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix(hashes + lengths.astype(np.uint64))

    def span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of words `first` to `last` in their text."""
        text_starts = self._code_points(self._offsets[self.owners[first]])
        return (
            self._code_points(self.starts[first]) - text_starts,
            self._code_points(self.ends[last]) - text_starts,
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)
