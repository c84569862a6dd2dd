"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed
to the index and sign of its largest-magnitude coordinate. A bucket key combines several hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loipe.llm.words import mix

_NUM_TRANSFORMS = 3
_MIN_DIMENSIONS = 64
_NUM_PROBED_AXES = 3


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index of `tables` tables, each combining `hashes` hashes and probing `probes` buckets."""

    tables: int = 12
    hashes: int = 4
    probes: int = 6
    seed: int = 0

    def buckets(
        self, vectors: np.ndarray, block_keys: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return bucket keys for the selected `tables`, indexed by (vector, table, probe).

        Probe 0 is the home bucket. Vectors share a key only if their 64-bit `block_keys` are equal.
        """
        n_vectors, n_dims = vectors.shape
        padded_dims = max(_MIN_DIMENSIONS, 1 << (n_dims - 1).bit_length())
        padded = np.zeros((padded_dims, n_vectors), np.float32)
        padded[:n_dims] = vectors.T
        shape = (self.tables, self.hashes, _NUM_TRANSFORMS, len(padded), 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        keys_by_table = [
            self._probed(padded, signs[table], mix(block_keys.view(np.uint64) + table))
            for table in range(self.tables)[tables]
        ]
        return np.stack(keys_by_table, axis=1).view(np.int64)

    def _probed(
        self, columns: np.ndarray, rotations: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return one table's buckets to probe, by ascending total gap from the nearest axes."""
        keys = salts[:, None]
        costs = np.zeros((len(salts), 1), np.float32)
        for signs in rotations:
            codes, gaps = _nearest_axes(_rotate(columns, signs))
            keys = mix(keys[:, :, None] + codes[:, None, :]).reshape(len(keys), -1)
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(keys), -1)
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, top_indices, 1)
            costs = np.take_along_axis(costs, top_indices, 1)
        return keys


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    length, n_columns = columns.shape
    columns = np.ascontiguousarray(columns * length**-0.5)
    for level in range(length.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, n_columns << level).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
    return columns


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return np.ascontiguousarray(columns.T)


def _nearest_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest signed axes and their magnitude gaps from the nearest one."""
    row_indices = np.arange(len(vectors))
    magnitudes = np.abs(vectors)
    axes = []
    for _ in range(_NUM_PROBED_AXES):
        axes.append(magnitudes.argmax(axis=1))
        magnitudes[row_indices, axes[-1]] = -1
    axes = np.column_stack(axes)
    values = np.take_along_axis(vectors, axes, 1)
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(values[:, :1]) - np.abs(
        values
    )
