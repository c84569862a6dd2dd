"""All maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    nearest_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, score) for every maximal-scoring segment.

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    sums_before = prefix_sums[positive_indices].tolist()
    sums_after = prefix_sums[positive_indices + 1].tolist()
    stack: list[_Candidate] = []
    for last, sum_before, sum_after in zip(
        positive_indices.tolist(), sums_before, sums_after
    ):
        first, lower_index = last, len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].total_before >= sum_before:
                lower_index = stack[lower_index].nearest_lower
            if lower_index < 0 or stack[lower_index].total_after >= sum_after:
                break
            to_merge = stack[lower_index]
            del stack[lower_index:]
            first = to_merge.first
            sum_before = to_merge.total_before
            lower_index = to_merge.nearest_lower
        stack.append(_Candidate(first, last, sum_before, sum_after, lower_index))
    return [(seg.first, seg.last, seg.total_after - seg.total_before) for seg in stack]
