"""Merge two tokenisations of the same bytes by merge-path partitioning (Odeh, Green, Mwassi, Shmueli and Birk, 2012).

Merging the token end offsets of A and B traces a path through a grid: at (i, j) it has consumed i offsets of A and j
of B, and tokens i and j overlap. A binary search finds where the path crosses the diagonal i + j = d without traversing
it. The path can therefore be split into independent, equal-length segments that advance in lockstep as the lanes of
vectorised array operations. One long text costs the same as many short ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 64

_END_SENTINEL = np.iinfo(np.int32).max


class Overlaps(NamedTuple):
    """Pairs of token indices ``a`` and ``b`` whose byte ranges overlap, in order, each with its ``group`` id."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the first d merged end offsets come from A. On ties, A comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_consumed = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[is_consumed]] = middle[is_consumed] + 1
        high[active[~is_consumed]] = middle[~is_consumed]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = PIECE_STEPS
) -> Overlaps:
    """Return the overlapping token pairs of two tokenisations.

    Both arrays of end offsets must be strictly increasing and end at the same offset. A shared boundary closes a group.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_steps)
    i = find_diagonal_crossings(a_ends, b_ends, diagonals)
    j = diagonals - i
    a_ends, b_ends = (
        np.append(ends, _END_SENTINEL).astype(np.int32) for ends in (a_ends, b_ends)
    )

    a, b, group = np.empty((3, segment_steps, len(diagonals)), np.int32)
    is_overlap = np.empty((segment_steps, len(diagonals)), bool)
    # At a shared boundary the path consumes A's offset and then B's. The step between them covers no bytes.
    is_empty_step = (i > 0) & (a_ends[i - 1] == b_ends[j])
    closed_groups = np.zeros(len(diagonals), np.int32)
    for step in range(segment_steps):
        a_end = a_ends.take(i, mode="clip")
        b_end = b_ends.take(j, mode="clip")
        a[step], b[step], group[step] = i, j, closed_groups
        is_overlap[step] = ~is_empty_step & (a_end < _END_SENTINEL)
        is_empty_step = a_end == b_end
        closed_groups += is_empty_step & is_overlap[step]
        i += a_end <= b_end
        j += a_end > b_end

    # Group ids start at 0 in each segment, so offset them with an exclusive prefix sum. A segment's first group
    # continues the one left open by the preceding segments.
    group += np.cumsum(closed_groups, dtype=np.int32) - closed_groups
    overlap_indices = np.flatnonzero(is_overlap.T)
    return Overlaps(*(values.T.ravel()[overlap_indices] for values in (a, b, group)))
