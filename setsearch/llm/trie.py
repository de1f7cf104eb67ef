"""A prefix tree over globally ordered sets, used for Jaccard similarity joins.

Each set is a path of *runs*. A run represents ``weight`` n-grams that always co-occur. A set's size may exceed the
total weight of its path, because the path omits n-grams unique to that set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from setsearch.llm.arrays import owners, slice_by_size

# Probes are batched so that each runs-by-probes table has at most this many cells.
_TABLE_CELLS = 1_000_000
# Maximum number of runs to traverse along an edge before rechecking the pruning bounds.
_EDGE_STEP = 96


@dataclass(frozen=True)
class WeightedSets:
    """Sets represented as sorted arrays of run indices into ``weights``."""

    paths: list[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray


class PrefixTree:
    """A path-compressed trie of the sets selected by ``set_indices``.

    It is stored as lexicographically sorted leaves plus the longest common prefix (LCP) length of each adjacent pair.
    A node is a range of leaves, and its edge is their common prefix below the parent node.
    """

    def __init__(self, sets: WeightedSets, set_indices: np.ndarray):
        self._sets = sets
        self.leaves = np.array(
            sorted(
                set_indices, key=lambda index: sets.paths[index].astype(">u4").tobytes()
            )
        )
        paths = [sets.paths[index] for index in self.leaves]
        self._runs = np.unique(np.concatenate(paths))
        self._paths = [np.searchsorted(self._runs, path) for path in paths]
        self._forks = np.array(
            [
                _common_prefix_length(left, right)
                for left, right in zip(paths, paths[1:])
            ],
            np.int64,
        )
        self._sizes = sets.sizes[self.leaves]
        self._totals = np.array([sets.weights[path].sum() for path in paths])

    def join(
        self, probes: np.ndarray | None, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (indexed set, probe, overlap) arrays for pairs that meet ``threshold``. Pass None for a self-join."""
        is_self_join = probes is None
        probes = self.leaves if probes is None else probes
        # In a self-join, each probe visits only the leaves before its own, so each pair is emitted once.
        limits = (
            np.arange(len(probes))
            if is_self_join
            else np.full(len(probes), len(self.leaves))
        )
        results = [np.empty((3, 0), np.int64)]
        for probe_slice in slice_by_size(
            np.full(len(probes), len(self._runs)), _TABLE_CELLS
        ):
            for leaf, matches, overlaps in self._traverse(
                probes[probe_slice], limits[probe_slice], threshold
            ):
                results.append(
                    np.stack(
                        [
                            np.full(len(matches), self.leaves[leaf]),
                            probes[probe_slice][matches],
                            overlaps,
                        ]
                    )
                )
        return tuple(np.concatenate(results, axis=1))

    def _traverse(
        self, probes: np.ndarray, limits: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple]:
        """Traverse depth-first with all probes at once, computing each edge's overlap once for all leaves below it."""
        probe_weights, remaining = self._probe_tables(probes)
        probe_sizes = self._sets.sizes[probes]
        weights = self._sets.weights[self._runs]
        min_overlap_ratio = threshold / (1 + threshold)

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (
                min_overlap_ratio.denominator * overlaps
                >= min_overlap_ratio.numerator * (probe_sizes[active] + size)
            )

        stack = [
            (
                0,
                len(self.leaves),
                0,
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            low, high, depth, prefix_weight, active, overlaps = stack.pop()
            path = self._paths[low]
            lcp_lengths = self._forks[low : high - 1]
            end = min(lcp_lengths.min(initial=len(path)), depth + _EDGE_STEP)
            if end > depth:
                edge = path[depth:end]
                prefix_weight += weights[edge].sum()
                overlaps = overlaps + probe_weights[edge].sum(axis=0)[active]
                upper_bounds = overlaps + np.minimum(
                    self._totals[low:high].max() - prefix_weight,
                    remaining[edge[-1], active],
                )
                is_candidate = meets_threshold(
                    upper_bounds, active, self._sizes[low:high].min()
                ) & (low < limits[active])
                active, overlaps = active[is_candidate], overlaps[is_candidate]
                if len(active) == 0:
                    continue
            if high - low == 1 and end == len(path):
                is_match = meets_threshold(overlaps, active, self._sizes[low]) & (
                    low < limits[active]
                )
                yield low, active[is_match], overlaps[is_match]
            else:
                bounds = [low, *(low + 1 + np.flatnonzero(lcp_lengths == end)), high]
                stack += [
                    (start, stop, end, prefix_weight, active, overlaps)
                    for start, stop in zip(bounds, bounds[1:])
                ]

    def _probe_tables(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build two runs-by-probes tables: each probe's weight in a run, and its total weight in the tree's later runs."""
        paths = [self._sets.paths[index] for index in probes]
        runs = np.concatenate(paths)
        columns = owners(np.array([len(path) for path in paths]))
        in_tree = np.isin(runs, self._runs)
        probe_weights = np.zeros((len(self._runs), len(probes)), np.int32)
        probe_weights[np.searchsorted(self._runs, runs[in_tree]), columns[in_tree]] = (
            self._sets.weights[runs[in_tree]]
        )
        cumulative_weights = probe_weights.cumsum(axis=0, dtype=np.int32)
        return probe_weights, cumulative_weights[-1] - cumulative_weights


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    length = min(len(one), len(other))
    mismatches = np.flatnonzero(one[:length] != other[:length])
    return int(mismatches[0]) if len(mismatches) else length
