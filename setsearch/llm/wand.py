"""Inverted index that uses block-max WAND (Ding and Suel, 2011) to find all items that reach a score threshold.

Blocks are ranges of item IDs shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013). A fixed threshold makes
the blocks independent, so the search is vectorized: each (query, block) pair is a *lane*, and all lanes advance in
lockstep.
"""

from __future__ import annotations

import numpy as np

from setsearch.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    slice_by_size,
)

# Approximate number of cursors per query batch, chosen so that the arrays fit in the CPU cache.
_BATCH_CURSORS = 1 << 17
# Upper bounds are floating-point sums, and rounding error must not push them below the actual score.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Index of (term, item, impact) postings that stores each term's maximum impact per block of ``block_size`` items.

    Term and item IDs are zero-based. An item's score is the sum of its impacts for the query terms.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ):
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._impacts = impacts[order]
        item_count = int(items.max(initial=0)) + 1
        self._keys = terms * item_count + self._items
        self._block_count = -(-item_count // block_size)
        self._posting_offsets = run_offsets(terms, self._items // block_size)
        starts = self._posting_offsets[:-1]
        self._blocks, self._maxima = self._items[
            starts
        ] // block_size, np.maximum.reduceat(self._impacts, starts)
        self._blocks_per_term = np.bincount(terms[starts])
        self._first_blocks = lengths_to_offsets(self._blocks_per_term)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return (query, item, score) arrays for all matches that score at least ``threshold``.

        The input (query, term) pairs must be distinct and sorted by query.
        """
        offsets = run_offsets(queries)
        query_idx = owners(np.diff(offsets))
        cursor_offsets = lengths_to_offsets(self._blocks_per_term[terms])[offsets]
        results = [(queries[:0], self._items[:0], self._impacts[:0])]
        for batch in slice_by_size(
            np.diff(cursor_offsets) + self._block_count, _BATCH_CURSORS
        ):
            pair_slice = slice(offsets[batch.start], offsets[batch.stop])
            lanes, entries = self._open_blocks(
                query_idx[pair_slice] - batch.start, terms[pair_slice], threshold
            )
            for lanes, items, scores in self._wand(lanes, entries, threshold):
                results.append(
                    (
                        queries[offsets[batch.start + lanes // self._block_count]],
                        items,
                        scores,
                    )
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _open_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cursors for the lanes whose summed block maxima reach the threshold, skipping all other blocks."""
        block_counts = self._blocks_per_term[terms]
        entries = concat_ranges(self._first_blocks[terms], block_counts)
        lanes = (
            np.repeat(queries * self._block_count, block_counts) + self._blocks[entries]
        )
        is_candidate = (
            np.bincount(lanes, self._maxima[entries]) >= threshold - _SCORE_TOLERANCE
        )[lanes]
        return lanes[is_candidate], entries[is_candidate]

    def _wand(self, lanes: np.ndarray, entries: np.ndarray, threshold: float):
        """Advance each lane's cursors from pivot to pivot, yielding the lanes, items and scores of the matches."""
        positions = self._posting_offsets[entries]
        while len(lanes):
            order = np.lexsort((self._items[positions], lanes))
            lanes = lanes[order]
            entries = entries[order]
            positions = positions[order]
            items = self._items[positions]
            offsets = run_offsets(lanes)
            starts, lengths = offsets[:-1], np.diff(offsets)

            # Items before the pivot cannot match: their cursors' upper bounds sum to less than the threshold.
            bounds = np.concatenate([[0], np.cumsum(self._maxima[entries])])
            pivot_cursors = (
                np.searchsorted(bounds, bounds[starts] + threshold - _SCORE_TOLERANCE)
                - 1
            )
            has_pivot = pivot_cursors < offsets[1:]
            pivots = items.take(pivot_cursors, mode="clip")
            is_aligned = has_pivot & (items[starts] == pivots)

            scores = np.add.reduceat(
                self._impacts[positions] * (items == np.repeat(pivots, lengths)), starts
            )
            hits = is_aligned & (scores >= threshold - _SCORE_TOLERANCE)
            yield lanes[starts][hits], pivots[hits], scores[hits]

            targets = np.repeat(pivots + is_aligned, lengths)
            is_active = np.repeat(has_pivot, lengths)
            to_advance = np.flatnonzero(is_active & (items < targets))
            target_keys = (
                self._keys[positions[to_advance]] + (targets - items)[to_advance]
            )
            positions[to_advance] = np.searchsorted(self._keys, target_keys)
            is_active &= positions < self._posting_offsets[entries + 1]
            lanes = lanes[is_active]
            entries = entries[is_active]
            positions = positions[is_active]
