"""Canonical length-limited Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from setsearch.llm.arrays import lengths_to_offsets, run_offsets

# A codeword must fit in the 32-bit window starting at its first byte, and the lookup table has one entry per prefix.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal codeword lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Symbols with a zero count get length 0. If only one symbol occurs, it gets length 1. When counts are tied, the lower
    symbol gets the longer codeword.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(symbols)} symbols in codewords of up to {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.int64)

    levels, weights = [], leaves[:0]
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        weights = weights[order]

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[symbols[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codewords are ordered by length, then symbol; bits are MSB first."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._in_order = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        padding_bits = self._longest - lengths[self._in_order].astype(np.int64)
        self._prefix_counts = 1 << padding_bits
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        first_prefixes = lengths_to_offsets(self._prefix_counts)[:-1].astype(np.uint64)
        self._left_aligned[self._in_order] = first_prefixes << np.uint64(
            64 - self._longest
        )

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the bit-packed codewords and the starting bit offset of each block of ``block_size`` symbols."""
        lengths = self._lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no codeword")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        codewords = self._left_aligned[symbols]
        word_indices = starts >> 6
        shifts = (starts & 63).astype(np.uint64)
        runs = run_offsets(word_indices)
        first, last = runs[:-1], runs[1:] - 1
        words = np.zeros(len(first) + 1, np.uint64)
        words[:-1] = np.bitwise_or.reduceat(codewords >> shifts, first)
        # The last codeword that starts in a 64-bit word may overflow into the next word.
        words[1:] |= codewords[last] << np.uint64(1) << (np.uint64(63) - shifts[last])
        return (
            words.astype(">u8").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols from each bit offset in ``checkpoints``. Symbols past the end are arbitrary.

        Decoding is vectorized across blocks, with one table lookup per block at each step.
        """
        padded = payload + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = checkpoints.astype(np.int64)
        mask = (1 << self._longest) - 1
        entries = np.empty((block_size, len(positions)), np.uint32)
        for step in range(block_size):
            prefixes = windows.take(positions >> 3, mode="clip") >> (
                32 - self._longest - (positions & 7)
            )
            entries[step] = self._table[prefixes & mask]
            positions += entries[step] & 31
        return (entries.T >> 5).ravel()

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit prefix to ``symbol << 5 | length`` for its first codeword."""
        table = np.zeros(1 << self._longest, np.uint32)
        entries = np.repeat(
            self._in_order << 5 | self._lengths[self._in_order], self._prefix_counts
        )
        table[: len(entries)] = entries
        return table
