"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word ids.

All methods are vectorized: they take arrays and process a batch of queries at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_RATE = 16


class _RankBitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(16 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, with all of a level's zero nodes before its one nodes.

    Levels split on symbol bits from least to most significant, so the leaves are in symbol order.
    Following a position down to its leaf therefore gives the symbol's rank at that position plus
    the count of all smaller symbols. This is the LF-mapping used by both search and locate.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << bit != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each symbol's occurrences before the given position, plus all smaller symbols.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.at(positions) if symbols is None else symbols & 1 << bit != 0
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """A phrase search index over positive symbols that does not store the original sequence.

    It holds the Burrows-Wheeler transform in a wavelet tree, and samples the suffix array at every
    ``SAMPLE_RATE``-th text position. A *row* is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = _build_suffix_array(terminated)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._n_rows = len(terminated)
        self._transform = WaveletTree(terminated[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the start and exclusive end rows of the phrases ``symbols[end - length:end]``.

        Uses backward search, stopping early for a phrase once its row range is empty.
        """
        rows = np.repeat([[0], [self._n_rows]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            rows[:, active] = self._transform.rank(
                rows[:, active], symbols[ends[active] - step]
            )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF-mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.rank(rows[~is_sampled])
        return positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling over tied suffixes. Only the last symbol may be 0."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 8)
    depth = 63 // bits
    padded = np.append(symbols, np.zeros(depth, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys = keys << bits | padded[shift : shift + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_first = np.r_[True, keys[1:] != keys[:-1]]
        order[rows], ranks[suffixes] = suffixes, np.maximum.accumulate(rows * is_first)
        tied = np.flatnonzero(~(is_first & np.r_[is_first[1:], True]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return order
