"""A hierarchical index for Hamming-distance search over bit patterns in Gray order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent patterns in Gray order share many bits. A parent node stores the bits
common to its children, which store only the remaining bits. A search accumulates the Hamming
distance as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import expand_ranges

_QUERY_BATCH_SIZE = 512


def gray_rank(patterns: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit pattern in the reflected binary Gray code."""
    ranks = patterns.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


@dataclass(frozen=True)
class _Level:
    """Nodes in Gray order. Parent ``i`` has ``sizes[i]`` children, starting at ``firsts[i]``."""

    firsts: np.ndarray
    sizes: np.ndarray
    patterns: np.ndarray
    own_bits: np.ndarray
    lowest_ranks: np.ndarray


class GrayIndex:
    """An index over distinct entries, each a range of Gray ranks with a common bit prefix.

    ``ranks`` holds the lowest rank of each entry, in ascending order, and ``masks`` its fixed bits.
    If ``masks`` is omitted, each entry is a single full pattern.
    """

    def __init__(self, ranks: np.ndarray, masks: np.ndarray | None = None) -> None:
        self.ranks = ranks
        self.patterns = patterns = ranks ^ ranks >> np.uint64(1)
        masks = ~np.zeros_like(ranks) if masks is None else masks
        gaps = ranks[1:] ^ ranks[:-1]
        self._levels: list[_Level] = []
        while len(patterns) > 1:
            # Split groups where an adjacent pair differs at a higher bit than the pairs around it.
            ends = 1 + np.flatnonzero(
                (gaps[1:-1] > gaps[:-2]) & (gaps[1:-1] > gaps[2:])
            )
            starts = np.r_[0, ends + 1]
            sizes = np.diff(starts, append=len(patterns))
            common_ones = np.bitwise_and.reduceat(patterns & masks, starts)
            common_masks = common_ones | np.bitwise_and.reduceat(
                ~patterns & masks, starts
            )
            residual_masks = masks & ~np.repeat(common_masks, sizes)
            self._levels.append(_Level(starts, sizes, patterns, residual_masks, ranks))
            patterns = common_ones
            masks = common_masks
            ranks = ranks[starts]
            gaps = gaps[ends]
        self._levels.append(
            _Level(np.array([0]), np.array([len(ranks)]), patterns, masks, ranks)
        )

    def search(
        self, queries: np.ndarray, distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of queries and the indices of entries within Hamming ``distance`` of them.

        Entries that come after a query in Gray order are skipped, so that a self-join over all
        patterns yields each pair once.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            ranks = gray_rank(batch)
            query_indices = np.arange(len(batch))
            nodes = np.zeros(len(batch), np.int64)
            distances = np.zeros(len(batch), np.uint8)
            for level in reversed(self._levels):
                parents, nodes = expand_ranges(level.firsts[nodes], level.sizes[nodes])
                query_indices = query_indices[parents]
                diff_bits = (
                    batch[query_indices] ^ level.patterns[nodes]
                ) & level.own_bits[nodes]
                distances = distances[parents] + np.bitwise_count(diff_bits)
                is_candidate = (distances <= distance) & (
                    level.lowest_ranks[nodes] <= ranks[query_indices]
                )
                candidates = np.flatnonzero(is_candidate)
                query_indices = query_indices[candidates]
                nodes = nodes[candidates]
                distances = distances[candidates]
            yield batch[query_indices], nodes
