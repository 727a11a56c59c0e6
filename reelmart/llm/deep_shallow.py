"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm", 2004).

Multikey quicksort orders most suffixes by their first few bytes. Groups that remain tied share a
long prefix, which quicksort would scan repeatedly. They are sorted with a blind trie instead,
which needs only one full comparison per suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import expand_ranges

# A quicksort key packs seven 9-bit symbols: the byte value plus one, or 0 past the string's end.
_KEY_SYMBOLS = 7
_SHALLOW_KEYS = 3
SHALLOW_DEPTH = _KEY_SYMBOLS * _SHALLOW_KEYS


def sort_suffixes(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``text[starts[i]:ends[i]]``.

    Return their indices in sorted order and the longest common prefix (LCP) array, which holds the
    length of the prefix that each string shares with its predecessor in that order.
    """
    positions = starts[:, None] + np.arange(SHALLOW_DEPTH)
    padded = np.frombuffer(text + bytes(SHALLOW_DEPTH), np.uint8)
    prefixes = np.where(
        positions < ends[:, None], padded[positions].astype(np.int64) + 1, 0
    )
    keys = (
        prefixes.reshape(-1, _SHALLOW_KEYS, _KEY_SYMBOLS)
        @ 512 ** np.arange(_KEY_SYMBOLS)[::-1]
    )
    order, tied_groups = _multikey_quicksort(keys)

    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = (prefixes[order[1:]] != prefixes[order[:-1]]).argmax(axis=1)
    for group in tied_groups:
        trie = _BlindTrie()
        for index in order[group].tolist():
            trie.insert(text[starts[index] : ends[index]], index)
        order[group], lcp[group] = zip(*trie.in_order(lcp[group.start]), strict=True)
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the sort order of the rows of ``keys``, and the slices of it that hold equal rows.

    Each pass applies a three-way partition to all active groups at once. Rows equal to the pivot
    advance to their next key.
    """
    rng = np.random.default_rng(0)
    order, tied_groups = np.arange(len(keys)), []
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        groups, positions = expand_ranges(starts, sizes)
        pivots = keys[order[starts + rng.integers(sizes)], depths]
        rows = order[positions]
        partition_ids = (
            3 * groups + 1 + np.sign(keys[rows, depths[groups]] - pivots[groups])
        )
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        tied = (sizes > 1) & (depths == keys.shape[1])
        tied_groups += map(
            slice, starts[tied].tolist(), (starts + sizes)[tied].tolist()
        )
    return order, tied_groups


@dataclass(slots=True)
class _TrieLeaf:
    string: bytes
    indexes: list[int]


@dataclass(slots=True)
class _TrieBranch:
    """An internal node whose strings share their first ``depth`` bytes.

    Children are keyed by the next byte; a string that ends at ``depth`` has the empty key.
    """

    depth: int
    children: dict[bytes, _TrieBranch | _TrieLeaf]

    def key(self, string: bytes) -> bytes:
        return string[self.depth : self.depth + 1]


class _BlindTrie:
    """A compacted trie whose internal nodes store only the branching depths and bytes."""

    def __init__(self) -> None:
        self._root = _TrieBranch(0, {})

    def insert(self, string: bytes, index: int) -> None:
        """Insert a string by descending to a leaf and branching at the first mismatch with it."""
        path, node = [], self._root
        while isinstance(node, _TrieBranch) and node.children:
            path.append(node)
            node = node.children.get(node.key(string)) or next(
                iter(node.children.values())
            )
        if not path:
            self._root.children[string[:1]] = _TrieLeaf(string, [index])
        elif node.string == string:
            node.indexes.append(index)
        else:
            depth = _common_prefix_length(string, node.string)
            branch = next(branch for branch in reversed(path) if branch.depth <= depth)
            if branch.depth < depth:
                parent, branch = branch, _TrieBranch(depth, {})
                branch.children[branch.key(node.string)] = parent.children[
                    parent.key(string)
                ]
                parent.children[parent.key(string)] = branch
            branch.children[branch.key(string)] = _TrieLeaf(string, [index])

    def in_order(self, first_lcp: int) -> Iterator[tuple[int, int]]:
        """Yield each string's index in sorted order, and its LCP length with the previous one."""
        stack = [(self._root, first_lcp)]
        while stack:
            node, lcp = stack.pop()
            if isinstance(node, _TrieLeaf):
                yield node.indexes[0], lcp
                yield from ((index, len(node.string)) for index in node.indexes[1:])
            else:
                *other_keys, first_key = sorted(node.children, reverse=True)
                stack += [(node.children[key], node.depth) for key in other_keys]
                stack.append((node.children[first_key], lcp))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8
