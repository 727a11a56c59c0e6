"""Flat token arrays for vectorized processing of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Knuth's multiplicative hash: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


class TokenBags(NamedTuple):
    """Token ids for a batch of ``n_rows`` rows, where ``tokens[i]`` belongs to row ``rows[i]``."""

    rows: np.ndarray
    tokens: np.ndarray
    n_rows: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each row and class by summing ``weights[class, token]`` over the row's tokens."""
        sums = [
            np.bincount(self.rows, token_weights[self.tokens], self.n_rows)
            for token_weights in weights
        ]
        return np.stack(sums, axis=1, dtype=float)


def hash_char_ngrams(
    texts: pa.StringArray, bits: int, max_n: int = 3
) -> Iterator[TokenBags]:
    """Yield each character's hashed script, then hashed n-grams of 1 to ``max_n`` characters."""
    texts = texts.fill_null("")
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    row_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    # Approximate each character's Unicode script by its block of 128 code points.
    yield TokenBags(
        row_ids, ~(code_points >> 7) * _HASH_MULTIPLIER >> (32 - bits), len(texts)
    )
    hashes = np.zeros_like(code_points)
    for offset in range(max_n):
        last_chars = code_points[offset:]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        same_row = row_ids[: len(last_chars)] == row_ids[offset:]
        yield TokenBags(
            row_ids[offset:][same_row], hashes[same_row] >> (32 - bits), len(texts)
        )


def counts_to_record_batch(counts: np.ndarray, names: Sequence[str]) -> pa.RecordBatch:
    """Convert nonzero counts to a record batch of index columns followed by a count column."""
    indices = np.nonzero(counts)
    return pa.record_batch([*indices, counts[indices]], names=list(names))
