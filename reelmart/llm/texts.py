"""Helpers for processing whole texts within a task as size-bounded shards of contiguous bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.llm.arrays import mix_hash64
from reelmart.llm.columns import encode_utf8

SHARD_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


_WORD_PUNCT_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"\S")


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a shard. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


@dataclass(frozen=True)
class TextShard:
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> TextShard:
        """Build a shard by concatenating ``texts``."""
        texts = list(texts)
        return cls(b"".join(texts), np.cumsum([0, *map(len, texts)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def words(self, class_table: bytes) -> WordSpans:
        """Tokenize into maximal runs of one nonzero class from :func:`build_byte_class_table`."""
        class_ids = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        in_word = class_ids != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashed_words(self, bits: int) -> tuple[WordSpans, np.ndarray]:
        """Return the spans of words and punctuation runs, and a hash below ``2**bits`` for each.

        The hash covers the token's length and its first and last eight bytes.
        """
        words = self.words(_WORD_PUNCT_CLASSES)
        octets = self.octets()
        lengths = words.ends - words.starts
        capped_lengths = np.minimum(lengths, 8)
        prefixes = octets[words.starts] & _LOW_BYTE_MASKS[capped_lengths]
        suffixes = octets[words.ends - capped_lengths] & _LOW_BYTE_MASKS[capped_lengths]
        hashes = mix_hash64(mix_hash64(prefixes + lengths.astype(np.uint64)) ^ suffixes)
        return words, (hashes >> np.uint64(64 - bits)).astype(np.int64)


def iter_shards(column: pa.Array, max_bytes: int = SHARD_BYTES) -> Iterator[TextShard]:
    """Split a non-null binary column into ordered shards of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(column).to_numpy()
    shard_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist(), len(column)]
    return (
        TextShard.of(column[start:end].to_pylist())
        for start, end in pairwise(boundaries)
    )


def map_shards(
    shard_fn: Callable[[TextShard], pa.Array],
    text_column: str,
    return_type: str,
    max_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``shard_fn`` to each shard of a text column in an Arrow UDF of ``return_type``."""

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shard_fn(shard) for shard in iter_shards(column, max_bytes)]
        )

    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        encode_utf8(text_column)
    )
