"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# 2**64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_TABLE_BLOCKS = 256


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers; the high bits are the best mixed."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges: for each, the index of its range and the number itself."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - (np.cumsum(sizes) - sizes))[owners],
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(
    values: np.ndarray | pa.Array, owners: np.ndarray, n_rows: int
) -> pa.ListArray:
    """A list of values for each row; ``owners`` gives each value's row, in ascending order."""
    offsets = np.searchsorted(owners, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def tally(
    rows: DataFrame,
    shape: tuple[int, ...],
    add: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """A table of counts of a fixed ``shape``, to which ``add`` has added every batch of ``rows``.

    Each task fills its own table. The tables are summed block by block behind a shuffle, so only
    one table's worth of numbers is collected, however many tasks there are.
    """

    def as_batch(block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": [block], "counts": [counts.tobytes()]})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.int64)
        for batch in batches:
            add(table, batch)
        for block, counts in enumerate(np.array_split(table.ravel(), _TABLE_BLOCKS)):
            if counts.any():
                yield as_batch(block, counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(
                batch["block"].to_pylist(), batch["counts"], strict=True
            ):
                sums[block] = sums.get(block, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        yield from (as_batch(*item) for item in sums.items())

    schema = "block long, counts binary"
    summed = (
        rows.mapInArrow(fill, schema).repartition("block").mapInArrow(merge, schema)
    )
    total = np.zeros(shape, np.int64)
    blocks = np.array_split(total.ravel(), _TABLE_BLOCKS)
    for block, counts in summed.collect():
        blocks[block] += np.frombuffer(counts, np.int64)
    return total
