"""Near-duplicate detection with SimHash (Charikar, 2002) and a distributed Gray-order index.

Distinct fingerprints are range-partitioned in Gray order into *cells* of roughly equal size. An
index over the cells routes each fingerprint to its home cell and to the few others that could
contain a neighbour. Each task then indexes and searches one cell at a time. The search is exact,
and any number of duplicate texts is processed as a single fingerprint throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import lists
from reelmart.llm.columns import row_key, deterministic_uniform
from reelmart.llm.gray_index import GrayIndex, gray_rank
from reelmart.llm.texts import TextShard, map_shards
from reelmart.operators.components import connected_components, build_star_edges
from reelmart.operators.rows import first_per_key, unused_column_name
from reelmart.operators.skew import HotKeys, lookup_join
from reelmart.session import checkpoint_with_metric, cut_lineage, store, get_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CELL_SIZE = 2**15

# Cell boundaries are estimated from this many sampled fingerprints per full cell. Once the sample
# reaches its size limit, the cells grow instead. Boundaries never affect the result.
_SAMPLES_PER_CELL = 32
_MAX_SAMPLES = 2**21


def simhash(text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half the shingles, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have the fingerprint 0.
    """

    def compute_fingerprints(texts: TextShard) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, content in enumerate(texts):
            words = content.lower().split()
            shifted_words = (
                words[shift:] for shift in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted_words, strict=False))
            digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
            hashes = np.fromiter(digests, np.uint64)
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return map_shards(compute_fingerprints, text_column, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the lowest id in its group.

    Groups are the connected components formed by linking fingerprints within a Hamming distance
    of ``max_distance``. Texts are never truncated. Null and empty texts share one group.
    Duplicate rows are preserved. Rows that share an id are each grouped by their own text, and a
    group with only null ids has a null ``component_id``.
    """
    return _assign_group_representatives(
        docs, shingle_words, max_distance, text_column, id_column
    ).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep exactly one unchanged row from each group found by :func:`near_duplicate_groups`.

    The row with the lowest id is kept, with nulls last and ties broken by row hash. Heavily
    duplicated rows are deduplicated before the shuffle to avoid skew.
    """
    key_column = unused_column_name(docs)
    assigned = _assign_group_representatives(
        docs, shingle_words, max_distance, text_column, id_column
    )
    representatives = assigned.filter(F.col("key") == F.col("keeper")).select(
        F.col("key").alias(key_column)
    )
    keyed_docs = docs.withColumn(key_column, row_key(docs, id_column))
    # Deduplicating before the join adds a sort of all texts, which only pays off with hot keys.
    if HotKeys(assigned, ["key"]):
        return (
            first_per_key(keyed_docs, [key_column], [key_column])
            .join(representatives.distinct(), key_column)
            .drop(key_column)
        )
    return first_per_key(
        keyed_docs.join(representatives, key_column, "left_semi"),
        [key_column],
        [key_column],
    ).drop(key_column)


def link_fingerprints(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``node, other`` edges connecting all ``fingerprint`` values within ``max_distance``.

    The fingerprints must be distinct. Each task reduces its matching pairs to star graphs, so
    dense groups produce few edges.
    """
    n_cells = n_fingerprints / cell_size
    sample_fraction = min(n_cells * _SAMPLES_PER_CELL, _MAX_SAMPLES) / max(
        n_fingerprints, 1
    )
    values = fingerprints.select("fingerprint")
    sample = (
        values.filter(deterministic_uniform("fingerprint") < sample_fraction)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    cells = _partition_gray_ranks(np.sort(gray_rank(sample.view(np.uint64))))

    route_fn = partial(_route_to_cells, cells=cells, distance=max_distance)
    return (
        values.mapInArrow(
            route_fn, "cell long, visiting boolean, fingerprints array<long>"
        )
        .repartition(get_parallelism(values.sparkSession), "cell")
        .sortWithinPartitions("cell", "visiting")
        .mapInArrow(
            partial(_search_cells, distance=max_distance), "node long, other long"
        )
    )


def _assign_group_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    text_column: str,
    id_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``keeper``)."""
    key = row_key(docs, id_column)
    fingerprint = simhash(text_column, shingle_words)
    fingerprints = store(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint")), "fingerprints"
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    distinct_fingerprints, n_distinct = checkpoint_with_metric(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        ),
        F.count("*"),
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, n_distinct, max_distance)
    )
    with_roots = cut_lineage(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representative_key = F.min("first")["key"].alias("keeper")
    groups = with_roots.groupBy("root").agg(representative_key, F.sum("n").alias("n"))
    duplicate_groups = groups.filter(F.col("n") > 1).select("root", "keeper")
    representatives = lookup_join(with_roots, duplicate_groups, ["root"]).select(
        "fingerprint", "keeper"
    )
    assigned = lookup_join(fingerprints, representatives, ["fingerprint"], "left")
    return assigned.withColumn("keeper", F.coalesce("keeper", "key"))


def _partition_gray_ranks(sampled_ranks: np.ndarray) -> GrayIndex:
    """Bisect the Gray rank range until each cell has at most ``_SAMPLES_PER_CELL`` samples."""
    cells, stack = [], [(0, 64, sampled_ranks)]
    while stack:
        lower_bound, free_bits, ranks = stack.pop()
        if len(ranks) <= _SAMPLES_PER_CELL:
            cells.append((lower_bound, 2**64 - 2**free_bits))
        else:
            midpoint = lower_bound + 2 ** (free_bits - 1)
            lower_ranks, upper_ranks = np.split(
                ranks, [np.searchsorted(ranks, np.uint64(midpoint))]
            )
            stack += [
                (midpoint, free_bits - 1, upper_ranks),
                (lower_bound, free_bits - 1, lower_ranks),
            ]
    return GrayIndex(*np.array(cells, np.uint64).T)


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], cells: GrayIndex, distance: int
) -> Iterator[pa.RecordBatch]:
    """Group each batch by target cell, separating home fingerprints from ``visiting`` probes."""
    for batch in batches:
        matches = cells.search(
            batch["fingerprint"].to_numpy().view(np.uint64), distance
        )
        values, target_cells = map(np.concatenate, zip(*matches, strict=True))
        home_cells = np.searchsorted(cells.ranks, gray_rank(values), side="right") - 1
        group_keys, group_indices = np.unique(
            2 * target_cells + (target_cells != home_cells), return_inverse=True
        )
        order = np.argsort(group_indices)
        grouped = lists(
            values[order].view(np.int64), group_indices[order], len(group_keys)
        )
        yield pa.record_batch(
            {
                "cell": group_keys // 2,
                "visiting": group_keys % 2 == 1,
                "fingerprints": grouped,
            }
        )


def _search_cells(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Index and self-join each cell's home fingerprints, which arrive first, then stream probes."""
    indexed_cell, index = None, None
    for (cell, is_probe), group in groupby(
        _iter_fingerprint_groups(batches), itemgetter(0)
    ):
        chunks = (values for _, values in group)
        if not is_probe:
            indexed_cell = cell
            index = GrayIndex(np.sort(gray_rank(np.concatenate(list(chunks)))))
            chunks = [index.patterns]
        for queries in chunks if cell == indexed_cell else ():
            for values, match_indices in index.search(queries, distance):
                endpoints = build_star_edges(
                    values.view(np.int64), index.patterns[match_indices].view(np.int64)
                )
                yield pa.record_batch(list(endpoints), ["node", "other"])


def _iter_fingerprint_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Yield the key and fingerprints of each run of rows with the same ``(cell, visiting)``."""
    for batch in batches:
        start = 0
        group_keys = zip(
            batch["cell"].to_pylist(), batch["visiting"].to_pylist(), strict=True
        )
        for group_key, group in groupby(group_keys):
            end = start + sum(1 for _ in group)
            yield group_key, batch["fingerprints"][start:end].flatten().to_numpy().view(
                np.uint64
            )
            start = end
