"""Approximate nearest neighbours by Jaccard similarity, with work linear in the number of sets.

A set's signature is the sorted list of its member hashes. Two signatures share their first n
entries with a probability of about their similarity to the power of n, so sorting by signature
places similar sets close together. This is the sorted form of an LSH forest (Bawa et al., 2005).
It needs no all-pairs comparison within buckets, so a frequent member or many identical sets only
produce a longer run in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.ordering import number_rows
from reelmart.session import cut_lineage, register_pickle_by_value

register_pickle_by_value(__name__)

# Sorted sets are compared in blocks of this size to bound memory use per task.
_BLOCK_ROWS = 4000


def find_nearest_sets(
    sets: DataFrame, scope: Sequence[str], k: int, n_orderings: int = 5, reach: int = 40
) -> DataFrame:
    """For each ``id``, find up to ``k`` sets in its ``scope`` with the most similar ``members``.

    Each set is compared exactly with the ``reach`` sets on either side of it in each of
    ``n_orderings`` independent sort orders; increasing either improves recall. The result has
    ``similar_id``, its exact ``similarity`` and its rank as ``place``. Ties go to the lower id.
    The result does not depend on input order or on the number of partitions.
    """
    pair_schema = sets.selectExpr(
        *scope, "id", "id AS similar_id", "0D AS similarity"
    ).schema
    # A pair can appear in several orderings. Duplicates share a dense rank and are dropped last.
    rank_window = Window.partitionBy("id", *scope).orderBy(
        F.desc("similarity"), "similar_id"
    )
    # Each block overlaps the start of the next one, so no pair is lost at a block boundary.
    size = max(_BLOCK_ROWS, reach)
    block_ids = F.expr(
        f"sequence(greatest(number - {reach:d}, 0) div {size}, number div {size})"
    )
    return (
        _build_orderings(sets, scope, n_orderings)
        .withColumn("block", F.explode(block_ids))
        .groupBy("lane", "block")
        .applyInArrow(lambda block: _top_k_in_window(block, k, reach), pair_schema)
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= k)
        .select(*scope, "id", "place", "similar_id", "similarity")
        .distinct()
    )


def _build_orderings(
    sets: DataFrame, scope: Sequence[str], n_orderings: int
) -> DataFrame:
    """Return one row per set and ordering, with the sorted member hashes as ``signature``.

    ``lane`` identifies an (ordering, scope) combination and seeds its hashes. ``number`` is the
    set's row number within that lane, ordered by signature.
    """
    hashes = F.transform("members", lambda member: F.xxhash64(member)).alias("hashes")
    hashed_sets = cut_lineage(sets.select(*scope, "id", hashes))
    signature = F.sort_array(
        F.transform("hashes", lambda member: F.xxhash64("lane", member))
    )
    signatures = (
        hashed_sets.filter(F.size("hashes") > 0)
        .withColumn("ordering", F.explode(F.sequence(F.lit(1), F.lit(n_orderings))))
        .withColumn("lane", F.xxhash64("ordering", *scope))
        .withColumn("signature", signature)
        .drop("hashes", "ordering")
    )
    # Break ties differently in each lane, so identical sets get enough distinct candidates.
    return number_rows(
        signatures, ["lane"], ["signature", F.xxhash64("lane", "id")], "number"
    )


def _top_k_in_window(block: pa.Table, k: int, reach: int) -> pa.Table:
    """For each row, return the ``k`` most similar of the ``reach`` rows on either side of it."""
    block = block.sort_by("number")
    similarity = _window_similarities(block["signature"].combine_chunks(), reach)
    offsets = np.r_[-reach:0, 1 : reach + 1]
    candidates = (np.arange(len(block))[:, None] + offsets).clip(0, len(block) - 1)
    id_ranks = pc.rank(block["id"]).to_numpy()
    top_k = np.lexsort((id_ranks[candidates], -similarity))[:, :k]
    scores = np.take_along_axis(similarity, top_k, axis=1)
    rows, ranks = np.nonzero(scores)
    return (
        block.drop_columns(["signature", "lane", "number", "block"])
        .take(rows)
        .append_column(
            "similar_id", block["id"].take(candidates[rows, top_k[rows, ranks]])
        )
        .append_column("similarity", pa.array(scores[rows, ranks]))
    )


def _window_similarities(signatures: pa.ListArray, reach: int) -> np.ndarray:
    """Compute each row's Jaccard similarity to the ``reach`` rows before it, then after it."""
    sizes = signatures.value_lengths().to_numpy()
    n_rows = len(sizes)
    # Encode each (member, row) pair as one integer. Codes of the same member differ by their row
    # distance, while the stride keeps codes of different members more than `reach` apart.
    stride = n_rows + reach
    members = (
        signatures.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    codes = np.sort(members * stride + np.repeat(np.arange(n_rows), sizes))
    row_offsets = codes % stride * reach - 1
    overlaps = np.zeros(n_rows * reach, dtype=np.int64)
    for lag in range(1, reach + 1):
        gaps = codes[lag:] - codes[:-lag]
        overlaps += np.bincount(
            (row_offsets[:-lag] + gaps)[gaps <= reach], minlength=len(overlaps)
        )

    similarity = np.zeros((n_rows, 2 * reach))
    for gap, intersection in enumerate(overlaps.reshape(n_rows, reach).T, start=1):
        jaccard = intersection[:-gap] / (
            sizes[:-gap] + sizes[gap:] - intersection[:-gap]
        )
        similarity[:-gap, reach + gap - 1] = similarity[gap:, reach - gap] = jaccard
    return similarity
