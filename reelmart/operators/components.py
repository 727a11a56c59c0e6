"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even on long chains, and never collects a node's neighbours into one
row. After every step each task also applies local path compression, which saves most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import lookup_join
from reelmart.session import cut_lineage, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(
    input_edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    ``input_edges`` has the non-null integer columns ``node`` and ``other``. Nodes with different
    values in the non-null ``scope`` columns are treated as distinct.
    """
    edges = _compact_and_checkpoint(input_edges, scope)
    while not _is_star_forest(edges, scope):
        edges = _compact_and_checkpoint(_large_star(edges, scope), scope)
        edges = _compact_and_checkpoint(_small_star(edges, scope), scope)
    return edges.withColumnRenamed("other", "root")


def _compact_and_checkpoint(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Orient edges from high to low, compress paths and checkpoint, preserving connectivity."""
    oriented = edges.filter(F.col("node") != F.col("other")).select(
        *scope,
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    compressed = oriented.distinct().mapInPandas(
        partial(_compress_paths, scope=scope), oriented.schema
    )
    return cut_lineage(compressed)


def _compress_paths(
    batches: Iterator[pd.DataFrame], scope: Sequence[str]
) -> Iterator[pd.DataFrame]:
    """Connect each node directly to the minimum node reachable within its chunk of batches."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        for scope_values, group in (
            edges.groupby(list(scope)) if scope else [((), edges)]
        ):
            nodes, roots = build_star_edges(
                group["node"].to_numpy(), group["other"].to_numpy()
            )
            stars = {
                **dict(zip(scope, scope_values, strict=True)),
                "node": nodes,
                "other": roots,
            }
            yield pd.DataFrame(stars)


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges from ``src`` to ``dst`` to one edge from each non-root node to its root."""
    nodes, endpoints = np.unique(np.r_[src, dst], return_inverse=True)
    roots = nodes[_find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each node in ``range(n_nodes)``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return root


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.unionByName(
        edges.select(*scope, F.col("other").alias("node"), F.col("node").alias("other"))
    )


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges, scope)
        .groupBy(*scope, "node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
        .filter((F.col("degree") > 1) & (F.col("lowest") < F.col("node")))
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of its node and that node's neighbours."""
    keys = [*scope, "node"]
    min_by_node = edges.groupBy(*keys).agg(
        F.least(F.min("other"), F.col("node")).alias("lowest")
    )
    return lookup_join(edges, min_by_node, keys)


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges, scope), scope)
        .filter(F.col("other") > F.col("node"))
        .select(*scope, F.col("other").alias("node"), F.col("lowest").alias("other"))
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges, scope).select(
        *scope, new_src.alias("node"), F.col("lowest").alias("other")
    )
