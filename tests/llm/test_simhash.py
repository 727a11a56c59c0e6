"""Test SimHash fingerprints, the Gray-order index and clustering against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from reelmart.llm.gray_index import GrayIndex, gray_rank
from reelmart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from reelmart.session import create_local_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_pairs_within_hamming_distance(
    values: list[int], distance: int
) -> list[tuple[int, int]]:
    array = np.array(values, np.uint64)
    return array[
        np.argwhere(np.bitwise_count(array[:, None] ^ array) <= distance)
    ].tolist()


def compute_reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    values = list({value for _, value in fingerprints})
    clusters = find_connected_components(
        values, find_pairs_within_hamming_distance(values, 2)
    )
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (n for n, value in with_ids if value in clusters[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def generate_clustered_fingerprints(n_values: int) -> list[int]:
    rng = random.Random(n_values)
    values = [0, 2**64 - 1]
    while len(set(values)) < n_values:
        flip_mask = sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values += [rng.getrandbits(64), rng.choice(values) ^ flip_mask]
    return sorted(set(values))[:n_values]


@pytest.mark.parametrize(
    ("n_values", "distance"), [(1, 2), (2, 2), (3, 0), (1500, 2), (1500, 4)]
)
def test_index_finds_each_pair_within_distance_once(n_values, distance):
    values = generate_clustered_fingerprints(n_values)
    index = GrayIndex(np.sort(gray_rank(np.array(values, np.uint64))))
    actual = [
        sorted(pair)
        for queries, entries in index.search(index.patterns, distance)
        for pair in zip(queries.tolist(), index.patterns[entries].tolist(), strict=True)
    ]
    assert sorted(actual) == sorted(
        [a, b]
        for a, b in find_pairs_within_hamming_distance(values, distance)
        if a <= b
    )


@pytest.mark.parametrize("cell_size", [40, 10_000])
def test_cell_partitioning_preserves_connected_components(spark, cell_size):
    values = sorted(
        {*generate_clustered_fingerprints(2500), *range(2**40, 2**40 + 1000)}
    )
    signed_rows = [
        [value] for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    fingerprints_df = create_local_df(spark, signed_rows, "fingerprint long")
    edges = link_fingerprints(fingerprints_df, len(values), 2, cell_size).collect()
    actual = find_connected_components(
        values, [(src % 2**64, dst % 2**64) for src, dst in edges]
    )
    assert set(actual.values()) == set(
        find_connected_components(
            values, find_pairs_within_hamming_distance(values, 2)
        ).values()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    original = generate_prose(0, 3000)
    near_duplicates = [(n, f"{original} {generate_prose(n, n)}") for n in range(1, 12)]
    duplicates = [
        (100 + n, generate_prose(100).upper() if n % 2 else generate_prose(100))
        for n in range(40)
    ]
    short_docs = [(50, "one"), (51, "ONE  two"), (52, "É a b"), (53, "é a b")]
    return [*near_duplicates, *duplicates, *short_docs, *edge_case_rows()]


def test_groups_match_brute_force(spark, rows):
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = compute_reference_clusters(rows)
    assert to_multiset(
        (n, value % 2**64, group) for n, value, group in actual
    ) == to_multiset(expected)
    assert len({value for _, value, group in expected if group == 1}) > 1


def test_drop_near_duplicates_keeps_lowest_id_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    min_ids = {
        group for _, _, group in compute_reference_clusters(rows) if group is not None
    }
    assert deduplicated_df.columns == docs.columns
    # Two distinct documents share ID 906, and two have null IDs.
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [n] for n in [*min_ids, 906, None, None]
    )
