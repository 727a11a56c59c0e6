"""Tests for the generic operators: parity with plain Python and partition balance under skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.operators.components import connected_components
from reelmart.operators.neighbours import find_nearest_sets
from reelmart.operators.ordering import middle_values, number_rows, range_sort
from reelmart.operators.skew import lookup_join, apply_per_key
from reelmart.session import broadcast_if_small, create_local_df
from tests.comparing import max_partition_share, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def grouped_values() -> list[tuple]:
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["", None, "cold"]
    rows = [
        (rng.choice(groups), rng.choice([5, 5, rng.randrange(99)])) for _ in range(600)
    ]
    return [*rows, ("single", 1), ("pair", 1), ("pair", 4)]


def group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


def test_row_numbers_are_consecutive_across_partitions(spark, grouped_values):
    df = create_local_df(spark, grouped_values, "g string, v int")
    numbered_df = number_rows(df, ["g"], [F.desc("v")], "n", ties=True)
    assert Counter(map(tuple, numbered_df.collect())) == Counter(
        (group, value, row_number)
        for group, values in group_rows(grouped_values).items()
        for row_number, value in enumerate(sorted(values, reverse=True), start=1)
    )


def test_middle_values_returns_low_and_high_medians(spark, grouped_values):
    histogram_df = (
        create_local_df(spark, grouped_values, "g string, v int")
        .groupBy("g", "v")
        .count()
    )
    assert set(middle_values(histogram_df, ["g"], "v", "count").collect()) == {
        (group, statistics.median_low(values), statistics.median_high(values))
        for group, values in group_rows(grouped_values).items()
    }


def test_range_sort_spreads_identical_rows_across_partitions(spark):
    df = spark.range(8000).selectExpr("IF(id % 2 = 0, 7, id) AS v")
    assert max_partition_share(range_sort(df, ["v"], ties=True)) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("max_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_lookup_join_matches_standard_join(spark, grouped_values, how, max_bytes):
    df = create_local_df(spark, grouped_values, "g string, v int")
    lookup_df = create_local_df(
        spark, [("hot", 1), ("pair", 2), (None, 3), ("x", 4)], "g string, w int"
    )
    joined_df = lookup_join(
        df, lookup_df, ["g"], how, hot_key_rows=20, max_broadcast_bytes=max_bytes
    )
    assert ("_salt" in get_physical_plan(joined_df)) == (max_bytes == 0)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, ["g"], how).collect()
    )


def test_salted_join_splits_a_hot_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(16_000, numPartitions=32).select(key.alias("id"))
    lookup_df = spark.range(16_000).withColumn("w", F.lit(1))
    assert max_partition_share(skewed_df.join(lookup_df, "id")) > 0.5
    salted_df = lookup_join(
        skewed_df, lookup_df, ["id"], hot_key_rows=100, max_broadcast_bytes=0
    )
    assert max_partition_share(salted_df) < 0.25


@pytest.mark.parametrize("hot_key_rows, n_shuffles", [(20, 3), (10_000, 1)])
def test_only_hot_keys_incur_extra_shuffles(
    spark, grouped_values, hot_key_rows, n_shuffles
):
    def count_distinct_values(df):
        return df.groupBy("g").agg(F.count_distinct("v"))

    df = create_local_df(spark, grouped_values, "g string, v int")
    result_df = apply_per_key(
        df, ["g"], count_distinct_values, hot_key_rows=hot_key_rows
    )
    assert get_physical_plan(result_df).count("hashpartitioning") == n_shuffles
    assert Counter(result_df.collect()) == Counter(count_distinct_values(df).collect())


@pytest.mark.parametrize("n_rows, n_chars", [(2000, 1000), (8000, 1000), (2000, 4000)])
def test_partition_size_stays_bounded_as_row_count_or_width_grows(
    spark, n_rows, n_chars
):
    input_df = spark.range(n_rows).withColumn("text", F.lit("x" * n_chars))
    result_df = apply_per_key(input_df, ["id"], lambda df: df, task_bytes=200_000)
    assert max_partition_share(result_df) * n_rows * n_chars < 2 * 200_000


@pytest.mark.parametrize("values", [[], [(None, None), (None, None), ("", 1)]])
def test_apply_per_key_preserves_rows_of_table_too_small_to_sample(spark, values):
    input_df = create_local_df(spark, values, "g string, v int")
    for source_df in (input_df, input_df.repartition("v")):
        result_df = apply_per_key(source_df, ["g"], lambda df: df, task_bytes=200_000)
        assert Counter(map(tuple, result_df.collect())) == Counter(values)


def test_broadcasts_only_tables_within_size_threshold(spark):
    def get_join_plan(text: str) -> str:
        df = spark.range(10).withColumn("text", F.lit(text))
        return get_physical_plan(
            spark.range(99).join(broadcast_if_small(df, max_bytes=1000), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "Broadcast" not in get_join_plan("long" * 25)


def test_connected_components_on_long_random_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [("a", src, dst) for src, dst in zip(chain, chain[1:], strict=False)]
    edges += [("a", 500, leaf) for leaf in range(200, 260)]
    edges += [("b", 5, 9), ("b", 9, 5), ("b", 3, 3)]
    components_df = connected_components(
        create_local_df(spark, edges, "s string, node int, other int"), ["s"]
    )
    expected = [("a", node, 0) for node in range(1, 100)]
    expected += [("a", node, 200) for node in [*range(201, 260), 500]]
    assert sorted(components_df.collect()) == [*expected, ("b", 9, 5)]


def test_many_identical_sets_each_get_k_neighbours(spark):
    sets_df = spark.range(2000).withColumn("members", F.lit(["même", "texte"]))
    neighbours_df = find_nearest_sets(sets_df, [], k=5).filter(
        "similarity = 1 AND id <> similar_id"
    )
    assert neighbours_df.select("id", "similar_id").distinct().count() == 5 * 2000


def test_nearest_sets_are_exact_when_search_covers_all_candidates(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(3)
    sets_by_id = {id: set(rng.sample(range(30), rng.randrange(6))) for id in range(40)}
    rows = [(id % 2, id, sorted(sets_by_id[id])) for id in sets_by_id]
    sets_df = create_local_df(spark, rows, "half int, id int, members array<int>")
    actual = group_rows(
        find_nearest_sets(sets_df, ["half"], k=3, reach=20)[
            "id", "similarity"
        ].collect()
    )
    for id, query in sets_by_id.items():
        candidates = (
            sets_by_id[other_id] for other_id in range(id % 2, 40, 2) if other_id != id
        )
        exact = sorted(
            len(query & other) / len(query | other)
            for other in candidates
            if query & other
        )
        assert sorted(actual[id]) == exact[-3:]


def generate_synthetic_sets(n_sets: int) -> list[set[int]]:
    """Generate sets that mimic overviews by mixing common, topic-specific and rare tokens."""
    rng = random.Random(n_sets)
    return [
        {
            *rng.sample(range(12), 3),
            *rng.sample(range(100 * (1 + n % 20), 100 * (1 + n % 20) + 25), 7),
            *rng.sample(range(10_000, 60_000), 2),
        }
        for n in range(n_sets)
    ]


def run_nearest_sets(spark, token_sets: list[set[int]]):
    rows = [(id, sorted(tokens)) for id, tokens in enumerate(token_sets)]
    return find_nearest_sets(
        create_local_df(spark, rows, "id int, members array<int>"), [], k=5
    )


def test_nearest_sets_are_independent_of_partition_count(spark, setting):
    token_sets = generate_synthetic_sets(9000)
    results = []
    for n_partitions in ("2", "8", "8", "64"):
        setting("spark.sql.shuffle.partitions", n_partitions)
        results.append(sorted(run_nearest_sets(spark, token_sets).collect()))
    assert len(results[0]) == 5 * 9000 and results == results[:1] * 4


def test_nearest_sets_approximate_exact_search_on_large_input(spark):
    token_sets = generate_synthetic_sets(50_000)
    [actual_sum] = (
        run_nearest_sets(spark, token_sets)
        .filter("id % 1001 = 0")
        .agg(F.sum("similarity"))
        .first()
    )
    exact_sum = 0.0
    for query in token_sets[::1001]:
        exact_sum += sum(
            sorted(len(query & other) / len(query | other) for other in token_sets)[
                -6:-1
            ]
        )
    assert actual_sum > 0.85 * exact_sum
