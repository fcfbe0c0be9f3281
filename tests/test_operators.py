"""Tests for connected components, frequent pairs, k-means, quantiles and keyed operators against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, settings, collect_tuples
from treadline.operators.components import connected_components
from treadline.operators.cooccurrence import find_frequent_pairs
from treadline.operators.keyed import (
    latest_per_key,
    semi_join,
    filter_to_range_of,
    anti_join,
)
from treadline.operators.kmeans import cluster_rows
from treadline.operators.quantiles import add_cumulative_counts, histogram, percentile


def group_by_label(node_labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("one_task", ["true", "false"])
def test_connected_components_on_chain_star_and_random_graphs(spark, one_task):
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)] + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)]
    edges += [("loop", "loop"), (None, "alone"), ("", "é"), ("é", ""), ("", "é")]
    expected = []
    for a, b in edges:
        if None not in (a, b) and a != b:
            to_merge = [group for group in expected if a in group or b in group]
            expected = [group for group in expected if group not in to_merge] + [
                frozenset({a, b}.union(*to_merge))
            ]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": one_task}):
        actual = collect_tuples(
            connected_components(spark.createDataFrame(edges, "a string, b string"))
        )
    assert group_by_label(actual) == set(expected)
    assert len(actual) == sum(map(len, expected))


@pytest.mark.parametrize("block_size", [3, 64])
def test_frequent_pairs_with_large_baskets(spark, block_size):
    rng = random.Random(block_size)
    baskets = [rng.choices(range(40), k=rng.randint(1, 6)) for _ in range(200)]
    baskets += [list(range(150)), list(range(150)), list(range(100, 400)), [1000, 1001]]
    rows = [
        (f"b{basket_id}", f"i{item}")
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    itemsets = [sorted({f"i{item}" for item in items}) for items in baskets]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert_same_rows(
        find_frequent_pairs(
            spark.createDataFrame(rows, "basket string, item string"), block_size
        ),
        expected,
    )


def test_clustering_finds_well_separated_groups_of_any_size(spark):
    rng = random.Random(0)
    sizes = {(0, 0): 600, (10, 0): 300, (0, 10): 100, (60, 60): 2}
    rows = [
        (f"{x},{y}", rng.gauss(x, 0.3), rng.gauss(y, 0.3), 7.0)
        for (x, y), size in sizes.items()
        for _ in range(size)
    ]
    points = spark.createDataFrame(
        rows, "origin string, x double, y double, constant double"
    )
    assignments = set(
        collect_tuples(
            cluster_rows(points, ["x", "y", "constant"], 4).select("origin", "cluster")
        )
    )
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([5.0] * 9, 1), ([1.0, 2.0] * 9, 2), ([0.0] * 50 + [1e-6, 2e-6, 1000.0], 4)],
    ids=["one point", "two points", "close points"],
)
def test_no_empty_clusters_given_enough_distinct_points(spark, values, clusters):
    clustered = cluster_rows(
        spark.createDataFrame([(value,) for value in values], "x double"), ["x"], 4
    )
    assert {cluster for _, cluster in collect_tuples(clustered)} == set(range(clusters))


def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        None: [4],
        "even": [1, 2, 3, 4],
        "tied": [rng.randrange(7) for _ in range(101)],
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in [*values, None]],
        "g string, v int",
    )
    percents = (1, 50, 90, 100)
    actual = (
        add_cumulative_counts(histogram(df, ["g"], "v"), ["g"], "v")
        .groupBy("g")
        .agg(*[percentile("v", p) for p in percents])
    )
    expected = [
        (g, *[sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percents])
        for g, v in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_keyed_operators_are_null_safe(spark):
    df = spark.createDataFrame(
        [(None, 1, "old"), (None, 2, None), ("a", 1, "x"), ("z", 1, "y")],
        ["k", "at", "v"],
    )
    lookup_df = df.where(col("k").isNull() | (col("k") == "a"))
    assert_same_rows(
        latest_per_key(df, ["k"], ["at"]),
        [(None, 2, None), ("a", 1, "x"), ("z", 1, "y")],
    )
    assert_same_rows(semi_join(df, lookup_df, ["k"]), lookup_df)
    assert_same_rows(filter_to_range_of(df, lookup_df, "k"), lookup_df)
    assert_same_rows(filter_to_range_of(df, df.where("k = 'z'"), "k"), [("z", 1, "y")])
    assert_same_rows(anti_join(df, lookup_df, ["k"]), [("z", 1, "y")])
