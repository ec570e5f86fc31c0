"""Tests for operators that distribute large groups across tasks, checked against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dishledger.operators.components import connected_components
from dishledger.operators.cooccurrence import find_frequent_pairs
from dishledger.operators.effects import fit_crossed_effects
from dishledger.operators.ordered import (
    as_of_join,
    partition_ordered_rows,
    add_row_numbers,
)
from tests.helpers import create_df, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "z", None]
    data = [
        (n, rng.choice(groups), rng.choice([None] * 40 + [-3, 2, n]))
        for n in range(600)
    ]
    expected, seen = [], defaultdict(list)
    for n, group, value in data:
        previous = seen[group][-1] if seen[group] else None
        seen[group] += [] if value is None else [value]
        expected.append((n, sum(seen[group]), max(seen[group], default=None), previous))

    result = (
        partition_ordered_rows(
            create_df(spark, "n int, g string, v int", rng.sample(data, 600)),
            ["n"],
            ["g"],
        )
        .running_sum("total", F.col("v"))
        .running_max("peak", F.col("v"))
        .latest("before", F.col("v"), inclusive=False)
    )

    assert rows(result.rows, "n", "total", "peak", "before") == expected


def test_global_row_numbering_uses_multiple_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(4000).selectExpr("3999 - id as n"), "place", ["n"], first=0
    )

    actual = rows(numbered_df.withColumn("task", F.spark_partition_id()))

    assert all(n == row_number for n, row_number, _ in actual)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


def test_as_of_join_matches_latest_change_at_or_before_timestamp(spark):
    rng = random.Random(2)
    changes = {
        (rng.choice("ab"), rng.randrange(5, 60)): rng.choice([None, n])
        for n in range(30)
    }
    lookups = [(n, rng.choice("aaabc"), rng.randrange(64)) for n in range(400)]

    joined_df = as_of_join(
        create_df(spark, "n int, k string, t int", lookups),
        create_df(
            spark,
            "k string, t int, v int",
            [(*key, value) for key, value in changes.items()],
        ),
        by=["k"],
        order_by=["t"],
    )

    def get_value_as_of(key, time):
        return changes.get(
            max((c for c in changes if c[0] == key and c[1] <= time), default=None)
        )

    assert rows(joined_df) == [
        (n, key, time, get_value_as_of(key, time)) for n, key, time in lookups
    ]


def test_connected_components_finds_long_chain_star_and_pairs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    pairs = list(itertools.batched(nodes[400:], 2))
    star_edges = [(leaf, star[0]) for leaf in star]
    edges = [*itertools.pairwise(chain), *star_edges, *pairs, *pairs, (-1, -1)]

    members = defaultdict(set)
    for node, component in rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        members[component].add(node)

    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in group for component, group in members.items())


@pytest.mark.parametrize("block_size", [4, 100])
def test_frequent_pairs_are_exact_with_and_without_oversized_baskets(spark, block_size):
    rng = random.Random(6)
    sizes = [40, 30, 25, 25, 12, 6] + [rng.randint(1, 4) for _ in range(80)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes] + [[1, 2]] * 3
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pairs_df = find_frequent_pairs(
        create_df(spark, "basket int, item int", basket_items), 3, block_size
    )

    assert rows(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 3
    )


def test_frequent_pairs_avoids_enumerating_pairs_in_oversized_baskets(spark):
    # Enumerating all item pairs in these two baskets would produce ten billion rows.
    large_baskets_df = spark.range(200_000).selectExpr(
        "-1 - id % 2 as basket", "id div 2 as item"
    )
    small_baskets_df = spark.range(100_000).selectExpr(
        "id div 2 as basket", "id as item"
    )

    pairs_df = find_frequent_pairs(large_baskets_df.union(small_baskets_df), 3)

    assert rows(pairs_df.groupBy(F.expr("other - item"), "shared").count()) == [
        (1, 3, 50_000)
    ]


def test_crossed_effects_match_ridge_regression_solution(spark):
    rng = random.Random(8)
    data = [
        (rng.choice("aaaabc"), rng.choice("axy"), rng.gauss(0, 1)) for _ in range(150)
    ]
    data += [("apart", "alone", 2.0)]
    levels = sorted(
        {(factor, row[i]) for row in data for i, factor in enumerate(("c", "r"))}
    )
    indicators = [
        [level in (("c", c), ("r", r)) for level in levels] for c, r, _ in data
    ]
    design_matrix = np.array(indicators, float)
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(len(levels))
    expected = np.linalg.solve(
        normal_matrix, design_matrix.T @ [value for *_, value in data]
    )

    observations_df = create_df(spark, "c string, r string, y double", data)
    actual = rows(fit_crossed_effects(observations_df, ("c", "r"), "y", penalty=5))

    assert [(factor, level) for factor, level, _ in actual] == levels
    assert [effect for *_, effect in actual] == pytest.approx(expected, abs=1e-6)
