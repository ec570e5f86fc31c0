"""Connected components by randomised contraction.

Each pass merges every node into the lowest-ranked node among itself and its neighbours, using a
new random ranking. The graph shrinks by a constant factor per pass in expectation, so chains
of any length take a logarithmic number of progressively smaller passes (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.storage.scratch import materialize, materialize_with_count


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    non_loop_df = edges_df.toDF("a", "b").filter("a != b")
    return materialize_with_count(
        non_loop_df.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
    )


def _node_rank(node_column: str, seed: int) -> Column:
    # The first pass ranks by id, so a star centred on its smallest node contracts in one step.
    rank = F.xxhash64(F.lit(seed), node_column) if seed else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(node_column).alias("id"))


def _select_parents(edges_df: DataFrame, seed: int) -> DataFrame:
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
    min_rank = F.min(F.least(_node_rank("node", seed), _node_rank("neighbour", seed)))
    return materialize(
        adjacency_df.groupBy("node").agg(min_rank["id"].alias("component"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    ``edges_df`` has two columns of node ids. Each component is identified by one of its node ids.
    """
    edges_df, edge_count = _deduplicate_edges(edges_df)
    if edge_count == 0:
        return edges_df.toDF("node", "component")
    parents_by_pass: list[DataFrame] = []
    while edge_count:
        parents_df = _select_parents(edges_df, seed=len(parents_by_pass))
        parents_by_pass.append(parents_df)
        contracted_df = edges_df.join(parents_df.toDF("a", "new_a"), "a").join(
            parents_df.toDF("b", "new_b"), "b"
        )
        edges_df, edge_count = _deduplicate_edges(
            contracted_df.select("new_a", "new_b")
        )

    labels_df = parents_by_pass.pop()
    for parents_df in reversed(parents_by_pass):
        resolved_df = parents_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = materialize(
            resolved_df.selectExpr("node", "coalesce(final, component) as component")
        )
    return labels_df
