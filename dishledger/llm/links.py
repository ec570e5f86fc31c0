"""Group linked near-duplicates into connected components without enumerating all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.operators.components import connected_components
from dishledger.storage.scratch import materialize


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place, so that ``roots`` maps each row to the lowest index in its tree.

    A task that emits each row with its root preserves connectivity with fewer edges than rows.
    """
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the smallest ``first_id`` reachable from each ``node``.

    ``edges`` is a two-column edge list.
    """
    linked_nodes = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    min_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    membership = linked_nodes.join(materialize(min_ids), "component").select(
        "node", "component_id"
    )
    labelled = nodes.join(membership, "node", "left")
    return materialize(
        labelled.withColumn("component_id", F.coalesce("component_id", "first_id"))
    )
