"""Near-duplicate embedding detection by collision counting on sorted random projections.

Based on Huang et al., "Query-aware locality-sensitive hashing", 2015. Unit vectors are projected
onto many random directions and sorted along each. Two vectors collide on a projection if one falls
in a narrow window centred on the other. Near-duplicates collide on almost all projections and other
pairs on few, so cosine similarity is only computed for pairs that reach a collision count
calibrated to the target recall.

A window covers a fixed fraction of all vectors, so counting over a whole label would take quadratic
time. Large labels are therefore partitioned into cells (LSH buckets) by the sign bits of additional
projections, with as many independent partitionings as the recall requires. Oversized cells are
tiled into blocks to keep task size independent of cluster size. Exact duplicates are processed
once, and tasks return link counts and union-find trees rather than pairs.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.llm.links import union_trees, assign_component_ids
from dishledger.llm.rows import (
    WIDE_HASH_TYPE,
    dropping_shuffle_files,
    pack,
    unpack,
    wide_hash,
)
from dishledger.llm.workers import (
    list_array,
    map_small_groups,
    to_matrix,
    run_starts,
    ship_library,
)
from dishledger.operators.frames import union_all
from dishledger.storage.scratch import materialize, materialize_with_metrics

_WINDOW_DEVIATIONS = 2.0
_PARTITIONINGS_PER_BATCH = 4
_VALUES_PER_BATCH = 1 << 21
_CELL_KEY = ["label", "length", "cut", "cell"]


@dataclass(frozen=True)
class CollisionSearch:
    """LSH parameters that detect a pair at cosine ``threshold`` with probability >= ``recall``.

    More similar pairs have higher recall. The false negative budget is split evenly between
    collision counting on ``lines`` projections and partitioning labels into cells of about
    ``cell_rows`` rows.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    lines: int = 32
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 < self.lines < 256
        ):
            raise ValueError(
                "Threshold and recall lie between 0 and 1, and lines below 256."
            )

    @property
    def window(self) -> float:
        """Half-width of the collision window.

        The standard deviation of a pair's projected difference equals its Euclidean distance.
        """
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @functools.cached_property
    def min_collisions(self) -> int:
        p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        trials = self.lines
        pmf = (
            math.comb(trials, n) * p_collision**n * (1 - p_collision) ** (trials - n)
            for n in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def cuts(self, num_bits: int) -> int:
        """Return how many independent ``num_bits``-bit partitionings the target recall requires."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_cell))
            if num_bits
            else 1
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Group near-duplicates, adding ``n_links``, ``component_id`` and ``kept`` to every row.

    Rows are linked if they have the same ``label`` and dimension and their double-precision cosine
    similarity is at least the threshold. Each connected component is identified by its smallest
    id, and rows with that id are marked as kept.

    Rows are never linked if the label is null, or if the vector is null, empty, zero or has a null
    or non-finite component. Duplicate rows are linked to each other. Rows with null ids can be
    linked, but never provide the component id and are never kept. Empty input gives empty output,
    and input columns that share a name with the three output columns are overwritten.
    """
    values = F.col("embedding").cast("array<double>")
    max_abs = F.array_max(F.transform(values, lambda x: F.abs(x)))
    has_no_nulls = F.forall(values, lambda x: x.isNotNull())
    is_valid = (
        F.isnotnull("label") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    packed = pack(vectors, node=F.when(is_valid, wide_hash("label", values)))
    vec_id = F.col("row")["vec_id"]
    embedding = F.col("row")["embedding"]

    with dropping_shuffle_files(vectors.sparkSession):
        nodes = materialize(
            packed.filter("node is not null")
            .groupBy("node", F.xxhash64(F.col("row")["label"]).alias("label"))
            .agg(
                F.first(embedding).alias("vector"),
                F.count("*").alias("copies"),
                F.min(vec_id).alias("first_id"),
            )
            .withColumn("length", F.size("vector"))
        )
        linked_nodes = _find_linked_nodes(nodes.drop("first_id"), search)
        exact_links = nodes.select(
            "node", (F.col("copies") - 1).alias("links"), "first_id"
        )
        link_counts = union_all(
            [exact_links, linked_nodes.select("node", "links")], fill_missing=True
        )
        link_counts = link_counts.groupBy("node").agg(
            F.sum("links").alias("links"), F.min("first_id")
        )
        link_counts = materialize(
            link_counts.toDF("node", "links", "first_id").filter("links > 0")
        )
        components = assign_component_ids(
            link_counts, linked_nodes.select("node", "root")
        )

    component_id = F.coalesce("component_id", vec_id).cast("long")
    return unpack(
        packed.join(components, "node", "left"),
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component_id,
        kept=F.coalesce(component_id == vec_id, F.lit(False)),
    )


def _find_linked_nodes(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and union-find ``root``, per tile."""
    num_bits = F.greatest(
        F.ceil(F.log2(F.count("*") / search.cell_rows)), F.lit(0)
    ).alias("signs")
    labels, metrics = materialize_with_metrics(
        nodes.groupBy("label", "length").agg(num_bits), most=F.max("signs")
    )
    ship_library(nodes.sparkSession)
    cells_udf = F.arrow_udf(
        lambda vectors, bit_counts: _assign_cells(vectors, bit_counts, search),
        "array<long>",
    )
    bucketed = nodes.join(labels, ["label", "length"]).withColumn(
        "cells", cells_udf("vector", "signs")
    )
    entries = materialize(bucketed).select(
        "*", F.posexplode("cells").alias("cut", "cell")
    )

    def find_links(df: DataFrame) -> DataFrame:
        link_tiles = functools.partial(_link_tiles, search=search)
        tile_key = [*_CELL_KEY, "low", "high"]
        schema = f"node {WIDE_HASH_TYPE}, root {WIDE_HASH_TYPE}, links long"
        tiled = _assign_tiles(df, 2 * search.cell_rows)
        return materialize(
            map_small_groups(tiled, tile_key, link_tiles, schema, search.cell_rows)
        )

    # Each partitioning shuffles the vectors once, so process them in batches to limit disk usage.
    batch_starts = range(0, search.cuts(metrics["most"] or 0), _PARTITIONINGS_PER_BATCH)
    partitioning = F.col("cut")
    return union_all(
        find_links(
            entries.filter(
                partitioning.between(start, start + _PARTITIONINGS_PER_BATCH - 1)
            )
        )
        for start in batch_starts
    )


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Hash each cell's rows into blocks and replicate each row to every tile covering its block."""
    block_counts = entries.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        entries.join(materialize(block_counts.filter("blocks > 1")), _CELL_KEY, "left")
        .withColumn("block", F.pmod("node.low", num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("signs", "blocks", "other")
    )


@functools.lru_cache(maxsize=16)
def _random_projections(seed: int, purpose: int, length: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, purpose]).standard_normal((length, count))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    values = to_matrix(vectors).astype(np.float64)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _assign_cells(
    vectors: pa.Array, bit_counts: pa.Array, search: CollisionSearch
) -> pa.Array:
    """Return each vector's cell id in every partitioning of its label."""
    shapes = np.column_stack([vectors.value_lengths(), bit_counts])
    order, cells = [], []
    for length, num_bits in np.unique(shapes, axis=0).tolist():
        rows = np.flatnonzero((shapes == (length, num_bits)).all(axis=1))
        num_partitionings = search.cuts(num_bits)
        sign_bits = (
            _l2_normalize(vectors.take(rows))
            @ _random_projections(search.seed, 0, length, num_partitionings * num_bits)
            > 0
        )
        cell_ids = sign_bits.reshape(len(rows) * num_partitionings, num_bits) @ (
            1 << np.arange(num_bits)
        )
        order.append(rows)
        cells.append(list_array([num_partitionings] * len(rows), cell_ids))
    return pa.concat_arrays(cells).take(np.argsort(np.concatenate(order)))


def _link_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, search: CollisionSearch
) -> pa.RecordBatch:
    roots = np.arange(len(batch))
    link_counts = np.zeros(len(batch), np.int64)
    copy_counts = batch["copies"].to_numpy()
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(tiles)).tolist(), len(batch)]
    ):
        if end - start > 1:
            left, right = _find_similar_pairs(batch[start:end], search) + start
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_trees(roots, left, right)
    linked = np.flatnonzero(link_counts)
    nodes = batch["node"]
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": link_counts[linked],
        }
    )


def _find_similar_pairs(tile: pa.RecordBatch, search: CollisionSearch) -> np.ndarray:
    """Return the tile's similar pairs as a 2 x n array of row indices.

    Pairs that shared a cell in an earlier partitioning are skipped.
    """
    unit_vectors = _l2_normalize(tile["vector"])
    cells = to_matrix(tile["cells"])
    block_ids = tile["block"].to_numpy()
    partitioning, low, high = (tile[name][0].as_py() for name in ("cut", "low", "high"))
    queries = np.flatnonzero(block_ids == low)
    targets = np.flatnonzero(block_ids == high)
    projected = unit_vectors @ _random_projections(
        search.seed, 1, unit_vectors.shape[1], search.lines
    )
    is_candidate = (
        _count_collisions(projected[queries], projected[targets], search)
        >= search.min_collisions
    )
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)

    similar_pairs = []
    candidate_pairs = np.stack([queries[left], targets[right]])
    for chunk in np.array_split(
        candidate_pairs,
        len(left) * unit_vectors.shape[1] // _VALUES_PER_BATCH + 1,
        axis=1,
    ):
        new_pairs = chunk[
            :,
            (cells[chunk[0], :partitioning] != cells[chunk[1], :partitioning]).all(
                axis=1
            ),
        ]
        similar_pairs.append(
            new_pairs[
                :,
                np.vecdot(unit_vectors[new_pairs[0]], unit_vectors[new_pairs[1]])
                >= search.threshold,
            ]
        )
    return np.hstack(similar_pairs)


def _count_collisions(
    queries: np.ndarray, targets: np.ndarray, search: CollisionSearch
) -> np.ndarray:
    """Count the projections on which each target falls within each query's window."""
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    ranks = np.empty(len(targets), np.int32)
    for query_values, target_values in zip(queries.T, targets.T, strict=True):
        order = np.argsort(target_values)
        ranks[order] = np.arange(len(order))
        window_bounds = np.add.outer([-search.window, search.window], query_values)
        start, end = (
            target_values[order].searchsorted(window_bounds).astype(np.int32)[..., None]
        )
        counts += (start <= ranks) & (ranks < end)
    return counts
