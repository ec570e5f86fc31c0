"""Exact top-k inner product search using a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A quantitative analysis and performance study for
similarity-search methods in high-dimensional spaces", 1998. Each component is also stored
quantized to a one-byte cell id. The cell boundaries give lower and upper bounds on any score.

The index is split into shards of bounded size. The filter phase scans only the quantized vectors,
one query block at a time, and computes a lower bound on each query's kth score. The refinement
phase searches the shards that can reach that threshold, scoring exact vectors in descending order
of upper bound until the top k is final. Each phase returns at most k rows per query and shard.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishledger.llm.rows import dropping_shuffle_files
from dishledger.llm.workers import split_bytes, concat_bytes, to_matrix, sliced_udf
from dishledger.session import configure
from dishledger.storage.scratch import materialize, materialize_with_count

NUM_CELLS = 256
TILE_VALUES = 1 << 21

_MIN_SHARD_ROWS = 256
_QUERY_BATCH_SIZE = 64
_TILE_KEY = ["length", "shard", "block"]


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Convert each component to fixed point as ``floor(scale * x)``.

    Returns null if the vector has a null or non-finite component, or is large enough that a
    score could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(squared_norm < 2.0**62, F.transform(scaled, lambda x: F.floor(x)))


@dataclass(frozen=True)
class ApproximationFile:
    """An index of integer vectors and their cell ids, built by ``build_approximation_file``."""

    rows: DataFrame
    marks: np.ndarray
    shards: int
    tile_rows: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows for each ``query_id`` and integer ``vector`` in ``queries``.

        Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are
        broken by ascending id. Only vectors with the query's dimension are candidates; if there
        are fewer than ``k``, all are returned. Null queries return no rows, and duplicate queries
        each get their own results.
        """
        return self._top(
            queries.selectExpr("bigint(query_id) query_id", "vector", "-1 own_row"), k
        )

    def neighbours(self, condition: Column, k: int) -> DataFrame:
        """Run ``search`` for the indexed rows matching ``condition``, excluding self-matches."""
        queries = self.rows.filter(condition).selectExpr(
            "vec_id query_id", "vector", "row own_row"
        )
        return self._top(queries, k)

    def _top(self, queries: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise ValueError("Ask for at least one result.")
        with dropping_shuffle_files(queries.sparkSession):
            queries, num_queries = materialize_with_count(
                _assign_vector_ids(queries, "query")
            )
            all_query_shards = queries.withColumn(
                "shard", _explode_partition_ids(self.shards)
            )
            schema = "query long, shard int, lower double, upper double"
            bounds = self._scan(
                all_query_shards,
                num_queries,
                [],
                functools.partial(_compute_shard_bounds, k=k),
                schema,
            )
            query_shards = materialize(
                _prune_shards(materialize(bounds), k).join(queries, "query")
            )
        max_shard_queries = (
            query_shards.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
        )

        schema = "query long, query_id long, vec_id long, score long"
        search_shard = functools.partial(_search_shard_top_k, k=k)
        results = self._scan(
            query_shards, max_shard_queries, ["vec_id", "vector"], search_shard, schema
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)

    def _scan(
        self,
        query_shards: DataFrame,
        max_shard_queries: int,
        columns: list[str],
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard and each block of the queries routed to it.

        ``max_shard_queries`` is the largest number of queries routed to a single shard.
        """
        num_blocks = max(math.ceil(max_shard_queries / self.tile_rows), 1)
        marks = self.marks
        query_blocks = query_shards.withColumn(
            "block", _hash_partition_id("query", num_blocks, seed=1)
        )
        index_rows = self.rows.select("length", "shard", "row", "cells", *columns)
        tiles = query_blocks.groupBy(*_TILE_KEY).cogroup(
            index_rows.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
                *_TILE_KEY
            )
        )
        return tiles.applyInArrow(
            lambda queries, shard: func(queries, shard, marks), schema
        )


def build_approximation_file(
    vectors: DataFrame, tile_values: int = TILE_VALUES
) -> ApproximationFile:
    """Index each row's ``vec_id`` and integer ``vector``, using approximate quantiles as cell edges.

    Each shard and query block holds about ``tile_values`` components. Rows with a null id or a
    null or empty vector are dropped. Duplicate rows remain separate candidates, other columns are
    ignored, and empty input produces an index that returns no results.
    """
    spark = configure(vectors.sparkSession)
    keyed_vectors = vectors.filter("vec_id is not null").selectExpr(
        "bigint(vec_id) vec_id", "vector"
    )
    rows, num_rows = materialize_with_count(_assign_vector_ids(keyed_vectors, "row"))
    quantiles = F.percentile_approx(
        "col", np.linspace(0, 1, NUM_CELLS + 1)[1:-1].tolist(), 4 * NUM_CELLS
    )
    edges = F.concat(F.array(F.min("col")), quantiles, F.array(F.max("col")))
    edges_by_dim = (
        rows.select(F.posexplode("vector")).groupBy("pos").agg(edges).collect()
    )
    marks = np.array([edges for _, edges in sorted(edges_by_dim)], float).reshape(
        -1, NUM_CELLS + 1
    )

    tile_rows = max(tile_values // max(len(marks), 1), 1)
    # Split a small index into more shards than memory requires so that all cores are used.
    min_shards = min(
        4 * spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(num_rows / tile_rows), min_shards, 1)
    cells = sliced_udf(
        spark, functools.partial(_quantize_vectors, marks=marks), "binary"
    )(F.col("vector"))
    indexed = rows.withColumns(
        {"cells": cells, "shard": _hash_partition_id("row", num_shards, seed=0)}
    )
    return ApproximationFile(materialize(indexed), marks, num_shards, tile_rows)


def _assign_vector_ids(df: DataFrame, id_col: str) -> DataFrame:
    is_valid = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    return df.filter(is_valid).withColumns(
        {
            id_col: F.monotonically_increasing_id(),
            "length": F.size("vector"),
            "vector": F.col("vector").cast("array<long>"),
        }
    )


def _hash_partition_id(key_col: str, num_partitions: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _prune_shards(bounds: DataFrame, k: int) -> DataFrame:
    """Keep shards whose upper bound reaches the query's ``floor``, its kth largest lower bound."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("lower")))
    thresholds = bounds.withColumn("place", rank).filter(F.col("place") == k)
    return (
        bounds.select("query", "shard", "upper")
        .distinct()
        .join(thresholds.selectExpr("query", "lower floor"), "query", "left")
        .fillna(-math.inf, "floor")
        .filter("upper >= floor")
    )


def _quantize_vectors(vectors: pa.ListArray, marks: np.ndarray) -> pa.Array:
    values = vectors.flatten().to_numpy()
    offsets = vectors.offsets.to_numpy()
    offsets = offsets - offsets[0]
    cells = np.empty(len(values), np.uint8)
    for dimension, edges in enumerate(marks):
        indices = offsets[:-1][np.diff(offsets) > dimension] + dimension
        cells[indices] = edges[1:-1].searchsorted(values[indices])
    return split_bytes(cells, offsets).cast(pa.binary())


def _iter_score_bounds(
    queries: pa.Table, shard: pa.Table, marks: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's index, its candidate rows, and their lower and upper score bounds."""
    if not len(queries) or not len(shard):
        return
    cells = concat_bytes(shard["cells"].combine_chunks())[0].reshape(len(shard), -1)
    dimensions = np.arange(cells.shape[1])
    low = marks[:, :-1][dimensions, cells]
    high = marks[:, 1:][dimensions, cells]
    # Pad the radius to allow for floating-point rounding error.
    centre = (low + high) / 2
    radius = (high - low) / 2 + 1e-9 * np.maximum(-low, high)
    vectors = to_matrix(queries["vector"]).astype(float)
    row_ids = shard["row"].to_numpy()
    query_row_ids = queries["own_row"].to_numpy()
    for start in range(0, len(vectors), _QUERY_BATCH_SIZE):
        batch = vectors[start : start + _QUERY_BATCH_SIZE]
        estimates = batch @ centre.T
        margins = np.abs(batch) @ radius.T
        for query_idx, (estimate, margin) in enumerate(
            zip(estimates, margins, strict=True), start
        ):
            if len(candidates := np.flatnonzero(row_ids != query_row_ids[query_idx])):
                yield query_idx, candidates, (estimate - margin)[candidates], (
                    estimate + margin
                )[candidates]


def _top_k(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, -k)[-k:] if len(values) > k else values


def _compute_shard_bounds(
    queries: pa.Table, shard: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    """Return the shard's k largest lower bounds and its maximum upper bound for each query."""
    query_indices = []
    lower_bounds = []
    upper_bounds = []
    for query_idx, _, lower, upper in _iter_score_bounds(queries, shard, marks):
        top_lower = _top_k(lower, k).tolist()
        query_indices += [query_idx] * len(top_lower)
        lower_bounds += top_lower
        upper_bounds += [upper.max()] * len(top_lower)
    result = queries.select(["query", "shard"]).take(
        pa.array(query_indices, pa.int64())
    )
    result = result.append_column("lower", pa.array(lower_bounds, pa.float64()))
    return result.append_column("upper", pa.array(upper_bounds, pa.float64()))


def _search_shard_top_k(
    queries: pa.Table, shard: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    """Return the shard's top k rows per query, among those whose upper bound reaches ``floor``."""
    query_indices = []
    result_ids = []
    result_scores = []
    ids = shard["vec_id"].to_numpy()
    exact_vectors = shard["vector"].combine_chunks()
    for query_idx, rows, lower, upper in _iter_score_bounds(queries, shard, marks):
        threshold = max(queries["floor"][query_idx].as_py(), _top_k(lower, k).min())
        candidates = np.flatnonzero(upper >= threshold)
        candidates = candidates[np.argsort(-upper[candidates])]
        query_vector = queries["vector"][query_idx].values.to_numpy()
        top_rows = scores = np.empty(0, np.int64)
        offset = 0
        while offset < len(candidates) and (
            len(top_rows) < k or upper[candidates[offset]] >= scores[-1]
        ):
            batch = rows[candidates[offset : offset + max(k, offset // 2)]]
            top_rows = np.r_[top_rows, batch]
            scores = np.r_[scores, to_matrix(exact_vectors.take(batch)) @ query_vector]
            order = np.lexsort((ids[top_rows], -scores))[:k]
            top_rows = top_rows[order]
            scores = scores[order]
            offset = offset + len(batch)
        query_indices += [query_idx] * len(top_rows)
        result_ids += ids[top_rows].tolist()
        result_scores += scores.tolist()
    result = queries.select(["query", "query_id"]).take(
        pa.array(query_indices, pa.int64())
    )
    result = result.append_column("vec_id", pa.array(result_ids, pa.int64()))
    return result.append_column("score", pa.array(result_scores, pa.int64()))
