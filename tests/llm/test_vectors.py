from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dishledger.llm import jobs
from dishledger.llm.approximation_search import build_approximation_file, to_fixed_point
from dishledger.llm.collision_dedup import CollisionSearch, find_near_duplicate_vectors
from tests.helpers import assert_same_rows, create_df
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


def test_search_across_shards_and_blocks_matches_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(11)
    embeddings = rng.normal(size=(600, 8)).astype(np.float32)
    embeddings[400:] = embeddings[0]
    embeddings[7] *= 1000
    valid_rows = [(n, vector.tolist(), 0) for n, vector in enumerate(embeddings)]
    valid_rows += [
        valid_rows[4],
        (700, [1.0, -2.5], 0),
        (701, [0.0, 0.0], None),
        (704, [3.0], 0),
    ]
    invalid_rows = [
        (800, vector, 0) for vector in [*INVALID_EMBEDDINGS, [1e30, 1.0]]
    ] + [(None, [1.0, 1.0], 0)]
    embeddings_df = corpus.with_clashing_columns(
        create_df(spark, SCHEMA, valid_rows + invalid_rows)
    )

    vectors_df = embeddings_df.withColumn(
        "vector", to_fixed_point(F.col("embedding"), 1024)
    )
    index = build_approximation_file(vectors_df, tile_values=800)
    result = index.neighbours(F.col("vec_id") % 4 == 0, k=5).collect()

    quantized = [
        (n, [math.floor(1024 * x) for x in vector]) for n, vector, _ in valid_rows
    ]
    expected = []
    for query_id, query in (row for row in quantized if row[0] % 4 == 0):
        candidates = [
            (n, v) for n, v in quantized if v is not query and len(v) == len(query)
        ]
        top_k = sorted((-math.sumprod(query, vector), n) for n, vector in candidates)[
            :5
        ]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, start=1)
        ]
    assert index.shards > 5
    assert Counter(map(tuple, result)) == Counter(expected)


def test_search_supports_external_queries(spark):
    index = build_approximation_file(
        create_df(
            spark,
            "vec_id long, vector array<int>",
            [(1, [1, 0]), (2, [0, 1]), (3, [0, 1])],
        )
    )
    queries_df = create_df(
        spark, "query_id long, vector array<int>", [(1, [-1, 2]), (2, None)]
    )

    assert sorted(map(tuple, index.search(queries_df, k=2).collect())) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
    ]


def test_search_job_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    result = jobs.nearest_vectors(spark, str(source_dir)).toArrow()

    assert_same_rows(result, corpus.run_reference_sql("nearest_vectors", source_dir))


def test_near_duplicates_across_cells_and_tiles_match_brute_force(
    spark, like_a_cluster
):
    rng = np.random.default_rng(12)
    centroids = rng.normal(size=(60, 16))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = np.r_[rng.integers(60, size=300), np.zeros(150, int)]
    embeddings = (
        centroids[cluster_ids] + rng.normal(scale=0.037, size=(450, 16))
    ).astype(np.float32)
    embeddings[440:] = embeddings[439]
    labels = (rng.random(450) < 0.1).astype(int)
    embeddings_df = create_df(
        spark,
        SCHEMA,
        zip(range(450), embeddings.tolist(), labels.tolist(), strict=True),
    )

    result = find_near_duplicate_vectors(
        embeddings_df, CollisionSearch(recall=0.999999, cell_rows=32)
    ).collect()

    normalized = embeddings / np.linalg.norm(
        embeddings.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    components = corpus.find_connected_components(
        range(450), np.argwhere(adjacency).tolist()
    )
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in result) == [
        (n, adjacency[n].sum(), min(components[n]), min(components[n]) == n)
        for n in range(450)
    ]


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_min_collisions_meets_target_recall_at_similarity_threshold(recall):
    search = CollisionSearch(recall=recall)
    projection_diffs = np.random.default_rng(13).normal(size=(100_000, search.lines))

    def estimate_candidate_rate(cosine: float) -> float:
        collisions = (
            np.abs(projection_diffs) * math.sqrt(2 - 2 * cosine) <= search.window
        ).sum(axis=1)
        return (collisions >= search.min_collisions).mean()

    assert estimate_candidate_rate(search.threshold) >= (1 + recall) / 2
    assert estimate_candidate_rate(0.5) < 0.001


def test_edge_case_vectors_stay_singletons_and_duplicates_are_linked(spark):
    singletons = [(v, 0) for v in [*INVALID_EMBEDDINGS, [0.0, 0.0]] * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 1), ([1.0, 2.0, 0.0], 0)]
    duplicates = [
        (51, [1.0, 2.0], 0),
        (50, [2.0, 4.0], 0),
        (51, [1.0, 2.0], 0),
        (None, [1.0, 2.1], 0),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons)] + duplicates

    embeddings_df = corpus.with_clashing_columns(create_df(spark, SCHEMA, rows))
    result = corpus.collect_records(find_near_duplicate_vectors(embeddings_df))

    assert corpus.count_by_columns(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(
        [(n, 0, n, True) for n in range(len(singletons))]
        + [(n, 3, 50, n == 50) for n, *_ in duplicates]
    )
    corpus.assert_clashing_columns_kept(result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "embeddings.parquet"))

    assert jobs.nearest_vectors(spark, str(tmp_path)).collect() == []
    assert jobs.near_duplicate_embeddings(spark, str(tmp_path)).collect() == []
