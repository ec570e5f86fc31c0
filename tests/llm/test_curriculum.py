from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException

from dishledger.llm import jobs
from dishledger.llm.curriculum import plan_curriculum, assign_round_robin
from tests.helpers import create_df
from tests.llm import corpus

SCHEMA = "doc_id long, text string, source string"


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, settings
):
    # Sources "B", "a", "é" and null get weights 3, 1, 2, 3. Of the 9,000-word budget, "B" is
    # capped at 400 and then null at 3,600, leaving 5,000 to split in a 1:2 ratio.
    rows, sizes = [], {"a": 2000, "B": 200, None: 1800, "é": 2000}
    for source, size in sizes.items():
        rows += [
            (len(rows) + n, f"w{n}\t" + "w " * 9, source) for n in range(size // 10 - 2)
        ]
        rows += [(None, "w\n" * 10, source)] * 2 + [
            (-1, None, source),
            (-2, " ", source),
        ]
    df = create_df(spark, SCHEMA, rows)

    result = corpus.collect_records(jobs.training_curriculum(df).summary())
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned = corpus.collect_records(
        jobs.training_curriculum(df.repartition(5)).summary()
    )

    assert len(result) == len(rows)
    for source, target in {
        "B": 400,
        "a": 5000 / 3,
        "é": 10_000 / 3,
        None: 3600,
    }.items():
        source_rows = [row for row in result if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(target)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(target, abs=5)
    for row in result:
        assert row["taken"] == row["size"] * len(row["positions"]) <= 2 * row["size"]
    assert Counter(map(str, result)) == Counter(map(str, repartitioned))


def test_document_order_follows_weight_schedules(spark, like_a_cluster):
    rng = random.Random(10)
    rows = [
        (n, "w " * rng.randint(1, 9), "early" if n % 2 else "late") for n in range(2000)
    ]
    df = corpus.with_clashing_columns(create_df(spark, SCHEMA, [*rows, rows[0]]))

    plan = plan_curriculum(
        df, assign_round_robin([2, 1, 0], [0, 2]), share=1.2, max_epochs=2
    )
    mixed_rows = corpus.collect_records(plan.documents())

    sizes = [len(row["text"].split()) for row in mixed_rows]
    *positions, total = accumulate(sizes, initial=0)
    planned = [
        (pos, row.doc_id) for row in plan.summary().collect() for pos in row.positions
    ]
    assert sorted(planned) == [
        *zip(positions, (row["doc_id"] for row in mixed_rows), strict=True)
    ]
    early_share_by_quarter = Counter()
    for pos, size, row in zip(positions, sizes, mixed_rows, strict=True):
        early_share_by_quarter[4 * pos // total] += (
            4 * size / total * (row["source"] == "early")
        )
    assert list(early_share_by_quarter.values()) == pytest.approx(
        [7 / 8, 5 / 8, 3 / 8, 1 / 8], abs=0.01
    )
    corpus.assert_clashing_columns_kept(mixed_rows)


def test_single_long_document_is_not_truncated(spark):
    df = create_df(spark, SCHEMA, [(1, "w " * 500_000, "a"), (2, None, "b")])

    result = plan_curriculum(
        df, assign_round_robin([1, 1]), share=5, max_epochs=2
    ).summary()

    assert sorted(row[:5] for row in result.collect()) == [
        (1, 500_000, 500_000, 1_000_000.0, 1_000_000),
        (2, 0, 0, 0.0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    plan = jobs.training_curriculum(create_df(spark, SCHEMA, []))

    assert plan.summary().collect() == plan.documents().collect() == []


def test_rejects_negative_weight(spark):
    with pytest.raises(SparkRuntimeException, match="none negative"):
        plan_curriculum(
            create_df(spark, SCHEMA, [(1, "w", "a")]), assign_round_robin([1, -1])
        )
