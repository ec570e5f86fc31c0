"""Tests for merges, SCD2, surrogate keys and unmatched rows, checked against row-by-row Python."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dishledger.functions.times import OPEN_END_TIMESTAMP
from dishledger.operators import keys, merge, resolve, scd2
from dishledger.operators.dedupe import first_per_key
from tests.helpers import create_df, rows, values

ROW_SCHEMA = "k string, v string, w string, seq int"
OBSERVATION_SCHEMA = "k string, name string, active_from timestamp_ntz, seq int"


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_upsert_reports_action_per_key(spark):
    target_df = create_df(
        spark, ROW_SCHEMA, [("a", "1", "x", 1), ("b", None, "x", 2), ("c", "1", "x", 3)]
    )
    batch = [
        ("a", "2", "x", 4),
        ("a", None, "x", 5),
        ("b", None, "x", 6),
        ("d", "1", "x", 7),
    ]

    merged_df = merge.upsert(
        target_df, create_df(spark, ROW_SCHEMA, batch), ["k"], ["seq"]
    )

    assert rows(merged_df, "k", "v", "action") == [
        ("a", None, "updated"),
        ("b", None, "unchanged"),
        ("c", "1", "kept"),
        ("d", "1", "inserted"),
    ]


@pytest.mark.parametrize(("keep_newer", "winner"), [(False, "late"), (True, "stored")])
def test_older_row_overwrites_unless_keep_newer_is_set(spark, keep_newer, winner):
    target_df = create_df(spark, ROW_SCHEMA, [("a", "stored", "", 9)])
    batch_df = create_df(spark, ROW_SCHEMA, [("a", "late", "", 1)])

    merged_df = merge.upsert(target_df, batch_df, ["k"], ["seq"], keep_newer=keep_newer)

    assert values(merged_df, "v") == [winner]


def test_split_and_replayed_batches_match_row_by_row_merge(spark):
    rng = random.Random(3)
    records = [(rng.choice("abcdefgh"), f"v{n}", f"w{n}", n) for n in range(40)]
    expected_upserted, expected_inserted = {}, {}
    for k, v, w, seq in records:
        expected_inserted.setdefault(k, (k, v, w, seq))
        expected_upserted[k] = (k, v, expected_inserted[k][2], seq)

    key = ["k"]
    upserted_df = inserted_df = create_df(spark, ROW_SCHEMA, [])
    for batch in (records[:5], records[5:], records[5:]):
        batch_df = create_df(spark, ROW_SCHEMA, rng.sample(batch, len(batch)))
        upserted_df = merge.upsert(
            upserted_df, batch_df, key, ["seq"], ["v", "seq"], True
        ).drop("action")
        inserted_df = inserted_df.union(
            merge.filter_new_rows(
                inserted_df, first_per_key(batch_df, key, ["seq"]), key
            )
        )

    assert rows(upserted_df) == sorted(expected_upserted.values())
    assert rows(inserted_df) == sorted(expected_inserted.values())


def test_filter_by_keys_does_not_duplicate_rows_or_match_nulls(spark):
    df = create_df(
        spark, ROW_SCHEMA, [("a", "1", "", 1), ("a", "2", "", 2), ("b", None, "", 3)]
    )
    keys_df = create_df(
        spark, "k string, v string", [("a", "1"), ("a", "1"), ("b", None)]
    )

    assert values(merge.filter_by_keys(df, keys_df, ["k", "v"]), "seq") == [1]


@pytest.mark.parametrize("skip_unchanged", [False, True])
def test_scd2_versions_are_independent_of_arrival_order(spark, skip_unchanged):
    rng = random.Random(5)
    observations = [
        (rng.choice("abc"), rng.choice("AB"), day(rng.randrange(12)), n)
        for n in range(50)
    ]
    expected = []
    for key in "abc":
        history = sorted(
            {time: name for k, name, time, _ in observations if k == key}.items()
        )
        if skip_unchanged:
            history = [
                next(run)
                for _, run in itertools.groupby(history, lambda entry: entry[1])
            ]
        end_times = [time for time, _ in history[1:]] + [OPEN_END_TIMESTAMP]
        expected += [
            (key, name, time, end)
            for (time, name), end in zip(history, end_times, strict=True)
        ]

    rng.shuffle(observations)
    early_df = create_df(spark, OBSERVATION_SCHEMA, observations[:40])
    late_df = create_df(spark, OBSERVATION_SCHEMA, observations[35:])
    scd2_args = ("k", ["name"], ["seq"], skip_unchanged)
    log_df = early_df if skip_unchanged else None
    merged_df = scd2.merge_versions(
        scd2.build_versions(early_df, *scd2_args), late_df, *scd2_args, log_df
    )

    assert rows(merged_df, "k", "name", "active_from", "active_to") == sorted(expected)


@pytest.mark.parametrize("version_count", [3, 150])
def test_join_version_as_of_handles_short_and_long_histories(
    spark, like_a_cluster, version_count
):
    observations_df = create_df(
        spark,
        OBSERVATION_SCHEMA,
        [("a", str(n), day(2 * n), n) for n in range(version_count)],
    )
    versions_df = scd2.build_versions(observations_df, "k", ["name"], ["seq"])
    lookups = [("a", day(n)) for n in (-5, 0, 1, 2, 2, 2, 3, 40_000)] + [
        ("unknown", day(1))
    ]

    lookups_df = create_df(spark, "k string, at timestamp_ntz", lookups)
    joined_df = scd2.join_version_as_of(lookups_df, versions_df, "k", "at", "v")

    latest_start = day(2 * version_count - 2)
    assert [v for _, _, v in rows(joined_df)] == [day(0)] * 3 + [day(2)] * 4 + [
        latest_start,
        None,
    ]


def test_only_keys_with_long_histories_use_sort_based_join(spark, monkeypatch):
    long_history = [("a", str(n), day(n), n) for n in range(150)]
    versions_df = scd2.build_versions(
        create_df(spark, OBSERVATION_SCHEMA, [*long_history, ("b", "", day(0), 0)]),
        "k",
        ["name"],
        ["seq"],
    )
    lookups_df = create_df(
        spark, "at timestamp_ntz, k string", [(day(7), "a"), (day(7), "b")]
    )
    as_of_join, join_inputs = scd2.as_of_join, []
    monkeypatch.setattr(
        scd2,
        "as_of_join",
        lambda *args: join_inputs.append(args[0]) or as_of_join(*args),
    )

    joined_df = scd2.join_version_as_of(lookups_df, versions_df, "k", "at", "v")

    assert rows(joined_df) == [(day(7), "a", day(7)), (day(7), "b", day(0))]
    assert [values(df, "k") for df in join_inputs] == [["a"]]


def test_hash_key_does_not_collide_on_similar_keys(spark):
    similar_keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "-"),
    ]

    keys_df = create_df(spark, "x string, y string", similar_keys)
    hashes_df = keys_df.selectExpr(f"hex({keys.hash_key('x', 'y')}) as id")

    assert len(set(values(hashes_df, "id"))) == len(similar_keys)


def test_assign_next_ids_continues_sequence_and_skips_existing_keys(
    spark, like_a_cluster
):
    key_map_df = create_df(spark, "k string, id bigint", [("known", 7)])
    records = [(f"k{n % 100}", 1000 - n) for n in range(200)] + [
        ("known", 0),
        (None, 1),
    ]

    new_ids_df = keys.assign_next_ids(
        key_map_df, create_df(spark, "k string, seq int", records), ["k"], ["seq"]
    )

    assert rows(new_ids_df, "id", "k") == [(8 + n, f"k{99 - n}") for n in range(100)]


def test_unmatched_row_blocks_queue_or_is_skipped(spark):
    queue_df = create_df(spark, "seq int, user string", [(1, "a"), (2, "A"), (3, "a")])
    users_df = create_df(spark, "user string", [("a",)])

    blocked = resolve.split_at_first_unmatched(queue_df, {"user": users_df}, "seq")
    all_matched = resolve.split_at_first_unmatched(
        queue_df.filter("seq != 2"), {"user": users_df}, "seq"
    )
    skipped = resolve.split_unmatched(
        resolve.join_dimension(queue_df, users_df, "user", "miss"), F.col("miss")
    )

    actual = [
        (
            values(result.resolved, "seq"),
            values(result.pending, "seq"),
            result.first_miss,
        )
        for result in (blocked, all_matched, skipped)
    ]
    assert actual == [([1], [2, 3], 2), ([1, 3], [], None), ([1, 3], [2], None)]


def test_count_unknown_members_includes_duplicates(spark):
    groups_df = create_df(
        spark, "g int, items array<string>", [(1, ["a", "x", "x"]), (2, ["a"]), (3, [])]
    )
    known_df = create_df(spark, "item string", [("a",)])

    counts_df = resolve.count_unknown_members(
        groups_df, "g", "items", known_df, "item", "unknown"
    )

    assert rows(counts_df, "g", "unknown") == [(1, 2), (2, 0), (3, 0)]
