"""Tests that loads shuffle only the rows that must be co-located. All IDs and text are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dishledger.loading import run
from dishledger.operators import key_filter
from dishledger.operators.checks import ValidationError
from dishledger.operators.dedupe import first_per_key, last_per_key
from dishledger.plans import full_load
from dishledger.snowflake.tables import FACT_DELIVERIES, FACT_PRODUCT_SALES
from dishledger.sources.extracts import Extracts
from dishledger.staging import loads as staging
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse
from dishledger.table import ForeignKey, Table
from tests.helpers import create_df, rows

NOTES = Table(
    "notes",
    {"k": "bigint", "day": "date", "text": "string", "seq": "bigint"},
    key=("k",),
    day_of="day",
)
ROW_COUNT = 4000
TEXT_EXPR = "concat(sha2(string(id), 512), sha2(concat('more', id), 512))"
TEXT_BYTES = ROW_COUNT * 256


@pytest.fixture
def notes(spark) -> DataFrame:
    day_expr = "date'2024-01-01' + int(id % 3) as day"
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id as k", day_expr, f"{TEXT_EXPR} text", "id as seq"
        )
    )


@pytest.fixture
def bytes_shuffled(spark) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs a callable and totals the shuffle write bytes of its Spark jobs."""
    sc = spark.sparkContext

    def measure(action: Callable[[], object]) -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group_id := uuid.uuid4().hex)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )

    return measure


@pytest.mark.parametrize("pick", [first_per_key, last_per_key])
@pytest.mark.parametrize("word_bits", [2, 19])
def test_prefilter_preserves_deduplication_result_even_when_saturated(
    spark, monkeypatch, pick, word_bits
):
    monkeypatch.setattr(key_filter, "_WORD_BITS", word_bits)
    monkeypatch.setattr(key_filter, "_HASH_BITS", word_bits + 18)
    keys = [(str(n % 300), "x") for n in range(400)]
    keys += [(None, "x"), ("x", None), (None, None), (None, None)]
    df = create_df(
        spark, "a string, b string, seq int", [(*key, n) for n, key in enumerate(keys)]
    )

    deduplicated_rows = rows(pick(df, ["a", "b"], ["seq"], sift=True))

    assert len(deduplicated_rows) == 303
    assert deduplicated_rows == rows(pick(df, ["a", "b"], ["seq"]))


def test_upsert_does_not_shuffle_unchanged_rows(notes, warehouse, bytes_shuffled):
    table = replace(
        NOTES, columns=NOTES.columns | {"id": "bigint"}, generated={"id": "-k"}
    )
    warehouse.append(table, notes)
    batch_df = notes.filter("k < 3").selectExpr(
        "k", "day + 1 as day", "'new' as text", "seq"
    )

    shuffle_bytes = bytes_shuffled(lambda: warehouse.upsert(table, batch_df))

    expected_df = batch_df.union(notes.filter("k >= 3")).selectExpr("*", "-k as id")
    assert rows(warehouse.read(table)) == rows(expected_df)
    assert shuffle_bytes < TEXT_BYTES / 50


def test_replayed_batch_is_noop_unless_a_value_differs(notes, warehouse):
    for _ in range(2):
        warehouse.upsert(NOTES, notes, ["seq"], keep_newer=True)
    assert warehouse.version(NOTES) == 1

    corrected_df = notes.selectExpr("k", "day", "if(k = 7, 'new', text) as text", "seq")
    warehouse.upsert(NOTES, corrected_df, ["seq"], keep_newer=True)

    assert rows(warehouse.read(NOTES)) == rows(corrected_df)


def test_write_skips_repartition_only_if_file_count_stays_low(
    notes, warehouse, bytes_shuffled
):
    dated_df = notes.selectExpr(
        "k", "date'2024-01-01' + int(k div 100) as day", "text", "seq"
    )
    clustered_df = materialize(dated_df)
    shuffled_df = materialize(dated_df.repartition(8))
    shuffled_table = replace(NOTES, name="mixed")

    shuffle_bytes = bytes_shuffled(
        lambda: warehouse.upsert(NOTES, clustered_df, ["seq"], sift=True)
    )
    warehouse.upsert(shuffled_table, shuffled_df, ["seq"], sift=True)

    assert (
        rows(warehouse.read(NOTES))
        == rows(warehouse.read(shuffled_table))
        == rows(dated_df)
    )
    assert shuffle_bytes < TEXT_BYTES / 5
    assert len(warehouse.read(shuffled_table).inputFiles()) <= 3 * len(
        warehouse.listing(shuffled_table)
    )


def test_upsert_change_log_compares_only_batch_rows(notes, warehouse, bytes_shuffled):
    warehouse.append(NOTES, notes.filter("k > 0"))
    warehouse.log_changes(NOTES, ["k", "text"])
    batch_df = notes.filter("k < 4").selectExpr(
        "k", "day", "if(k = 2, 'new', text) as text", "seq"
    )

    shuffle_bytes = bytes_shuffled(lambda: warehouse.upsert(NOTES, batch_df))

    assert rows(warehouse.logged_changes(NOTES, since=1)) == [
        (0, "inserted"),
        (2, "updated"),
    ]
    assert shuffle_bytes < TEXT_BYTES / 50


def test_staging_shuffles_only_duplicated_events(
    spark, tmp_path, warehouse, bytes_shuffled
):
    events_df = spark.range(ROW_COUNT).selectExpr(
        "id",
        "timestamp_ntz'2024-01-01' event_ts",
        "'note' event_type",
        f"{TEXT_EXPR} event_value",
    )
    events_df.union(events_df.filter("id < 9")).coalesce(1).write.parquet(
        f"{tmp_path}/bonus_outbox.parquet"
    )
    extracts = Extracts(spark, str(tmp_path))

    shuffle_bytes = bytes_shuffled(
        lambda: run([staging.BONUS_EVENTS], extracts, warehouse)
    )

    assert rows(warehouse.read(staging.BONUS_EVENTS.table)) == rows(events_df)
    assert shuffle_bytes < TEXT_BYTES / 5


def test_incremental_foreign_key_audit_shuffles_few_parent_rows(
    spark, notes, warehouse, bytes_shuffled
):
    foreign_key = ForeignKey("link_note", "note", NOTES, "k")
    links = Table("links", {"note": "int"}, foreign_keys=(foreign_key,))
    audited_warehouse = Warehouse(spark, warehouse.path, audit=True)
    audited_warehouse.append(NOTES, notes)
    audited_warehouse.append(links, create_df(spark, links.schema, [(1,)]))

    shuffle_bytes = bytes_shuffled(
        lambda: audited_warehouse.append(links, create_df(spark, links.schema, [(2,)]))
    )
    with pytest.raises(ValidationError) as exc_info:
        audited_warehouse.append(
            links, create_df(spark, links.schema, [(3,), (ROW_COUNT,)])
        )

    assert shuffle_bytes < ROW_COUNT
    assert exc_info.value.counts == {"link_note": 1}


def test_tables_are_compressed_with_zstandard(notes, warehouse):
    warehouse.append(NOTES, notes)

    files = Path(warehouse.path).glob("**/*.parquet")
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {
        "ZSTD"
    }


def test_warehouse_restart_simulates_failure_before_saving_both_fact_cursors(
    spark, landing, monkeypatch
):
    unsaved_cursor_tables = []

    def fake_run(steps, reader, warehouse, leave_cursors=()):
        unsaved_cursor_tables.append(
            {step.table for step in steps if step in leave_cursors}
        )

    monkeypatch.setattr(full_load, "run", fake_run)
    full_load.warehouse_restart(spark, landing.land())

    assert unsaved_cursor_tables == [
        set(),
        {FACT_DELIVERIES, FACT_PRODUCT_SALES},
        set(),
        set(),
    ]
