"""Streaming tests covering restarts, failure recovery and out-of-order data."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dishledger.loading import LoadStep, run, build_typed_ingest_spec
from dishledger.marts.tables import COURIER_LEDGER, DAILY_SETTLEMENT
from dishledger.snowflake.tables import COURIER_NAME_HISTORY, DIM_COURIERS, DIM_ORDERS
from dishledger.sources.extracts import BONUS_OUTBOX, Extracts
from dishledger.staging.tables import STG_BONUS_EVENTS
from dishledger.storage.warehouse import Warehouse
from dishledger.streaming import bonus, jobs
from dishledger.streaming.orders import PENDING_ORDERS
from dishledger.streaming.stream import Stream
from tests.helpers import assert_matches_sql, list_metadata_files, rows, values
from tests.landing import line_item


@pytest.fixture
def catch_up(spark, landing, warehouse):
    """Return a function that lands the test data and runs a stream from its checkpoint to completion."""

    def resume_stream(stream, target=warehouse):
        extracts = Extracts(spark, landing.land())
        missing_steps = [
            step for step in stream.prerequisites if not target.version(step.table)
        ]
        run(missing_steps, extracts, target)
        stream.start(extracts, target).awaitTermination()

    return resume_stream


class LedgerFailureWarehouse(Warehouse):
    def replace(self, table, rows, parts=None):
        if table is COURIER_LEDGER:
            raise ConnectionError("stopped")
        return super().replace(table, rows, parts)


class SecondBatchFailureWarehouse(Warehouse):
    def replace(self, table, rows, parts=None):
        if table is DIM_COURIERS and self.version(table):
            raise ConnectionError("stopped")
        return super().replace(table, rows, parts)


def test_replay_splits_single_file_batch_across_partitions(spark, tmp_path, warehouse):
    # Use hashes as synthetic payloads so a few thousand events make a file large enough to split.
    spark.range(0, 6000, numPartitions=2).selectExpr(
        "id",
        "timestamp_ntz'2024-01-01' as event_ts",
        "'note' as event_type",
        "sha2(string(id), 512) as event_value",
    ).write.parquet(f"{tmp_path}/bonus_outbox.parquet")
    batch_partition_sizes = []

    def record_partition_sizes(_, batch):
        batch_partition_sizes.append(
            values(batch.accepted.groupBy(F.spark_partition_id()).count(), "count")
        )

    load = LoadStep(
        "notes",
        STG_BONUS_EVENTS,
        build_typed_ingest_spec("notes", BONUS_OUTBOX),
        record_partition_sizes,
    )
    Stream("notes", (load,)).replay(
        Extracts(spark, str(tmp_path)), warehouse, batches=2
    )

    assert [sum(sizes) for sizes in batch_partition_sizes] == [3000, 3000]
    assert min(map(len, batch_partition_sizes)) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_failed_job_resumes_from_checkpoint_and_rerun_is_idempotent(
    spark, data_dir, warehouse
):
    source_dir = str(data_dir / "sf0.001")
    failing_warehouse = SecondBatchFailureWarehouse(spark, warehouse.path)
    with pytest.raises(StreamingQueryException):
        jobs.COURIER_NAMES.replay(
            Extracts(spark, source_dir), failing_warehouse, 3, "fetched_at"
        )
    commits_dir = Path(warehouse.path, "streams/courier_names/replaying/commits")
    first_commit_mtime = (commits_dir / "0").stat().st_mtime_ns

    assert_matches_sql(
        jobs.stream_scd2(spark, source_dir, warehouse.path), "dim_couriers", source_dir
    )
    metadata_before_rerun = list_metadata_files(warehouse.path)
    jobs.stream_scd2(spark, source_dir, warehouse.path)

    observations = rows(warehouse.read(COURIER_NAME_HISTORY.sightings))
    assert sorted(file.name for file in commits_dir.glob("[0-9]*")) == ["0", "1", "2"]
    assert (commits_dir / "0").stat().st_mtime_ns == first_commit_mtime
    assert len(observations) == len(set(observations))
    assert list_metadata_files(warehouse.path) == metadata_before_rerun


def test_source_directory_is_streamed_without_copying_files(spark, landing, warehouse):
    for month, name in ((1, "Ada"), (2, "Ada Lane")):
        landing.courier("c1", name, at=f"2024-0{month}-01")
        couriers_df = jobs.stream_scd2(spark, landing.land(), warehouse.path)

    assert values(couriers_df, "courier_name") == ["Ada", "Ada Lane"]
    assert not list(Path(warehouse.path, "streams").rglob("*.parquet"))


def test_restart_completes_batch_that_failed_before_ledger_write(
    spark, landing, warehouse, catch_up
):
    landing.basics().courier("c2")
    landing.order("january", "2024-01-15")
    landing.order("february", "2024-02-15")
    landing.delivery("d1", "january", courier="c2")
    landing.delivery("d2", "february")
    catch_up(jobs.COURIER_LEDGER)

    landing.delivery("d1", "february", rate=1)
    with pytest.raises(StreamingQueryException):
        catch_up(jobs.COURIER_LEDGER, LedgerFailureWarehouse(spark, warehouse.path))
    catch_up(jobs.COURIER_LEDGER)

    columns = ("courier_id", "settlement_month", "rate_avg", "courier_order_sum")
    assert rows(warehouse.read(COURIER_LEDGER), *columns) == [("c1", 2, 3, 200)]


def test_daily_settlement_row_is_removed_and_restored_by_highest_event_id(
    landing, warehouse, catch_up
):
    landing.basics().order("o1")
    rewards = []
    for event_id, paid in ((100, 0), (300, 80), (200, 10), (400, 25)):
        landing.payment("o1", line_item("p1", 100, paid=paid), event_id=event_id)
        catch_up(jobs.RESTAURANT_SETTLEMENT)
        rewards.append(
            values(warehouse.read(DAILY_SETTLEMENT), "restaurant_reward_sum")
        )

    assert rewards == [[75], [], [], [50]]


def test_late_arriving_user_alone_triggers_load_of_pending_orders(
    landing, warehouse, catch_up
):
    landing.basics().order("o1", user="u2")
    landing.order("o2")
    catch_up(jobs.ORDER_DIMENSION)
    assert values(warehouse.read(PENDING_ORDERS), "order_key") == ["o1", "o2"]
    assert warehouse.is_empty(DIM_ORDERS)

    landing.user("u2")
    catch_up(jobs.ORDER_DIMENSION)

    assert values(warehouse.read(DIM_ORDERS), "order_key") == ["o1", "o2"]
    assert warehouse.is_empty(PENDING_ORDERS)


def test_later_batch_with_same_fetch_time_can_revert_rename(
    landing, warehouse, catch_up
):
    landing.courier("c1", "Ada", at="2024-01-01")
    landing.courier("c1", "Typo", at="2024-02-01")
    catch_up(jobs.COURIER_NAMES)
    assert warehouse.read(DIM_COURIERS).count() == 2

    landing.courier("c1", "Ada", at="2024-02-01")
    catch_up(jobs.COURIER_NAMES)

    assert rows(warehouse.read(DIM_COURIERS), "courier_name", "is_current") == [
        ("Ada", True)
    ]


def test_events_are_deduplicated_across_batches(landing, warehouse, catch_up):
    for newer_id in (10, 11):
        landing.balance(1, 5, event_id=1)
        landing.event("user_balance", "{", event_id=2)
        landing.event("promo", "{}", event_id=3)
        landing.balance(1, 5, event_id=newer_id)
        catch_up(jobs.OUTBOX_STAGING)

    counts = rows(
        bonus.daily_event_counts(warehouse), "event_type", "event_count", "quarantined"
    )
    assert counts == [("promo", 1, 1), ("user_balance", 4, 1)]


def test_running_stream_keeps_latest_balance_and_rank(spark, landing, warehouse):
    landing.balance(1, 50, at="2024-02-01")
    extracts = Extracts(spark, landing.land())
    query = jobs.BONUS_ACCOUNTS.start(extracts, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        landing.balance(1, 10, at="2024-01-01")
        landing.rank_change(1, 3, at="2023-01-01")
        landing.land()
        query.processAllAvailable()
    finally:
        query.stop()

    assert rows(warehouse.read(bonus.BONUS_ACCOUNTS), "balance", "rank_id") == [(50, 3)]
