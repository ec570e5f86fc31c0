"""Load outbox events into one table per event type and maintain each bonus account's state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.money import AMOUNT_TYPE
from dishledger.functions.times import day_of
from dishledger.loading import Batch, IngestSpec, LoadStep
from dishledger.operators.checks import REASONS
from dishledger.operators.frames import union_all
from dishledger.sources import outbox
from dishledger.sources.extracts import BONUS_OUTBOX
from dishledger.storage.layout import get_partitions
from dishledger.storage.quarantine import ORIGINAL_COLUMN, read_quarantine
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

_BALANCE_COLUMNS = {
    "balance_ts": "timestamp_ntz",
    "balance_event_id": "bigint",
    "balance": AMOUNT_TYPE,
}
_RANK_COLUMNS = {
    "rank_ts": "timestamp_ntz",
    "rank_event_id": "bigint",
    "rank_id": "bigint",
    "rank_name": "string",
}
BONUS_ACCOUNTS = Table(
    "bonus_accounts",
    {"user_id": "bigint"} | _BALANCE_COLUMNS | _RANK_COLUMNS,
    key=("user_id",),
    optional=(*_BALANCE_COLUMNS, *_RANK_COLUMNS),
    buckets=64,
)

_EVENT_KEY = {"event_id": "bigint", "event_ts": "timestamp_ntz", "event_type": "string"}
_EVENT_QUARANTINE = "outbox_events"


def _validate_events_of_type(event_type: str, rows: DataFrame) -> DataFrame:
    return outbox.screen_events(rows, event_type).withColumn(
        "event_type", F.lit(event_type)
    )


def _validate_all_events(rows: DataFrame) -> DataFrame:
    """Parse and validate each event against its type's schema. Unknown types are rejected."""
    unknown_df = rows.filter(~F.col("event_type").isin(*outbox.PAYLOADS)).selectExpr(
        "id as event_id",
        "event_ts",
        "event_type",
        f"array('event_type: unknown') as {REASONS}",
        f"event_value as {ORIGINAL_COLUMN}",
    )
    known_dfs = [
        _validate_events_of_type(event_type, rows) for event_type in outbox.PAYLOADS
    ]
    return union_all([*known_dfs, unknown_df], fill_missing=True)


def _write_events(
    event_type: str, table: Table, warehouse: Warehouse, batch: Batch
) -> None:
    events = batch.accepted.filter(F.col("event_type") == event_type)
    warehouse.insert_absent(table, events.dropDuplicates(["event_id"]))


_EVENT_INTAKE = IngestSpec(
    _EVENT_QUARANTINE, BONUS_OUTBOX, _validate_all_events, row_key=tuple(_EVENT_KEY)
)


def _build_event_load(event_type: str) -> LoadStep:
    table = Table(
        f"events/{event_type}",
        outbox.columns(event_type),
        key=("event_id",),
        month_of="event_ts",
    )
    return LoadStep(
        table.name, table, _EVENT_INTAKE, partial(_write_events, event_type, table)
    )


EVENT_LOADS_BY_TYPE = {
    event_type: _build_event_load(event_type) for event_type in outbox.PAYLOADS
}


def daily_event_counts(warehouse: Warehouse) -> DataFrame:
    """Count loaded and quarantined events by type and day."""
    loaded_dfs = [
        warehouse.read(load.table).selectExpr(
            "event_id", "event_ts", f"'{event_type}' as event_type", "false as bad"
        )
        for event_type, load in EVENT_LOADS_BY_TYPE.items()
    ]
    quarantined_df = read_quarantine(
        warehouse, _EVENT_QUARANTINE, _EVENT_KEY
    ).selectExpr(*_EVENT_KEY, "true as bad")
    return (
        union_all([*loaded_dfs, quarantined_df])
        .groupBy("event_type", day_of("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("bad").alias("quarantined"),
            F.max("event_id").alias("last_id"),
        )
    )


def _validate_account_events(rows: DataFrame) -> DataFrame:
    def build_updates(event_type: str, prefix: str) -> DataFrame:
        events = outbox.screen_events(rows, event_type)
        return events.selectExpr(
            "*", f"event_ts as {prefix}_ts", f"event_id as {prefix}_event_id"
        )

    updates = [
        build_updates(outbox.BALANCE, "balance"),
        build_updates(outbox.RANK, "rank"),
    ]
    return union_all(updates, fill_missing=True)


def _upsert_accounts(warehouse: Warehouse, batch: Batch) -> None:
    """Upsert each account's latest balance and latest rank, ordered by event time and then ID."""
    buckets = get_partitions(BONUS_ACCOUNTS, batch.accepted)
    existing_df = warehouse.read(BONUS_ACCOUNTS, buckets)
    latest_df = (
        existing_df.unionByName(batch.accepted.select(*existing_df.columns))
        .groupBy("user_id")
        .agg(
            F.max(F.struct(*_BALANCE_COLUMNS)).alias("b"),
            F.max(F.struct(*_RANK_COLUMNS)).alias("r"),
        )
    )
    warehouse.replace(
        BONUS_ACCOUNTS, latest_df.select("user_id", "b.*", "r.*"), buckets
    )


ACCOUNTS = LoadStep(
    BONUS_ACCOUNTS.name,
    BONUS_ACCOUNTS,
    IngestSpec(
        BONUS_ACCOUNTS.name,
        BONUS_OUTBOX,
        _validate_account_events,
        row_key=("event_id",),
    ),
    _upsert_accounts,
)
