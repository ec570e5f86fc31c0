"""Load steps that write the landed extracts to the staging tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record, unwrap_extended_json
from dishledger.functions.times import timestamp_literal
from dishledger.loading import (
    Batch,
    IngestSpec,
    LoadStep,
    SharedParse,
    BatchWriter,
    run,
    build_typed_ingest_spec,
)
from dishledger.operators import merge
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.key_filter import build_duplicate_key_filter
from dishledger.sources import deliveries, documents, extracts, outbox, pages
from dishledger.sources.extracts import Extracts, Source
from dishledger.staging import tables
from dishledger.storage.quarantine import keep_original
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

# Staging doesn't validate delivery ratings or amounts; the fact loads do.
STAGEABLE_DELIVERIES = replace(
    extracts.FEED_DELIVERIES, optional=("rate", "order_sum", "tip_sum"), rules=()
)

# Staging doesn't parse events, so repartitioning the outbox would be an unnecessary shuffle.
_UNPARSED_OUTBOX = replace(extracts.BONUS_OUTBOX, holds_json=False)


def _write_ranks(warehouse: Warehouse, batch: Batch) -> None:
    warehouse.upsert(
        tables.STG_BONUS_RANKS, batch.accepted, ["fetched_at"], keep_newer=True
    )


def _write_accounts(warehouse: Warehouse, batch: Batch) -> None:
    warehouse.insert_absent(tables.STG_BONUS_USERS, batch.accepted, ["fetched_at"])


def _write_events(warehouse: Warehouse, batch: Batch) -> None:
    # Ids increase with time, so events arrive clustered by month. Only duplicates need a shuffle,
    # and repartitioning by id range co-locates them while preserving the clustering by month.
    duplicates, unique = build_duplicate_key_filter(batch.accepted, ["id"]).split(
        batch.accepted
    )
    repartitioned = duplicates.withColumn(
        "id_range", F.shiftright("id", 14)
    ).repartition("id_range")
    deduplicated = repartitioned.dropDuplicates(["id_range", "id"]).drop("id_range")
    warehouse.insert_absent(tables.STG_BONUS_EVENTS, unique.unionByName(deduplicated))


def _validate_documents(rows: DataFrame) -> DataFrame:
    return _with_plain_json(documents.validate_documents(rows, documents.ENVELOPE))


def _validate_parsed_documents(parsed: DataFrame) -> DataFrame:
    validated = parsed.select("seq", "fetched_at", "doc", "envelope.*")
    return _with_plain_json(keep_original(validated, F.col("doc")))


def _with_plain_json(validated: DataFrame) -> DataFrame:
    return validated.withColumn(
        "object_value", unwrap_extended_json(F.col("doc"))
    ).drop("doc")


def _write_documents(table: Table, warehouse: Warehouse, batch: Batch) -> None:
    rows = batch.accepted.withColumnsRenamed({"_id": "object_id", "seq": "source_seq"})
    update_columns = ["object_value", "source_seq"]
    warehouse.upsert(
        table, rows, ["source_seq"], update_columns, keep_newer=True, sift=True
    )


def _validate_paged_list(rows: DataFrame) -> DataFrame:
    return (
        pages.validate_records(rows)
        .withColumn("record", F.to_json("record"))
        .drop("name")
    )


def _write_paged_list(table: Table, warehouse: Warehouse, batch: Batch) -> None:
    records = pages.filter_records(batch.accepted)
    rows = records.select("object_id", "record", "fetched_at", "seq", "position")
    warehouse.upsert(
        table,
        rows.toDF(*table.columns),
        ["source_seq", "source_position"],
        keep_newer=True,
    )


def deduplicate_deliveries(feed: DataFrame, sift: bool = False) -> DataFrame:
    """Return the latest row per order, delivery and courier from a feed validated for staging."""
    key_columns = tables.STG_DELIVERIES.key
    order_sum = F.col("order_sum").alias("sum")
    record = to_json_record(
        *key_columns, "order_ts", "delivery_ts", "rate", order_sum, "tip_sum"
    )
    return last_per_key(feed, key_columns, ["seq"], sift).select(
        *key_columns,
        record.alias("delivery_json"),
        "order_ts",
        "delivery_ts",
        F.col("fetched_at").alias("update_ts"),
        F.col("seq").alias("source_seq"),
    )


def _write_deliveries(warehouse: Warehouse, batch: Batch) -> None:
    rows = deduplicate_deliveries(batch.accepted, sift=True)
    warehouse.upsert(
        tables.STG_DELIVERIES, rows, ["source_seq"], keep_newer=True, keys_repeat=False
    )


def _build_typed_load(
    table: Table, source: Source, writer: BatchWriter, start: int | None = None
) -> LoadStep:
    return LoadStep(
        table.name,
        table,
        build_typed_ingest_spec(table.name, source),
        writer,
        start=start,
    )


def _build_document_load(table: Table, collection: Source) -> LoadStep:
    shared_parse = SharedParse(
        documents.SHARED_PARSERS[collection], _validate_parsed_documents
    )
    ingest_spec = IngestSpec(
        table.name, collection, _validate_documents, shared=shared_parse
    )
    return LoadStep(table.name, table, ingest_spec, partial(_write_documents, table))


def _build_paged_list_load(table: Table, feed: Source) -> LoadStep:
    ingest_spec = IngestSpec(
        table.name, feed, _validate_paged_list, row_key=("seq", "position")
    )
    return LoadStep(table.name, table, ingest_spec, partial(_write_paged_list, table))


BONUS_RANKS = _build_typed_load(
    tables.STG_BONUS_RANKS, extracts.BONUS_RANKS, _write_ranks
)
BONUS_USERS = _build_typed_load(
    tables.STG_BONUS_USERS, extracts.BONUS_USERS, _write_accounts
)
BONUS_EVENTS = _build_typed_load(
    tables.STG_BONUS_EVENTS,
    _UNPARSED_OUTBOX,
    _write_events,
    start=outbox.INITIAL_CURSOR,
)
USERS = _build_document_load(tables.STG_ORDER_USERS, extracts.USER_DOCS)
MENUS = _build_document_load(tables.STG_ORDER_RESTAURANTS, extracts.RESTAURANT_DOCS)
ORDERS = _build_document_load(tables.STG_ORDER_ORDERS, extracts.ORDER_DOCS)
COURIERS = _build_paged_list_load(tables.STG_DELIVERY_COURIERS, extracts.COURIER_PAGES)
RESTAURANTS = _build_paged_list_load(
    tables.STG_DELIVERY_RESTAURANTS, extracts.RESTAURANT_PAGES
)
DELIVERIES = _build_typed_load(
    tables.STG_DELIVERIES, STAGEABLE_DELIVERIES, _write_deliveries
)


def stage_documents(
    load: LoadStep,
    raw_extracts: Extracts,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    look_back: timedelta = documents.LOOK_BACK,
    cap: int | None = None,
) -> None:
    """Stage a collection incrementally, or backfill part of it without advancing the cursor.

    The options only select which documents to load. All versions of a selected document are
    merged, and all invalid rows are quarantined.

    Args:
        as_of: Load only documents that changed within ``look_back`` before this time.
        cap: Load at most this many unstaged documents, oldest first. The next call continues
            with the rest.
    """
    if as_of is None and cap is None:
        run([load], raw_extracts, warehouse)
        return
    rows = raw_extracts.read(load.intake.source)
    is_recent = F.lit(True)
    if as_of is not None:
        rows = rows.filter(F.col("fetched_at") <= timestamp_literal(as_of))
        is_recent = F.col("update_ts") > timestamp_literal(as_of - look_back)
    batch = load.intake.take(rows, warehouse)
    versions = batch.accepted.selectExpr("_id as object_id", "seq", "update_ts")
    selected = last_per_key(versions, ["object_id"], ["seq"]).filter(is_recent)
    if cap is not None:
        staged = warehouse.read(load.table).select("object_id", "source_seq")
        pending = selected.join(staged, "object_id", "left").filter(
            "(seq <= source_seq) is not true"
        )
        selected = documents.get_oldest_batch(pending, cap)
    rows_to_merge = merge.filter_by_keys(
        batch.screened, selected.selectExpr("object_id as _id"), ["_id"]
    )
    load.store(warehouse, replace(batch, screened=rows_to_merge))


def stage_deliveries(
    raw_extracts: Extracts,
    warehouse: Warehouse,
    run_date: date | None = None,
    look_back: timedelta = deliveries.LOOK_BACK,
) -> None:
    """Stage deliveries incrementally, or reprocess the lookback window before ``run_date``."""
    if run_date is None:
        run([DELIVERIES], raw_extracts, warehouse)
        return
    feed = raw_extracts.read(extracts.FEED_DELIVERIES)
    rows_in_window = feed.filter(
        deliveries.is_in_lookback_window(timestamp_literal(run_date), look_back)
    )
    DELIVERIES.store(warehouse, DELIVERIES.intake.take(rows_in_window, warehouse))
