"""Incremental loads of the dimensions and facts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.loading import (
    Batch,
    IngestSpec,
    LoadStep,
    RowValidator,
    SharedParse,
    build_typed_ingest_spec,
)
from dishledger.operators import merge, scd2
from dishledger.operators.key_filter import build_key_filter
from dishledger.operators.resolve import Resolution, split_unmatched
from dishledger.session import run_concurrently
from dishledger.snowflake import dimensions, facts
from dishledger.snowflake.tables import (
    COURIER_NAME_HISTORY,
    DIM_COURIERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_RESTAURANTS,
    DIM_TIMESTAMPS,
    DIM_USERS,
    FACT_DELIVERIES,
    FACT_PRODUCT_SALES,
    PENDING_DELIVERIES,
    PENDING_PAYMENTS,
    RESTAURANT_NAME_HISTORY,
    NameHistory,
)
from dishledger.snowflake.upkeep import (
    propagate_late_versions,
    propagate_order_date_changes,
    record_renames,
)
from dishledger.sources import documents
from dishledger.sources.extracts import (
    BONUS_OUTBOX,
    FEED_DELIVERIES,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Source,
)
from dishledger.storage.layout import get_partitions
from dishledger.storage.quarantine import quarantine
from dishledger.storage.scratch import materialize, materialize_with_metrics
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

# A negative price rejects only the item, not its whole menu, so items are quarantined separately.
MENU_ITEM_QUARANTINE = "menu_items"


def _write_users(warehouse: Warehouse, batch: Batch) -> None:
    warehouse.insert_absent(DIM_USERS, dimensions.users(batch.accepted))


def _write_name_history(
    history: NameHistory, warehouse: Warehouse, batch: Batch
) -> None:
    observations = dimensions.sightings(batch.accepted, history)
    buckets = (
        get_partitions(history.versions, observations)
        if warehouse.version(history.versions)
        else set()
    )
    existing_versions = warehouse.read(history.versions, buckets)
    merged_versions = scd2.merge_versions(
        existing_versions,
        observations,
        history.key,
        [history.name],
        dimensions.ARRIVAL_ORDER,
        skip_unchanged=True,
        earlier_sightings=warehouse.read(history.sightings, buckets),
    )

    def write_versions(versions: DataFrame) -> None:
        if buckets:
            versions = materialize(versions)
            record_renames(warehouse, history, existing_versions, versions)
        warehouse.replace(history.versions, versions, buckets)

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_absent(history.sightings, observations),
        lambda: write_versions(merged_versions),
    )


def _write_timestamps(column: str, rows: DataFrame, warehouse: Warehouse) -> None:
    warehouse.insert_absent(DIM_TIMESTAMPS, dimensions.build_timestamps(rows, column))


def _write_order_timestamps(warehouse: Warehouse, batch: Batch) -> None:
    _write_timestamps("order_ts", batch.accepted, warehouse)


def _write_delivery_timestamps(warehouse: Warehouse, batch: Batch) -> None:
    # Add a timestamp to the time dimension even if its row fails other validation rules.
    _write_timestamps("delivery_ts", batch.screened, warehouse)


def _write_products(warehouse: Warehouse, batch: Batch) -> int | None:
    propagate_late_versions(warehouse, DIM_PRODUCTS, RESTAURANT_NAME_HISTORY)
    restaurants = warehouse.read(DIM_RESTAURANTS)
    resolution = dimensions.resolve_menus(batch.accepted, restaurants)
    valid_products = dimensions.build_products(resolution.resolved, restaurants)
    rejected_items = dimensions.select_negative_price_items(resolution.resolved)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_absent(DIM_PRODUCTS, valid_products),
        lambda: quarantine(
            warehouse, MENU_ITEM_QUARANTINE, rejected_items, ["seq", "position"]
        ),
    )
    return resolution.first_miss


def upsert_order_queue(warehouse: Warehouse, queue: DataFrame) -> Resolution:
    """Upsert queued orders up to the first unmatched one and return the resolved/pending split."""
    propagate_late_versions(warehouse, DIM_ORDERS, RESTAURANT_NAME_HISTORY)
    restaurants = warehouse.read(DIM_RESTAURANTS)
    resolution = dimensions.resolve_orders(
        queue, warehouse.read(DIM_USERS), restaurants
    )
    orders = dimensions.build_orders(resolution.resolved, restaurants, sift=True)
    warehouse.upsert(
        DIM_ORDERS, orders, ["source_seq"], keep_newer=True, keys_repeat=False
    )
    return resolution


def _write_orders(warehouse: Warehouse, batch: Batch) -> int | None:
    return upsert_order_queue(warehouse, batch.accepted).first_miss


def _write_facts(
    warehouse: Warehouse,
    batch: Batch,
    pending_table: Table,
    look_up: Callable[[DataFrame], DataFrame],
    misses: Column,
    upsert: Callable[[DataFrame], None],
) -> None:
    """Resolve new and pending rows, upsert the matches, and save unmatched rows for retry.

    ``look_up`` may drop columns that the facts don't need. Pending rows retain all columns.
    """
    incoming = batch.accepted
    retries = merge.filter_new_rows(
        incoming,
        warehouse.read(pending_table).select(*incoming.columns),
        pending_table.key,
    )
    candidates = incoming.unionByName(retries)
    enriched, metrics = materialize_with_metrics(
        look_up(candidates), resolved=F.count_if(~misses)
    )
    if not batch.rows_read and not metrics["resolved"]:
        return
    resolution = split_unmatched(enriched, misses)
    upsert(resolution.resolved)
    unmatched = resolution.pending
    if set(candidates.columns) - set(unmatched.columns):
        flags = unmatched.drop(
            *[name for name in candidates.columns if name not in pending_table.key]
        )
        unmatched = (
            build_key_filter(flags, pending_table.key)
            .passing(candidates)
            .join(flags, list(pending_table.key))
        )
    # Remove rows from the pending table only after their facts have been written.
    warehouse.replace(pending_table, unmatched)


def _read_orders_for_lookup(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    """Read orders, prefiltered by the order keys in ``rows``.

    The initial load of ``table`` needs nearly all orders, so it skips the filter.
    """
    orders = warehouse.read(DIM_ORDERS)
    if warehouse.is_empty(table):
        return orders
    return build_key_filter(
        rows.selectExpr("order_id as order_key"), ["order_key"]
    ).passing(orders)


def _write_deliveries(warehouse: Warehouse, batch: Batch) -> None:
    propagate_order_date_changes(warehouse, FACT_DELIVERIES)
    propagate_late_versions(warehouse, FACT_DELIVERIES, COURIER_NAME_HISTORY)
    read_orders = partial(_read_orders_for_lookup, warehouse, FACT_DELIVERIES)
    couriers = warehouse.read(DIM_COURIERS)

    def upsert(resolved: DataFrame) -> None:
        deliveries = facts.deliveries(resolved, sift=True)
        warehouse.upsert(
            FACT_DELIVERIES,
            deliveries,
            ["source_seq"],
            keep_newer=True,
            keys_repeat=False,
        )

    _write_facts(
        warehouse,
        batch,
        PENDING_DELIVERIES,
        look_up=lambda rows: facts.look_up_deliveries(
            rows, read_orders(rows), couriers
        ),
        misses=facts.is_delivery_unmatched(),
        upsert=upsert,
    )


def _write_sales(warehouse: Warehouse, batch: Batch) -> None:
    propagate_order_date_changes(warehouse, FACT_PRODUCT_SALES)
    read_orders = partial(_read_orders_for_lookup, warehouse, FACT_PRODUCT_SALES)
    products = warehouse.read(DIM_PRODUCTS)

    def look_up(payments: DataFrame) -> DataFrame:
        return facts.look_up_payments(
            facts.select_payment_amounts(payments), read_orders(payments), products
        )

    def upsert(resolved: DataFrame) -> None:
        # The key includes the order, and stored sales are already in their order's date partition.
        sales = facts.build_product_sales(resolved, sift=True)
        order_by = dimensions.ARRIVAL_ORDER
        warehouse.upsert(
            FACT_PRODUCT_SALES,
            sales,
            order_by,
            keep_newer=True,
            keys_stay=True,
            keys_repeat=False,
        )

    _write_facts(
        warehouse,
        batch,
        PENDING_PAYMENTS,
        look_up=look_up,
        misses=facts.is_payment_unmatched(),
        upsert=upsert,
    )


def _build_name_history_load(history: NameHistory) -> LoadStep:
    name = history.versions.name
    spec = IngestSpec(
        name, history.feed, dimensions.screen_names, row_key=("seq", "position")
    )
    return LoadStep(name, history.versions, spec, partial(_write_name_history, history))


def _build_document_intake(
    name: str, collection: Source, validator: RowValidator, postprocess: RowValidator
) -> IngestSpec:
    shared_parse = SharedParse(documents.SHARED_PARSERS[collection], postprocess)
    return IngestSpec(name, collection, validator, shared=shared_parse)


USER_INTAKE = _build_document_intake(
    "dim_users", USER_DOCS, documents.screen_users, documents.as_users
)
MENU_INTAKE = _build_document_intake(
    "dim_products", RESTAURANT_DOCS, documents.screen_menus, documents.as_menus
)
ORDER_INTAKE = _build_document_intake(
    "dim_orders", ORDER_DOCS, dimensions.screen_order_queue, dimensions.as_order_queue
)
DELIVERY_INTAKE = build_typed_ingest_spec("fact_deliveries", FEED_DELIVERIES)
PAYMENT_INTAKE = IngestSpec(
    "fact_product_sales", BONUS_OUTBOX, facts.screen_payments, ("event_id",)
)

USERS = LoadStep("dim_users", DIM_USERS, USER_INTAKE, _write_users)
RESTAURANTS = _build_name_history_load(RESTAURANT_NAME_HISTORY)
COURIERS = _build_name_history_load(COURIER_NAME_HISTORY)
ORDER_TIMES = LoadStep(
    "order_times", DIM_TIMESTAMPS, ORDER_INTAKE, _write_order_timestamps
)
DELIVERY_TIMES = LoadStep(
    "delivery_times", DIM_TIMESTAMPS, DELIVERY_INTAKE, _write_delivery_timestamps
)
PRODUCTS = LoadStep(
    "dim_products", DIM_PRODUCTS, MENU_INTAKE, _write_products, needs=(RESTAURANTS,)
)
ORDERS = LoadStep(
    "dim_orders",
    DIM_ORDERS,
    ORDER_INTAKE,
    _write_orders,
    needs=(ORDER_TIMES, USERS, RESTAURANTS),
)
DELIVERIES = LoadStep(
    "fact_deliveries",
    FACT_DELIVERIES,
    DELIVERY_INTAKE,
    _write_deliveries,
    needs=(ORDERS, COURIERS, DELIVERY_TIMES),
)
SALES = LoadStep(
    "fact_product_sales",
    FACT_PRODUCT_SALES,
    PAYMENT_INTAKE,
    _write_sales,
    needs=(ORDERS, PRODUCTS),
)

DIMENSIONS = (
    USERS,
    RESTAURANTS,
    COURIERS,
    ORDER_TIMES,
    DELIVERY_TIMES,
    PRODUCTS,
    ORDERS,
)
FACTS = (DELIVERIES, SALES)
ALL = (*DIMENSIONS, *FACTS)
