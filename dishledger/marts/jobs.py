"""End-to-end jobs that build a mart from landed extracts, publish it and return it.

Each job writes to ``warehouse``, or to a scratch warehouse if none is given. Rows that fail a
mart's checks are quarantined. All jobs are idempotent.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.times import timestamp_literal
from dishledger.loading import update_warehouse
from dishledger.marts import ledger
from dishledger.marts.refresh import (
    ITEMIZED_DELIVERIES,
    ITEMIZED_SALES,
    LEDGER,
    SETTLEMENT,
    STATEMENTS,
    Mart,
    quarantine_rejected_rows,
    publish,
    restate_from,
)
from dishledger.marts.tables import (
    COURIER_LEDGER,
    COURIER_PAYOUTS,
    DAILY_SETTLEMENT,
    LEGACY_LEDGER,
    mart_quarantine_table,
)
from dishledger.operators import checks, merge
from dishledger.session import run_concurrently
from dishledger.snowflake.derive import Derivation, get_snowflake_tables
from dishledger.snowflake.loads import DELIVERY_INTAKE, ORDER_INTAKE, PAYMENT_INTAKE
from dishledger.snowflake.tables import (
    DIM_COURIERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_RESTAURANTS,
    DIM_USERS,
)
from dishledger.sources.extracts import Extracts
from dishledger.storage.layout import get_month_partition
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse


def _refresh_and_read(
    mart: Mart,
    spark: SparkSession,
    sources: str,
    warehouse: str | None,
    strict: bool = False,
    first_open: date | None = None,
) -> DataFrame:
    if warehouse is not None:
        if first_open:
            mart.close_before(Warehouse(spark, warehouse), first_open)
        return update_warehouse(spark, sources, warehouse, mart.step(strict)).read(
            mart.table
        )
    # A scratch warehouse is never reused by a later run, so only the mart itself is persisted.
    store = Warehouse(spark)
    inputs = Derivation(Extracts(spark, sources), reread=mart.reread).get(*mart.inputs)
    publish(store, mart.table, mart.compute(*inputs), strict=strict)
    return store.read(mart.table)


def courier_ledger(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    strict: bool = False,
    first_open: date | None = None,
) -> DataFrame:
    """Compute each courier's monthly pay using the documented rating tiers.

    ``first_open`` closes the stored months that begin before it, for this and all later runs.
    """
    return _refresh_and_read(LEDGER, spark, sources, warehouse, strict, first_open)


def restaurant_settlement_daily(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    strict: bool = False,
    first_open: date | None = None,
) -> DataFrame:
    """Compute each restaurant's daily settlement from its closed orders.

    ``first_open`` closes the stored days before it, for this and all later runs.
    """
    return _refresh_and_read(SETTLEMENT, spark, sources, warehouse, strict, first_open)


def courier_ledger_as_coded(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the legacy ledger used for past payments. Rows are upserted and never deleted."""
    deliveries, couriers = get_snowflake_tables(
        spark, sources, warehouse, *LEDGER.inputs
    )
    ledger_df = LEDGER.named(ledger.legacy_monthly_pay(deliveries, couriers), couriers)
    validated_df = materialize(checks.screen(ledger_df, LEGACY_LEDGER))
    store = Warehouse(spark, warehouse)
    run_concurrently(
        spark,
        lambda: store.upsert(LEGACY_LEDGER, checks.accepted(validated_df)),
        lambda: quarantine_rejected_rows(
            store, mart_quarantine_table(LEGACY_LEDGER), validated_df
        ),
    )
    return store.read(LEGACY_LEDGER)


def courier_payout_run(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    run_date: date = date(2024, 4, 10),
) -> DataFrame:
    """Compute courier payouts for the month before ``run_date``. A rerun overwrites that month.

    Ledger rows that fail a check are written to ``quarantine/courier_payouts`` instead.
    """
    deliveries, couriers = get_snowflake_tables(
        spark, sources, warehouse, *LEDGER.inputs
    )
    partitions = [get_month_partition(ledger.paid_month(run_date))]
    ledger_df = LEDGER.compute(
        deliveries.filter(ledger.in_paid_month(run_date)), couriers
    )
    validated_df = materialize(checks.screen(ledger_df, COURIER_LEDGER))
    payout_date = F.lit(run_date.replace(day=ledger.PAY_DAY))
    payouts = checks.accepted(validated_df).withColumn("payout_date", payout_date)
    store = Warehouse(spark, warehouse)
    quarantine_rejected_rows(
        store,
        mart_quarantine_table(COURIER_LEDGER, COURIER_PAYOUTS.name),
        validated_df,
        partitions,
    )
    store.replace(COURIER_PAYOUTS, payouts, partitions)
    return store.read(COURIER_PAYOUTS, partitions)


def restaurant_settlement_monthly(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Build each restaurant's monthly statement: orders, bonuses, fee, amount owed and due date."""
    return _refresh_and_read(STATEMENTS, spark, sources, warehouse)


def join_sales_snowflake(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Denormalize the sales facts into one wide table that analysts can query without joins."""
    return _refresh_and_read(ITEMIZED_SALES, spark, sources, warehouse).drop(
        "restaurant_active_from"
    )


def join_delivery_snowflake(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Build the itemized ledger: one row per delivery, with its courier pay."""
    return _refresh_and_read(ITEMIZED_DELIVERIES, spark, sources, warehouse).drop(
        "courier_active_from"
    )


def _publish_if_absent(store: Warehouse, mart: Mart, derivation: Derivation) -> None:
    """Publish the mart only if it doesn't exist, so it is never reverted to an earlier state."""
    if store.version(mart.table) == 0:
        publish(store, mart.table, mart.compute(*derivation.get(*mart.inputs)))


def mart_refresh(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    published_at: datetime = datetime(2024, 3, 10),
) -> DataFrame:
    """Refresh the ledger and report how deliveries fetched since ``published_at`` change it.

    The ledger as of ``published_at`` is written to ``output`` unless one already exists, then the
    recomputed ledger is upserted into it. ``action`` is ``inserted``, ``updated``, ``unchanged``,
    or ``stale`` for a row with no recomputed match. Invalid recomputed rows are quarantined.
    """
    extracts = Extracts(spark, sources)
    current_state = Derivation(extracts)
    feed, orders, couriers = current_state.get(
        DELIVERY_INTAKE, DIM_ORDERS, DIM_COURIERS
    )
    as_of_feed = feed.filter(F.col("fetched_at") < timestamp_literal(published_at))
    as_of_state = Derivation(
        extracts,
        {DELIVERY_INTAKE: as_of_feed, DIM_ORDERS: orders, DIM_COURIERS: couriers},
    )
    store = Warehouse(spark, output)
    _, recomputed_df = run_concurrently(
        spark,
        lambda: _publish_if_absent(store, LEDGER, as_of_state),
        lambda: materialize(LEDGER.compute(*current_state.get(*LEDGER.inputs))),
    )
    quarantine_rejected_rows(
        store,
        mart_quarantine_table(COURIER_LEDGER),
        checks.screen(recomputed_df, COURIER_LEDGER),
    )
    recomputed_df = checks.conform_to_schema(
        recomputed_df.filter(checks.is_valid(COURIER_LEDGER)), COURIER_LEDGER
    )
    merged_df = materialize(
        merge.upsert(store.read(COURIER_LEDGER), recomputed_df, COURIER_LEDGER.key)
    )
    store.upsert(COURIER_LEDGER, merged_df.filter("action in ('inserted', 'updated')"))
    return merged_df.replace("kept", "stale", "action")


def settlement_period_replace(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    published_at: datetime = datetime(2024, 3, 10),
    first_open: date = date(2024, 3, 1),
) -> DataFrame:
    """Write the settlement as of ``published_at`` to ``output``, then restate its open days.

    Days before ``first_open`` are closed: late-arriving orders and corrections don't change them.
    If ``output`` already contains a settlement, it is only restated.
    """
    extracts = Extracts(spark, sources)
    current_state = Derivation(extracts)
    shared_inputs = (
        ORDER_INTAKE,
        PAYMENT_INTAKE,
        DIM_USERS,
        DIM_RESTAURANTS,
        DIM_PRODUCTS,
    )
    overrides = dict(zip(shared_inputs, current_state.get(*shared_inputs), strict=True))
    for spec in (ORDER_INTAKE, PAYMENT_INTAKE):
        is_before_cutoff = F.col(spec.source.time_column) < timestamp_literal(
            published_at
        )
        overrides[spec] = overrides[spec].filter(is_before_cutoff)
    as_of_state = Derivation(extracts, overrides)
    is_restated = F.col("settlement_date") >= F.lit(first_open)
    store = Warehouse(spark, output)
    _, recomputed_df = run_concurrently(
        spark,
        lambda: _publish_if_absent(store, SETTLEMENT, as_of_state),
        lambda: materialize(
            SETTLEMENT.compute(*current_state.get(*SETTLEMENT.inputs)).filter(
                is_restated
            )
        ),
    )
    restate_from(
        store,
        DAILY_SETTLEMENT,
        recomputed_df,
        SETTLEMENT.close_before(store, first_open),
    )
    return store.read(DAILY_SETTLEMENT).withColumn("restated", is_restated)
