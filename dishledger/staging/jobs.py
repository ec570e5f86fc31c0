"""Jobs that incrementally load one staging table and return it.

Each job takes the Spark session, the landing directory and the warehouse directory. If no
warehouse directory is given, it loads into a temporary warehouse. All jobs are idempotent.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.times import day_of
from dishledger.loading import LoadStep, update_warehouse
from dishledger.operators import checks, merge
from dishledger.sources import deliveries, documents
from dishledger.sources.extracts import FEED_DELIVERIES, Extracts
from dishledger.staging import loads
from dishledger.staging.tables import STG_DELIVERIES
from dishledger.storage.warehouse import Warehouse


def _stage_and_read(
    spark: SparkSession, sources: str, warehouse: str | None, load: LoadStep
) -> DataFrame:
    return update_warehouse(spark, sources, warehouse, load).read(load.table)


def stg_bonus_ranks(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each loyalty rank from the latest snapshot containing it. Deletes aren't propagated."""
    return _stage_and_read(spark, sources, warehouse, loads.BONUS_RANKS).drop(
        "fetched_at"
    )


def stg_bonus_users(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Stage bonus accounts by id, keeping the first user seen for each account."""
    return _stage_and_read(spark, sources, warehouse, loads.BONUS_USERS).drop(
        "fetched_at"
    )


def stg_bonus_events(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Stage every outbox event exactly once and unchanged, regardless of type or payload."""
    return _stage_and_read(spark, sources, warehouse, loads.BONUS_EVENTS)


def stg_order_users(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
    look_back: timedelta = documents.LOOK_BACK,
    cap: int | None = None,
) -> DataFrame:
    """Stage each user's latest document as plain JSON. See ``stage_documents`` for the options."""
    store = Warehouse(spark, warehouse)
    loads.stage_documents(
        loads.USERS, Extracts(spark, sources), store, as_of, look_back, cap
    )
    return store.read(loads.USERS.table)


def stg_order_restaurants(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
    look_back: timedelta = documents.LOOK_BACK,
    cap: int | None = None,
) -> DataFrame:
    """Stage each restaurant's latest document, including its menu, as plain JSON."""
    store = Warehouse(spark, warehouse)
    loads.stage_documents(
        loads.MENUS, Extracts(spark, sources), store, as_of, look_back, cap
    )
    return store.read(loads.MENUS.table)


def stg_order_orders(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
    look_back: timedelta = documents.LOOK_BACK,
    cap: int | None = None,
) -> DataFrame:
    """Stage each order's latest document as plain JSON, regardless of status."""
    store = Warehouse(spark, warehouse)
    loads.stage_documents(
        loads.ORDERS, Extracts(spark, sources), store, as_of, look_back, cap
    )
    return store.read(loads.ORDERS.table)


def stg_delivery_couriers(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Stage each courier's latest record from the delivery service, with its load timestamp."""
    return _stage_and_read(spark, sources, warehouse, loads.COURIERS)


def stg_delivery_restaurants(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Stage each restaurant's latest record from the delivery service, with its load timestamp."""
    return _stage_and_read(spark, sources, warehouse, loads.RESTAURANTS)


def stg_deliveries(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    run_date: date | None = None,
    look_back: timedelta = deliveries.LOOK_BACK,
) -> DataFrame:
    """Stage the latest row per order, delivery and courier. A reassigned delivery has two rows."""
    store = Warehouse(spark, warehouse)
    loads.stage_deliveries(Extracts(spark, sources), store, run_date, look_back)
    return store.read(STG_DELIVERIES)


def lookup_by_key(spark: SparkSession, sources: str, rating: int = 1) -> DataFrame:
    """Return the staged state of every delivery ever given ``rating``, for complaint review."""
    feed = Extracts(spark, sources).read(FEED_DELIVERIES)
    valid_deliveries = feed.filter(checks.is_valid(loads.STAGEABLE_DELIVERIES))
    staged = loads.deduplicate_deliveries(valid_deliveries).drop("delivery_json")
    return merge.filter_by_keys(
        staged, feed.filter(F.col("rate") == rating), STG_DELIVERIES.key
    )


def lookback_replay(
    spark: SparkSession, sources: str, look_back: timedelta = deliveries.LOOK_BACK
) -> DataFrame:
    """Check whether a daily lookback window is long enough by staging only the rows it captures.

    ``status`` is ``missed`` if no run would have read the delivery, ``stale`` if a correction
    arrived outside the window, and ``current`` otherwise.
    """
    feed = Extracts(spark, sources).read(FEED_DELIVERIES)
    feed = feed.filter(checks.is_valid(loads.STAGEABLE_DELIVERIES))
    is_in_window = deliveries.is_in_lookback_window(
        day_of("fetched_at").cast("timestamp_ntz"), look_back
    )
    temp_warehouse = Warehouse(spark)
    temp_warehouse.upsert(
        STG_DELIVERIES,
        loads.deduplicate_deliveries(feed.filter(is_in_window)),
        ["source_seq"],
    )

    key_columns = list(STG_DELIVERIES.key)
    values = F.struct(
        *[name for name in deliveries.VALUE_COLUMNS if name not in key_columns]
    )
    read_stats = feed.groupBy(*key_columns).agg(
        F.count_if(is_in_window).alias("reads_captured"),
        F.max("seq").alias("latest_seq"),
        F.max_by(values, "seq").alias("latest"),
        F.max_by(values, F.when(is_in_window, F.col("seq"))).alias("staged"),
    )
    staged = temp_warehouse.read(STG_DELIVERIES).selectExpr(
        *key_columns, "source_seq as staged_seq"
    )
    return read_stats.join(staged, key_columns, "left").selectExpr(
        *key_columns,
        "reads_captured",
        "staged_seq",
        "latest_seq",
        """case when staged_seq is null then 'missed'
                when staged <=> latest then 'current'
                else 'stale' end as status""",
    )
