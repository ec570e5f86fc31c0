"""Stream definitions and a backfill job for each.

To ingest from a landing folder, call ``start`` on a stream. A backfill job replays historical data
through its stream in ``batches`` micro-batches and returns the stored result. Given a
``warehouse``, it resumes where the previous call stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishledger.marts.refresh import LEDGER, SETTLEMENT
from dishledger.snowflake import loads
from dishledger.snowflake.jobs import select_business_columns
from dishledger.snowflake.tables import DIM_COURIERS, DIM_ORDERS, FACT_PRODUCT_SALES
from dishledger.sources.extracts import ORDER_DOCS, Extracts
from dishledger.storage.warehouse import Warehouse
from dishledger.streaming import bonus, orders
from dishledger.streaming.stream import Stream

OUTBOX_STAGING = Stream("outbox_staging", tuple(bonus.EVENT_LOADS_BY_TYPE.values()))
BONUS_ACCOUNTS = Stream("bonus_accounts", (bonus.ACCOUNTS,))
COURIER_NAMES = Stream("courier_names", (loads.COURIERS,))
ORDER_DIMENSION = Stream(
    "order_dimension",
    (loads.USERS, loads.ORDER_TIMES, orders.ORDERS),
    ordered=(ORDER_DOCS,),
)
PRODUCT_SALES = Stream("product_sales", (loads.SALES,))
COURIER_LEDGER = Stream(
    "courier_ledger", (loads.DELIVERY_TIMES, loads.DELIVERIES, LEDGER.step())
)
RESTAURANT_SETTLEMENT = Stream(
    "restaurant_settlement", (loads.SALES, SETTLEMENT.step())
)

STREAMS = {
    stream.name: stream
    for stream in (
        OUTBOX_STAGING,
        BONUS_ACCOUNTS,
        COURIER_NAMES,
        ORDER_DIMENSION,
        PRODUCT_SALES,
        COURIER_LEDGER,
        RESTAURANT_SETTLEMENT,
    )
}

REPLAY_BATCHES = 3


def _replay_stream(
    stream: Stream,
    spark: SparkSession,
    sources: str,
    warehouse: str | None,
    batches: int,
    order_by: str | None = None,
) -> Warehouse:
    store = Warehouse(spark, warehouse)
    stream.replay(Extracts(spark, sources), store, batches, order_by)
    return store


def stream_outbox_staging(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load each event once into its type's table or the quarantine, and return daily counts."""
    return bonus.daily_event_counts(
        _replay_stream(OUTBOX_STAGING, spark, sources, warehouse, batches)
    )


def stream_bonus_accounts(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load each bonus account's latest balance and rank. Late events never overwrite newer ones."""
    store = _replay_stream(BONUS_ACCOUNTS, spark, sources, warehouse, batches)
    accounts = store.read(bonus.BONUS_ACCOUNTS)
    return accounts.select(
        "user_id", "balance", "balance_ts", "rank_id", "rank_name", "rank_ts"
    )


def stream_scd2(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain the SCD Type 2 history of courier names from incoming courier list pages."""
    store = _replay_stream(
        COURIER_NAMES, spark, sources, warehouse, batches, order_by="fetched_at"
    )
    return select_business_columns(store.read(DIM_COURIERS))


def stream_order_dimension(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load the order dimension from order and user streams. Orders wait for their user to load."""
    store = _replay_stream(ORDER_DIMENSION, spark, sources, warehouse, batches)
    return select_business_columns(store.read(DIM_ORDERS))


def stream_product_sales(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain the sales fact table from incoming payments and their corrections."""
    store = _replay_stream(PRODUCT_SALES, spark, sources, warehouse, batches)
    return select_business_columns(store.read(FACT_PRODUCT_SALES)).drop("order_ts")


def stream_courier_ledger(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain the courier ledger. Each batch recomputes months that gained or lost deliveries."""
    return _replay_stream(COURIER_LEDGER, spark, sources, warehouse, batches).read(
        LEDGER.table
    )


def stream_restaurant_settlement(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain the daily settlement. Each batch recomputes the months whose sales changed."""
    store = _replay_stream(RESTAURANT_SETTLEMENT, spark, sources, warehouse, batches)
    return store.read(SETTLEMENT.table)
