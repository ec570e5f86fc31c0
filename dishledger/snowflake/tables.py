"""Definitions of the six dimensions, two fact tables and the auxiliary tables used to load them.

``id`` is a surrogate key, and each ``*_ref`` column is a foreign key to another table's ``id``.
Business keys are stored alongside the foreign keys, so most queries need no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from dishledger.functions.money import AMOUNT_TYPE, FEED_AMOUNT_TYPE
from dishledger.operators.keys import hash_key, time_key
from dishledger.sources import outbox
from dishledger.sources.extracts import (
    COURIER_PAGES,
    FEED_DELIVERIES,
    RESTAURANT_PAGES,
    Source,
    build_calendar_range_rule,
)
from dishledger.table import ForeignKey, Rule, Table, not_negative

_NAME_BUCKETS = 16


@dataclass(frozen=True)
class NameHistory:
    """An SCD2 name dimension with its source feed and log of observed names.

    ``renames`` logs the keys whose history changed in each table version and the earliest time
    affected. Other tables reference an SCD2 version by the ``key`` and ``version_start`` columns.
    """

    key: str
    name: str
    version_start: str
    feed: Source
    versions: Table
    sightings: Table
    renames: Table

    @property
    def version_id(self) -> str:
        """SQL expression for the ``id`` of the version that another table's row references."""
        return hash_key(self.key, self.version_start)


def _build_name_history(entity: str, feed: Source) -> NameHistory:
    key_column = f"{entity}_id"
    name_column = f"{entity}_name"
    observation_columns = {
        key_column: "string",
        name_column: "string",
        "active_from": "timestamp_ntz",
    }
    lineage_columns = {"source_seq": "bigint", "source_position": "int"}
    scd2_columns = {
        "active_to": "timestamp_ntz",
        "version_number": "int",
        "is_current": "boolean",
    }
    return NameHistory(
        key_column,
        name_column,
        f"{entity}_active_from",
        feed,
        Table(
            f"dim_{entity}s",
            {"id": "binary"} | observation_columns | scd2_columns | lineage_columns,
            key=(key_column, "active_from"),
            generated={"id": hash_key(key_column, "active_from")},
            buckets=_NAME_BUCKETS,
        ),
        Table(
            f"sightings/{entity}s",
            observation_columns | lineage_columns,
            (key_column, *lineage_columns),
            buckets=_NAME_BUCKETS,
        ),
        Table(
            f"renames/{entity}s",
            {key_column: "string", "since": "timestamp_ntz", "version": "int"},
        ),
    )


RESTAURANT_NAME_HISTORY = _build_name_history("restaurant", RESTAURANT_PAGES)
COURIER_NAME_HISTORY = _build_name_history("courier", COURIER_PAGES)
DIM_RESTAURANTS = RESTAURANT_NAME_HISTORY.versions
DIM_COURIERS = COURIER_NAME_HISTORY.versions

DIM_USERS = Table(
    "dim_users",
    {
        "id": "binary",
        "user_id": "string",
        "user_name": "string",
        "user_login": "string",
    },
    key=("user_id",),
    generated={"id": hash_key("user_id")},
)

DIM_TIMESTAMPS = Table(
    "dim_timestamps",
    {
        "id": "bigint",
        "ts": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "day": "int",
        "time": "string",
        "date": "date",
    },
    key=("ts",),
    generated={
        "id": time_key("ts"),
        "year": "year(ts)",
        "month": "month(ts)",
        "day": "day(ts)",
        "time": "right(string(ts), 8)",
        "date": "date(ts)",
    },
    rules=(build_calendar_range_rule("ts"),),
)

DIM_PRODUCTS = Table(
    "dim_products",
    {
        "id": "binary",
        "product_id": "string",
        "product_name": "string",
        "product_price": AMOUNT_TYPE,
        "active_from": "timestamp_ntz",
        "active_to": "timestamp_ntz",
        "restaurant_id": "string",
        "restaurant_active_from": "timestamp_ntz",
        "restaurant_ref": "binary",
        "fetched_at": "timestamp_ntz",
    },
    key=("product_id",),
    generated={
        "id": hash_key("product_id"),
        "restaurant_ref": RESTAURANT_NAME_HISTORY.version_id,
    },
    rules=not_negative("product_price"),
    foreign_keys=(ForeignKey("product_restaurant", "restaurant_ref", DIM_RESTAURANTS),),
)

DIM_ORDERS = Table(
    "dim_orders",
    {
        "id": "binary",
        "order_key": "string",
        "order_status": "string",
        "order_ts": "timestamp_ntz",
        "user_id": "string",
        "restaurant_id": "string",
        "restaurant_active_from": "timestamp_ntz",
        "user_ref": "binary",
        "timestamp_ref": "bigint",
        "restaurant_ref": "binary",
        "fetched_at": "timestamp_ntz",
        "source_seq": "bigint",
    },
    key=("order_key",),
    generated={
        "id": hash_key("order_key"),
        "user_ref": hash_key("user_id"),
        "timestamp_ref": time_key("order_ts"),
        "restaurant_ref": RESTAURANT_NAME_HISTORY.version_id,
    },
    foreign_keys=(
        ForeignKey("order_user", "user_ref", DIM_USERS),
        ForeignKey("order_time", "timestamp_ref", DIM_TIMESTAMPS),
        ForeignKey("order_restaurant", "restaurant_ref", DIM_RESTAURANTS),
    ),
    day_of="order_ts",
)

# Both fact tables include the order timestamp and, like the orders, are partitioned by its date.
FACT_DELIVERIES = Table(
    "fact_deliveries",
    {
        "delivery_id": "string",
        "order_key": "string",
        "courier_id": "string",
        "courier_active_from": "timestamp_ntz",
        "delivery_ts": "timestamp_ntz",
        "rate": "smallint",
        "order_sum": FEED_AMOUNT_TYPE,
        "tip_sum": FEED_AMOUNT_TYPE,
        "order_ts": "timestamp_ntz",
        "order_ref": "binary",
        "courier_ref": "binary",
        "timestamp_ref": "bigint",
        "fetched_at": "timestamp_ntz",
        "source_seq": "bigint",
    },
    key=("delivery_id",),
    generated={
        "order_ref": hash_key("order_key"),
        "courier_ref": COURIER_NAME_HISTORY.version_id,
        "timestamp_ref": time_key("delivery_ts"),
    },
    rules=(Rule("rate", "rate between 1 and 5"), *not_negative("order_sum", "tip_sum")),
    foreign_keys=(
        ForeignKey("delivery_order", "order_ref", DIM_ORDERS),
        ForeignKey("delivery_courier", "courier_ref", DIM_COURIERS),
        ForeignKey("delivery_time", "timestamp_ref", DIM_TIMESTAMPS),
    ),
    day_of="order_ts",
)

FACT_PRODUCT_SALES = Table(
    "fact_product_sales",
    {
        "order_key": "string",
        "product_id": "string",
        "count": "int",
        "price": AMOUNT_TYPE,
        "total_sum": AMOUNT_TYPE,
        "bonus_payment": AMOUNT_TYPE,
        "bonus_grant": AMOUNT_TYPE,
        "order_ts": "timestamp_ntz",
        "order_ref": "binary",
        "product_ref": "binary",
        "source_seq": "bigint",
        "source_position": "int",
    },
    key=("order_key", "product_id"),
    generated={
        "order_ref": hash_key("order_key"),
        "product_ref": hash_key("product_id"),
    },
    rules=not_negative("count", "price", "total_sum", "bonus_payment", "bonus_grant"),
    foreign_keys=(
        ForeignKey("sale_order", "order_ref", DIM_ORDERS),
        ForeignKey("sale_product", "product_ref", DIM_PRODUCTS),
    ),
    day_of="order_ts",
)

PENDING_DELIVERIES = Table(
    "pending/fact_deliveries",
    {
        **FEED_DELIVERIES.columns,
        "order_missing": "boolean",
        "courier_missing": "boolean",
    },
    key=("seq",),
)

PENDING_PAYMENTS = Table(
    "pending/fact_product_sales",
    outbox.columns(outbox.PAYMENT)
    | {"order_missing": "boolean", "unknown_lines": "int"},
    key=("event_id",),
)
