"""The nine staging tables.

``source_seq`` and ``fetched_at`` identify the source row that a staged row came from. Merges
compare them, so a replayed or late-arriving row never overwrites a newer one.
"""

from __future__ import annotations

from dishledger.sources.extracts import BONUS_OUTBOX, BONUS_RANKS, BONUS_USERS
from dishledger.table import Table

STG_BONUS_RANKS = Table(
    "stg_bonus_ranks", BONUS_RANKS.columns, key=("id",), rules=BONUS_RANKS.rules
)
STG_BONUS_USERS = Table("stg_bonus_users", BONUS_USERS.columns, key=("id",))
STG_BONUS_EVENTS = Table(
    "stg_bonus_events",
    BONUS_OUTBOX.columns,
    key=("id",),
    month_of="event_ts",
    arrives_clustered=True,
)

_DOCUMENT_COLUMNS = {
    "object_id": "string",
    "object_value": "string",
    "update_ts": "timestamp_ntz",
    "source_seq": "bigint",
}

# Users and menus can change at any time, so they are bucketed by key. Orders change soon after
# they first arrive, so they are partitioned by day of ``update_ts``, which keeps its initial value.
STG_ORDER_USERS = Table(
    "stg_order_users", _DOCUMENT_COLUMNS, key=("object_id",), buckets=64
)
STG_ORDER_RESTAURANTS = Table(
    "stg_order_restaurants", _DOCUMENT_COLUMNS, key=("object_id",), buckets=64
)
STG_ORDER_ORDERS = Table(
    "stg_order_orders", _DOCUMENT_COLUMNS, key=("object_id",), day_of="update_ts"
)


def _build_paged_list_table(name: str, entity: str) -> Table:
    columns = {
        f"{entity}_id": "string",
        f"{entity}_json": "string",
        "update_ts": "timestamp_ntz",
        "source_seq": "bigint",
        "source_position": "int",
    }
    return Table(name, columns, key=(f"{entity}_id",), buckets=16)


STG_DELIVERY_COURIERS = _build_paged_list_table("stg_delivery_couriers", "courier")
STG_DELIVERY_RESTAURANTS = _build_paged_list_table(
    "stg_delivery_restaurants", "restaurant"
)

STG_DELIVERIES = Table(
    "stg_deliveries",
    {
        "order_id": "string",
        "delivery_id": "string",
        "courier_id": "string",
        "delivery_json": "string",
        "order_ts": "timestamp_ntz",
        "delivery_ts": "timestamp_ntz",
        "update_ts": "timestamp_ntz",
        "source_seq": "bigint",
    },
    key=("order_id", "delivery_id", "courier_id"),
    day_of="order_ts",
)
