"""Expected unique and foreign key constraints within and across the source systems."""

from __future__ import annotations

from dishledger.functions.money import PAYABLE_TYPE
from dishledger.table import ForeignKey, Table

# Delivery schema for the accounting import.
ACCOUNTING_DELIVERIES = Table(
    "accounting_deliveries",
    {
        "seq": "bigint",
        "delivery_id": "string",
        "order_ts": "date",
        "rate": "int",
        "order_sum": PAYABLE_TYPE,
        "tip_sum": PAYABLE_TYPE,
        "order_processing_fee": PAYABLE_TYPE,
        "courier_key": "bigint",
    },
    key=("seq",),
    optional=("delivery_id", "order_ts", "rate", "order_sum", "tip_sum", "courier_key"),
    defaults={"order_sum": 0, "tip_sum": 0, "order_processing_fee": 0},
)

# Keys that must be unique in the downstream table. If one repeats, the load has to deduplicate.
EVENT_ID = Table("event_id", {"id": "bigint"}, key=("id",))
STAGED_DELIVERY = Table(
    "staged_delivery", {"delivery_id": "string"}, key=("delivery_id",)
)
ACCOUNT_USER = Table(
    "account_user", {"order_user_id": "string"}, key=("order_user_id",)
)
ORDER_PRODUCT = Table(
    "order_product",
    {"order_id": "string", "product_id": "string"},
    key=("order_id", "product_id"),
)

# Decoded source tables and their foreign keys.
USERS = Table("users", {"user_id": "string"})
PRODUCTS = Table("products", {"product_id": "string"})
COURIERS = Table("couriers", {"object_id": "string"})
RESTAURANTS = Table("restaurants", {"object_id": "string"})
RANKS = Table("ranks", {"id": "bigint"})

ACCOUNTS = Table(
    "accounts",
    {"id": "bigint", "order_user_id": "string"},
    foreign_keys=(ForeignKey("account_user", "order_user_id", USERS, "user_id"),),
)

ORDERS = Table(
    "orders",
    {"order_key": "string", "user_id": "string", "restaurant_id": "string"},
    foreign_keys=(
        ForeignKey("order_user", "user_id", USERS, "user_id"),
        ForeignKey("order_restaurant", "restaurant_id", RESTAURANTS, "object_id"),
    ),
)

DELIVERIES = Table(
    "deliveries",
    {"order_id": "string", "courier_id": "string"},
    foreign_keys=(
        ForeignKey("delivery_order", "order_id", ORDERS, "order_key"),
        ForeignKey("delivery_courier", "courier_id", COURIERS, "object_id"),
    ),
)

PAYMENTS = Table(
    "payments",
    {"order_id": "string", "user_id": "bigint"},
    foreign_keys=(
        ForeignKey("payment_order", "order_id", ORDERS, "order_key"),
        ForeignKey("payment_account", "user_id", ACCOUNTS),
    ),
)

PAYMENT_LINES = Table(
    "payment_lines",
    {"product_id": "string"},
    foreign_keys=(ForeignKey("line_product", "product_id", PRODUCTS, "product_id"),),
)

RANK_EVENTS = Table(
    "rank_events",
    {"rank_id": "bigint"},
    foreign_keys=(ForeignKey("event_rank", "rank_id", RANKS),),
)
