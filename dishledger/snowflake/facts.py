"""Transformations that build the fact tables from validated source rows and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record
from dishledger.functions.times import truncate_to_seconds
from dishledger.operators import checks
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.resolve import count_unknown_members, join_dimension
from dishledger.snowflake.dimensions import ARRIVAL_ORDER, join_dimension_version
from dishledger.snowflake.tables import COURIER_NAME_HISTORY
from dishledger.sources import outbox
from dishledger.storage.quarantine import ORIGINAL_COLUMN, keep_original


def _with_order(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``ordered_at`` (the order system's timestamp) and the ``order_missing`` flag."""
    order_lookup = orders.selectExpr("order_key as order_id", "order_ts as ordered_at")
    return join_dimension(df, order_lookup, "order_id", "order_missing")


def look_up_deliveries(
    valid_deliveries: DataFrame, orders: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Join each feed row to its order and courier version, and flag missing matches."""
    enriched = join_dimension_version(
        _with_order(valid_deliveries, orders), couriers, COURIER_NAME_HISTORY
    )
    return enriched.withColumn("courier_missing", F.col("courier_active_from").isNull())


def is_delivery_unmatched() -> Column:
    return F.expr("order_missing or courier_missing")


def deliveries(resolved: DataFrame, sift: bool = False) -> DataFrame:
    """Return the latest resolved row per delivery, applying corrections and reassignments."""
    df = resolved.drop(
        "order_ts", "order_missing", "courier_missing"
    ).withColumnsRenamed(
        {"order_id": "order_key", "ordered_at": "order_ts", "seq": "source_seq"}
    )
    latest = last_per_key(df, ["delivery_id"], ["source_seq"], sift)
    return latest.withColumn("delivery_ts", truncate_to_seconds("delivery_ts"))


def has_negative_line() -> Column:
    numeric_fields = "line.quantity, line.price, line.product_cost, line.bonus_payment, line.bonus_grant"
    return F.expr(f"exists(product_payments, line -> least({numeric_fields}) < 0)")


def screen_payments(events: DataFrame) -> DataFrame:
    """Reject an entire payment if it is malformed or any line item has a negative value."""
    validated = outbox.screen_events(events, outbox.PAYMENT, sift=True)
    validated = checks.reject_where(
        validated, has_negative_line(), "product_payments: range"
    )
    payload_json = to_json_record(*outbox.PAYLOADS[outbox.PAYMENT])
    return keep_original(validated, F.coalesce(ORIGINAL_COLUMN, payload_json))


def select_payment_amounts(payments: DataFrame) -> DataFrame:
    """Prune the name and timestamp fields that the sales fact table does not need."""
    fields = [name for name in outbox.PAYMENT_LINE if name != "product_name"]
    lines = F.arrays_zip(
        *[F.col(f"product_payments.{name}").alias(name) for name in fields]
    )
    return payments.select("event_id", "order_id", lines.alias("product_payments"))


def look_up_payments(
    payments: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each payment to its order, and count its line items with an unknown product."""
    with_unknown_counts = count_unknown_members(
        payments,
        "event_id",
        "product_payments.product_id",
        products,
        "product_id",
        "unknown_lines",
    )
    return _with_order(with_unknown_counts, orders)


def is_payment_unmatched() -> Column:
    """Check for an unknown order or product, either of which blocks the entire payment."""
    return F.expr("order_missing or unknown_lines > 0")


def build_product_sales(resolved: DataFrame, sift: bool = False) -> DataFrame:
    """Return the latest line item per order and product. Duplicates are replaced, not summed."""
    lines = outbox.explode_payment_lines(resolved).selectExpr(
        "order_id as order_key",
        "product_id",
        "quantity as count",
        "price",
        "product_cost as total_sum",
        "bonus_payment",
        "bonus_grant",
        "ordered_at as order_ts",
        "event_id as source_seq",
        "position as source_position",
    )
    return last_per_key(lines, ["order_key", "product_id"], ARRIVAL_ORDER, sift)
