"""Transformations that build the dimension tables from validated source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record
from dishledger.functions.times import (
    OPEN_END_TIMESTAMP,
    timestamp_literal,
    truncate_to_seconds,
)
from dishledger.operators import checks, scd2
from dishledger.operators.dedupe import first_per_key, last_per_key
from dishledger.operators.resolve import Resolution, split_at_first_unmatched
from dishledger.snowflake.tables import RESTAURANT_NAME_HISTORY, NameHistory
from dishledger.sources import documents, pages
from dishledger.sources.extracts import build_calendar_range_rule
from dishledger.storage.quarantine import ORIGINAL_COLUMN, keep_original

ARRIVAL_ORDER = ("source_seq", "source_position")


def users(accepted: DataFrame) -> DataFrame:
    """Return the first record for each user, ignoring later versions."""
    return first_per_key(accepted.drop("fetched_at"), ["user_id"], ["seq"])


def screen_names(list_pages: DataFrame) -> DataFrame:
    return pages.validate_records(list_pages, required=("object_id", "name")).drop(
        "record"
    )


def sightings(accepted: DataFrame, history: NameHistory) -> DataFrame:
    """Return the last name observed for each ID in each poll."""
    records = pages.filter_records(accepted).select(
        "object_id", "name", "fetched_at", "seq", "position"
    )
    return last_per_key(
        records.toDF(*history.sightings.columns), history.versions.key, ARRIVAL_ORDER
    )


def build_name_versions(observations: DataFrame, history: NameHistory) -> DataFrame:
    """Build SCD2 versions, collapsing consecutive observations of the same name."""
    return scd2.build_versions(
        observations, history.key, [history.name], ARRIVAL_ORDER, skip_unchanged=True
    )


def join_dimension_version(
    rows: DataFrame, versions: DataFrame, history: NameHistory
) -> DataFrame:
    """Add a reference to the dimension version as of ``fetched_at``; null for unknown keys."""
    unversioned = rows.drop(history.version_start)
    return scd2.join_version_as_of(
        unversioned, versions, history.key, "fetched_at", history.version_start
    )


def with_current_name(
    rows: DataFrame, versions: DataFrame, history: NameHistory
) -> DataFrame:
    """Add each key's current name, so that a rename does not split its rows across groups."""
    return rows.join(
        scd2.current(versions).select(history.key, history.name), history.key, "left"
    )


def with_version_name(
    rows: DataFrame, versions: DataFrame, history: NameHistory
) -> DataFrame:
    """Add the name from the version each row references, even if that version is closed."""
    join_keys = [history.key, history.version_start]
    names = versions.withColumnRenamed("active_from", history.version_start)
    return rows.join(names.select(*join_keys, history.name), join_keys, "left")


def build_timestamps(rows: DataFrame, column: str) -> DataFrame:
    """Return distinct ``column`` values, truncated to seconds, in the time dimension's range."""
    timestamps = rows.filter(build_calendar_range_rule(column).condition).select(
        truncate_to_seconds(column).alias("ts")
    )
    return timestamps.distinct()


def screen_order_queue(order_documents: DataFrame) -> DataFrame:
    """Reject orders that are malformed or dated outside the time dimension's range."""
    return as_order_queue(
        documents.validate_documents(order_documents, documents.ORDER)
    )


def as_order_queue(screened: DataFrame) -> DataFrame:
    """Apply the ``screen_order_queue`` logic to documents that are already parsed."""
    screened = documents.as_orders(screened.withColumn("_text", F.col("doc")))
    is_out_of_range = ~F.expr(build_calendar_range_rule("order_ts").condition)
    screened = checks.reject_where(screened, is_out_of_range, "date: range")
    return keep_original(screened, F.col("_text")).drop("_text")


def resolve_orders(
    queue: DataFrame, known_users: DataFrame, restaurants: DataFrame
) -> Resolution:
    """Resolve orders in arrival order, stopping at the first unknown user or restaurant."""
    return split_at_first_unmatched(
        queue, {"restaurant_id": restaurants, "user_id": known_users}, "seq"
    )


def build_orders(
    resolved: DataFrame, restaurants: DataFrame, sift: bool = False
) -> DataFrame:
    """Return the latest document for each order, with its user, time and restaurant version."""
    orders = resolved.withColumnRenamed("seq", "source_seq")
    latest = last_per_key(orders, ["order_key"], ["source_seq"], sift)
    return join_dimension_version(latest, restaurants, RESTAURANT_NAME_HISTORY)


def resolve_menus(queue: DataFrame, restaurants: DataFrame) -> Resolution:
    """Resolve menus in arrival order, stopping at the first unknown restaurant."""
    return split_at_first_unmatched(queue, {"restaurant_id": restaurants}, "seq")


def select_negative_price_items(menus: DataFrame) -> DataFrame:
    """Return the negative-price items that ``build_products`` drops, formatted for quarantine."""
    items = documents.explode_menu_items(menus.filter("array_min(menu.price) < 0"))
    item_json = to_json_record(
        "restaurant_id", "product_id", "product_name", "product_price"
    )
    return items.filter("product_price < 0").withColumns(
        {
            checks.REASONS: F.array(F.lit("product_price: range")),
            ORIGINAL_COLUMN: item_json,
        }
    )


def build_products(resolved: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return each product's first record with a valid price, joined to its restaurant version."""
    items = documents.explode_menu_items(resolved).filter("product_price >= 0")
    earliest = first_per_key(items, ["product_id"], ["seq", "position"])
    versioned = join_dimension_version(earliest, restaurants, RESTAURANT_NAME_HISTORY)
    return versioned.withColumn("active_to", timestamp_literal(OPEN_END_TIMESTAMP))
