"""Documents exported from the order system: users, restaurants with menus, and orders."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions import json_text
from dishledger.functions.kinds import (
    EXTENDED_JSON_ID,
    EXTENDED_JSON_TIMESTAMP,
    MONEY,
    TEXT,
    PayloadSchema,
    array_of,
    wrapped_field,
)
from dishledger.functions.times import day_of, timestamp_literal, truncate_to_seconds
from dishledger.operators.checks import REASONS, accepted
from dishledger.operators.decode import decode, is_well_formed, validate_payloads
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.frames import evaluate_once
from dishledger.operators.ordered import add_row_numbers
from dishledger.sources.extracts import ORDER_DOCS, RESTAURANT_DOCS, USER_DOCS
from dishledger.storage.quarantine import ORIGINAL_COLUMN, keep_original
from dishledger.storage.scratch import materialize

LOOK_BACK = timedelta(days=8)
MAX_BATCH_SIZE = 10_000
CLOSED = "CLOSED"

# Fields that every document must have to be staged.
ENVELOPE: PayloadSchema = {
    "_id": EXTENDED_JSON_ID,
    "update_ts": EXTENDED_JSON_TIMESTAMP,
}

USER: PayloadSchema = {**ENVELOPE, "name": TEXT, "login": TEXT}
RESTAURANT: PayloadSchema = {
    **ENVELOPE,
    "menu": array_of({"_id": EXTENDED_JSON_ID, "name": TEXT, "price": MONEY}),
}
ORDER: PayloadSchema = {
    **ENVELOPE,
    "date": EXTENDED_JSON_TIMESTAMP,
    "final_status": TEXT,
    "restaurant": wrapped_field("id", EXTENDED_JSON_ID),
    "user": wrapped_field("id", EXTENDED_JSON_ID),
}
PAYLOADS = {USER_DOCS: USER, RESTAURANT_DOCS: RESTAURANT, ORDER_DOCS: ORDER}


def validate_documents(documents: DataFrame, payload: PayloadSchema) -> DataFrame:
    """Validate each document against the ``payload`` schema and parse its fields into columns."""
    return keep_original(validate_payloads(documents, "doc", payload), F.col("doc"))


def screen_with_envelope(documents: DataFrame, payload: PayloadSchema) -> DataFrame:
    """Validate documents and add an ``envelope`` struct with the ``ENVELOPE`` validation result.

    A valid document always has a valid envelope, so only rejected documents are parsed again.
    """
    validated = validate_documents(documents, payload).select(
        F.struct("*").alias("_typed"), ORIGINAL_COLUMN
    )
    typed = F.col("_typed")
    field_names = [*ENVELOPE, REASONS]
    parsed_envelope = F.struct(*[typed[name].alias(name) for name in field_names])
    envelope = F.when(F.size(typed[REASONS]) == 0, parsed_envelope).otherwise(
        F.struct(*field_names)
    )
    revalidated = validate_payloads(validated, ORIGINAL_COLUMN, ENVELOPE)
    return revalidated.select("_typed.*", envelope.alias("envelope"))


# Staging and dimension loads share these parsers so that each collection is parsed only once.
SHARED_PARSERS = {
    source: partial(screen_with_envelope, payload=payload)
    for source, payload in PAYLOADS.items()
}

_UNTYPED_COLUMNS = ("doc", "envelope")


def as_users(screened: DataFrame) -> DataFrame:
    renames = {"_id": "user_id", "name": "user_name", "login": "user_login"}
    return screened.withColumnsRenamed(renames).drop(*_UNTYPED_COLUMNS, "update_ts")


def as_menus(screened: DataFrame) -> DataFrame:
    return screened.withColumnRenamed("_id", "restaurant_id").drop(*_UNTYPED_COLUMNS)


def as_orders(screened: DataFrame) -> DataFrame:
    renames = {
        "_id": "order_key",
        "final_status": "order_status",
        "restaurant": "restaurant_id",
        "user": "user_id",
    }
    orders = screened.withColumnsRenamed(renames).withColumn(
        "order_ts", truncate_to_seconds("date")
    )
    return orders.drop(*_UNTYPED_COLUMNS, "date", "update_ts")


def screen_users(documents: DataFrame) -> DataFrame:
    return as_users(validate_documents(documents, USER))


def screen_menus(documents: DataFrame) -> DataFrame:
    return as_menus(validate_documents(documents, RESTAURANT))


def validate_orders(documents: DataFrame) -> DataFrame:
    return as_orders(validate_documents(documents, ORDER))


def get_current_orders(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each order's latest valid document, even if it failed to load."""
    orders = accepted(validate_orders(documents)).select("order_key", "seq", *columns)
    return last_per_key(orders, ["order_key"], ["seq"])


def get_closed_orders(documents: DataFrame, *columns: str) -> DataFrame:
    orders = get_current_orders(documents, "order_status", *columns)
    return orders.filter(F.col("order_status") == CLOSED)


def explode_menu_items(menus: DataFrame) -> DataFrame:
    """Explode parsed menus into one row per item, keeping the menu-level columns."""
    with_active_from = menus.withColumn("active_from", truncate_to_seconds("update_ts"))
    items = with_active_from.selectExpr("*", "posexplode(menu) as (position, item)")
    return items.selectExpr(
        "* except (menu, item, update_ts)",
        "item._id as product_id",
        "item.name as product_name",
        "item.price as product_price",
    )


def get_changed_after(
    documents: DataFrame, since: datetime | None, text: bool = True
) -> DataFrame:
    """Return each document's latest version by ``seq``, if it was updated after ``since``.

    The result has ``object_id``, ``update_ts`` and the source columns. ``doc`` is included only
    if ``text`` is true.
    """
    is_recent = (
        F.lit(True) if since is None else F.col("update_ts") > timestamp_literal(since)
    )
    versions = decode(documents, "doc", ENVELOPE).filter(is_well_formed(ENVELOPE))
    # An old version can still be the latest by seq, so keep it but null its text to cut shuffle size.
    versions = versions.withColumn("doc", F.when(is_recent, F.col("doc")))
    versions = (versions if text else versions.drop("doc")).withColumnRenamed(
        "_id", "object_id"
    )
    return last_per_key(versions, ["object_id"], ["seq"]).filter(is_recent)


def get_recently_changed(
    documents: DataFrame, as_of: datetime, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return documents changed within the lookback window, using only rows fetched by ``as_of``."""
    return get_changed_after(
        documents.filter(F.col("fetched_at") <= timestamp_literal(as_of)),
        as_of - look_back,
    )


def get_oldest_batch(
    versions: DataFrame, batch_size: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Return the ``batch_size`` least recently updated documents, ranked in ``batch_position``."""
    order_by = ["update_ts", "object_id"]
    versions = materialize(versions)
    update_day = day_of("update_ts")
    # Use daily row counts to find the batch's last day, so that later days needn't be sorted.
    remaining, last_day = batch_size, None
    for last_day, count in sorted(versions.groupBy(update_day).count().collect()):
        if (remaining := remaining - count) <= 0:
            break
    numbered = add_row_numbers(
        versions.filter(update_day <= F.lit(last_day)), "batch_position", order_by
    )
    position = F.col("batch_position")
    return numbered.filter(position <= batch_size).withColumn(
        "batch_position", position.cast("int")
    )


def screen_normalized(documents: DataFrame) -> DataFrame:
    """Unwrap and count Extended JSON ids and dates. Reject documents that aren't JSON objects."""
    reasons = F.when(json_text.is_object("doc"), F.array()).otherwise(
        F.array(F.lit("$: not_json"))
    )
    validated = keep_original(
        evaluate_once(documents, reasons.alias(REASONS)), F.col("doc")
    )
    return validated.withColumns(
        {
            "normalized": json_text.unwrap_extended_json(F.col("doc")),
            "ids_converted": json_text.count_wrapped_ids(F.col("doc")),
            "dates_converted": json_text.count_wrapped_dates(F.col("doc")),
        }
    ).drop("doc")
