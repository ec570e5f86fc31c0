"""Jobs that read and parse the landed extracts.

Each job takes the Spark session and the landing directory. Jobs that reject rows quarantine them
in ``warehouse``, or in a temporary warehouse if none is given.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.loading import IngestSpec
from dishledger.operators.checks import accepted
from dishledger.sources import deliveries, documents, outbox, pages
from dishledger.sources.extracts import (
    BONUS_OUTBOX,
    COLLECTIONS,
    FEED_DELIVERIES,
    ORDER_DOCS,
    PAGED_LISTS,
    RESTAURANT_DOCS,
    SNAPSHOTS,
    Extracts,
    Source,
)
from dishledger.storage.warehouse import Warehouse

DEFAULT_CURSOR_TIME = datetime(2024, 3, 1)


def src_table_snapshot(
    spark: SparkSession, sources: str, table: str = "bonus_users"
) -> DataFrame:
    """Return the latest snapshot of bonus accounts or ranks, reflecting source deletes."""
    snapshots = {source.name: source for source in SNAPSHOTS}
    return Extracts(spark, sources).latest_snapshot(snapshots[table])


def src_outbox_incremental(
    spark: SparkSession,
    sources: str,
    cursor: int | None = None,
    event_type: str | None = None,
    cursor_as_of: datetime | None = None,
) -> DataFrame:
    """Return outbox events after ``cursor``, which defaults to its value at ``cursor_as_of``."""
    extracts = Extracts(spark, sources)
    if cursor is None:
        cursor = extracts.position_at(BONUS_OUTBOX, cursor_as_of or DEFAULT_CURSOR_TIME)
    cursor = outbox.INITIAL_CURSOR if cursor is None else cursor
    return outbox.get_events_after(extracts.scan(BONUS_OUTBOX), cursor, event_type)


def src_document_lookback(
    spark: SparkSession,
    sources: str,
    as_of: datetime = datetime(2024, 4, 1),
    look_back: timedelta = documents.LOOK_BACK,
) -> DataFrame:
    """Return each collection's documents that changed in the lookback window before ``as_of``."""
    extracts = Extracts(spark, sources)

    def get_changed_documents(collection: Source) -> DataFrame:
        changed = documents.get_recently_changed(
            extracts.read(collection), as_of, look_back
        )
        return changed.select("object_id", "seq", "update_ts", "doc")

    return extracts.for_each("collection", COLLECTIONS, get_changed_documents)


def oldest_n_batch(
    spark: SparkSession,
    sources: str,
    since: datetime = datetime(2023, 11, 1),
    cap: int = documents.MAX_BATCH_SIZE,
) -> DataFrame:
    """Return the next backfill batch: the oldest ``cap`` orders that changed after ``since``."""
    changed = documents.get_changed_after(
        Extracts(spark, sources).read(ORDER_DOCS), since, text=False
    )
    batch = documents.get_oldest_batch(
        changed.select("object_id", "seq", "update_ts"), cap
    )
    return batch.select("batch_position", "object_id", "seq", "update_ts")


def src_paged_feed(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    start_offset: int | None = None,
) -> DataFrame:
    """Return the records from every scan of both paged lists. Unreadable pages are quarantined."""
    extracts = Extracts(spark, sources)
    store = Warehouse(spark, warehouse)

    def validate_pages(df: DataFrame) -> DataFrame:
        return pages.validate_records(
            pages.drop_pages_after_scan_end(df), required=()
        ).drop("record")

    def read_feed_records(feed: Source) -> DataFrame:
        batch = IngestSpec(f"unreadable_{feed.name}", feed, validate_pages).take(
            extracts.read(feed), store
        )
        records = pages.with_feed_offset(
            pages.filter_records(batch.accepted), start_offset
        )
        return records.select(
            "scan_id", "seq", "position", "feed_offset", "object_id", "name"
        )

    return extracts.for_each("feed", PAGED_LISTS, read_feed_records)


def src_paged_feed_window(
    spark: SparkSession,
    sources: str,
    run_date: date = date(2024, 3, 15),
    look_back: timedelta = deliveries.LOOK_BACK,
    page_size: int = pages.PAGE_SIZE,
) -> DataFrame:
    """Return the paginated feed of deliveries ordered in the lookback window before ``run_date``."""
    feed = Extracts(spark, sources).read(FEED_DELIVERIES)
    return deliveries.get_feed_window(feed, run_date, look_back, page_size)


def normalize_documents(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Unwrap Extended JSON ids and dates in every document. Non-objects are quarantined."""
    extracts = Extracts(spark, sources)
    store = Warehouse(spark, warehouse)

    def normalize_collection(collection: Source) -> DataFrame:
        ingest_spec = IngestSpec(
            f"not_json_{collection.name}", collection, documents.screen_normalized
        )
        normalized = ingest_spec.take(extracts.read(collection), store).accepted
        return normalized.select(
            "seq", "normalized", "ids_converted", "dates_converted"
        )

    return extracts.for_each("collection", COLLECTIONS, normalize_collection)


def json_envelope(spark: SparkSession, sources: str) -> DataFrame:
    """Return the id and canonical JSON of each record in both paged lists."""
    extracts = Extracts(spark, sources)
    return extracts.for_each(
        "feed", PAGED_LISTS, lambda feed: pages.build_envelopes(extracts.read(feed))
    )


def explode_menu(spark: SparkSession, sources: str) -> DataFrame:
    """Explode every version of each restaurant's menu into one row per item."""
    menus = accepted(
        documents.screen_menus(Extracts(spark, sources).read(RESTAURANT_DOCS))
    )
    return documents.explode_menu_items(menus).select(
        "seq",
        "position",
        "restaurant_id",
        "product_id",
        "product_name",
        "product_price",
        "active_from",
    )


def _decode_events(
    spark: SparkSession, sources: str, warehouse: str | None, event_type: str
) -> DataFrame:
    validate = partial(outbox.screen_events, event_type=event_type)
    ingest_spec = IngestSpec(
        f"malformed_{event_type}", BONUS_OUTBOX, validate, row_key=("event_id",)
    )
    raw_events = Extracts(spark, sources).read(BONUS_OUTBOX)
    return ingest_spec.take(raw_events, Warehouse(spark, warehouse)).accepted


def events_bonus_transaction(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Parse payment events into typed line items. Malformed events are quarantined."""
    lines = outbox.explode_payment_lines(
        _decode_events(spark, sources, warehouse, outbox.PAYMENT)
    )
    event_columns = [
        "event_id",
        "position",
        "event_ts",
        "user_id",
        "order_id",
        "order_date",
    ]
    return lines.select(*event_columns, *outbox.PAYMENT_LINE)


def events_user_rank(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Parse rank change events into typed rows. Malformed events are quarantined."""
    return _decode_events(spark, sources, warehouse, outbox.RANK)


def events_user_balance(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Parse bonus balance events into typed rows. Malformed events are quarantined."""
    return _decode_events(spark, sources, warehouse, outbox.BALANCE)
