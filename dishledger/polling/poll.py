"""Run a single poll of the source systems.

Each source's new rows are written to a hidden directory and then renamed into its extract, so a
poll becomes visible to loads atomically. Read positions are derived from the landed data, so there
is no separate cursor that could get out of sync.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import parse_json_strict, to_json_record
from dishledger.functions.times import timestamp_literal
from dishledger.operators import merge
from dishledger.operators.checks import conform_to_schema
from dishledger.operators.decode import decode
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.ordered import add_row_numbers
from dishledger.polling.connectors import Database, DocumentStore
from dishledger.polling.paged_service import PagedService, Query
from dishledger.session import run_concurrently
from dishledger.sources import deliveries, documents, extracts
from dishledger.sources.extracts import Extracts, Source
from dishledger.storage.folder import Folder
from dishledger.storage.scratch import materialize_with_metrics, scratch_scope

# Table, collection and endpoint names in the source systems.
SNAPSHOT_TABLES = {extracts.BONUS_USERS: "users", extracts.BONUS_RANKS: "ranks"}
OUTBOX_TABLE = "outbox"
COLLECTIONS = {
    extracts.USER_DOCS: "users",
    extracts.RESTAURANT_DOCS: "restaurants",
    extracts.ORDER_DOCS: "orders",
}
LIST_ENDPOINTS = {
    extracts.COURIER_PAGES: "couriers",
    extracts.RESTAURANT_PAGES: "restaurants",
}
DELIVERIES_ENDPOINT = "deliveries"

# Raw delivery records in which a field failed to parse and was landed as null.
UNREADABLE_DELIVERIES = Source(
    "unreadable_deliveries",
    {"fetched_at": "timestamp_ntz", "fields": "array<string>", "record": "string"},
)

_POLL_FOLDER = "poll=%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class Poll:
    """Extracts source data to the landing zone, with ``now`` as each row's ``fetched_at``.

    A source's first poll reads its full history. Later polls resume from the last id or offset, or
    re-read from a lookback window before the source's last poll, however long ago that was, and
    land the changed rows. Renames and corrections older than the lookback window are only picked
    up by a full ``rescan``, so run one periodically.
    """

    landing: Extracts
    now: datetime
    rescan: bool = False
    document_look_back: timedelta = documents.LOOK_BACK
    delivery_look_back: timedelta = deliveries.LOOK_BACK

    def run(
        self,
        bonus: Database | None = None,
        orders: DocumentStore | None = None,
        delivery: PagedService | None = None,
    ) -> None:
        """Poll the given systems' tables, collections and endpoints concurrently."""
        jobs = []
        if bonus:
            jobs += [
                partial(self.snapshot, bonus, source) for source in SNAPSHOT_TABLES
            ]
            jobs.append(partial(self.outbox, bonus))
        if orders:
            jobs += [partial(self.collection, orders, source) for source in COLLECTIONS]
        if delivery:
            jobs += [
                partial(self.paged_list, delivery, source) for source in LIST_ENDPOINTS
            ]
            jobs.append(partial(self.deliveries, delivery))
        with scratch_scope(self.landing.spark):
            run_concurrently(self.landing.spark, *jobs)

    def snapshot(self, database: Database, source: Source) -> None:
        self._land(source, database.read(self.landing.spark, SNAPSHOT_TABLES[source]))

    def outbox(self, database: Database) -> None:
        last_id = self._last_position(extracts.BONUS_OUTBOX)
        self._land(
            extracts.BONUS_OUTBOX,
            database.read(self.landing.spark, OUTBOX_TABLE, last_id),
        )

    def collection(self, store: DocumentStore, source: Source) -> None:
        last_seq = self._last_position(source)
        since = self._since(source, self.document_look_back)
        raw_docs = store.read(self.landing.spark, COLLECTIONS[source], since)
        decoded = decode(raw_docs, "doc", documents.ENVELOPE)
        if since:
            # Keep documents with a missing or invalid timestamp so they are quarantined downstream.
            decoded = decoded.filter(
                ~(F.col("update_ts") <= timestamp_literal(since)).eqNullSafe(True)
            )
        if last_seq is not None:
            landed = decode(self._landed(source, since), "doc", documents.ENVELOPE)
            decoded = _drop_unchanged_rows(decoded, landed, "_id", F.col("doc"))
        self._land(source, _with_seq(decoded, ["update_ts", "_id"], last_seq))

    def paged_list(self, service: PagedService, source: Source) -> None:
        last_seq = self._last_position(source)
        start_offset = 0
        if last_seq is not None and not self.rescan:
            last_page = self.landing.scan(source).filter(F.col("seq") == last_seq)
            start_offset = last_page.first().page_offset
        query = {"sort_field": "_id", "sort_direction": "asc"}
        responses = self._scan(service, LIST_ENDPOINTS[source], query, start_offset)
        numbered = _with_seq(responses, ["page_offset", "attempt"], last_seq)
        self._land(source, numbered.withColumn("scan_id", F.lit((last_seq or 0) + 1)))

    def deliveries(self, service: PagedService) -> None:
        source = extracts.FEED_DELIVERIES
        last_seq = self._last_position(source)
        midnight = datetime.combine(self.now.date(), time())
        query = {"sort_field": "date", "sort_direction": "asc", "to": str(midnight)}
        if since := self._since(source, self.delivery_look_back):
            since = datetime.combine(since.date(), time())
            query["from"] = str(since)
        records = self._scan(service, DELIVERIES_ENDPOINT, query).select(
            "page_offset",
            F.posexplode(parse_json_strict("body", "array<variant>")).alias(
                "place", "record"
            ),
        )
        field_mapping = {
            name: name for name in ("delivery_id", *deliveries.VALUE_COLUMNS)
        } | {"order_sum": "sum"}
        parsed = records.withColumns(
            {
                name: F.try_variant_get("record", f"$.{field}", source.columns[name])
                for name, field in field_mapping.items()
            }
        )
        self._land(
            UNREADABLE_DELIVERIES, _select_unparseable_records(parsed, field_mapping)
        )
        if last_seq is not None:
            landed = self._landed(source, since)
            parsed = _drop_unchanged_rows(
                parsed, landed, "delivery_id", to_json_record(*field_mapping)
            )
        self._land(
            source, _with_seq(parsed.drop("record"), ["page_offset", "place"], last_seq)
        )

    def _scan(
        self, service: PagedService, endpoint: str, query: Query, start_offset: int = 0
    ) -> DataFrame:
        """Materialize the API responses once and return those up to the first empty page."""
        responses, metrics = materialize_with_metrics(
            service.read(self.landing.spark, endpoint, query, start_offset),
            end=F.expr("min(if(length = 0, page_offset, null))"),
        )
        return responses.filter(F.col("page_offset") <= metrics["end"])

    def _folder(self, source: Source) -> Folder:
        return Folder(self.landing.spark, self.landing.location(source))

    def _last_position(self, source: Source) -> int | None:
        if self._folder(source).last_name("poll=*") is None:
            return None
        return self.landing.scan(source).agg(F.max(source.cursor_column)).first()[0]

    def _since(self, source: Source, lookback: timedelta) -> datetime | None:
        """Return the start of the source's lookback window, or None for a full read."""
        last_poll = None if self.rescan else self._folder(source).last_name("poll=*")
        return last_poll and datetime.strptime(last_poll, _POLL_FOLDER) - lookback

    def _landed(self, source: Source, since: datetime | None) -> DataFrame:
        df = self.landing.scan(source)
        return (
            df.filter(F.col("fetched_at") >= timestamp_literal(since)) if since else df
        )

    def _land(self, source: Source, df: DataFrame) -> None:
        """Append rows to the source's extract, unless a previous attempt at this poll already did."""
        folder = self._folder(source)
        partition_name = self.now.strftime(_POLL_FOLDER)
        if folder.exists(partition_name):
            return
        df = df.toDF(*[column.lower() for column in df.columns])
        temp_dir = f"_drafts/{uuid.uuid4().hex}"
        timestamped = df.withColumn("fetched_at", timestamp_literal(self.now))
        conform_to_schema(timestamped, source).write.parquet(
            f"{folder.path}/{temp_dir}"
        )
        folder.publish(temp_dir, partition_name)


def _select_unparseable_records(
    parsed: DataFrame, field_mapping: dict[str, str]
) -> DataFrame:
    def flag_failed_cast(name: str, field: str) -> Column:
        raw_value = F.try_variant_get("record", f"$.{field}", "string")
        return F.when(F.isnull(name) & raw_value.isNotNull(), F.lit(field))

    failed_fields = F.array_compact(
        F.array(*starmap(flag_failed_cast, field_mapping.items()))
    ).alias("fields")
    return parsed.select(failed_fields, F.to_json("record").alias("record")).filter(
        "size(fields) > 0"
    )


def _drop_unchanged_rows(
    incoming: DataFrame, landed: DataFrame, key: str, content: Column
) -> DataFrame:
    """Drop rows whose ``content`` matches the latest landed row for their key."""
    digest = F.sha2(content, 256).alias("_digest")
    landed_digests = landed.select(F.coalesce(key, digest).alias(key), "seq", digest)
    return merge.filter_new_rows(
        last_per_key(landed_digests, [key], ["seq"]),
        incoming.select("*", digest),
        ["_digest"],
    )


def _with_seq(df: DataFrame, order_by: list[str], last_seq: int | None) -> DataFrame:
    return add_row_numbers(df, "seq", order_by, first=(last_seq or 0) + 1)
