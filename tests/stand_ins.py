"""Fake source systems that serve the latest state of a sample landing directory."""

from __future__ import annotations

import functools
import sys
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.ordered import add_row_numbers
from dishledger.polling import poll
from dishledger.polling.connectors import JsonLinesExport
from dishledger.polling.paged_service import PagedService
from dishledger.session import run_concurrently
from dishledger.sources import deliveries, documents, pages
from dishledger.sources.extracts import BONUS_OUTBOX, FEED_DELIVERIES, Extracts
from dishledger.sources.jobs import src_table_snapshot
from dishledger.storage.scratch import make_scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLLED_AT = datetime(2024, 4, 13)
READ_AHEAD = 20_000


@dataclass(frozen=True)
class FakeBonusDatabase:
    """Fake bonus database backed by the latest snapshots and the outbox."""

    sources: str

    def read(
        self, spark: SparkSession, table: str, after_id: int | None = None
    ) -> DataFrame:
        if table == poll.OUTBOX_TABLE:
            return Extracts(spark, self.sources).scan(BONUS_OUTBOX, after_id).distinct()
        return src_table_snapshot(spark, self.sources, f"bonus_{table}").drop(
            "fetched_at"
        )


class FakePagedService:
    """Fake paginated API backed by numbered records in the shared scratch directory."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.buffered = (None, range(0), [])

    def __call__(self, endpoint: str, query: dict) -> str:
        start = query["offset"]
        end = query["offset"] + query["limit"]
        cached_endpoint, offsets, records = self.buffered
        if cached_endpoint != endpoint or start not in offsets or end not in offsets:
            offsets = range(start, end + READ_AHEAD)
            filters = [("place", ">=", offsets.start), ("place", "<", offsets.stop)]
            table = pq.read_table(
                f"{self.folder}/{endpoint}", filters=filters, use_threads=False
            )
            records = table.sort_by("place")["record"]
            self.buffered = (endpoint, offsets, records)
        page = records[start - offsets.start : end - offsets.start]
        return "[" + ",".join(page.to_pylist()) + "]"


def create_fake_systems(spark: SparkSession, sources: str) -> tuple:
    """Create the three fake source systems, populated with the latest version of each record."""
    extracts = Extracts(spark, sources)
    store_path = make_scratch_path(spark, "store")
    service_path = make_scratch_path(spark, "service")

    def export_collection(source, collection):
        latest_df = documents.get_changed_after(extracts.read(source), since=None)
        latest_df.select(F.translate("doc", "\r\n", "  ")).write.text(
            f"{store_path}/{collection}"
        )

    def write_endpoint(endpoint, records_df, order_by):
        numbered_df = add_row_numbers(records_df, "place", order_by, first=0).select(
            "place", "record"
        )
        writer = numbered_df.sortWithinPartitions("place").write.option(
            "parquet.block.size", 1 << 18
        )
        writer.parquet(f"{service_path}/{endpoint}")

    def write_list_endpoint(source, endpoint):
        records_df = pages.build_envelopes(extracts.read(source))
        latest_df = last_per_key(records_df, ["object_id"], ["seq", "position"])
        write_endpoint(
            endpoint,
            latest_df.selectExpr("object_id", "object_value as record"),
            ["object_id"],
        )

    def write_deliveries_endpoint():
        feed_df = extracts.read(FEED_DELIVERIES).filter("delivery_id is not null")
        fields = [
            F.col(n).alias("sum" if n == "order_sum" else n)
            for n in deliveries.VALUE_COLUMNS
        ]
        records_df = last_per_key(feed_df, ["delivery_id"], ["seq"]).select(
            "order_ts",
            "delivery_id",
            to_json_record("delivery_id", *fields).alias("record"),
        )
        write_endpoint(
            poll.DELIVERIES_ENDPOINT, records_df, ["order_ts", "delivery_id"]
        )

    run_concurrently(
        spark,
        write_deliveries_endpoint,
        *[
            functools.partial(export_collection, *pair)
            for pair in poll.COLLECTIONS.items()
        ],
        *[
            functools.partial(write_list_endpoint, *pair)
            for pair in poll.LIST_ENDPOINTS.items()
        ],
    )
    return (
        FakeBonusDatabase(sources),
        JsonLinesExport(store_path),
        PagedService(FakePagedService(service_path)),
    )
