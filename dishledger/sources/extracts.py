"""Definitions and readers for the nine raw extracts landed by the source systems.

``seq`` is a row's ingestion sequence number and ``fetched_at`` is the time of the poll that read
it. Extracts are append-only logs: a re-read or corrected record is appended as a new row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import AMOUNT_TYPE, FEED_AMOUNT_TYPE
from dishledger.functions.times import timestamp_literal
from dishledger.operators.frames import union_all
from dishledger.session import configure, run_concurrently
from dishledger.storage.folder import Folder
from dishledger.table import Rule, Table, not_negative

Cursor = int | str | None

_SPLIT_BYTES = 128 * 1024 * 1024
_PARSE_BYTES_PER_TASK = 128 * 1024


@dataclass(frozen=True, eq=False, repr=False)
class Source(Table):
    """A raw extract. Loads resume from ``cursor_column``, which increases in ingestion order."""

    cursor_column: str = "seq"
    time_column: str = "fetched_at"
    holds_json: bool = False

    def as_cursor(self, value: Column) -> Column:
        """Convert a cursor column value to a JSON-serializable type."""
        return (
            value
            if self.columns[self.cursor_column] == "bigint"
            else value.cast("string")
        )

    def past(self, cursor: Cursor) -> Column:
        return F.col(self.cursor_column) > F.lit(cursor).cast(
            self.columns[self.cursor_column]
        )


def build_calendar_range_rule(column: str) -> Rule:
    """Build a rule that restricts ``column`` to the years covered by the time dimension."""
    return Rule(column, f"year(`{column}`) between 2020 and 2499")


def _build_collection_source(name: str) -> Source:
    columns = {"seq": "bigint", "fetched_at": "timestamp_ntz", "doc": "string"}
    return Source(name, columns, key=("seq",), holds_json=True)


def _build_paged_list_source(name: str) -> Source:
    columns = {
        "seq": "bigint",
        "scan_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "page_offset": "bigint",
        "body": "string",
    }
    return Source(name, columns, key=("seq",), optional=("body",), holds_json=True)


USER_DOCS = _build_collection_source("user_docs")
RESTAURANT_DOCS = _build_collection_source("restaurant_docs")
ORDER_DOCS = _build_collection_source("order_docs")
COURIER_PAGES = _build_paged_list_source("courier_pages")
RESTAURANT_PAGES = _build_paged_list_source("restaurant_pages")

FEED_DELIVERIES = Source(
    "feed_deliveries",
    {
        "seq": "bigint",
        "fetched_at": "timestamp_ntz",
        "order_id": "string",
        "delivery_id": "string",
        "courier_id": "string",
        "order_ts": "timestamp_ntz",
        "delivery_ts": "timestamp_ntz",
        "rate": "smallint",
        "order_sum": FEED_AMOUNT_TYPE,
        "tip_sum": FEED_AMOUNT_TYPE,
    },
    key=("seq",),
    rules=(
        Rule("rate", "rate between 1 and 5"),
        *not_negative("order_sum", "tip_sum"),
        build_calendar_range_rule("delivery_ts"),
    ),
)

BONUS_OUTBOX = Source(
    "bonus_outbox",
    {
        "id": "bigint",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "event_value": "string",
    },
    key=("id",),
    cursor_column="id",
    time_column="event_ts",
    holds_json=True,
)

BONUS_USERS = Source(
    "bonus_users",
    {"id": "bigint", "order_user_id": "string", "fetched_at": "timestamp_ntz"},
    key=("fetched_at", "id"),
    cursor_column="fetched_at",
)

BONUS_RANKS = Source(
    "bonus_ranks",
    {
        "id": "bigint",
        "name": "string",
        "bonus_percent": AMOUNT_TYPE,
        "min_payment_threshold": AMOUNT_TYPE,
        "fetched_at": "timestamp_ntz",
    },
    key=("fetched_at", "id"),
    rules=not_negative("bonus_percent", "min_payment_threshold"),
    cursor_column="fetched_at",
)

COLLECTIONS = (USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS)
PAGED_LISTS = (COURIER_PAGES, RESTAURANT_PAGES)
SNAPSHOTS = (BONUS_USERS, BONUS_RANKS)
LOGS = (FEED_DELIVERIES, *COLLECTIONS, *PAGED_LISTS, BONUS_OUTBOX)
SOURCES = (*LOGS, *SNAPSHOTS)


class Extracts:
    """Reader for a landing directory with one ``<source>.parquet`` file or directory per source."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        filters: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self._visible = dict(filters or {})

    def location(self, source: Source) -> str:
        return f"{self.path}/{source.name}.parquet"

    def only(self, filters: Mapping[Source, Column]) -> Extracts:
        """Return a copy with per-source row filters, e.g. to reproduce an earlier state."""
        filters_by_name = {
            source.name: condition for source, condition in filters.items()
        }
        return Extracts(self.spark, self.path, self._visible | filters_by_name)

    def landed_before(self, cutoff: datetime) -> Extracts:
        """Return a point-in-time view of the rows that landed before ``cutoff``."""
        cursors = run_concurrently(
            self.spark, *[partial(self.position_at, log, cutoff) for log in LOGS]
        )
        log_filters = {
            log: ~log.past(cursor) for log, cursor in zip(LOGS, cursors, strict=True)
        }
        return self.only(
            log_filters
            | dict.fromkeys(SNAPSHOTS, F.col("fetched_at") < timestamp_literal(cutoff))
        )

    def position_at(self, source: Source, cutoff: datetime) -> int | None:
        """Return a log's highest cursor value before ``cutoff``, or None if it had no rows yet."""
        before_cutoff = self.scan(source).filter(
            F.col(source.time_column) < timestamp_literal(cutoff)
        )
        return before_cutoff.agg(F.max(source.cursor_column)).first()[0]

    def scan(self, source: Source, after: Cursor = None) -> DataFrame:
        """Read the declared columns of rows past the ``after`` cursor, with predicate pushdown."""
        df = self.spark.read.schema(source.schema).parquet(self.location(source))
        if source.name in self._visible:
            df = df.filter(self._visible[source.name])
        if after is not None:
            df = df.filter(source.past(after))
        return df.selectExpr(*source.columns)

    def read(self, source: Source, after: Cursor = None) -> DataFrame:
        """Like ``scan``, but repartition JSON sources that have too few splits to use all cores."""
        df = self.scan(source, after)
        num_partitions = self.parsing_tasks(source)
        return df.repartition(num_partitions) if num_partitions else df

    def parsing_tasks(self, source: Source, num_batches: int = 1) -> int | None:
        """Return the partition count for parsing each batch, or None if no repartition is needed."""
        cores = self.spark.sparkContext.defaultParallelism
        folder = Folder(self.spark, self.location(source))
        if not source.holds_json or not (
            file_stats := folder.size_if_fewer_files_than(cores * num_batches)
        ):
            return None
        num_files, size_bytes = (math.ceil(total / num_batches) for total in file_stats)
        num_partitions = min(cores, size_bytes // _PARSE_BYTES_PER_TASK)
        return (
            num_partitions
            if max(num_files, size_bytes // _SPLIT_BYTES) < num_partitions
            else None
        )

    def latest_snapshot(self, source: Source) -> DataFrame:
        snapshots = self.scan(source)
        (latest_ts,) = snapshots.agg(F.max("fetched_at")).first()
        return (
            snapshots.filter(F.col("fetched_at") == timestamp_literal(latest_ts))
            if latest_ts
            else snapshots
        )

    def for_each(
        self,
        label_column: str,
        sources: Iterable[Source],
        job: Callable[[Source], DataFrame],
    ) -> DataFrame:
        """Union the results of ``job`` for each source, prepending its name as ``label_column``."""

        def run_and_label(source: Source) -> DataFrame:
            return job(source).select(F.lit(source.name).alias(label_column), "*")

        return union_all(
            run_concurrently(self.spark, *[partial(run_and_label, s) for s in sources])
        )

    def stream(
        self, source: Source, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the source's directory as a file stream."""
        reader = self.spark.readStream.schema(source.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.location(source))
