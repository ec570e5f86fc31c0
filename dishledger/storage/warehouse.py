"""File-based storage for Parquet tables and load cursors.

Overwriting a Parquet folder corrupts it if the job fails midway. Each write therefore goes to new
folders, one per partition (day, month or key bucket), is validated, and is then committed by
updating the table's manifest::

    <table>/data/<write>/_part=20240328/*.parquet
    <table>/listing/      the manifest: each partition's active folders and last modified version
    <table>/changes/      the keys changed by each write, once ``log_changes`` is enabled
    _cursors/<workflow>/

An interrupted run thus leaves every table intact. One writer per warehouse is assumed.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.operators import checks, merge
from dishledger.operators.dedupe import first_per_key
from dishledger.operators.key_filter import (
    KeyFilter,
    build_key_filter,
    build_duplicate_key_filter,
)
from dishledger.session import configure
from dishledger.storage.change_log import (
    compute_write_changes,
    build_log_schema,
    compute_net_changes,
)
from dishledger.storage.folder import Folder
from dishledger.storage.layout import (
    PARTITION_COLUMN,
    is_clustered_by_partition,
    laid_out,
    get_partitions,
    count_rows_by_partition,
    with_partition_column,
)
from dishledger.storage.measuring import COMPRESSION, write_with_metrics
from dishledger.storage.scratch import materialize_with_metrics, make_scratch_path
from dishledger.table import Table

_EMPTY_MANIFEST = {"version": 0, "folders": {}, "changed_in": {}}


class Warehouse:
    """Reads and writes the tables under ``path``, which defaults to a new scratch folder.

    Required values and ranges are validated on every write. With ``audit``, the written rows'
    primary and foreign keys are validated too. A write that fails validation is never committed.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, audit: bool = False
    ) -> None:
        self.spark = configure(spark)
        self.audit = audit
        self._folder = Folder(spark, path or make_scratch_path(spark, "warehouse"))
        self.path = self._folder.path
        self._locks: dict[str, threading.RLock] = {}

    def version(self, table: Table) -> int:
        """Return the table's version, which each commit increments, or 0 if it doesn't exist."""
        return self._state(table)["version"]

    def listing(self, table: Table) -> dict[str, list[str]]:
        """Return all active data folders by partition, relative to the table root."""
        return self._state(table)["folders"]

    def folders(self, table: Table, parts: Collection[str] | None = None) -> list[str]:
        """Return the active folders of all or the given partitions, relative to the table root."""
        return [
            folder
            for part, folders in self.listing(table).items()
            if parts is None or part in parts
            for folder in folders
        ]

    def changed_parts(self, table: Table, since: int) -> set[str]:
        """Return the partitions with inserts, updates or deletes after version ``since``."""
        return {
            part
            for part, version in self._state(table)["changed_in"].items()
            if version > since
        }

    def is_empty(self, table: Table) -> bool:
        return not self.listing(table)

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self.read_folders(table, self.folders(table, parts))

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.path}/{table.name}/{folder}" for folder in folders]
        if not paths:
            return checks.conform_to_schema(self.spark.range(0).select(), table).limit(
                0
            )
        return self.spark.read.schema(table.schema).parquet(*paths)

    def lock(self, table: Table) -> threading.RLock:
        """Return the lock that serializes writes to the table from concurrent loads."""
        return self._locks.setdefault(table.name, threading.RLock())

    def create(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        self._switch(table, dropped=(), added={})

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, parts=())

    def replace(
        self, table: Table, rows: DataFrame, parts: Collection[str] | None = None
    ) -> None:
        """Atomically drop the given partitions (all by default) and add ``rows``."""
        with self.lock(table):
            added = self._write(table, rows)
            self._switch(table, self.listing(table) if parts is None else parts, added)

    def insert_absent(
        self, table: Table, batch: DataFrame, order_by: Sequence[str] = ()
    ) -> None:
        """Insert each new key's first row by ``order_by``. Without it, keys must be unique."""
        rows = first_per_key(batch, table.key, order_by) if order_by else batch
        with self.lock(table):
            if not self.is_empty(table):
                rows, in_key_range = _materialize_with_key_range(rows, table)
                if in_key_range is None:
                    return
                # Skip the join if no existing rows are in range, as it would shuffle the batch.
                if not (existing_df := self.read(table).filter(in_key_range)).isEmpty():
                    rows = merge.filter_new_rows(existing_df, rows, table.key)
            self.append(table, rows)

    def upsert(
        self,
        table: Table,
        batch: DataFrame,
        order_by: Sequence[str] = (),
        update_columns: Sequence[str] | None = None,
        keep_newer: bool = False,
        keys_stay: bool = False,
        keys_repeat: bool = True,
        sift: bool = False,
    ) -> None:
        """Apply ``merge.upsert``, rewriting only the partitions that contain the batch's keys.

        Set ``keys_stay`` if the batch moves no key to another day, to avoid scanning the whole
        table for its keys. With ``keys_repeat=False``, a batch of new keys skips deduplication.
        If the batch matches existing keys, only rows that may share a key are aggregated.
        ``sift`` enables this prefilter even without matches, for batches read directly from files.
        A batch that is already stored, such as one replayed after a failure, is a no-op.
        """
        rows = checks.conform_to_schema(batch, table).drop(*table.generated)
        with self.lock(table):
            matched_parts: dict[str, int] = {}
            if not self.is_empty(table):
                rows, in_key_range = _materialize_with_key_range(rows, table)
                if in_key_range is None:
                    return
                key_filter = build_key_filter(rows, table.key)
                scan_parts = (
                    get_partitions(table, rows) if keys_stay or table.buckets else None
                )
                existing_df = key_filter.passing(
                    self.read(table, scan_parts).filter(in_key_range)
                )
                matched_parts = count_rows_by_partition(
                    table, merge.filter_by_keys(existing_df, rows, table.key)
                )
            existing_df, passthrough_df = self.read(table, matched_parts), None
            if matched_parts:
                existing_df, passthrough_df = key_filter.split(existing_df)
                all_keys_exist = sum(matched_parts.values()) == rows.count()
                if (
                    all_keys_exist
                    and rows.exceptAll(existing_df.drop(*table.generated)).isEmpty()
                ):
                    return
            if matched_parts or keys_repeat:
                existing_df, unique_df = existing_df.drop(*table.generated), rows.limit(
                    0
                )
                if matched_parts or sift:
                    rows, unique_df = build_duplicate_key_filter(
                        existing_df.union(rows), table.key
                    ).split(rows)
                if (
                    sift
                    and table.day_of
                    and is_clustered_by_partition(table, unique_df)
                ):
                    clustered_df, unique_df = checks.conform_to_schema(
                        unique_df, table
                    ), unique_df.limit(0)
                    passthrough_df = (
                        clustered_df
                        if passthrough_df is None
                        else passthrough_df.union(clustered_df)
                    )
                merged_df = merge.upsert(
                    existing_df, rows, table.key, order_by, update_columns, keep_newer
                )
                rows = unique_df.union(merged_df.select(*unique_df.columns))
            added = self._write(table, rows, passthrough_df)
            self._switch(
                table, matched_parts, added, key_filter if matched_parts else None
            )

    def log_changes(self, table: Table, tracked_columns: Sequence[str]) -> None:
        """Enable change logging on ``tracked_columns`` for all later writes, across runs."""
        self._folder.switch(f"{table.name}/logged_columns", list(tracked_columns))

    def logged_changes(self, table: Table, since: int) -> DataFrame:
        """Return the key and net ``action`` of the changes logged after version ``since``."""
        paths = []
        for version in range(since + 1, self.version(table) + 1):
            folder = _get_change_log_folder(table, version)
            # Read only the last attempt: earlier ones failed before their write was committed.
            attempt = self._folder.last_name(f"{folder}/*")
            paths.append(f"{self.path}/{folder}/{attempt}")
        return compute_net_changes(
            table, self.spark.read.schema(build_log_schema(table)).parquet(*paths)
        )

    def cursor(self, workflow: str, initial: Any = None) -> Any:
        """Return the last cursor saved for ``workflow``, or ``initial`` if there is none."""
        return self._folder.current(f"_cursors/{workflow}", initial)

    def save_cursor(self, workflow: str, value: Any) -> None:
        """Save a JSON cursor for ``workflow``. Call this after the data it covers is committed."""
        if value != self.cursor(workflow):
            self._folder.switch(f"_cursors/{workflow}", value)

    def _state(self, table: Table) -> dict[str, Any]:
        return self._folder.current(f"{table.name}/listing", _EMPTY_MANIFEST)

    def _write(
        self, table: Table, rows: DataFrame, kept: DataFrame | None = None
    ) -> dict[str, str]:
        """Write and validate new data folders, and return them by partition.

        ``kept`` holds additional rows that are already clustered by partition and skip the shuffle.
        """
        folder = f"data/{uuid.uuid4().hex}"
        metrics = {
            "parts": F.array_join(F.collect_set(PARTITION_COLUMN), " "),
            "invalid": F.count_if(~checks.is_valid(table)),
        }
        path = f"{self.path}/{table.name}/{folder}"
        rows = laid_out(table, rows)
        if kept is not None:
            rows = rows.union(with_partition_column(table, kept))
        written_df, stats = write_with_metrics(rows, path, metrics, [PARTITION_COLUMN])
        parts = stats["parts"].split()

        def read_parent(parent: Table) -> DataFrame:
            # A row partitioned by its parent's day can only reference that day's partition.
            same_partitioning = table.day_of and table.day_of == parent.day_of
            return self.read(parent, parts if same_partitioning else None)

        if stats["invalid"]:
            checks.require_valid(written_df, table)
        if self.audit and parts:
            checks.require_integrity(
                written_df, table, read_parent, sift=not self.is_empty(table)
            )
        return {part: f"{folder}/{PARTITION_COLUMN}={part}" for part in parts}

    def _switch(
        self,
        table: Table,
        dropped: Collection[str],
        added: dict[str, str],
        key_filter: KeyFilter | None = None,
    ) -> None:
        """Commit a write to the manifest. Rows outside ``key_filter``, if given, are unchanged."""
        with self.lock(table):
            manifest = self._state(table)
            folders = {
                part: paths
                for part, paths in manifest["folders"].items()
                if part not in dropped
            }
            changed_parts = added.keys() | manifest["folders"].keys() - folders.keys()
            folders |= {
                part: [*folders.get(part, []), folder] for part, folder in added.items()
            }
            if changed_parts or manifest["version"] == 0:
                version = manifest["version"] + 1
                changed_in = manifest["changed_in"] | dict.fromkeys(
                    changed_parts, version
                )
                new_manifest = {
                    "version": version,
                    "folders": folders,
                    "changed_in": changed_in,
                }
                self._log(table, version, dropped, added.values(), key_filter)
                self._folder.switch(f"{table.name}/listing", new_manifest)

    def _log(
        self,
        table: Table,
        version: int,
        dropped: Collection[str],
        added: Collection[str],
        key_filter: KeyFilter | None,
    ) -> None:
        if tracked_columns := self._folder.current(f"{table.name}/logged_columns"):
            old_df = self.read(table, dropped)
            new_df = self.read_folders(table, added)
            if key_filter:
                old_df = key_filter.passing(old_df)
                new_df = key_filter.passing(new_df)
            changes = compute_write_changes(
                table, tracked_columns, old_df, new_df, version
            )
            folder = _get_change_log_folder(table, version)
            attempt = len(self._folder.names(f"{folder}/*"))
            changes.write.parquet(
                f"{self.path}/{folder}/{attempt:06d}", compression=COMPRESSION
            )


def _get_change_log_folder(table: Table, version: int) -> str:
    return f"{table.name}/changes/{version:010d}"


def _materialize_with_key_range(
    batch: DataFrame, table: Table
) -> tuple[DataFrame, Column | None]:
    """Return the materialized batch and a range filter on its first key column (None if empty).

    IDs that increase over time keep the range narrow, so Parquet min/max statistics let Spark skip
    most of the table when looking up the batch's keys.
    """
    key_column = table.key[0]
    metrics = {
        "low": F.min(key_column).cast("string"),
        "high": F.max(key_column).cast("string"),
    }
    batch, bounds = materialize_with_metrics(batch, **metrics)
    if bounds["low"] is None:
        return batch, None
    low, high = (
        F.lit(bound).cast(table.columns[key_column]) for bound in bounds.values()
    )
    return batch, F.col(key_column).between(low, high)
