"""Propagate late-arriving dimension changes to rows that are already loaded.

The two propagation steps ensure that any series of incremental runs produces the same tables as
one full load, regardless of lag between sources. Each processes only changes since its last run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.operators import merge
from dishledger.snowflake.dimensions import join_dimension_version
from dishledger.snowflake.tables import DIM_ORDERS, NameHistory
from dishledger.storage.scratch import materialize_with_metrics
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table


@dataclass(frozen=True)
class Renames:
    """The keys whose name history changed, and the earliest effective time of those changes."""

    keys: DataFrame
    since: Column

    def may_retie(self, df: DataFrame) -> DataFrame:
        """Return rows for the changed keys that were fetched at or after ``since``.

        The timestamp filter lets the Parquet reader skip all older files.
        """
        recent = df.filter(F.col("fetched_at") >= self.since)
        return merge.filter_by_keys(recent, self.keys, self.keys.columns)


def _sync_with_parent(
    warehouse: Warehouse,
    table: Table,
    parent: Table,
    apply_changes: Callable[[int], None],
) -> None:
    """If ``table`` is stale, call ``apply_changes`` with the last synced version of ``parent``."""
    cursor_name = f"{table.name}_follows_{parent.name}"
    with warehouse.lock(table):
        synced_version = warehouse.cursor(cursor_name, 0)
        current_version = warehouse.version(parent)
        if synced_version != current_version and not warehouse.is_empty(table):
            apply_changes(synced_version)
        warehouse.save_cursor(cursor_name, current_version)


def propagate_order_date_changes(warehouse: Warehouse, fact_table: Table) -> None:
    """Update facts whose order timestamp changed, which may move them to another partition."""

    def apply_changes(synced_version: int) -> None:
        partitions = warehouse.changed_parts(DIM_ORDERS, synced_version)
        order_times = warehouse.read(DIM_ORDERS, partitions).selectExpr(
            "order_key", "order_ts as new_ts"
        )
        stale_facts = (
            warehouse.read(fact_table, partitions)
            .join(order_times, "order_key")
            .filter("order_ts != new_ts")
        )
        warehouse.upsert(
            fact_table, stale_facts.withColumn("order_ts", F.col("new_ts"))
        )

    _sync_with_parent(warehouse, fact_table, DIM_ORDERS, apply_changes)


def record_renames(
    warehouse: Warehouse,
    history: NameHistory,
    old_versions: DataFrame,
    new_versions: DataFrame,
) -> None:
    """Log the existing keys whose history will change in the dimension's next table version."""
    # A key's first version also covers all earlier times.
    since = F.expr(
        "if(version_number = 1, timestamp_ntz'1900-01-01', active_from) as since"
    )
    columns = [*history.versions.key, history.name, since]
    combined = old_versions.select(*columns).union(new_versions.select(*columns))
    changed = combined.groupBy(*combined.columns).count().filter("count = 1")
    renames = changed.groupBy(history.key).agg(F.min("since").alias("since"))
    renames = renames.withColumn(
        "version", F.lit(warehouse.version(history.versions) + 1)
    )
    warehouse.append(
        history.renames, merge.filter_by_keys(renames, old_versions, [history.key])
    )


def get_renames_after(
    warehouse: Warehouse, history: NameHistory, version: int
) -> Renames | None:
    """Return changes to existing keys after the given table version, or None if there are none."""
    if version in (0, warehouse.version(history.versions)) or warehouse.is_empty(
        history.renames
    ):
        return None
    renames = warehouse.read(history.renames).filter(F.col("version") > version)
    changed_keys, metrics = materialize_with_metrics(
        renames, since=F.min("since").cast("string")
    )
    since = metrics["since"]
    return since and Renames(
        changed_keys.select(history.key), F.lit(since).cast("timestamp_ntz")
    )


def propagate_late_versions(
    warehouse: Warehouse, table: Table, history: NameHistory
) -> None:
    """Update version references invalidated by late-arriving restaurant or courier renames."""

    def apply_changes(synced_version: int) -> None:
        renames = get_renames_after(warehouse, history, synced_version)
        if renames is None:
            return
        affected = renames.may_retie(warehouse.read(table))
        affected = affected.withColumn("tied_to", F.col(history.version_start))
        rejoined = join_dimension_version(
            affected, warehouse.read(history.versions), history
        )
        warehouse.upsert(
            table, rejoined.filter(F.col("tied_to") != F.col(history.version_start))
        )

    _sync_with_parent(warehouse, table, history.versions, apply_changes)
