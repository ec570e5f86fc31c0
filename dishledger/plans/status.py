"""Backlog report: counts of unloaded rows by state and reason."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.loading import LoadStep, update_warehouse
from dishledger.operators import merge
from dishledger.operators.checks import REASONS
from dishledger.operators.frames import union_all
from dishledger.snowflake import loads
from dishledger.snowflake.tables import PENDING_DELIVERIES, PENDING_PAYMENTS
from dishledger.sources.extracts import Extracts
from dishledger.storage.quarantine import build_quarantine_table, read_quarantine
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

# On a failed dimension lookup, queued loads stop; pending loads move the row to a pending table.
_QUEUED_LOADS = (loads.PRODUCTS, loads.ORDERS)
_PENDING_LOADS = (
    (loads.DELIVERIES, PENDING_DELIVERIES, {"unknown_courier": "courier_missing"}),
    (loads.SALES, PENDING_PAYMENTS, {"unknown_product": "unknown_lines > 0"}),
)


def count_unloaded_rows(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` per ``load``, ``state`` and ``reason``, using only stored state.

    ``state`` is ``quarantined``, ``pending`` for a row with no matching dimension row, or
    ``queued`` for a valid row beyond a blocked cursor. Each row has one state and is counted once
    per reason.
    """

    def to_status_rows(
        df: DataFrame, load_name: str, state: str, reason_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{load_name}' as load", f"'{state}' as state", f"{reason_expr} as reason"
        )

    def get_queued_rows(load: LoadStep) -> DataFrame:
        unread = extracts.scan(load.intake.source, warehouse.cursor(load.workflow))
        rejected = read_quarantine(warehouse, load.intake.name, {"seq": "bigint"})
        valid = merge.filter_new_rows(rejected, unread, ["seq"])
        return to_status_rows(valid, load.workflow, "queued", "'past_cursor'")

    def get_pending_rows(
        load: LoadStep, table: Table, extra_reasons: dict[str, str]
    ) -> DataFrame:
        reasons = {"unknown_order": "order_missing"} | extra_reasons
        checks_sql = ", ".join(
            f"if({condition}, '{name}', null)" for name, condition in reasons.items()
        )
        reason_expr = f"explode(array_compact(array({checks_sql})))"
        return to_status_rows(
            warehouse.read(table), load.workflow, "pending", reason_expr
        )

    quarantine_names = {load.intake.name for load in loads.ALL} | {
        loads.MENU_ITEM_QUARANTINE
    }
    quarantined = [
        to_status_rows(
            warehouse.read(build_quarantine_table(name)),
            name,
            "quarantined",
            f"explode({REASONS})",
        )
        for name in sorted(quarantine_names)
    ]
    backlog = union_all(
        [
            *quarantined,
            *starmap(get_pending_rows, _PENDING_LOADS),
            *map(get_queued_rows, _QUEUED_LOADS),
        ]
    )
    return backlog.groupBy("load", "state", "reason").agg(
        F.count("*").alias("row_count")
    )


def load_backlog(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load the dimensions and facts, then count the rejected and deferred rows."""
    target = update_warehouse(spark, sources, warehouse, *loads.ALL)
    return count_unloaded_rows(Extracts(spark, sources), target)
