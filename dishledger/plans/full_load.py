"""Full warehouse load: nine staging tables, six dimensions, two fact tables and two marts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.money import TOTAL_TYPE
from dishledger.loading import Step, run
from dishledger.marts.refresh import LEDGER, SETTLEMENT
from dishledger.marts.tables import COURIER_LEDGER, DAILY_SETTLEMENT
from dishledger.operators.frames import union_all
from dishledger.snowflake import loads as snowflake
from dishledger.snowflake.tables import FACT_DELIVERIES, FACT_PRODUCT_SALES
from dishledger.sources.extracts import Extracts
from dishledger.staging import loads as staging
from dishledger.storage.warehouse import Warehouse

# Staging retains every outbox event, so sales are decoded from there. The other dimensions and
# facts need record versions that staging overwrites, so they read the landed extracts.
_STAGED_SALES = replace(
    snowflake.SALES,
    staged_by=staging.BONUS_EVENTS,
    needs=(*snowflake.SALES.needs, staging.BONUS_EVENTS),
)

# Each plan can also run independently. Rows that depend on another plan's output are deferred.
PLANS: dict[str, tuple[Step, ...]] = {
    "stage_bonus_system": (
        staging.BONUS_RANKS,
        staging.BONUS_USERS,
        staging.BONUS_EVENTS,
    ),
    "stage_order_system": (staging.USERS, staging.MENUS, staging.ORDERS),
    "stage_delivery_service": (
        staging.COURIERS,
        staging.RESTAURANTS,
        staging.DELIVERIES,
    ),
    "order_snowflake": (
        snowflake.USERS,
        snowflake.RESTAURANTS,
        snowflake.ORDER_TIMES,
        snowflake.PRODUCTS,
        snowflake.ORDERS,
        _STAGED_SALES,
    ),
    "delivery_snowflake": (
        snowflake.COURIERS,
        snowflake.DELIVERY_TIMES,
        snowflake.DELIVERIES,
    ),
    "courier_ledger": (LEDGER.step(),),
    "restaurant_settlement": (replace(SETTLEMENT, facts=_STAGED_SALES).step(),),
}

ALL_STEPS = tuple(step for steps in PLANS.values() for step in steps)
TABLES = tuple(dict.fromkeys(step.table for step in ALL_STEPS))

# The column that finance reconciles in each table with monetary amounts.
_CONTROL_COLUMNS = {
    FACT_DELIVERIES: "order_sum",
    FACT_PRODUCT_SALES: "total_sum",
    COURIER_LEDGER: "courier_reward_sum",
    DAILY_SETTLEMENT: "restaurant_reward_sum",
}


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, if it has monetary amounts, its control total."""
    totals = []
    for table in TABLES:
        column = _CONTROL_COLUMNS.get(table)
        total_expr = f"coalesce(sum({column}), 0)" if column else "null"
        totals.append(
            warehouse.read(table).selectExpr(
                f"'{table.name}' as table_name",
                "count(*) as row_count",
                f"cast({total_expr} as {TOTAL_TYPE}) as control_total",
            )
        )
    return union_all(totals)


def warehouse_full_load(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    plans: Iterable[str] = tuple(PLANS),
    audit: bool = True,
) -> DataFrame:
    """Load new data from ``sources`` into ``warehouse`` and return its control totals.

    The first run creates the tables. Invalid rows are quarantined and unresolved rows are deferred;
    neither fails the load. ``audit`` checks keys and foreign keys before each write is published.
    """
    target = Warehouse(spark, warehouse, audit=audit)
    run(
        [step for plan in plans for step in PLANS[plan]],
        Extracts(spark, sources),
        target,
    )
    return compute_control_totals(target)


def warehouse_restart(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    first_run_at: datetime = datetime(2024, 3, 10),
) -> DataFrame:
    """Simulate crash recovery. The returned control totals must match a single full load.

    The first run loads data landed before ``first_run_at`` into a new warehouse at ``output``. The
    second reads all data but stops at the worst point: the facts are written, their cursors are
    not committed, and the marts are stale. The third recovers, and the fourth is a no-op. The
    warehouse directory is the only state shared between runs.
    """
    extracts = Extracts(spark, sources)
    open_warehouse = partial(Warehouse, spark, Warehouse(spark, output).path)
    run(ALL_STEPS, extracts.landed_before(first_run_at), open_warehouse())

    marts = (COURIER_LEDGER, DAILY_SETTLEMENT)
    non_mart_steps = [step for step in ALL_STEPS if step.table not in marts]
    run(
        non_mart_steps,
        extracts,
        open_warehouse(),
        leave_cursors=(snowflake.DELIVERIES, _STAGED_SALES),
    )

    run(ALL_STEPS, extracts, open_warehouse())
    run(ALL_STEPS, extracts, open_warehouse())
    return compute_control_totals(open_warehouse())
