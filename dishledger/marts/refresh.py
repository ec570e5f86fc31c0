"""Mart publishing and incremental refresh by month partition."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.loading import LoadStep, RefreshStep
from dishledger.marts import ledger, settlement
from dishledger.marts.tables import (
    COURIER_LEDGER,
    DAILY_SETTLEMENT,
    MONTHLY_SETTLEMENT,
    WIDE_DELIVERIES,
    WIDE_SALES,
    mart_quarantine_table,
    widen_amount_columns,
)
from dishledger.operators import checks
from dishledger.session import run_concurrently
from dishledger.snowflake import loads
from dishledger.snowflake.dimensions import with_current_name, with_version_name
from dishledger.snowflake.tables import (
    COURIER_NAME_HISTORY,
    DIM_ORDERS,
    DIM_PRODUCTS,
    FACT_DELIVERIES,
    RESTAURANT_NAME_HISTORY,
    NameHistory,
)
from dishledger.snowflake.upkeep import propagate_order_date_changes, get_renames_after
from dishledger.storage.layout import (
    month_of_day_part,
    get_month_partition,
    get_partitions,
)
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

log = logging.getLogger(__name__)


def publish(
    warehouse: Warehouse,
    mart: Table,
    df: DataFrame,
    months: Collection[str] | None = None,
    strict: bool = False,
) -> None:
    """Overwrite the given month partitions (default: all), removing groups with no facts left.

    Rows that fail the mart's checks are quarantined. With ``strict``, they raise
    ``ValidationError`` instead, before anything is written.
    """
    if not mart.rules:
        warehouse.replace(mart, df, months)
        return
    validated_df = materialize(
        checks.screen(checks.conform_to_schema(df, widen_amount_columns(mart)), mart)
    )
    if strict:
        checks.require_valid(validated_df, mart)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(mart, checks.accepted(validated_df), months),
        lambda: quarantine_rejected_rows(
            warehouse, mart_quarantine_table(mart), validated_df, months
        ),
    )


def quarantine_rejected_rows(
    warehouse: Warehouse,
    quarantine_table: Table,
    validated_df: DataFrame,
    months: Collection[str] | None = None,
) -> None:
    """Write rejected rows to the quarantine table, and log a warning if it is not empty."""
    warehouse.replace(quarantine_table, checks.filter_rejected(validated_df), months)
    if not warehouse.is_empty(quarantine_table):
        log.warning(
            "Rows are held back in %s/%s", warehouse.path, quarantine_table.name
        )


def read_published_rows(
    warehouse: Warehouse, mart: Table, months: Collection[str] | None = None
) -> DataFrame:
    """Read the last published rows for the given months, including quarantined rows."""
    quarantined_df = warehouse.read(mart_quarantine_table(mart), months).drop(
        checks.REASONS
    )
    return warehouse.read(mart, months).unionByName(quarantined_df)


def restate_from(
    warehouse: Warehouse,
    mart: Table,
    recomputed_df: DataFrame,
    first_open: date,
    months: Collection[str] | None = None,
    strict: bool = False,
) -> None:
    """Republish the periods from ``first_open`` onward, leaving earlier periods unchanged."""
    is_open = F.expr(mart.month_of) >= F.lit(first_open)
    boundary_month = get_month_partition(first_open)
    if months is None:
        months = warehouse.listing(mart) | warehouse.listing(
            mart_quarantine_table(mart)
        )
    months = [month for month in months if month >= boundary_month]
    closed_days_df = read_published_rows(
        warehouse, mart, {boundary_month} & set(months)
    ).filter(~is_open)
    restated_df = (
        checks.conform_to_schema(recomputed_df, widen_amount_columns(mart))
        .filter(is_open)
        .unionByName(closed_days_df)
    )
    publish(warehouse, mart, restated_df, months, strict)


@dataclass(frozen=True)
class Mart:
    """A mart in which each order month is computed only from that month's facts.

    Attributes:
        facts: the load step for the fact table.
        dimensions: additional inputs to ``figures``, each partitioned by order day or insert-only.
        figures: computes the mart's rows without the payee name.
        payees: the name history that ``naming`` uses to add the payee name.
        reread: the inputs that ``figures`` scans more than once.
    """

    table: Table
    facts: LoadStep
    dimensions: tuple[Table, ...]
    figures: Callable[..., DataFrame]
    payees: NameHistory
    naming: Callable[[DataFrame, DataFrame, NameHistory], DataFrame]
    reread: tuple[Table, ...] = ()

    @property
    def inputs(self) -> tuple[Table, ...]:
        """The input tables of ``compute``, in argument order."""
        return (self.facts.table, *self.dimensions, self.payees.versions)

    def compute(self, *inputs: DataFrame) -> DataFrame:
        """Compute all rows of the mart, without applying its checks."""
        *measure_inputs, payee_versions = inputs
        return self.named(self.figures(*measure_inputs), payee_versions)

    def named(self, measures_df: DataFrame, payee_versions: DataFrame) -> DataFrame:
        return checks.conform_to_schema(
            self.naming(measures_df, payee_versions, self.payees),
            widen_amount_columns(self.table),
        )

    def step(self, strict: bool = False) -> RefreshStep:
        refresh = partial(self.refresh, strict=strict)
        return RefreshStep(self.table.name, self.table, refresh, needs=(self.facts,))

    def close_before(self, warehouse: Warehouse, first_open: date) -> date:
        """Close periods before ``first_open`` to future refreshes. Closed periods never reopen."""
        first_open = max(first_open, self.first_open(warehouse) or first_open)
        warehouse.save_cursor(f"{self.table.name}_first_open", first_open.isoformat())
        return first_open

    def first_open(self, warehouse: Warehouse) -> date | None:
        saved_date = warehouse.cursor(f"{self.table.name}_first_open")
        return saved_date and date.fromisoformat(saved_date)

    def refresh(self, warehouse: Warehouse, strict: bool = False) -> None:
        """Restate the open months whose inputs changed since the last refresh."""
        propagate_order_date_changes(warehouse, self.facts.table)
        current_versions = {
            table.name: warehouse.version(table) for table in self.inputs
        }
        processed_versions = warehouse.cursor(
            self.table.name, dict.fromkeys(current_versions, 0)
        )
        *measure_tables, payee_table = self.inputs
        changed_days = [
            warehouse.changed_parts(t, processed_versions[t.name])
            for t in measure_tables
            if t.day_of
        ]
        changed_months = set(map(month_of_day_part, set().union(*changed_days)))
        # Payee renames don't affect measures, so update these months without reading their facts.
        stale_name_months = (
            self._months_with_old_names(warehouse, processed_versions[payee_table.name])
            - changed_months
        )
        # Closed periods only apply once the mart has been published.
        if first_open := warehouse.version(self.table) and self.first_open(warehouse):
            closed_months = {
                month
                for month in changed_months | stale_name_months
                if month < get_month_partition(first_open)
            }
            changed_months, stale_name_months = (
                changed_months - closed_months,
                stale_name_months - closed_months,
            )
        if changed_months or stale_name_months:
            inputs = [
                _read_months(warehouse, table, changed_months)
                for table in measure_tables
            ]
            existing_df = read_published_rows(
                warehouse, self.table, stale_name_months
            ).drop(self.payees.name)
            measures_df = (
                self.figures(*inputs).select(*existing_df.columns).union(existing_df)
            )
            mart_df = self.named(measures_df, warehouse.read(payee_table))
            if first_open:
                restate_from(
                    warehouse,
                    self.table,
                    mart_df,
                    first_open,
                    changed_months | stale_name_months,
                    strict,
                )
            else:
                publish(
                    warehouse,
                    self.table,
                    mart_df,
                    changed_months | stale_name_months,
                    strict,
                )
        warehouse.save_cursor(self.table.name, current_versions)

    def _months_with_old_names(
        self, warehouse: Warehouse, processed_version: int
    ) -> set[str]:
        renames = get_renames_after(warehouse, self.payees, processed_version)
        if renames is None:
            return set()
        published_df = read_published_rows(warehouse, self.table)
        affected_df = published_df.join(renames.keys, self.payees.key, "left_semi")
        affected_df = affected_df.withColumnRenamed(self.payees.name, "old_name")
        comparison_df = self.naming(
            affected_df, warehouse.read(self.payees.versions), self.payees
        )
        return get_partitions(
            self.table, comparison_df.filter(f"not old_name <=> {self.payees.name}")
        )


def _read_months(
    warehouse: Warehouse, table: Table, months: Collection[str]
) -> DataFrame:
    day_partitions = {
        day for day in warehouse.listing(table) if month_of_day_part(day) in months
    }
    return warehouse.read(table, day_partitions if table.day_of else None)


LEDGER = Mart(
    COURIER_LEDGER,
    facts=loads.DELIVERIES,
    dimensions=(),
    figures=ledger.monthly_pay,
    payees=COURIER_NAME_HISTORY,
    naming=with_current_name,
)

SETTLEMENT = Mart(
    DAILY_SETTLEMENT,
    facts=loads.SALES,
    dimensions=(DIM_ORDERS,),
    figures=settlement.daily_pay,
    payees=RESTAURANT_NAME_HISTORY,
    naming=with_version_name,
)

STATEMENTS = replace(
    SETTLEMENT,
    table=MONTHLY_SETTLEMENT,
    figures=settlement.monthly_pay,
    naming=with_current_name,
)

ITEMIZED_SALES = replace(
    SETTLEMENT,
    table=WIDE_SALES,
    dimensions=(DIM_ORDERS, DIM_PRODUCTS),
    figures=settlement.itemize,
)

ITEMIZED_DELIVERIES = replace(
    LEDGER,
    table=WIDE_DELIVERIES,
    figures=ledger.with_delivery_pay,
    naming=with_version_name,
    reread=(FACT_DELIVERIES,),
)
