"""Provide dimensions and facts for reports, from a stored warehouse or directly from extracts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.loading import IngestSpec, update_warehouse
from dishledger.operators import checks
from dishledger.session import run_concurrently
from dishledger.snowflake import dimensions, facts, loads
from dishledger.snowflake.tables import (
    COURIER_NAME_HISTORY,
    DIM_COURIERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_RESTAURANTS,
    DIM_USERS,
    FACT_DELIVERIES,
    FACT_PRODUCT_SALES,
    RESTAURANT_NAME_HISTORY,
    NameHistory,
)
from dishledger.sources.extracts import Extracts
from dishledger.storage.quarantine import ORIGINAL_COLUMN
from dishledger.storage.scratch import materialize
from dishledger.table import Table

Node = Table | IngestSpec


def _derive_name_versions(history: NameHistory, accepted: DataFrame) -> DataFrame:
    return dimensions.build_name_versions(
        dimensions.sightings(accepted, history), history
    )


def _derive_products(menus: DataFrame, restaurants: DataFrame) -> DataFrame:
    return dimensions.build_products(
        dimensions.resolve_menus(menus, restaurants).resolved, restaurants
    )


def _derive_orders(
    queue: DataFrame, users: DataFrame, restaurants: DataFrame
) -> DataFrame:
    resolution = dimensions.resolve_orders(queue, users, restaurants)
    return dimensions.build_orders(resolution.resolved, restaurants)


def _derive_deliveries(
    valid: DataFrame, orders: DataFrame, couriers: DataFrame
) -> DataFrame:
    enriched = facts.look_up_deliveries(valid, orders, couriers)
    return facts.deliveries(enriched.filter(~facts.is_delivery_unmatched()))


def _derive_sales(
    payments: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    enriched = facts.look_up_payments(payments, orders, products)
    return facts.build_product_sales(enriched.filter(~facts.is_payment_unmatched()))


# Maps each table to its builder function and that function's inputs.
_TABLE_BUILDERS: dict[Table, tuple[Callable[..., DataFrame], list[Node]]] = {
    DIM_USERS: (dimensions.users, [loads.USER_INTAKE]),
    DIM_RESTAURANTS: (
        partial(_derive_name_versions, RESTAURANT_NAME_HISTORY),
        [loads.RESTAURANTS.intake],
    ),
    DIM_COURIERS: (
        partial(_derive_name_versions, COURIER_NAME_HISTORY),
        [loads.COURIERS.intake],
    ),
    DIM_PRODUCTS: (_derive_products, [loads.MENU_INTAKE, DIM_RESTAURANTS]),
    DIM_ORDERS: (_derive_orders, [loads.ORDER_INTAKE, DIM_USERS, DIM_RESTAURANTS]),
    FACT_DELIVERIES: (
        _derive_deliveries,
        [loads.DELIVERY_INTAKE, DIM_ORDERS, DIM_COURIERS],
    ),
    FACT_PRODUCT_SALES: (
        _derive_sales,
        [loads.PAYMENT_INTAKE, DIM_ORDERS, DIM_PRODUCTS],
    ),
}

# These results are read only once, so they are not materialized. This also preserves the facts'
# partitioning for the downstream join or aggregation.
_SINGLE_USE_NODES = {
    loads.USER_INTAKE,
    loads.RESTAURANTS.intake,
    loads.COURIERS.intake,
    loads.DELIVERY_INTAKE,
    FACT_DELIVERIES,
    FACT_PRODUCT_SALES,
}


class Derivation:
    """Computes the tables of a full load, without cursors, quarantine or surrogate keys.

    Each table is computed once, and independent tables are computed concurrently. Requesting an
    ``IngestSpec`` returns its accepted rows.

    Args:
        precomputed: results to use instead of computing the corresponding nodes.
        reread: fact tables to materialize because the caller will read them more than once.
    """

    def __init__(
        self,
        extracts: Extracts,
        precomputed: Mapping[Node, DataFrame] | None = None,
        reread: Collection[Table] = (),
    ) -> None:
        self._extracts = extracts
        self._results = dict(precomputed or {})
        self._unwritten = _SINGLE_USE_NODES - set(reread)
        self._locks: dict[Node, threading.Lock] = {}

    def get(self, *nodes: Node) -> list[DataFrame]:
        return run_concurrently(
            self._extracts.spark, *[partial(self._once, node) for node in nodes]
        )

    def _once(self, node: Node) -> DataFrame:
        with self._locks.setdefault(node, threading.Lock()):
            if node not in self._results:
                df = (
                    self._accepted(node)
                    if isinstance(node, IngestSpec)
                    else self._table(node)
                )
                self._results[node] = df if node in self._unwritten else materialize(df)
            return self._results[node]

    def _accepted(self, spec: IngestSpec) -> DataFrame:
        return checks.accepted(spec.screen(self._extracts.read(spec.source))).drop(
            ORIGINAL_COLUMN
        )

    def _table(self, table: Table) -> DataFrame:
        build, inputs = _TABLE_BUILDERS[table]
        business_columns = [
            name for name in table.columns if name not in table.generated
        ]
        return build(*self.get(*inputs)).selectExpr(*business_columns)


def get_snowflake_tables(
    spark: SparkSession,
    sources: str,
    warehouse: str | None,
    *tables: Table,
    reread: Collection[Table] = (),
) -> list[DataFrame]:
    """Return the requested dimensions and facts, covering all data landed in ``sources``.

    If a ``warehouse`` directory is given, the tables are updated there incrementally, processing
    only new rows. Otherwise a ``Derivation`` computes them from the full extracts.
    """
    if warehouse is None:
        return Derivation(Extracts(spark, sources), reread=reread).get(*tables)
    steps = [step for step in loads.ALL if step.table in tables]
    store = update_warehouse(spark, sources, warehouse, *steps)
    return [store.read(table) for table in tables]
