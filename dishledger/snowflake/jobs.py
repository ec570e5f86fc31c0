"""Jobs that load a single dimension or fact table, and diagnostic jobs for unloaded rows.

Each load job updates its table and that table's dependencies in ``warehouse``, or in a scratch
warehouse if none is given, and returns the table's business columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE
from dishledger.loading import LoadStep, update_warehouse
from dishledger.operators import scd2
from dishledger.operators.ordered import partition_ordered_rows
from dishledger.operators.resolve import Resolution, join_dimension, split_unmatched
from dishledger.session import run_concurrently
from dishledger.snowflake import dimensions, facts, loads
from dishledger.snowflake.derive import Derivation
from dishledger.snowflake.tables import (
    DIM_COURIERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_RESTAURANTS,
    DIM_USERS,
    PENDING_DELIVERIES,
    PENDING_PAYMENTS,
)
from dishledger.sources import outbox
from dishledger.sources.extracts import (
    BONUS_OUTBOX,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    Extracts,
    Source,
)
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse

_METADATA_COLUMNS = (
    "id",
    "fetched_at",
    "source_seq",
    "source_position",
    "version_number",
    "is_current",
)


def select_business_columns(rows: DataFrame) -> DataFrame:
    """Drop surrogate keys and load metadata from a dimension or fact table."""
    return rows.drop(
        *_METADATA_COLUMNS, *[name for name in rows.columns if name.endswith("_ref")]
    )


def _load_and_read(
    spark: SparkSession, sources: str, warehouse: str | None, *steps: LoadStep
) -> DataFrame:
    store = update_warehouse(spark, sources, warehouse, *steps)
    return select_business_columns(store.read(steps[0].table))


def dim_users(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load users with the name and login from their first valid document."""
    return _load_and_read(spark, sources, warehouse, loads.USERS)


def dim_restaurants(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load the SCD2 history of restaurant names from the delivery service's list."""
    return _load_and_read(spark, sources, warehouse, loads.RESTAURANTS)


def dim_couriers(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load the SCD2 history of courier names from the delivery service's list."""
    return _load_and_read(spark, sources, warehouse, loads.COURIERS)


def dim_timestamps(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load distinct order and delivery timestamps, to the second, with calendar attributes."""
    return _load_and_read(
        spark, sources, warehouse, loads.ORDER_TIMES, loads.DELIVERY_TIMES
    )


def dim_products(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load the first record for each menu item, with its restaurant version."""
    return _load_and_read(spark, sources, warehouse, loads.PRODUCTS)


def dim_orders(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load the latest resolved state of each order, with its user, time and restaurant version."""
    return _load_and_read(spark, sources, warehouse, loads.ORDERS)


def fact_deliveries(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load the rating, order total and tip of each delivery with a known order and courier."""
    return _load_and_read(spark, sources, warehouse, loads.DELIVERIES).drop("order_ts")


def fact_product_sales(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per order and product from payments whose order and products are known."""
    return _load_and_read(spark, sources, warehouse, loads.SALES).drop("order_ts")


def resolve_stop_at_miss(spark: SparkSession, sources: str) -> DataFrame:
    """Return orders and menus blocked by the first unknown user or restaurant, with reasons."""
    orders, menus, users, restaurants = Derivation(Extracts(spark, sources)).get(
        loads.ORDER_INTAKE, loads.MENU_INTAKE, DIM_USERS, DIM_RESTAURANTS
    )
    lookups = {"restaurant": scd2.current(restaurants), "user": users}

    def explain_pending(
        source: Source, resolution: Resolution, id_column: str, *entities: str
    ) -> DataFrame:
        pending = resolution.pending
        for entity in entities:
            join_key = f"{entity}_id"
            pending = join_dimension(
                pending, lookups[entity].select(join_key), join_key, f"unknown_{entity}"
            )
        reasons = [
            F.when(F.col(f"unknown_{entity}"), f"unknown_{entity}")
            for entity in entities
        ]
        return pending.select(
            F.lit(source.name).alias("source"),
            "seq",
            F.col(id_column).alias("object_id"),
            F.coalesce(*reasons, F.lit("blocked")).alias("reason"),
            F.lit(resolution.first_miss).cast("bigint").alias("blocked_by_seq"),
        )

    order_resolution, menu_resolution = run_concurrently(
        spark,
        lambda: dimensions.resolve_orders(orders, users, restaurants),
        lambda: dimensions.resolve_menus(menus, restaurants),
    )
    return explain_pending(
        ORDER_DOCS, order_resolution, "order_key", "restaurant", "user"
    ).unionByName(
        explain_pending(RESTAURANT_DOCS, menu_resolution, "restaurant_id", "restaurant")
    )


def resolve_skip_miss(
    spark: SparkSession, sources: str, output: str | None = None
) -> DataFrame:
    """Report valid feed rows with an unknown order or courier; write the full rows to ``output``.

    ``superseded`` means a later row for the delivery has loaded, so a retry won't apply this one.
    """
    enriched = facts.look_up_deliveries(
        *Derivation(Extracts(spark, sources)).get(
            loads.DELIVERY_INTAKE, DIM_ORDERS, DIM_COURIERS
        )
    )
    enriched = materialize(enriched.select(*PENDING_DELIVERIES.columns))
    resolution = split_unmatched(enriched, facts.is_delivery_unmatched())
    store = Warehouse(spark, output)
    store.replace(PENDING_DELIVERIES, resolution.pending)

    pending = store.read(PENDING_DELIVERIES)
    latest_loaded = resolution.resolved.groupBy("delivery_id").agg(
        F.max("seq").alias("loaded_seq")
    )
    return pending.join(materialize(latest_loaded), "delivery_id", "left").selectExpr(
        "seq",
        "delivery_id",
        "order_id",
        "courier_id",
        "order_missing",
        "courier_missing",
        "(loaded_seq > seq) is true as superseded",
    )


def resolve_all_or_nothing(
    spark: SparkSession, sources: str, output: str | None = None
) -> DataFrame:
    """Return each payment's load outcome and the cost held back if it does not load.

    Payments pending on an unknown order or product are written in full to ``output``.
    """
    extracts = Extracts(spark, sources)
    payments, (orders, products) = run_concurrently(
        spark,
        lambda: materialize(
            outbox.parse_events(extracts.read(BONUS_OUTBOX), outbox.PAYMENT)
        ),
        lambda: Derivation(extracts).get(DIM_ORDERS, DIM_PRODUCTS),
    )
    enriched = materialize(facts.look_up_payments(payments, orders, products))
    has_negative_line = facts.has_negative_line()
    pending = enriched.filter(facts.is_payment_unmatched() & ~has_negative_line)
    Warehouse(spark, output).replace(PENDING_PAYMENTS, pending)

    outcome = (
        F.when(has_negative_line, "rejected")
        .when(F.col("order_missing"), "unknown_order")
        .when(F.col("unknown_lines") > 0, "unknown_product")
        .otherwise("loaded")
    )
    held_cost = F.when(outcome == "loaded", 0).otherwise(
        outbox.sum_payment_lines("product_cost")
    )
    return enriched.select(
        "event_id",
        "order_id",
        F.size("product_payments").alias("line_count"),
        "unknown_lines",
        outcome.alias("outcome"),
        held_cost.cast(TOTAL_TYPE).alias("held_cost"),
    )


def late_dimension_retry(spark: SparkSession, sources: str) -> DataFrame:
    """Return when each order document was ready to load and when earlier ones stopped blocking it.

    Both timestamps remain null if the document's user or restaurant never arrives.
    """
    order_queue, user_documents, restaurants = Derivation(Extracts(spark, sources)).get(
        loads.ORDER_INTAKE, loads.USER_INTAKE, DIM_RESTAURANTS
    )
    users = materialize(
        user_documents.groupBy("user_id").agg(F.min("fetched_at").alias("user_at"))
    )
    first_versions = restaurants.filter("version_number = 1")
    restaurants = first_versions.selectExpr(
        "restaurant_id", "active_from as restaurant_at"
    )
    ready_times = (
        order_queue.join(users, "user_id", "left")
        .join(restaurants, "restaurant_id", "left")
        .selectExpr(
            "seq",
            "order_key",
            "fetched_at",
            """if(user_at is null or restaurant_at is null,
                  null, greatest(fetched_at, user_at, restaurant_at)) as ready_at""",
        )
    )
    # Sort nulls last so that a document that is never ready blocks all later documents.
    sort_key = F.expr("struct(ready_at is null as never, ready_at)")
    with_running_max = (
        partition_ordered_rows(ready_times, ["seq"])
        .running_max("slowest", sort_key)
        .rows
    )
    return with_running_max.selectExpr(
        *ready_times.columns, "slowest.ready_at as loaded_at"
    )
