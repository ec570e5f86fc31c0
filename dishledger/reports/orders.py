"""Reports that join orders, payments and deliveries at the order level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE, zero_if_null, platform_fee
from dishledger.functions.times import month_start
from dishledger.marts.ledger import with_delivery_pay
from dishledger.snowflake.derive import get_snowflake_tables
from dishledger.snowflake.tables import DIM_ORDERS, FACT_DELIVERIES, FACT_PRODUCT_SALES
from dishledger.sources.documents import CLOSED

_INPUT_TABLES = (DIM_ORDERS, FACT_PRODUCT_SALES, FACT_DELIVERIES)

# The precision fits any total, but is low enough that subtraction keeps all seven decimal places.
_UNROUNDED_DECIMAL_TYPE = "decimal(35,7)"


def with_sales_total(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``sales_total``, null for orders without sales. Sales are aggregated before the join."""
    totals = sales.groupBy("order_key").agg(F.sum("total_sum").alias("sales_total"))
    return orders.join(totals, "order_key", "left")


def order_reconciliation(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile each order's status, payments and deliveries."""
    orders, sales, deliveries = get_snowflake_tables(
        spark, sources, warehouse, *_INPUT_TABLES
    )
    deliveries_by_order = deliveries.groupBy("order_key").agg(
        F.sum("order_sum").alias("delivered_total"),
        F.count("*").alias("delivery_count"),
    )
    sales_total = F.col("sales_total")
    delivered_total = F.col("delivered_total")
    not_closed = F.col("order_status") != CLOSED
    reconciliation_status = (
        F.when(not_closed & sales_total.isNull() & delivered_total.isNull(), "ok")
        .when(not_closed, "not_closed")
        .when(sales_total.isNull(), "no_payment")
        .when(delivered_total.isNull(), "no_delivery")
        .when(sales_total != delivered_total, "amount_differs")
        .otherwise("ok")
    )
    return (
        with_sales_total(orders, sales)
        .join(deliveries_by_order, "order_key", "left")
        .select(
            "order_key",
            "order_status",
            sales_total.cast(TOTAL_TYPE),
            delivered_total.cast(TOTAL_TYPE),
            zero_if_null("delivery_count").alias("delivery_count"),
            reconciliation_status.alias("verdict"),
        )
    )


def platform_margin_rollup(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up fees minus courier pay by restaurant-month (level 0), month (1) and overall (2)."""
    orders, sales, deliveries = get_snowflake_tables(
        spark, sources, warehouse, *_INPUT_TABLES, reread=[FACT_DELIVERIES]
    )
    pay_by_order = (
        with_delivery_pay(deliveries)
        .groupBy("order_key")
        .agg(F.sum("delivery_pay").alias("pay"))
    )
    fee = F.when(F.col("order_status") == CLOSED, platform_fee(F.col("sales_total")))
    # Pre-aggregate by restaurant and month, since the rollup triples its input rows.
    restaurant_months = (
        with_sales_total(orders, sales)
        .join(pay_by_order, "order_key", "left")
        .groupBy(month_start("order_ts").alias("order_month"), "restaurant_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(fee).alias("fee"),
            F.sum("pay").alias("pay"),
        )
    )
    fee_sum, pay_sum = (
        zero_if_null(F.sum(column).cast(_UNROUNDED_DECIMAL_TYPE))
        for column in ("fee", "pay")
    )
    amounts = {
        "fee_sum": fee_sum,
        "courier_pay_sum": pay_sum,
        "margin_sum": fee_sum - pay_sum,
    }
    rolled_up = restaurant_months.rollup("order_month", "restaurant_id").agg(
        (F.grouping("order_month") + F.grouping("restaurant_id"))
        .cast("int")
        .alias("level"),
        F.sum("orders").alias("orders_count"),
        *[amount.cast("decimal(20,2)").alias(name) for name, amount in amounts.items()],
    )
    return rolled_up.select(
        "level", "order_month", "restaurant_id", "orders_count", *amounts
    )
