"""Restaurant settlement: sales from closed orders, net of the platform fee and bonus payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.money import round_payable, platform_fee
from dishledger.functions.times import day_of, nth_working_day
from dishledger.sources.documents import CLOSED

# A monthly statement is due by this working day of the following month.
PAY_BY_WORKING_DAY = 10

_RESTAURANT_VERSION_KEY = ["restaurant_id", "restaurant_active_from"]


def join_sales_with_orders(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich sales facts with their order's status, user and restaurant version."""
    return sales.join(
        orders.select("order_key", "order_status", "user_id", *_RESTAURANT_VERSION_KEY),
        "order_key",
    )


def get_closed_sales(sales: DataFrame, orders: DataFrame) -> DataFrame:
    return join_sales_with_orders(sales, orders).filter(F.col("order_status") == CLOSED)


def _aggregate_settlement(
    sales: DataFrame, grain: list[Column | str], orders_count: Column
) -> DataFrame:
    """Aggregate settlement amounts at the given grain.

    Each amount is computed from unrounded values and rounded once. Bonus grants are not deducted.
    """
    total = F.sum("total_sum")
    bonus_payments = F.sum("bonus_payment")
    return sales.groupBy(*grain).agg(
        orders_count.alias("orders_count"),
        round_payable(total).alias("orders_total_sum"),
        round_payable(bonus_payments).alias("orders_bonus_payment_sum"),
        round_payable(F.sum("bonus_grant")).alias("orders_bonus_granted_sum"),
        round_payable(platform_fee(total)).alias("order_processing_fee"),
        round_payable(total - platform_fee(total) - bonus_payments).alias(
            "restaurant_reward_sum"
        ),
    )


def daily_pay(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute pay per restaurant version and order date. ``orders_count`` counts items here."""
    grain = [*_RESTAURANT_VERSION_KEY, day_of("order_ts").alias("settlement_date")]
    return _aggregate_settlement(get_closed_sales(sales, orders), grain, F.sum("count"))


def monthly_pay(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute pay and its due date per restaurant and month, across all name versions."""
    year = F.year("order_ts").alias("settlement_year")
    month = F.month("order_ts").alias("settlement_month")
    grain = ["restaurant_id", year, month]
    settlement_df = _aggregate_settlement(
        get_closed_sales(sales, orders), grain, F.count_distinct("order_key")
    )
    next_month = F.expr(
        "add_months(make_date(settlement_year, settlement_month, 1), 1)"
    )
    return settlement_df.withColumn(
        "pay_by", nth_working_day(next_month, PAY_BY_WORKING_DAY)
    )


def itemize(sales: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Denormalize sales facts with their order attributes, order date and product name."""
    product_names = products.select("product_id", "product_name")
    wide_df = join_sales_with_orders(sales, orders).join(product_names, "product_id")
    return wide_df.withColumn("order_date", day_of("order_ts"))
