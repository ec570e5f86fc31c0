"""Customer reports: profiles, cohort retention and linked accounts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE, zero_if_null
from dishledger.functions.times import day_of, month_start
from dishledger.operators.checks import accepted
from dishledger.operators.components import connected_components
from dishledger.operators.dedupe import first_per_key, last_per_key
from dishledger.reports.bonuses import EVENT_ORDER
from dishledger.reports.orders import with_sales_total
from dishledger.snowflake.derive import get_snowflake_tables
from dishledger.snowflake.tables import DIM_ORDERS, DIM_USERS, FACT_PRODUCT_SALES
from dishledger.sources import documents, outbox
from dishledger.sources.documents import CLOSED, get_closed_orders
from dishledger.sources.extracts import (
    BONUS_OUTBOX,
    BONUS_USERS,
    ORDER_DOCS,
    USER_DOCS,
    Extracts,
)
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

# 2^14 HyperLogLog buckets give a 0.8% standard error in at most 16 KB per restaurant and day.
SKETCH_BITS = 14

DAILY_CUSTOMERS = Table(
    "daily_customer_sketches",
    {
        "restaurant_id": "string",
        "day": "date",
        "orders_count": "bigint",
        "customers": "binary",
    },
    key=("restaurant_id", "day"),
    month_of="day",
)


def customer_profile(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Return one row per customer, summarizing closed orders, spending and bonus accounts."""
    users, orders, sales = get_snowflake_tables(
        spark, sources, warehouse, DIM_USERS, DIM_ORDERS, FACT_PRODUCT_SALES
    )
    purchases = (
        with_sales_total(orders.filter(F.col("order_status") == CLOSED), sales)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("closed_orders"),
            F.max("order_ts").alias("last_order_ts"),
            F.sum("sales_total").alias("total_spent"),
        )
    )
    extracts = Extracts(spark, sources)
    balance_events = outbox.parse_events(extracts.read(BONUS_OUTBOX), outbox.BALANCE)
    latest_events = last_per_key(balance_events, ["user_id"], EVENT_ORDER)
    balances = latest_events.selectExpr("user_id as id", "balance")
    accounts = (
        first_per_key(extracts.read(BONUS_USERS), ["id"], ["fetched_at"])
        .join(balances, "id", "left")
        .groupBy(F.col("order_user_id").alias("user_id"))
        .agg(
            F.count("*").alias("account_count"), F.sum("balance").alias("bonus_balance")
        )
    )
    return (
        users.join(purchases, "user_id", "left")
        .join(accounts, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            zero_if_null("closed_orders").alias("closed_orders"),
            "last_order_ts",
            zero_if_null("total_spent").cast(TOTAL_TYPE).alias("total_spent"),
            zero_if_null("account_count").alias("account_count"),
            zero_if_null("bonus_balance").cast(TOTAL_TYPE).alias("bonus_balance"),
        )
    )


def customer_cohort_retention(spark: SparkSession, sources: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    orders = get_closed_orders(
        Extracts(spark, sources).read(ORDER_DOCS), "user_id", "order_ts"
    )
    # In both windows, each partition has at most one row per calendar month.
    user_months = orders.select(
        "user_id", month_start("order_ts").alias("month")
    ).distinct()
    with_cohort = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    month_offset = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    counts = with_cohort.groupBy(
        "cohort_month", F.expr(month_offset).alias("months_since")
    ).agg(F.count("*").alias("active_customers"))
    cohort_size = F.min_by("active_customers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    cohorts = counts.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def group_by_login(logins: DataFrame) -> DataFrame:
    """Group users transitively linked by a shared login, given ``user_id`` and ``login`` rows."""
    # Link each login's users to a single hub instead of pairwise to keep the edge count linear.
    by_login = logins.filter("login != ''").groupBy("login")
    hubs = by_login.agg(F.min("user_id").alias("hub"), F.max("user_id").alias("last"))
    edges = logins.join(materialize(hubs.filter("hub != last")), "login").select(
        "user_id", "hub"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_users = components.join(materialize(groups), "component")
    return (
        logins.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) as group_id",
            "coalesce(group_size, 1) as group_size",
        )
    )


def linked_user_accounts(spark: SparkSession, sources: str) -> DataFrame:
    """Group accounts that ever shared a login, ignoring surrounding spaces and ASCII case."""
    versions = accepted(
        documents.screen_users(Extracts(spark, sources).read(USER_DOCS))
    )
    login = F.translate(
        F.trim("user_login"), string.ascii_uppercase, string.ascii_lowercase
    )
    return group_by_login(
        materialize(versions.select("user_id", login.alias("login")).distinct())
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct customers per restaurant and day."""
    # The sketch ignores empty strings, so hash the ids first.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    return orders.groupBy("restaurant_id", day_of("order_ts").alias("day")).agg(
        F.count("*").alias("orders_count"), sketch.alias("customers")
    )


def estimate_customers_per_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge daily sketches into customer estimates per ``period``, an expression on ``day``."""
    return sketches.groupBy("restaurant_id", period).agg(
        F.sum("orders_count").alias("orders_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )


def approx_restaurant_customers(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild stored daily sketches and estimate distinct customers per restaurant and month."""
    store = Warehouse(spark, warehouse)
    order_docs = Extracts(spark, sources).read(ORDER_DOCS)
    orders = get_closed_orders(order_docs, "restaurant_id", "user_id", "order_ts")
    store.replace(DAILY_CUSTOMERS, daily_customer_sketches(orders))
    month = month_start("day").alias("month_start")
    return estimate_customers_per_period(store.read(DAILY_CUSTOMERS), month)
