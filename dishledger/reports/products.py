"""Reports on menus, prices and product sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE
from dishledger.functions.times import (
    OPEN_END_TIMESTAMP,
    timestamp_literal,
    month_start,
    truncate_to_seconds,
)
from dishledger.marts.settlement import get_closed_sales, join_sales_with_orders
from dishledger.operators.checks import accepted
from dishledger.operators.cooccurrence import find_frequent_pairs
from dishledger.operators.ordered import as_of_join, partition_ordered_rows
from dishledger.session import run_concurrently
from dishledger.snowflake.derive import get_snowflake_tables
from dishledger.snowflake.tables import DIM_ORDERS, DIM_PRODUCTS, FACT_PRODUCT_SALES
from dishledger.sources import documents, outbox
from dishledger.sources.extracts import BONUS_OUTBOX, RESTAURANT_DOCS, Extracts
from dishledger.storage.scratch import materialize

_LISTING_KEY = ["restaurant_id", "product_id"]

# Keep the first occurrence of each item. Most menus have no duplicates and skip the filter.
_DEDUPLICATE_MENU_SQL = """
    if(size(array_distinct(ids)) = size(ids),
       menu,
       filter(menu, (item, place) -> array_position(ids, item._id) = place + 1))
"""


def _build_menu_versions(menus: DataFrame) -> DataFrame:
    """Keep the latest menu per restaurant and second; ``replaced`` is the next menu's timestamp."""
    versions = menus.groupBy(
        "restaurant_id", truncate_to_seconds("update_ts").alias("ts")
    ).agg(F.max("seq").alias("seq"))
    with_age = versions.withColumn(
        "age", timestamp_literal(OPEN_END_TIMESTAMP) - F.col("ts")
    )
    newest_first = partition_ordered_rows(with_age, ["age"], by=["restaurant_id"])
    intervals = newest_first.latest("replaced", F.col("ts"), inclusive=False).rows
    return menus.join(intervals.select("seq", "replaced"), "seq")


def build_price_history(menus: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a menu item is unchanged.

    Each listing emits +1 at its menu's timestamp and -1 at the restaurant's next menu's. These
    cancel out for unchanged items, so summing leaves only the interval boundaries to be sorted.
    """
    menu_versions = _build_menu_versions(menus).withColumn("ids", F.col("menu._id"))
    deduplicated_menus = menu_versions.withColumn(
        "menu", F.expr(_DEDUPLICATE_MENU_SQL)
    ).drop("ids")
    items = documents.explode_menu_items(deduplicated_menus)
    item_cols = [*_LISTING_KEY, "product_name", "product_price"]
    deltas = items.selectExpr(
        *item_cols, "stack(2, active_from, 1, replaced, -1) as (ts, change)"
    )
    boundaries = (
        deltas.groupBy(*item_cols, "ts")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )

    timeline = boundaries.withColumn("is_open", F.col("ts").isNull())
    start_ts = F.when(F.col("change") > 0, F.col("ts"))
    ordered = partition_ordered_rows(
        timeline, ["is_open", "ts", "change"], by=_LISTING_KEY
    )
    intervals = ordered.running_max("active_from", start_ts)
    return intervals.rows.filter("change < 0").select(
        *item_cols,
        "active_from",
        F.coalesce("ts", timestamp_literal(OPEN_END_TIMESTAMP)).alias("active_to"),
    )


def product_price_history(spark: SparkSession, sources: str) -> DataFrame:
    """Return each menu item's name and price history, including removals and relistings."""
    menus = accepted(
        documents.screen_menus(Extracts(spark, sources).read(RESTAURANT_DOCS))
    )
    return build_price_history(
        materialize(menus.select("seq", "restaurant_id", "update_ts", "menu"))
    )


def sales_price_audit(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Return sales whose charged price differs from the menu price at order time."""
    (sales, orders), history = run_concurrently(
        spark,
        lambda: get_snowflake_tables(
            spark, sources, warehouse, FACT_PRODUCT_SALES, DIM_ORDERS
        ),
        lambda: product_price_history(spark, sources),
    )
    order_lines = join_sales_with_orders(sales, orders)
    order_lines = order_lines.select(
        *_LISTING_KEY, "order_ts", "order_key", "price", "count"
    )
    menu_prices = history.selectExpr(
        *_LISTING_KEY, "active_from as order_ts", "active_to", "product_price"
    )
    with_menu_price = as_of_join(
        order_lines, menu_prices, _LISTING_KEY, ["order_ts"]
    ).withColumn("menu_price", F.expr("if(order_ts < active_to, product_price, null)"))
    return with_menu_price.filter("not price <=> menu_price").selectExpr(
        "order_key",
        "product_id",
        "restaurant_id",
        "price",
        "menu_price",
        f"cast((price - menu_price) * count as {TOTAL_TYPE}) as price_gap",
        """case when menu_price is null then 'not_on_menu'
                when price > menu_price then 'overcharged'
                else 'undercharged' end as finding""",
    )


def top_products_monthly(
    spark: SparkSession, sources: str, warehouse: str | None = None, top: int = 5
) -> DataFrame:
    """Return the top products by revenue per restaurant and month, with their revenue share."""
    sales, orders, products = get_snowflake_tables(
        spark, sources, warehouse, FACT_PRODUCT_SALES, DIM_ORDERS, DIM_PRODUCTS
    )
    group_cols = ["restaurant_id", "month_start"]
    monthly_sales = materialize(
        get_closed_sales(sales, orders)
        .withColumn("month_start", month_start("order_ts"))
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("count").alias("units"),
            F.sum("total_sum").cast(TOTAL_TYPE).alias("revenue"),
        )
    )
    # Computing only the rank over this window lets each task keep just its top rows per group
    # before the shuffle, so the group totals are aggregated separately.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = monthly_sales.withColumn("product_rank", F.row_number().over(rank_window))
    totals = monthly_sales.groupBy(*group_cols).agg(
        F.sum("revenue").alias("all_revenue")
    )
    return (
        ranked.filter(F.col("product_rank") <= top)
        .join(totals, group_cols)
        .join(products.select("product_id", "product_name"), "product_id")
        .selectExpr(
            *group_cols,
            "product_rank",
            "product_id",
            "product_name",
            "units",
            "revenue",
            "try_divide(double(revenue), double(all_revenue)) as revenue_share",
        )
    )


def product_basket_rules(
    spark: SparkSession, sources: str, min_baskets: int = 3
) -> DataFrame:
    """Return association rules for product pairs in both directions, with confidence and lift."""
    payments = outbox.parse_events(
        Extracts(spark, sources).read(BONUS_OUTBOX), outbox.PAYMENT
    )
    lines = payments.selectExpr(
        "order_id as basket", "explode(product_payments.product_id) item"
    )
    basket_items = materialize(lines.distinct())
    pairs, support, total_baskets = run_concurrently(
        spark,
        lambda: find_frequent_pairs(basket_items, min_baskets),
        lambda: materialize(basket_items.groupBy("item").count()),
        lambda: basket_items.select("basket").distinct().count(),
    )
    rules = pairs.selectExpr(
        "stack(2, item, other, other, item) as (product_id, other_product_id)",
        "shared as basket_count",
    )
    confidence = F.col("basket_count") / F.col("baskets")
    return (
        rules.join(support.toDF("product_id", "baskets"), "product_id")
        .join(support.toDF("other_product_id", "other_baskets"), "other_product_id")
        .select(
            *rules.columns,
            confidence.alias("confidence"),
            (confidence * total_baskets / F.col("other_baskets")).alias("lift"),
        )
    )
