"""Forecast each restaurant's daily orders as its recent demand level times weekday seasonality.

Most restaurants have too few orders to estimate their own seasonality, so it is pooled across
all restaurants.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import zero_if_null
from dishledger.functions.times import day_of
from dishledger.learning.model_folder import ModelArtifactStore
from dishledger.sources.documents import get_closed_orders
from dishledger.sources.extracts import ORDER_DOCS, Extracts
from dishledger.storage.scratch import materialize

HALF_LIFE_DAYS = 28
# Pseudo-count of orders added to each weekday, so sparse data yields flat seasonality.
PATTERN_PRIOR = 20

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def forecast(daily_df: DataFrame, start: date, days: int) -> DataFrame:
    """Compute ``forecast_orders`` per restaurant and ``day`` from ``orders`` before ``start``."""
    history_df = daily_df.withColumn("age", F.datediff(F.lit(start), "day")).filter(
        "age > 0"
    )

    # Decay by whole weeks to avoid bias towards the most recent weekday.
    decayed_orders = F.col("orders") * F.pow(
        _DAILY_DECAY, F.expr("7 * ((age - 1) div 7)")
    )
    by_weekday = dict(
        history_df.groupBy(F.weekday("day")).agg(F.sum(decayed_orders)).collect()
    )
    counts = [by_weekday.get(weekday, 0) + PATTERN_PRIOR for weekday in range(7)]
    seasonality = F.lit([7 * count / sum(counts) for count in counts])

    # Exponentially weighted mean since the first order. Days without orders have no rows, so
    # the weights are summed in closed form. New restaurants use a minimum window of one week.
    history_days = F.greatest(F.max("age"), F.lit(7))
    total_weight = (1 - F.pow(_DAILY_DECAY, history_days)) / (1 - _DAILY_DECAY)
    weighted_orders = F.sum(F.col("orders") * F.pow(_DAILY_DECAY, F.col("age") - 1))
    levels_df = history_df.groupBy("restaurant_id").agg(
        (weighted_orders / total_weight).alias("level")
    )

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    prediction = F.col("level") * F.get(seasonality, F.weekday("day"))
    return levels_df.withColumn("day", F.explode(horizon)).select(
        "restaurant_id", "day", prediction.alias("forecast_orders")
    )


def restaurant_demand_forecast(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    start: date = date(2024, 3, 4),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily closed orders per restaurant, beginning at ``start``.

    The error is reported alongside a seasonal naive baseline repeating the week before ``start``.
    """
    orders = get_closed_orders(
        Extracts(spark, sources).read(ORDER_DOCS), "restaurant_id", "order_ts"
    )
    by_day = orders.groupBy("restaurant_id", day_of("order_ts").alias("day"))
    daily_df = materialize(by_day.agg(F.count("*").alias("orders")))

    store = ModelArtifactStore(spark, output)
    actuals_df = daily_df.filter(F.col("day") >= F.lit(start))
    comparison_df = forecast(daily_df, start, days).join(
        actuals_df, ["restaurant_id", "day"], "left"
    )
    comparison_df = store.save(
        "forecast",
        comparison_df.select(
            "restaurant_id",
            F.col("day").alias("forecast_date"),
            zero_if_null("orders").alias("actual_orders"),
            "forecast_orders",
        ),
    )

    last_week_df = daily_df.filter(F.datediff(F.lit(start), "day").between(1, 7))
    baseline_df = last_week_df.selectExpr(
        "restaurant_id", "weekday(day) as weekday", "orders"
    )
    metrics_df = (
        comparison_df.withColumn("weekday", F.weekday("forecast_date"))
        .join(baseline_df, ["restaurant_id", "weekday"], "left")
        .selectExpr(
            "sum(pow(actual_orders - forecast_orders, 2)) as squared_error",
            "sum(pow(actual_orders - coalesce(orders, 0), 2)) as error_of_repeating_last_week",
        )
    )
    store.report(**metrics_df.first().asDict())
    return comparison_df
