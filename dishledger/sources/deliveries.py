"""The delivery service's feed of completed deliveries, including re-read and corrected rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.times import timestamp_literal, seconds_between
from dishledger.operators import checks
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.ordered import add_row_numbers
from dishledger.sources.extracts import FEED_DELIVERIES
from dishledger.sources.pages import PAGE_SIZE

LOOK_BACK = timedelta(days=7)

# Delivery attributes reported by the feed.
VALUE_COLUMNS = (
    "order_id",
    "courier_id",
    "order_ts",
    "delivery_ts",
    "rate",
    "order_sum",
    "tip_sum",
)


def is_in_lookback_window(
    window_end: Column, look_back: timedelta = LOOK_BACK
) -> Column:
    """Check whether ``order_ts`` is in the lookback window ending at ``window_end`` (exclusive)."""
    return (F.col("order_ts") >= window_end - F.lit(look_back)) & (
        F.col("order_ts") < window_end
    )


def get_feed_window(
    feed: DataFrame,
    run_date: date,
    look_back: timedelta = LOOK_BACK,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the deliveries listed in the feed on ``run_date``, with offsets and page numbers."""
    fetched = feed.filter(
        F.col("fetched_at") < timestamp_literal(run_date + timedelta(days=1))
    )
    latest = last_per_key(
        fetched.filter("delivery_id is not null"), ["delivery_id"], ["seq"]
    )
    in_window = latest.filter(
        is_in_lookback_window(timestamp_literal(run_date), look_back)
    ).select("delivery_id", *VALUE_COLUMNS)
    numbered = add_row_numbers(
        in_window, "feed_offset", ["order_ts", "delivery_id"], first=0
    )
    return numbered.selectExpr(
        "feed_offset",
        f"feed_offset div {int(page_size)} as page_number",
        "delivery_id",
        *VALUE_COLUMNS,
    )


def timed_deliveries(feed: DataFrame) -> DataFrame:
    """Return each delivery's latest valid row with its duration in ``seconds``.

    Deliveries with a zero or negative duration are excluded.
    """
    latest = last_per_key(
        feed.filter(checks.is_valid(FEED_DELIVERIES)), ["delivery_id"], ["seq"]
    )
    with_positive_duration = latest.filter("delivery_ts > order_ts")
    return with_positive_duration.withColumn(
        "seconds", seconds_between("order_ts", "delivery_ts")
    )
