"""Dimension lookups and handling of unmatched rows.

Facts can arrive before their dimensions. A load either stops at the first unmatched row, skips
unmatched rows, or skips whole groups. In every case the pending rows are returned, not dropped.

Dimensions have one row per key and should be materialized: Spark then broadcasts them only if
they are small, and otherwise splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.operators.frames import union_all
from dishledger.storage.scratch import materialize


@dataclass(frozen=True)
class Resolution:
    """Lookup result: rows ready to load, pending rows, and a queue's first unmatched position, if any."""

    resolved: DataFrame
    pending: DataFrame
    first_miss: int | None = None


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, join_key: str, unmatched_column: str
) -> DataFrame:
    """Left join the dimension and flag rows without a match in the boolean ``unmatched_column``."""
    joined_df = df.join(
        dimension_df.withColumn(unmatched_column, F.lit(False)), join_key, "left"
    )
    return joined_df.withColumn(unmatched_column, F.col(unmatched_column).isNull())


def split_at_first_unmatched(
    queue_df: DataFrame, dimensions: Mapping[str, DataFrame], order_column: str
) -> Resolution:
    """Split a queue before its first row with an unmatched key.

    ``dimensions`` maps each join key column to its dimension table. Only each key's first
    position is joined, so the queue itself is never shuffled.
    """
    unmatched_df = union_all(
        queue_df.groupBy(join_key)
        .agg(F.min(order_column).alias(order_column))
        .join(dimension_df.select(join_key), join_key, "left_anti")
        .select(order_column)
        for join_key, dimension_df in dimensions.items()
    )
    (first_unmatched,) = unmatched_df.agg(F.min(order_column)).first()
    if first_unmatched is None:
        return Resolution(queue_df, queue_df.limit(0))
    is_ready = F.col(order_column) < first_unmatched
    return Resolution(
        queue_df.filter(is_ready), queue_df.filter(~is_ready), first_unmatched
    )


def split_unmatched(df: DataFrame, is_unmatched: Column) -> Resolution:
    """Return unmatched rows as pending without blocking the matched rows."""
    return Resolution(df.filter(~is_unmatched), df.filter(is_unmatched))


def count_unknown_members(
    groups_df: DataFrame,
    group_key: str,
    members_column: str,
    dimension_df: DataFrame,
    join_key: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the number of keys in the ``members_column`` array not in the dimension.

    Used for all-or-nothing loads. Only the keys are joined to the dimension, and only the few
    groups with unmatched keys are joined back, so groups are never split.
    """
    unmatched_counts_df = (
        groups_df.select(group_key, F.explode(members_column).alias(join_key))
        .join(dimension_df.select(join_key), join_key, "left_anti")
        .groupBy(group_key)
        .agg(F.count("*").cast("int").alias(output_column))
    )
    joined_df = groups_df.join(materialize(unmatched_counts_df), group_key, "left")
    return joined_df.withColumn(output_column, F.coalesce(output_column, F.lit(0)))
