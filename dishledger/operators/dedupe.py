"""Deduplicate rows by key, using arrival order to select which row to keep.

These functions use aggregations instead of windows. Partial aggregation runs before the shuffle,
so even a heavily skewed key shuffles only one row per task.

With ``sift``, a first pass builds a Bloom filter of duplicate keys, and only matching rows are
shuffled. This scans the input three times, so enable it only for input read directly from files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.operators.key_filter import build_duplicate_key_filter


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], sift: bool = False
) -> DataFrame:
    """Return the first row per key by ``order_by``. With no ordering, duplicates must be identical."""
    return _deduplicate_by_key(rows, key, order_by, F.min_by, sift)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], sift: bool = False
) -> DataFrame:
    """Return the last row per key by ``order_by``. With no ordering, duplicates must be identical."""
    return _deduplicate_by_key(rows, key, order_by, F.max_by, sift)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column, Column], Column],
    sift: bool = False,
) -> DataFrame:
    if sift:
        possible_duplicates_df, unique_df = build_duplicate_key_filter(rows, key).split(
            rows
        )
        return unique_df.unionByName(
            _deduplicate_by_key(possible_duplicates_df, key, order_by, aggregate)
        )
    columns = rows.columns
    value_columns = [name for name in columns if name not in key]
    if not order_by:
        return rows.dropDuplicates(list(key))
    deduplicated_df = rows.groupBy(*key).agg(
        aggregate(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *[f"`{name}`" if name in key else f"_row.`{name}`" for name in columns]
    )
