"""Merge a batch into a table by key. Each function returns a DataFrame and writes nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df`` (a semi join). Keys containing nulls never match."""
    return df.join(keys_df.select(*key).distinct(), list(key), "left_semi").select(
        *df.columns
    )


def filter_new_rows(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``."""
    return batch_df.join(existing_df.select(*key), list(key), "left_anti").select(
        *batch_df.columns
    )


def upsert(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    update_columns: Sequence[str] | None = None,
    keep_newer: bool = False,
) -> DataFrame:
    """Insert new keys and update existing ones, as if the batch were applied row by row.

    Args:
        order_by: columns defining the arrival order of rows with the same key. The latest row
            takes precedence.
        update_columns: the columns to overwrite, all non-key columns by default. The others keep
            their first value.
        keep_newer: also compare existing rows by ``order_by``, so that a retried or late-arriving
            row never overwrites a newer one. By default the batch always takes precedence.

    Returns:
        The merged rows with an ``action`` column: ``inserted``, ``updated``, ``unchanged``, or
        ``kept`` for a key absent from the batch. Change detection ignores the ``order_by`` columns.
    """
    columns = existing_df.columns
    value_columns = [name for name in columns if name not in key]
    overwritten_columns = (
        value_columns if update_columns is None else list(update_columns)
    )
    retained_columns = [
        name for name in value_columns if name not in overwritten_columns
    ]
    compared_columns = [name for name in overwritten_columns if name not in order_by]
    arrival_order = F.struct("_new", *order_by)
    precedence = F.struct(*order_by, "_new") if keep_newer else arrival_order

    combined_df = existing_df.withColumn("_new", F.lit(False)).unionByName(
        batch_df.select(*columns).withColumn("_new", F.lit(True))
    )
    merged_df = combined_df.groupBy(*key).agg(
        F.max_by(F.struct(*overwritten_columns), precedence).alias("_last"),
        F.min_by(F.struct(*retained_columns), arrival_order).alias("_first"),
        F.any_value(F.when(~F.col("_new"), F.struct(*compared_columns)), True).alias(
            "_before"
        ),
        F.max("_new").alias("_in_batch"),
    )
    unchanged_sql = " and ".join(
        [f"_before.`{name}` <=> _last.`{name}`" for name in compared_columns]
        or ["true"]
    )
    prefix_by_column = dict.fromkeys(overwritten_columns, "_last.") | dict.fromkeys(
        retained_columns, "_first."
    )
    return merged_df.selectExpr(
        *[f"{prefix_by_column.get(name, '')}`{name}`" for name in columns],
        f"""case when not _in_batch then 'kept'
                 when _before is null then 'inserted'
                 when {unchanged_sql} then 'unchanged'
                 else 'updated' end as action""",
    )
