"""Table partitioning by day, month or hash bucket of the key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.operators.checks import conform_to_schema
from dishledger.table import Table

PARTITION_COLUMN = "_part"

# A write may skip its shuffle if it produces at most this multiple of the minimum file count.
_FILE_ALLOWANCE = 3


def get_month_partition(day: date) -> str:
    return str(100 * day.year + day.month)


def month_of_day_part(part: str) -> str:
    return part[:-2]


def get_partitions(table: Table, rows: DataFrame) -> set[str]:
    """Return the distinct partitions of ``rows``: at most one per calendar day or bucket."""
    return {
        part
        for (part,) in rows.select(_build_partition_expr(table)).distinct().collect()
    }


def count_rows_by_partition(table: Table, rows: DataFrame) -> dict[str, int]:
    """Return the row count for each partition in ``rows``."""
    return dict(rows.groupBy(_build_partition_expr(table)).count().collect())


def is_clustered_by_partition(table: Table, rows: DataFrame) -> bool:
    """Return whether ``rows`` would produce few files without a shuffle, as log data does."""
    files = rows.select(
        F.spark_partition_id().alias("task"),
        _build_partition_expr(table).alias(PARTITION_COLUMN),
    ).distinct()
    min_files = F.count_distinct("task") + F.count_distinct(PARTITION_COLUMN)
    return files.agg(F.count("*") <= _FILE_ALLOWANCE * min_files).first()[0]


def laid_out(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the schema, add ``_part`` and rebalance to limit files per partition."""
    rows = conform_to_schema(rows, table)
    if (
        table.day_of or table.month_of or table.buckets
    ) and not table.arrives_clustered:
        # Rebalancing splits large partitions across files and coalesces small ones. Generated
        # columns are recomputed afterwards to keep them out of the shuffle.
        cluster_key = (
            F.expr(f"date({table.month_of})")
            if table.month_of
            else _build_partition_expr(table)
        )
        rows = conform_to_schema(
            rows.withColumn("_cluster", cluster_key).hint("rebalance", "_cluster"),
            table,
        )
    return with_partition_column(table, rows)


def with_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    """Add ``_part`` without a shuffle, for rows that are already clustered by partition."""
    return rows.withColumn(PARTITION_COLUMN, _build_partition_expr(table))


def _build_partition_expr(table: Table) -> Column:
    if table.buckets:
        return F.pmod(F.xxhash64(table.key[0]), F.lit(table.buckets)).cast("string")
    if not (date_column := table.day_of or table.month_of):
        return F.lit("all")
    month_sql = f"100 * year({date_column}) + month({date_column})"
    partition_sql = (
        f"100 * ({month_sql}) + day({date_column})" if table.day_of else month_sql
    )
    return F.expr(f"coalesce(string({partition_sql}), 'undated')")
