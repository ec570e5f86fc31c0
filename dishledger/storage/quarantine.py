"""Quarantine tables that hold rejected rows, their reasons and raw text for manual correction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record
from dishledger.operators.checks import REASONS, is_rejected, filter_rejected
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

ORIGINAL_COLUMN = "original"


def build_quarantine_table(name: str) -> Table:
    return Table(
        f"quarantine/{name}",
        {"row_key": "string", REASONS: "array<string>", ORIGINAL_COLUMN: "string"},
        key=("row_key",),
        optional=(ORIGINAL_COLUMN,),
    )


def keep_original(validated_df: DataFrame, raw_text: Column) -> DataFrame:
    """Attach the raw text to rejected rows only, so that valid rows stay small."""
    return validated_df.withColumn(ORIGINAL_COLUMN, F.when(is_rejected(), raw_text))


def quarantine(
    warehouse: Warehouse, name: str, validated_df: DataFrame, key: Sequence[str]
) -> None:
    """Insert the rejected rows into quarantine table ``name``, deduplicated by ``key``."""
    rows = filter_rejected(validated_df).select(
        to_json_record(*key).alias("row_key"), REASONS, ORIGINAL_COLUMN
    )
    warehouse.insert_absent(
        build_quarantine_table(name), rows.dropDuplicates(["row_key"])
    )


def read_quarantine(
    warehouse: Warehouse, name: str, key_types: Mapping[str, str]
) -> DataFrame:
    """Read a quarantine table and restore its key columns, given their SQL types by name."""
    key_exprs = [
        f"cast(get_json_object(row_key, '$.{column}') as {sql_type}) as `{column}`"
        for column, sql_type in key_types.items()
    ]
    return warehouse.read(build_quarantine_table(name)).selectExpr(
        *key_exprs, REASONS, ORIGINAL_COLUMN
    )
