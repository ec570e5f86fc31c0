"""Change log of the keys that each write inserts, updates or deletes, stored as plain Parquet.

Each row also holds a hash of the key's values before and after the write, so that a reader can
detect changes that cancel out across several writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record
from dishledger.table import Table


def build_log_schema(table: Table) -> str:
    key_ddl = ", ".join(f"`{name}` {table.columns[name]}" for name in table.key)
    return f"{key_ddl}, _old binary, _new binary, action string, _version long"


def compute_write_changes(
    table: Table,
    tracked_columns: Sequence[str],
    old_df: DataFrame,
    new_df: DataFrame,
    version: int,
) -> DataFrame:
    """Return keys inserted, deleted or updated in ``tracked_columns``. Shuffles hashed values."""
    row_hash = F.unhex(F.sha2(to_json_record(*tracked_columns), 256))
    hashes = old_df.select(*table.key, row_hash.alias("_old")).unionByName(
        new_df.select(*table.key, row_hash.alias("_new")), allowMissingColumns=True
    )
    by_key = hashes.groupBy(*table.key).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    return _with_action(by_key).withColumn("_version", F.lit(version).cast("long"))


def compute_net_changes(table: Table, log_df: DataFrame) -> DataFrame:
    """Return each key's net ``action`` across the logged writes, omitting unchanged keys."""
    by_key = log_df.groupBy(*table.key).agg(
        F.min_by("_old", "_version").alias("_old"),
        F.max_by("_new", "_version").alias("_new"),
    )
    return _with_action(by_key).select(*table.key, "action")


def _with_action(hashes: DataFrame) -> DataFrame:
    action = F.when(F.isnull("_old"), "inserted").when(F.isnull("_new"), "deleted")
    return hashes.filter("not _old <=> _new").withColumn(
        "action", action.otherwise("updated")
    )
