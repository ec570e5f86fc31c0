"""Compute an incremental load's expected changes by diffing DuckDB results before and after it."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa

from dishledger.plans.full_load import TABLES
from dishledger.sources.extracts import SOURCES
from dishledger.table import Table
from tests.helpers import connect_duckdb, run_reference_sql

_COLUMNS = ("table_name", "key_1", "key_2", "key_3", "action")


def expected_changes(landing_dir: str, cutoff: str, scratch_dir: Path) -> pa.Table:
    with connect_duckdb(landing_dir) as connection:
        for source in SOURCES:
            name, cursor = source.name, source.cursor_column
            watermark_sql = f"SELECT max({cursor}) FROM {name} WHERE {source.time_column} < '{cutoff}'"
            initial_rows = connection.sql(
                f"FROM {name} WHERE {cursor} <= ({watermark_sql})"
            )
            initial_rows.write_parquet(str(scratch_dir / f"{name}.parquet"))

    changes = []
    for table in TABLES:
        old = _index_rows_by_key(table, scratch_dir)
        new = _index_rows_by_key(table, landing_dir)
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                action = (
                    "inserted"
                    if key not in old
                    else "updated" if key in new else "deleted"
                )
                changes.append(
                    dict(zip(_COLUMNS, (table.name, *key, action), strict=True))
                )
    return pa.Table.from_pylist(
        changes, pa.schema(dict.fromkeys(_COLUMNS, pa.string()))
    )


def _index_rows_by_key(table: Table, landing_dir: str | Path) -> dict[tuple, dict]:
    def format_key(value: object) -> str:
        return (
            value.isoformat(" ", "microseconds")
            if isinstance(value, datetime)
            else str(value)
        )

    rows = run_reference_sql(table.name, landing_dir).to_pylist()
    return {
        (*(format_key(row[name]) for name in table.key), "", "")[:3]: row
        for row in rows
    }
