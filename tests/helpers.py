"""Helpers for building and comparing small DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishledger.expected_sql import expected_sql
from dishledger.sources.extracts import SOURCES


def create_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def connect_duckdb(landing_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in the landing directory."""
    connection = duckdb.connect()
    for source in SOURCES:
        path = Path(landing_dir) / f"{source.name}.parquet"
        files = path / "**" / "*.parquet" if path.is_dir() else path
        columns = ", ".join(source.columns)
        connection.sql(f"CREATE VIEW {source.name} AS SELECT {columns} FROM '{files}'")
    return connection


def run_reference_sql(name: str, landing_dir: str | Path) -> pa.Table:
    """Run the named DuckDB reference query against a landing directory."""
    with connect_duckdb(landing_dir) as connection:
        return connection.sql(expected_sql(name)).to_arrow_table()


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            f"{value:.9e}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(df: DataFrame, name: str, landing_dir: str | Path) -> None:
    """Assert that ``df`` matches the reference query, ignoring a stored table's extra columns."""
    expected = run_reference_sql(name, landing_dir)
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)


def list_metadata_files(warehouse_dir: str) -> set[Path]:
    """Return a warehouse's manifest and cursor files. Every change to either adds a file."""
    return set(Path(warehouse_dir).glob("**/*.json"))
