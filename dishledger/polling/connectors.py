"""Readers for the bonus database and the order system's document store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Database(Protocol):
    def read(
        self, spark: SparkSession, table: str, after_id: int | None = None
    ) -> DataFrame:
        """Read a table, optionally only the rows with ``id`` greater than ``after_id``."""


class DocumentStore(Protocol):
    def read(
        self, spark: SparkSession, collection: str, since: datetime | None
    ) -> DataFrame:
        """Read a collection as extended JSON strings in a single ``doc`` column.

        Documents last updated at or before ``since`` (UTC) may be omitted.
        """


@dataclass(frozen=True)
class JdbcDatabase:
    """Reads a table in ``connections`` parallel id ranges, with the id filter pushed down."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, after_id: int | None = None
    ) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        where_clause = "" if after_id is None else f"where id > {int(after_id)}"
        bounds_query = f"(select min(id) as low, max(id) as high from {table} {where_clause}) bounds"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        if min_id is None:
            return spark.read.jdbc(self.url, table, properties=options).limit(0)
        df = spark.read.jdbc(
            self.url, table, "id", min_id, max_id, self.connections, properties=options
        )
        # The upper bound excludes rows committed while the partitions are being read.
        return df.filter(F.col("id").between(min_id, max_id))


@dataclass(frozen=True)
class JsonLinesExport:
    """Reads a JSON Lines export of a document store, with one file or directory per collection."""

    folder: str

    def read(
        self, spark: SparkSession, collection: str, since: datetime | None
    ) -> DataFrame:
        """Read a collection, skipping files older than ``since`` as they hold no later updates."""
        reader = spark.read
        if since:
            reader = reader.options(
                modifiedAfter=since.isoformat("T", "seconds"), timeZone="UTC"
            )
        return (
            reader.text(f"{self.folder}/{collection}").toDF("doc").filter("doc != ''")
        )
