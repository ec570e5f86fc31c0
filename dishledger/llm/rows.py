"""Helpers for passing input rows through an operator, regardless of their schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.session import configure

# Key fields are nullable to match the schema read back from Parquet. Otherwise a join would cast
# one side and reshuffle rows that are already partitioned by the key.
WIDE_HASH_TYPE = "struct<high: long, low: long>"
_DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, id: long, hash: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a key that identifies documents even when ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(
        _DOCUMENT_KEY_TYPE
    )


def wide_hash(*columns: Column | str) -> Column:
    """Compute a 128-bit hash, since 64-bit hashes collide at a few billion values."""
    return F.struct(F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)).cast(
        WIDE_HASH_TYPE
    )


def pack(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    configure(df.sparkSession)
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack(packed: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack``, and overwrite or append ``result_columns``."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): (name, F.col("row")[name]) for name in names}
    columns |= {name: (name, column) for name, column in result_columns.items()}
    names, exprs = zip(*columns.values(), strict=True)
    # Apply the output names last, or a reference to a temporary column could resolve to an alias.
    return packed.select(*(expr.alias(f"_{n}") for n, expr in enumerate(exprs))).toDF(
        *names
    )


def hint_large_side(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, to keep the plan stable.

    Spark would otherwise estimate its size from the Parquet files, which for array columns are a
    fraction of the in-memory size.
    """
    return df.hint("merge")


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write in the block as soon as that write completes.

    Spark otherwise keeps them until the next garbage collection, so a multi-step job would need
    enough disk space for all of its steps at once.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
