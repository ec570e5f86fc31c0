"""Intermediate results, written under the cluster's shared ``spark.checkpoint.dir``.

Writing a result as Parquet cuts its lineage and survives lost executors. Later steps also read
only the columns they need, and Spark knows the true size when it chooses how to join it.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.storage.folder import Folder
from dishledger.storage.measuring import COMPRESSION, write_with_metrics

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dishledger-"))
    return sc.getCheckpointDir()


@functools.cache
def _create_application_folder(spark: SparkSession, checkpoint_dir: str) -> str:
    return Folder(spark, checkpoint_dir).make_temporary("dishledger").path


def get_application_folder(spark: SparkSession) -> str:
    """Return a shared temporary folder that exists for the lifetime of the application."""
    return _create_application_folder(spark, _get_checkpoint_dir(spark))


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return (
        f"{_scope.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits."""
    folder = Folder(spark, _get_checkpoint_dir(spark)).make_temporary("dishledger-run")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of it, avoiding recomputation."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same pass."""
    return write_with_metrics(
        rows, make_scratch_path(rows.sparkSession, "rows"), metrics
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    written_df, stats = materialize_with_metrics(rows, rows=F.count("*"))
    return written_df, stats["rows"]
