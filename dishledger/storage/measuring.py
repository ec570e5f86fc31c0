"""Collect aggregate metrics from a DataFrame while it is being written."""

from __future__ import annotations

import queue
import threading
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

DELIVERY_TIMEOUT_SECONDS = 5.0

# IDs and JSON make up most of every table, and Spark's default, Snappy, compresses IDs poorly.
COMPRESSION = "zstd"


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new Parquet folder, and return a scan of it and the metric values."""
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    observed_df = rows.observe(observation, *metric_exprs)
    observed_df.write.parquet(
        path, partitionBy=list(partition_by), compression=COMPRESSION
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)

    # Observed metrics arrive over Spark's listener bus, which drops events under heavy load on
    # large clusters. Rather than block forever, fall back to aggregating the written files.
    result_queue: queue.SimpleQueue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return written_df, result_queue.get(timeout=DELIVERY_TIMEOUT_SECONDS)
    except queue.Empty:
        return written_df, written_df.agg(*metric_exprs).first().asDict()
