"""Helpers for running Arrow functions on bounded batches in Spark's Python workers."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import dishledger
from dishledger.storage.folder import Folder
from dishledger.storage.scratch import get_application_folder

SLICE_LENGTH = 4 << 20


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so executors don't need it installed."""
    package_dir = Path(dishledger.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which Spark already distributes.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_application_folder(spark))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(archive_name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_LENGTH`` bytes or items.

    Values are never split, so a slice may exceed the limit by up to one value.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_LENGTH
    bounds = [*np.flatnonzero(run_starts(slice_ids)).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of whole strings or lists."""
    ship_library(spark)
    # Larger batches would only be buffered in memory, in both the JVM and the Python worker.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_LENGTH)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield func(batch[batch_slice])
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it per reference.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def map_small_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Call ``func`` with batches of complete groups (about ``batch_rows`` rows) and group ids.

    Intended for millions of small groups, where the overhead of one call per group would dominate.
    The ``key_columns`` must be integers, and the caller must bound the group size.
    """
    ship_library(df.sparkSession)

    def get_group_ids(batch: pa.RecordBatch) -> np.ndarray:
        return (
            np.cumsum(run_starts(*(batch[name].to_numpy() for name in key_columns))) - 1
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) > batch_rows:
                group_ids = get_group_ids(buffer)
                end = np.searchsorted(
                    group_ids, group_ids[batch_rows - 1], side="right"
                )
                if end == len(buffer):
                    break
                yield func(buffer[:end], group_ids[:end])
                buffer = buffer[end:]
        if buffer:
            yield func(buffer, get_group_ids(buffer))

    return (
        df.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_batches, schema)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def list_array(lengths: Sequence[int], items: pa.Array | np.ndarray) -> pa.ListArray:
    """Group consecutive ``items`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), items
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(vectors[0]))


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n string or binary values, and their n + 1 offsets."""
    _, offset_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. The inverse of ``concat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
