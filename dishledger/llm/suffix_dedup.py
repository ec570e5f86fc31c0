"""Find all long duplicate substrings in a corpus using a bucketed suffix sort.

Each suffix is bucketed by its *anchor* (minimizer): the smallest hash among the shorter substrings
of its first ``length`` bytes. Suffixes that share those bytes land in the same bucket, so buckets
can be sorted independently. Adjacent suffixes usually share an anchor too, and are shuffled as one
*run* with a single copy of their text.

Three lossless steps keep buckets small. Buckets whose anchor occurs only once cannot contain a
duplicate and are pruned before their text is shuffled. Identical runs are deduplicated and carry a
count. Buckets that are still oversized are re-bucketed on longer anchors, up to the full ``length``
bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.llm.rows import (
    document_key,
    dropping_shuffle_files,
    hint_large_side,
    pack,
    unpack,
)
from dishledger.llm.spans import (
    EMPTY_SPANS,
    covered_length,
    gaps,
    merged,
    span,
    bind_once,
)
from dishledger.llm.suffix_sort import PERIOD, SuffixSorter
from dishledger.llm.workers import (
    concat_bytes,
    list_array,
    map_small_groups,
    run_starts,
    sliced_udf,
)
from dishledger.operators.frames import evaluate_once
from dishledger.storage.scratch import materialize, materialize_with_count

MAX_BUCKET_RUNS = 2048

_MAX_RUN_SUFFIXES = 1024
_HASH_BATCH_SIZE = 1 << 15
_RUN_BATCH_SIZE = 4096
_RUN_TYPE = "struct<start: int, size: int, anchors: int, bucket: long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_strings(
    documents: DataFrame, length: int = 200, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Occurrences may overlap or lie in the same document, but never cross document boundaries.
    Duplicates are detected on the original input and all occurrences are removed. Adds
    ``removed_spans`` (maximal UTF-8 byte ranges, end exclusive), their total length ``n_removed``,
    and the remaining text ``kept``, which is binary because a span can end inside a character.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows
    count as separate occurrences. Ids may be null or duplicated. Long texts are not truncated,
    empty input yields empty output, and the three output columns overwrite any of the same name.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"Repeats are at least {2 * PERIOD} bytes long.")
    packed_df = pack(documents, owner=document_key())
    content = F.coalesce(F.col("row")["text"], F.lit("")).cast("binary")
    texts = packed_df.select(
        "owner", content.alias("text"), F.lit(1).cast("long").alias("copies")
    )
    anchor_lengths = [length // 3, length - length // 16, length]
    with dropping_shuffle_files(documents.sparkSession):
        spans_df = _find_repeated_spans(texts, length, anchor_lengths, max_bucket_runs)
        grouped_df = spans_df.groupBy("owner").agg(
            F.sort_array(F.collect_set("span")).alias("spans")
        )
        merged_spans_df = materialize(grouped_df).select(
            "owner", merged(F.col("spans")).alias("spans")
        )

    joined_df = evaluate_once(
        packed_df.join(hint_large_side(merged_spans_df), "owner", "left"),
        content.alias("content"),
        F.coalesce("spans", F.expr(EMPTY_SPANS)).alias("removed"),
    )
    return unpack(
        joined_df,
        removed_spans=F.col("removed"),
        n_removed=covered_length(F.col("removed")),
        kept=bind_once(
            F.col("content"), lambda bound: _remove_spans(bound, F.col("removed"))
        ),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    segments = F.transform(
        gaps(spans, F.length(content)),
        lambda gap: F.substring(content, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    return F.array_join(segments.cast("array<string>"), "").cast("binary")


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], max_bucket_runs: int
) -> DataFrame:
    """Return one (``owner``, ``span``) row per duplicated span.

    ``texts`` must have the columns ``owner``, ``text`` (binary) and ``copies``.
    """
    occurrences_df = materialize(_find_shared_runs(texts, length, anchor_lengths[0]))
    runs_df = materialize(
        occurrences_df.groupBy("bucket", "text").agg(F.sum("copies").alias("copies"))
    ).withColumn("owner", _digest())

    def find_bucket_spans(df: DataFrame) -> DataFrame:
        sort_buckets = functools.partial(_sort_buckets, length=length)
        schema = "owner binary, start int, end int"
        spans_df = map_small_groups(
            df, ["bucket"], sort_buckets, schema, _RUN_BATCH_SIZE
        )
        return spans_df.select(
            "owner", span(F.col("start"), F.col("end")).alias("span")
        )

    oversized_df, num_oversized = None, 0
    if len(anchor_lengths) > 1:
        sizes_df = runs_df.groupBy("bucket").count()
        oversized_df, num_oversized = materialize_with_count(
            sizes_df.filter(F.col("count") > max_bucket_runs)
        )
    if num_oversized:
        skewed_runs_df = materialize(
            runs_df.join(oversized_df, "bucket", "left_semi").repartition("owner")
        )
        spans_df = find_bucket_spans(
            runs_df.join(oversized_df, "bucket", "left_anti")
        ).unionByName(
            _find_repeated_spans(
                skewed_runs_df, length, anchor_lengths[1:], max_bucket_runs
            )
        )
    else:
        spans_df = find_bucket_spans(runs_df)

    joined_df = occurrences_df.join(
        materialize(spans_df).withColumnRenamed("owner", "run"), "run"
    )
    run_offset = F.col("start")
    shifted_span = span(
        run_offset + F.col("span.start"), run_offset + F.col("span.end")
    )
    return joined_df.select("owner", shifted_span.alias("span"))


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _find_shared_runs(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once, each with its own slice of ``text``."""
    find_runs = functools.partial(
        _find_runs, length=length, anchor_length=anchor_length
    )
    runs_col = sliced_udf(texts.sparkSession, find_runs, f"array<{_RUN_TYPE}>")(
        F.col("text")
    )
    runs_df = materialize(texts.select("owner", "copies", runs_col.alias("runs")))
    runs_df = runs_df.select("owner", "copies", F.inline("runs"))
    anchor_counts_df = runs_df.groupBy("bucket").agg(
        F.sum(F.col("anchors") * F.col("copies")).alias("times")
    )
    shared_runs_df = (
        runs_df.join(
            materialize(anchor_counts_df.filter("times > 1").drop("times")),
            "bucket",
            "left_semi",
        )
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "size", "bucket"))).alias(
                "runs"
            )
        )
    )
    candidates_df = texts.join(materialize(shared_runs_df), "owner").select(
        "owner", "copies", "text", "runs"
    )
    output_schema = (
        candidates_df.select("owner", "copies", F.inline("runs"), "text")
        .drop("size")
        .schema
    )
    return candidates_df.mapInArrow(_explode_runs, output_schema).withColumn(
        "run", _digest()
    )


def _find_runs(texts: pa.Array, length: int, anchor_length: int) -> pa.Array:
    """Return each text's runs with their start offset, byte size, anchor count and bucket."""
    data, offsets = concat_bytes(texts)
    # A suffix with fewer than ``length`` bytes left in its text belongs to no run.
    suffix_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    change_points = [np.zeros(1, np.int64)]
    hashes = [np.zeros(1, np.uint64)]
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        block = data[max(start - 1, 0) : start + _HASH_BATCH_SIZE + length - 1]
        suffixes, anchors = _find_anchor_changes(block, length, anchor_length)
        change_points.append(suffixes[bool(start) :] + max(start - 1, 0))
        hashes.append(anchors[bool(start) :])
    change_points = np.concatenate(change_points)
    hashes = np.concatenate(hashes)

    boundaries = np.sort(np.concatenate([change_points, offsets, suffix_ends]))
    boundaries = boundaries[run_starts(boundaries)]
    row = offsets.searchsorted(boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < suffix_ends[row]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    suffix_counts = np.diff(boundaries)[in_bounds]
    bucket = hashes[change_points.searchsorted(start, side="right") - 1].view(np.int64)
    start -= offsets[row]

    # In periodic text the anchor position keeps changing but its hash does not. Merge those runs.
    group_start = np.maximum.accumulate(run_starts(row, bucket) * np.arange(len(row)))
    chunk_ids = (start - start[group_start]) // _MAX_RUN_SUFFIXES
    chunk_starts = np.flatnonzero(run_starts(group_start, chunk_ids))
    fields = {
        "start": start[chunk_starts].astype(np.int32),
        "size": (np.add.reduceat(suffix_counts, chunk_starts) + length - 1).astype(
            np.int32
        ),
        "anchors": np.diff(chunk_starts, append=len(row)).astype(np.int32),
        "bucket": bucket[chunk_starts],
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(np.bincount(row[chunk_starts], minlength=len(texts)), runs)


def _find_anchor_changes(
    block: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets where the anchor position changes, and the new anchor hashes."""
    hashes = np.ndarray(len(block) - 7, "<u8", block, strides=1) * _HASH_MULTIPLIER
    for step in _doubling_steps(8, anchor_length):
        hashes ^= hashes >> np.uint64(32)
        hashes = (hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]) * _HASH_MULTIPLIER
    # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, length - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    suffixes = np.flatnonzero(run_starts(minimizers))
    return suffixes, hashes[minimizers[suffixes].astype(np.uint32)]


def _doubling_steps(width: int, final_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window to ``final_width`` by merging it with a shifted copy."""
    while width < final_width:
        yield min(width, final_width - width)
        width *= 2


def _explode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per run. Doing this in SQL would copy the full document text for every run."""
    for batch in batches:
        data, offsets = concat_bytes(batch["text"])
        view = memoryview(data)
        all_rows, all_runs = (
            batch["runs"].value_parent_indices(),
            batch["runs"].flatten(),
        )
        for batch_start in range(0, len(all_runs), _RUN_BATCH_SIZE):
            rows, runs = (
                array[batch_start : batch_start + _RUN_BATCH_SIZE]
                for array in (all_rows, all_runs)
            )
            start, size, bucket = runs.flatten()
            run_offsets = offsets[rows] + start
            run_slices = map(slice, run_offsets.tolist(), (run_offsets + size).tolist())
            text = pa.array(
                [view[run_slice].tobytes() for run_slice in run_slices], pa.binary()
            )
            columns = [
                batch["owner"].take(rows),
                batch["copies"].take(rows),
                start,
                bucket,
                text,
            ]
            yield pa.record_batch(
                columns, names=["owner", "copies", "start", "bucket", "text"]
            )


def _sort_buckets(runs: pa.RecordBatch, _: np.ndarray, length: int) -> pa.RecordBatch:
    """Sort the suffixes and return the duplicated spans of each run.

    A suffix is a duplicate if its first ``length`` bytes match another suffix, or if its run has
    more than one copy.
    """
    data, offsets = concat_bytes(runs["text"])
    run_ids = np.repeat(np.arange(len(runs)), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + length <= offsets[run_ids + 1])
    copies = runs["copies"].to_numpy()

    is_duplicate = np.zeros(len(data), bool)
    for suffixes, is_group_start in SuffixSorter(data, length).buckets(starts):
        group_counts = np.add.reduceat(
            copies[run_ids[suffixes]], np.flatnonzero(is_group_start)
        )
        is_duplicate[suffixes] = group_counts[np.cumsum(is_group_start) - 1] > 1

    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    run_offsets = offsets[run_ids[range_starts]]
    return pa.record_batch(
        {
            "owner": runs["owner"].take(run_ids[range_starts]),
            "start": (range_starts - run_offsets).astype(np.int32),
            "end": (range_ends + length - 1 - run_offsets).astype(np.int32),
        }
    )
