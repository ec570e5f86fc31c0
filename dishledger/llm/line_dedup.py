"""Deduplicate multi-line passages across a corpus using only built-in Spark functions.

Partial aggregation finds the first occurrence of each window hash. Each document is then joined
with the list of its windows that are first occurrences, and all others are treated as duplicates.
The window hash is never a join key, so even boilerplate shared by a third of all documents costs
only one shuffled row per task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.llm.rows import document_key, hint_large_side, pack, unpack, wide_hash
from dishledger.llm.spans import (
    covered_length,
    gaps,
    slice_by_span,
    merged,
    span,
    bind_once,
)
from dishledger.storage.scratch import materialize


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line in a run of ``window`` consecutive lines that occurred earlier.

    Lines are split on line feeds and compared exactly. "Earlier" means in a document with a smaller
    id, or at a lower line number in the same one, and refers to the original input. Replaces
    ``text`` and adds ``n_lines``, ``n_removed_lines`` and ``removed_lines``, the merged ranges of
    line numbers (zero-based, end exclusive).

    Null and empty texts have no lines and are left unchanged, as are texts shorter than a window.
    All-blank windows are treated as formatting and ignored. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. A row is kept even if all its lines are removed. Long texts are not
    truncated, empty input gives empty output, and result columns overwrite input columns of the
    same name.
    """
    deduplicated = _deduplicate_lines(documents, window)
    return unpack(
        deduplicated,
        text=F.col("text"),
        n_lines=F.size("lines").cast("long"),
        n_removed_lines=covered_length(F.col("removed")),
        removed_lines=F.col("removed"),
    )


def without_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate ``text`` like ``remove_repeated_lines``, without adding any columns."""
    return unpack(_deduplicate_lines(documents, window), text=F.col("text"))


def _deduplicate_lines(documents: DataFrame, window: int) -> DataFrame:
    """Return packed rows with their ``lines``, ``removed`` ranges and deduplicated ``text``."""
    if window < 1:
        raise ValueError("A window has at least one line.")
    packed = pack(documents, document=document_key())
    text = F.col("row")["text"]
    lines = F.col("lines")
    removed = F.col("removed")
    first_occurrences = materialize(
        packed.select("document", F.inline(_hash_windows(text, window)))
        .groupBy("hash")
        .agg(F.min(F.struct("document", "line")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.line").alias("originals"))
    )

    def mark_duplicates(lines: Column) -> Column:
        duplicates = F.array_except(
            _window_starts(lines, window), F.coalesce("originals", F.array())
        )
        duplicate_spans = F.transform(
            duplicates, lambda start: span(start, start + window)
        )
        return F.struct(
            lines.alias("lines"), bind_once(duplicate_spans, merged).alias("removed")
        )

    # Produce both columns with one generator. With two chained generators, Spark loses fields of
    # ``row`` when a caller selects only some of them.
    marked = packed.join(hint_large_side(first_occurrences), "document", "left").select(
        "row", F.inline(F.transform(F.array(_split_lines(text)), mark_duplicates))
    )
    kept_lines = F.flatten(
        F.transform(gaps(removed, F.size(lines)), lambda gap: slice_by_span(lines, gap))
    )
    return marked.withColumn(
        "text",
        F.when(F.size(removed) > 0, F.array_join(kept_lines, "\n")).otherwise(text),
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _window_starts(lines: Column, window: int) -> Column:
    """Return the start line of every complete window that isn't all blank, in ascending order."""

    def start_if_valid(_: Column, start: Column) -> Column:
        non_blank = (F.get(lines, start + n).rlike(r"\S") for n in range(window))
        return F.when((start + window <= F.size(lines)) & reduce(or_, non_blank), start)

    return F.array_compact(F.transform(lines, start_if_valid))


def _hash_windows(text: Column, window: int) -> Column:
    """Return the start ``line`` and ``hash`` of each window in the text."""

    def hash_all_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            window_lines = F.slice(lines, start + 1, window)
            return F.struct(start.alias("line"), wide_hash(window_lines).alias("hash"))

        return F.transform(_window_starts(lines, window), hash_window)

    return bind_once(_split_lines(text), hash_all_windows)
