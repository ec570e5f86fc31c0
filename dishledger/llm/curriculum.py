"""Data mixing with per-source target weights that change over the course of training.

Each source has a weight schedule over training time, from 0 to 1. The schedule's integral is the
source's overall weight, and its cumulative integral determines how many of the source's words are
required by a given time. A source's documents are ordered by hash and repeated each epoch. Each
document is scheduled at the time the cumulative demand reaches its midpoint, and a
range-partitioned sort on those times gives the training order.

All running sums use range partitioning, so a source of any size is distributed across tasks.
Neither documents nor sources are collected to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.llm.rows import (
    dropping_shuffle_files,
    hint_large_side,
    pack,
    unpack,
    text_or_empty,
    wide_hash,
)
from dishledger.llm.spans import prefix_scan
from dishledger.operators.ordered import partition_ordered_rows, add_row_numbers
from dishledger.storage.scratch import materialize


def assign_round_robin(*schedules: Sequence[float]) -> Column:
    """Assign ``schedules`` round-robin to sources, ordered by name with nulls last."""
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return schedule_array[(F.col("source_number") % len(schedules)).cast("int")]


@dataclass(frozen=True)
class Curriculum:
    """A planned training data mix, built by ``plan_curriculum``."""

    _packed: DataFrame
    _queued: DataFrame
    _draws: DataFrame

    def summary(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``.

        ``positions`` holds the word offset of each occurrence of the document in the mix.
        """
        sample_stats = self._draws.groupBy("number").agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("position")).alias("at"),
        )
        return self._queued.join(sample_stats, "number", "left").select(
            *("doc_id", "size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("origin.source").alias("source"),
            F.coalesce("at", F.array()).alias("positions"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows and columns in training order, one row per occurrence."""
        unique_rows = self._packed.select("content", "row").dropDuplicates(["content"])
        sampled_rows = hint_large_side(self._draws.select("content", "position")).join(
            unique_rows, "content"
        )
        return unpack(sampled_rows.orderBy("position"))


def plan_curriculum(
    documents: DataFrame,
    schedule: Column,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Curriculum:
    """Plan a mix of ``share`` times the word count of ``documents``, which must have a ``source``.

    ``schedule`` gives a source's weights at two or more evenly spaced times, interpolated linearly.
    It may reference ``source``, ``source_number`` and ``source_size``. Each source's target is
    capped at ``max_epochs`` times its word count, and any shortfall is redistributed to the other
    sources by weight. Documents are sampled whole, so a source misses its target by at most half a
    document.

    Words are delimited by ASCII whitespace. Null texts and texts without words have size 0 and are
    never sampled. A null source is treated as its own source. Duplicate rows count as separate
    documents, and ids may be null. The plan depends only on row content and ``seed``; ties in
    scheduled time are broken by source. Texts are never truncated, empty input gives an empty mix,
    and other columns of any name pass through to ``Curriculum.documents``.
    """
    serialized_row = F.struct("*").cast("string")
    packed = pack(
        documents,
        content=wide_hash(
            F.lit(seed), serialized_row, F.isnull("source"), F.isnull("text")
        ),
        doc_id=F.col("doc_id"),
        origin=F.struct(
            F.isnull("source").alias("unnamed"), F.col("source").alias("source")
        ),
        size=F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
    )
    with dropping_shuffle_files(documents.sparkSession):
        numbered = packed.drop("row").withColumn(
            "number", F.monotonically_increasing_id()
        )
        doc_sizes = materialize(numbered)
        sources = _build_source_schedules(doc_sizes, schedule)
        max_words = max_epochs * F.col("source_size")
        words_per_weight = _solve_words_per_weight(sources, share, max_words)
        targets = sources.withColumn(
            "target", F.least(max_words, words_per_weight * F.col("weight"))
        )

        docs_by_source = partition_ordered_rows(
            doc_sizes, ["content", "number"], by=["origin"]
        )
        doc_offsets = materialize(
            docs_by_source.running_sum("ahead", F.col("size"), inclusive=False).rows
        )
        doc_offsets = doc_offsets.join(targets, "origin")
        training_order = partition_ordered_rows(
            _schedule_documents(doc_offsets, max_epochs), ["time", "origin", "demand"]
        )
        samples = training_order.running_sum(
            "position", F.col("size"), inclusive=False
        ).rows
        return Curriculum(packed, doc_offsets, materialize(samples))


def _build_source_schedules(doc_sizes: DataFrame, schedule: Column) -> DataFrame:
    """Compute each source's size, ``schedule``, integral up to each knot and total ``weight``."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    numbered = add_row_numbers(source_sizes, "source_number", ["origin"], first=0)
    weights = F.col("schedule")

    def trapezoid_area(weight: Column, i: Column) -> Column:
        return F.coalesce(
            (F.get(weights, i - 1) + weight) / 2 / (F.size(weights) - 1), F.lit(0.0)
        )

    has_no_nulls = F.size(F.array_compact(weights)) == F.size(weights)
    is_valid = has_no_nulls & (F.size(weights) >= 2) & (F.array_min(weights) >= 0)
    integrals = F.when(
        is_valid, prefix_scan(F.transform(weights, trapezoid_area), operator.add)
    ).otherwise(
        F.raise_error(
            "Every source needs a schedule of two or more weights, none negative."
        )
    )
    return materialize(
        numbered.select("*", "origin.source")
        .select(
            "origin", "source_size", schedule.cast("array<double>").alias("schedule")
        )
        .withColumn("integrals", integrals)
        .withColumn("weight", F.element_at("integrals", -1))
    )


def _solve_words_per_weight(
    sources: DataFrame, share: float, max_words: Column
) -> float:
    """Solve for words per unit weight by water-filling until no new source hits ``max_words``."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = words_per_weight * F.col("weight") >= max_words
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            share * F.sum("source_size")
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _schedule_documents(doc_offsets: DataFrame, max_epochs: int) -> DataFrame:
    """Return one row per document occurrence, with its scheduled training ``time``."""
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("ahead") + F.col("size") / 2
    )
    return (
        doc_offsets.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("demand", midpoint)
        .filter("demand < target")
        .withColumn(
            "time",
            _invert_schedule_integral(
                F.col("demand") / F.col("target") * F.col("weight")
            ),
        )
        .select("number", "content", "size", "time", "origin", "demand")
    )


def _invert_schedule_integral(integral: Column) -> Column:
    """Find when the cumulative weight reaches ``integral`` by solving a quadratic between knots."""
    weights = F.col("schedule")
    integrals = F.col("integrals")
    num_segments = F.size(weights) - 1
    knot = (
        F.least(F.size(F.filter(integrals, lambda x: x <= integral)), num_segments) - 1
    )
    remainder = (integral - integrals[knot]) * num_segments
    weight = weights[knot]
    slope = weights[knot + 1] - weights[knot]
    sqrt_discriminant = F.sqrt(
        F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0))
    )
    return (
        knot
        + F.coalesce(
            F.try_divide(2 * remainder, weight + sqrt_discriminant), F.lit(0.0)
        )
    ) / num_segments
