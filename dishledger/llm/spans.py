"""Built-in column expressions over sorted arrays of half-open ``[start, end)`` spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_SPANS = "cast(array() as array<struct<start: int, end: int>>)"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once rather than on every reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda item, i: F.coalesce(combine(F.get(acc, i - offset), item), item),
        )

    def scan(items: Column) -> Column:
        powers = F.expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
        return F.aggregate(
            F.filter(powers, lambda power: power < F.size(items)), items, scan_step
        )

    return bind_once(values, scan)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge(max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i)["start"] > F.get(max_ends, i - 1), F.lit(True)
            )

        starts = F.filter(spans["start"], lambda _, i: is_group_start(i))
        return F.zip_with(
            starts, F.filter(max_ends, lambda _, i: is_group_start(i + 1)), span
        )

    return bind_once(prefix_scan(spans["end"], F.greatest), merge)


def gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after disjoint ``spans``, including empty gaps."""

    def gap_before(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return span(start, F.coalesce(F.get(spans, i)["start"], length))

    return F.transform(F.sequence(F.lit(0), F.size(spans)), gap_before)


def slice_by_span(items: Column, bounds: Column) -> Column:
    """Return the array elements within the span ``bounds``."""
    return F.slice(items, bounds["start"] + 1, bounds["end"] - bounds["start"])


def covered_length(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
