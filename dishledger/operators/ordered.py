"""Running aggregates over groups of any size.

A window sends each group to a single task, or the whole table if it is unpartitioned. This module
range-partitions rows evenly by (group, order) instead, so a large group spans many partitions.
Each partition is scanned independently and combined with the aggregate of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishledger.storage.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows for running aggregates. Create with ``partition_ordered_rows``.

    Each method adds one column. Aggregates include the current row unless ``inclusive`` is false.
    """

    _sliced: DataFrame
    _order_by: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE, _GROUP)

    def running_sum(
        self, output_column: str, value: Column, inclusive: bool = True
    ) -> OrderedRows:
        """Add a running sum, which is 0 before the first value."""

        def add(carry: Column, local: Column) -> Column:
            return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))

        return self._running(output_column, value, F.sum, add, inclusive)

    def running_max(
        self, output_column: str, value: Column, inclusive: bool = True
    ) -> OrderedRows:
        """Add a running maximum, ignoring nulls."""
        return self._running(output_column, value, F.max, F.greatest, inclusive)

    def latest(
        self, output_column: str, value: Column, inclusive: bool = True
    ) -> OrderedRows:
        """Add a column that forward-fills the last non-null value."""
        ordered_value = F.when(
            value.isNotNull(), F.struct(*self._order_by, value.alias("_value"))
        )

        def select_latest(carry: Column, local: Column) -> Column:
            return F.coalesce(local, carry)["_value"]

        return self._running(
            output_column, ordered_value, F.max, select_latest, inclusive
        )

    def _running(
        self,
        output_column: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        inclusive: bool,
    ) -> OrderedRows:
        start = Window.unboundedPreceding
        carry_window = Window.partitionBy(_GROUP).orderBy(_SLICE).rowsBetween(start, -1)
        carry_df = (
            self._sliced.groupBy(_GROUP, _SLICE)
            .agg(aggregate(value).alias("_total"))
            .select(
                _GROUP,
                _SLICE,
                aggregate(F.col("_total")).over(carry_window).alias("_in"),
            )
            .filter("_in is not null")
        )
        local_window = (
            Window.partitionBy(_GROUP, _SLICE)
            .orderBy(*self._order_by)
            .rowsBetween(start, 0 if inclusive else -1)
        )
        # Only a partition's first group can start in an earlier partition, so ``carry_df`` has
        # fewer rows than there are partitions and is safe to broadcast at any data size.
        result_df = (
            self._sliced.withColumn("_local", aggregate(value).over(local_window))
            .join(F.broadcast(carry_df), [_GROUP, _SLICE], "left")
            .withColumn(output_column, combine(F.col("_in"), F.col("_local")))
            .drop("_in", "_local")
        )
        return replace(self, _sliced=result_df)


def partition_ordered_rows(
    rows: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> OrderedRows:
    """Range-partition ``rows`` for running aggregates per ``by`` group, or over the whole table.

    ``order_by`` should be unique within a group, since tied rows share a partition. The result
    is materialized because Spark resamples the range boundaries each time it runs a plan.
    """
    partitioned_df = rows.repartitionByRange(*by, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    if by:
        return OrderedRows(
            materialize(partitioned_df).withColumn(_GROUP, F.struct(*by)),
            tuple(order_by),
        )
    return OrderedRows(
        materialize(partitioned_df.withColumn(_GROUP, F.lit(0))), tuple(order_by)
    )


def add_row_numbers(
    rows: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, per ``by`` group or over the whole table."""
    numbered_df = (
        partition_ordered_rows(rows, order_by, by)
        .running_sum(output_column, F.lit(1))
        .rows
    )
    return numbered_df.withColumn(output_column, F.col(output_column) + (first - 1))


def as_of_join(
    rows: DataFrame, changes: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's latest change at or before it. Unmatched rows get nulls.

    Both sides have the ``by`` and ``order_by`` columns, which must uniquely identify a change. The
    sides are merged in one scan, so the cost doesn't depend on the number of changes per group.
    """
    join_columns = [*by, *order_by]
    value_columns = [name for name in changes.columns if name not in join_columns]
    # On ties, changes sort before rows. The partition id acts as a salt, spreading rows with the
    # same group and time across partitions; their relative order doesn't matter.
    timeline_df = rows.withColumn("_tie", F.spark_partition_id()).unionByName(
        changes.select(
            *join_columns,
            F.lit(-1).alias("_tie"),
            F.struct(*value_columns).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    filled_df = (
        partition_ordered_rows(timeline_df, [*order_by, "_tie"], by)
        .latest("_found", F.col("_change"))
        .rows
    )
    return filled_df.filter("_tie >= 0").select(*rows.columns, "_found.*")
