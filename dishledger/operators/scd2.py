"""Slowly changing dimensions (SCD Type 2).

An *observation* records a key's attributes as of ``active_from``. A *version* also has
``active_to`` (exclusive), ``version_number`` (starting at 1) and ``is_current``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishledger.functions.times import OPEN_END_TIMESTAMP, timestamp_literal
from dishledger.operators import merge
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.ordered import as_of_join

# Up to this many versions per key, a range join is cheaper than a sort-based as-of join.
_SMALL_HISTORY_THRESHOLD = 100


def build_versions(
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    order_by: Sequence[str],
    skip_unchanged: bool = False,
) -> DataFrame:
    """Build contiguous, non-overlapping SCD2 versions from observations.

    Observations with the same key and timestamp are deduplicated to the last by ``order_by``.
    This aggregation happens before the shuffle, so the window sees at most one row per key and
    polling run, however many duplicates the source sends.
    """
    window = Window.partitionBy(key).orderBy("active_from")
    deduplicated = last_per_key(observations, [key, "active_from"], order_by)
    if skip_unchanged:
        values = F.struct(*attributes)
        changed = ~values.eqNullSafe(F.lag(values).over(window))
        deduplicated = (
            deduplicated.withColumn("_changed", changed)
            .filter("_changed")
            .drop("_changed")
        )
    next_start = F.lead("active_from").over(window)
    return deduplicated.select(
        "*",
        F.coalesce(next_start, timestamp_literal(OPEN_END_TIMESTAMP)).alias(
            "active_to"
        ),
        F.row_number().over(window).alias("version_number"),
        next_start.isNull().alias("is_current"),
    )


def merge_versions(
    dimension: DataFrame,
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    order_by: Sequence[str],
    skip_unchanged: bool = False,
    earlier_sightings: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the versions of the keys in ``observations``, leaving other keys unchanged.

    Late-arriving observations are supported. With ``skip_unchanged`` the dimension does not store
    repeated values, so pass the previous observations as ``earlier_sightings``: a late B between
    two A's then still produces A, B, A.
    """
    existing = dimension if earlier_sightings is None else earlier_sightings
    history = merge.filter_by_keys(
        existing.select(*observations.columns), observations, [key]
    )
    rebuilt = build_versions(
        history.unionByName(observations), key, attributes, order_by, skip_unchanged
    )
    unchanged = dimension.join(observations.select(key).distinct(), key, "left_anti")
    return unchanged.select(*rebuilt.columns).unionByName(rebuilt)


def current(versions: DataFrame) -> DataFrame:
    return versions.filter("is_current")


def join_version_as_of(
    rows: DataFrame, versions: DataFrame, key: str, time: str, name: str
) -> DataFrame:
    """Add column ``name`` with the ``active_from`` of the version valid at ``time``.

    Unknown keys get null. A key's first version also covers all earlier times. ``versions`` should
    be a materialized table so that Spark can split skewed join partitions. Only keys with very
    long histories fall back to a sort-based as-of join.
    """
    long_history_keys = versions.filter(
        F.col("version_number") == _SMALL_HISTORY_THRESHOLD + 1
    ).select(key)
    if long_history_keys.isEmpty():
        return _join_by_validity_range(rows, versions, key, time, name)

    def split_by_history_size(df: DataFrame) -> list[DataFrame]:
        return [
            df.join(long_history_keys, key, how) for how in ("left_anti", "left_semi")
        ]

    (range_rows, as_of_rows), (short_history, long_history) = split_by_history_size(
        rows
    ), split_by_history_size(versions)
    changes = long_history.select(
        key, _get_effective_start().alias(time), F.col("active_from").alias(name)
    )
    as_of_joined = as_of_join(as_of_rows, changes, [key], [time])
    return (
        _join_by_validity_range(range_rows, short_history, key, time, name)
        .union(as_of_joined)
        .select(*rows.columns, name)
    )


def _get_effective_start() -> Column:
    return F.when(F.col("version_number") > 1, F.col("active_from"))


def _join_by_validity_range(
    rows: DataFrame, versions: DataFrame, key: str, time: str, name: str
) -> DataFrame:
    validity_ranges = versions.select(
        F.col(key).alias("_key"),
        _get_effective_start().alias("_from"),
        F.expr("if(is_current, null, active_to) as _to"),
        F.col("active_from").alias(name),
    )
    join_condition = (
        f"`{key}` = _key and (_from <= `{time}` and `{time}` < _to) is not false"
    )
    return rows.join(validity_ranges, F.expr(join_condition), "left").drop(
        "_key", "_from", "_to"
    )
