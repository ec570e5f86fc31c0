"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.operators import merge
from dishledger.operators.dedupe import first_per_key
from dishledger.operators.ordered import add_row_numbers


def hash_key(*columns: str) -> str:
    """Build SQL for a 16-byte surrogate key derived only from the business key.

    It is deterministic and needs no lookup or counter. A 64-bit hash would start to collide at a
    few billion keys. Length prefixes distinguish ("ab", "c") from ("a", "bc").
    """
    string_exprs = [f"cast(`{name}` as string)" for name in columns]
    parts = ", ".join(
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"unhex(md5(concat({parts})))"


def time_key(column: str) -> str:
    """Build SQL for a timestamp's surrogate key: whole seconds since the Unix epoch."""
    return f"cast(`{column}` - timestamp_ntz'1970-01-01' as bigint)"


def assign_next_ids(
    key_map_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows to append to ``key_map_df``, for consumers that need sequential integer ids.

    The first row of each new key gets the next ``id``, in arrival order and without gaps.
    """
    (max_id,) = key_map_df.agg(F.max("id")).first()
    new_keys_df = merge.filter_new_rows(
        key_map_df, first_per_key(batch_df.dropna(subset=key), key, order_by), key
    )
    return add_row_numbers(new_keys_df, "id", order_by, first=(max_id or 0) + 1)
