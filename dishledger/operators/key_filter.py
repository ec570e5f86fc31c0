"""Bloom filters on key columns, used to reduce shuffle volume.

Most keys in a load are unique, and most stored rows have no match in a batch. A Bloom filter
identifies those rows without shuffling them. It is only a prefilter: matching rows still go through
the exact join or aggregation. Its size is fixed, so more keys raise the false positive rate
without affecting results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.storage.scratch import materialize

# At most 2 ** 19 words of 64 bits are broadcast. Each key sets three bits in one word.
_WORD_BITS = 19
_HASH_BITS = _WORD_BITS + 3 * 6


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over keys, with possible false positives but no false negatives.

    Null is treated as a regular key. Filtered rows must have the ``key`` columns with the same
    types that the filter was built from.
    """

    key: Sequence[str]
    words: DataFrame

    def passing(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matching and non-matching rows. Rows with the same key stay together."""
        return self.passing(rows), self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = _get_word_and_bitmask(_hash(self.key))
        might_contain = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.col("_bits")) == bitmask
        )
        return rows.join(F.broadcast(self.words), might_contain, how)


def build_key_filter(rows: DataFrame, key: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the keys in ``rows``."""
    return _build_filter_from_hashes(rows.selectExpr(f"{_hash(key)} as _hash"), key)


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only short hashes are shuffled."""
    hash_counts_df = rows.groupBy(F.expr(_hash(key)).alias("_hash")).count()
    return _build_filter_from_hashes(hash_counts_df.filter("count > 1"), key)


def _build_filter_from_hashes(hashes_df: DataFrame, key: Sequence[str]) -> KeyFilter:
    word_index, bitmask = _get_word_and_bitmask("_hash")
    words_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return KeyFilter(key, materialize(words_df))


def _hash(key: Sequence[str]) -> str:
    columns = ", ".join(f"`{name}`" for name in key)
    return f"shiftrightunsigned(xxhash64({columns}), {64 - _HASH_BITS})"


def _get_word_and_bitmask(hash_sql: str) -> tuple[Column, Column]:
    """Return the word index for a hash and its bitmask within that word."""
    shifts = range(_WORD_BITS, _HASH_BITS, 6)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))" for shift in shifts
    ]
    return F.expr(f"{hash_sql} & {2**_WORD_BITS - 1}"), F.expr(" | ".join(bit_exprs))
