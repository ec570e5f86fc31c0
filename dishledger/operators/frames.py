"""Helpers for unioning DataFrames and adding expensive columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive named columns so that downstream filters don't recompute them.

    Spark inlines a projected expression into every predicate that uses it, which would parse
    each document once per validated field. Using a generator blocks this predicate pushdown.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
