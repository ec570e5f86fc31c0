"""What a database would enforce on write, as jobs that return the offending rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.operators.frames import union_all
from dishledger.operators.key_filter import build_key_filter
from dishledger.table import ForeignKey, Rule, Table

# Screened rows carry this array of texts. It is empty for a row that may be loaded.
REASONS = "reasons"


class ValidationError(Exception):
    """Rows break their table's declaration. ``counts`` tells how many, by check."""

    def __init__(self, table: Table, counts: dict[str, int]) -> None:
        self.counts = counts
        found = ", ".join(
            f"{check} ({count})" for check, count in sorted(counts.items())
        )
        super().__init__(f"{table.name} fails its checks: {found}")


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast and round to the declared types, drop undeclared columns and fill absent ones.

    A default fills only a column that the input lacks, never an explicit null.
    """
    present = {*rows.columns, *table.generated}
    absent = {
        n: F.lit(table.defaults.get(n)) for n in table.columns if n not in present
    }
    if absent:
        rows = rows.withColumns(absent)
    return rows.selectExpr(
        *[
            f"cast({table.generated.get(name, f'`{name}`')} as {sql_type}) as `{name}`"
            for name, sql_type in table.columns.items()
        ]
    )


def _violations_sql(table: Table, describe: Callable[[Rule], str]) -> str:
    entries = [
        f"if(not ({rule.condition}), {describe(rule)}, null)"
        for rule in table.row_rules
    ]
    return f"array_compact(array({', '.join(entries)}))"


def _is_valid_sql(table: Table) -> str:
    return (
        " and ".join(f"({rule.condition}) is not false" for rule in table.row_rules)
        or "true"
    )


def is_valid(table: Table) -> Column:
    """Whether a row has every required value and passes every rule."""
    return F.expr(_is_valid_sql(table))


def find_violations(rows: DataFrame, table: Table) -> DataFrame:
    """One copy of a row per rule that it breaks, named in ``column_name`` and ``rule``."""
    broken = _violations_sql(
        table, lambda r: f"struct('{r.column}' as column_name, '{r.name}' as rule)"
    )
    return rows.filter(~is_valid(table)).selectExpr("*", f"inline({broken})")


def screen(rows: DataFrame, table: Table) -> DataFrame:
    """Add ``reasons``: one ``column: rule`` text per broken rule."""
    broken = _violations_sql(table, lambda rule: f"'{rule.column}: {rule.name}'")
    return rows.withColumn(
        REASONS, F.expr(f"if({_is_valid_sql(table)}, array(), {broken})")
    )


def reject_where(screened: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Also reject the so far accepted rows that meet ``condition``."""
    reasons = F.when(~is_rejected() & condition, F.array(F.lit(reason))).otherwise(
        F.col(REASONS)
    )
    return screened.withColumn(REASONS, reasons)


def is_rejected() -> Column:
    return F.expr(f"size({REASONS}) > 0")


def accepted(screened: DataFrame) -> DataFrame:
    return screened.filter(f"size({REASONS}) = 0").drop(REASONS)


def filter_rejected(screened: DataFrame) -> DataFrame:
    return screened.filter(is_rejected())


def find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """The table's keys that more than one row holds, with their ``row_count``."""
    return (
        rows.groupBy(*table.key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_missing_parents(
    rows: DataFrame, foreign_key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Each ``missing_key`` that has no parent, with the ``row_count`` referring to it.

    Both sides meet in one aggregation. A popular key crosses the shuffle as one row per task,
    and a task holds one table of keys, where joins would add a sort of each side.
    """
    referring = rows.select(foreign_key.column, F.lit(False))
    known = parents.select(foreign_key.parent_column, F.lit(True))
    both = (
        referring.union(known)
        .toDF("missing_key", "known")
        .filter("missing_key is not null")
    )
    counted = both.groupBy("missing_key").agg(
        F.count("*").alias("row_count"), F.max("known").alias("known")
    )
    return counted.filter("not known").drop("known")


def require_valid(rows: DataFrame, table: Table) -> None:
    """Raise ``ValidationError`` if any row lacks a required value or breaks a rule."""
    found = find_violations(rows, table).select(
        F.concat_ws(": ", "column_name", "rule").alias("check")
    )
    _raise_on_violations(found, table)


def require_integrity(
    rows: DataFrame,
    table: Table,
    read: Callable[[Table], DataFrame],
    sift: bool = False,
) -> None:
    """Raise ``ValidationError`` if a key repeats or a foreign key has no parent in ``read``.

    With ``sift``, only the parents that may be referred to go on, so that checking a small batch
    shuffles no large parent table.
    """

    def parents(key: ForeignKey) -> DataFrame:
        if not sift:
            return read(key.parent)
        name = key.parent_column
        referred = rows.select(
            F.col(key.column).try_cast(key.parent.columns[name]).alias(name)
        )
        return build_key_filter(referred, [name]).passing(read(key.parent))

    found = {
        key.name: find_missing_parents(rows, key, parents(key))
        for key in table.foreign_keys
    }
    if table.key:
        found["unique key"] = find_duplicate_keys(rows, table)
    if found:
        named = (
            keys.select(F.lit(check).alias("check")) for check, keys in found.items()
        )
        _raise_on_violations(union_all(named), table)


def _raise_on_violations(found: DataFrame, table: Table) -> None:
    counts = dict(found.groupBy("check").count().collect())
    if counts:
        raise ValidationError(table, counts)
