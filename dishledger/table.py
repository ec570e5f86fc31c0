"""Table definitions: the schema, primary key, checks and foreign keys not stored in Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class Rule:
    """A SQL check constraint on one column. As in a database, a null result passes."""

    column: str
    condition: str
    name: str = "range"


def not_negative(*columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(column, f"`{column}` >= 0") for column in columns)


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null ``column`` value to exist in ``parent_column`` of ``parent``."""

    name: str
    column: str
    parent: Table
    parent_column: str = "id"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and partitioning.

    Attributes:
        columns: Ordered mapping of column name to SQL type.
        key: Primary key columns.
        optional: Nullable columns. All others are required.
        defaults: Default values for columns missing from the input schema.
        generated: SQL expressions for columns derived from other columns on every write.
        day_of, month_of: SQL date or timestamp expression to partition by. A merge rewrites
            only the affected daily or monthly partitions.
        buckets: Number of hash buckets on the first key column, as an alternative to
            date partitioning.
        arrives_clustered: Whether the load already clusters rows by period, so writes can
            skip the shuffle.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    day_of: str | None = None
    month_of: str | None = None
    buckets: int | None = None
    arrives_clustered: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        """A ``not_null`` rule for each required column, followed by the declared rules."""
        required_columns = [name for name in self.columns if name not in self.optional]
        not_null_rules = [
            Rule(name, f"`{name}` is not null", "not_null") for name in required_columns
        ]
        return (*not_null_rules, *self.rules)

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name!r})"
