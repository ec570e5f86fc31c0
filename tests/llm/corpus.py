"""Helpers for small test corpora. All texts and vectors here are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.llm.expected_sql import expected_sql
from tests.helpers import create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "document",
    "node",
    "owner",
    "content",
    "lines",
    "cues",
    "result",
    "size",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (None, "no id at all"),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def assert_clashing_columns_kept(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == f"my {name}" for row in rows for name in CLASHING_COLUMNS)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_by_columns(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ("ba", "ke", "li", "mo", "nu", "ré", "sö", "ta", "vi", "zu", "do", "fe")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component using naive set merging."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def run_reference_sql(job_name: str, corpus_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir / name}.parquet'")
        return connection.sql(expected_sql(job_name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
