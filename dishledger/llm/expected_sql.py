"""DuckDB reference queries for the expected output of two jobs. Input ids must be unique."""

from __future__ import annotations

from pathlib import Path


def expected_sql(job: str) -> str:
    return (Path(__file__).parent / "sql" / f"{job}.sql").read_text(encoding="utf-8")
