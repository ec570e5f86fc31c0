"""Shared framework for incremental loads.

A load reads the source rows after its cursor, quarantines invalid rows, merges the rest into its
table, and saves the cursor last. Merges are idempotent, so a run that fails at any point can
safely be retried.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.json_text import to_json_record
from dishledger.operators import checks
from dishledger.session import JobPool
from dishledger.sources.extracts import Cursor, Extracts, Source
from dishledger.storage.quarantine import ORIGINAL_COLUMN, keep_original, quarantine
from dishledger.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

log = logging.getLogger(__name__)

# One thread each for parsing, reading, quarantining, writing and saving the cursor.
_THREADS_PER_STEP = 5

RowValidator = Callable[[DataFrame], DataFrame]


class SourceReader(Protocol):
    """Reads source rows from landed extracts or from a streaming micro-batch."""

    def read(self, source: Source, after: Cursor = None) -> DataFrame: ...


@dataclass(frozen=True)
class Batch:
    """Source rows with their validation results and read metrics."""

    screened: DataFrame
    rows_read: int
    rows_rejected: int
    high_water: Cursor

    @property
    def accepted(self) -> DataFrame:
        return checks.accepted(self.screened).drop(ORIGINAL_COLUMN)


@dataclass(frozen=True)
class SharedParse:
    """Two-stage validation. A ``parse`` shared by several ingest specs executes once per run."""

    parse: RowValidator
    finish: RowValidator


@dataclass(frozen=True, eq=False)
class IngestSpec:
    """Defines how a source's rows are parsed and validated into a ``Batch``.

    Attributes:
        name: the name of the quarantine for rejected rows.
        screen: returns at least one typed row per source row, with ``reasons`` and ``original``.
        row_key: identifies a validated row. The first column holds the source's cursor value.
        parses: whether validation is expensive enough to materialize its result.
        shared: the two-stage validation used when another spec ingests the same source.
    """

    name: str
    source: Source
    screen: RowValidator
    row_key: tuple[str, ...] = ("seq",)
    parses: bool = True
    shared: SharedParse | None = None

    def read(self, df: DataFrame) -> Batch:
        validated_df = self.screen(df)
        metrics = {
            "rows_read": F.count("*"),
            "rows_rejected": F.count_if(checks.is_rejected()),
            "high_water": self.source.as_cursor(F.max(self.row_key[0])),
        }
        if self.parses:
            validated_df, metric_values = materialize_with_metrics(
                validated_df, **metrics
            )
            return Batch(validated_df, **metric_values)
        return Batch(validated_df, *validated_df.agg(*metrics.values()).first())

    def quarantine(self, batch: Batch, warehouse: Warehouse) -> None:
        if batch.rows_rejected:
            quarantine(warehouse, self.name, batch.screened, self.row_key)

    def take(self, df: DataFrame, warehouse: Warehouse) -> Batch:
        """Read a batch outside of a load step and quarantine its rejected rows."""
        batch = self.read(df)
        self.quarantine(batch, warehouse)
        return batch


def build_typed_ingest_spec(name: str, source: Source) -> IngestSpec:
    """Build a spec that applies the declared checks to a source that needs no parsing."""

    def validate(df: DataFrame) -> DataFrame:
        return keep_original(checks.screen(df, source), to_json_record(*source.columns))

    return IngestSpec(name, source, validate, source.key, parses=False)


BatchWriter = Callable[[Warehouse, Batch], int | None]


@dataclass(frozen=True, eq=False)
class LoadStep:
    """Incrementally loads one table from one source.

    Attributes:
        workflow: the name under which the cursor is saved.
        store: merges a batch. If it returns a position, the cursor is set just before it.
        needs: the upstream steps that must finish writing first.
        start: the initial cursor. If None, the first run reads all rows.
        staged_by: a staging load that stores every source row unchanged. Its table is read
            instead of the extract.
    """

    workflow: str
    table: Table
    intake: IngestSpec
    store: BatchWriter
    needs: tuple[Step, ...] = ()
    start: Cursor = None
    staged_by: LoadStep | None = None


@dataclass(frozen=True, eq=False)
class RefreshStep:
    """Refreshes one table from other warehouse tables, tracking its own progress."""

    workflow: str
    table: Table
    store: Callable[[Warehouse], None]
    needs: tuple[Step, ...] = ()


Step = LoadStep | RefreshStep


@dataclass(frozen=True)
class LoadResult:
    """Cursor positions and row counts for one run of a load."""

    cursor_before: Cursor
    cursor_after: Cursor
    rows_read: int
    rows_rejected: int


def resolve_step_dependencies(*steps: Step) -> list[Step]:
    """Return the steps and their transitive dependencies, deduplicated, in topological order.

    An explicitly passed step overrides any dependency with the same workflow name.
    """
    overrides = {step.workflow: step for step in steps}
    ordered_steps: dict[str, Step] = {}

    def visit(step: Step) -> None:
        step = overrides.get(step.workflow, step)
        for dependency in step.needs:
            visit(dependency)
        ordered_steps.setdefault(step.workflow, step)

    for step in steps:
        visit(step)
    return list(ordered_steps.values())


class _PipelineRun:
    """A single run of steps against a warehouse. Steps must be started in dependency order."""

    def __init__(
        self,
        steps: Iterable[Step],
        reader: SourceReader,
        warehouse: Warehouse,
        pool: JobPool,
    ) -> None:
        self._reader = reader
        self._warehouse = warehouse
        self._pool = pool
        self._stored: dict[str, Future] = {}
        self._intakes: dict[tuple[IngestSpec, Cursor], tuple[Future, Future]] = {}
        self._parsed: dict[tuple[RowValidator, Cursor], Future] = {}
        specs = {step.intake for step in steps if isinstance(step, LoadStep)}
        self._sharers = Counter(spec.shared.parse for spec in specs if spec.shared)

    def start_refresh(self, step: RefreshStep) -> Future:
        return self._start_storing(step, lambda: step.store(self._warehouse))

    def start_load(self, load: LoadStep, save_cursor: bool) -> Future:
        cursor = self._warehouse.cursor(load.workflow, load.start)
        read_future, quarantine_future = self._start_intake(load, cursor)

        def write_batch() -> int | None:
            batch = read_future.result()
            # Without new rows, only a load that depends on other tables can have work to do.
            return (
                load.store(self._warehouse, batch)
                if batch.rows_read or load.needs
                else None
            )

        def finalize_load(write_future: Future) -> LoadResult:
            resume_position = write_future.result()
            batch = read_future.result()
            quarantine_future.result()
            new_cursor = batch.high_water if batch.rows_read else cursor
            new_cursor = new_cursor if resume_position is None else resume_position - 1
            if save_cursor:
                self._warehouse.save_cursor(load.workflow, new_cursor)
            result = LoadResult(
                cursor, new_cursor, batch.rows_read, batch.rows_rejected
            )
            log.info("%s: %s", load.workflow, result)
            return result

        return self._pool.start(finalize_load, self._start_storing(load, write_batch))

    def _start_intake(self, load: LoadStep, cursor: Cursor) -> tuple[Future, Future]:
        """Start the read and quarantine jobs. Loads with the same spec and cursor share a batch."""
        spec = load.intake
        if (spec, cursor) not in self._intakes:
            submit = self._pool.start
            read_future = self._start_reading(load, cursor)
            quarantine_future = submit(
                lambda: spec.quarantine(read_future.result(), self._warehouse)
            )
            self._intakes[spec, cursor] = read_future, quarantine_future
        return self._intakes[spec, cursor]

    def _start_reading(self, load: LoadStep, cursor: Cursor) -> Future:
        submit = self._pool.start
        shared = load.intake.shared
        if shared is None or self._sharers[shared.parse] == 1:
            return submit(lambda: load.intake.read(self._new_rows(load, cursor)))
        if (parse_future := self._parsed.get((shared.parse, cursor))) is None:
            parse_future = submit(
                lambda: materialize(shared.parse(self._new_rows(load, cursor)))
            )
            self._parsed[shared.parse, cursor] = parse_future
        post_parse_spec = replace(load.intake, screen=shared.finish, parses=False)
        return submit(lambda: post_parse_spec.read(parse_future.result()))

    def _new_rows(self, load: LoadStep, cursor: Cursor) -> DataFrame:
        if load.staged_by is None:
            return self._reader.read(load.intake.source, cursor)
        if staging_future := self._stored.get(load.staged_by.workflow):
            staging_future.result()
        staged_df = self._warehouse.read(load.staged_by.table)
        return (
            staged_df
            if cursor is None
            else staged_df.filter(load.intake.source.past(cursor))
        )

    def _start_storing(self, step: Step, write_fn: Callable[[], int | None]) -> Future:
        upstream_futures = [
            self._stored[dep.workflow]
            for dep in step.needs
            if dep.workflow in self._stored
        ]

        def write_after_dependencies() -> int | None:
            for future in upstream_futures:
                future.result()
            result = write_fn()
            self._warehouse.create(step.table)
            return result

        self._stored[step.workflow] = self._pool.start(write_after_dependencies)
        return self._stored[step.workflow]


def run(
    steps: Iterable[Step],
    reader: SourceReader,
    warehouse: Warehouse,
    leave_cursors: Collection[Step] = (),
) -> dict[str, LoadResult]:
    """Run the given steps, executing independent steps concurrently.

    Only writes wait for upstream steps; reading and validation start immediately. Loads in
    ``leave_cursors`` don't save their cursors. Returns each load's result, keyed by workflow.
    """
    selected_steps = list(steps)
    ordered_steps = [
        step
        for step in resolve_step_dependencies(*selected_steps)
        if step in selected_steps
    ]
    spark = warehouse.spark
    with scratch_scope(spark), JobPool(
        spark, _THREADS_PER_STEP * len(ordered_steps)
    ) as pool:
        pipeline_run = _PipelineRun(ordered_steps, reader, warehouse, pool)
        futures = {
            step: (
                pipeline_run.start_load(step, save_cursor=step not in leave_cursors)
                if isinstance(step, LoadStep)
                else pipeline_run.start_refresh(step)
            )
            for step in ordered_steps
        }
        results = {step: future.result() for step, future in futures.items()}
    return {
        step.workflow: results[step]
        for step in ordered_steps
        if isinstance(step, LoadStep)
    }


def update_warehouse(
    spark: SparkSession, landing_path: str, warehouse: str | None, *steps: Step
) -> Warehouse:
    """Run the steps and their dependencies, loading a landing folder into a warehouse folder."""
    store = Warehouse(spark, warehouse)
    run(resolve_step_dependencies(*steps), Extracts(spark, landing_path), store)
    return store
