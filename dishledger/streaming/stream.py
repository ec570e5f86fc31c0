"""Run load steps as streaming queries, either continuously or to backfill historical data."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dishledger.loading import LoadStep, Step, run, resolve_step_dependencies
from dishledger.operators.frames import union_all
from dishledger.session import run_concurrently
from dishledger.sources.extracts import Cursor, Extracts, Source
from dishledger.storage.folder import Folder
from dishledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger, each in a struct column named after its source.

    A trigger may read fewer files than there are cores, so each source in ``parsing_tasks`` is
    repartitioned to the given number of tasks.
    """

    rows: DataFrame
    parsing_tasks: Mapping[Source, int | None] = field(default_factory=dict)

    def read(self, source: Source, after: Cursor = None) -> DataFrame:
        """Return the source's rows in this batch. Spark tracks offsets, so ``after`` is ignored."""
        rows = self.rows.filter(f"{source.name} is not null").select(f"{source.name}.*")
        num_tasks = self.parsing_tasks.get(source)
        return rows.repartition(num_tasks) if num_tasks else rows


@dataclass(frozen=True)
class Stream:
    """Load steps that run on every micro-batch of their sources.

    The sources in ``ordered`` must be processed in batches of increasing ``seq``.
    """

    name: str
    steps: tuple[Step, ...]
    ordered: tuple[Source, ...] = ()

    @property
    def sources(self) -> list[Source]:
        return list(
            dict.fromkeys(
                s.intake.source for s in self.steps if isinstance(s, LoadStep)
            )
        )

    @property
    def prerequisites(self) -> list[Step]:
        """The batch loads for dimensions that the stream reads but doesn't write."""
        return [
            step
            for step in resolve_step_dependencies(*self.steps)
            if step not in self.steps
        ]

    def start(
        self,
        landing: Extracts,
        warehouse: Warehouse,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream from the landing folder, resuming from the checkpoint in the warehouse.

        With an ``interval`` such as ``"15 minutes"`` the query keeps running. Without one it
        stops after processing the available data. A long-running query can't verify the order of
        future files, so it ignores ``max_files_per_batch`` for the ``ordered`` sources.
        """
        limit_overrides = dict.fromkeys(self.ordered if interval else ())
        inputs = {
            source: self._in_place(
                landing, source, limit_overrides.get(source, max_files_per_batch)
            )
            for source in self.sources
        }
        return self._start(inputs, warehouse, "following", interval)

    def replay(
        self,
        history: Extracts,
        warehouse: Warehouse,
        batches: int,
        order_by: str | None = None,
    ) -> None:
        """Backfill existing extracts through the stream in about ``batches`` micro-batches.

        Progress is checkpointed in the warehouse, so a later call resumes where this one stopped.
        A folder of files is streamed in place. A single-file extract is first split into
        ascending ranges of ``order_by``, which defaults to its cursor column.
        """
        spark = warehouse.spark
        chunks = Extracts(spark, f"{self._folder(warehouse)}/pieces")
        task_counts: dict[Source, int | None] = {}

        def prepare_input(source: Source) -> DataFrame:
            landing = history
            if fingerprint := Folder(spark, history.location(source)).file_stamp():
                # Don't repartition ordered sources, as that would lose their row order.
                rows = (
                    history.scan(source)
                    if source in self.ordered
                    else history.read(source)
                )
                _land_in_batches(rows, source, chunks, fingerprint, order_by, batches)
                landing = chunks
            task_counts[source] = landing.parsing_tasks(source, batches)
            num_files = len(_read_landed_files(landing, source).inputFiles())
            return self._in_place(landing, source, math.ceil(num_files / batches))

        _, *inputs = run_concurrently(
            spark,
            partial(run, self.prerequisites, history, warehouse),
            *[partial(prepare_input, source) for source in self.sources],
        )
        by_source = dict(zip(self.sources, inputs, strict=True))
        self._start(
            by_source, warehouse, "replaying", parsing_tasks=task_counts
        ).awaitTermination()

    def _in_place(
        self, landing: Extracts, source: Source, max_files: int | None
    ) -> DataFrame:
        """Stream a source's files. An ordered source with out-of-order files uses one batch."""
        if (
            max_files
            and source in self.ordered
            and not _files_are_in_order(landing, source)
        ):
            max_files = None
        return landing.stream(source, max_files)

    def _folder(self, warehouse: Warehouse) -> str:
        return f"{warehouse.path}/streams/{self.name}"

    def _start(
        self,
        inputs: Mapping[Source, DataFrame],
        warehouse: Warehouse,
        checkpoint_name: str,
        interval: str | None = None,
        parsing_tasks: Mapping[Source, int | None] | None = None,
    ) -> StreamingQuery:
        def process_batch(rows: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(rows, parsing_tasks or {})
            run(self.steps, batch, warehouse, leave_cursors=self.steps)

        def wrap_in_struct(source: Source) -> DataFrame:
            return inputs[source].selectExpr(
                *[
                    f"{'struct(*)' if s is source else 'null'} as {s.name}"
                    for s in self.sources
                ]
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            union_all(wrap_in_struct(source) for source in self.sources)
            .writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation", f"{self._folder(warehouse)}/{checkpoint_name}"
            )
            .trigger(**trigger)
            .start()
        )


def _land_in_batches(
    rows: DataFrame,
    source: Source,
    landing: Extracts,
    name: str,
    order_by: str | None,
    num_chunks: int,
) -> None:
    """Write ``rows`` in ``num_chunks`` chunks, oldest first, unless they were already written."""
    folder = Folder(landing.spark, landing.location(source))
    staging_name = f"_drafts/{uuid.uuid4().hex}"
    if not folder.exists(name):
        for index, in_range in enumerate(
            _build_range_filters(rows, source, order_by, num_chunks)
        ):
            rows.filter(in_range).write.parquet(f"{folder.path}/{staging_name}/{index}")
        folder.publish(staging_name, name)


def _read_landed_files(landing: Extracts, source: Source) -> DataFrame:
    reader = landing.spark.read.schema(source.schema)
    return reader.parquet(landing.location(source), recursiveFileLookup=True)


def _files_are_in_order(landing: Extracts, source: Source) -> bool:
    """Return whether files were written in ``seq`` order, as when each poll writes one file."""
    rows = _read_landed_files(landing, source)
    file_ranges = rows.groupBy(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    # An unpartitioned window is safe here, as there is only one row per file.
    window = Window.orderBy("first")
    modified_at = F.col("file_modification_time")
    overlaps = F.lag("last").over(window) > F.col("first")
    out_of_order = F.lag(modified_at).over(window) >= modified_at
    return (
        file_ranges.withColumn("wrong", overlaps | out_of_order)
        .filter("wrong")
        .isEmpty()
    )


def _build_range_filters(
    rows: DataFrame, source: Source, order_by: str | None, num_chunks: int
) -> list[Column]:
    """Return filters that split a source into ``num_chunks`` consecutive ranges of similar size."""
    column = order_by or source.cursor_column
    quantiles = F.percentile_approx(
        column, [i / num_chunks for i in range(1, num_chunks + 1)]
    )
    (upper_bounds,) = rows.agg(quantiles.cast("array<string>")).first()
    split_points = (upper_bounds or [None] * num_chunks)[:-1]
    above_splits = [
        F.col(column) > F.lit(point).cast(source.columns[column])
        for point in split_points
    ]
    return [
        low & ~high
        for low, high in pairwise([F.lit(True), *above_splits, F.lit(False)])
    ]
