"""Jobs that load data in multiple batches and report the effect of each batch.

Each splits an extract at a point in time, writes the first batch to ``output`` (a scratch
directory by default), and merges the remaining rows into it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishledger.functions.times import day_of, timestamp_literal
from dishledger.loading import run, build_typed_ingest_spec
from dishledger.operators import merge, scd2
from dishledger.operators.dedupe import last_per_key
from dishledger.operators.frames import union_all
from dishledger.operators.keys import assign_next_ids
from dishledger.snowflake import dimensions, loads
from dishledger.snowflake.jobs import select_business_columns
from dishledger.snowflake.tables import COURIER_NAME_HISTORY, DIM_COURIERS, DIM_USERS
from dishledger.sources import deliveries
from dishledger.sources.extracts import (
    COURIER_PAGES,
    FEED_DELIVERIES,
    LOGS,
    USER_DOCS,
    Extracts,
)
from dishledger.sources.outbox import INITIAL_CURSOR
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

LATEST_DELIVERIES = Table(
    "latest_deliveries",
    {
        name: FEED_DELIVERIES.columns[name]
        for name in ("delivery_id", *deliveries.VALUE_COLUMNS, "seq")
    },
    key=("delivery_id",),
    optional=deliveries.VALUE_COLUMNS,
    day_of="order_ts",
)

DELIVERY_IDS = Table(
    "delivery_ids",
    {
        "delivery_id": "string",
        "id": "bigint",
        "load_number": "int",
        "first_seq": "bigint",
    },
    key=("delivery_id",),
)

COURIER_OBSERVATION_VERSIONS = replace(DIM_COURIERS, name="courier_sighting_versions")

_RUN_TIMES = (
    datetime(2023, 12, 1),
    datetime(2024, 2, 1),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
)


def _split_by_time(
    rows: DataFrame, time: str, at: datetime
) -> tuple[DataFrame, DataFrame]:
    is_earlier = F.col(time) < timestamp_literal(at)
    return rows.filter(is_earlier), rows.filter(~is_earlier)


def merge_upsert(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    split_at: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Upsert the later batch and return each delivery's latest state with its merge ``action``."""
    warehouse = Warehouse(spark, output)
    relaxed_source = replace(
        FEED_DELIVERIES, optional=deliveries.VALUE_COLUMNS, rules=()
    )
    ingest_spec = build_typed_ingest_spec(LATEST_DELIVERIES.name, relaxed_source)
    feed = ingest_spec.take(
        Extracts(spark, sources).read(FEED_DELIVERIES), warehouse
    ).accepted
    earlier, later = _split_by_time(feed, "fetched_at", split_at)
    warehouse.replace(
        LATEST_DELIVERIES, last_per_key(earlier, LATEST_DELIVERIES.key, ["seq"])
    )
    existing = warehouse.read(LATEST_DELIVERIES)
    merged = materialize(
        merge.upsert(existing, later, LATEST_DELIVERIES.key, order_by=["seq"])
    )
    warehouse.upsert(
        LATEST_DELIVERIES, merged.filter("action != 'kept'"), keys_repeat=False
    )
    return merged.drop("seq")


def merge_scd2(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    split_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Build courier history with one version per observation, backfilling the earlier batch."""
    warehouse = Warehouse(spark, output)
    history_spec = COURIER_NAME_HISTORY
    batch = loads.COURIERS.intake.take(
        Extracts(spark, sources).read(COURIER_PAGES), warehouse
    )
    earlier, later = _split_by_time(
        dimensions.sightings(batch.accepted, history_spec), "active_from", split_at
    )
    for observations in (later, earlier):
        existing = warehouse.read(COURIER_OBSERVATION_VERSIONS)
        merged = scd2.merge_versions(
            existing,
            observations,
            history_spec.key,
            [history_spec.name],
            dimensions.ARRIVAL_ORDER,
        )
        warehouse.replace(COURIER_OBSERVATION_VERSIONS, merged)
    return select_business_columns(warehouse.read(COURIER_OBSERVATION_VERSIONS))


def surrogate_keys(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    split_at: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Assign gapless surrogate keys to deliveries in order of first arrival, across two loads."""
    warehouse = Warehouse(spark, output)
    feed = Extracts(spark, sources).read(FEED_DELIVERIES)
    for load_number, batch in enumerate(
        _split_by_time(feed, "fetched_at", split_at), start=1
    ):
        incoming = batch.selectExpr("delivery_id", "seq as first_seq")
        new_ids = assign_next_ids(
            warehouse.read(DELIVERY_IDS), incoming, DELIVERY_IDS.key, ["first_seq"]
        )
        warehouse.append(
            DELIVERY_IDS, new_ids.withColumn("load_number", F.lit(load_number))
        )
    return warehouse.read(DELIVERY_IDS)


def incremental_resume(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    run_times: Sequence[datetime] = _RUN_TIMES,
) -> DataFrame:
    """Resume the user load from its stored cursor at each run time and return per-run metrics."""
    extracts = Extracts(spark, sources)
    path = Warehouse(spark, output).path
    load = replace(loads.USERS, start=INITIAL_CURSOR)
    run_summaries = []
    for run_at in run_times:
        warehouse = Warehouse(spark, path)
        users_before = warehouse.read(DIM_USERS).selectExpr("-1 as change")
        landed = extracts.only(
            {USER_DOCS: F.col("fetched_at") < timestamp_literal(run_at)}
        )
        metrics = run([load], landed, warehouse)[load.workflow]
        count_deltas = (
            warehouse.read(DIM_USERS).selectExpr("1 as change").union(users_before)
        )
        run_summaries.append(
            count_deltas.select(
                timestamp_literal(run_at).alias("run_at"),
                *[
                    F.lit(value).cast("bigint").alias(name)
                    for name, value in vars(metrics).items()
                ],
                F.expr("coalesce(sum(change), 0) as users_inserted"),
                F.expr("count_if(change = 1) as users_total"),
            )
        )
    return union_all(run_summaries)


def batch_high_water(spark: SparkSession, sources: str) -> DataFrame:
    """Return each log's daily row count and end-of-day id, time and offset high-water marks."""
    extracts = Extracts(spark, sources)
    log_records = union_all(
        extracts.scan(log).selectExpr(
            f"'{log.name}' as source",
            f"{log.cursor_column} as id",
            f"{log.time_column} as ts",
        )
        for log in LOGS
    )
    daily_stats = log_records.groupBy("source", day_of("ts").alias("batch_date")).agg(
        F.count("*").alias("rows_read"),
        F.max("id").alias("id"),
        F.max("ts").alias("ts"),
    )
    # Each window partition has only one row per calendar day.
    cumulative_window = Window.partitionBy("source").orderBy("batch_date")
    return daily_stats.select(
        "source",
        "batch_date",
        "rows_read",
        F.max("id").over(cumulative_window).alias("last_loaded_id"),
        F.col("ts").alias("last_loaded_ts"),
        F.sum("rows_read").over(cumulative_window).alias("last_loaded_offset"),
    )
