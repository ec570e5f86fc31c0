"""Data quality jobs that report violations without blocking any load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.json_text import json_type, parse_object_fields
from dishledger.functions.money import PAYABLE_TYPE
from dishledger.marts.refresh import LEDGER, SETTLEMENT, Mart
from dishledger.operators import checks, scd2
from dishledger.operators.checks import REASONS, accepted
from dishledger.operators.decode import validate_payloads
from dishledger.operators.frames import union_all
from dishledger.quality import declarations as declared
from dishledger.session import run_concurrently
from dishledger.snowflake.derive import get_snowflake_tables
from dishledger.snowflake.dimensions import screen_names
from dishledger.snowflake.tables import DIM_COURIERS
from dishledger.sources import documents, outbox, pages
from dishledger.sources.extracts import (
    BONUS_OUTBOX,
    BONUS_RANKS,
    BONUS_USERS,
    COLLECTIONS,
    COURIER_PAGES,
    FEED_DELIVERIES,
    ORDER_DOCS,
    PAGED_LISTS,
    RESTAURANT_DOCS,
    RESTAURANT_PAGES,
    USER_DOCS,
    Extracts,
)
from dishledger.staging.loads import STAGEABLE_DELIVERIES
from dishledger.staging.tables import STG_DELIVERIES
from dishledger.storage.quarantine import ORIGINAL_COLUMN, quarantine
from dishledger.storage.scratch import materialize
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table


def conform_schema(
    spark: SparkSession, sources: str, table: Table = declared.ACCOUNTING_DELIVERIES
) -> DataFrame:
    """Cast the delivery feed to the schema of ``table``, using defaults for missing columns."""
    return checks.conform_to_schema(
        Extracts(spark, sources).read(FEED_DELIVERIES), table
    )


def check_rows(
    spark: SparkSession,
    sources: str,
    table: Table = FEED_DELIVERIES,
    strict: bool = False,
) -> DataFrame:
    """Return all rule violations in the delivery feed. If ``strict``, raise on any violation."""
    feed = Extracts(spark, sources).read(FEED_DELIVERIES)
    if strict:
        checks.require_valid(feed, table)
    return checks.find_violations(feed, table).select(
        "seq", "column_name", "rule", "delivery_id"
    )


def check_payloads(
    spark: SparkSession, sources: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine malformed documents and events, and return their invalid fields."""
    extracts = Extracts(spark, sources)
    events = extracts.read(BONUS_OUTBOX).withColumnRenamed("event_value", "doc")
    inputs = [
        (source, extracts.read(source), documents.PAYLOADS[source])
        for source in COLLECTIONS
    ]
    inputs += [
        (BONUS_OUTBOX, events.filter(F.col("event_type") == event_type), schema)
        for event_type, schema in outbox.PAYLOADS.items()
    ]
    rejected = union_all(
        checks.filter_rejected(validate_payloads(df, "doc", schema)).selectExpr(
            f"'{source.name}' as source",
            f"{source.cursor_column} as row_id",
            REASONS,
            f"doc as {ORIGINAL_COLUMN}",
        )
        for source, df, schema in inputs
    )
    rejected = materialize(rejected.distinct())
    quarantine(Warehouse(spark, warehouse), "payloads", rejected, ["source", "row_id"])
    return rejected.selectExpr(
        "source", "row_id", f"explode({REASONS}) as reason"
    ).selectExpr(
        "source",
        "row_id",
        "substring_index(reason, ': ', 1) as field",
        "substring_index(reason, ': ', -1) as problem",
    )


def check_unique(spark: SparkSession, sources: str) -> DataFrame:
    """Return duplicate keys that would violate a downstream table's uniqueness constraint."""
    extracts = Extracts(spark, sources)
    stageable = extracts.read(FEED_DELIVERIES).filter(
        checks.is_valid(STAGEABLE_DELIVERIES)
    )
    payments = outbox.parse_events(extracts.read(BONUS_OUTBOX), outbox.PAYMENT)
    tables = {
        declared.EVENT_ID: extracts.scan(BONUS_OUTBOX),
        declared.STAGED_DELIVERY: stageable.dropDuplicates(list(STG_DELIVERIES.key)),
        declared.ACCOUNT_USER: extracts.latest_snapshot(BONUS_USERS),
        declared.ORDER_PRODUCT: outbox.explode_payment_lines(payments),
    }

    def report_duplicates(table: Table, df: DataFrame) -> DataFrame:
        first_key, second_key, *_ = *table.key, "''"
        return checks.find_duplicate_keys(df, table).selectExpr(
            f"'{table.name}' as check_name",
            f"cast({first_key} as string) as key_1",
            f"cast({second_key} as string) as key_2",
            "row_count",
        )

    return union_all(report_duplicates(table, df) for table, df in tables.items())


def _decode_sources(extracts: Extracts) -> dict[Table, DataFrame]:
    """Map each declared table to its DataFrame, parsing shared inputs only once."""
    events = extracts.read(BONUS_OUTBOX)
    shared_dfs = [
        accepted(documents.screen_users(extracts.read(USER_DOCS))).select("user_id"),
        accepted(documents.validate_orders(extracts.read(ORDER_DOCS))).select(
            *declared.ORDERS.columns
        ),
        outbox.parse_events(events, outbox.PAYMENT).selectExpr(
            *declared.PAYMENTS.columns, "product_payments.product_id as product_ids"
        ),
    ]
    write_jobs = [partial(materialize, df) for df in shared_dfs]
    users, orders, payments = run_concurrently(extracts.spark, *write_jobs)
    menus = accepted(documents.screen_menus(extracts.read(RESTAURANT_DOCS)))
    return {
        declared.USERS: users,
        declared.PRODUCTS: documents.explode_menu_items(menus),
        declared.COURIERS: accepted(screen_names(extracts.read(COURIER_PAGES))),
        declared.RESTAURANTS: accepted(screen_names(extracts.read(RESTAURANT_PAGES))),
        declared.RANKS: extracts.read(BONUS_RANKS),
        declared.ACCOUNTS: extracts.read(BONUS_USERS),
        declared.ORDERS: orders,
        declared.DELIVERIES: extracts.read(FEED_DELIVERIES),
        declared.PAYMENTS: payments,
        declared.PAYMENT_LINES: payments.selectExpr(
            "explode(product_ids) as product_id"
        ),
        declared.RANK_EVENTS: outbox.parse_events(events, outbox.RANK),
    }


def check_foreign_keys(spark: SparkSession, sources: str) -> DataFrame:
    """Return foreign key values missing from their parent table, with orphaned row counts."""
    tables = _decode_sources(Extracts(spark, sources))
    return union_all(
        checks.find_missing_parents(
            df, foreign_key, tables[foreign_key.parent]
        ).selectExpr(
            f"'{foreign_key.name}' as relation",
            "cast(missing_key as string)",
            "row_count",
        )
        for table, df in tables.items()
        for foreign_key in table.foreign_keys
    )


def check_mart_rows(
    spark: SparkSession,
    sources: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return ledger and settlement rows that fail validation, with the amounts withheld.

    If ``strict``, raise on any invalid row, exactly as a strict refresh of that mart would. The
    stored marts are never modified. A reward that overflows its column is reported as null; the
    mart's quarantine keeps the full value.
    """
    inputs = (*LEDGER.inputs, *SETTLEMENT.inputs)
    tables = dict(
        zip(
            inputs,
            get_snowflake_tables(spark, sources, warehouse, *inputs),
            strict=True,
        )
    )

    def find_mart_violations(mart: Mart) -> DataFrame:
        df = mart.compute(*[tables[table] for table in mart.inputs])
        if strict:
            checks.require_valid(df, mart.table)
        return checks.find_violations(df, mart.table).withColumns(
            {
                "mart": F.lit(mart.table.name),
                "period_start": F.expr(mart.table.month_of),
            }
        )

    def format_report(df: DataFrame, payee_type: str) -> DataFrame:
        return df.selectExpr(
            "mart",
            f"{payee_type}_id as payee_id",
            f"{payee_type}_active_from as payee_active_from",
            "period_start",
            "rule",
            f"try_cast({payee_type}_reward_sum as {PAYABLE_TYPE}) as reward_sum",
        )

    couriers = scd2.current(tables[DIM_COURIERS])
    couriers = couriers.selectExpr("courier_id", "active_from as courier_active_from")
    ledger_report = format_report(
        find_mart_violations(LEDGER).join(couriers, "courier_id"), "courier"
    )
    return ledger_report.unionByName(
        format_report(find_mart_violations(SETTLEMENT), "restaurant")
    ).distinct()


def feed_scan_audit(spark: SparkSession, sources: str) -> DataFrame:
    """Audit each scan of a paginated feed for missing or duplicate records."""
    extracts = Extracts(spark, sources)
    return extracts.for_each(
        "feed", PAGED_LISTS, lambda feed: pages.audit_scans(extracts.read(feed))
    )


def payload_schema_drift(spark: SparkSession, sources: str) -> DataFrame:
    """Profile the observed top-level fields and JSON types, with first and last seen times."""
    extracts = Extracts(spark, sources)
    payload_dfs = [
        extracts.read(source).selectExpr(
            f"'{source.name}' as payload", "fetched_at as ts", "doc"
        )
        for source in COLLECTIONS
    ]
    events = extracts.scan(BONUS_OUTBOX).distinct()
    payload_dfs.append(
        events.selectExpr(
            "'event:' || event_type payload", "event_ts ts", "event_value doc"
        )
    )
    fields = union_all(payload_dfs).select(
        "payload", "ts", F.explode(parse_object_fields("doc")).alias("field", "value")
    )
    return fields.groupBy(
        "payload", "field", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
