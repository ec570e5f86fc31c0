"""Tests for incremental loads: cursors, quarantine, pending rows and recovery."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dishledger.loading import run, resolve_step_dependencies
from dishledger.marts.refresh import (
    LEDGER,
    SETTLEMENT,
)
from dishledger.plans.full_load import ALL_STEPS, PLANS
from dishledger.plans.status import load_backlog
from dishledger.snowflake import loads, tables
from dishledger.sources.extracts import BONUS_OUTBOX, Extracts
from dishledger.staging import jobs as staging
from dishledger.staging.tables import STG_BONUS_EVENTS, STG_DELIVERIES, STG_ORDER_ORDERS
from dishledger.storage.quarantine import read_quarantine
from dishledger.storage.warehouse import Warehouse
from tests.helpers import rows, values
from tests.landing import line_item, ts


@pytest.fixture
def load(spark, landing, warehouse):
    """Return a function that lands the test data and runs steps with their dependencies."""

    def land_and_run(*steps):
        run(
            resolve_step_dependencies(*steps),
            Extracts(spark, landing.land()),
            warehouse,
        )

    return land_and_run


class CursorFailureWarehouse(Warehouse):
    """A warehouse that simulates a failure between writing a load's data and saving its cursor."""

    def save_cursor(self, workflow, value):
        if workflow in [step.workflow for step in ALL_STEPS]:
            raise ConnectionError("stopped")
        super().save_cursor(workflow, value)


def test_order_load_blocks_on_unknown_user_but_not_on_malformed_document(
    landing, warehouse, load
):
    landing.basics().order("first")
    malformed_seq = landing.document("order_docs", '{"_id": ')
    landing.order("second")
    unmatched_seq = landing.order("newcomers", user="u2")
    landing.order("last")

    load(loads.ORDERS)
    assert values(warehouse.read(tables.DIM_ORDERS), "order_key") == ["first", "second"]
    assert warehouse.cursor("dim_orders") == unmatched_seq - 1
    initial_ids = rows(warehouse.read(tables.DIM_ORDERS), "order_key", "id")

    landing.user("u2")
    landing.order("first", status="CANCELLED")
    load(loads.ORDERS)
    orders_df = warehouse.read(tables.DIM_ORDERS)
    assert values(orders_df, "order_status") == [
        "CANCELLED",
        "CLOSED",
        "CLOSED",
        "CLOSED",
    ]
    assert all(pair in rows(orders_df, "order_key", "id") for pair in initial_ids)
    assert rows(read_quarantine(warehouse, "dim_orders", {"seq": "bigint"})) == [
        (malformed_seq, ["$: not_json"], '{"_id": ')
    ]


def test_retried_delivery_loads_without_overwriting_newer_record(
    landing, warehouse, load
):
    landing.basics().order("o1")
    landing.delivery("reassigned", "o1", courier="late")
    landing.delivery("reassigned", "o1", courier="c1")
    landing.delivery("reassigned", "o1", courier="c1", rate=10)
    landing.delivery(
        "waiting", "o1", courier="late", delivered="2024-01-15 12:00:00.750"
    )
    load(loads.DELIVERIES)
    assert warehouse.read(tables.PENDING_DELIVERIES).count() == 2

    landing.courier("late")
    load(loads.DELIVERIES)

    assert rows(
        warehouse.read(tables.FACT_DELIVERIES), "courier_id", "rate", "delivery_ts"
    ) == [
        ("c1", 5, ts("2024-01-15 12:40:00")),
        ("late", 5, ts("2024-01-15 12:00:00")),
    ]
    assert warehouse.is_empty(tables.PENDING_DELIVERIES)


def test_payment_loads_atomically_and_keeps_last_duplicate_product(
    landing, warehouse, load
):
    landing.basics().order("o1")
    landing.payment(
        "o1", line_item("p1", quantity=1), line_item("new"), line_item("p1", quantity=2)
    )
    landing.payment("o1", line_item("p2"), line_item("p3", cost=-1))
    load(loads.SALES)
    assert warehouse.is_empty(tables.FACT_PRODUCT_SALES)

    landing.menu("r1", ("new", 10))
    load(loads.SALES)

    sales_df = warehouse.read(tables.FACT_PRODUCT_SALES)
    assert rows(sales_df, "product_id", "count") == [("new", 1), ("p1", 2)]


def test_order_date_change_restates_only_old_and_new_months(
    spark, landing, warehouse, load
):
    landing.basics()
    for order, day in (("stays", "2023-12-15"), ("moves", "2024-01-15")):
        landing.order(order, day)
        landing.delivery(order, order)
        landing.payment(order, line_item("p1"))
    marts = LEDGER.step(), SETTLEMENT.step()
    load(*marts)
    december_listings = [warehouse.listing(mart.table)["202312"] for mart in marts]

    landing.order("moves", "2024-02-15")
    run([loads.ORDERS], Extracts(spark, landing.land()), warehouse)
    run(marts, Extracts(spark, landing.land()), warehouse)

    assert values(warehouse.read(LEDGER.table), "settlement_month") == [2, 12]
    settlement_dates = values(warehouse.read(SETTLEMENT.table), "settlement_date")
    assert settlement_dates == [date(2023, 12, 15), date(2024, 2, 15)]
    assert [
        warehouse.listing(mart.table)["202312"] for mart in marts
    ] == december_listings


def test_courier_rename_restates_past_ledger_months_without_fact_changes(
    landing, warehouse, load
):
    landing.basics().courier("c2", "Bo")
    for courier, day in (("c1", "2023-12-15"), ("c2", "2024-01-15")):
        landing.order(day, day)
        landing.delivery(day, day, courier)
    load(LEDGER.step())

    landing.courier("c1", "Ada Lane", at="2024-06-01")
    load(LEDGER.step())

    assert values(warehouse.read(LEDGER.table), "courier_name") == ["Ada Lane", "Bo"]
    assert warehouse.changed_parts(LEDGER.table, since=1) == {"202312"}
    assert warehouse.version(tables.FACT_DELIVERIES) == 1


def test_events_are_not_duplicated_after_cursor_reset(spark, landing, warehouse):
    for event_id in (5, 5, 0, -1):
        landing.event("promo", "not json", "2024-02-01", event_id)
    staging.stg_bonus_events(spark, landing.land(), warehouse.path)
    landing.event("promo", "{}", "2023-01-01", 6)
    warehouse.save_cursor(STG_BONUS_EVENTS.name, -1)

    staged_df = staging.stg_bonus_events(spark, landing.land(), warehouse.path)

    assert values(staged_df, "id") == [0, 5, 6]
    assert warehouse.cursor(STG_BONUS_EVENTS.name) == 6


def test_capped_lookback_stages_oldest_documents_first(spark, landing, warehouse):
    as_of = ts("2024-01-09")
    for user, day in (
        ("eight_days_old", 1),
        ("c", 4),
        ("b", 3),
        ("a", 3),
        ("not_yet_fetched", 10),
    ):
        landing.user(user, at=f"2024-01-{day:02}")
    sources = landing.land()

    def stage_users():
        staged_df = staging.stg_order_users(
            spark, sources, warehouse.path, as_of=as_of, cap=2
        )
        return values(staged_df, "object_id")

    assert [stage_users(), stage_users()] == [["a", "b"], ["a", "b", "c"]]


@pytest.mark.parametrize("option", [{"cap": 100}, {"as_of": ts("2024-01-12")}])
def test_non_restrictive_cap_or_as_of_does_not_change_result(
    spark, landing, warehouse, option
):
    landing.user("u1", at="2024-01-01")
    malformed_seq = landing.document("user_docs", "{", at="2024-01-02")
    latest_seq = landing.user("u1", "new login", at="2024-01-05")

    staged_df = staging.stg_order_users(spark, landing.land(), warehouse.path, **option)

    assert rows(staged_df, "update_ts", "source_seq") == [
        (ts("2024-01-01"), latest_seq)
    ]
    quarantined_df = read_quarantine(warehouse, "stg_order_users", {"seq": "bigint"})
    assert values(quarantined_df, "seq") == [malformed_seq]


def test_incremental_load_rewrites_only_affected_daily_partitions(
    landing, warehouse, load
):
    def add_order_activity(day: str, tip: int = 0) -> None:
        landing.order(day, day, at=day)
        landing.delivery(day, day, ordered=day, tip=tip, at=day)
        landing.payment(day, line_item("p1", 100 + tip))

    daily_tables = [STG_ORDER_ORDERS, STG_DELIVERIES, tables.DIM_ORDERS]
    daily_tables += [tables.FACT_DELIVERIES, tables.FACT_PRODUCT_SALES]
    steps = [step for step in ALL_STEPS if step.table in daily_tables]
    landing.basics()
    for day in ("2024-01-10", "2024-01-11", "2024-01-12"):
        add_order_activity(day)
    load(*steps)

    add_order_activity("2024-01-11", tip=5)
    add_order_activity("2024-01-13")
    load(*steps)

    for table in daily_tables:
        assert warehouse.changed_parts(table, since=1) == {"20240111", "20240113"}
        assert warehouse.read(table).count() == 4


def test_full_load_reads_sales_from_staged_events(spark, landing, warehouse):
    landing.basics().order("o1")
    landing.payment("o1", line_item("p1"))
    staging.stg_bonus_events(spark, landing.land(), warehouse.path)

    without_outbox = Extracts(spark, landing.land()).only({BONUS_OUTBOX: F.lit(False)})
    run(PLANS["order_snowflake"], without_outbox, warehouse)

    assert values(warehouse.read(tables.FACT_PRODUCT_SALES), "product_id") == ["p1"]


def test_backlog_reports_one_state_and_all_reasons_per_row(spark, landing):
    landing.basics().order("waiting", user="unknown")
    landing.document("order_docs", "{")
    landing.delivery("d1", "waiting", courier="unknown")
    landing.payment("waiting", line_item("p1"))

    assert rows(load_backlog(spark, landing.land())) == [
        ("dim_orders", "quarantined", "$: not_json", 1),
        ("dim_orders", "queued", "past_cursor", 1),
        ("fact_deliveries", "pending", "unknown_courier", 1),
        ("fact_deliveries", "pending", "unknown_order", 1),
        ("fact_product_sales", "pending", "unknown_order", 1),
    ]


def test_stages_deliveries_from_seven_days_before_run_date(spark, landing):
    midnight = ts("2024-03-15")
    for index, offset in enumerate(map(timedelta, (7.00001, 7, 0.00001, 0))):
        landing.delivery(
            f"d{index}", "o", rate=None, total=0.00001, ordered=str(midnight - offset)
        )

    staged_df = staging.stg_deliveries(spark, landing.land(), run_date=midnight.date())

    records = [json.loads(text) for text in values(staged_df, "delivery_json")]
    assert [(r["delivery_id"], r["rate"], r["sum"]) for r in records] == [
        ("d1", None, 0.00001),
        ("d2", None, 0.00001),
    ]
