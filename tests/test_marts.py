"""Tests for mart restatement and payout calculations, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from dishledger.marts import jobs
from dishledger.marts.refresh import publish, restate_from
from dishledger.marts.tables import (
    COURIER_LEDGER,
    COURIER_PAYOUTS,
    DAILY_SETTLEMENT,
    mart_quarantine_table,
)
from dishledger.operators.checks import ValidationError
from dishledger.quality.jobs import check_mart_rows
from tests.helpers import list_metadata_files, create_df, rows, values
from tests.landing import line_item, money, ts

DELIVERY_SCHEMA = (
    "courier_id string, courier_active_from timestamp_ntz, order_key string, "
    "order_ts timestamp_ntz, rate smallint, order_sum decimal(14,5), tip_sum decimal(14,5)"
)
DAY = ts("2024-01-15")

# (ratings, order sums, fee, documented order pay, legacy order pay). Tips total 100 per courier.
PAY_CASES = {
    "a": ([3], [500], 125, 100, 100),
    "b": ([3, 4], [1000, 3000], 1000, 250, 200),
    "c": ([4, 4], [1000, 3000], 1000, 360, 280),
    "d": ([4, 5], [1000, 3000], 1000, 415, 320),
    "e": ([4] + [5] * 8, [1000] * 9, 2250, 1575, 720),
    "f": ([4] + [5] * 9, [1000] * 10, 2500, 2000, 1000),
}


@pytest.fixture
def deliveries(spark):
    data = [
        (
            courier,
            DAY,
            f"{courier}{n}",
            DAY,
            rating,
            money(total),
            money(0 if n else 100),
        )
        for courier, (ratings, totals, *_) in PAY_CASES.items()
        for n, (rating, total) in enumerate(zip(ratings, totals, strict=True))
    ]
    return create_df(spark, DELIVERY_SCHEMA, data)


def test_ledgers_handle_courier_rename_and_delivery_across_month_boundary(
    spark, landing
):
    landing.basics()
    landing.order("o1", "2024-01-31 23:50:00")
    landing.order("o2", "2024-01-20 10:00:00")
    landing.delivery("d2", "o2", at="2024-01-21")
    landing.courier("c1", "Ada Lane", at="2024-01-25")
    landing.delivery("d1", "o1", delivered="2024-02-01 00:20:00", at="2024-02-02")
    sources = landing.land()
    columns = ("courier_name", "settlement_month", "orders_count")

    assert rows(jobs.courier_ledger(spark, sources), *columns) == [("Ada Lane", 1, 2)]
    assert rows(jobs.courier_ledger_as_coded(spark, sources), *columns) == [
        ("Ada Lane", 1, 1)
    ]


def test_daily_and_monthly_settlement_totals(spark, landing):
    landing.basics()
    landing.order("meal", "2024-05-01 12:00:00")
    landing.payment(
        "meal",
        line_item("p1", 600, 2, 50, bonus_grant=5),
        line_item("p2", 400, bonus_grant=4),
    )
    landing.order("cancelled", "2024-05-01 13:00:00", status="CANCELLED")
    landing.payment("cancelled", line_item("p1", 900))
    landing.order("crumb", "2024-05-02 12:00:00")
    landing.payment("crumb", line_item("p3", 0.10))
    landing.order("on_bonuses", "2024-05-03 12:00:00")
    landing.payment("on_bonuses", line_item("p3", 100, paid=80))
    sources = landing.land()
    metric_columns = list(DAILY_SETTLEMENT.columns)[4:]

    assert rows(jobs.restaurant_settlement_daily(spark, sources), *metric_columns) == [
        (1, Decimal("0.10"), 0, 0, Decimal("0.03"), Decimal("0.08")),
        (3, 1000, 50, 9, 250, 700),
    ]
    assert rows(
        jobs.restaurant_settlement_monthly(spark, sources), *metric_columns, "pay_by"
    ) == [
        (
            3,
            Decimal("1100.10"),
            130,
            9,
            Decimal("275.03"),
            Decimal("695.08"),
            date(2024, 6, 14),
        )
    ]
    assert rows(check_mart_rows(spark, sources), "rule", "reward_sum") == [
        ("negative_reward", -5)
    ]


def test_invalid_row_is_quarantined_or_fails_strict_refresh(spark, landing, warehouse):
    landing.basics().order("o1")
    landing.delivery("d1", "o1")
    published = rows(
        jobs.courier_ledger(spark, landing.land(), warehouse.path, strict=True)
    )
    landing.order("ancient", "2022-12-31 12:00:00")
    landing.delivery("d2", "ancient")
    landing.delivery("d1", "o1", tip=100)
    sources = landing.land()

    with pytest.raises(ValidationError, match="year_range"):
        jobs.courier_ledger(spark, sources, warehouse.path, strict=True)
    assert rows(warehouse.read(COURIER_LEDGER)) == published

    assert values(
        jobs.courier_ledger(spark, sources, warehouse.path), "courier_tips_sum"
    ) == [100]
    assert values(
        warehouse.read(mart_quarantine_table(COURIER_LEDGER)), "settlement_year"
    ) == [2022]


def test_january_payout_runs_pay_december_exactly_once(spark, landing, warehouse):
    landing.basics()
    for index, order_ts in enumerate(
        ("2023-11-30 23:59:59", "2023-12-31 23:59:59", "2024-01-01")
    ):
        landing.order(f"o{index}", order_ts)
        landing.delivery(f"d{index}", f"o{index}")
    sources = landing.land()

    for run_date in (date(2024, 1, 1), date(2024, 1, 31)):
        jobs.courier_payout_run(spark, sources, warehouse.path, run_date)

    payouts = rows(warehouse.read(COURIER_PAYOUTS))
    assert payouts == [("c1", "Ada", 2023, 12, date(2024, 1, 10), 1, 200)]


def test_mid_month_restatement_preserves_closed_days_and_deletes_stale_rows(
    spark, warehouse
):
    def create_mart_df(*daily_totals: tuple[str, int]):
        data = [
            ("r", DAY, "R", ts(day).date(), 1, *[money(total)] * 5)
            for day, total in daily_totals
        ]
        return create_df(spark, DAILY_SETTLEMENT.schema, data)

    days = ("2024-01-31", "2024-02-14", "2024-02-15", "2024-03-01")
    publish(warehouse, DAILY_SETTLEMENT, create_mart_df(*[(day, 1) for day in days]))
    january_listing = warehouse.listing(DAILY_SETTLEMENT)["202401"]

    recomputed_df = create_mart_df(*[(day, 2) for day in days[:3]])
    restate_from(warehouse, DAILY_SETTLEMENT, recomputed_df, date(2024, 2, 15))

    restated = rows(
        warehouse.read(DAILY_SETTLEMENT), "settlement_date", "orders_total_sum"
    )
    assert [total for _, total in restated] == [1, 1, 2]
    assert warehouse.listing(DAILY_SETTLEMENT)["202401"] == january_listing


def test_mart_refresh_reports_row_actions_and_is_idempotent(spark, landing, warehouse):
    landing.basics().order("o1")
    for courier in ("same", "tipped", "left", "new"):
        landing.courier(courier)
    for courier in ("same", "tipped", "left"):
        landing.delivery(courier, "o1", courier)
    landing.delivery("tipped", "o1", "tipped", tip=100, at="2024-03-10")
    landing.delivery("left", "o1", "new", at="2024-03-10")

    refreshed_df = jobs.mart_refresh(spark, landing.land(), warehouse.path)
    metadata_before_rerun = list_metadata_files(warehouse.path)
    jobs.mart_refresh(spark, landing.land(), warehouse.path)

    assert rows(refreshed_df, "courier_id", "courier_reward_sum", "action") == [
        ("left", 200, "stale"),
        ("new", 200, "inserted"),
        ("same", 200, "unchanged"),
        ("tipped", 295, "updated"),
    ]
    assert list_metadata_files(warehouse.path) == metadata_before_rerun


@pytest.mark.parametrize(
    "job", [jobs.settlement_period_replace, jobs.restaurant_settlement_daily]
)
def test_late_correction_does_not_modify_closed_periods(spark, landing, warehouse, job):
    landing.basics().order("closed", "2024-01-15")
    landing.order("open", "2024-03-05")
    totals, january_listings = [], []
    for cost in (100, 555):
        landing.payment("closed", line_item("p1", cost), at="2024-03-09")
        landing.payment("open", line_item("p1", cost), at="2024-03-09")
        mart_df = job(
            spark, landing.land(), warehouse.path, first_open=date(2024, 3, 1)
        )
        totals.append(
            [total for _, total in rows(mart_df, "settlement_date", "orders_total_sum")]
        )
        january_listings.append(warehouse.listing(DAILY_SETTLEMENT)["202401"])

    assert totals == [[100, 100], [100, 555]]
    assert january_listings[0] == january_listings[1]
