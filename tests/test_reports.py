"""Report tests on small datasets, with all expected values calculated by hand."""

from __future__ import annotations

import json
from datetime import date

import pytest

from dishledger.functions.times import OPEN_END_TIMESTAMP
from dishledger.plans.increments import batch_high_water
from dishledger.quality.jobs import check_payloads, payload_schema_drift
from dishledger.reports import bonuses, customers, orders, products
from dishledger.snowflake.jobs import late_dimension_retry
from dishledger.sources.jobs import src_table_snapshot
from dishledger.staging.jobs import lookback_replay
from tests.helpers import rows
from tests.landing import START, mongo_date, line_item, money, oid, ts

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)


@pytest.fixture
def report(spark, landing):
    """Return a function that lands the test data, runs a job and returns its sorted rows."""

    def run_job(job, *columns, **options):
        return rows(job(spark, landing.land(), **options), *columns)

    return run_job


def test_order_reconciliation_applies_first_matching_rule(landing, report):
    landing.basics()
    for order_id in ("both_twice", "differs", "undelivered", "unpaid"):
        landing.order(order_id)
    landing.order("paid_but_miscased", status="closed")
    landing.order("quietly_cancelled", status="CANCELLED")
    for order_id in ("both_twice", "differs", "undelivered", "paid_but_miscased"):
        landing.payment(order_id, line_item("p1", 60), line_item("p2", 40))
    for i, order_id in enumerate(("both_twice", "both_twice", "differs", "unpaid")):
        landing.delivery(f"d{i}", order_id, total=50)

    assert report(orders.order_reconciliation) == [
        ("both_twice", "CLOSED", 100, 100, 2, "ok"),
        ("differs", "CLOSED", 100, 50, 1, "amount_differs"),
        ("paid_but_miscased", "closed", 100, None, 0, "not_closed"),
        ("quietly_cancelled", "CANCELLED", None, None, 0, "ok"),
        ("undelivered", "CLOSED", 100, None, 0, "no_delivery"),
        ("unpaid", "CLOSED", None, 50, 1, "no_payment"),
    ]


def test_cancelled_order_incurs_courier_pay_but_earns_no_fee(landing, report):
    landing.basics().order("closed")
    landing.order("cancelled", "2024-02-15", status="CANCELLED")
    for order_id in ("closed", "cancelled"):
        landing.payment(order_id, line_item("p1", 1000))
        landing.delivery(order_id, order_id, tip=70)

    assert report(orders.platform_margin_rollup) == [
        (0, JAN, "r1", 1, 250, 200, 50),
        (0, FEB, "r1", 1, 0, 200, -200),
        (1, JAN, None, 1, 250, 200, 50),
        (1, FEB, None, 1, 0, 200, -200),
        (2, None, None, 2, 250, 400, -150),
    ]


def test_balance_reconciliation_resets_at_each_reported_balance(landing, report):
    for _ in range(2):
        landing.payment(
            "o1", line_item("p1", paid=3, bonus_grant=10), at="2024-01-02", event_id=1
        )
    first_event_id = landing.balance(1, 50, at="2024-01-02")
    second_event_id = landing.balance(1, 55, at="2024-01-04")
    landing.rank_change(1, 2, award=5, at="2024-01-03")

    assert report(bonuses.bonus_balance_reconciliation) == [
        (first_event_id, 1, 50, 7, 43),
        (second_event_id, 1, 55, 55, 0),
    ]


def test_bonus_liability_carries_forward_through_empty_month(landing, report):
    landing.balance(1, 10, at="2024-01-05")
    landing.balance(1, 30, at="2024-01-31 23:59:59")
    landing.balance(2, -5, at="2024-03-01")

    assert report(bonuses.bonus_liability_monthly) == [
        (JAN, 1, 30, 30),
        (FEB, 1, 30, 0),
        (MAR, 2, 25, -5),
    ]


def test_sales_by_rank_uses_rank_held_before_sale(landing, report):
    landing.rank(2, "Gold", percent=7)
    landing.payment("o1", line_item("p1", 100))
    landing.rank_change(1, 2)
    landing.payment("o2", line_item("p1", 999))
    landing.payment("o2", line_item("p1", 200, paid=20, bonus_grant=14))

    assert report(bonuses.sales_by_rank) == [
        (JAN, None, None, None, 1, 100, 0, 0),
        (JAN, 2, "Gold", 7, 1, 200, 20, 14),
    ]


def test_price_history_and_audit_handle_delisted_then_relisted_product(landing, report):
    landing.user("u1")
    landing.restaurant("r1")
    landing.menu("r1", ("p1", 10), at="2024-01-04")
    landing.menu("r1", ("p1", 10), ("p1", 99), at="2024-01-01")
    landing.menu("r1", ("p1", 10), at="2024-01-02")
    landing.menu("r1", at="2024-01-03")
    for day_of_month, cost in enumerate((20, 16, 20, 26), start=1):
        day = f"2024-01-0{day_of_month}"
        landing.order(day, day)
        landing.payment(day, line_item("p1", cost, quantity=2))

    assert report(
        products.product_price_history, "product_price", "active_from", "active_to"
    ) == [
        (10, ts("2024-01-01"), ts("2024-01-03")),
        (10, ts("2024-01-04"), OPEN_END_TIMESTAMP),
    ]
    assert report(products.sales_price_audit, "order_key", "price_gap", "finding") == [
        ("2024-01-02", -4, "undercharged"),
        ("2024-01-03", None, "not_on_menu"),
        ("2024-01-04", 6, "overcharged"),
    ]


def test_multiple_bonus_accounts_do_not_double_count_customer_orders(landing, report):
    landing.basics().user("u2")
    landing.order("o1")
    landing.order("o2", "2024-02-01", status="CANCELLED")
    for account_id, order_id in enumerate(("o1", "o2")):
        landing.payment(order_id, line_item("p1", 100), line_item("p2", 50))
        landing.account(account_id, "u1")
        landing.balance(account_id, 7, at="2024-02-01")
        landing.balance(account_id, 1000, at="2024-01-01")

    assert report(customers.customer_profile) == [
        ("u1", "U1", 1, ts("2024-01-15 12:00:00"), 150, 2, 14),
        ("u2", "U2", 0, None, 0, 0, 0),
    ]


def test_cohort_retention_counts_months_across_year_boundary(landing, report):
    user_orders = [
        ("a", "2023-12-31"),
        ("b", "2023-12-01"),
        ("a", "2024-02-01"),
        ("a", "2024-02-29"),
    ]
    for i, (user_id, day) in enumerate(user_orders):
        landing.order(f"o{i}", day, user=user_id)
    for status in ("CLOSED", "CANCELLED"):
        landing.order("withdrawn", "2023-11-01", status, user="b")

    assert report(customers.customer_cohort_retention) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5),
    ]


def test_late_arriving_dimension_blocks_subsequent_orders(landing, report):
    landing.basics().user("late", at="2024-01-09")
    for day, user_id in enumerate(("u1", "late", "u1", "never", "u1"), start=2):
        landing.order(f"o{day}", user=user_id, at=f"2024-01-0{day}")

    assert report(late_dimension_retry, "order_key", "ready_at", "loaded_at") == [
        ("o2", ts("2024-01-02"), ts("2024-01-02")),
        ("o3", ts("2024-01-09"), ts("2024-01-09")),
        ("o4", ts("2024-01-04"), ts("2024-01-09")),
        ("o5", None, None),
        ("o6", ts("2024-01-06"), None),
    ]


def test_lookback_window_includes_seventh_day_but_not_eighth(landing, report):
    for delivery_id, refetch_day, tip in (
        ("caught", 22, 5),
        ("repeated", 23, 0),
        ("too_late", 23, 5),
    ):
        landing.delivery(delivery_id, "o", at="2024-01-16")
        landing.delivery(delivery_id, "o", tip=tip, at=f"2024-01-{refetch_day}")
    landing.delivery("same_day", "o", at="2024-01-15 23:00:00")

    assert report(lookback_replay, "delivery_id", "reads_captured", "status") == [
        ("caught", 2, "current"),
        ("repeated", 1, "current"),
        ("same_day", 0, "missed"),
        ("too_late", 1, "stale"),
    ]


def test_high_water_mark_does_not_regress_on_lower_ids(landing, report):
    first_ts = "2024-01-01 10:00:00.5"
    second_ts = "2024-01-03 08:00:00"
    for event_ts, event_id in ((first_ts, 9), (first_ts, 9), (second_ts, 4)):
        landing.event("promo", "{", event_ts, event_id)

    assert report(batch_high_water) == [
        ("bonus_outbox", JAN, 2, 9, ts(first_ts), 2),
        ("bonus_outbox", date(2024, 1, 3), 1, 9, ts(second_ts), 3),
    ]


def test_schema_drift_distinguishes_nulls_types_and_key_case(landing, report):
    for event_id, payload in enumerate(
        ('{"a": 1, "A": null}', '{"a": 2.5}', '{"a": []}', "[]"), 1
    ):
        for _ in range(2):
            landing.event("promo", payload, f"2024-01-0{event_id}", event_id)

    assert report(payload_schema_drift) == [
        ("event:promo", "A", "null", 1, ts("2024-01-01"), ts("2024-01-01")),
        ("event:promo", "a", "array", 1, ts("2024-01-03"), ts("2024-01-03")),
        ("event:promo", "a", "number", 2, ts("2024-01-01"), ts("2024-01-02")),
    ]


def test_payload_with_injected_end_marker_is_invalid_json(landing, report):
    user_doc = {
        "_id": oid("u"),
        "name": "",
        "login": "",
        "update_ts": mongo_date(START),
    }
    valid_json = json.dumps(user_doc)
    landing.document("user_docs", valid_json)
    landing.document("user_docs", valid_json + ',{"end_of_payload":1}] junk')

    assert report(check_payloads, "problem") == [("not_json",)]


def test_rank_snapshot_reflects_renames_and_deletes(landing, report):
    landing.rank(1, "Bronze")
    landing.rank(2, "Silver")
    landing.rank(1, "Copper", at="2024-02-01")

    assert report(src_table_snapshot, "id", "name", table="bonus_ranks") == [
        (1, "Copper")
    ]


def test_bonus_grant_audit_uses_prior_spend_and_point_in_time_rules(landing, report):
    landing.rank(1, "base", 5, at="2024-01-05")
    for rank_id, percent in ((3, 20), (2, 10)):
        landing.rank(rank_id, "tied", percent, at="2024-01-05", threshold=100)
    landing.rank(4, "only", 49.99999, at="2024-02-01", threshold=150)
    landing.payment("o1", at="2024-01-01")
    landing.payment(
        "o1",
        line_item("p1", 90, paid=10, bonus_grant=5),
        line_item("p1", 20),
        at="2024-01-02",
    )
    landing.payment("o1", line_item("p1", 9000), at="2024-01-03")
    landing.payment("o2", line_item("p1", 50, bonus_grant=2), at="2024-01-31 23:59:59")
    landing.payment("o3", line_item("p1", 0.00001), at="2024-02-01")
    landing.payment("o4", line_item("p1", 70, bonus_grant=1), user=2, at="2024-02-01")
    landing.payment("o5", line_item("p1", -0.0001), user=3, at="2024-01-06")

    assert report(bonuses.bonus_grant_audit) == [
        ("o1", 1, 100, 5, 0, 1, 5, 0),
        ("o2", 1, 50, 2, 100, 2, 5, -3),
        ("o3", 1, money("0.00001"), 0, 150, 4, 0, 0),
        ("o4", 2, 70, 1, 0, None, None, None),
        ("o5", 3, money("-0.0001"), 0, 0, 1, money("-0.00001"), money("0.00001")),
    ]
