"""Table definitions for the marts, statements and wide tables. All are partitioned by month."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from dishledger.functions.money import (
    AMOUNT_TYPE,
    FEED_AMOUNT_TYPE,
    PAYABLE_TYPE,
    PAYABLE_LIMIT,
    WIDE_PAYABLE_TYPE,
)
from dishledger.operators.checks import REASONS
from dishledger.table import Rule, Table, not_negative

_SETTLEMENT_MONTH_EXPR = "make_date(settlement_year, settlement_month, 1)"

_COURIER_MONTH_COLUMNS = {
    "courier_id": "string",
    "courier_name": "string",
    "settlement_year": "int",
    "settlement_month": "int",
}
_COURIER_METRIC_COLUMNS = {
    "orders_count": "bigint",
    "orders_total_sum": PAYABLE_TYPE,
    "rate_avg": "decimal(14,5)",
    "order_processing_fee": PAYABLE_TYPE,
    "courier_order_sum": PAYABLE_TYPE,
    "courier_tips_sum": PAYABLE_TYPE,
    "courier_reward_sum": PAYABLE_TYPE,
}
_RESTAURANT_SALES_COLUMNS = {
    "orders_count": "bigint",
    "orders_total_sum": PAYABLE_TYPE,
    "orders_bonus_payment_sum": PAYABLE_TYPE,
    "orders_bonus_granted_sum": PAYABLE_TYPE,
    "order_processing_fee": PAYABLE_TYPE,
}

OVERFLOW = "overflow"


def _build_overflow_rules(columns: Mapping[str, str]) -> tuple[Rule, ...]:
    amount_columns = [
        name for name, sql_type in columns.items() if sql_type == PAYABLE_TYPE
    ]
    return tuple(
        Rule(name, f"abs({name}) < {PAYABLE_LIMIT}", OVERFLOW)
        for name in amount_columns
    )


_SALES_OVERFLOW_RULES = _build_overflow_rules(
    _RESTAURANT_SALES_COLUMNS | {"restaurant_reward_sum": PAYABLE_TYPE}
)

COURIER_LEDGER = Table(
    "courier_ledger",
    _COURIER_MONTH_COLUMNS | _COURIER_METRIC_COLUMNS,
    key=("courier_id", "settlement_year", "settlement_month"),
    rules=(
        Rule("settlement_year", "settlement_year between 2023 and 2499", "year_range"),
        Rule("settlement_month", "settlement_month between 1 and 12"),
        *not_negative(*_COURIER_METRIC_COLUMNS),
        *_build_overflow_rules(_COURIER_METRIC_COLUMNS),
    ),
    month_of=_SETTLEMENT_MONTH_EXPR,
)

LEGACY_LEDGER = replace(COURIER_LEDGER, name="courier_ledger_as_coded")

COURIER_PAYOUTS = Table(
    "courier_payouts",
    _COURIER_MONTH_COLUMNS
    | {
        "payout_date": "date",
        "orders_count": "bigint",
        "courier_reward_sum": PAYABLE_TYPE,
    },
    key=COURIER_LEDGER.key,
    month_of=_SETTLEMENT_MONTH_EXPR,
)

DAILY_SETTLEMENT = Table(
    "restaurant_settlement_daily",
    {
        "restaurant_id": "string",
        "restaurant_active_from": "timestamp_ntz",
        "restaurant_name": "string",
        "settlement_date": "date",
        **_RESTAURANT_SALES_COLUMNS,
        "restaurant_reward_sum": PAYABLE_TYPE,
    },
    key=("restaurant_id", "restaurant_active_from", "settlement_date"),
    rules=(
        Rule(
            "settlement_date",
            "settlement_date > date'2022-01-01' and settlement_date < date'2050-01-01'",
            "date_range",
        ),
        Rule("restaurant_reward_sum", "restaurant_reward_sum >= 0", "negative_reward"),
        *not_negative(*_RESTAURANT_SALES_COLUMNS),
        *_SALES_OVERFLOW_RULES,
    ),
    month_of="settlement_date",
)

MONTHLY_SETTLEMENT = Table(
    "restaurant_settlement_monthly",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        **_RESTAURANT_SALES_COLUMNS,
        "restaurant_reward_sum": PAYABLE_TYPE,
        "pay_by": "date",
    },
    key=("restaurant_id", "settlement_year", "settlement_month"),
    rules=(*not_negative(*_RESTAURANT_SALES_COLUMNS), *_SALES_OVERFLOW_RULES),
    month_of=_SETTLEMENT_MONTH_EXPR,
)

WIDE_SALES = Table(
    "wide_sales",
    {
        "order_key": "string",
        "product_id": "string",
        "order_status": "string",
        "order_date": "date",
        "user_id": "string",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "product_name": "string",
        "count": "int",
        "total_sum": AMOUNT_TYPE,
        "bonus_payment": AMOUNT_TYPE,
        "bonus_grant": AMOUNT_TYPE,
        "restaurant_active_from": "timestamp_ntz",
    },
    key=("order_key", "product_id"),
    month_of="order_date",
)

WIDE_DELIVERIES = Table(
    "wide_deliveries",
    {
        "delivery_id": "string",
        "order_key": "string",
        "courier_id": "string",
        "courier_name": "string",
        "order_ts": "timestamp_ntz",
        "delivery_ts": "timestamp_ntz",
        "rate": "smallint",
        "order_sum": FEED_AMOUNT_TYPE,
        "tip_sum": FEED_AMOUNT_TYPE,
        "pay_share": "decimal(3,2)",
        "delivery_pay": "decimal(18,7)",
        "courier_active_from": "timestamp_ntz",
    },
    key=("delivery_id",),
    month_of="order_ts",
)


def widen_amount_columns(mart: Table) -> Table:
    """Return the mart definition with amount types wide enough to hold unvalidated values."""
    columns = {
        name: WIDE_PAYABLE_TYPE if sql_type == PAYABLE_TYPE else sql_type
        for name, sql_type in mart.columns.items()
    }
    return replace(mart, columns=columns)


def mart_quarantine_table(mart: Table, job_name: str | None = None) -> Table:
    """Define the quarantine table holding a mart's full rejected rows and their rejection reasons.

    A job that uses the mart without publishing it passes ``job_name`` to get its own table.
    """
    return replace(
        mart,
        name=f"quarantine/{job_name or mart.name}",
        columns={**widen_amount_columns(mart).columns, REASONS: "array<string>"},
        optional=tuple(mart.columns),
        rules=(),
    )
