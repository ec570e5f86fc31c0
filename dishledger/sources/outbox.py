"""The bonus system's event log. Extraction is at-least-once, so it may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.kinds import (
    BIGINT,
    INT,
    MONEY,
    PLAIN_TIMESTAMP,
    TEXT,
    PayloadSchema,
    array_of,
    get_column_types,
)
from dishledger.operators.decode import validate_payloads, decode_well_formed
from dishledger.operators.dedupe import first_per_key
from dishledger.sources.extracts import BONUS_OUTBOX
from dishledger.storage.quarantine import keep_original

PAYMENT = "bonus_transaction"
RANK = "user_rank"
BALANCE = "user_balance"

PAYMENT_LINE: PayloadSchema = {
    "product_id": TEXT,
    "product_name": TEXT,
    "price": MONEY,
    "quantity": INT,
    "product_cost": MONEY,
    "bonus_payment": MONEY,
    "bonus_grant": MONEY,
}

PAYLOADS: dict[str, PayloadSchema] = {
    PAYMENT: {
        "user_id": BIGINT,
        "order_id": TEXT,
        "order_date": PLAIN_TIMESTAMP,
        "product_payments": array_of(PAYMENT_LINE),
    },
    RANK: {
        "user_id": BIGINT,
        "rank_id": BIGINT,
        "rank_name": TEXT,
        "rank_award": MONEY,
    },
    BALANCE: {"user_id": BIGINT, "balance": MONEY},
}

# Ids start at 0, so this cursor precedes every event.
INITIAL_CURSOR = -1


def get_events_after(
    outbox: DataFrame, cursor: int, event_type: str | None = None
) -> DataFrame:
    """Return distinct raw events with an id above ``cursor``, optionally filtered by type."""
    events = outbox.filter(BONUS_OUTBOX.past(cursor))
    if event_type is not None:
        events = events.filter(F.col("event_type") == event_type)
    return events.distinct()


def columns(event_type: str) -> dict[str, str]:
    """Return the column names and types of a parsed event, for use in table definitions."""
    return {"event_id": "bigint", "event_ts": "timestamp_ntz"} | get_column_types(
        PAYLOADS[event_type]
    )


def _filter_by_event_type(outbox: DataFrame, event_type: str) -> DataFrame:
    events = outbox.filter(F.col("event_type") == event_type)
    return events.selectExpr("id as event_id", "event_ts", "event_value")


def parse_events(outbox: DataFrame, event_type: str) -> DataFrame:
    """Parse the payloads of valid events of one type into columns and deduplicate by event id.

    Deduplication runs after parsing, so only the columns that a job uses are shuffled.
    """
    parsed = decode_well_formed(
        _filter_by_event_type(outbox, event_type), "event_value", PAYLOADS[event_type]
    )
    return parsed.dropDuplicates(["event_id"])


def screen_events(outbox: DataFrame, event_type: str, sift: bool = False) -> DataFrame:
    """Like ``parse_events``, but keep malformed events along with their rejection reasons.

    If ``sift`` is true, deduplication runs before parsing and unique events skip the shuffle.
    """
    raw_events = _filter_by_event_type(outbox, event_type)
    if sift:
        raw_events = first_per_key(raw_events, ["event_id"], (), sift)
    validated = validate_payloads(raw_events, "event_value", PAYLOADS[event_type])
    validated = keep_original(validated, F.col("event_value")).drop("event_value")
    return validated if sift else validated.dropDuplicates(["event_id"])


def explode_payment_lines(payments: DataFrame) -> DataFrame:
    """Explode parsed payments into one row per line item, keeping the payment-level columns."""
    lines = payments.selectExpr("*", "posexplode(product_payments) as (position, line)")
    return lines.selectExpr("* except (product_payments, line)", "line.*")


def sum_payment_lines(field: str) -> Column:
    """Return the exact sum of ``field`` over a parsed payment's line items, or 0 if it has none."""
    sum_type = "decimal(30,5)"
    merge_expr = f"(total, line) -> cast(total + line.`{field}` as {sum_type})"
    return F.expr(f"aggregate(product_payments, cast(0 as {sum_type}), {merge_expr})")
