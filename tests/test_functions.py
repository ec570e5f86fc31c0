"""Tests for the time, money and JSON column expressions. The JSON inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from dishledger.functions import json_text, money, times
from tests.helpers import create_df, rows
from tests.landing import ts


def evaluate(spark, sql_type, inputs, *expressions) -> list:
    input_df = create_df(spark, f"n int, x {sql_type}", enumerate(inputs))
    results = rows(input_df.select("n", *expressions))
    return [result[1] if len(expressions) == 1 else result[1:] for result in results]


def test_truncate_to_seconds_never_rounds_up_or_shifts(spark):
    texts = (
        "2024-03-10 02:30:00.999999",
        "1969-12-31 23:59:59.5",
        "9999-12-31 23:59:59.1",
    )
    inputs = [ts(text) for text in texts]

    truncated = evaluate(spark, "timestamp_ntz", inputs, times.truncate_to_seconds("x"))

    assert truncated == [value.replace(microsecond=0) for value in inputs]


def test_seconds_between_ignores_daylight_saving(spark):
    elapsed = times.seconds_between(times.timestamp_literal(date(2024, 3, 10)), "x")

    assert evaluate(
        spark, "timestamp_ntz", [ts("2024-03-10 04:00:00.25")], elapsed
    ) == [14400.25]


def test_nth_working_day_matches_brute_force(spark):
    start_dates = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(7)]
    counts = range(1, 13)

    actual = evaluate(
        spark,
        "date",
        start_dates,
        *[times.nth_working_day(F.col("x"), n) for n in counts],
    )

    for start, days in zip(start_dates, actual, strict=True):
        calendar_days = (start + timedelta(days=offset) for offset in range(30))
        assert (
            list(days)
            == [day for day in calendar_days if day.weekday() < 5][: len(counts)]
        )


def test_fee_on_max_precision_total_is_rounded_once(spark):
    # 25% of 0.01998 is 0.004995. Rounding to five decimal places first would turn it into 0.01.
    totals = [Decimal("0.01998"), Decimal("0.02"), Decimal("-0.02"), Decimal(10**13)]

    fees = evaluate(
        spark,
        money.TOTAL_TYPE,
        totals,
        money.round_payable(money.platform_fee(F.col("x"))),
    )

    assert fees == [0, Decimal("0.01"), Decimal("-0.01"), 25 * 10**11]


def test_is_object_accepts_only_single_well_formed_json_object(spark):
    texts = [
        ' {"a": 1, "a": 2} ',
        "{}",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "[]",
        "{'a': 1}",
        "",
        None,
    ]

    assert (
        evaluate(spark, "string", texts, json_text.is_object("x"))
        == [True] * 2 + [False] * 7
    )


def test_unwrap_extended_json_handles_nesting_and_preserves_other_values(spark):
    unchanged = {
        "impossible": {"$date": "2023-02-29T00:00:00Z"},
        "zoned": {"$date": "2024-01-01T00:00:00+03:00"},
        "numeric": {"$oid": 5},
        "more_keys": {"$oid": "a", "b": None},
        "quoted": '{"$oid": "text"}',
        "long": 12345678901234567890123456789012345678901234567890,
    }
    wrapped = [
        [{"$oid": 'a"\\' * 20_000}],
        {"at": {"$date": "2024-02-29T23:59:59.999Z"}},
    ]
    unwrapped = [['a"\\' * 20_000], {"at": "2024-02-29 23:59:59"}]
    texts = [
        json.dumps(unchanged | {"deep": wrapped}, indent=2),
        '{"id": {"\\u0024oid": "x"}}',
    ]
    unwrap_expr = json_text.unwrap_extended_json(F.col("x"))
    counts = json_text.count_wrapped_ids(F.col("x")), json_text.count_wrapped_dates(
        F.col("x")
    )

    nested, escaped = evaluate(
        spark,
        "string",
        texts,
        unwrap_expr,
        json_text.unwrap_extended_json(unwrap_expr),
        *counts,
    )

    assert json.loads(nested[0]) == unchanged | {"deep": unwrapped}
    assert nested[1:] == (nested[0], 1, 1)
    assert (json.loads(escaped[0]), escaped[2]) == ({"id": "x"}, 1)


def test_count_wrapped_dates_counts_only_valid_calendar_dates(spark):
    candidates = [
        (y, m, d)
        for y in (1900, 2000, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    texts = [f'{{"$date": "{y}-{m:02}-{d:02}T00:00:00Z"}}' for y, m, d in candidates]

    counts = evaluate(spark, "string", texts, json_text.count_wrapped_dates(F.col("x")))

    valid_dates = [
        date(*candidate)
        for candidate, count in zip(candidates, counts, strict=True)
        if count
    ]
    assert len(valid_dates) == 365 + 366 + 365 + 366


def test_canonical_json_sorts_keys_recursively_by_code_point(spark):
    record = {
        "😀": 1,
        "～": [{"b": None, "a": True}],
        "￿1": "￿0",
        "Z": "O'Нил \\ \"",
        "n": 100,
    }
    reversed_json = json.dumps(dict(reversed(record.items())))
    equivalent_inputs = [json.dumps(record), reversed_json.replace("100", "1e2")]

    actual = evaluate(
        spark,
        "string",
        equivalent_inputs,
        json_text.to_canonical_json(F.parse_json("x")),
    )

    assert (
        actual
        == [json.dumps(record, sort_keys=True, ensure_ascii=False, separators=",:")] * 2
    )
