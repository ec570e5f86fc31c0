"""Test the JSON decoder against a pure Python reference implementation.

The payloads are synthetic, and most of them are deliberately corrupted.
"""

from __future__ import annotations

import copy
import json
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import Any

import pytest

from dishledger.functions import kinds
from dishledger.functions.kinds import FieldType, PayloadSchema
from dishledger.operators.decode import validate_payloads
from dishledger.sources import documents, outbox
from tests.helpers import create_df
from tests.landing import line_item, oid

TIME = {"$date": "2024-03-10T02:30:00.120Z"}
SAMPLES = {
    "user": (
        documents.USER,
        {"_id": oid("u"), "name": "Жё 'Ann'", "login": "a", "update_ts": TIME},
    ),
    "order": (
        documents.ORDER,
        {
            "_id": oid("o"),
            "date": TIME,
            "final_status": "CLOSED",
            "restaurant": {"id": oid("r"), "note": 1},
            "user": {"id": oid("u")},
            "extra": [{"final_status": 7}],
            "update_ts": TIME,
        },
    ),
    "menu": (
        documents.RESTAURANT,
        {
            "_id": oid("r"),
            "name": 5,
            "menu": [
                {"_id": oid(f"p{n}"), "name": "Soup", "price": 10.5} for n in range(2)
            ],
            "update_ts": TIME,
        },
    ),
    "payment": (
        outbox.PAYLOADS[outbox.PAYMENT],
        {
            "product_payments": [line_item("p1"), line_item('p2 "price": "')],
            "user_id": 7,
            "order_id": "o",
            "order_date": "2024-03-10 02:30:00",
        },
    ),
    "rank": (
        outbox.PAYLOADS[outbox.RANK],
        {"user_id": 7, "rank_id": 2, "rank_name": "Gold", "rank_award": 12.5},
    ),
}

REPLACEMENTS = [
    *(
        "null",
        "true",
        "0",
        "-3",
        "5.0",
        "1e2",
        "1.000005",
        "-0.000004999",
        "2147483648",
    ),
    *("9223372036854775808", "99999999999999.999995", "12345678901234.12345", "1e400"),
    *('""', '"5"', '"1,5"', '"NaN"', '"\\u0416\\ud83d\\ude00"'),
    *("[]", "{}", "[1]", "[null]", "[[]]"),
    *('{"$oid": "x"}', '{"$oid": 5}', '[{"$oid": "x"}]', '"{\\"$oid\\": \\"x\\"}"'),
    *(
        '"2024-02-30T00:00:00Z"',
        '"2024-02-29T23:59:59.9999999Z"',
        '"2024-01-01T24:00:00Z"',
    ),
    *(
        '"2024-01-01T00:00:00"',
        '"2024-01-01T00:00:00+03:00"',
        '"2024-01-01T00:00:00Z\\n"',
    ),
    *(
        '"2023-02-29 00:00:00"',
        '"2024-01-01 00:00:00.5"',
        '"1969-12-31 23:59:59"',
        '"2024-01-01"',
    ),
    *("NaN", "'x'", "01", '"bad\\q"', '"raw\ttab"', "[1,]", "nope"),
]


def _iter_paths(value: Any, path: tuple = ()) -> Iterator[tuple]:
    children = value.items() if isinstance(value, dict) else enumerate(value)
    for key, child in children:
        yield (*path, key)
        if isinstance(child, dict | list):
            yield from _iter_paths(child, (*path, key))


def _generate_mutations(sample: dict) -> Iterator[str]:
    text = json.dumps(sample)
    yield from (
        text,
        f" \n{text}\t",
        json.dumps(sample, indent=1, separators=(" ,", " : ")),
    )
    yield from (text + " x", text + text, f"{text},{text}", f"[{text}]", text + "]")
    yield from ("", "null", "7")
    yield from (text[:length] for length in range(1, len(text), 3))
    yield text[:-1] + "," + text[1:]
    for *parent_keys, key in _iter_paths(sample):
        mutated = parent = copy.deepcopy(sample)
        for parent_key in parent_keys:
            parent = parent[parent_key]
        parent[key] = "HOLE"
        template = json.dumps(mutated)
        yield from (
            template.replace('"HOLE"', replacement) for replacement in REPLACEMENTS
        )
        if isinstance(key, str):
            escaped = template.replace(f'"{key}":', f'"\\u{ord(key[0]):04X}{key[1:]}":')
            yield from (
                escaped.replace('"HOLE"', replacement) for replacement in ("5", '"5"')
            )
            yield text.replace(f'"{key}":', f'"{key.upper()}":')
        del parent[key]
        yield json.dumps(mutated)


def _parse_json(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None


def _parse_timestamp(text: Any, pattern: str) -> datetime | None:
    if (
        not isinstance(text, str)
        or not re.fullmatch(pattern, text)
        or text[11:13] == "24"
    ):
        return None
    try:
        return datetime.fromisoformat(text.removesuffix("Z"))
    except ValueError:
        return None


def _decode_value(value: Any, field_type: FieldType) -> Any:
    if field_type is kinds.TEXT:
        return value if isinstance(value, str) else None
    if field_type is kinds.BIGINT or field_type is kinds.INT:
        limit = 2**63 if field_type is kinds.BIGINT else 2**31
        return value if type(value) is int and -limit <= value < limit else None
    if field_type is kinds.MONEY:
        if type(value) not in (int, Decimal) or abs(value) >= Decimal(
            "99999999999999.999995"
        ):
            return None
        return Decimal(value).quantize(Decimal("0.00001"), ROUND_HALF_UP)
    if field_type is kinds.PLAIN_TIMESTAMP:
        return _parse_timestamp(value, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    if not field_type.fields:
        return _parse_timestamp(value, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z")
    if field_type.shape.startswith("array"):
        if not isinstance(value, list):
            return None
        items = [_decode_fields(item, field_type.fields) for item in value]
        return None if any(None in item.values() for item in items) else items
    (inner_value,) = _decode_fields(value, field_type.fields).values()
    return inner_value


def _decode_fields(value: Any, payload: PayloadSchema) -> dict:
    fields = value if isinstance(value, dict) else {}
    return {
        name: _decode_value(fields.get(name), field_type)
        for name, field_type in payload.items()
    }


def _reference_decode(text: str, payload: PayloadSchema) -> dict | list[str]:
    parsed = _parse_json(text)
    if not isinstance(parsed, dict):
        return ["$: not_json"]
    decoded = _decode_fields(parsed, payload)
    reasons = [
        f"{name}: {'missing' if parsed.get(name) is None else 'invalid'}"
        for name, value in decoded.items()
        if value is None
    ]
    return reasons or decoded


@pytest.mark.parametrize("name", SAMPLES)
def test_decoder_matches_python_reference_on_mutated_payloads(spark, name):
    schema, sample = SAMPLES[name]
    raw_df = create_df(
        spark, "text string", [(text,) for text in _generate_mutations(sample)]
    )

    validated = (
        validate_payloads(raw_df.repartition(2), "text", schema).toArrow().to_pylist()
    )

    results = {
        row["text"]: row["reasons"] or {f: row[f] for f in schema} for row in validated
    }
    mismatches = {
        text: actual
        for text, actual in results.items()
        if actual != _reference_decode(text, schema)
    }
    assert not mismatches
    assert any(isinstance(actual, dict) for actual in results.values())


def test_payloads_with_duplicate_keys_are_fully_decoded_or_rejected(spark):
    schema, sample = SAMPLES["menu"]
    valid_fields = json.dumps(sample)[1:-1]
    duplicates = [
        f'"{name}": {value}' for name in schema for value in (*REPLACEMENTS, "[1, {}]")
    ]
    texts = [
        (f"{{{a}, {b}}}",)
        for field in duplicates
        for a, b in ((field, valid_fields), (valid_fields, field))
    ]

    validated = validate_payloads(
        create_df(spark, "text string", texts), "text", schema
    ).collect()

    assert all(
        row.reasons or None not in [row[name] for name in schema] for row in validated
    )
