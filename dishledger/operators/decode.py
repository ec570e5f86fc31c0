"""Parse a column of JSON payloads into typed columns and report errors for malformed payloads.

``from_json`` is more than twice as fast as traversing a variant, but it coerces between strings
and numbers and ignores trailing content after the first value. This module rejects both cases.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import parse_object_fields
from dishledger.functions.kinds import (
    INT,
    PayloadSchema,
    iter_nested_fields,
    get_parse_schema,
)
from dishledger.operators.checks import REASONS, reject_where
from dishledger.operators.frames import evaluate_once

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Randomly generated per process so that a payload cannot spoof the end sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def _build_json_key_pattern(name: str) -> str:
    return "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)


def _mask_mistyped_fields(json_column: str, payload: PayloadSchema) -> str:
    """Build SQL that blanks the key of each field whose value is incorrectly quoted or unquoted.

    Fields are matched by name, so a payload must not use one name for both string and money fields.
    """

    def build_mask_sql(key_pattern: Callable[[str], str]) -> str:
        invalid_value_start = {True: '[^"]', False: '"'}
        mistyped_patterns = {
            rf'{key_pattern(name)}(?="\s*+:\s*+{invalid_value_start[field_type.quoted]})'
            for name, field_type in iter_nested_fields(payload)
            if field_type.quoted is not None
        }
        return f"""regexp_replace(`{json_column}`, r'"(?:{"|".join(sorted(mistyped_patterns))})', '"')"""

    has_ascii_escapes = rf"`{json_column}` rlike r'\\u00[2-7]'"
    return f"if({has_ascii_escapes}, {build_mask_sql(_build_json_key_pattern)}, {build_mask_sql(re.escape)})"


def _parsed(framed_column: str, payload: PayloadSchema) -> str:
    return f"from_json({framed_column}, 'array<{get_parse_schema(payload | {_END_SENTINEL: INT})}>', {_STRICT_JSON_OPTIONS})"


def _decode(df: DataFrame, json_column: str, payload: PayloadSchema) -> DataFrame:
    # Detect trailing content by wrapping the JSON in an array whose next element must be the sentinel.
    framed_sql = f"""concat('[', {_mask_mistyped_fields(json_column, payload)}, ',{{"{_END_SENTINEL}":1}}]')"""
    parsed_df = df.selectExpr(
        "*", f"{framed_sql} as _framed", f"{_parsed('_framed', payload)} _parsed"
    )
    payload_struct = F.expr(
        f"if(get(_parsed, 1).{_END_SENTINEL} = 1, get(_parsed, 0), null) as _whole"
    )
    fields = [
        F.expr(f"{field_type.read(f'_whole.`{name}`')} as `{name}`")
        for name, field_type in payload.items()
    ]
    return evaluate_once(
        parsed_df.select(*df.columns, "_framed", payload_struct), *fields
    ).drop("_whole")


def decode(df: DataFrame, json_column: str, payload: PayloadSchema) -> DataFrame:
    """Add one column per payload field. All are non-null if and only if the payload is well-formed."""
    return _decode(df, json_column, payload).drop("_framed")


def is_well_formed(payload: PayloadSchema) -> Column:
    """Return a predicate for decoded rows in which every payload field is non-null."""
    return F.expr(" and ".join(f"`{name}` is not null" for name in payload))


def decode_well_formed(
    df: DataFrame, json_column: str, payload: PayloadSchema
) -> DataFrame:
    """Decode the payloads, keep the well-formed rows and drop the raw JSON column."""
    return (
        decode(df, json_column, payload)
        .filter(is_well_formed(payload))
        .drop(json_column)
    )


def validate_payloads(
    df: DataFrame, json_column: str, payload: PayloadSchema
) -> DataFrame:
    """Decode the payloads and add ``reasons``: ``$: not_json``, or one entry per invalid field.

    ``<field>: missing`` means absent or null, and ``<field>: invalid`` covers all other errors. One
    bad field can affect parsing of the others, so malformed rows are reparsed field by field.
    """

    def build_field_error_sql(name: str) -> str:
        field_type = payload[name]
        field_sql = field_type.read(
            f"get({_parsed('_framed', {name: field_type})}, 0).`{name}`"
        )
        return f"""case when is_variant_null(_sent['{name}']) or _sent['{name}'] is null
                             then '{name}: missing'
                        when {field_sql} is null then '{name}: invalid' end"""

    field_errors_sql = (
        f"array_compact(array({', '.join(map(build_field_error_sql, payload))}))"
    )
    errors = F.expr(f"if(_sent is null, array('$: not_json'), {field_errors_sql})")
    well_formed = is_well_formed(payload)
    decoded_df = _decode(df, json_column, payload).withColumn(
        "_sent", F.when(~well_formed, parse_object_fields(json_column))
    )
    reasons = F.when(well_formed, F.array()).otherwise(errors).alias(REASONS)
    validated_df = evaluate_once(decoded_df, reasons).drop("_framed", "_sent")
    # If the full and per-field parses disagree, quarantine the row rather than fail the load.
    return reject_where(validated_df, ~well_formed, "$: invalid")
