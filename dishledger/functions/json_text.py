"""Strict parsing and normalization of JSON strings without a declared schema."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomized per process so that input data cannot spoof the sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Match a valid Gregorian date (including leap days) and a time of day.
_DATE_PATTERN = (
    r"(?!0000)(?:\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
    r"|(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)-02-29)"
)
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Extended JSON $oid and $date wrappers. In valid JSON neither can match inside a string, where
# every quote is escaped.
_WRAPPED_ID_PATTERN = r'\{\s*"\$oid"\s*:\s*("[^"\\]*+(?:\\.[^"\\]*+)*+")\s*\}'
_WRAPPED_DATE_PATTERN = (
    rf'\{{\s*"\$date"\s*:\s*"({_DATE_PATTERN})T({_TIME_PATTERN})(?:\.\d+)?Z"\s*\}}'
)
_ESCAPED_WRAPPER_CHAR_PATTERN = r"\\u00(?:2[4dDeE]|3[0-9aA]|5[4aA]|6[1459fF]|74)"


def parse_json_strict(col_name: str, schema: str) -> Column:
    """Parse ``col_name`` as ``schema``, returning null unless it is exactly one matching JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    parsed as the first element of an array whose next element must be the sentinel.
    """
    wrapped_sql = (
        f"""try_parse_json(concat('[', `{col_name}`, ',"{_END_SENTINEL}"]'))"""
    )
    sentinel_check = f"try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}'"
    value_sql = f"try_variant_get(parsed, '$[0]', '{schema}')"
    return F.expr(
        f"transform(array({wrapped_sql}), parsed -> if({sentinel_check}, {value_sql}, null))[0]"
    )


def parse_object_fields(col_name: str) -> Column:
    """Parse a JSON object's top-level fields into a map, returning null for any other input."""
    return parse_json_strict(col_name, "map<string, variant>")


def is_object(col_name: str) -> Column:
    return parse_json_strict(col_name, "struct<>").isNotNull()


def get_string_field(col_name: str, field_name: str) -> Column:
    """Extract a field from a variant column, returning null unless it is a JSON string."""
    value_sql = f"try_variant_get(`{col_name}`, '$.{field_name}')"
    return F.expr(
        f"if(schema_of_variant({value_sql}) = 'STRING', cast({value_sql} as string), null)"
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))


def _normalize_wrapper_escapes(json_col: Column) -> Column:
    """Reserialize the rare documents whose wrappers may contain ``\\u`` escapes."""
    reserialized = F.to_json(F.try_parse_json(json_col))
    return F.when(
        json_col.rlike(_ESCAPED_WRAPPER_CHAR_PATTERN), reserialized
    ).otherwise(json_col)


def unwrap_extended_json(json_col: Column) -> Column:
    """Replace ``$oid`` and valid ``$date`` wrappers with plain strings at any nesting depth.

    Dates become ``yyyy-MM-dd HH:mm:ss``. Other content keeps its numeric precision and order.
    """
    ids_unwrapped = F.regexp_replace(
        _normalize_wrapper_escapes(json_col), _WRAPPED_ID_PATTERN, "$1"
    )
    return F.regexp_replace(ids_unwrapped, _WRAPPED_DATE_PATTERN, '"$1 $2"')


def count_wrapped_ids(json_col: Column) -> Column:
    return F.regexp_count(
        _normalize_wrapper_escapes(json_col), F.lit(_WRAPPED_ID_PATTERN)
    )


def count_wrapped_dates(json_col: Column) -> Column:
    return F.regexp_count(
        _normalize_wrapper_escapes(json_col), F.lit(_WRAPPED_DATE_PATTERN)
    )


def to_canonical_json(value: Column) -> Column:
    """Serialize a variant with keys in code point order, so equal values produce identical JSON.

    Spark sorts keys by UTF-16 code unit, which puts emoji ahead of U+E000 to U+FFFF. Prefixing
    supplementary characters with U+FFFF and reparsing sorts them last. Reparsing also normalizes
    ``1e2`` and ``100`` to the same representation.
    """
    escaped = F.regexp_replace(F.to_json(value), "\uffff", "\uffff0\uffff")
    escaped = F.regexp_replace(escaped, r"[\x{10000}-\x{10FFFF}]", "\uffff1$0")
    return F.regexp_replace(F.to_json(F.parse_json(escaped)), "\uffff[01](.)", "$1")


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object with explicit nulls and microsecond timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*columns), options)
