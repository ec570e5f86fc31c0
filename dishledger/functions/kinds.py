"""Field types for declaring JSON payload schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from dishledger.functions.money import AMOUNT_TYPE


@dataclass(frozen=True)
class FieldType:
    """Parsing and validation rules for a JSON value.

    Attributes:
        shape: the SQL type passed to the JSON parser.
        sql_type: the SQL type of the converted value.
        read: maps the parsed value's SQL expression to one for the converted value, or null
            if it is invalid.
        quoted: whether the value must or must not be a JSON string. The parser alone would
            coerce ``5`` to a string and ``"5"`` to a decimal.
        fields: the nested field types of an object, or of an array's objects.
    """

    shape: str
    sql_type: str
    read: Callable[[str], str] = str
    quoted: bool | None = None
    fields: PayloadSchema = field(default_factory=dict)


# The required fields of a JSON object. Additional fields are allowed.
PayloadSchema = dict[str, FieldType]

TEXT = FieldType("string", "string", quoted=True)
MONEY = FieldType(AMOUNT_TYPE, AMOUNT_TYPE, quoted=False)
BIGINT = FieldType("bigint", "bigint")
INT = FieldType("int", "int")


def _struct_ddl(types: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: {sql_type}" for name, sql_type in types.items())
        + ">"
    )


def get_parse_schema(payload: PayloadSchema) -> str:
    return _struct_ddl({name: field_type.shape for name, field_type in payload.items()})


def get_column_types(payload: PayloadSchema) -> dict[str, str]:
    return {name: field_type.sql_type for name, field_type in payload.items()}


def iter_nested_fields(payload: PayloadSchema) -> Iterator[tuple[str, FieldType]]:
    """Recursively yield the name and type of every field in the payload schema."""
    for name, field_type in payload.items():
        yield name, field_type
        yield from iter_nested_fields(field_type.fields)


def wrapped_field(name: str, field_type: FieldType) -> FieldType:
    """Return a field type that unwraps an object to the value of its ``name`` field."""

    def unwrap(value_sql: str) -> str:
        return field_type.read(f"{value_sql}.`{name}`")

    return FieldType(
        get_parse_schema({name: field_type}),
        field_type.sql_type,
        unwrap,
        fields={name: field_type},
    )


def array_of(element_schema: PayloadSchema) -> FieldType:
    """Return a field type for an array of objects. Any invalid field nulls the whole array."""
    parse_schema = f"array<{get_parse_schema(element_schema)}>"
    sql_type = f"array<{_struct_ddl(get_column_types(element_schema))}>"
    field_exprs = {
        name: field_type.read(f"item.`{name}`")
        for name, field_type in element_schema.items()
    }
    is_valid = " and ".join(f"{expr} is not null" for expr in field_exprs.values())
    projection = ", ".join(f"{expr} as `{name}`" for name, expr in field_exprs.items())

    def convert_array(array_sql: str) -> str:
        result = (
            array_sql
            if parse_schema == sql_type
            else f"transform({array_sql}, item -> struct({projection}))"
        )
        return f"if(forall({array_sql}, item -> {is_valid}), {result}, null)"

    return FieldType(parse_schema, sql_type, convert_array, fields=element_schema)


def _timestamp_field_type(pattern: str) -> FieldType:
    def parse_timestamp(value_sql: str) -> str:
        matches = rf"{value_sql} rlike r'\A(?!0000){pattern}\z'"
        return f"if({matches}, try_cast({value_sql} as timestamp_ntz), null)"

    return FieldType("string", "timestamp_ntz", parse_timestamp)


PLAIN_TIMESTAMP = _timestamp_field_type(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
EXTENDED_JSON_ID = wrapped_field("$oid", TEXT)
EXTENDED_JSON_TIMESTAMP = wrapped_field(
    "$date", _timestamp_field_type(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z")
)
