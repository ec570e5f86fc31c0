"""Finding e-mail addresses, IP addresses, card and phone numbers with built-in functions."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from dishledger.llm.spans import prefix_scan, bind_once

# The possessive repeats and look-behinds change no match. They keep Java's matcher linear, and
# off the stack, on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_identifiers(text: Column) -> Column:
    """The valid ``matches`` of every kind, by kind and then by start. Kinds may overlap."""

    def valid_matches(kind: str) -> Column:
        found = find_matches(text, PATTERNS[kind], kind)
        return F.filter(found, lambda match: _is_valid(kind, match["value"]))

    found = F.concat(*map(valid_matches, PATTERNS))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array())


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """``start``, ``end`` (code points), ``kind`` and ``value`` of the leftmost disjoint matches."""

    def placed(parts: Column) -> Column:
        values = parts["values"]
        between = parts["between"]
        steps = F.transform(
            values, lambda value, i: F.length(between[i]) + F.length(value)
        )
        return F.zip_with(values, prefix_scan(steps, operator.add), match)

    def match(value: Column, end: Column) -> Column:
        start = (end - F.length(value)).alias("start")
        return F.struct(
            start, end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
    return bind_once(F.struct(values, F.split(text, pattern).alias("between")), placed)


def entity(match: Column) -> Column:
    """Who or what an identifier names, whatever its case or grouping of digits."""
    value = match["value"]
    numeric = match["kind"].isin("card", "phone")
    plain = F.when(numeric, _extract_digits(value)).otherwise(F.lower(value))
    return F.concat_ws(":", match["kind"], plain)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    digits = _extract_digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    from_right = F.split(F.reverse(digits), "").cast("array<int>")
    doubled = F.transform(from_right, lambda digit, i: digit * (1 + i % 2))
    cross_sums = F.transform(
        doubled, lambda value: F.when(value > 9, value - 9).otherwise(value)
    )
    return (
        F.aggregate(cross_sums, F.lit(0), lambda total, value: total + value) % 10 == 0
    )
