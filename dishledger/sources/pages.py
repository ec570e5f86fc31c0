"""The delivery service's paged lists of couriers and restaurants.

A *scan* is one pass over a list. A page is *readable* if its body is a JSON array, whose
elements are its *records*. An empty page ends the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.json_text import (
    to_canonical_json,
    parse_json_strict,
    get_string_field,
)
from dishledger.operators.checks import REASONS
from dishledger.operators.frames import evaluate_once
from dishledger.storage.quarantine import keep_original
from dishledger.storage.scratch import materialize

PAGE_SIZE = 50

_EMPTY_PAGE_PATTERN = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"


def _explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into records. An empty or unreadable page yields one row with null ``position``."""
    parsed = evaluate_once(
        pages, parse_json_strict("body", "array<variant>").alias("records")
    )
    with_metadata = parsed.selectExpr(
        "* except (body)",
        "array_size(records) as page_length",
        "if(records is null, body, null) as unreadable_body",
    )
    exploded = with_metadata.selectExpr(
        "*", "posexplode_outer(records) as (position, record)"
    )
    fields = {
        "object_id": get_string_field("record", "_id"),
        "name": get_string_field("record", "name"),
    }
    return exploded.drop("records").withColumns(fields)


def validate_records(
    pages: DataFrame, required: tuple[str, ...] = ("object_id",)
) -> DataFrame:
    """Reject unreadable pages, and records whose ``required`` columns are not JSON strings.

    Empty pages are kept as placeholder rows so that cursors advance past them. Use
    ``filter_records`` to drop those rows.
    """
    null_checks = ", ".join(
        f"if({name} is null, '{name}: missing', null)" for name in required
    )
    reasons = f"""case when page_length is null then array('body: unreadable')
                       when position is null then array()
                       else array_compact(array({null_checks})) end"""
    validated = _explode_pages(pages).withColumn(REASONS, F.expr(reasons))
    original = F.coalesce(F.to_json("record"), F.col("unreadable_body"))
    return keep_original(validated, original).drop("page_length", "unreadable_body")


def filter_records(exploded: DataFrame) -> DataFrame:
    return exploded.filter("position is not null")


def drop_pages_after_scan_end(pages: DataFrame) -> DataFrame:
    """Drop the pages that arrived after their scan's first empty page."""
    scan_ends = pages.filter(F.col("body").rlike(_EMPTY_PAGE_PATTERN))
    scan_ends = materialize(
        scan_ends.groupBy("scan_id").agg(F.min("seq").alias("end_seq"))
    )
    return (
        pages.join(scan_ends, "scan_id", "left")
        .filter("(seq > end_seq) is not true")
        .drop("end_seq")
    )


def with_feed_offset(
    page_records: DataFrame, start_offset: int | None = None
) -> DataFrame:
    """Add each record's offset in the full list and drop records before ``start_offset``."""
    with_offset = page_records.withColumn(
        "feed_offset", F.expr("page_offset + position")
    )
    return (
        with_offset
        if start_offset is None
        else with_offset.filter(F.col("feed_offset") >= start_offset)
    )


def build_envelopes(pages: DataFrame) -> DataFrame:
    """Serialize records that have an id to canonical JSON, so equal records have identical text."""
    records_with_id = _explode_pages(pages).filter("object_id is not null")
    return records_with_id.select(
        "seq",
        "position",
        "object_id",
        to_canonical_json(F.col("record")).alias("object_value"),
        F.expr("cardinality(cast(record as map<string, variant>)) as field_count"),
    )


def audit_scans(pages: DataFrame) -> DataFrame:
    """Return each scan's page and record counts, resume offset and whether its pages are contiguous."""
    exploded = materialize(
        _explode_pages(pages).select(
            "scan_id", "page_offset", "page_length", "position", "object_id"
        )
    )
    id_counts = exploded.groupBy("scan_id").agg(
        F.count_distinct("object_id").alias("distinct_ids")
    )
    page_rows = exploded.filter("position is null or position = 0")
    totals = page_rows.groupBy("scan_id").agg(
        F.expr("count(*) as page_count"),
        F.expr("count_if(page_length is null) as unreadable_pages"),
        F.expr("coalesce(sum(page_length), 0) as record_count"),
        F.expr("min(page_offset) as start_offset"),
        F.expr(
            "min(page_offset) filter (where page_length is not null) as first_readable"
        ),
        F.expr(
            "coalesce(max(page_offset + page_length), min(page_offset)) as next_offset"
        ),
    )
    # Detect gaps: each readable page's end offset must be the start offset of a readable page.
    offsets = (
        page_rows.filter("page_length is not null")
        .selectExpr(
            "scan_id", "stack(2, page_offset, true, page_offset + page_length, false)"
        )
        .toDF("scan_id", "page_offset", "served")
        .groupBy("scan_id", "page_offset")
        .agg(F.bool_or("served").alias("served"))
    )
    contiguity = offsets.groupBy("scan_id").agg(F.bool_and("served").alias("unbroken"))
    return (
        totals.join(id_counts, "scan_id")
        .join(contiguity, "scan_id", "left")
        .selectExpr(
            "scan_id",
            "page_count",
            "unreadable_pages",
            "record_count",
            "distinct_ids",
            "start_offset",
            "next_offset",
            "(unbroken and first_readable = start_offset) is true as complete",
        )
    )
