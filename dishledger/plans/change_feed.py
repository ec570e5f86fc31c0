"""Change data feed of the rows that each load inserted, updated or deleted.

Every merge and mart restatement logs its changed keys before it is published. The feed computes
the net changes logged since its last report, so its cost is proportional to the increment and it
reads no table rows, old or new.

Each report is a table ``changes/<number>``. The report number is committed last, so an interrupted
run loses no changes: the next run reports them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.loading import run
from dishledger.operators.frames import union_all
from dishledger.plans.full_load import ALL_STEPS, TABLES
from dishledger.snowflake import loads as snowflake
from dishledger.snowflake.jobs import select_business_columns
from dishledger.sources.extracts import Extracts
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

_WORKFLOW = "change_feed"
_KEY_COLUMNS = ("key_1", "key_2", "key_3")
_ROW_ID_COLUMNS = ("table_name", *_KEY_COLUMNS)


def build_changes_table(report_number: int) -> Table:
    """Define a report's table: the ``action`` for each changed row, with its keys as strings."""
    return Table(
        f"changes/{report_number:08d}",
        dict.fromkeys([*_ROW_ID_COLUMNS, "action"], "string"),
        key=_ROW_ID_COLUMNS,
    )


def get_last_report_number(warehouse: Warehouse) -> int:
    """Return the number of the latest complete report. Numbering starts at 1."""
    return warehouse.cursor(_WORKFLOW, {"report": 0})["report"]


def load_increment(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Run an incremental load, then write and return the changes since the last report.

    The first call uses the current warehouse state as its baseline. No-op updates, reverted
    changes, surrogate keys and metadata columns are not reported.
    If no table was modified, nothing is written.
    """
    if warehouse.cursor(_WORKFLOW) is None:
        for table in TABLES:
            warehouse.log_changes(
                table,
                _select_consumer_columns(warehouse.read(table, ()), table).columns,
            )
        _mark_reported(warehouse, 0)
    if (reported_versions := warehouse.cursor(_WORKFLOW).get("versions")) is None:
        raise ValueError(
            "The change feed was started without a change log; start it anew."
        )
    run(ALL_STEPS, extracts, warehouse)

    report_number = get_last_report_number(warehouse) + 1
    changes = [
        _format_changes(
            warehouse.logged_changes(table, reported_versions[table.name]), table
        )
        for table in TABLES
        if warehouse.version(table) > reported_versions[table.name]
    ]
    if changes:
        warehouse.replace(build_changes_table(report_number), union_all(changes))
        _mark_reported(warehouse, report_number)
    return warehouse.read(build_changes_table(report_number))


def warehouse_change_feed(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 4, 8),
) -> DataFrame:
    """Return the rows inserted, updated or deleted by data that landed at or after ``cutoff``.

    Loads the earlier data into a new warehouse at ``output``, then loads the rest incrementally.
    """
    extracts = Extracts(spark, sources)
    warehouse = Warehouse(spark, output)
    run(ALL_STEPS, extracts.landed_before(cutoff), warehouse)
    return load_increment(extracts, warehouse)


def _mark_reported(warehouse: Warehouse, report_number: int) -> None:
    versions = {table.name: warehouse.version(table) for table in TABLES}
    warehouse.save_cursor(_WORKFLOW, {"report": report_number, "versions": versions})


def _format_changes(changes: DataFrame, table: Table) -> DataFrame:
    keys = [_cast_to_string(name, table.columns[name]) for name in table.key]
    keys += [F.lit("")] * (len(_KEY_COLUMNS) - len(keys))
    return changes.select(F.lit(table.name), *keys, "action").toDF(
        *_ROW_ID_COLUMNS, "action"
    )


def _select_consumer_columns(rows: DataFrame, table: Table) -> DataFrame:
    if any(table is load.table for load in snowflake.FACTS):
        return select_business_columns(rows).drop("order_ts")
    if any(table is load.table for load in snowflake.DIMENSIONS):
        return select_business_columns(rows)
    return rows.drop("fetched_at")


def _cast_to_string(name: str, sql_type: str) -> Column:
    text = F.col(name).cast("string")
    if sql_type != "timestamp_ntz":
        return text
    # Avoid ``date_format``: it uses the session time zone, where this time may fall in a DST gap.
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )
