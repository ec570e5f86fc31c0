"""Tests for table definitions, warehouse storage, cursors and scratch space."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dishledger.operators import checks
from dishledger.operators.checks import ValidationError
from dishledger.storage import measuring
from dishledger.storage.folder import Folder
from dishledger.storage.scratch import (
    materialize,
    materialize_with_metrics,
    make_scratch_path,
    scratch_scope,
)
from dishledger.storage.warehouse import Warehouse
from dishledger.table import ForeignKey, Table, not_negative
from tests.helpers import create_df, rows, values

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)

OWNERS = Table("owners", {"id": "int"}, key=("id",))
BILLS = Table(
    "bills",
    {"k": "string", "day": "date", "amount": "int"},
    key=("k",),
    rules=not_negative("amount"),
    month_of="day",
)


def create_bills_df(spark, *records):
    return create_df(spark, BILLS.schema, records)


def test_conform_to_schema_rounds_decimals_and_fills_only_missing_columns(spark):
    columns = {
        "tip": "decimal(14,2)",
        "fee": "decimal(14,2)",
        "note": "string",
        "twice": "int",
    }
    table = Table(
        "t", columns, defaults={"tip": 0, "fee": 0}, generated={"twice": "2 * extra"}
    )
    raw_df = create_df(
        spark, "extra int, tip decimal(14,5)", [(1, Decimal("0.125")), (2, None)]
    )

    assert rows(checks.conform_to_schema(raw_df, table)) == [
        (None, 0, None, 4),
        (Decimal("0.13"), 0, None, 2),
    ]


def test_null_violates_only_not_null_constraint(spark):
    bills_df = create_bills_df(spark, ("", JAN, 0), ("b", None, -1), ("c", JAN, None))

    assert rows(
        checks.find_violations(bills_df, BILLS), "k", "column_name", "rule"
    ) == [
        ("b", "amount", "range"),
        ("b", "day", "not_null"),
        ("c", "amount", "not_null"),
    ]
    assert values(checks.accepted(checks.screen(bills_df, BILLS)), "k") == [""]


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(BILLS).dtypes == list(BILLS.columns.items())
    assert rows(warehouse.read(BILLS)) == []


def test_upsert_rewrites_only_month_partitions_with_changed_keys(spark, warehouse):
    warehouse.upsert(
        BILLS, create_bills_df(spark, ("a", JAN, 1), ("b", FEB, 2), ("c", MAR, 3))
    )
    manifest_before = warehouse.listing(BILLS)

    warehouse.upsert(BILLS, create_bills_df(spark, ("b", MAR, 5)))

    manifest_after = warehouse.listing(BILLS)
    assert rows(warehouse.read(BILLS)) == [("a", JAN, 1), ("b", MAR, 5), ("c", MAR, 3)]
    assert manifest_after["202401"] == manifest_before["202401"]
    assert manifest_after["202403"][:1] == manifest_before["202403"]
    assert warehouse.changed_parts(BILLS, since=1) == {"202402", "202403"}


@pytest.mark.parametrize("layout", [{"day_of": "day"}, {"buckets": 16}])
def test_single_key_upsert_rewrites_one_day_partition_or_bucket(
    spark, warehouse, layout
):
    table = replace(BILLS, month_of=None, **layout)
    initial_rows = [(f"k{day}", date(2024, 1, day), day) for day in range(10, 20)]
    warehouse.upsert(table, create_bills_df(spark, *initial_rows))
    manifest_before = warehouse.listing(table)

    warehouse.upsert(table, create_bills_df(spark, (*initial_rows[0][:2], 0)))

    (changed_partition,) = warehouse.changed_parts(table, since=1)
    assert len(manifest_before) > 5
    assert warehouse.listing(table) | {changed_partition: None} == manifest_before | {
        changed_partition: None
    }
    assert rows(warehouse.read(table)) == [(*initial_rows[0][:2], 0), *initial_rows[1:]]


def test_foreign_key_audit_reads_only_matching_parent_partitions(
    spark, warehouse, monkeypatch
):
    parent = Table("parent", {"id": "int", "day": "date"}, key=("id",), day_of="day")
    foreign_key = ForeignKey("bill_parent", "amount", parent)
    child = replace(BILLS, month_of=None, day_of="day", foreign_keys=(foreign_key,))
    audited_warehouse = Warehouse(spark, warehouse.path, audit=True)
    read_calls = []
    warehouse.append(parent, create_df(spark, parent.schema, [(1, JAN), (2, FEB)]))
    monkeypatch.setattr(
        audited_warehouse,
        "read",
        lambda *args: read_calls.append(args) or warehouse.read(*args),
    )

    audited_warehouse.append(child, create_bills_df(spark, ("a", FEB, 2)))

    assert read_calls == [(parent, ["20240201"])]


def test_read_snapshot_is_isolated_from_later_writes(spark, warehouse):
    warehouse.replace(BILLS, create_bills_df(spark, ("a", JAN, 1)))
    snapshot_df = warehouse.read(BILLS)

    warehouse.replace(BILLS, snapshot_df.withColumn("amount", F.lit(2)))

    assert values(snapshot_df, "amount") == [1]
    assert values(warehouse.read(BILLS), "amount") == [2]


def test_noop_write_does_not_create_new_version(spark, warehouse):
    for _ in range(2):
        warehouse.insert_absent(BILLS, create_bills_df(spark, ("a", JAN, 1)))
        warehouse.upsert(BILLS, create_bills_df(spark))

    assert warehouse.version(BILLS) == 1


def test_failed_or_invalid_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(BILLS, create_bills_df(spark, ("a", JAN, 1)))
    failing_df = warehouse.read(BILLS).withColumn("amount", F.raise_error(F.col("k")))

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(BILLS, failing_df)
    with pytest.raises(ValidationError, match="amount: range"):
        warehouse.replace(BILLS, create_bills_df(spark, ("b", JAN, -1)))

    assert rows(warehouse.read(BILLS)) == [("a", JAN, 1)]


def test_audit_rejects_duplicate_keys_and_foreign_key_violations(spark, warehouse):
    child = replace(BILLS, foreign_keys=(ForeignKey("bill_owner", "amount", OWNERS),))
    audited_warehouse = Warehouse(spark, warehouse.path, audit=True)
    audited_warehouse.append(OWNERS, create_df(spark, "id int", [(1,)]))

    with pytest.raises(ValidationError) as exc_info:
        audited_warehouse.append(
            child, create_bills_df(spark, ("a", JAN, 1), ("a", FEB, 1), ("b", JAN, 2))
        )

    assert exc_info.value.counts == {"unique key": 1, "bill_owner": 1}
    assert audited_warehouse.is_empty(child)


def test_cursors_are_persisted_per_workflow(spark, warehouse):
    for position in range(12):
        warehouse.save_cursor("one", position)
    warehouse.save_cursor("other", {"offset": 50})

    reopened_warehouse = Warehouse(spark, warehouse.path)
    cursors = [
        reopened_warehouse.cursor(workflow, initial=-1)
        for workflow in ("one", "other", "new")
    ]
    assert cursors == [11, {"offset": 50}, -1]


def test_second_writer_cannot_overwrite_manifest(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("listing/1.json", "first")

    with pytest.raises(FileExistsError):
        folder.write_json("listing/1.json", "second")

    assert folder.read_json("listing/1.json") == "first"


def test_metrics_fall_back_to_files_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(measuring, "DELIVERY_TIMEOUT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda self: time.sleep(2)))

    _, metrics = materialize_with_metrics(spark.range(5), largest=F.max("id"))

    assert metrics == {"largest": 4}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "rows")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()

    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
