"""Tests for the change feed of inserted, updated and deleted rows."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from dishledger.loading import run
from dishledger.plans.change_feed import (
    build_changes_table,
    get_last_report_number,
    load_increment,
)
from dishledger.plans.full_load import ALL_STEPS
from dishledger.snowflake import loads
from dishledger.sources.extracts import Extracts
from dishledger.storage.folder import Folder
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table
from tests.helpers import list_metadata_files, create_df, rows


def test_order_date_change_moves_payout_and_noop_run_reports_no_changes(
    spark, landing, warehouse
):
    landing.basics().order("o1", "2024-02-15 12:00:00")
    landing.delivery("d1", "o1")
    extracts = Extracts(spark, landing.land())
    run(ALL_STEPS, extracts, warehouse)
    # This timestamp falls in a DST gap in the session time zone.
    new_order_ts = datetime(2024, 3, 10, 2, 30)
    landing.order("o1", str(new_order_ts))
    landing.land()

    assert rows(load_increment(extracts, warehouse)) == [
        ("courier_ledger", "c1", "2024", "2", "deleted"),
        ("courier_ledger", "c1", "2024", "3", "inserted"),
        ("dim_orders", "o1", "", "", "updated"),
        ("dim_timestamps", f"{new_order_ts}.000000", "", "", "inserted"),
        ("stg_order_orders", "o1", "", "", "updated"),
    ]

    files_before = list_metadata_files(warehouse.path), set(
        Path(warehouse.path).glob("**/*.parquet")
    )
    assert load_increment(extracts, warehouse).isEmpty()
    assert files_before == (
        list_metadata_files(warehouse.path),
        set(Path(warehouse.path).glob("**/*.parquet")),
    )

    # Simulate a run that commits a user but is interrupted before reporting the change.
    landing.user("u2")
    run([loads.USERS], Extracts(spark, landing.land()), warehouse)
    load_increment(extracts, warehouse)

    assert get_last_report_number(warehouse) == 2
    assert "data/" not in str(warehouse.cursor("change_feed"))
    assert rows(warehouse.read(build_changes_table(2))) == [
        ("dim_users", "u2", "", "", "inserted"),
        ("stg_order_users", "u2", "", "", "inserted"),
    ]


def test_change_log_returns_net_changes_without_reading_data_files(
    spark, warehouse, monkeypatch
):
    table = Table("pairs", {"k": "string", "v": "int"}, key=("k",))

    def overwrite_table(**values: int) -> None:
        batch_df = create_df(spark, table.schema, [*values.items()])
        Warehouse(spark, warehouse.path).replace(table, batch_df)

    def raise_interrupted(*_: object) -> None:
        raise InterruptedError

    overwrite_table(back=1, gone=1, same=1, up=1)
    warehouse.log_changes(table, ["k", "v"])
    overwrite_table(back=2, brief=1, same=1, up=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "switch", raise_interrupted)
        overwrite_table(unpublished=1)
    overwrite_table(back=1, new=1, same=1, up=2)
    for file in Path(warehouse.path).glob("pairs/data/**/*.parquet"):
        file.unlink()

    changes = rows(warehouse.logged_changes(table, since=1))
    assert changes == [("gone", "deleted"), ("new", "inserted"), ("up", "updated")]
