"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from dishledger.catalog import JOBS
from dishledger.cli import main
from dishledger.operators.checks import ValidationError
from dishledger.snowflake.tables import DIM_COURIERS, DIM_USERS
from dishledger.staging.tables import STG_ORDER_USERS
from tests.helpers import rows, values


def test_every_job_is_documented_and_has_help(capsys):
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name in JOBS:
        assert f"| `{name}` |" in job_docs
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])
        assert "--sources" in capsys.readouterr().out


def test_run_passes_typed_options_and_saves_result(spark, landing, tmp_path):
    for i in range(3):
        landing.delivery(f"d{i}", "o", ordered=f"2024-01-1{i} 12:00:00")
    options = ["--run-date", "2024-01-13", "--look-back", "2", "--page-size", "1"]
    output_path = str(tmp_path / "result")

    main(
        [
            "run",
            "src_paged_feed_window",
            "--sources",
            landing.land(),
            "--save",
            output_path,
            *options,
        ]
    )

    assert rows(spark.read.parquet(output_path), "page_number", "delivery_id") == [
        (0, "d1"),
        (1, "d2"),
    ]


def test_strict_check_raises_on_invalid_row(spark, landing):
    landing.delivery("d1", "o1", rate=0)

    with pytest.raises(ValidationError, match="rate: range"):
        main(["run", "check_rows", "--sources", landing.land(), "--strict"])


def test_runs_only_selected_plan_and_stream(landing, warehouse):
    path_args = ["--sources", landing.basics().land(), "--warehouse", warehouse.path]

    main(["load", *path_args, "--plan", "stage_order_system"])
    main(["stream", "courier_names", *path_args])

    assert values(warehouse.read(STG_ORDER_USERS), "object_id") == ["u1"]
    assert values(warehouse.read(DIM_COURIERS), "courier_id") == ["c1"]
    assert warehouse.version(DIM_USERS) == 0
