"""Tests for physical plan properties that results on small datasets would not reveal."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from dishledger.functions.times import timestamp_literal
from dishledger.loading import run, resolve_step_dependencies
from dishledger.operators import checks
from dishledger.reports.products import top_products_monthly
from dishledger.snowflake import facts, loads
from dishledger.snowflake.derive import Derivation
from dishledger.snowflake.loads import DELIVERY_INTAKE
from dishledger.snowflake.tables import DIM_COURIERS, DIM_ORDERS, FACT_DELIVERIES
from dishledger.snowflake.upkeep import Renames
from dishledger.sources import outbox
from dishledger.sources.extracts import BONUS_OUTBOX, Extracts
from dishledger.staging import loads as staging
from dishledger.storage import warehouse as storage
from dishledger.table import ForeignKey, Table
from tests.helpers import create_df, rows


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def explain(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def extracts(spark, data_dir) -> Extracts:
    return Extracts(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def derived(extracts) -> Derivation:
    return Derivation(extracts, reread=[FACT_DELIVERIES])


def test_cursor_and_type_filters_are_pushed_down_and_payload_is_parsed_once(
    extracts, plan_of, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    plan = plan_of(
        outbox.parse_events(extracts.read(BONUS_OUTBOX, after=5), outbox.PAYMENT)
    )

    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "GreaterThan(id,5)" in pushed_filters
        and "EqualTo(event_type,bonus_transaction)" in pushed_filters
    )
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_initial_load_shuffles_once_per_key(extracts, warehouse, monkeypatch):
    steps = [staging.BONUS_EVENTS, staging.DELIVERIES, loads.ORDERS, *loads.FACTS]
    shuffle_keys = ["id_range", "order_id", "order_key", "delivery_id", "order_key"]
    original_laid_out, shuffles = storage.laid_out, {}

    def record_shuffles(table, df):
        output_df = original_laid_out(table, df)
        if table in [step.table for step in steps]:
            plan = output_df._jdf.queryExecution().executedPlan().toString()
            shuffles[table] = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
        return output_df

    monkeypatch.setattr(storage, "laid_out", record_shuffles)
    run(
        resolve_step_dependencies(*steps),
        extracts.landed_before(datetime(2023, 10, 5)),
        warehouse,
    )

    for step, key in zip(steps, shuffle_keys, strict=True):
        assert shuffles[step.table].count(key) == 1
    assert shuffles[staging.BONUS_EVENTS.table] == ["id_range"]


def test_rename_timestamp_filter_is_pushed_down(derived, plan_of, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    couriers_df, deliveries_df = derived.get(DIM_COURIERS, FACT_DELIVERIES)
    renames = Renames(
        couriers_df.select("courier_id"), timestamp_literal(datetime(2024, 4, 1))
    )

    plan = plan_of(renames.may_retie(deliveries_df))

    assert "GreaterThanOrEqual(fetched_at,2024-04-01T00:00)" in plan


def test_foreign_key_check_uses_single_aggregation(spark, plan_of, like_a_cluster):
    foreign_key = ForeignKey("bill_owner", "owner", Table("owners", {"id": "int"}))
    bills_df = create_df(spark, "owner int", [(1,), (1,), (2,), (2,), (4,), (None,)])
    owners_df = create_df(spark, "id int", [(1,), (1,), (3,), (None,)])

    missing_df = checks.find_missing_parents(bills_df, foreign_key, owners_df)

    plan = plan_of(missing_df)
    assert rows(missing_df, "missing_key", "row_count") == [(2, 2), (4, 1)]
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan and "Join" not in plan


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(top_products_monthly(spark, str(data_dir / "sf0.001")))

    assert re.search(r"WindowGroupLimit .* Partial", plan)
