"""Tests that staging and dimension loads share a single read and parse of each document."""

from __future__ import annotations

import pytest

from dishledger.loading import run
from dishledger.snowflake import loads as snowflake
from dishledger.sources.extracts import USER_DOCS, Extracts
from dishledger.staging import loads as staging
from tests.helpers import rows, values
from tests.landing import START, mongo_date, oid
from tests.messy import MessyDataGenerator

LOADS = (
    staging.USERS,
    staging.ORDERS,
    snowflake.USERS,
    snowflake.PRODUCTS,
    snowflake.ORDERS,
)


@pytest.mark.parametrize("load", LOADS, ids=lambda load: load.workflow)
def test_shared_parse_preserves_rows_and_rejection_reasons(spark, landing, load):
    ingest_spec = load.intake
    generator = MessyDataGenerator(landing, seed=2)
    generator.trade(volume=2)
    for doc in ("{", "{}", {"_id": oid("bare"), "update_ts": mongo_date(START)}):
        landing.document(ingest_spec.source.name, doc)
    source_df = Extracts(spark, generator.close()).read(ingest_spec.source)

    standalone_df = ingest_spec.screen(source_df)
    shared_df = ingest_spec.shared.finish(ingest_spec.shared.parse(source_df))

    assert shared_df.columns == standalone_df.columns
    assert rows(shared_df) == rows(standalone_df)


def test_loading_both_layers_reads_collection_once(spark, landing, warehouse):
    sources_read = []

    class RecordingExtracts(Extracts):
        def read(self, source, after=None):
            sources_read.append(source)
            return super().read(source, after)

    landing.user("whole")
    landing.user("nameless", name=None)

    run(
        [staging.USERS, snowflake.USERS],
        RecordingExtracts(spark, landing.land()),
        warehouse,
    )

    assert sources_read == [USER_DOCS]
    assert values(warehouse.read(staging.USERS.table), "object_id") == [
        "nameless",
        "whole",
    ]
    assert values(warehouse.read(snowflake.USERS.table), "user_id") == ["whole"]
