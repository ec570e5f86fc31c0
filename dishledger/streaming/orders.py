"""Streaming version of the order load.

A batch load stops its cursor before the first order that can't be loaded and resumes from there on
the next run. A stream can't rewind, so it persists the pending orders instead. Order documents must
arrive in batches of increasing ``seq``, as polling produces them; users may arrive at any time.
"""

from __future__ import annotations

from dataclasses import replace

from dishledger.loading import Batch
from dishledger.operators import merge
from dishledger.snowflake import loads
from dishledger.storage.warehouse import Warehouse
from dishledger.table import Table

PENDING_ORDERS = Table(
    "pending/dim_orders",
    {
        "seq": "bigint",
        "fetched_at": "timestamp_ntz",
        "order_key": "string",
        "order_status": "string",
        "order_ts": "timestamp_ntz",
        "user_id": "string",
        "restaurant_id": "string",
    },
    key=("seq",),
)


def _store_orders(warehouse: Warehouse, batch: Batch) -> None:
    incoming_df = batch.accepted
    pending_df = merge.filter_new_rows(
        incoming_df, warehouse.read(PENDING_ORDERS), PENDING_ORDERS.key
    )
    resolution = loads.upsert_order_queue(
        warehouse, incoming_df.unionByName(pending_df)
    )
    warehouse.replace(PENDING_ORDERS, resolution.pending)


ORDERS = replace(loads.ORDERS, store=_store_orders)
