"""Build small landing directories. All names, logins and amounts in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from dishledger.sources.extracts import SOURCES

START = "2024-01-01 00:00:00"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,5)": pa.decimal128(14, 5),
    "decimal(19,5)": pa.decimal128(19, 5),
}


def ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def money(value: Any) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def oid(value: Any) -> dict:
    return {"$oid": value}


def mongo_date(text: str) -> dict:
    return {"$date": ts(text).isoformat() + "Z"}


def line_item(
    product_id: str,
    cost: float = 100,
    quantity: int = 1,
    paid: float = 0,
    **overrides: Any,
) -> dict:
    return {
        "product_id": product_id,
        "product_name": product_id,
        "price": cost / quantity if quantity else cost,
        "quantity": quantity,
        "product_cost": cost,
        "bonus_payment": paid,
        "bonus_grant": 0,
    } | overrides


class Landing:
    """Buffers source rows in arrival order. ``land`` flushes the buffer to Parquet."""

    def __init__(self, path: Path) -> None:
        self.path = path
        self._rows: dict[str, list[dict]] = defaultdict(list)
        self._arrivals = itertools.count(10, 10)
        self._files = itertools.count()

    def land(self) -> str:
        for source in SOURCES:
            source_dir = self.path / f"{source.name}.parquet"
            rows = self._rows.pop(source.name, [])
            if rows or not source_dir.exists():
                source_dir.mkdir(parents=True, exist_ok=True)
                schema = pa.schema(
                    {n: _ARROW_TYPES[t] for n, t in source.columns.items()}
                )
                pq.write_table(
                    pa.Table.from_pylist(rows, schema), source_dir / "_draft"
                )
                (source_dir / "_draft").rename(
                    source_dir / f"part-{next(self._files):05d}.parquet"
                )
        return str(self.path)

    def add(self, source: str, at: str = START, **values: Any) -> int:
        seq = next(self._arrivals)
        self._rows[source].append({"seq": seq, "fetched_at": ts(at), **values})
        return seq

    def document(self, collection: str, doc: dict | str, at: str = START) -> int:
        return self.add(
            collection, at, doc=doc if isinstance(doc, str) else json.dumps(doc)
        )

    def user(
        self, user_id: str, login: str | None = None, at: str = START, **overrides: Any
    ) -> int:
        fields = {"name": user_id.upper(), "login": user_id if login is None else login}
        doc = {"_id": oid(user_id), **fields, "update_ts": mongo_date(at), **overrides}
        return self.document("user_docs", doc, at)

    def menu(
        self,
        restaurant: str,
        *items: tuple[str, float],
        at: str = START,
        **overrides: Any,
    ) -> int:
        menu = [
            {"_id": oid(item), "name": item.upper(), "price": price}
            for item, price in items
        ]
        doc = {
            "_id": oid(restaurant),
            "menu": menu,
            "update_ts": mongo_date(at),
            **overrides,
        }
        return self.document("restaurant_docs", doc, at)

    def order(
        self,
        order_id: str,
        date: str = "2024-01-15 12:00:00",
        status: str = "CLOSED",
        restaurant: str = "r1",
        user: str = "u1",
        at: str = START,
    ) -> int:
        doc = {
            "_id": oid(order_id),
            "date": mongo_date(date),
            "final_status": status,
            "restaurant": {"id": oid(restaurant)},
            "user": {"id": oid(user)},
            "update_ts": mongo_date(at),
        }
        return self.document("order_docs", doc, at)

    def page(
        self,
        feed: str,
        body: list | str | None,
        at: str = START,
        scan: int = 1,
        offset: int = 0,
    ) -> int:
        text = json.dumps(body) if isinstance(body, list) else body
        return self.add(feed, at, scan_id=scan, page_offset=offset, body=text)

    def courier(self, courier_id: str, name: str = "Ada", at: str = START) -> int:
        return self.page("courier_pages", [{"_id": courier_id, "name": name}], at)

    def restaurant(
        self, restaurant_id: str, name: str = "Bistro", at: str = START
    ) -> int:
        return self.page("restaurant_pages", [{"_id": restaurant_id, "name": name}], at)

    def delivery(
        self,
        delivery_id: str | None,
        order: str | None,
        courier: str | None = "c1",
        rate: int | None = 5,
        total: float | None = 1000,
        tip: float | None = 0,
        ordered: str | None = "2024-01-15 12:00:00",
        delivered: str | None = "2024-01-15 12:40:00",
        at: str = START,
    ) -> int:
        return self.add(
            "feed_deliveries",
            at,
            order_id=order,
            delivery_id=delivery_id,
            courier_id=courier,
            order_ts=ts(ordered),
            delivery_ts=ts(delivered),
            rate=rate,
            order_sum=money(total),
            tip_sum=money(tip),
        )

    def event(
        self,
        event_type: str,
        payload: dict | str,
        at: str = START,
        event_id: int | None = None,
    ) -> int:
        event_id = next(self._arrivals) if event_id is None else event_id
        text = payload if isinstance(payload, str) else json.dumps(payload)
        row = {
            "id": event_id,
            "event_ts": ts(at),
            "event_type": event_type,
            "event_value": text,
        }
        self._rows["bonus_outbox"].append(row)
        return event_id

    def payment(
        self, order: str, *line_items: dict, user: int = 1, **kwargs: Any
    ) -> int:
        payload = {"user_id": user, "order_id": order, "order_date": START}
        return self.event(
            "bonus_transaction", payload | {"product_payments": line_items}, **kwargs
        )

    def balance(self, user: int, balance: float, **kwargs: Any) -> int:
        return self.event(
            "user_balance", {"user_id": user, "balance": balance}, **kwargs
        )

    def rank_change(self, user: int, rank: int, award: float = 0, **kwargs: Any) -> int:
        payload = {
            "user_id": user,
            "rank_id": rank,
            "rank_name": f"R{rank}",
            "rank_award": award,
        }
        return self.event("user_rank", payload, **kwargs)

    def account(self, account_id: int, user: str, at: str = START) -> None:
        self.add("bonus_users", at, id=account_id, order_user_id=user)

    def rank(
        self,
        rank_id: int,
        name: str,
        percent: float = 5,
        at: str = START,
        threshold: float = 0,
    ) -> None:
        amounts = {
            "bonus_percent": money(percent),
            "min_payment_threshold": money(threshold),
        }
        self.add("bonus_ranks", at, id=rank_id, name=name, **amounts)

    def basics(self) -> Landing:
        """Seed user u1, courier c1, and restaurant r1 with products p1 to p3."""
        self.user("u1")
        self.courier("c1")
        self.restaurant("r1")
        self.menu("r1", ("p1", 300), ("p2", 400), ("p3", 50))
        return self
