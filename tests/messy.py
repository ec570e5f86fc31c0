"""Seeded generator for a small dataset with frequent data quality issues.

All rows are synthetic, and many are deliberately corrupted. Ids and timestamps have low cardinality
to force frequent collisions, and records arrive out of timestamp order.
"""

from __future__ import annotations

import json
import random

from tests.landing import Landing, mongo_date, line_item, oid

# Month boundaries, the jobs' default cut-offs, a DST gap, and two timestamps in the same second.
TIMES = (
    "2023-11-01 00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-01-31 23:50:00.120",
    "2024-01-31 23:50:00.900",
    "2024-02-01 00:00:00",
    "2024-02-09 23:59:59",
    "2024-02-10 00:00:00",
    "2024-03-01 00:00:00",
    "2024-03-08 00:00:00",
    "2024-03-10 02:30:00.750",
    "2024-03-15 00:00:00",
    "2024-03-24 00:00:00",
    "2024-04-01 00:00:00",
    "2024-06-30 10:00:00",
)
EDGE_CASE_TIMES = (
    "1969-12-31 23:59:59.5",
    "2021-06-01 00:00:00",
    "2022-01-01 12:00:00",
)
NAMES = ("Ada", "Ada", "ada", "Ada ", 'O\'Нил "\\" 🛵')
USERS = ("u1", "u2", "U1", "ü3", "u4", "u5", "")
RESTAURANTS = ("r1", "r2", "r3")
COURIERS = ("c1", "c2", "c3")
PRODUCTS = tuple(f"p{number}" for number in range(8))
ORDERS = tuple(f"o{number}" for number in range(40))
AMOUNTS = (0, 0.1, 0.125, 99.99999, 500, 1999.995, 3000, 12345.67891)


class MessyDataGenerator:
    def __init__(self, landing: Landing, seed: int) -> None:
        self.landing = landing
        self.random = random.Random(seed)

    def trade(self, volume: int = 1) -> str:
        """Generate a batch of rows for every source and write it to the landing directory."""
        counts_by_generator = {
            self._user: 14,
            self._menu: 6,
            self._order: 30,
            self._pages: 8,
            self._delivery: 70,
            self._event: 80,
        }
        for generate, count in counts_by_generator.items():
            for _ in range(count * volume):
                generate()
        return self.landing.land()

    def close(self) -> str:
        """Add the snapshots, block both queues on a missing reference, and queue more rows after it."""
        for snapshot_date in ("2024-01-01", "2024-03-01", "2024-04-01"):
            for record_id in self.random.sample(range(1, 7), 4):
                self.landing.account(
                    record_id, self._mostly(USERS[:3], "nobody"), snapshot_date
                )
                self.landing.rank(
                    record_id, self._any(NAMES), self._any((2, 3.5, -1)), snapshot_date
                )
        self.landing.order("o1", user="nobody", at=TIMES[-1])
        self.landing.menu("nowhere", ("p9", 1))
        return self.trade()

    def _any(self, choices):
        return self.random.choice(choices)

    def _mostly(self, common_values, *edge_cases):
        return self._any(edge_cases if self.random.random() < 0.06 else common_values)

    def _user(self) -> None:
        login = self._any(
            ("", " ", "É", "é", *(f"{s}{n}" for s in ("a", " A") for n in range(25)))
        )
        overrides = self._mostly(
            [{}], {"name": None}, {"_id": oid(5)}, {"update_ts": {"$date": "soon"}}
        )
        self.landing.user(self._any(USERS), login, self._any(TIMES), **overrides)

    def _menu(self) -> None:
        items = [
            (self._any(PRODUCTS), self._mostly((500, 500, 3000), -1))
            for _ in range(self.random.randrange(9))
        ]
        overrides = {"update_ts": mongo_date(self._any(TIMES))}
        overrides |= self._mostly(
            [{}], {"menu": [{"_id": oid("p1"), "name": "P1", "price": "5"}]}
        )
        self.landing.menu(
            self._any(RESTAURANTS), *items, at=self._any(TIMES), **overrides
        )

    def _order(self) -> None:
        self.landing.order(
            self._any(ORDERS),
            self._any(TIMES + EDGE_CASE_TIMES),
            self._any(("CLOSED",) * 6 + ("CANCELLED", "closed")),
            self._any(RESTAURANTS),
            self._any(USERS),
            self._any(TIMES),
        )
        if self.random.random() < 0.1:
            update_ts = mongo_date(self._any(TIMES))
            stageable_doc = {"_id": oid(self._any(ORDERS)), "update_ts": update_ts}
            stageable_doc["seen"] = [
                {"$date": "2024-02-30T00:00:00Z"},
                {"by": oid('a"b')},
            ]
            invalid_doc = self._any(
                (stageable_doc, json.dumps(stageable_doc)[:-5], "[]", "", {})
            )
            self.landing.document("order_docs", invalid_doc, self._any(TIMES))

    def _pages(self) -> None:
        for feed, ids in (
            ("courier_pages", COURIERS),
            ("restaurant_pages", RESTAURANTS),
        ):
            records = [
                {
                    "name": self._mostly(NAMES, None, 7),
                    "_id": self._mostly(ids, None, 1),
                }
                | {"ok": True}
                for _ in range(self.random.randrange(4))
            ]
            body = self._mostly(
                [records], None, '{"error": "busy"}', '[{"_id": "c', [3, None]
            )
            scan = self.random.randrange(10)
            offset = self.random.randrange(4)
            self.landing.page(feed, body, self._any(TIMES), scan, offset)

    def _delivery(self) -> None:
        self.landing.delivery(
            self._mostly([f"d{self.random.randrange(70)}"], None),
            self._mostly(ORDERS, None, "lost"),
            self._mostly(COURIERS, None, "C1", ""),
            self._mostly((1, 3, 4, 4, 5, 5, 5, 5, 5), None, 0, 10),
            self._mostly(AMOUNTS, None, -1),
            self._mostly(AMOUNTS, None, -1),
            self._mostly(TIMES, None),
            self._mostly(TIMES, None, EDGE_CASE_TIMES[0]),
            self._any(TIMES),
        )

    def _event(self) -> None:
        line_items = [
            line_item(
                self._mostly(PRODUCTS, "p9"),
                self._mostly(AMOUNTS, -5),
                self._any((1, 1, 2)),
                self._any((0, 0, 0, 0.000005, 2500)),
                bonus_grant=self._any(AMOUNTS[:4]),
            )
            for _ in range(self.random.randrange(5))
        ]
        payment = {"order_id": self._mostly(ORDERS, "lost"), "order_date": TIMES[0]}
        rank = {
            "rank_id": self.random.randrange(8),
            "rank_name": self._any(NAMES),
            "rank_award": 5,
        }
        event_type, payload = self._any(
            [("bonus_transaction", payment | {"product_payments": line_items})] * 3
            + [("user_balance", {"balance": self._mostly(AMOUNTS, -7, "7", None)})] * 2
            + [("user_rank", rank)]
        )
        raw_json = json.dumps(
            payload | {"user_id": self._mostly(range(1, 7), "1", 1.5)}
        )
        event = (
            self._mostly([event_type], "User_Rank"),
            self._mostly([raw_json], raw_json[:-2], "[]"),
        )
        event_ts = self._any(TIMES)
        event_id = self.landing.event(*event, event_ts)
        if self.random.random() < 0.15:
            self.landing.event(*event, event_ts, event_id)
