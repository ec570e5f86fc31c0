"""Tests for polling against fake source systems. No server is started and no port is opened."""

from __future__ import annotations

import io
import json
import os
import urllib.error
import urllib.request

import pytest
from pyspark.errors import PythonException

from dishledger.marts.jobs import courier_ledger
from dishledger.polling.connectors import JdbcDatabase, JsonLinesExport
from dishledger.polling.paged_service import HttpFetcher, PagedService
from dishledger.polling.poll import UNREADABLE_DELIVERIES, Poll
from dishledger.quality.jobs import feed_scan_audit
from dishledger.sources import extracts
from dishledger.sources.extracts import Extracts
from dishledger.sources.jobs import src_paged_feed
from tests.helpers import run_reference_sql, create_df, rows, values
from tests.landing import mongo_date, oid, ts


def create_fake_service(
    records_by_endpoint: dict[str, list[dict]], max_page: int = 50, failures: int = 0
) -> PagedService:
    """Create a fake service that caps its page size and fails `failures` times at offset 50."""
    failed_requests = []

    def fetch(endpoint, query):
        if query["offset"] == 50 and len(failed_requests) < failures:
            failed_requests.append(endpoint)
            return '[{"_id": "cut off'
        window = query.get("from", ""), query.get("to", "9")
        records = [
            r
            for r in records_by_endpoint[endpoint]
            if window[0] <= r.get("order_ts", "0") < window[1]
        ]
        return json.dumps(records[query["offset"] :][: min(query["limit"], max_page)])

    return PagedService(fetch, lanes=3, first_pause_seconds=0)


@pytest.fixture
def landed(spark, landing) -> Extracts:
    return Extracts(spark, landing.land())


@pytest.mark.parametrize(("length", "max_page"), [(0, 50), (100, 50), (320, 30)])
def test_parallel_pagination_reads_each_record_once_and_completes_scan(
    spark, landed, length, max_page
):
    couriers = [{"_id": f"c{index:03}", "name": "O'Нил"} for index in range(length)]
    flaky_service = create_fake_service({"couriers": couriers}, max_page, failures=2)

    Poll(landed, ts("2024-01-01")).paged_list(flaky_service, extracts.COURIER_PAGES)

    actual = rows(src_paged_feed(spark, landed.path), "feed_offset", "object_id")
    assert actual == [
        (offset, courier["_id"]) for offset, courier in enumerate(couriers)
    ]
    audit = rows(
        feed_scan_audit(spark, landed.path),
        "complete",
        "next_offset",
        "unreadable_pages",
    )
    assert audit == [(True, length, 2 if length else 0)]


def test_poll_lands_nothing_when_page_retries_are_exhausted(landed):
    failing_service = create_fake_service(
        {"couriers": [{"_id": "c"}] * 80}, failures=99
    )

    with pytest.raises(PythonException, match="no readable page at offset 50"):
        Poll(landed, ts("2024-01-01")).paged_list(
            failing_service, extracts.COURIER_PAGES
        )

    assert landed.scan(extracts.COURIER_PAGES).isEmpty()


def test_paged_list_resumes_from_last_offset_and_rescan_detects_rename(spark, landed):
    couriers = [{"_id": "c1", "name": "Ada"}]
    renamed = [{"_id": "c1", "name": "Ada Lane"}, {"_id": "c2", "name": "Bo"}]

    for day, records, rescan in (
        (1, couriers, False),
        (2, renamed, False),
        (3, renamed, True),
    ):
        poll = Poll(landed, ts(f"2024-01-0{day}"), rescan)
        poll.paged_list(
            create_fake_service({"couriers": records}), extracts.COURIER_PAGES
        )

    actual = rows(src_paged_feed(spark, landed.path), "seq", "name")
    assert [name for _, name in actual] == ["Ada", "Bo", "Ada Lane", "Bo"]


def test_incremental_polls_land_changes_within_lookback_and_update_ledger(
    spark, landed, tmp_path
):
    recent_update, old_update = (
        {"update_ts": mongo_date(day)} for day in ("2024-01-20", "2023-01-01")
    )
    order = {
        "final_status": "CLOSED",
        "restaurant": {"id": oid("r")},
        "user": {"id": oid("u")},
    }
    order |= {"_id": oid("o"), "date": mongo_date("2024-01-20")}

    def create_delivery(delivery_id: str, day: str, tip: int) -> dict:
        ids = {"delivery_id": delivery_id, "order_id": "o", "courier_id": "c"}
        timestamps = {"order_ts": f"{day} 00:00:00", "delivery_ts": f"{day} 01:00:00.5"}
        return ids | timestamps | {"rate": 5, "sum": 1000, "tip_sum": tip}

    for now, change in (("2024-01-21", 0), ("2024-01-22", 100), ("2024-01-22", 100)):
        exports = {
            "users": {"_id": oid("u"), "name": "U", "login": "u", "note": change}
            | old_update,
            "restaurants": {"_id": oid("r"), "menu": []} | recent_update,
            "orders": order | {"note": change} | recent_update,
        }
        for collection, document in exports.items():
            (tmp_path / collection).write_text(json.dumps(document) + "\n")
        records_by_endpoint = {
            "couriers": [{"_id": "c", "name": "Ada"}],
            "restaurants": [{"_id": "r", "name": "Bistro"}],
            "deliveries": [
                create_delivery("old", "2024-01-01", tip=change),
                create_delivery("same", "2024-01-19", tip=0),
                create_delivery("new", "2024-01-20", tip=change),
            ],
        }
        Poll(landed, ts(now)).run(
            orders=JsonLinesExport(str(tmp_path)),
            delivery=create_fake_service(records_by_endpoint),
        )

    feed_df = landed.scan(extracts.FEED_DELIVERIES)
    assert rows(feed_df, "seq", "delivery_id") == [
        (1, "old"),
        (2, "same"),
        (3, "new"),
        (4, "new"),
    ]
    assert [landed.scan(source).count() for source in extracts.COLLECTIONS] == [1, 1, 2]
    assert values(courier_ledger(spark, landed.path), "courier_reward_sum") == [
        3 * 200 + 95
    ]


def test_poll_catches_up_after_gap_and_rescan_reads_full_history(landed, tmp_path):
    def poll_and_count(now: str, *days: str, rescan: bool = False) -> list[int]:
        users = [{"_id": oid(day), "update_ts": mongo_date(day)} for day in days]
        (tmp_path / "users").write_text("\n".join(map(json.dumps, users)))
        poll = Poll(landed, ts(now), rescan)
        poll.collection(JsonLinesExport(str(tmp_path)), extracts.USER_DOCS)
        deliveries = [{"delivery_id": day, "order_ts": day} for day in days]
        poll.deliveries(create_fake_service({"deliveries": deliveries}))
        return [
            landed.scan(s).count()
            for s in (extracts.USER_DOCS, extracts.FEED_DELIVERIES)
        ]

    days = "2023-12-31", "2024-01-02", "2023-06-01"

    assert poll_and_count("2024-01-01", days[0]) == [1, 1]
    assert poll_and_count("2024-01-12", *days) == [2, 2]
    assert poll_and_count("2024-01-13", *days, rescan=True) == [3, 3]


def test_export_files_modified_before_lookback_are_skipped(spark, tmp_path):
    (tmp_path / "users").mkdir()
    for name in ("old", "new"):
        (tmp_path / "users" / name).write_text(name)
    os.utime(tmp_path / "users" / "old", (0, 0))

    export_df = JsonLinesExport(str(tmp_path)).read(
        spark, "users", since=ts("2020-01-01")
    )

    assert values(export_df, "doc") == ["new"]


def test_delivery_with_unparseable_field_preserves_raw_record(landed):
    records = [
        {"delivery_id": "d1", "rate": "five", "sum": None},
        {"delivery_id": "d2", "rate": 5},
    ]

    Poll(landed, ts("2024-01-01")).deliveries(
        create_fake_service({"deliveries": records})
    )

    ((invalid_fields, raw_record),) = rows(
        landed.scan(UNREADABLE_DELIVERIES), "fields", "record"
    )
    assert (invalid_fields, json.loads(raw_record)) == (["rate"], records[0])
    assert values(landed.scan(extracts.FEED_DELIVERIES), "rate") == [None, 5]


def test_outbox_is_read_in_range_partitions_after_last_landed_id(spark, landed):
    # Derby ships with Spark and runs inside the test's own JVM.
    url = "jdbc:derby:memory:bonus;create=true"
    database = JdbcDatabase(url, connections=3)
    schema = "ID bigint, EVENT_TS timestamp_ntz, EVENT_TYPE string, EVENT_VALUE string"
    event_ts = ts("2024-01-01 10:00:00.123456")

    for day, ids in ((1, range(10)), (2, range(10, 15)), (3, ())):
        events_df = create_df(
            spark, schema, [(n, event_ts, "promo", "{}") for n in ids]
        )
        events_df.coalesce(1).write.jdbc(url, "outbox", mode="append")
        Poll(landed, ts(f"2024-01-0{day}")).outbox(database)

    outbox_df = landed.scan(extracts.BONUS_OUTBOX)
    assert rows(outbox_df) == [(n, event_ts, "promo", "{}") for n in range(15)]
    assert database.read(spark, "outbox", after_id=2).rdd.getNumPartitions() == 3


def test_http_fetcher_sends_query_and_headers_and_returns_none_on_error(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, request.get_header("X-key")))
        if len(requests) > 1:
            raise urllib.error.URLError("unreachable")
        return io.BytesIO('["é"]'.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy test values.
    fetch = HttpFetcher("https://delivery.invalid/", {"X-Key": "made-up"})

    assert [fetch("couriers", {"to": "1 2"}), fetch("couriers", {})] == ['["é"]', None]
    assert requests[0] == ("https://delivery.invalid/couriers?to=1+2", "made-up")
    assert "made-up" not in repr(fetch)
