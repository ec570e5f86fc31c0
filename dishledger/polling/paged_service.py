"""Read a paginated API in parallel across executors.

The API returns no total count, so offsets can't be split into ranges up front. Instead, partition
``i`` of ``n`` reads pages ``i``, ``i + n``, ``i + 2n`` and so on until it gets an empty page. The
result order must stay stable during the read; the scan audit detects when it has changed.
"""

from __future__ import annotations

import http.client
import itertools
import json
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# This is the library's only module that runs in executor Python workers. Pickling it by value
# means the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Query = Mapping[str, str | int]

_ARROW_SCHEMA = pa.schema(
    {
        "page_offset": pa.int64(),
        "attempt": pa.int32(),
        "body": pa.string(),
        "length": pa.int32(),
    }
)
_SPARK_SCHEMA = "page_offset bigint, attempt int, body string, length int"
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class HttpFetcher:
    """Sends a GET request to ``<base_url>/<endpoint>?<query>``. Returns None on failure."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, endpoint: str, query: Query) -> str | None:
        url = f"{self.base_url.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(query)}"
        request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return None


def _count_page_records(body: str | None) -> int | None:
    """Return the number of records in a page, or None if the body is not a JSON array."""
    try:
        records = json.loads(body or "")
    except ValueError:
        return None
    return len(records) if isinstance(records, list) else None


@dataclass(frozen=True)
class PagedService:
    """Reads an ``offset``/``limit`` paginated API through ``fetch``, using ``lanes`` partitions.

    Failed or malformed responses are retried with exponential backoff. The read fails once a
    page exhausts its retries, because skipping it would silently lose records.
    """

    fetch: Callable[[str, Query], str | None]
    lanes: int = 8
    page_size: int = 50
    attempts: int = 4
    first_pause_seconds: float = 0.5

    def read(
        self, spark: SparkSession, endpoint: str, query: Query, start_offset: int = 0
    ) -> DataFrame:
        """Return all responses, including failures. ``length`` is a valid page's record count.

        Each partition ends with its own empty page. Every Spark action calls the API again.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id in itertools.chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                responses = self._lane(
                    endpoint, query, start_offset + partition_id * self.page_size
                )
                while chunk := list(itertools.islice(responses, _RESPONSES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema=_ARROW_SCHEMA)

        partition_ids = spark.range(self.lanes, numPartitions=self.lanes)
        return partition_ids.mapInArrow(fetch_partition, _SPARK_SCHEMA)

    def _lane(self, endpoint: str, query: Query, first_offset: int) -> Iterator[dict]:
        for page_start in itertools.count(first_offset, self.lanes * self.page_size):
            offset = page_start
            page_end = page_start + self.page_size
            # A partial page may not be the last, so request the rest of its offset range.
            while offset < page_end:
                responses = self._page(
                    endpoint, {**query, "offset": offset, "limit": page_end - offset}
                )
                yield from responses
                if responses[-1]["length"] == 0:
                    return
                offset += responses[-1]["length"]

    def _page(self, endpoint: str, query: Query) -> list[dict]:
        """Fetch a page with retries and return every attempt, ending with the successful one."""
        responses = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            body = self.fetch(endpoint, query)
            record_count = _count_page_records(body)
            responses.append(
                dict(
                    zip(
                        _ARROW_SCHEMA.names,
                        (query["offset"], attempt, body, record_count),
                    )
                )
            )
            if record_count is not None:
                return responses
        raise ConnectionError(
            f"{endpoint} gave no readable page at offset {query['offset']}"
        )
