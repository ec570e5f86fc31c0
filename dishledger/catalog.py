"""Registry of jobs by name. A job takes a session and a landing folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dishledger.learning import deliveries, demand, recommendations, segments
from dishledger.marts import jobs as marts
from dishledger.plans import change_feed, full_load, increments, status
from dishledger.quality import jobs as quality
from dishledger.reports import bonuses, couriers, customers, fraud, orders, products
from dishledger.snowflake import jobs as snowflake
from dishledger.sources import jobs as sources
from dishledger.staging import jobs as staging
from dishledger.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    *(full_load, change_feed, status),
    *(marts, staging, snowflake, sources, increments, quality, streaming),
    *(couriers, orders, bonuses, products, customers, fraud),
    *(deliveries, demand, recommendations, segments),
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sources"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
