"""CLI commands: ``poll``, ``load``, ``increment``, ``stream``, ``run`` and ``unused``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from dishledger.catalog import JOBS, Job
from dishledger.plans.change_feed import load_increment
from dishledger.plans.full_load import PLANS, TABLES, warehouse_full_load
from dishledger.polling.connectors import JdbcDatabase, JsonLinesExport
from dishledger.polling.paged_service import HttpFetcher, PagedService
from dishledger.polling.poll import Poll
from dishledger.session import build_session
from dishledger.sources.extracts import Extracts
from dishledger.storage.folder import Folder
from dishledger.storage.warehouse import Warehouse
from dishledger.streaming.jobs import STREAMS


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


# argparse options by type annotation. Job parameters of other types are not exposed in the CLI.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "timedelta": {"type": days, "metavar": "DAYS"},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def _poll(spark: SparkSession, arguments: argparse.Namespace) -> None:
    connections = json.loads(Path(arguments.systems).read_text(encoding="utf-8"))
    bonus_config, orders_config, delivery_config = (
        connections.get(name) for name in ("bonus", "orders", "delivery")
    )
    now = arguments.now or datetime.now(UTC).replace(tzinfo=None)
    lookback_windows = arguments.document_look_back, arguments.delivery_look_back
    Poll(
        Extracts(spark, arguments.sources), now, arguments.rescan, *lookback_windows
    ).run(
        bonus_config and JdbcDatabase(**bonus_config),
        orders_config and JsonLinesExport(**orders_config),
        delivery_config
        and PagedService(HttpFetcher(**delivery_config), lanes=arguments.lanes),
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    plans = arguments.plan or PLANS
    paths = arguments.sources, arguments.warehouse
    totals_df = warehouse_full_load(spark, *paths, plans, arguments.audit)
    totals_df.show(truncate=False)


def _load_incremental(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse, arguments.audit)
    changes_df = load_increment(Extracts(spark, arguments.sources), warehouse)
    pivoted = changes_df.groupBy("table_name").pivot(
        "action", ["inserted", "updated", "deleted"]
    )
    pivoted.count().fillna(0).orderBy("table_name").show(len(TABLES), truncate=False)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    extracts = Extracts(spark, arguments.sources)
    warehouse = Warehouse(spark, arguments.warehouse)
    stream = STREAMS[arguments.name]
    stream.start(
        extracts, warehouse, arguments.interval, arguments.max_files
    ).awaitTermination()


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    result = job(spark, arguments.sources, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    for table in TABLES:
        folder = Folder(spark, f"{warehouse.path}/{table.name}")
        referenced_folders = set(warehouse.folders(table))
        for name in folder.names("data/*/*=*"):
            if name not in referenced_folders:
                print(f"{folder.path}/{name}")


def _get_job_options(job: Job) -> dict[str, dict]:
    """Return the ``argparse`` settings for each of a job's optional parameters.

    Dates are always required in the CLI, so a default date cannot pay out or close a period.
    """
    options = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        settings = _ARGUMENT_OPTIONS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if settings and isinstance(parameter.default, date):
            options[parameter.name] = {**settings, "required": True}
        elif settings:
            help_text = None if parameter.default is None else "default: %(default)s"
            options[parameter.name] = {
                **settings,
                "default": parameter.default,
                "help": help_text,
            }
    return options


def build_parser() -> argparse.ArgumentParser:
    sources_parser = argparse.ArgumentParser(add_help=False)
    sources_parser.add_argument(
        "--sources", required=True, help="the landing folder with the extracts"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[sources_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse folder"
    )

    parser = argparse.ArgumentParser(prog="dishledger")
    commands = parser.add_subparsers(required=True)

    poll = commands.add_parser(
        "poll", parents=[sources_parser], help="land new rows of the live systems"
    )
    poll.add_argument(
        "--systems", required=True, help="a JSON file with the connections"
    )
    poll.add_argument(
        "--now", type=datetime.fromisoformat, help="the poll's time, in UTC"
    )
    poll.add_argument(
        "--lanes", type=int, default=8, help="parallel requests per paged list"
    )
    poll.add_argument(
        "--rescan", action="store_true", help="read every source from its start"
    )
    for name in ("document_look_back", "delivery_look_back"):
        option = f"--{name.replace('_', '-')}"
        default = getattr(Poll, name)
        poll.add_argument(
            option, **_ARGUMENT_OPTIONS_BY_TYPE["timedelta"], default=default
        )
    poll.set_defaults(command=_poll)

    load = commands.add_parser(
        "load", parents=[warehouse_parser], help="bring the warehouse up to date"
    )
    load.add_argument(
        "--plan", action="append", choices=PLANS, help="default: all plans"
    )
    load.add_argument("--audit", action=argparse.BooleanOptionalAction, default=True)
    load.set_defaults(command=_load)

    increment = commands.add_parser(
        "increment", parents=[warehouse_parser], help="load, and list changes"
    )
    increment.add_argument(
        "--audit", action=argparse.BooleanOptionalAction, default=True
    )
    increment.set_defaults(command=_load_incremental)

    stream = commands.add_parser(
        "stream", parents=[warehouse_parser], help="follow the landing folder"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: stop once caught up"
    )
    stream.add_argument(
        "--max-files", type=int, default=1000, help="per source and micro-batch"
    )
    stream.set_defaults(command=_stream)

    unused = commands.add_parser(
        "unused", help="list the folders that a retention job may remove"
    )
    unused.add_argument("--warehouse", required=True, help="the warehouse folder")
    unused.set_defaults(command=_list_unused_folders)

    run = commands.add_parser("run", help="run one job or report")
    run.set_defaults(command=_run_job)
    jobs = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = jobs.add_parser(
            name, parents=[sources_parser], help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        for option, settings in _get_job_options(job).items():
            job_parser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("dishledger").setLevel(logging.INFO)
    arguments.command(build_session(), arguments)
