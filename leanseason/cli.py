"""Command-line interface: one subcommand per named query, and ``follow`` for the streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from leanseason.marts.core import read_indicators
from leanseason.plans.ingest import INDICATORS, PRICES
from leanseason.plans.warehouse import GateClosed
from leanseason.registry import named_queries
from leanseason.schemas import RAW_INDICATORS
from leanseason.serving.reads import InvalidReadError
from leanseason.session import build_session
from leanseason.sources.tables import read_table
from leanseason.storage.store import Store
from leanseason.streaming import (
    closed_windows,
    indicators,
    prices,
    requests,
    runner,
    saved_pages,
)

# Streaming job factories. Each takes a Spark session and the directory of the static lookup tables.
STREAM_JOBS: dict[str, Callable[[SparkSession, str], runner.StreamJob]] = {
    "price_ingest": lambda spark, data_dir: prices.price_ingest(),
    "price_mart_upkeep": lambda spark, data_dir: prices.price_mart_upkeep(),
    "critical_alerts": lambda spark, data_dir: prices.critical_alerts(
        read_indicators(spark, data_dir)
    ),
    "indicator_upsert": lambda spark, data_dir: indicators.indicator_upsert(),
    "edit_history": lambda spark, data_dir: indicators.edit_history(
        read_table(spark, data_dir, RAW_INDICATORS)
    ),
    "request_rates": lambda spark, data_dir: requests.request_rates(),
    "closed_request_windows": lambda spark, data_dir: closed_windows.closed_request_windows(),
    "saved_price_pages": lambda spark, data_dir: saved_pages.saved_page_ingest(PRICES),
    "saved_macro_pages": lambda spark, data_dir: saved_pages.saved_page_ingest(
        INDICATORS
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leanseason").setLevel(logging.INFO)
    try:
        run(build_session(args.cores), args)
    except (GateClosed, InvalidReadError) as error:
        raise SystemExit(f"leanseason: {error}") from error


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command in the given Spark session."""
    if args.command == "follow":
        job = STREAM_JOBS[args.job](spark, args.data)
        store = Store(spark, args.output)
        if args.every:
            runner.start(job, store, args.landing, args.every).awaitTermination()
        else:
            runner.run_available_now(job, store, args.landing)
        return
    query = named_queries()[args.command]
    result = query(
        spark,
        args.data,
        **{name: getattr(args, name) for name in _get_query_options(query)},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each query's options from its signature."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds <table>.parquet for each input table",
    )
    common_parser.add_argument(
        "--cores", type=int, help="run on this machine with that many threads"
    )
    parser = argparse.ArgumentParser(prog="leanseason", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    follow = subparsers.add_parser(
        "follow",
        parents=[common_parser],
        help="Run a streaming job on a landing folder.",
    )
    follow.add_argument("job", choices=STREAM_JOBS)
    follow.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files or saved pages arrive",
    )
    follow.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    follow.add_argument(
        "--every",
        help="time between batches, such as '5 minutes'; default: catch up and stop",
    )

    for name, query in named_queries().items():
        command = subparsers.add_parser(
            name, parents=[common_parser], help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print if the result is not saved",
        )
        hints = get_type_hints(query)
        for option, default in _get_query_options(query).items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_argparse_kwargs(hints[option]),
            )
    return parser


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, Any]:
    """Map a query's parameter names to their defaults, skipping the session and the data directory."""
    return {
        p.name: p.default
        for p in list(inspect.signature(query).parameters.values())[2:]
    }


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Build the ``add_argument`` kwargs for a type hint. For optional types, ``none`` parses as ``None``."""
    value_type = next(iter(get_args(hint)), hint)
    convert = value_type.fromisoformat if value_type in (date, datetime) else value_type

    def value(text: str) -> Any:
        return None if text == "none" and NoneType in get_args(hint) else convert(text)

    return {"type": value, "nargs": "+" if get_origin(hint) is Sequence else None}
