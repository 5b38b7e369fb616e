from __future__ import annotations

from datetime import date

from leanseason import cli
from leanseason.marts.prices import RUNNING_PRICES_MONTHLY
from leanseason.registry import named_queries
from leanseason.schemas import RAW_PRICES
from tests import build


def test_help_describes_every_query():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and query.__doc__ for name, query in named_queries().items()
    )


def test_options_are_parsed_using_query_parameter_types():
    argv = [
        "price_series",
        "--data",
        "d",
        "--commodities",
        "Yam",
        "none",
        "--start",
        "2024-01-01",
        "--end",
        "none",
    ]
    args = cli.build_parser().parse_args(argv)
    assert (args.commodities, args.start, args.end) == (
        ["Yam", "none"],
        date(2024, 1, 1),
        None,
    )


def test_save_option_writes_result_to_parquet(spark, data_root, tmp_path):
    argv = [
        "null_rates_latest",
        "--data",
        str(data_root / "sf0.001"),
        "--count",
        "5",
        "--save",
        str(tmp_path / "out"),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_follow_processes_available_files_in_landing_directory(spark, store, tmp_path):
    build.write_rows(
        tmp_path / "landing" / "0.parquet", RAW_PRICES, [build.price("2024-01", 1)]
    )
    path_args = [
        "--data",
        str(tmp_path),
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        store.folder.uri,
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(["follow", "price_mart_upkeep", *path_args]),
    )
    assert store.read(RUNNING_PRICES_MONTHLY).count() == 1
