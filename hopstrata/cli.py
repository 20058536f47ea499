"""Run the lake's jobs from a shell or a scheduler. The exit status is 1 if any date failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from hopstrata.feed import LOCATION_KEYS
from hopstrata.plans.deliveries import refresh_files, refresh_parquet
from hopstrata.plans.gold import backfill_reports, read_report
from hopstrata.plans.lake import Lake, Status
from hopstrata.plans.recovery import Recovery, resume
from hopstrata.plans.refresh import DayResult, fetch_and_refresh
from hopstrata.plans.reports import STANDARD_REPORTS
from hopstrata.session import build_session
from hopstrata.sources.files import read_whole_files
from hopstrata.sources.rest_json import PageFetcher

_REPORTS = {report.name: report for report in STANDARD_REPORTS}


def _refresh(lake: Lake, args: Namespace) -> bool:
    """fetch the web feed and write the day's bronze, silver and gold"""
    result = fetch_and_refresh(
        lake.spark,
        lake.folder,
        args.url,
        args.date,
        lake.silver_partitions,
        pages=args.pages,
        timeout=args.timeout,
        attempts=args.attempts,
        retry_delay=args.retry_delay,
        connections=args.connections,
    )
    print(", ".join(f"{layer} {status}" for layer, status in result.statuses.items()))
    return result.error is None


def _load_json(lake: Lake, args: Namespace) -> bool:
    """write bronze, silver and gold from JSON array files"""
    return _load(
        lake,
        refresh_files,
        json_files=read_whole_files(lake.spark, args.path, args.date),
    )


def _load_csv(lake: Lake, args: Namespace) -> bool:
    """write bronze, silver and gold from CSV lists"""
    return _load(
        lake,
        refresh_files,
        csv_files=read_whole_files(lake.spark, args.path, args.date),
    )


def _load_parquet(lake: Lake, args: Namespace) -> bool:
    """write bronze, silver and gold from Parquet files with any columns"""
    return _load(lake, refresh_parquet, path=args.path, run_date=args.date)


def _load(
    lake: Lake, refresh_fn: Callable[..., dict[date, DayResult]], **kwargs: object
) -> bool:
    results = refresh_fn(
        lake.spark, lake.folder, silver_partitions=lake.silver_partitions, **kwargs
    )
    for day, result in sorted(results.items()):
        print(f"{day} {Status.FAILED if result.error else result.silver.status}")
    return not any(result.error for result in results.values())


def _resume(lake: Lake, args: Namespace) -> bool:
    """finish the silver and gold that stopped jobs left undone"""
    outcomes = resume(lake)
    for day, outcome in sorted(outcomes.items()):
        print(f"{day} {outcome}")
    return Recovery.FAILED not in outcomes.values()


def _backfill(lake: Lake, args: Namespace) -> bool:
    """write the reports that are missing for any silver snapshot"""
    for name, dates in backfill_reports(lake).items():
        print(name, *dates)
    return True


def _show(lake: Lake, args: Namespace) -> bool:
    """print the first rows of a stored report"""
    report = _REPORTS[args.report]
    report_df = read_report(lake, report, [args.date], numbered=True)
    report_df.orderBy("row_no").show(args.rows, truncate=False)
    return args.date in lake.gold(report).finished_dates()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hopstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Lake, Namespace], bool]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("lake", help="the folder that holds the layers")
        subparser.add_argument(
            "--partition-depth",
            type=int,
            choices=range(len(LOCATION_KEYS) + 1),
            default=len(LOCATION_KEYS),
            help="how many of country, state and city partition silver; the same for every run",
        )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "url", help="the feed's address; {page} stands for the page number"
    )
    refresh_parser.add_argument(
        "--pages", type=int, help="how many the feed has; default: find out"
    )
    refresh_parser.add_argument(
        "--timeout", type=float, help="seconds to wait for an answer"
    )
    refresh_parser.add_argument("--attempts", type=int, help="tries per page")
    refresh_parser.add_argument(
        "--retry-delay", type=float, help="seconds between tries"
    )
    refresh_parser.add_argument("--connections", type=int, help="requests at a time")
    refresh_parser.set_defaults(**asdict(PageFetcher()))

    loaders = {
        "load-json": _load_json,
        "load-csv": _load_csv,
        "load-parquet": _load_parquet,
    }
    for load_parser in map(add_command, loaders, loaders.values()):
        load_parser.add_argument("path", help="a file, a folder or a pattern")
        load_parser.add_argument(
            "--date", type=date.fromisoformat, help="default: the date in each path"
        )
    add_command("resume", _resume)
    add_command("backfill", _backfill)

    show_parser = add_command("show", _show)
    show_parser.add_argument("report", choices=_REPORTS)
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    for command_parser in (refresh_parser, show_parser):
        command_parser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    lake = Lake(build_session(), args.lake, LOCATION_KEYS[: args.partition_depth])
    return 0 if args.run(lake, args) else 1
