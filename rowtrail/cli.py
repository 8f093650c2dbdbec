"""Command-line interface for listing and running marketplace jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from rowtrail.marketplace.build import TARGETS
from rowtrail.marketplace.catalog import entry_points
from rowtrail.session import build_session
from rowtrail.sources.warehouse import Warehouse

_JOB_OPTIONS = (
    "warehouse",
    "run_at",
    "since",
    "cut",
    "target",
    "source",
    "history",
    "dimension",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result. List the available jobs if none is specified."""
    jobs = entry_points()
    parser = _parser(list(jobs))
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    options = {name: value for name in _JOB_OPTIONS if (value := getattr(args, name))}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    if args.data is None:
        parser.error("--data is required to run a job")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtrail").setLevel(logging.INFO)
    spark = build_session(f"rowtrail {args.job}")
    if args.warehouse:
        options["warehouse"] = Warehouse(spark, args.warehouse)
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowtrail", description="Run a marketplace job. Without one, list them."
    )
    parser.add_argument("job", nargs="?", choices=job_names, metavar="JOB")
    parser.add_argument("--data", help="the folder of the input tables")
    parser.add_argument(
        "--warehouse",
        help="the folder in which tables are kept between runs (default: scratch)",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the clock of a single run, in UTC",
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="for a restatement: the missed copy's clock",
    )
    parser.add_argument(
        "--cut",
        type=datetime.fromisoformat,
        help="for a rollback or takeover: the last time to keep",
    )
    parser.add_argument(
        "--target",
        choices=TARGETS,
        help="for warehouse_build_all: build only this target",
    )
    for table in ("source", "history", "dimension"):
        parser.add_argument(
            f"--{table}",
            help=f"for listing_daily_cycle: the catalog name of the {table}",
        )
    return parser
