"""Command-line interface: ``python -m wattloom JOB --input DIR --output DIR``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from wattloom.errors import MissingColumnsError, ValidationError
from wattloom.plans import (
    backtesting,
    experiments,
    exploration,
    forecasting,
    ingestion,
    operations,
    preparation,
    quality,
    serving,
    training,
    validation,
)
from wattloom.session import build_session
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.store import Store
from wattloom.streaming import jobs as streaming

_MODULES = (
    operations,
    ingestion,
    quality,
    preparation,
    exploration,
    validation,
    experiments,
    training,
    forecasting,
    backtesting,
    serving,
    streaming,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
_JOB_OPTIONS = (
    "csv_dir",
    "landing_dir",
    "handover_dir",
    "files_per_batch",
    "days",
    "skip_refresh",
    "candidates",
)


def _parse_setting_value(current: Any, text: str) -> Any:
    if isinstance(current, tuple):
        return tuple(_parse_setting_value(current[0], part) for part in text.split(","))
    return (
        type(current).fromisoformat(text)
        if isinstance(current, date)
        else type(current)(text)
    )


def _with_setting(settings: Any, path: str, text: str) -> Any:
    name, _, nested_path = path.partition(".")
    if name not in {field.name for field in fields(settings)}:
        raise ValueError(f"unknown setting {name!r}")
    current = getattr(settings, name)
    value = (
        _with_setting(current, nested_path, text)
        if is_dataclass(current)
        else _parse_setting_value(current, text)
    )
    return replace(settings, **{name: value})


def parse_settings(overrides: Sequence[str], run_time: datetime) -> Settings:
    """Apply overrides such as ``alpha=0.1``, ``weekend=5,6`` or ``forest.trees=50`` to the default settings."""
    settings = replace(DEFAULTS, run_time=run_time)
    for override in overrides:
        path, _, text = override.partition("=")
        settings = _with_setting(settings, path, text)
    return settings


def _build_parser() -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="wattloom",
        description="Run one job. Its result is published as results/JOB in the output folder.",
        epilog=f"jobs:\n{summaries.replace('``', '')}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="folder that the job publishes to",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="instant with time zone (default: now)",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    parser.add_argument(
        "--csv-dir",
        metavar="DIR",
        help="read demand exports from this folder of CSV files",
    )
    parser.add_argument(
        "--landing-dir", metavar="DIR", help="folder in which readings and weather land"
    )
    parser.add_argument(
        "--handover-dir",
        metavar="DIR",
        help="keep CSV copies of the collected tables in this folder",
    )
    parser.add_argument(
        "--candidates",
        nargs="+",
        metavar="NAME",
        help="built-in models to compare or choose from",
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="batch size of a streaming job"
    )
    parser.add_argument(
        "--days",
        type=int,
        metavar="N",
        help="number of daily refreshes that end at the run time",
    )
    parser.add_argument(
        "--skip-refresh",
        action="store_true",
        help="work from what the last refresh published",
    )
    parser.add_argument(
        "--skip-result", action="store_true", help="publish only the job's own tables"
    )
    parser.add_argument(
        "--show", type=int, default=10, metavar="N", help="rows of the result to print"
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line. Return 1 if its inputs or outputs fail validation."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    try:
        settings = parse_settings(args.set, args.run_time or datetime.now(timezone.utc))
    except ValueError as error:
        parser.error(str(error))
    job_options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name))
    }
    for name in job_options.keys() - job_params.keys():
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    options = {"output_dir": args.output, "settings": settings, **job_options}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = job(
            spark,
            args.input,
            **{name: value for name, value in options.items() if name in job_params},
        )
    except (FileNotFoundError, MissingColumnsError, ValidationError) as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    if not args.skip_result:
        result_df = Store(spark, args.output).write(f"results/{args.job}", result_df)
    if args.show:
        result_df.show(args.show)
    return 0
