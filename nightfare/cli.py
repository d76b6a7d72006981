"""Run any job from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightfare.config import RunConfig
from nightfare.session import build_session
from nightfare.sources.catalog import open_sources
from nightfare.sources.database import Database

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "reports", "models", "streaming", "steps")
_JOB_OPTIONS = ("output", "landing", "sheets", "version")


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name.

    A job is a public function that takes a session and a source or database and returns a
    DataFrame.
    """
    jobs = {}
    for package in _JOB_PACKAGES:
        search_paths = [str(Path(__file__).parent / package)]
        for module_info in pkgutil.iter_modules(search_paths, f"nightfare.{package}."):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(name, member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    accepts_source = list(signature.parameters)[:2] in (
        ["spark", "source"],
        ["spark", "database"],
    )
    return accepts_source and signature.return_annotation is DataFrame


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightfare", description=__doc__)
    parser.add_argument("job", help="the job to run, or 'list' to see them all")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )

    tables = parser.add_argument_group("tables")
    inputs = tables.add_mutually_exclusive_group()
    inputs.add_argument(
        "--source", help="folder of the source tables, each NAME.parquet"
    )
    inputs.add_argument(
        "--database", type=Path, help="JSON file with a JDBC url and properties"
    )
    tables.add_argument(
        "--output", help="folder for written tables, reports and models"
    )
    tables.add_argument(
        "--landing", help="folder in which a streamed table's files arrive"
    )
    tables.add_argument("--sheets", help="folder of comma-separated prior-year sheets")
    tables.add_argument("--version", type=int, help="the price version to roll back")
    tables.add_argument(
        "--hotels", type=int, nargs="+", help="ids of the only hotels to cover"
    )

    run = parser.add_argument_group("run", argument_default=argparse.SUPPRESS)
    run.add_argument(
        "--today", type=date.fromisoformat, default=date.today(), help="yyyy-mm-dd"
    )
    run.add_argument(
        "--start-time", type=time.fromisoformat, help="names the run within its day"
    )
    run.add_argument(
        "--pace-lag-days", type=int, help="how far back last week's occupancy looks"
    )
    run.add_argument("--tier-count", type=int, help="demand tiers per hotel")
    run.add_argument(
        "--weights", type=json.loads, help="JSON object of index weights by feature"
    )
    run.add_argument(
        "--daily-holiday-power", action="store_true", help="mark every event day"
    )
    run.add_argument(
        "--overlay-by-position", action="store_true", help="match by row, not date"
    )
    run.add_argument(
        "--store-prices", action="store_true", help="keep prices in the history"
    )
    run.add_argument(
        "--insert-missing-dates", action="store_true", help="serve new dates too"
    )
    return parser


def _get_usage_error(job: Job, options: argparse.Namespace) -> str | None:
    """Return an error message if the options are invalid for the job, otherwise None."""
    job_params = inspect.signature(job).parameters
    if not options.database and ("database" in job_params or not options.source):
        return (
            "needs --database"
            if "database" in job_params
            else "needs --source or --database"
        )
    if "output" in job_params and not options.output:
        return "needs --output"
    if options.hotels and "output" in job_params and "hotel_ids" not in job_params:
        return "writes whole tables, so it cannot be narrowed with --hotels"
    unsupported = [
        name
        for name in _JOB_OPTIONS
        if getattr(options, name) and name not in job_params
    ]
    return f"takes no --{unsupported[0]}" if unsupported else None


def _run(spark: SparkSession, job: Job, options: argparse.Namespace) -> DataFrame:
    job_params = inspect.signature(job).parameters
    cli_args = vars(options)
    database = options.database and Database(
        spark, **json.loads(options.database.read_text())
    )
    source = database.sources() if database else open_sources(spark, options.source)
    if options.hotels and "hotel_ids" not in job_params:
        source = source.for_hotels(options.hotels)
    settings = {
        field.name: cli_args[field.name]
        for field in fields(RunConfig)
        if field.name in cli_args
    }
    available_args = {
        "source": source,
        "database": database,
        "config": RunConfig(**settings),
        "hotel_ids": options.hotels,
        **{name: cli_args[name] for name in _JOB_OPTIONS},
    }
    return job(
        spark,
        **{name: value for name, value in available_args.items() if name in job_params},
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. On failure, the process exits with the underlying error."""
    parser, jobs = _parser(), find_jobs()
    options = parser.parse_args(argv)
    if options.job == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.job not in jobs:
        parser.error(f"there is no job {options.job}; 'nightfare list' shows them all")
    if usage_error := _get_usage_error(jobs[options.job], options):
        parser.error(f"{options.job} {usage_error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nightfare").setLevel(logging.INFO)
    result_df = _run(build_session(), jobs[options.job], options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)
