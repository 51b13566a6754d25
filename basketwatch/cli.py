"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from basketwatch.plans import (
    archives,
    daily,
    downloads,
    estimates,
    exposure,
    ingest,
    ledger,
    links,
    networks,
    quality,
    snapshots,
    trading,
    trends,
    valuation,
)
from basketwatch.session import build_session
from basketwatch.streaming import feeds, holdings

JOB_MODULES = (
    daily,
    downloads,
    links,
    ingest,
    archives,
    snapshots,
    exposure,
    trading,
    ledger,
    trends,
    valuation,
    quality,
    networks,
    estimates,
    holdings,
    feeds,
)

# Exit code for a download run in which at least one job failed to get a file.
EXIT_DOWNLOADS_FAILED = 2

# These dates must be passed explicitly because jobs never read the system clock.
REQUIRED_OPTIONS = ("run_date", "held_on")

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketwatch", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--result",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        hints = typing.get_type_hints(job)
        input_nargs = "+" if "tables" in hints else None
        subparser.add_argument(
            "-i",
            "--input",
            required=True,
            nargs=input_nargs,
            metavar="FOLDER",
            help="where the input lies",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            option_kwargs = (
                {"required": True}
                if parameter.name in REQUIRED_OPTIONS
                else default_kwargs
            )
            subparser.add_argument(
                flag, **option_kwargs, **_get_argparse_kwargs(hints[parameter.name])
            )
    return parser


def _get_argparse_kwargs(hint: object) -> dict[str, object]:
    """Return ``add_argument`` kwargs for a parameter of type ``T``, ``T | None``, ``Sequence[T]`` or ``Mapping``."""
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    arg_type = next(iter(typing.get_args(hint)), hint)
    if Mapping in (typing.get_origin(hint), typing.get_origin(arg_type)):
        return {"type": _rule_table, "metavar": "JSON"}
    return {
        "type": _PARSERS.get(arg_type, arg_type),
        "nargs": "+" if typing.get_origin(hint) is Sequence else None,
    }


def _rule_table(given: str) -> dict:
    """Load a JSON object from an inline string or a local file path."""
    try:
        return json.loads(
            given
            if given.lstrip().startswith("{")
            else Path(given).read_text(encoding="utf-8")
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"expected a JSON object or a file that holds one: {error}"
        ) from error


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the requested job from ``modules`` and return the process exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    source = options.pop("input")
    destination = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketwatch").setLevel(logging.INFO)
    result_df = job(build_session(), source, **options)
    if destination:
        result_df.write.parquet(destination)
    else:
        result_df.show(truncate=60)
    if (
        job is downloads.resolve_downloads
        and not result_df.filter("ok = 'N'").isEmpty()
    ):
        return EXIT_DOWNLOADS_FAILED
    return 0
