"""Command-line interface: ``python -m tallyhouse JOB --data-dir ... [--output-dir ...]``."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import build_session
from tallyhouse.sources.tables import write_parquet
from tallyhouse.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> int:
    """Run one job. Return 0 on success, or print the error and return 1 on ``TallyhouseError``."""
    options = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = options["job"](
            build_session(), **_build_arguments(options["job"], options)
        )
        if options["result"]:
            write_parquet(result, options["result"])
        else:
            result.show(options["show"], truncate=60)
    except TallyhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Find public functions that return a DataFrame in ``modules`` (default: analytics jobs)."""
    module_names = (
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        or (*map(importlib.import_module, module_names), streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result", metavar="PATH", help="store the result here as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option per parameter, typed by its default. Dataclasses expand into their fields."""
    for name, default in _get_parameter_defaults(target).items():
        flag = "--" + name.replace("_", "-")
        default_kwargs = {"default": default, "help": "default: %(default)s"}
        if dataclasses.is_dataclass(default):
            _add_options(parser, type(default))
        elif default is None or default is inspect.Parameter.empty:
            parser.add_argument(flag, required=default is not None)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="*", **default_kwargs)
        else:
            parser.add_argument(flag, type=type(default), **default_kwargs)


def _build_arguments(target: Callable, options: dict) -> dict:
    return {
        name: (
            type(default)(**_build_arguments(type(default), options))
            if dataclasses.is_dataclass(default)
            else options[name]
        )
        for name, default in _get_parameter_defaults(target).items()
    }


def _get_parameter_defaults(target: Callable) -> dict[str, object]:
    parameters = inspect.signature(target).parameters.values()
    return {param.name: param.default for param in parameters if param.name != "spark"}
