"""Command-line interface: ``python -m comanda <job> <data folder> [options]``.

Each job's options are generated from its function's keyword arguments, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from comanda import plans
from comanda.session import build_session
from comanda.sources import versions
from comanda.sources.folders import Folder
from comanda.streaming import jobs as live_jobs

Job = Callable[..., DataFrame]

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the public functions in ``plans`` and ``streaming.jobs`` whose
    first two parameters are ``spark`` and ``data_dir``."""
    module_names = [
        module.name for module in pkgutil.iter_modules(plans.__path__, "comanda.plans.")
    ]
    return {
        name: function
        for module in [*map(importlib.import_module, module_names), live_jobs]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="comanda", description="Run an order-fulfilment job."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the tables, or with their versions"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = typing.get_origin(parameter.annotation) is Sequence
        kwargs = {
            "type": _PARSERS.get(value_type, value_type),
            "nargs": "+" if is_list else None,
        }
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
        **kwargs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("comanda").setLevel(logging.INFO)

    spark = build_session(f"comanda {job.__name__}")
    if output_path and Folder(spark, output_path).exists():
        parser.error(f"{output_path} already exists")
    options["data_dir"] = versions.resolve_current_version(
        Folder(spark, options["data_dir"])
    ).path
    result_df = job(spark, **options)
    if output_path:
        result_df = Folder(spark, output_path).save(result_df)
    result_df.show(num_rows, truncate=False)
