"""Command-line interface: ``python -m formlens JOB --data FOLDER``. Job keyword parameters become CLI options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from formlens import plans, streaming
from formlens.errors import InputError, ModelError
from formlens.questionnaire import Questionnaire
from formlens.session import build_session
from formlens.sources.catalog import Inputs
from formlens.sources.folders import Folder

PREVIEW_ROWS = 40
SHARED_PARAMETERS = ("spark", "data", "output")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


def _table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    parent_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="read a table from here",
    )
    parent_parser.add_argument(
        "--output",
        help="folder for the job's outputs and for its result, the table 'result'",
    )
    parent_parser.add_argument(
        "--questionnaire",
        type=Path,
        help="JSON file that names other classes or answer columns",
    )

    parser = argparse.ArgumentParser(
        prog="formlens", description="Classify survey responses on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_jobs().items()):
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[parent_parser], description=description, help=summary
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in SHARED_PARAMETERS:
                is_text = parameter.annotation.startswith("str")
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=str if is_text else json.loads,
                    default=parameter.default,
                    metavar="TEXT" if is_text else "JSON",
                    help=f"default: {json.dumps(parameter.default)}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, write its result if an output directory is given, and print the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("formlens").setLevel(logging.INFO)
    form = (
        Questionnaire.from_json(options.questionnaire.read_text())
        if options.questionnaire
        else Questionnaire()
    )
    spark = build_session()
    job_args = {
        **vars(options),
        "spark": spark,
        "data": Inputs(options.data, dict(options.table), form),
    }
    try:
        result = options.job(
            **{
                name: job_args[name]
                for name in inspect.signature(options.job).parameters
            }
        )
    except (InputError, ModelError) as error:
        print(f"formlens: {error}", file=sys.stderr)
        return 1
    if options.output:
        result = Folder(spark, options.output).write_table("result", result)
    result.show(PREVIEW_ROWS, truncate=60)
    return 0
