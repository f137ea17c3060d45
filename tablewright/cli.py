"""Command-line interface: ``python -m tablewright JOB INPUT [options]``."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablewright import plans, streaming
from tablewright.errors import InputError
from tablewright.registry import JOBS
from tablewright.session import build_session
from tablewright.sources.outputs import deliver

MAX_DISPLAY_ROWS = 50

_HELP = {
    "data_dir": "the folder that holds the source tables",
    "csv_path": "a CSV file, or a folder of them with equal headers",
    "connection_file": "a JSON file with the JDBC url and settings such as user and password",
    "output_dir": "write the result and everything else the job delivers into this new folder",
    "cache_dir": "where the CSV copy is looked for, and saved if it is absent",
    "store_dir": "the stored table to keep current; a later run resumes from it",
    "model_dir": "a model that an earlier job has saved",
    "split_on": "a whole-number column by which to divide the read",
}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, input_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_param.name, help=_HELP[input_param.name])
        subparser.add_argument("--output-dir", help=_HELP["output_dir"])
        for param in params:
            if param.name != "output_dir":
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"), **_get_argument_options(param)
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its outputs to ``--output-dir``, or show the first rows if unset."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    name = options.pop("job")
    output_dir = options["output_dir"]
    job_params = inspect.signature(JOBS[name]).parameters
    try:
        result = JOBS[name](
            build_session(f"tablewright {name}"),
            **{
                option: value
                for option, value in options.items()
                if option in job_params
            },
        )
    except InputError as error:
        raise SystemExit(f"{name}: {error}") from error
    if output_dir:
        deliver(output_dir, result=result)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _get_argument_options(param: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for a job parameter, inferring the type from its default."""
    default = param.default
    if default is None or default is param.empty:
        return {"help": _HELP.get(param.name), "required": default is param.empty}
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, datetime.date):
        return kwargs | {"type": datetime.date.fromisoformat}
    if isinstance(default, tuple):
        return kwargs | {"type": type(default[0]), "nargs": "*"}
    return kwargs | {"type": type(default)}
