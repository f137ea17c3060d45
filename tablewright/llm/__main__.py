"""Command-line interface for the corpus jobs: ``python -m tablewright.llm JOB DATA``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tablewright.llm import jobs
from tablewright.session import build_session
from tablewright.sources.outputs import deliver


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``--output-dir``, or show the first rows if unset."""
    parser = argparse.ArgumentParser(prog="tablewright.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the corpus tables"
            )
            subparser.add_argument(
                "--output-dir", help="write the result into this new folder"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session(f"tablewright {args.job.__name__}"), args.data_dir)
    if args.output_dir:
        deliver(args.output_dir, result=result)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
