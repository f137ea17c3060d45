"""Registry of the jobs exposed by the CLI.

A job is a function that takes a SparkSession and an input path and returns its main result. Any
additional parameters become CLI options. If it accepts ``output_dir``, the job also writes its
other output tables and fitted models to that directory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name and return it unchanged."""
    if (
        function.__name__ in JOBS
        and JOBS[function.__name__].__module__ != function.__module__
    ):
        raise ValueError(f"there already is a job named {function.__name__}")
    JOBS[function.__name__] = function
    return function
