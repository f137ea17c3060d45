"""Helpers for writing job outputs."""

from __future__ import annotations

import logging
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import join_path
from tablewright.workspace import create_small_df

log = logging.getLogger(__name__)


class Savable(Protocol):
    """An output with a ``save`` method, such as a fitted model or a group of tables."""

    def save(self, path: str) -> None: ...


def deliver(output_dir: str | None, /, **outputs: DataFrame | Savable) -> None:
    """Write each output to ``<output_dir>/<name>``, using Parquet for DataFrames.

    Existing outputs raise an error and are never overwritten. If ``output_dir`` is None, the job
    is being run only for its return value, so nothing is written.
    """
    if output_dir is None:
        return
    for name, output in outputs.items():
        path = join_path(output_dir, name)
        if isinstance(output, DataFrame):
            output.write.parquet(path)
        else:
            output.save(path)


def report_shapes(spark: SparkSession, /, **shapes: tuple[int, int]) -> DataFrame:
    """Log the row and column counts of the named tables and return them as a DataFrame."""
    rows = [
        {"name": name, "n_rows": n_rows, "n_columns": n_columns}
        for name, (n_rows, n_columns) in shapes.items()
    ]
    for row in rows:
        log.info("%(name)s: %(n_rows)d rows, %(n_columns)d columns", row)
    return create_small_df(spark, rows, "name string, n_rows bigint, n_columns int")
