"""Compute pairwise co-moments of numeric columns in a single pass over the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, named, square
from tablewright.functions.schema import require_columns
from tablewright.operators.statistics import pair_sums

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pair_sums)

# A correlation this close to 1 or -1 differs from it only by floating-point error.
PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


@dataclass(frozen=True)
class CoMoments:
    """Square matrices whose entry ``[a, b]`` covers the rows where both columns are non-null.

    ``mean`` and ``squares`` (the sum of squared deviations) describe column ``a``.
    All sums are centred to preserve precision for large values with a small variance.
    """

    columns: list[str]
    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> CoMoments:
        """Aggregate each partition to one row per column pair, then merge the partial results."""
        if not columns:
            raise ValueError("there is no numeric column to correlate")
        require_columns(df, columns)
        numeric_df = df.select(
            [col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
        )
        merged_df = _merge_partial_moments(
            numeric_df.mapInArrow(
                pair_sums.summarise_partition, pair_sums.PAIR_SUMS_SCHEMA
            )
        )
        matrices = np.zeros((4, len(columns), len(columns)))
        for a, b, *pair_stats in merged_df.collect():
            matrices[:, a, b] = pair_stats
        return cls(list(columns), matrices[0].astype(np.int64), *matrices[1:])

    @cached_property
    def r(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN where a column is constant over the pair's rows."""
        denominator = np.sqrt(self.squares) * np.sqrt(self.squares.T)
        products = (self.products + self.products.T) / 2
        r = np.divide(
            products,
            denominator,
            out=np.full_like(denominator, np.nan),
            where=denominator > 0,
        )
        return np.where(abs(r) > PERFECT_CORRELATION_THRESHOLD, np.sign(r), r)


def _merge_partial_moments(partial_df: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")

    def pooled_mean(name: str) -> Column:
        # Clamping keeps the mean of a constant column exact, so its variance stays zero.
        weighted_mean = F.sum(n * F.col(name)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        return F.least(
            F.greatest(weighted_mean, F.min(name).over(pair_window)),
            F.max(name).over(pair_window),
        )

    delta = F.col("mean") - F.col("centre")
    other_delta = F.col("other_mean") - F.col("other_centre")
    aggregates = named(
        n=F.sum(n),
        mean=F.first("centre"),
        squares=F.sum(F.col("squares") + n * square(delta)),
        products=F.sum(F.col("products") + n * delta * other_delta),
    )
    return (
        partial_df.where(n > 0)
        .withColumns(
            {"centre": pooled_mean("mean"), "other_centre": pooled_mean("other_mean")}
        )
        .groupBy("a", "b")
        .agg(*aggregates)
    )
