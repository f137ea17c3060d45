"""Exact quantiles of whole columns, without sorting or shuffling their rows.

The quantile ``p`` of ``n`` values lies at zero-based position ``(n - 1) * p`` in sorted order,
interpolated linearly between its two neighbours. These are found by counting values per bucket
(see :mod:`tablewright.functions.cells`) and then refining the buckets that contain them. Small
integers take one pass, millions of continuous values take two, and a trillion take three or four.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.cells import (
    LEADING_BITS,
    cell_aggregates,
    round_to_leading_bits,
    subcell_index,
)
from tablewright.functions.columns import ColumnNames, named
from tablewright.functions.schema import resolve_measure_columns
from tablewright.operators.statistics.columnwise import (
    SLOT_COL,
    VALUE_COL,
    ColumnRanges,
    unpivot_numeric_columns,
)
from tablewright.workspace import create_small_df

# Maximum number of sub-buckets per refinement pass, across all unresolved buckets.
PARTS_PER_PASS = 2**18

_MIN_SUB_BUCKETS = 4
_MAX_BITS = 14


class Moments(NamedTuple):
    """A column's count, mean and sample standard deviation; ``None`` where undefined."""

    n: int
    mean: float | None
    std: float | None


class _Bucket(NamedTuple):
    """A bucket of ``size`` values in ``[low, high]``, preceded by ``before`` smaller values."""

    column: str
    before: int
    size: int
    low: float
    high: float


class Distributions:
    """Histograms of the non-null values of numeric columns, by default all measure columns.

    A single pass provides counts, min/max and moments. Quantiles may need more passes, which read
    only the unresolved columns. A positive ``rank_error`` allows a quantile's rank to be off by at
    most that fraction of the values, in which case the first pass is usually enough.
    """

    def __init__(
        self, df: DataFrame, columns: ColumnNames | None = None, rank_error: float = 0
    ) -> None:
        if not 0 <= rank_error < 1:
            raise ValueError(f"rank_error must be a share below 1, not {rank_error}")
        self._df = df
        self.columns = resolve_measure_columns(df, columns)
        self._rank_error = rank_error
        self._bits = LEADING_BITS
        if rank_error:
            self._bits = min(1 - math.floor(math.log2(rank_error)), _MAX_BITS)
        # Moments of the rounding residuals retain more precision than those of the raw values.
        residual = F.col(VALUE_COL) - F.col("_leading")
        buckets_df = (
            unpivot_numeric_columns(df, self.columns)
            .withColumn("_leading", round_to_leading_bits(F.col(VALUE_COL), self._bits))
            .groupBy(SLOT_COL, "_leading")
            .agg(
                *cell_aggregates(F.col(VALUE_COL)),
                *named(_rest=F.avg(residual), _variance=F.var_pop(residual)),
            )
        )
        self._cells = dict(
            zip(self.columns, _collect_buckets(buckets_df, SLOT_COL, len(self.columns)))
        )
        self.counts = {
            name: int(buckets["_size"].sum()) for name, buckets in self._cells.items()
        }

    @cached_property
    def extremes(self) -> ColumnRanges:
        """The minimum and maximum of each column that has at least one value."""
        return {
            name: (float(buckets["_low"].min()), float(buckets["_high"].max()))
            for name, buckets in self._cells.items()
            if self.counts[name]
        }

    def moments(self, column: str) -> Moments:
        """Compute a column's moments by pooling the per-bucket means and variances."""
        buckets = self._cells[column]
        n = self.counts[column]
        if not n:
            return Moments(0, None, None)
        low, high = self.extremes[column]
        if low == high:
            return Moments(n, low, 0.0 if n > 1 else None)
        origin = buckets["_leading"][buckets["_size"].idxmax()]
        offsets = (buckets["_leading"] - origin) + buckets["_rest"]
        mean_offset = np.average(offsets, weights=buckets["_size"])
        sum_squares = (
            buckets["_size"] * (buckets["_variance"] + (offsets - mean_offset) ** 2)
        ).sum()
        return Moments(n, float(origin + mean_offset), math.sqrt(sum_squares / (n - 1)))

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[str, list[float | None]]:
        """Return the quantiles of each column; they are ``None`` for a column with no values."""
        validate_probabilities(probabilities)
        positions = {
            c: [(n - 1) * p for p in probabilities] for c, n in self.counts.items() if n
        }
        values = self.values_at(
            (column, neighbour)
            for column, column_positions in positions.items()
            for position in column_positions
            for neighbour in (math.floor(position), math.ceil(position))
        )

        def interpolate(column: str, position: float) -> float:
            lower = values[column, math.floor(position)]
            upper = values[column, math.ceil(position)]
            return min(lower + (upper - lower) * (position % 1), upper)

        results = {
            c: [interpolate(c, pos) for pos in column_positions]
            for c, column_positions in positions.items()
        }
        return {
            column: results.get(column, [None] * len(probabilities))
            for column in self.columns
        }

    def values_at(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the order statistic for each pair of column and zero-based position."""
        bucket_by_target = {
            (c, pos): _find_bucket(self._cells[c], c, pos, before=0)
            for c, pos in targets
        }
        while unresolved := {
            t: bucket
            for t, bucket in bucket_by_target.items()
            if self._is_open(bucket, t[1])
        }:
            sub_buckets = self._cut(sorted(set(unresolved.values())))
            for target, bucket in unresolved.items():
                bucket_by_target[target] = _find_bucket(
                    sub_buckets[bucket], *target, before=bucket.before
                )
        return {
            (column, position): (
                bucket.high
                if position == bucket.before + bucket.size - 1
                else bucket.low
            )
            for (column, position), bucket in bucket_by_target.items()
        }

    def _is_open(self, bucket: _Bucket, position: int) -> bool:
        """Return whether the bucket must be split further to resolve the value at ``position``."""
        is_interior = bucket.before < position < bucket.before + bucket.size - 1
        exceeds_rank_error = bucket.size > self._rank_error * self.counts[bucket.column]
        return bucket.low < bucket.high and is_interior and exceeds_rank_error

    def _cut(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, pd.DataFrame]:
        """Split the given buckets into sub-buckets and count the values in each."""
        columns = list(dict.fromkeys(bucket.column for bucket in buckets))
        max_sub_buckets = max(PARTS_PER_PASS // len(buckets), _MIN_SUB_BUCKETS)
        rows = [
            {
                "_id": bucket_id,
                "_owner": columns.index(bucket.column),
                "_size": bucket.size,
                "_low": bucket.low,
                "_high": bucket.high,
                "_parts": _choose_sub_bucket_count(bucket.size, max_sub_buckets),
            }
            for bucket_id, bucket in enumerate(buckets)
        ]
        schema = (
            "_id int, _owner int, _size bigint, _low double, _high double, _parts int"
        )
        value, low = F.col(VALUE_COL), F.col("_low")
        # Joining on two integer keys is much faster than joining on a double.
        join_condition = (
            (F.col(SLOT_COL) == F.col("_owner"))
            & (
                F.hash(round_to_leading_bits(value, self._bits))
                == F.hash(round_to_leading_bits(low, self._bits))
            )
            & value.between(low, F.col("_high"))
        )
        sub_buckets_df = (
            unpivot_numeric_columns(self._df, columns)
            .join(
                F.broadcast(create_small_df(self._df.sparkSession, rows, schema)),
                join_condition,
            )
            .groupBy("_id", subcell_index(value, F.col("_parts")).alias("_part"))
            .agg(*cell_aggregates(value))
        )
        return dict(zip(buckets, _collect_buckets(sub_buckets_df, "_id", len(buckets))))


def quantile_table(
    df: DataFrame, columns: ColumnNames, probabilities: Sequence[float]
) -> DataFrame:
    """Return the count ``n`` and exact quantile ``value`` for each column and probability."""
    distributions = Distributions(df, columns)
    rows = [
        {
            "column_name": name,
            "probability": p,
            "n": distributions.counts[name],
            "value": value,
        }
        for name, values in distributions.quantiles(probabilities).items()
        for p, value in zip(probabilities, values)
    ]
    schema = "column_name string, probability double, n bigint, value double"
    return create_small_df(df.sparkSession, rows, schema)


def validate_probabilities(probabilities: Sequence[float]) -> None:
    """Fail unless there are probabilities and all lie between 0 and 1."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1, not {list(probabilities)}"
        )


def _choose_sub_bucket_count(size: int, most: int) -> int:
    """Choose a sub-bucket count that minimises the number of passes, with headroom for skew."""
    num_passes = math.ceil(math.log(size, most))
    return min(math.ceil(4 * size ** (1 / num_passes)), most)


def _collect_buckets(
    buckets_df: DataFrame, id_col: str, num_ids: int
) -> list[pd.DataFrame]:
    """Collect the buckets to the driver as one pandas DataFrame per ID, sorted by lower bound."""
    buckets = (
        buckets_df.toArrow()
        .sort_by([(id_col, "ascending"), ("_low", "ascending")])
        .to_pandas()
    )
    bounds = np.searchsorted(buckets[id_col], range(num_ids + 1))
    return [buckets.iloc[start:end] for start, end in pairwise(bounds)]


def _find_bucket(
    buckets: pd.DataFrame, column: str, position: int, before: int
) -> _Bucket:
    """Find ``position`` among consecutive buckets that are preceded by ``before`` values."""
    cumulative_counts = before + buckets["_size"].to_numpy().cumsum()
    index = np.searchsorted(cumulative_counts, position, side="right")
    size, low, high = (
        buckets[name].iloc[index].item() for name in ("_size", "_low", "_high")
    )
    return _Bucket(column, int(cumulative_counts[index]) - size, size, low, high)
