"""Min-max scaling of scalar columns. MLlib's scaler requires vectors and maps constants to 0.5."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame

from tablewright.functions.columns import double, number
from tablewright.functions.schema import require_columns
from tablewright.operators.relational.projection import derive_columns, replace_columns
from tablewright.operators.stages import BaseStage, declare_param
from tablewright.operators.statistics.columnwise import (
    ColumnRanges,
    compute_column_ranges,
)

SCALED_SUFFIX = "_scaled"


def min_max_scale(column: str, bounds: Sequence[float] | None) -> Column:
    """Return ``(x - min) / (max - min)`` without clipping, or null if ``bounds`` is None.

    The denominator falls back to 1 when the range is zero.
    """
    if bounds is None:
        return double(None)
    low, high = map(float, bounds)
    return (number(column) - low) / (high - low or 1.0)


class _ScalerStage(BaseStage):
    suffix = declare_param(
        "suffix", "append scaled columns under this suffix; if empty, replace them"
    )
    defaults = {"suffix": ""}


class RangeScaler(_ScalerStage, Estimator):
    """Computes the minimum and maximum of each column in ``inputCols``."""

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        column_ranges = compute_column_ranges(dataset, self.getInputCols())
        return self._copyValues(RangeScalerModel(ranges=column_ranges))


class RangeScalerModel(_ScalerStage, Model):
    """Scales each column's fitted range to [0, 1]. Out-of-range values are not clipped."""

    ranges = declare_param(
        "ranges", "the minimum and maximum of each column that had a value"
    )

    @property
    def bounds(self) -> ColumnRanges:
        return {
            name: tuple(min_max)
            for name, min_max in self.getOrDefault(self.ranges).items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        suffix = self.getOrDefault(self.suffix)
        require_columns(dataset, columns)
        scaled_cols = {
            name + suffix: min_max_scale(name, self.bounds.get(name))
            for name in columns
        }
        return (derive_columns if suffix else replace_columns)(dataset, scaled_cols)
