"""Convert table rows into weighted feature points for k-means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import number
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.clustering.lloyd import (
    MAX_ITERATIONS,
    WEIGHT,
    KMeansResult,
    LloydKMeans,
    get_coordinate_columns,
)
from tablewright.operators.clustering.seeding import Bounds, initialize_centres
from tablewright.operators.features.scaling import min_max_scale
from tablewright.operators.statistics.columnwise import (
    ColumnRanges,
    compute_column_ranges,
)
from tablewright.workspace import stage

# A fit has converged when no centre moves more than this fraction of the widest feature range.
TOLERANCE = 1e-3


def coordinates(columns: Sequence[str], ranges: ColumnRanges | None) -> list[Column]:
    """Return the columns as doubles, min-max scaled if ``ranges`` is given."""
    if ranges is None:
        return [number(name) for name in columns]
    return [min_max_scale(name, ranges.get(name)) for name in columns]


@dataclass(frozen=True)
class FeatureSpace:
    """Weighted ``points``, their ``bounds``, and the ``ranges`` used to scale them, if any."""

    points: DataFrame
    bounds: Bounds
    ranges: ColumnRanges | None

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], scale: bool) -> FeatureSpace:
        """Build a feature space from the rows with no missing values in ``columns``.

        Scaling uses all non-missing values of each column, including those in dropped rows.
        """
        column_ranges = compute_column_ranges(df, columns)
        scaling_ranges = column_ranges if scale else None
        bounds = [
            (0.0, 1.0) if scale else column_ranges.get(name, (0.0, 0.0))
            for name in columns
        ]
        features = [
            x.alias(f"x{i}") for i, x in enumerate(coordinates(columns, scaling_ranges))
        ]
        points = drop_incomplete(df, columns).select(*features, F.lit(1).alias(WEIGHT))
        return cls(points, bounds, scaling_ranges)

    def merged(self) -> FeatureSpace:
        """Return a copy with duplicate points merged and staged, which speeds up a ``k`` sweep."""
        distinct_points = self.points.groupBy(*get_coordinate_columns(self.points)).agg(
            F.sum(WEIGHT).alias(WEIGHT)
        )
        return replace(self, points=stage(distinct_points))

    def seeds(self, ks: Sequence[int], seed: int, restarts: int) -> list[np.ndarray]:
        """Return initial centres for each ``k``."""
        return initialize_centres(self.points, self.bounds, ks, seed, restarts)

    def refine(
        self,
        initial_centres: Sequence[np.ndarray],
        tolerance: float = TOLERANCE,
        max_iterations: int = MAX_ITERATIONS,
    ) -> list[KMeansResult]:
        """Run Lloyd's algorithm from each set of initial centres."""
        max_range = max(high - low for low, high in self.bounds) or 1
        lloyd = LloydKMeans(self.points, max(map(len, initial_centres)))
        return lloyd.refine(initial_centres, tolerance * max_range, max_iterations)
