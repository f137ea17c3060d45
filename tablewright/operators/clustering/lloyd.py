"""Lloyd's algorithm implemented with Spark aggregations, for several sets of centres at once.

Unlike MLlib's k-means, it accepts initial centres, allows a single cluster, and lets every
``k`` of a sweep share the same passes over the data. Its input has one double column per feature
and a ``weight`` column with the number of rows that each point represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.distance import nearest_index, squared_distances
from tablewright.workspace import cached

WEIGHT = "weight"

MAX_ITERATIONS = 300

# Caching the points only pays off once a fit needs more passes than this.
_UNCACHED_PASSES = 3


class KMeansResult(NamedTuple):
    """The final centres, one per array row, and the number of iterations run."""

    centres: np.ndarray
    iterations: int


class ClusterStats(NamedTuple):
    """Per-cluster row counts, sums of squared distances to the centre, and coordinate sums."""

    sizes: np.ndarray
    inertias: np.ndarray
    sums: np.ndarray


def get_coordinate_columns(points: DataFrame) -> list[str]:
    """Return the names of the coordinate columns."""
    return [name for name in points.columns if name != WEIGHT]


def update_centres(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster's points. Empty clusters keep their current centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


class LloydKMeans:
    """Runs Lloyd's algorithm on ``points`` for sets of up to ``max_centres`` centres each."""

    def __init__(self, points: DataFrame, max_centres: int) -> None:
        self._points = points
        weight = F.col(WEIGHT)
        features = [F.col(name) for name in get_coordinate_columns(points)]
        self._shape = (max_centres, len(features))
        # Pass the centres as a column instead of inlining them in the distance expression, so every
        # iteration reuses the same generated code.
        flat_centres = F.col("centres")
        flat_indices = (
            np.arange(max_centres * len(features)).reshape(self._shape).tolist()
        )
        self._distances = squared_distances(
            features, [[flat_centres[i] for i in indices] for indices in flat_indices]
        )
        self._totals = [
            F.sum(weight),
            *(F.sum(weight * x) for x in [F.array_min("gaps"), *features]),
        ]

    def totals(self, centre_sets: Sequence[np.ndarray]) -> list[ClusterStats]:
        """Assign points to the nearest centre of each set (first on ties) and aggregate by cluster."""
        stats_per_set = [
            np.zeros((len(centres), len(self._totals))) for centres in centre_sets
        ]
        if all(map(len, centre_sets)):
            # Pad smaller sets by repeating their centres. Ties go to the lowest index, so the
            # padding is never selected.
            padded_centres = [
                np.resize(centres, self._shape).ravel().tolist()
                for centres in centre_sets
            ]
            cluster_stats_df = (
                self._points.select(
                    "*", F.posexplode(F.lit(padded_centres)).alias("place", "centres")
                )
                .withColumn("gaps", self._distances)
                .groupBy("place", nearest_index(F.col("gaps")).alias("cluster"))
                .agg(*self._totals)
            )
            for set_idx, cluster, *totals in cluster_stats_df.collect():
                stats_per_set[set_idx][cluster] = totals
        return [
            ClusterStats(stats[:, 0], stats[:, 1], stats[:, 2:])
            for stats in stats_per_set
        ]

    def refine(
        self,
        initial_centres: Sequence[np.ndarray],
        tolerance: float,
        max_iterations: int = MAX_ITERATIONS,
    ) -> list[KMeansResult]:
        """Update each set of centres to its cluster means until none moves more than ``tolerance``."""
        results = [KMeansResult(centres, 0) for centres in initial_centres]
        unconverged = {
            set_idx: centres
            for set_idx, centres in enumerate(initial_centres)
            if len(centres)
        }
        with ExitStack() as stack:
            for iteration in range(1, max_iterations + 1):
                if not unconverged:
                    break
                if iteration == _UNCACHED_PASSES + 1:
                    stack.enter_context(cached(self._points))
                for set_idx, stats in zip(
                    list(unconverged), self.totals(list(unconverged.values()))
                ):
                    previous_centres = unconverged.pop(set_idx)
                    centres = update_centres(previous_centres, stats.sizes, stats.sums)
                    results[set_idx] = KMeansResult(centres, iteration)
                    if (
                        np.linalg.norm(centres - previous_centres, axis=1).max()
                        > tolerance
                    ):
                        unconverged[set_idx] = centres
        return results
