"""Euclidean distances from a row to a set of centroids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import square

Centroid = Sequence[Column | float]


def squared_distances(point: Sequence[Column], centroids: Sequence[Centroid]) -> Column:
    """Return an array of squared distances to each centroid, all null if any coordinate is null."""

    def squared_distance_to(centroid: Centroid) -> Column:
        return reduce(
            add, (square(x - c) for x, c in zip(point, centroid, strict=True))
        )

    return F.array(*map(squared_distance_to, centroids)).cast("array<double>")


def nearest_index(distances: Column) -> Column:
    """Return the zero-based index of the first minimum distance, or null if there is none."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
