"""Centre initialisation for k-means.

Lloyd's algorithm converges to a local optimum, and each restart on a large table would cost many
passes. So Spark first builds a coreset: it aggregates the points into the cells of a fine grid,
each with a mean and a weight, and takes a bounded sample of cells using a seeded hash. Restarts run
on the coreset, and only the best result is refined on all points. The result is independent of row
order and partitioning, for any number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, square
from tablewright.operators.clustering.lloyd import (
    WEIGHT,
    get_coordinate_columns,
    update_centres,
)

MAX_CELLS = 16_384
RESTARTS = 24

# Refine the grid while the estimated quantisation error exceeds this fraction of the inertia.
_MAX_QUANTIZATION_ERROR_RATIO = 0.1

_GRID_STEPS_PER_AXIS = 128
_MAX_GRID_RESOLUTION = 2**50
_GRID_POSITIONS_PER_CELL = 4096
_TRIAL_ITERATIONS = 12
_REFINEMENT_ITERATIONS = 200

Bounds = Sequence[Sequence[float]]


class _Coreset(NamedTuple):
    """Weighted means of non-empty grid cells.

    ``blur`` is the quantisation error: the within-cell inertia, assuming uniformly spread points.
    """

    means: np.ndarray
    weights: np.ndarray
    blur: float


def initialize_centres(
    points: DataFrame,
    bounds: Bounds,
    ks: Sequence[int],
    seed: int,
    restarts: int = RESTARTS,
) -> list[np.ndarray]:
    """Return ``k`` initial centres for each ``k``, or one per distinct point if there are fewer.

    ``bounds`` gives the minimum and maximum possible value of each coordinate of ``points``.
    """
    if not ks or min(ks) < 1 or restarts < 1:
        raise ValueError(
            f"k and restarts must be at least 1, not {list(ks)} and {restarts}"
        )
    importance = _importance_weight(points, bounds)
    resolution = _GRID_STEPS_PER_AXIS
    while True:
        coreset = _build_coreset(points, bounds, resolution, importance, seed)
        best_trials = [
            _select_best_initialization(coreset, k, seed, restarts) for k in ks
        ]
        is_within_tolerance = coreset.blur <= _MAX_QUANTIZATION_ERROR_RATIO * min(
            inertia for _, inertia in best_trials
        )
        resolution *= _GRID_STEPS_PER_AXIS
        if is_within_tolerance or resolution > _MAX_GRID_RESOLUTION:
            return [centres for centres, _ in best_trials]


def _importance_weight(points: DataFrame, bounds: Bounds) -> Column:
    """Upweight points far from the mean so that sampling does not miss them (Bachem et al., 2018)."""
    shifted_coords = [
        F.col(name) - low
        for name, (low, _) in zip(get_coordinate_columns(points), bounds)
    ]
    terms = [sum(map(square, shifted_coords)), *shifted_coords]
    moments = points.agg(
        *(F.sum(F.col(WEIGHT) * x) / F.sum(WEIGHT) for x in terms)
    ).first()
    # Round to single precision to discard the last digits of the sums, which depend on row order.
    mean_square, *mean = (float(np.float32(value or 0)) for value in moments)
    variance = max(mean_square - sum(x * x for x in mean), 1e-6 * mean_square) or 1.0
    return (
        1
        + sum(square(x - centre) for x, centre in zip(shifted_coords, mean)) / variance
    )


def _build_coreset(
    points: DataFrame, bounds: Bounds, resolution: int, importance: Column, seed: int
) -> _Coreset:
    """Take a priority sample of the non-empty grid cells (Duffield, Lund and Thorup, 2007)."""
    cell_width = (max(high - low for low, high in bounds) or 1) / resolution
    origin = [low for low, _ in bounds]
    weight = F.col(WEIGHT)
    grid_coords = [
        (F.col(name) - low) / cell_width
        for name, low in zip(get_coordinate_columns(points), origin)
    ]
    cell_keys = {f"corner_{axis}": F.floor(x) for axis, x in enumerate(grid_coords)}
    # Quantise offsets within a cell to integers so that their sums do not depend on row order.
    offsets = [
        F.floor((x - F.floor(x)) * _GRID_POSITIONS_PER_CELL) for x in grid_coords
    ]
    agg_exprs = named(
        size=F.sum(weight),
        stake=F.sum(weight) * F.max(importance),
        mean=F.array(*(F.sum(weight * offset) / F.sum(weight) for offset in offsets)),
        span=F.array(
            *(F.max(name) - F.min(name) for name in get_coordinate_columns(points))
        ),
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cell_keys), 11) + 1
    ) / 2**53
    cells_df = points.groupBy(*named(**cell_keys)).agg(*agg_exprs)
    cells_df = cells_df.withColumn("priority", F.col("stake") / uniform_draw).orderBy(
        F.desc("priority")
    )
    sample = cells_df.limit(MAX_CELLS + 1).toArrow()
    priority_threshold = (
        sample["priority"][MAX_CELLS].as_py() if len(sample) > MAX_CELLS else 0.0
    )
    sample = sample[:MAX_CELLS].sort_by([(name, "ascending") for name in cell_keys])

    corners = np.column_stack([sample[name].to_numpy() for name in cell_keys])
    mean_offsets, spans = (
        np.reshape(sample[c].to_pylist(), corners.shape) for c in ("mean", "span")
    )
    # Reweight the sampled cells to account for the cells that were not sampled.
    adjusted_weights = sample["size"].to_numpy() * np.maximum(
        1, priority_threshold / sample["stake"].to_numpy()
    )
    means = origin + (corners + mean_offsets / _GRID_POSITIONS_PER_CELL) * cell_width
    return _Coreset(
        np.asfortranarray(means),
        adjusted_weights,
        float((adjusted_weights @ spans**2).sum() / 12),
    )


def _select_best_initialization(
    coreset: _Coreset, k: int, seed: int, restarts: int
) -> tuple[np.ndarray, float]:
    if len(coreset.weights) <= k:
        return coreset.means, 0.0
    rng = np.random.default_rng([seed, k])
    trials = [
        _refine_centres(
            coreset, _init_kmeans_plus_plus(coreset, k, rng), _TRIAL_ITERATIONS
        )
        for _ in range(restarts)
    ]
    centres, _ = min(trials, key=lambda trial: trial[1])
    return _refine_centres(coreset, centres, _REFINEMENT_ITERATIONS)


def _init_kmeans_plus_plus(
    coreset: _Coreset, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on the weighted coreset."""

    def sample_indices(weights: np.ndarray, n: int) -> np.ndarray:
        cumulative_weights = np.cumsum(weights)
        return np.searchsorted(
            cumulative_weights, rng.random(n) * cumulative_weights[-1]
        )

    centre_indices = list(sample_indices(coreset.weights, 1))
    min_distances = _distances(coreset, coreset.means[centre_indices])[0]
    while len(centre_indices) < k:
        candidates = sample_indices(
            min_distances * coreset.weights, 2 + int(math.log(k))
        )
        candidate_distances = np.minimum(
            min_distances, _distances(coreset, coreset.means[candidates])
        )
        best_idx = np.argmin((candidate_distances * coreset.weights).sum(axis=1))
        centre_indices.append(candidates[best_idx])
        min_distances = candidate_distances[best_idx]
    return coreset.means[centre_indices]


def _refine_centres(
    coreset: _Coreset, centres: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, float]:
    k = len(centres)
    weighted_coords = coreset.means.T * coreset.weights
    for _ in range(max_iterations):
        assignments = _distances(coreset, centres).argmin(axis=0)
        sums = np.column_stack(
            [np.bincount(assignments, values, k) for values in weighted_coords]
        )
        new_centres = update_centres(
            centres, np.bincount(assignments, coreset.weights, k), sums
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres, float(
        (_distances(coreset, centres).min(axis=0) * coreset.weights).sum()
    )


def _distances(coreset: _Coreset, centres: np.ndarray) -> np.ndarray:
    """Return squared distances, with one row per centre and one column per coreset cell."""
    distances = np.zeros((len(centres), len(coreset.weights)))
    for row, centre in zip(distances, centres):
        for values, coordinate in zip(coreset.means.T, centre):
            row += np.square(values - coordinate)
    return distances
