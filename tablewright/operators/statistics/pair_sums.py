"""Per-partition aggregation for correlation matrices: centred sums for each column pair.

Matrix multiplication computes all pairs at once, about ten times faster than one SQL aggregate per
pair. The module depends only on NumPy and Arrow, so it can be serialised and sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIR_SUMS_SCHEMA = "a int, b int, n bigint, mean double, other_mean double, squares double, products double"

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class PairSums(NamedTuple):
    """Square matrices whose entry ``[a, b]`` describes column ``a`` where ``b`` is also non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of double columns to one row per ordered column pair."""
    total = None
    for batch in batches:
        if batch.num_rows:
            batch_sums = sum_pairs(
                np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            )
            total = batch_sums if total is None else merge(total, batch_sums)
    if total is not None:
        a, b = np.indices(total.n.shape, dtype=np.int32)
        fields = {
            **total._asdict(),
            "n": total.n.astype(np.int64),
            "other_mean": total.mean.T,
        }
        field_names = ["n", "mean", "other_mean", "squares", "products"]
        arrays = [a, b, *(fields[name] for name in field_names)]
        yield pa.record_batch(
            [array.ravel() for array in arrays], names=["a", "b", *field_names]
        )


def sum_pairs(values: np.ndarray) -> PairSums:
    """Compute pairwise sums for an array with one row per table column, treating NaN as missing."""
    is_valid = ~np.isnan(values)
    # Shift each column by one of its own values so that a constant column becomes exactly zero.
    shifts = np.take_along_axis(values, is_valid.argmax(axis=1, keepdims=True), axis=1)
    shifted = np.where(is_valid, values - shifts, 0.0)
    valid_mask = is_valid.astype(float)
    n = valid_mask @ valid_mask.T
    totals = shifted @ valid_mask.T
    raw_squares = shifted**2 @ valid_mask.T
    shifted_means = totals / np.maximum(n, 1)
    squares = raw_squares - totals * shifted_means
    products = shifted @ shifted.T - totals * shifted_means.T
    sums = PairSums(n, np.nan_to_num(shifts) + shifted_means, squares, products)
    for a, b in np.argwhere(squares < _CANCELLATION_THRESHOLD * raw_squares):
        _recompute_pair(sums, a, b, values[[a, b]][:, is_valid[a] & is_valid[b]])
    return sums


def merge(one: PairSums, other: PairSums) -> PairSums:
    """Merge two partial aggregates (Chan, Golub and LeVeque, 1979)."""
    n = one.n + other.n
    weight = other.n / np.maximum(n, 1)
    delta = other.mean - one.mean
    return PairSums(
        n,
        np.where(one.n > 0, one.mean + delta * weight, other.mean),
        one.squares + other.squares + one.n * weight * delta * delta,
        one.products + other.products + one.n * weight * delta * delta.T,
    )


def _recompute_pair(sums: PairSums, a: int, b: int, pair_values: np.ndarray) -> None:
    """Recompute a pair's sums in place, centred on its own rows.

    This restores precision when those rows are far from the values used to shift the columns.
    """
    shifted = pair_values - pair_values[:, :1]
    shifted_means = shifted.mean(axis=1)
    x, y = shifted - shifted_means[:, None]
    sums.mean[a, b], sums.mean[b, a] = pair_values[:, 0] + shifted_means
    sums.squares[a, b], sums.squares[b, a] = x @ x, y @ y
    sums.products[a, b] = sums.products[b, a] = x @ y
