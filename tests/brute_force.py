"""Naive single-machine reference implementations used to verify the statistics computed in Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def compute_split_sizes(n: int) -> dict[str, int]:
    """Return split sizes: 20% for test and 30% of the rest for validation, both rounded up."""
    n_test = -(-n // 5)
    n_validate = -(-3 * (n - n_test) // 10)
    return {"train": n - n_test - n_validate, "validate": n_validate, "test": n_test}


def trimmed(df: pd.DataFrame, columns: Sequence[str], k: float = 1.5) -> pd.DataFrame:
    if not columns:
        return df
    values = df[columns[0]]
    quartiles = np.nanquantile(values, [0.25, 0.75])
    iqr_bounds = quartiles + np.array([-k, k]) * np.ptp(quartiles)
    return trimmed(df[values.between(*iqr_bounds, inclusive="neither")], columns[1:], k)


def is_approx_quantile(
    values: Sequence[float], estimate: float, p: float, relative_error: float
) -> bool:
    """Return whether the rank of ``estimate`` is within ``relative_error`` of quantile ``p``."""
    non_null = pd.Series(values, dtype=float).dropna()
    n_below = (non_null < estimate).sum()
    n_at_or_below = (non_null <= estimate).sum()
    n = len(non_null)
    return (
        n_below <= (p + relative_error) * n + 1
        and n_at_or_below >= (p - relative_error) * n - 1
    )


def two_sided_t_p_value(t: float, dof: float) -> float:
    """Compute the two-sided Student's t p-value with the trapezoidal rule, returning 0 below 1e-12."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 2_000_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    p_value = float(2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))
    return p_value if p_value >= 1e-12 else 0.0


def student(a: pd.Series, b: pd.Series) -> tuple[float, float]:
    """Return Student's t-statistic and its degrees of freedom."""
    dof = len(a) + len(b) - 2
    pooled_var = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / dof
    return (a.mean() - b.mean()) / math.sqrt(
        pooled_var / len(a) + pooled_var / len(b)
    ), dof


def welch(a: pd.Series, b: pd.Series) -> tuple[float, float]:
    """Return Welch's t-statistic and its degrees of freedom."""
    se_sq_a = a.var() / len(a)
    se_sq_b = b.var() / len(b)
    dof = (se_sq_a + se_sq_b) ** 2 / (
        se_sq_a**2 / (len(a) - 1) + se_sq_b**2 / (len(b) - 1)
    )
    return (a.mean() - b.mean()) / math.sqrt(se_sq_a + se_sq_b), dof


def levene(a: pd.Series, b: pd.Series) -> float:
    abs_deviations = [(sample - sample.median()).abs() for sample in (a, b)]
    grand_mean = pd.concat(abs_deviations).mean()
    ss_between = sum(
        len(group) * (group.mean() - grand_mean) ** 2 for group in abs_deviations
    )
    ss_within = sum(((group - group.mean()) ** 2).sum() for group in abs_deviations)
    return (len(a) + len(b) - 2) * ss_between / ss_within


def min_max(df: pd.DataFrame, train_df: pd.DataFrame | None = None) -> pd.DataFrame:
    reference_df = df if train_df is None else train_df[df.columns]
    return (df - reference_df.min()) / (reference_df.max() - reference_df.min())


def least_squares(
    features: pd.DataFrame, target: pd.Series
) -> tuple[float, np.ndarray]:
    """Return the intercept and the minimum-norm least squares coefficients."""
    coefficients = np.linalg.lstsq(features - features.mean(), target - target.mean())[
        0
    ]
    return target.mean() - features.mean() @ coefficients, coefficients


def compute_logistic_accuracy(
    features: pd.DataFrame, label: pd.Series, is_test: np.ndarray
) -> float:
    """Return the test accuracy of unregularized logistic regression (Newton's method, mean imputation)."""
    encoded_df = pd.get_dummies(features, dtype=float).assign(constant=1.0)
    x = encoded_df.fillna(encoded_df[~is_test].mean()).to_numpy(float)
    y = label.to_numpy(float)
    x_train = x[~is_test]
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * probabilities * (1 - probabilities)) @ x_train
        weights += np.linalg.lstsq(hessian, x_train.T @ (y[~is_test] - probabilities))[
            0
        ]
    return ((x[is_test] @ weights > 0) == y[is_test]).mean()


def compute_holdout_metrics(actual: pd.Series, predicted: pd.Series) -> tuple:
    """Return the row count, model RMSE, mean-baseline RMSE, R-squared and whether the model is better."""
    rmse_model = math.sqrt(((actual - predicted) ** 2).mean())
    rmse_baseline = float(actual.std(ddof=0))
    return (
        len(actual),
        rmse_model,
        rmse_baseline,
        1 - (rmse_model / rmse_baseline) ** 2,
        rmse_model < rmse_baseline,
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return ((np.asarray(points)[:, None] - np.asarray(centres)[None]) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray, tolerance: float = 0
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the number of iterations."""
    points = np.asarray(points)
    centres = np.array(centres, dtype=float)
    for iteration in range(1, 301):
        assignments = squared_distances(points, centres).argmin(axis=1)
        previous_centres = centres.copy()
        for cluster in np.unique(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= tolerance:
            break
    return centres, iteration


def find_min_inertia(points: np.ndarray, k: int, n_init: int = 60) -> float:
    """Return the lowest k-means inertia over ``n_init`` random initializations."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    solutions = (
        run_lloyd_kmeans(points, rng.choice(unique_points, k, replace=False))[0]
        for _ in range(n_init)
    )
    return min(
        squared_distances(points, centres).min(axis=1).sum() for centres in solutions
    )
