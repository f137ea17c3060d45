"""Ordinary least squares on any subset of features, using a single pass over the table.

That pass aggregates the rows into co-moments. These are sufficient statistics for every such fit,
so fitting another subset never rescans the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame

from tablewright.functions.columns import double, number
from tablewright.functions.schema import require_columns
from tablewright.operators.cleaning.missing import drop_incomplete
from tablewright.operators.relational.projection import derive_columns
from tablewright.operators.stages import BaseStage, declare_param
from tablewright.operators.statistics.comoments import CoMoments

# Correlation matrix eigenvalues below this fraction of the largest indicate exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-11

_TARGET_INDEX = -1


class LinearModel(BaseStage, Model):
    """Appends ``prediction``: the intercept plus each feature times its coefficient."""

    offset = declare_param(
        "offset", "the intercept, or None if there was no row to fit"
    )
    slopes = declare_param("slopes", "the coefficients, in the order of inputCols")

    @property
    def intercept(self) -> float | None:
        return self.getOrDefault(self.offset)

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.getInputCols(), self.getOrDefault(self.slopes)))

    @property
    def prediction(self) -> Column:
        terms = (coef * number(name) for name, coef in self.coefficients.items())
        return sum(terms, start=double(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        return derive_columns(dataset, {"prediction": self.prediction})


class LeastSquares:
    """Fits linear models of ``target`` on the ``n`` rows with no missing target or ``features``."""

    def __init__(self, df: DataFrame, features: Sequence[str], target: str) -> None:
        columns = [*features, target]
        self._moments = CoMoments.of(drop_incomplete(df, columns), columns)
        self.n = int(self._moments.n[_TARGET_INDEX, _TARGET_INDEX])

    def correlation(self, feature: str) -> float:
        """Return the Pearson correlation with the target, or 0 if either column is constant."""
        return float(
            np.nan_to_num(
                self._moments.r[self._moments.columns.index(feature), _TARGET_INDEX]
            )
        )

    def fit(self, features: Sequence[str]) -> LinearModel:
        """Fit OLS with an intercept, choosing the minimum-norm coefficients if rank-deficient."""
        indices = np.array(
            [self._moments.columns.index(name) for name in features], dtype=int
        )
        means = self._moments.mean.diagonal()
        sum_squares = self._moments.squares.diagonal()
        coefs = np.zeros(len(indices))
        has_variance = sum_squares[indices] > 0
        if has_variance.any() and sum_squares[_TARGET_INDEX] > 0:
            coefs[has_variance] = self._solve(indices[has_variance])
        intercept = (
            float(means[_TARGET_INDEX] - coefs @ means[indices]) if self.n else None
        )
        return LinearModel(
            inputCols=list(features), offset=intercept, slopes=coefs.tolist()
        )

    def _solve(self, indices: np.ndarray) -> np.ndarray:
        """Solve on standardised features, so the numerical rank does not depend on their scale."""
        scale = np.sqrt(self._moments.squares.diagonal()[indices])
        cross_products = self._moments.products[indices, _TARGET_INDEX] / scale
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._moments.r[np.ix_(indices, indices)]
        )
        is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues[-1]
        range_basis = eigenvectors[:, is_nonzero]
        null_basis = eigenvectors[:, ~is_nonzero] / scale[:, None]
        coefs = (
            range_basis
            @ (range_basis.T @ cross_products / eigenvalues[is_nonzero])
            / scale
        )
        # The null-space component does not affect predictions, so project it out.
        return coefs - null_basis @ np.linalg.lstsq(null_basis, coefs)[0]
