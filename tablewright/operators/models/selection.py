"""Feature selection for linear models. Both methods take a single pass over the complete rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.operators.models.linear import LeastSquares, LinearModel
from tablewright.workspace import create_small_df

log = logging.getLogger(__name__)


class FeatureSelection(NamedTuple):
    """The selected features in input order, a model fitted on them and a per-candidate report."""

    features: list[str]
    report: DataFrame
    model: LinearModel


def select_k_best(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> FeatureSelection:
    """Select the ``k`` features with the highest univariate regression F-score.

    Ties favour the later feature. The reported ``f_score`` is null for a perfect fit, and 0 for a
    constant column or fewer than three rows.
    """
    _validate_feature_count(k, features)
    solver = LeastSquares(df, features, target)
    scores = {name: _f_score(solver.correlation(name), solver.n) for name in features}
    selected = sorted(features, key=scores.get)[-k:]
    feature_stats = {
        name: {"f_score": f if math.isfinite(f) else None} for name, f in scores.items()
    }
    return _build_selection(
        df, solver, selected, feature_stats, "f_score double, selected boolean"
    )


def eliminate_features(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> FeatureSelection:
    """Select ``k`` features by recursive feature elimination.

    Each round refits and drops the feature with the smallest absolute coefficient, or the earlier
    one on a tie. Features are not scaled, so their units matter. Selected features have
    ``ranking`` 1, the last one dropped has 2, and so on.
    """
    _validate_feature_count(k, features)
    solver = LeastSquares(df, features, target)
    remaining, feature_stats = list(features), {}
    for ranking in range(len(features) - k + 1, 0, -1):
        coefs = solver.fit(remaining).coefficients
        feature_stats |= {
            name: {"ranking": ranking, "coefficient": coefs[name]} for name in remaining
        }
        if ranking > 1:
            magnitudes = [abs(coef) for coef in coefs.values()]
            del remaining[magnitudes.index(min(magnitudes))]
    schema = "ranking int, selected boolean, coefficient double"
    return _build_selection(df, solver, remaining, feature_stats, schema)


def _build_selection(
    df: DataFrame,
    solver: LeastSquares,
    selected: Sequence[str],
    feature_stats: Mapping[str, dict],
    stats_schema: str,
) -> FeatureSelection:
    rows = [
        {
            "feature": name,
            "position": position,
            "n": solver.n,
            "selected": name in selected,
            **stats,
        }
        for position, (name, stats) in enumerate(feature_stats.items())
    ]
    schema = f"feature string, position int, n bigint, {stats_schema}"
    model = solver.fit([name for name in feature_stats if name in selected])
    log.info("selected %s, with intercept %s", model.coefficients, model.intercept)
    return FeatureSelection(
        model.getInputCols(), create_small_df(df.sparkSession, rows, schema), model
    )


def _f_score(r: float, n: int) -> float:
    if n < 3:
        return 0.0
    return math.inf if abs(r) == 1 else r * r / (1 - r * r) * (n - 2)


def _validate_feature_count(k: int, features: Sequence[str]) -> None:
    if not 1 <= k <= len(features):
        raise ValueError(f"cannot choose {k} of {len(features)} features")
